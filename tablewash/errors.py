"""Exceptions raised when data fails validation."""


class SchemaError(ValueError):
    """Raised when a table is missing a column declared in its schema."""


class DataQualityError(ValueError):
    """Raised when rows violate a blocking data quality rule."""
