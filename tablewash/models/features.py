"""Text feature extraction for the product models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions import text


def product_terms(*labels: str) -> Column:
    """Return the distinct words in the product name, plus one term for each non-missing label column."""
    return F.concat(
        text.words("product_name"),
        F.array_remove(F.array(*map(_label_term, labels)), ""),
    )


def _label_term(label: str) -> Column:
    return F.when(text.is_missing(label), "").otherwise(
        F.concat(F.lit(f"{label}="), text.normalized(label))
    )
