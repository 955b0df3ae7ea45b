"""Idempotent column repairs that preserve every row.

All except ``map_values`` are projections, so chained repairs run in a single stage.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from tablewash.functions import contact, dates, text
from tablewash.operators.joins import lookup_join


def normalize_email(df: DataFrame, column: str) -> DataFrame:
    """Trim and lowercase email addresses. Malformed addresses are not corrected."""
    return df.withColumn(column, text.normalized(column))


def fill_missing(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Replace nulls and empty strings with the sentinel. Whitespace-only strings are unchanged."""
    return _update(df, column, sentinel, where=text.is_null_or_empty(column))


def normalize_phone(df: DataFrame, column: str, prefix: str, length: int) -> DataFrame:
    """Format phone numbers as ``prefix`` plus the last ``length`` digits. Shorter numbers are unchanged."""
    normalized = F.concat(
        F.lit(prefix), contact.extract_national_number(column, length)
    )
    return df.withColumn(column, F.coalesce(normalized, column))


def mark_invalid(df: DataFrame, column: str, pattern: str, sentinel: str) -> DataFrame:
    """Replace values that do not match the pattern with the sentinel rather than guess a fix. Nulls are preserved."""
    return _update(df, column, sentinel, where=~text.matches(column, pattern))


def blank_to_null(df: DataFrame, column: str) -> DataFrame:
    """Convert blank strings to null. Other values are not trimmed."""
    return _update(df, column, None, where=text.is_blank(column))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({column: F.trim(column) for column in columns})


def clamp_min(df: DataFrame, column: str, min_value: int) -> DataFrame:
    """Clamp values to at least ``min_value``. Unlike ``greatest``, this preserves nulls."""
    return _update(df, column, min_value, where=F.col(column) < min_value)


def normalize_dates(df: DataFrame, column: str, layouts: Sequence[str]) -> DataFrame:
    """Convert valid dates in the given formats to ISO strings. Other values and date-typed columns are unchanged."""
    if df.schema[column].dataType == DateType():
        return df
    return df.withColumn(
        column, F.coalesce(dates.parse_date(column, layouts).cast("string"), column)
    )


def retype_column(
    df: DataFrame,
    column: str,
    data_type: DataType,
    on_error: Literal["raise", "null"] = "raise",
    layouts: Sequence[str] = (dates.ISO_FORMAT,),
) -> DataFrame:
    """Cast a string column to ``data_type``, parsing dates with ``layouts``. No-op if the type already matches.

    Depending on ``on_error``, an unparseable value fails the Spark job (regardless of ANSI mode) or becomes null.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    if df.schema[column].dataType == data_type:
        return df
    value = (
        dates.parse_date(column, layouts)
        if data_type == DateType()
        else F.col(column).try_cast(data_type)
    )
    if on_error == "raise":
        message = F.concat(
            F.lit(f"{column} cannot be read as {data_type.simpleString()}: "), column
        )
        value = F.when(F.isnotnull(column), F.coalesce(value, F.raise_error(message)))
    return df.withColumn(column, value)


def map_synonyms(df: DataFrame, column: str, synonyms: Mapping[str, str]) -> DataFrame:
    """Replace values whose normalized form is in a small synonym map. Others keep their case and whitespace."""
    synonym_map = F.create_map(
        *(F.lit(term) for pair in synonyms.items() for term in pair)
    )
    return df.withColumn(
        column,
        F.coalesce(F.try_element_at(synonym_map, text.normalized(column)), column),
    )


def map_values(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    key: Callable[[str], Column] = F.lower,
) -> DataFrame:
    """Replace values with their ``canonical`` form by joining ``key(column)`` to the mapping's ``variant``.

    Variants must be unique, as ``build_mapping_table`` guarantees. Values without a non-null canonical form
    are unchanged.
    """
    lookup = mapping.select(
        F.col("variant").alias("_variant"), F.col("canonical").alias("_canonical")
    )
    joined = lookup_join(df.withColumn("_variant", key(column)), lookup, "_variant")
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop(
        "_variant", "_canonical"
    )


def build_mapping_table(pairs: DataFrame, order_column: str) -> DataFrame:
    """Build a ``variant`` to ``canonical`` mapping, keeping the first entry for each non-null variant."""
    non_null_pairs = pairs.filter(F.isnotnull("variant"))
    return non_null_pairs.groupBy("variant").agg(
        F.min_by("canonical", order_column).alias("canonical")
    )


def add_column_default(df: DataFrame, column: str, default: object) -> DataFrame:
    """Add a constant column if it does not already exist."""
    return df if column in df.columns else df.withColumn(column, F.lit(default))


def flag_rows(df: DataFrame, condition: Column, flag_column: str) -> DataFrame:
    """Flag rows that match the condition, adding the column if needed. Existing flags are never cleared."""
    return _update(
        add_column_default(df, flag_column, False), flag_column, True, where=condition
    )


def _update(df: DataFrame, column: str, value: object, where: Column) -> DataFrame:
    return df.withColumn(column, F.when(where, F.lit(value)).otherwise(F.col(column)))
