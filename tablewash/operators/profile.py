"""Compute exact data profiling statistics.

All summaries use partial aggregation, so a hot value shuffles one row per input partition.
Null is treated as a distinct value unless stated otherwise. ``group_by`` names additional grouping columns,
such as the ``column_name`` produced by ``unpivot_columns``.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewash.functions import dates, text
from tablewash.functions.text import ColumnOrName


def distinct_values(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of a column, unsorted."""
    return df.select(*group_by, column).distinct()


def distinct_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations, sorted with nulls last."""
    return df.select(*columns).distinct().orderBy(*map(F.asc_nulls_last, columns))


def value_counts(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    order: Literal["count", "value"] | None = None,
) -> DataFrame:
    """Count rows per value as ``n_rows``, optionally sorted by descending count or by value."""
    counts = df.groupBy(*group_by, column).agg(F.count("*").alias("n_rows"))
    if order is None:
        return counts
    primary_sort = {"count": [F.desc("n_rows")], "value": []}[order]
    return counts.orderBy(*primary_sort, *group_by, F.asc_nulls_last(column))


def count_rows_per_key(
    df: DataFrame, foreign_key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-null key as ``n_rows``, sorted by descending count."""
    return value_counts(
        df.filter(F.isnotnull(foreign_key)), foreign_key, group_by, order="count"
    )


def find_duplicate_combinations(
    df: DataFrame, keys: Sequence[str], *, drop_nulls: bool = False
) -> DataFrame:
    """Return key combinations that occur more than once, with their ``n_rows``."""
    rows = df.dropna(subset=list(keys)) if drop_nulls else df
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return key values that occur more than once, with their ``n_rows``."""
    return find_duplicate_combinations(df, [key])


def find_normalized_duplicates(
    df: DataFrame, column: str, group_by: Sequence[str] = (), *, drop_nulls: bool = True
) -> DataFrame:
    """Return ``normalized`` values that occur more than once, with their ``n_rows``."""
    normalized = df.select(*group_by, text.normalized(column).alias("normalized"))
    return find_duplicate_combinations(
        normalized, [*group_by, "normalized"], drop_nulls=drop_nulls
    )


def find_spelling_variants(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``normalized`` values that have multiple spellings, with their ``n_spellings``."""
    return (
        distinct_values(df, column, group_by)
        .groupBy(*group_by, text.normalized(column).alias("normalized"))
        .agg(F.count(column).alias("n_spellings"))
        .filter(F.col("n_spellings") > 1)
    )


def encoding_profile(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct string with its hex-encoded UTF-8 bytes in ``utf8_hex``."""
    return distinct_values(df, column, group_by).withColumn(
        "utf8_hex", text.utf8_hex(column)
    )


def profile_text_patterns(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Group non-null strings by ``pattern``, with ``n_rows``, ``n_values`` and the minimum as ``example``."""
    return (
        value_counts(df.filter(F.isnotnull(column)), column, group_by)
        .groupBy(*group_by, text.shape(column).alias("pattern"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min(column).alias("example"),
        )
    )


def count_nulls_by_group(df: DataFrame, column: str, group_by: str) -> DataFrame:
    """Count nulls in ``column`` per group as ``n_rows``. Groups without nulls are omitted."""
    return value_counts(df.filter(F.isnull(column)), group_by)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``<column>_min``, ``<column>_max`` and, for numeric columns, ``<column>_mean``."""
    stats = []
    for column in columns:
        stats += [
            F.min(column).alias(f"{column}_min"),
            F.max(column).alias(f"{column}_max"),
        ]
        if isinstance(df.schema[column].dataType, NumericType):
            # Dividing an exact sum once is independent of row order and avoids rounding to a decimal's scale.
            stats.append(
                F.try_divide(F.sum(column).cast("double"), F.count(column)).alias(
                    f"{column}_mean"
                )
            )
    return df.agg(*stats)


def count_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    *,
    unique: tuple[str, Sequence[ColumnOrName]] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return each ``rule`` with its ``n_violations`` and the table's ``n_rows``, in a single pass.

    ``unique`` adds a uniqueness rule, given as (name, keys), that counts every row after the first per key.
    ``weight`` names a column holding the number of rows that each row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    count_exprs = {"n_rows": row_weight} | {
        name: F.when(violated, row_weight) for name, violated in rules.items()
    }
    if unique:
        unique_rule, keys = unique
        df = df.groupBy(*keys).agg(
            *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
        )
        count_exprs = {name: F.col(name) for name in count_exprs} | {
            unique_rule: F.col("n_rows") - 1
        }
    totals = df.agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    ).fillna(0)
    return totals.unpivot("n_rows", None, "rule", "n_violations").select(
        "rule", "n_violations", "n_rows"
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each column: ``n_rows``, ``n_null`` and, for strings, ``n_empty``, ``n_padded`` and ``n_chars``."""

    def build_text_metrics(column: str) -> dict[str, Column]:
        if not isinstance(df.schema[column].dataType, StringType):
            return dict.fromkeys(
                ("n_empty", "n_padded", "n_chars"), F.lit(0).cast("long")
            )
        return {
            "n_empty": F.count_if(F.col(column) == ""),
            "n_padded": F.count_if(text.is_untrimmed(column)),
            "n_chars": F.coalesce(F.sum(F.length(column)), F.lit(0)),
        }

    return summarize_columns(df, build_text_metrics)


def summarize_columns(
    df: DataFrame, build_metrics: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and the ``build_metrics`` aggregates per ``column_name``, in a single pass."""
    n_rows = F.count("*").alias("n_rows")
    summaries = (
        F.struct(
            F.lit(column).alias("column_name"),
            n_rows,
            F.count_if(F.isnull(column)).alias("n_null"),
            *(metric.alias(name) for name, metric in build_metrics(column).items()),
        )
        for column in df.columns
    )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def with_digits(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Return rows where ``column`` is not null, with its digits extracted into ``output_column``."""
    return df.filter(F.isnotnull(column)).withColumn(output_column, text.digits(column))


def with_age(df: DataFrame, birth_column: str, as_of: datetime.date) -> DataFrame:
    """Return rows with a non-null birth date, adding ``age`` in completed years."""
    return df.filter(F.isnotnull(birth_column)).withColumn(
        "age", dates.full_years_between(birth_column, as_of)
    )
