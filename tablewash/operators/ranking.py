"""Sort, number and select top-N rows without moving a whole table into a single partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.literals import array_literal
from tablewash.functions.text import ColumnOrName
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1

_BUCKETS_PER_TOP_ROW = 8


def sort_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort all rows.

    ``orderBy`` sends all rows with equal sort keys to one task, which can cause skew. Breaking ties by
    input partition id spreads them out and, unlike a random salt, is deterministic across task retries.
    """
    return (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )


def assign_ids(
    df: DataFrame, output_column: str, order: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Sort the rows and prepend consecutive ids as ``output_column``.

    The sorted rows are checkpointed because range partition boundaries are sampled and would differ between
    evaluations. Each id is the row's index within its partition, offset by ``start`` and the sizes of the
    preceding partitions, so only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(sort_rows(df, order))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(
        list(itertools.accumulate(preceding_sizes, initial=start)), "long"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return sorted_df.select(
        (F.get(offsets, F.spark_partition_id()) + row_index).alias(output_column), "*"
    )


def running_total(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
    band_rows: int = 100_000,
) -> DataFrame:
    """Add the per-group cumulative sum of a non-null column, including the current row, as ``output_column``.

    A single window would shuffle an entire group to one task. Instead, sorted rows are split into buckets of
    ``band_rows``, and the running total within each bucket is offset by the group's preceding bucket totals.
    """
    bucketed = assign_ids(df, "_number", [*group_by, *order]).withColumn(
        "_band", F.floor(F.col("_number") / band_rows)
    )
    keys = [*group_by, "_band"]
    totals = bucketed.groupBy(*keys).agg(F.sum(column).alias("_total"))
    offset = F.sum("_total").over(
        Window.partitionBy(*group_by).orderBy("_band")
    ) - F.col("_total")
    partial_sums = bucketed.withColumn(
        output_column, F.sum(column).over(Window.partitionBy(*keys).orderBy("_number"))
    )
    joined = lookup_join(
        partial_sums,
        totals.select(*keys, offset.alias("_before")),
        keys,
        "inner",
        nulls_match=True,
    )
    return joined.withColumn(
        output_column, F.col(output_column) + F.col("_before")
    ).drop("_number", "_band", "_before")


def sort_non_null_rows(
    df: DataFrame, id_column: str, column: str, *, descending: bool
) -> DataFrame:
    """Return rows where ``column`` is not null, sorted by that column with ties broken by id."""
    return sort_rows(
        df.filter(F.isnotnull(column)), [_direction(column, descending), id_column]
    )


def top_rows(
    df: DataFrame, id_column: str, column: str, n: int, *, descending: bool
) -> DataFrame:
    """Return the first ``n`` distinct rows of ``sort_non_null_rows``, numbered from 1 in ``position``.

    Deduplicating would shuffle the whole table, so a cheap pass computes a cutoff first. Ids are hashed into
    a few buckets; at least ``n`` distinct ids reach the ``n``-th best of the per-bucket best values, so rows
    beyond it cannot be in the top ``n``. With fewer than ``n`` non-empty buckets, the cutoff is the worst
    value overall.
    """
    value = F.col(column)
    best, worst = (F.max, F.min) if descending else (F.min, F.max)
    cutoff = (
        df.filter(value.isNotNull())
        .groupBy(F.pmod(F.xxhash64(id_column), n * _BUCKETS_PER_TOP_ROW))
        .agg(best(column).alias("_best"), worst(column).alias("_worst"))
        .orderBy(_direction("_best", descending))
        .limit(n)
        .agg(F.when(F.count("*") == n, worst("_best")).otherwise(worst("_worst")))
        .scalar()
    )
    order = [_direction(column, descending), id_column]
    top_n = (
        df.filter(value >= cutoff if descending else value <= cutoff)
        .distinct()
        .orderBy(*order)
        .limit(n)
    )
    return top_n.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def sample_violations(df: DataFrame, id_column: str, rule: Column, n: int) -> DataFrame:
    """Return a deterministic sample of rule violations: the ``n`` distinct rows with the lowest ids."""
    return top_rows(df.filter(rule), id_column, id_column, n, descending=False).drop(
        "position"
    )


def _direction(column: str, descending: bool) -> Column:
    return F.desc(column) if descending else F.asc(column)
