"""Single-pass approximate statistics with memory use independent of table size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.profile import summarize_columns

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# The error of a tracked count is less than 3.5 / _MAX_TRACKED_VALUES of the total row count.
_MAX_TRACKED_VALUES = 10_000

# Top-k sketches are large, so they are merged in two levels rather than in a single task.
_SKETCHES_PER_MERGE = 500

# A quantile's rank error is at most 1 / _RANK_ACCURACY of the group size.
_RANK_ACCURACY = 10_000


def approx_group_quartiles(
    df: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the exact ``n_values`` and approximate ``q1`` and ``q3`` for each group with a non-null value.

    The quartiles are actual values from the group, not interpolated.
    """
    quartiles = F.percentile_approx(column, [0.25, 0.75], _RANK_ACCURACY)
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_values"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``n_rows`` and ``n_null`` and an approximate ``n_distinct`` per ``column_name``."""
    return summarize_columns(
        df, lambda column: {"n_distinct": _approx_distinct(column)}
    )


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``value`` that accounts for roughly ``min_share`` or more of a column's non-null rows.

    ``n_rows`` estimates its count to within 0.035% of ``n_total``, the exact number of non-null rows.
    """
    max_tracked = F.lit(_MAX_TRACKED_VALUES)
    max_frequent_values = math.ceil(1 / min_share)
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), max_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(2 * max_frequent_values)
    )
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: an ungrouped merge fails in Spark when a partition has no sketch.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n").alias("n_total"))
        .select(F.inline("top").alias("value", "n_rows"), "n_total")
        .filter(F.col("n_rows") >= F.col("n_total") * min_share)
    )


def sample_parquet_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table independently with probability ``fraction``.

    Rows are selected by a hash of their file name and row index. Unlike ``DataFrame.sample``, the same files
    and seed therefore give the same rows regardless of input splits. The first column is hashed as well,
    because file names repeat across the partitions of a partitioned table.
    """
    n_buckets = 1 << 32
    bucket = F.pmod(
        F.xxhash64(
            F.lit(seed), "_metadata.file_name", "_metadata.row_index", *df.columns[:1]
        ),
        n_buckets,
    )
    return df.filter(bucket < int(fraction * n_buckets))


def _approx_distinct(column: str) -> Column:
    # Hash the values first: the HLL sketch supports few types and ignores empty strings.
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))
