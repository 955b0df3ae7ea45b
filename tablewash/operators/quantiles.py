"""Compute exact quantiles and outliers per group, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory and uses floating-point
arithmetic, so a value exactly on an IQR fence can be misclassified. These operators avoid both problems.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
FENCE_FACTOR = Decimal("1.5")


def group_quantiles(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    probabilities: Mapping[str, Decimal],
    *,
    weight: str | None = None,
    band_width: float = 1000,
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of each group's non-null values, using linear interpolation.

    Integers and decimals give exact decimal results. ``weight`` names a column holding the number of rows
    that each row represents.

    Rows are first counted per value. Each value's position comes from a two-level cumulative count:
    over buckets of ``band_width`` within a group, and over distinct values within a bucket. For amounts with
    cent precision, a default bucket holds at most 100,000 values, so neither window grows with the row count.
    """
    frequency = (
        F.sum(F.when(F.isnotnull(column), F.col(weight)).otherwise(0))
        if weight
        else F.count(column)
    )
    counts = df.groupBy(*group_by, column).agg(frequency.alias("_n"))
    counts = counts.withColumn(
        "_band", F.floor(F.col(column).cast("double") / band_width)
    )

    group_window = Window.partitionBy(*group_by)
    buckets = counts.groupBy(*group_by, "_band").agg(F.sum("_n").alias("_n"))
    buckets = buckets.select(
        *group_by,
        "_band",
        (F.sum("_n").over(group_window.orderBy("_band")) - F.col("_n")).alias(
            "_before_band"
        ),
        F.sum("_n").over(group_window).alias("n_values"),
    )
    running_count = F.sum("_n").over(
        Window.partitionBy(*group_by, "_band").orderBy(column)
    )
    joined = lookup_join(
        counts.withColumn("_through", running_count),
        buckets,
        [*group_by, "_band"],
        "inner",
        nulls_match=True,
    )

    end = F.col("_before_band") + F.col("_through")
    quantiles = [
        F.sum(
            F.col(column) * _interpolation_weight(end - F.col("_n"), end, probability)
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return joined.groupBy(*group_by, "n_values").agg(*quantiles)


def group_quartiles(
    df: DataFrame, column: str, group_by: Sequence[str], factor: Decimal = FENCE_FACTOR
) -> DataFrame:
    """Compute each group's ``n_values``, ``q1``, ``q3`` and the fences ``factor`` IQRs beyond the quartiles."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * factor
    quartiles = group_quantiles(df, column, group_by, QUARTILES)
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def with_fences(
    df: DataFrame, column: str, group_by: Sequence[str], factor: Decimal = FENCE_FACTOR
) -> DataFrame:
    """Add each group's ``lower_fence`` and ``upper_fence``, dropping rows with a null group key."""
    fences = group_quartiles(df, column, group_by, factor).select(
        *group_by, "lower_fence", "upper_fence"
    )
    return lookup_join(df, materialize(fences, "fences"), group_by, "inner")


def find_iqr_outliers(
    df: DataFrame, column: str, group_by: Sequence[str], factor: Decimal = FENCE_FACTOR
) -> DataFrame:
    """Return rows strictly outside their group's fences. Rows with a null value or group key are never outliers."""
    joined = with_fences(df, column, group_by, factor)
    return joined.filter(
        ~F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))
    ).select(*df.columns)


def _interpolation_weight(start: Column, end: Column, probability: Decimal) -> Column:
    """Return the interpolation weight of the value at zero-based sorted positions ``[start, end)``.

    Interpolating at position p averages the values over the interval from p to p + 1, so the weight is the
    overlap with that interval.
    """
    position = (F.col("n_values") - 1) * probability
    overlap = F.least(position + 1, end) - F.greatest(position, start)
    scale = -probability.as_tuple().exponent
    return F.when(overlap > 0, overlap).cast(f"decimal({scale + 1},{scale})")
