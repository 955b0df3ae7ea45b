"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Every document starts with a sampling rate of 1. Among the rates that meet each source's target word count, those
that minimise relative entropy to the initial rates are ``min(max_copies, exp(tilt * size))``, with one exponential
tilt per source. The tilts minimise the convex dual, whose gradient is the sampled word count minus the target.
They are solved with Newton's method, using one aggregation per step, and the rates are then rounded to integer
copy counts.

Sources are never collected to the driver, so high-cardinality sources such as web hosts are supported.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.functions.literals import array_literal
from tablewash.llm.documents import (
    WORD_PATTERN,
    document_key,
    repeat_rows,
    replicate_documents,
)
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import assign_ids
from tablewash.sources.scratch import materialize

# Approximate number of documents per rounding group within a source.
DOCUMENTS_PER_GROUP = 2000

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-5

# At this tilt, the rate of every document with at least one word underflows to zero in double precision.
_ZERO_TARGET_TILT = -1000.0


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight, where omitted sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. The word budget is ``volume`` times the total word count and
    is allocated by weight. No document is sampled more than ``max_copies`` times; any resulting shortfall in a
    source is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights and a volume of at least 0, and max_copies of at least 1"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each row is sampled. The plan is independent of row order and partitioning.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (sampled words), the sampling ``rate`` and the rounded number of ``copies``. Null is treated as its own source.
    Text that is null or has no words uses none of the budget and keeps one copy. Duplicate rows all count and split
    their copies evenly. Ids may be null and are only used to break ties. Other columns are ignored, and empty input
    produces an empty plan.
    """
    row_plan = repeat_rows(
        _plan(docs, config, id_column, text_column, source_column), "rows", "number"
    )
    copies = F.expr("copies div rows") + (
        F.col("number") < F.col("copies") % F.col("rows")
    ).cast("long")
    return row_plan.select(
        F.col("key.id").alias(id_column),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "rate",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` specifies, with all columns unchanged."""
    plan = _plan(docs, config, id_column, text_column, source_column)
    return replicate_documents(
        docs, document_key(id_column, text_column, source_column), plan
    )


def round_rates(sizes: np.ndarray, expected_copies: np.ndarray) -> np.ndarray:
    """Round expected copy counts up or down, preserving the total word count as closely as possible.

    ``sizes`` must be in descending order. Rounding error carries over to the next document, so the smallest
    documents absorb the remainder. The carried error decides the rounding direction, unless the remaining
    documents could not compensate for that choice.
    """
    copies = np.floor(expected_copies).astype(np.int64)
    residual_words = (expected_copies - copies) * sizes
    fractional_indices = np.flatnonzero(residual_words > 0)
    carry = 0.0
    remaining_budget = residual_words.sum()
    remaining_capacity = sizes[fractional_indices].sum()
    for index in fractional_indices:
        size = sizes[index]
        carry += residual_words[index]
        remaining_capacity -= size
        excess = max(size - remaining_budget, 0)
        shortfall = max(remaining_budget - remaining_capacity, 0)
        if excess < shortfall or (excess == shortfall and carry >= size / 2):
            copies[index] += 1
            carry -= size
            remaining_budget -= size
    return copies


def _plan(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Return the number of input ``rows`` and the total output ``copies`` for each ``key``."""
    doc_sizes = docs.select(
        document_key(id_column, text_column, source_column).alias("key"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    histogram = materialize(
        distinct_docs.groupBy("source", "size").agg(F.sum("rows").alias("rows")),
        "size-histogram",
    )
    tilts = _solve_tilts(
        histogram,
        _with_targets(_assign_source_weights(histogram, config), config),
        config.max_copies,
    )

    doc_rates = lookup_join(
        distinct_docs, tilts, "source", "inner", nulls_match=True
    ).select(
        *distinct_docs.columns,
        "source_size",
        "target",
        _sampling_rate(config.max_copies).alias("rate"),
        F.xxhash64("key").alias("draw"),
        F.pmod(F.xxhash64("key"), "groups").alias("group"),
    )
    schema = doc_rates.withColumn("copies", F.lit(None).cast("long")).schema
    return doc_rates.groupBy("source", "group").applyInArrow(_round_group, schema)


def _assign_source_weights(histogram: DataFrame, config: MixConfig) -> DataFrame:
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"),
        F.ceil(F.sum("rows") / DOCUMENTS_PER_GROUP).alias("groups"),
    )
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.equal_null("source", F.lit(name)), float(weight))
            for name, weight in config.weights.items()
        )
        return materialize(
            sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))), "sources"
        )
    indexed = assign_ids(sources, "place", [F.col("source").asc_nulls_last()], start=0)
    weight_array = array_literal([float(weight) for weight in config.weights], "double")
    return indexed.withColumn(
        "weight",
        F.get(weight_array, (F.col("place") % len(config.weights)).cast("int")),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign target word counts by water-filling, redistributing the shortfall of capped sources by weight."""
    capacity = config.max_copies * F.col("source_size").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * F.col("weight")
        remaining_budget = config.volume * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        updated = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if updated is None or updated <= words_per_weight * (1 + 1e-12):
            target = F.least(capacity, words_per_weight * F.col("weight"))
            return sources.select(
                "source", "source_size", "groups", target.alias("target")
            )
        words_per_weight = updated


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and add it to ``targets``.

    Each document has one source, so the dual's Hessian is diagonal. The cap on copies makes the gradient
    non-smooth, so the solver falls back to bisection when a Newton step would leave the bracketing interval.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    size = F.col("size")
    max_tilt = math.log(max_copies)
    initial_tilt = F.when(target == 0, _ZERO_TARGET_TILT).when(
        target >= max_copies * F.col("source_size"), max_tilt
    )
    bracket = {
        "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)),
        "high": F.lit(max_tilt),
    }
    duals = materialize(
        targets.withColumns({"tilt": initial_tilt.otherwise(0.0), **bracket}), "tilts"
    )

    words = F.col("rows") * size * _sampling_rate(max_copies)
    gradient = F.col("words") - target
    converged = F.abs(gradient) <= F.greatest(_TOLERANCE * target, F.lit(0.01))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        sums = (
            lookup_join(histogram, duals, "source", "inner", nulls_match=True)
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(
                F.sum(words).alias("words"),
                F.sum(F.when(tilt * size <= max_tilt, words * size)).alias("curvature"),
            )
        )
        duals = materialize(
            sums.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
            ),
            "tilts",
        )
        if duals.filter("NOT settled").isEmpty():
            return duals.select(*targets.columns, "tilt")
    raise DataQualityError(
        f"the mix did not reach its targets in {_MAX_NEWTON_STEPS} steps"
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return F.when(exponent < math.log(max_copies), F.exp(exponent)).otherwise(
        float(max_copies)
    )


def _round_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes, rates, row_counts = (
        group[name].to_numpy() for name in ("size", "rate", "rows")
    )
    return group.append_column(
        "copies", pa.array(round_rates(sizes, rates * row_counts))
    )
