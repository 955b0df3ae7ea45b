"""Additive log-price model that estimates prices from cost, category, brand and name.

One estimate starts from the mean log price and another from the product's cost and the mean markup. Category,
brand and name-word effects are then fitted to the residuals in turn, and the two estimates are blended.
Each step is an aggregation and a join, so every term is used regardless of vocabulary size.

Priced products are split into folds, and each is estimated by models fitted on the other folds.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import ensure_min_partitions
from tablewash.plans.catalogue import unify_categories
from tablewash.sources.scratch import materialize

N_FOLDS = 3

# Pseudocount of zero-residual products added to each term, which shrinks the effects of rare terms towards zero.
SHRINKAGE = 3.0

# Number of passes used to fit name-word effects to the remaining residual.
NAME_PASSES = 2

# A price-to-cost ratio outside this range suggests a misplaced decimal point, so the row is heavily downweighted.
PLAUSIBLE_MARKUPS = (0.3, 8.0)
IMPLAUSIBLE_WEIGHT = 0.001

# Estimates are clamped to the range the price column can hold.
PRICE_RANGE = (0.01, 1e10)

_MODEL_KEY_COLUMNS = ["held_out_fold", "from_cost"]


def expected_prices(products: DataFrame) -> DataFrame:
    """Return each product's ``unit_price`` and ``expected_price`` (null only if no other product has a price)."""
    estimates = _add_effects(
        _replicate_per_model(_build_training_examples(products)), [], shrinkage=0.0
    )
    for column in ("category", "brand"):
        estimates = _add_effects(estimates, [column], SHRINKAGE)
    for _ in range(NAME_PASSES):
        estimates = _add_word_effects(estimates)

    held_out = _blend_estimates(estimates).filter(
        F.col("fold") == F.col("held_out_fold")
    )
    min_log_price, max_log_price = (F.lit(math.log(bound)) for bound in PRICE_RANGE)
    price = F.when(
        F.isnotnull("estimate"),
        F.exp(F.least(F.greatest("estimate", min_log_price), max_log_price)),
    )
    return held_out.select("product_id", "unit_price", price.alias("expected_price"))


def median_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the number of priced products evaluated (``n_held_out``) and the median absolute log error."""
    error = F.abs(F.log(F.try_divide("expected_price", "unit_price")))
    return estimates.agg(
        F.count(error).alias("n_held_out"),
        F.percentile_approx(error, 0.5).alias("median_error"),
    )


def _build_training_examples(products: DataFrame) -> DataFrame:
    """Return each product's ``label``, ``weight``, ``fold`` and feature columns."""
    log_price = F.log("unit_price")
    log_cost = F.log("unit_cost")
    is_plausible = (log_price - log_cost).between(*map(math.log, PLAUSIBLE_MARKUPS))
    return unify_categories(ensure_min_partitions(products)).select(
        "product_id",
        "unit_price",
        log_price.alias("label"),
        F.when(~is_plausible, IMPLAUSIBLE_WEIGHT).otherwise(1.0).alias("weight"),
        _assign_folds(products).alias("fold"),
        log_cost.alias("log_cost"),
        *(text.normalized(column).alias(column) for column in ("category", "brand")),
        text.words("product_name").alias("words"),
    )


def _assign_folds(products: DataFrame) -> Column:
    """Assign each product to a cross-validation fold.

    Retries with a new seed if multiple priced products all land in one fold, which would leave them no training
    data. Unpriced products go to the smallest fold, whose models have the most training data.
    """
    has_price = F.col("unit_price") > 0
    for seed in itertools.count():
        fold = F.pmod(F.xxhash64(F.lit(seed), "product_id"), N_FOLDS)
        counts_by_fold = dict(
            products.filter(has_price).groupBy(fold).count().collect()
        )
        fold_sizes = [counts_by_fold.get(fold_id, 0) for fold_id in range(N_FOLDS)]
        if sum(fold_sizes) < 2 or max(fold_sizes) < sum(fold_sizes):
            return F.when(has_price, fold).otherwise(fold_sizes.index(min(fold_sizes)))


def _replicate_per_model(examples: DataFrame) -> DataFrame:
    """Replicate rows for each fold's two models (with and without cost), masking ``label`` in the held-out fold."""
    replicated = examples.withColumn(
        "held_out_fold", F.explode(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)))
    )
    replicated = replicated.withColumn("from_cost", F.explode(F.lit([False, True])))
    label = F.when(F.col("fold") != F.col("held_out_fold"), F.col("label"))
    initial_estimate = F.when(F.col("from_cost"), F.col("log_cost")).otherwise(0.0)
    return replicated.withColumns(
        {"label": label, "estimate": initial_estimate}
    ).dropna(subset="estimate")


def _with_effects(
    df: DataFrame, feature_columns: list[str], shrinkage: float
) -> DataFrame:
    """Add an ``effect`` column: the regularized weighted mean residual of labelled rows with the same feature values."""
    weight = F.when(F.isnotnull("label"), F.col("weight")).otherwise(0.0)
    residual = F.coalesce(F.col("label") - F.col("estimate"), F.lit(0.0))
    effect = F.try_divide(F.sum(weight * residual), F.sum(weight) + shrinkage)
    keys = [*_MODEL_KEY_COLUMNS, *feature_columns]
    return lookup_join(
        df, df.groupBy(*keys).agg(effect.alias("effect")), keys, nulls_match=True
    )


def _add_effects(
    estimates: DataFrame, feature_columns: list[str], shrinkage: float
) -> DataFrame:
    return _shift_estimates(
        _with_effects(estimates, feature_columns, shrinkage), F.col("effect")
    )


def _add_word_effects(estimates: DataFrame) -> DataFrame:
    word_effects = _with_effects(
        estimates.withColumn("word", F.explode("words")), ["word"], SHRINKAGE
    )
    product_effects = word_effects.groupBy(*_MODEL_KEY_COLUMNS, "product_id").agg(
        F.avg("effect").alias("effect")
    )
    return _shift_estimates(
        estimates.join(product_effects, [*_MODEL_KEY_COLUMNS, "product_id"], "left"),
        F.coalesce("effect", F.lit(0.0)),
    )


def _blend_estimates(estimates: DataFrame) -> DataFrame:
    """Blend the estimates with and without cost per product and held-out fold, using a least-squares weight."""

    def get_estimate(from_cost: bool) -> Column:
        return F.max(F.when(F.col("from_cost") == from_cost, F.col("estimate")))

    paired_estimates = estimates.groupBy(
        "held_out_fold", "product_id", "unit_price", "fold", "label", "weight"
    ).agg(
        get_estimate(False).alias("estimate"),
        (get_estimate(True) - get_estimate(False)).alias("gap"),
    )
    gap = F.col("gap")
    weight = F.when(F.isnotnull("label"), F.col("weight"))
    blend_weight = F.try_divide(
        F.sum(weight * gap * (F.col("label") - F.col("estimate"))),
        F.sum(weight * gap * gap),
    )
    fold_blend_weights = paired_estimates.groupBy("held_out_fold").agg(
        F.greatest(F.least(blend_weight, F.lit(1.0)), F.lit(0.0)).alias("share")
    )
    shift = F.coalesce(F.col("share") * gap, F.lit(0.0))
    return lookup_join(
        paired_estimates, fold_blend_weights, "held_out_fold"
    ).withColumn("estimate", F.col("estimate") + shift)


def _shift_estimates(estimates: DataFrame, shift: Column) -> DataFrame:
    return materialize(
        estimates.withColumn("estimate", F.col("estimate") + shift).drop("effect"),
        "price_estimates",
    )
