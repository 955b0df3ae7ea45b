"""Naive Bayes classifier that predicts product categories from names and brands.

The model is a table of term counts per category, built and applied with one aggregation and one join, so
the vocabulary scales with the catalogue. Subtracting a product's own contribution from the counts gives
exactly the model trained on all other products, providing leave-one-out predictions at no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.models.features import product_terms
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import ensure_min_partitions
from tablewash.plans.catalogue import unify_categories
from tablewash.plans.conventions import CATEGORIES

# Pseudocount, in products, used to smooth each term's counts towards the category priors.
SMOOTHING = 1.0


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``known_category`` (null if invalid), ``suggested_category`` and ``confidence``."""
    known_category = F.when(F.col("category").isin(*CATEGORIES), F.col("category"))
    features = unify_categories(ensure_min_partitions(products)).select(
        "product_id",
        known_category.alias("known_category"),
        product_terms("brand").alias("terms"),
    )
    category_counts = dict(
        features.dropna(subset="known_category")
        .groupBy("known_category")
        .count()
        .collect()
    )
    n_other_products = sum(category_counts.values()) - F.isnotnull(
        "known_category"
    ).cast("long")
    one_hot = {
        name: F.equal_null("known_category", F.lit(name)).cast("long")
        for name in CATEGORIES
    }
    priors = {
        name: (category_counts.get(name, 0) + 1 - one_hot[name])
        / (n_other_products + len(CATEGORIES))
        for name in CATEGORIES
    }

    def score_category(category: str) -> Column:
        leave_one_out_count = F.coalesce(F.col(category) - one_hot[category], F.lit(0))
        return F.log(priors[category]) + F.sum(
            F.log1p(leave_one_out_count / (SMOOTHING * priors[category]))
        )

    exploded_terms = features.select(
        "product_id", "known_category", F.explode_outer("terms").alias("term")
    )
    term_counts = exploded_terms.groupBy("term").agg(
        *(F.sum(one_hot[name]).alias(name) for name in CATEGORIES)
    )
    per_product = lookup_join(exploded_terms, term_counts, "term").groupBy(
        "product_id", "known_category"
    )
    scored = per_product.agg(*(score_category(name).alias(name) for name in CATEGORIES))

    best_category = F.greatest(
        *(
            F.struct(F.col(name).alias("score"), F.lit(name).alias("name"))
            for name in CATEGORIES
        )
    )
    softmax_denominator = sum(
        F.exp(F.col(name) - F.col("best.score")) for name in CATEGORIES
    )
    return scored.withColumn(
        "best", F.when(n_other_products > 0, best_category)
    ).select(
        "product_id",
        "known_category",
        F.col("best.name").alias("suggested_category"),
        (1 / softmax_denominator).alias("confidence"),
    )


def accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled products evaluated (``n_held_out``) and the ``accuracy``."""
    is_correct = F.col("suggested_category") == F.col("known_category")
    return suggestions.agg(
        F.count(is_correct).alias("n_held_out"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
