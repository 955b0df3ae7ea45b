"""Tests that evaluate the models on held-out rows."""

import itertools
import math
import random
import statistics
import string
from datetime import date

import pytest
from pyspark.sql import functions as F
from tablewash.models import categories, linkage, prices
from tablewash.plans.conventions import CATEGORIES
from tablewash.sources.delivery import read_table
from tests.support import reference_components, edit_distance, make_records, rows, sql


@pytest.mark.parametrize(
    ("model", "label", "values", "prediction"),
    [
        (categories.suggest_categories, "category", ["Sport", "Uroda"], "confidence"),
        (prices.expected_prices, "unit_price", [50, 90], "expected_price"),
    ],
)
def test_label_affects_other_predictions_without_leaking_into_its_own(
    spark, small_delivery, model, label, values, prediction
):
    products = read_table(spark, small_delivery, "raw_products")
    target_id = products.filter("unit_cost BETWEEN 30 AND 60").first().product_id

    def predict_with_label(value):
        relabelled = products.withColumn(
            label,
            F.when(F.col("product_id") == target_id, value).otherwise(F.col(label)),
        )
        return dict(rows(model(relabelled).select("product_id", prediction)))

    first, second = map(predict_with_label, values)
    assert first[target_id] == pytest.approx(second[target_id], rel=1e-9)
    assert first != pytest.approx(second, rel=1e-9)


@pytest.mark.parametrize("n_labelled", [0, 1, 2])
def test_prediction_is_null_only_without_training_data(spark, deliver, n_labelled):
    labelled = make_records(
        "product_id category unit_price", [(i, "Sport", 10) for i in range(n_labelled)]
    )
    products = read_table(
        spark, deliver(raw_products=[*labelled, {"product_id": 9}]), "raw_products"
    )
    has_training_data = {9: n_labelled > 0} | dict.fromkeys(
        range(n_labelled), n_labelled > 1
    )

    predicted_categories = dict(
        rows(
            categories.suggest_categories(products).select(
                "product_id", "suggested_category"
            )
        )
    )
    predicted_prices = dict(
        rows(prices.expected_prices(products).select("product_id", "expected_price"))
    )

    assert predicted_categories == {
        product_id: "Sport" if has_data else None
        for product_id, has_data in has_training_data.items()
    }
    assert predicted_prices == {
        product_id: pytest.approx(10) if has_data else None
        for product_id, has_data in has_training_data.items()
    }


def test_rare_brand_affects_predicted_price_despite_high_cardinality(spark, deliver):
    common = [(i, f"brand {i % 3000}", 10) for i in range(36_000)]
    rare = [(-i, "rarity", 100) for i in range(1, 10)]
    data_dir = deliver(
        raw_products=make_records(
            "product_id brand unit_price", [*common, *rare, (-99, "Rarity", None)]
        )
    )

    estimates = prices.expected_prices(read_table(spark, data_dir, "raw_products"))

    price_ranges = estimates.groupBy(F.col("product_id") < 0).agg(
        F.min("expected_price"), F.max("expected_price")
    )
    (_, _, max_common_price), (_, min_rare_price, _) = sorted(rows(price_ranges))
    assert max_common_price < 10.1 and min_rare_price > 25


def score_pairs(spark, deliver, accounts):
    """Return the match probability of each candidate ID pair for the given synthetic accounts."""
    data_dir = deliver(
        raw_customers=make_records(
            "customer_id first_name last_name phone birth_date postal_code", accounts
        )
    )
    pairs = linkage.score_account_pairs(read_table(spark, data_dir, "raw_customers"))
    return {frozenset(pair[:2]): pair.match_probability for pair in pairs.collect()}


def test_candidate_pairs_match_brute_force_regardless_of_ids(spark, deliver):
    field_values = (
        ["j", "janek", "katarzyna", "katarzzyna", None],
        ["nowak", "nowakk", "nowak-kowalska", "kowalska", None],
        ["500100200", "500100201", "500100202", None],
        [date(1980, 1, 1), date(1990, 1, 1), None],
        ["00-001", "00-002", None],
    )
    household = [
        ("jan", "nowak", "600100200", None, "11-111"),
        ("katarzyna", "nowak", "600100200", None, "22-222"),
        ("katarzzyna", "nowak", "600100200", None, "22-222"),
    ]
    people = dict(
        enumerate(
            [
                *household,
                *random.Random(1).sample(list(itertools.product(*field_values)), 120),
            ],
            start=1,
        )
    )

    def is_candidate(a, b):
        field_matches = [
            left is not None and left == right for left, right in zip(a, b, strict=True)
        ]
        fuzzy_match = (
            None not in (*a[:2], *b[:2])
            and edit_distance(" ".join(a[:2]), " ".join(b[:2])) <= 2
        )
        prefix_match = (
            None not in (*a[:2], *b[:2])
            and (a[0][0], a[1][:4]) == (b[0][0], b[1][:4])
            and any(field_matches[:2])
        )
        return (
            sum(field_matches) >= 3
            or (fuzzy_match and any(field_matches[2:]))
            or (prefix_match and field_matches[3])
        )

    scores = score_pairs(spark, deliver, [(i, *person) for i, person in people.items()])
    renumbered_scores = score_pairs(
        spark, deliver, [(-i, *person) for i, person in people.items()]
    )

    pairs = itertools.combinations(people, 2)
    assert scores.keys() == {
        frozenset((a, b)) for a, b in pairs if is_candidate(people[a], people[b])
    }
    assert frozenset((2, 3)) in scores
    assert {
        frozenset(-i for i in pair): score for pair, score in renumbered_scores.items()
    } == pytest.approx(scores)


def test_skew_from_placeholder_phone_or_duplicate_profile_avoids_quadratic_pairs(
    spark, deliver
):
    rng, group_size = random.Random(1), 2000

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    people = [
        (random_name(), random_name(), phone, None, None)
        for phone in ("000000000", None)
        for _ in range(group_size)
    ]
    people += [("ola", "nikt", "500100200", None, None)] * group_size
    pairs = score_pairs(
        spark, deliver, [(i, *person) for i, person in enumerate(people)]
    )

    assert len(pairs) == group_size - 1
    assert reference_components(pairs)[2 * group_size] == set(
        range(2 * group_size, 3 * group_size)
    )
