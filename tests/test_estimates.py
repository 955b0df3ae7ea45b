"""Tests that each estimate is within its stated error bound of the exact value."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tablewash.jobs import estimates
from tablewash.sources.schemas import RAW_TABLES
from tablewash.statements import statement
from tests.support import assert_rows, rows, sql, read_parquet_rows


@pytest.fixture(params=["medium_delivery", "awkward_delivery", "empty_delivery"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quartiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = {}
    for product in sql(data_dir, statement("unified_products")).to_pylist():
        if product["unit_price"] is not None:
            prices.setdefault(product["category"], []).append(product["unit_price"])

    actual = estimates.approx_category_quartiles(spark, data_dir).collect()

    assert {row.category: row.n_prices for row in actual} == {
        name: len(group) for name, group in prices.items()
    }
    for row in actual:
        sorted_prices, tolerance = (
            sorted(prices[row.category]),
            0.001 * row.n_prices + 1,
        )
        for quartile, fraction in ((row.q1, 0.25), (row.q3, 0.75)):
            ranks = range(
                bisect_left(sorted_prices, quartile) + 1,
                bisect_right(sorted_prices, quartile) + 1,
            )
            assert any(
                abs(rank - fraction * row.n_prices) <= tolerance for rank in ranks
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    tables = {name: read_parquet_rows(data_dir, name) for name in RAW_TABLES}

    actual = rows(estimates.approx_distinct_counts(spark, data_dir))

    assert len(actual) == sum(map(len, RAW_TABLES.values()))
    for table, column, n_rows, n_null, n_distinct in actual:
        values = [row[column] for row in tables[table]]
        assert (n_rows, n_null) == (len(values), values.count(None))
        assert n_distinct == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_reports_all_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    actual = estimates.approx_frequent_keys(spark, data_dir).collect()

    columns = {
        "raw_order_items": "product_id",
        "raw_orders": "customer_id",
        "raw_customers": "email",
    }
    for table, column in columns.items():
        values = (row[column] for row in read_parquet_rows(data_dir, table))
        exact_counts = Counter(
            str(value).strip(" ").lower() for value in values if value is not None
        )
        reported = {row.key_value: row for row in actual if row.column_name == column}
        assert {
            key
            for key, count in exact_counts.items()
            if count >= 0.005 * exact_counts.total()
        } <= reported.keys()
        for key, row in reported.items():
            assert row.n_total == exact_counts.total()
            assert exact_counts[key] >= 0.004 * row.n_total
            assert abs(row.n_rows - exact_counts[key]) <= 0.001 * row.n_total


def test_sampled_rates_are_within_five_standard_errors(spark, data_dir):
    order_items = read_parquet_rows(data_dir, "raw_order_items")
    product_ids = {
        row["product_id"] for row in read_parquet_rows(data_dir, "raw_products")
    }
    rules = {
        "quantity_negative": lambda item: (item["quantity"] or 0) < 0,
        "price_missing": lambda item: item["unit_price_at_order"] is None,
        "price_not_positive": lambda item: item["unit_price_at_order"] is not None
        and item["unit_price_at_order"] <= 0,
        "product_orphan": lambda item: item["product_id"] not in product_ids,
    }

    actual = rows(estimates.sampled_violation_rates(spark, data_dir))

    assert sorted(rule for rule, *_ in actual) == sorted(rules)
    for rule, n_rows, n_sampled, rate in actual:
        assert n_rows == len(order_items)
        assert abs(n_sampled - n_rows / 10) <= 1.5 * math.sqrt(n_rows)
        if order_items:
            exact_rate = sum(map(rules[rule], order_items)) / n_rows
            assert abs(rate - exact_rate) <= 5 * math.sqrt(
                exact_rate * (1 - exact_rate) / n_sampled
            )
        else:
            assert rate is None


def test_sample_depends_on_seed_but_not_on_input_partitioning(
    spark, medium_delivery, configure
):
    baseline = rows(estimates.sampled_violation_rates(spark, medium_delivery, seed=1))
    assert set(
        rows(estimates.sampled_violation_rates(spark, medium_delivery, seed=2))
    ) != set(baseline)
    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    assert_rows(
        estimates.sampled_violation_rates(spark, medium_delivery, seed=1), baseline
    )
