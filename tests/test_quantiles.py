import random
import statistics
from decimal import Decimal

import pytest

from tablewash.operators import quantiles
from tests.support import assert_rows

PRICES_SCHEMA = "category string, price decimal(12,2)"


@pytest.mark.parametrize("band_width", [0.03, 1000])
def test_quartiles_are_exact_for_any_group_size_and_band_width(frame, band_width):
    rng = random.Random(2)
    groups = {
        str(n): [Decimal(rng.randint(-40, 90)) / 100 for _ in range(n)]
        for n in (2, 3, 4, 5, 6, 301)
    }
    prices = [
        (name, price) for name, group in groups.items() for price in [*group, None]
    ]
    df = frame(PRICES_SCHEMA, [*prices, ("unpriced", None), (None, Decimal(7))])
    expected = [
        (name, len(group), *statistics.quantiles(group, method="inclusive")[::2])
        for name, group in groups.items()
    ]

    result_df = quantiles.group_quantiles(
        df, "price", ["category"], quantiles.QUARTILES, band_width=band_width
    )

    assert_rows(result_df, [*expected, ("unpriced", 0, None, None), (None, 1, 7, 7)])


def test_weights_are_treated_as_frequencies(frame):
    df = frame(
        "cohort int, days int, n long", [(1, 1, 3), (1, 4, 2), (1, 9, 1), (1, None, 50)]
    )
    median = quantiles.group_quantiles(
        df, "days", ["cohort"], {"median": Decimal("0.5")}, weight="n"
    )
    assert_rows(median, [(1, 6, Decimal("2.5"))])


def test_iqr_outliers_exclude_boundary_values_and_null_groups(frame):
    max_prices = {"on": "0.70", "beyond": "0.71", None: "99.00"}
    prices = [
        (name, Decimal(price))
        for name in max_prices
        for price in ("0.10", "0.20", "0.30", "0.40", max_prices[name])
    ]
    assert_rows(
        quantiles.find_iqr_outliers(
            frame(PRICES_SCHEMA, prices), "price", ["category"]
        ),
        [("beyond", Decimal("0.71"))],
    )
