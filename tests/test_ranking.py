import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewash.jobs import duplicate_orders, profiles
from tablewash.operators import ranking
from tests.support import rows


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_assigned_ids_are_consecutive_and_ordered_across_partitions(frame):
    values = random.Random(1).choices(range(-50, 50), k=500)
    result_df = ranking.assign_ids(
        frame("value int", values).repartition(5), "id", ["value"], start=2**40
    )
    assert rows(result_df) == list(enumerate(sorted(values), 2**40))


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("n_ids", [0, 4, 11, 400])
def test_top_rows_match_full_sort_of_distinct_rows(frame, n_ids, descending):
    rng = random.Random(n_ids)
    distinct_rows = [(row_id, rng.randrange(30)) for row_id in range(n_ids)]
    df = frame("id long, value int", [*distinct_rows * 3, (-1, None)])
    sorted_rows = sorted(
        distinct_rows, key=lambda row: (-row[1] if descending else row[1], row[0])
    )

    top_df = ranking.top_rows(df, "id", "value", 10, descending=descending)

    assert rows(top_df) == [
        (*row, position) for position, row in enumerate(sorted_rows[:10], 1)
    ]


@pytest.mark.parametrize(
    ("job", "sort_key"),
    [
        (profiles.price_outliers, lambda row: -row.unit_price),
        (profiles.customer_ages, lambda row: (-row.age, row.birth_date)),
        (profiles.lines_per_key, lambda row: -row.n_lines),
        (duplicate_orders.repeated_order_products, lambda row: -row.n_lines),
        (
            profiles.category_price_points,
            lambda row: [(value is None, value) for value in row],
        ),
    ],
)
def test_report_rows_are_sorted(spark, awkward_delivery, job, sort_key):
    keys = [sort_key(row) for row in job(spark, awkward_delivery).collect()]
    assert keys == sorted(keys)


def test_lines_by_price_is_sorted_across_part_files(spark, small_delivery, output_dir):
    profiles.lines_by_price(spark, small_delivery, output_dir)
    part_files = sorted(Path(output_dir, "lines_by_price.parquet").glob("part-*"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_running_totals_accumulate_across_bands(frame):
    values = [(i, None if i % 3 else 1, i % 7) for i in range(200)]
    result_df = ranking.running_total(
        frame("id long, key int, n int", values),
        "n",
        ["key"],
        ["id"],
        "sum",
        band_rows=16,
    )
    expected = [
        (*row, sum(n for _, key, n in values[: row[0] + 1] if key == row[1]))
        for row in values
    ]
    assert rows(result_df.orderBy("id")) == expected
