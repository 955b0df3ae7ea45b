"""Test streaming jobs across failures, redeliveries and multiple micro-batches. Email addresses are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewash.sources.schemas import DELIVERED_TABLES
from tablewash.sources.scratch import get_checkpoint_dir
from tablewash.streaming.orders import DedupOrders, PriceAlerts, RouteOrderItems
from tablewash.streaming.running_table import IncrementalTable
from tablewash.streaming.signups import DuplicateSignups, SignupQuality
from tests.support import assert_rows, files, make_records, rows


@pytest.fixture
def receive(tmp_path):
    """Return a helper that writes any given rows to a new input file and runs the job on all available data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, columns="", values=(), modified_at=None):
        if values:
            path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            schema = to_arrow_schema(DELIVERED_TABLES[job.feed])
            pq.write_table(
                pa.Table.from_pylist(make_records(columns, values), schema), path
            )
            if modified_at:
                os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        job.catch_up(str(input_dir))

    return write_and_process


def crash_before_commit(job):
    """Patch and return the job so that it fails after writing a batch but before committing it."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("lost the cluster")

    job.process = process_and_fail
    return job


def test_dedup_prefers_late_arriving_lower_id_and_counts_replayed_batch_once(
    spark, empty_delivery, output_dir, receive
):
    def make_job():
        return DedupOrders(spark, empty_delivery, output_dir)

    columns = "order_id customer_id order_date"
    receive(make_job(), columns, [(5, 1, "day"), (5, 1, "day"), (8, None, None)])
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        receive(
            crash_before_commit(make_job()),
            columns,
            [(5, 1, "day"), (3, 1, "day"), (9, None, None)],
        )
    receive(make_job())

    assert_rows(make_job().result().select("order_id", "n_orders"), [(3, 2), (8, 2)])


def test_routing_preserves_duplicate_lines_and_is_idempotent_on_replay(
    spark, deliver, output_dir, receive
):
    data_dir = deliver(raw_products=[{"product_id": 7}])
    lines = [(1, 7, 2), (1, 7, 2), (2, 8, -3)]
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        receive(
            crash_before_commit(RouteOrderItems(spark, data_dir, output_dir)),
            "order_item_id product_id quantity",
            lines,
        )
    receive(job := RouteOrderItems(spark, data_dir, output_dir))

    routed_df = job.result().select("destination", "product_id", "quantity")
    assert_rows(
        routed_df, [("order_items", 7, 2), ("order_items", 7, 2), ("returns", -1, 3)]
    )


def test_routing_materializes_catalogue_once_per_version_not_per_batch(
    spark, deliver, output_dir, receive
):
    old_dir, new_dir = (
        deliver(raw_products=[{"product_id": product_id}]) for product_id in (7, 8)
    )
    checkpoint_files = files(get_checkpoint_dir(spark).removeprefix("file:"))

    for item_id, data_dir in enumerate((old_dir, old_dir, new_dir)):
        receive(
            job := RouteOrderItems(spark, data_dir, output_dir),
            "order_item_id product_id",
            [(item_id, 8)],
        )

    assert_rows(
        job.result().select("order_item_id", "product_id"), [(0, -1), (1, -1), (2, 8)]
    )
    assert len(list(Path(output_dir).glob("product_ids_*"))) == 2
    assert (
        files(get_checkpoint_dir(spark).removeprefix("file:")).keys()
        <= checkpoint_files.keys()
    )


def test_state_store_holds_only_ids_and_batches_run_with_aqe(
    spark, empty_delivery, output_dir, receive
):
    job = DedupOrders(spark, empty_delivery, output_dir)
    observed = []
    aqe_key = "spark.sql.adaptive.enabled"
    job.process = lambda batch_df, _: observed.append(
        (batch_df.count(), batch_df.sparkSession.conf.get(aqe_key))
    )

    receive(job, "order_id order_status", [(5, "Sent")] * 3 + [(6, "Sent")])

    state_df = spark.read.load(f"{output_dir}/_checkpoint", "statestore")
    assert_rows(state_df.select("key.*", F.to_json("value")), [(5, "{}"), (6, "{}")])
    assert observed == [(2, "true")]


def test_restart_fails_when_checkpoint_is_lost_after_first_batch(
    spark, empty_delivery, output_dir, tmp_path, receive
):
    job = RouteOrderItems(spark, empty_delivery, output_dir)
    receive(job, "order_item_id", [(1,)])
    Path(output_dir, "_checkpoint").rename(tmp_path / "mislaid")

    with pytest.raises(StreamingQueryException, match="written by another stream"):
        receive(job, "order_item_id", [(2,)])

    assert rows(job.result().select("order_item_id")) == [1]


def test_late_arriving_event_updates_earliest_signup(spark, empty_delivery, receive):
    job = DuplicateSignups(spark, empty_delivery)
    earliest_ts = datetime(2020, 1, 1)
    columns = "customer_id email signed_up_at"
    receive(job, columns, [(1, "a@x", None), (2, "a@x", datetime(2026, 8, 1))])
    receive(
        job,
        columns,
        [(3, " A@x", earliest_ts), (1, "a@x", None), (4, " ", earliest_ts)],
        modified_at=earliest_ts,
    )

    assert rows(job.result()) == [("a@x", 3, earliest_ts, 3)]


def test_hourly_buckets_use_local_time_and_null_timestamps_are_quarantined(
    spark, empty_delivery, receive, configure
):
    configure({"spark.sql.session.timeZone": "Europe/Warsaw"})
    job = SignupQuality(spark, empty_delivery)
    dst_gap_ts = datetime(2026, 3, 29, 2, 30)

    receive(job, "customer_id signed_up_at", [(1, dst_gap_ts), (2, None), (2, None)])

    assert rows(job.result()) == [(datetime(2026, 3, 29, 2), None, 1, 1, 1, 0)]
    assert rows(job.table("untimed_quarantine").read().select("customer_id")) == [2]


def test_outlier_bounds_stay_fixed_when_catalogue_changes_between_runs(
    spark, deliver, output_dir, receive
):
    for catalogue_price in (10, 500):
        data_dir = deliver(
            raw_products=[
                {"product_id": 7, "category": "sport", "unit_price": catalogue_price}
            ]
        )
        job = PriceAlerts(spark, data_dir, output_dir)
        receive(
            job,
            "order_item_id product_id unit_price_at_order",
            [(1, 7, 10), (2, 7, 500)],
        )

    assert rows(job.result()) == [(7, "Sport", 0, 2, 500, 500)]


def test_streaming_query_applies_state_store_config_without_modifying_session(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    data_dir = deliver(raw_orders=[{"order_id": 1}])
    job = DedupOrders(spark, data_dir)
    query = job.start(str(tmp_path), interval="100 milliseconds", partitions=3)
    try:
        os.link(job.delivery.path("raw_orders"), tmp_path / "orders.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert spark.conf.getAll == original_conf
    assert rows(job.result().select("order_id")) == [1]


def test_incremental_table_compaction_preserves_rows(spark, frame, output_dir):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, output_dir, merge, batches_per_fold=2)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        table.write(frame("key int, n long", [(1, 10**batch_id)]), batch_id)
        assert rows(table.read()) == [(1, int("1" * (batch_id + 1)))]

    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "3.parquet",
        "5.parquet",
        "6.parquet",
    }
    assert len(list(Path(output_dir).glob("*.parquet"))) == 3


def test_stream_cannot_overwrite_earlier_batches_after_checkpoint_loss(
    spark, frame, output_dir
):
    table = IncrementalTable(spark, output_dir)
    batch_df = frame("n int", [1])
    table.write(batch_df, 0)
    table.write(batch_df, 1)
    with pytest.raises(FileExistsError, match="ahead of batch 0"):
        table.write(batch_df, 0)
