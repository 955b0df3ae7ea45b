"""End-to-end tests for the cleaning job: published outputs, validation failures and restart recovery."""

from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tablewash.errors import DataQualityError
from tablewash.jobs import incremental
from tablewash.jobs.shop_run import OUTPUTS, ShopRun, clean_shop, first_shop_run
from tablewash.plans import catalogue
from tablewash.session import RUN_DATE_ENV_VAR, today
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import OPTIONAL_TABLES, RAW_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    files,
    make_records,
    rows,
    read_parquet_rows,
    write_delivery,
)

FIRST_RUN_DATE = date(2030, 1, 2)
RETURNED_LINE = {"order_item_id": 8, "quantity": -2}


def test_run_publishes_all_outputs_without_modifying_input(
    spark, awkward_delivery, output_dir
):
    input_files = files(awkward_delivery)

    clean_shop(spark, awkward_delivery, output_dir)

    output = OutputFolder(spark, output_dir)
    assert output.names() == sorted(OUTPUTS)
    assert files(awkward_delivery) == input_files
    for name in ("customers", "orders", "order_items", "products", "inventory"):
        assert_matches_sql(
            output.read(name).toArrow(), f"clean_{name}", awkward_delivery
        )
    for name in ("customers_without_orders", "quality_report"):
        assert_matches_sql(output.read(name).toArrow(), name, awkward_delivery)
    raw_dates = {
        row["order_id"]: row["order_date"]
        for row in read_parquet_rows(awkward_delivery, "raw_orders")
    }
    null_date_ids = [
        row["order_id"]
        for row in read_parquet_rows(output_dir, "orders")
        if row["order_date"] is None
    ]
    quarantined = {
        row["order_id"]: row["order_date"]
        for row in read_parquet_rows(output_dir, "order_date_quarantine")
    }
    assert quarantined == {
        order_id: raw_dates[order_id]
        for order_id in null_date_ids
        if raw_dates[order_id] is not None
    }


def test_new_run_overwrites_previous_output_and_preserves_undeclared_columns(
    spark, deliver, empty_delivery, output_dir
):
    data_dir = deliver(
        **{
            name: [{schema.names[0]: 1, "source.table": name}]
            for name, schema in RAW_TABLES.items()
        }
    )

    clean_shop(spark, empty_delivery, output_dir)
    clean_shop(spark, data_dir, output_dir)

    for name in RAW_TABLES:
        assert name in [
            row["source.table"]
            for row in read_parquet_rows(output_dir, name.removeprefix("raw_"))
        ]


@pytest.mark.parametrize(
    "orders", [[(None, 1)], [(1, 5), (1, None)]], ids=["null id", "differing rows"]
)
def test_rejects_null_or_conflicting_ids(spark, deliver, output_dir, orders):
    with pytest.raises(
        DataQualityError, match="raw_orders has null ids or differing rows"
    ):
        clean_shop(
            spark,
            deliver(raw_orders=make_records("order_id customer_id", orders)),
            output_dir,
        )
    assert OutputFolder(spark, output_dir).names() == []


def test_failed_post_repair_validation_publishes_nothing(
    spark, deliver, output_dir, monkeypatch
):
    monkeypatch.setattr(catalogue, "repair_inventory", lambda inventory: inventory)
    with pytest.raises(DataQualityError, match="stock_negative"):
        clean_shop(spark, deliver(raw_inventory=[{"stock_quantity": -1}]), output_dir)
    assert OutputFolder(spark, output_dir).names() == []


def test_resume_reuses_run_date_and_completed_tables_and_ignores_partial_writes(
    spark, small_delivery, output_dir
):
    ShopRun.start(spark, small_delivery, output_dir, FIRST_RUN_DATE).write(
        ["customers", "orders", "returns"]
    )
    run_dir = Path(output_dir, "_runs", "1")
    returns_files = {
        path.name: mtime for path, mtime in files(run_dir / "returns.parquet").items()
    }
    partial_dir = run_dir / "_staging" / "crashed-order_items.parquet"
    partial_dir.mkdir()
    (partial_dir / "part-00000.parquet").write_text(
        "made up for the test: a file cut off by a crash"
    )
    assert OutputFolder(spark, output_dir).names() == []

    output = ShopRun.resume(spark, output_dir).finish()

    assert {
        path.name: mtime
        for path, mtime in files(f"{output_dir}/returns.parquet").items()
    } == returns_files
    assert {row["return_date"] for row in read_parquet_rows(output_dir, "returns")} == {
        FIRST_RUN_DATE
    }
    assert_matches_sql(
        output.read("order_items").toArrow(), "clean_order_items", small_delivery
    )
    output_files = files(output_dir)
    ShopRun.resume(spark, output_dir).finish()
    assert files(output_dir) == output_files


def test_resume_completes_interrupted_publish(
    spark, empty_delivery, output_dir, monkeypatch
):
    original_take_over = OutputFolder.take_over

    def fail_on_returns(self, name, source):
        if name == "returns":
            raise OSError("lost the file system")
        original_take_over(self, name, source)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(OutputFolder, "take_over", fail_on_returns)
        clean_shop(spark, empty_delivery, output_dir)

    assert ShopRun.resume(spark, output_dir).finish().names() == sorted(OUTPUTS)


def test_resume_rejects_modified_input(spark, deliver, output_dir):
    data_dir = deliver()
    ShopRun.start(spark, data_dir, output_dir, FIRST_RUN_DATE).write(["inventory"])
    write_delivery(Path(data_dir), {"raw_orders": [{"order_id": 1}]})

    with pytest.raises(DataQualityError, match="has changed"):
        ShopRun.resume(spark, output_dir).finish()


def test_resume_rejects_modified_input_with_same_file_size(spark, deliver, output_dir):
    data_dir, modified_dir = (
        deliver(raw_inventory=[{"stock_quantity": quantity}]) for quantity in (5, 9)
    )
    original_path, modified_path = (
        Path(folder, "raw_inventory.parquet") for folder in (data_dir, modified_dir)
    )
    ShopRun.start(spark, data_dir, output_dir, FIRST_RUN_DATE).write(["inventory"])
    assert original_path.stat().st_size == original_path.write_bytes(
        modified_path.read_bytes()
    )

    with pytest.raises(DataQualityError, match="has changed"):
        ShopRun.resume(spark, output_dir).finish()


def test_run_succeeds_without_optional_tables_and_defaults_to_today(
    spark, deliver, output_dir, monkeypatch, configure
):
    data_dir = deliver(
        raw_customers=[{"customer_id": 1, "city": "ys"}],
        raw_order_items=[RETURNED_LINE],
    )
    for name in OPTIONAL_TABLES:
        Path(data_dir, f"{name}.parquet").unlink()
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    start_date = datetime.now(ZoneInfo("Pacific/Kiritimati")).date()

    clean_shop(spark, data_dir, output_dir)

    (return_row,) = read_parquet_rows(output_dir, "returns")
    assert (
        start_date
        <= return_row["return_date"]
        <= datetime.now(ZoneInfo("Pacific/Kiritimati")).date()
    )
    assert [row["city"] for row in read_parquet_rows(output_dir, "customers")] == ["ys"]
    assert rows(
        incremental.append_returns(spark, data_dir, run_date=FIRST_RUN_DATE)
    ) == [(1, 8, 2, FIRST_RUN_DATE)]
    assert rows(incremental.extend_city_mapping(spark, data_dir)) == []


def test_first_run_builds_new_city_mapping_and_uses_current_date(
    spark, deliver, output_dir
):
    data_dir = deliver(
        raw_customers=make_records(
            "customer_id email city", [(1, "a", "YS"), (2, "b", "ur")]
        ),
        raw_order_items=[RETURNED_LINE],
        city_mapping=[{"variant": "ur", "canonical": "Ur"}],
        new_city_pairs=make_records(
            "entry_no variant canonical",
            [(1, "ys", None), (2, "ys", "Ys"), (3, "ys", "Is")],
        ),
    )
    start_date = today(spark)

    result_df = first_shop_run(spark, data_dir, output_dir)

    return_date = read_parquet_rows(output_dir, "returns")[0]["return_date"]
    cities = [
        ("city_mapping", "ys", "Ys"),
        ("customers", "1", "Ys"),
        ("customers", "2", "ur"),
    ]
    assert start_date <= return_date <= today(spark)
    assert_rows(
        result_df,
        [
            *((*row, None, None) for row in cities),
            ("returns", "1", None, 8, return_date),
        ],
    )
    assert [
        pair["entry_no"]
        for pair in read_parquet_rows(output_dir, "city_pair_quarantine")
    ] == [1]
    assert set(OutputFolder(spark, output_dir).names()) > set(OUTPUTS)


def test_resume_raises_without_previous_run(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        ShopRun.resume(spark, output_dir)
