from datetime import date
from pathlib import Path

import pytest

from tablewash import cli
from tablewash.jobs.shop_run import ShopRun
from tablewash.streaming.orders import RouteOrderItems
from tests.support import read_parquet_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.find_jobs().keys()
        >= {"clean_shop", "audit_shop", "stream_dedup_orders"}
    )


def test_report_uses_run_date_and_is_written_under_job_name(
    deliver, output_dir, capsys
):
    data_dir = deliver(
        raw_customers=[{"customer_id": 4242, "birth_date": date(2000, 1, 1)}]
    )

    cli.main(
        [
            "run",
            "customer_ages",
            "--input",
            data_dir,
            "--output",
            output_dir,
            "--run-date",
            "2010-01-01",
        ]
    )

    assert [row["age"] for row in read_parquet_rows(output_dir, "customer_ages")] == [
        10
    ]
    assert "4242" in capsys.readouterr().out


def test_invalid_data_exits_with_error_message(awkward_delivery):
    with pytest.raises(SystemExit, match="tablewash: some order dates cannot be read"):
        cli.main(["run", "retype_order_dates", "--strict", "--input", awkward_delivery])


def test_resume_completes_started_run(spark, empty_delivery, output_dir):
    ShopRun.start(spark, empty_delivery, output_dir, date(2030, 1, 1))
    cli.main(["resume", "--output", output_dir])
    assert [row["product_id"] for row in read_parquet_rows(output_dir, "products")] == [
        -1
    ]


def test_stream_processes_all_available_input(
    spark, small_delivery, tmp_path, output_dir
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "lines.parquet").write_bytes(
        Path(small_delivery, "raw_order_items.parquet").read_bytes()
    )

    cli.main(
        [
            "stream",
            "route_order_items",
            "--input",
            small_delivery,
            "--inbox",
            str(inbox),
            "--output",
            output_dir,
        ]
    )

    routed_df = RouteOrderItems(spark, small_delivery, output_dir).result()
    assert routed_df.count() == len(
        read_parquet_rows(small_delivery, "raw_order_items")
    )
