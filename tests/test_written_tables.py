"""Tests for the output tables that jobs write as side effects, including rerun behavior."""

from collections import Counter
from datetime import date

import pytest

from tablewash.errors import DataQualityError
from tablewash.jobs import (
    audits,
    cleaning,
    duplicate_customers,
    duplicate_orders,
    exchange,
    incremental,
    reports,
)
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import CLEAN_TABLES
from tests.support import (
    assert_rows,
    files,
    physical_plan,
    rows,
    read_parquet_rows,
    watching_writes,
)


def read_column(folder, table, column):
    return [row[column] for row in read_parquet_rows(folder, table)]


def read_customer_ids_by_order(folder, table):
    return {
        row["order_id"]: row["customer_id"] for row in read_parquet_rows(folder, table)
    }


def test_every_order_is_either_kept_or_listed_as_removed(
    spark, awkward_delivery, output_dir
):
    cleaning.clean_orders(spark, awkward_delivery, output_dir)

    kept_ids = read_column(output_dir, "orders", "order_id")
    removed_ids = read_column(output_dir, "removed_orders", "old_id")
    assert sorted(kept_ids + removed_ids) == sorted(
        read_customer_ids_by_order(awkward_delivery, "raw_orders")
    )
    assert set(read_column(output_dir, "removed_orders", "new_id")) <= set(kept_ids)
    assert (
        set()
        < set(read_column(output_dir, "order_date_quarantine", "order_id"))
        <= set(kept_ids)
    )


def test_sold_and_returned_lines_are_disjoint(spark, awkward_delivery, output_dir):
    cleaning.split_returns(spark, awkward_delivery, output_dir)
    sold_ids, returned_ids = (
        set(read_column(output_dir, table, "order_item_id"))
        for table in ("sold_lines", "returns")
    )
    assert sold_ids and returned_ids and sold_ids.isdisjoint(returned_ids)


def test_strict_date_conversion_writes_nothing_and_lenient_keeps_every_order(
    spark, deliver, output_dir
):
    data_dir = deliver(
        raw_orders=[
            {"order_id": 1, "order_date": raw_date}
            for raw_date in ("08.09.2024", "31.02.2024", None)
        ]
    )

    with pytest.raises(DataQualityError, match="31.02.2024"):
        cleaning.retype_order_dates(spark, data_dir, output_dir, strict=True)
    assert files(output_dir) == {}

    cleaning.retype_order_dates(spark, data_dir, output_dir)
    assert read_column(output_dir, "dated_orders", "order_date") == [
        date(2024, 9, 8),
        None,
        None,
    ]


def test_date_conversion_is_noop_for_date_typed_column(
    spark, frame, tmp_path, output_dir
):
    orders_df = frame(
        CLEAN_TABLES["orders"].toDDL(), [(1, 2, date(2024, 9, 8), *[None] * 5)]
    )
    OutputFolder(spark, str(tmp_path)).publish("raw_orders", orders_df)

    cleaning.retype_order_dates(spark, str(tmp_path), output_dir, strict=True)

    assert read_parquet_rows(output_dir, "dated_orders") == read_parquet_rows(
        tmp_path, "raw_orders"
    )


def test_audit_rerun_overwrites_findings(
    spark, awkward_delivery, empty_delivery, output_dir
):
    audits.audit_shop(spark, awkward_delivery, output_dir)
    tables = OutputFolder(spark, output_dir).names()
    assert len(tables) == 18 and all(
        read_parquet_rows(output_dir, table) for table in tables
    )

    audits.audit_shop(spark, empty_delivery, output_dir)
    assert not any(read_parquet_rows(output_dir, table) for table in tables)


def test_merge_customers_keep_missing_does_not_orphan_orders(
    spark, awkward_delivery, output_dir
):
    duplicate_customers.merge_customers_keep_missing(
        spark, awkward_delivery, output_dir
    )

    raw_ids = set(read_column(awkward_delivery, "raw_customers", "customer_id"))
    surviving_ids = set(read_column(output_dir, "merged_customers", "customer_id"))
    before = read_customer_ids_by_order(awkward_delivery, "raw_orders")
    after = read_customer_ids_by_order(output_dir, "merged_orders")
    assert {
        order_id: customer_id in surviving_ids
        for order_id, customer_id in after.items()
    } == {order_id: customer_id in raw_ids for order_id, customer_id in before.items()}


def test_alias_resolution_remaps_orders_to_final_customer_ids(
    spark, awkward_delivery, output_dir
):
    chains = duplicate_customers.resolve_alias_chains(
        spark, awkward_delivery, output_dir
    ).collect()

    id_map = {chain.old_id: chain.final_id for chain in chains}
    expected = {
        order_id: id_map.get(customer_id, customer_id)
        for order_id, customer_id in read_customer_ids_by_order(
            awkward_delivery, "raw_orders"
        ).items()
    }
    assert max(chain.hops for chain in chains) > 2
    assert read_customer_ids_by_order(output_dir, "resolved_orders") == expected


def test_dedup_by_day_removes_only_items_of_duplicate_orders(
    spark, awkward_delivery, output_dir
):
    duplicate_orders.dedup_orders_by_day(spark, awkward_delivery, output_dir)

    removed_ids = (
        read_customer_ids_by_order(awkward_delivery, "raw_orders").keys()
        - read_customer_ids_by_order(output_dir, "daily_orders").keys()
    )
    expected = [
        order_id
        for order_id in read_column(awkward_delivery, "raw_order_items", "order_id")
        if order_id not in removed_ids
    ]
    assert Counter(read_column(output_dir, "daily_order_items", "order_id")) == Counter(
        expected
    )


def test_rejected_csv_lines_are_quarantined_with_file_and_text(
    spark, awkward_delivery, output_dir
):
    status_by_line = dict(
        rows(
            exchange.import_orders_csv(spark, awkward_delivery, output_dir).select(
                "line_id", "status"
            )
        )
    )

    lines = [
        line | {"status": status_by_line.get(line["line_id"])}
        for line in read_parquet_rows(awkward_delivery, "order_csv_lines")
    ]
    quarantined = sorted(
        read_parquet_rows(output_dir, "order_line_quarantine"),
        key=lambda line: line["line_id"],
    )
    assert quarantined == [
        line for line in lines if line["status"] in ("bad_fields", "bad_value")
    ]
    assert len(read_parquet_rows(output_dir, "imported_orders")) == list(
        status_by_line.values()
    ).count("loaded")


def test_extend_city_mapping_is_idempotent(spark, awkward_delivery, output_dir):
    first_run_rows = rows(
        incremental.extend_city_mapping(spark, awkward_delivery, output_dir)
    )
    rerun_df = incremental.extend_city_mapping(spark, awkward_delivery, output_dir)

    assert any(added for *_, added in first_run_rows)
    assert_rows(
        rerun_df,
        [(variant, canonical, False) for variant, canonical, _ in first_run_rows],
    )
    assert read_parquet_rows(output_dir, "city_pair_quarantine") == [
        pair
        for pair in read_parquet_rows(awkward_delivery, "new_city_pairs")
        if any(
            city is None or len(city) > 50
            for city in (pair["variant"], pair["canonical"])
        )
    ]


def test_append_returns_is_idempotent(spark, awkward_delivery, output_dir):
    first_run_rows = rows(
        incremental.append_returns(spark, awkward_delivery, output_dir)
    )
    assert len(first_run_rows) > len(
        read_parquet_rows(awkward_delivery, "earlier_returns")
    )
    assert_rows(
        incremental.append_returns(
            spark, awkward_delivery, output_dir, date(2030, 1, 1)
        ),
        first_run_rows,
    )


def test_merge_signups_is_idempotent_and_preserves_origin(
    spark, awkward_delivery, output_dir
):
    first_run_rows = incremental.merge_signups(
        spark, awkward_delivery, output_dir
    ).collect()
    rerun_rows = incremental.merge_signups(
        spark, awkward_delivery, output_dir
    ).collect()

    inserted_ids = {
        row.customer_id for row in first_run_rows if row.action == "inserted"
    }
    expected = {
        row["customer_id"]: row | {"origin": None}
        for row in read_parquet_rows(awkward_delivery, "raw_customers")
    }
    for signup in read_parquet_rows(awkward_delivery, "customer_signups"):
        if signup["customer_id"] in inserted_ids:
            expected[signup["customer_id"]] = {
                column: signup[column] for column in signup if column != "signed_up_at"
            }
    accounts = sorted(
        read_parquet_rows(output_dir, "customer_accounts"),
        key=lambda row: row["customer_id"],
    )
    assert accounts == [expected[customer_id] for customer_id in sorted(expected)]
    assert {row.action for row in first_run_rows} == {
        "id_exists",
        "matched",
        "inserted",
        "batch_duplicate",
    }
    assert {row.action for row in rerun_rows} == {"id_exists", "matched"}


def test_id_map_is_not_written_when_account_append_fails(
    spark, awkward_delivery, output_dir, monkeypatch
):
    def fail_append(*_):
        raise OSError("lost the file system")

    monkeypatch.setattr(OutputFolder, "append", fail_append)
    with pytest.raises(OSError, match="lost"):
        incremental.merge_signups(spark, awkward_delivery, output_dir)
    assert OutputFolder(spark, output_dir).names() == ["customer_accounts"]


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (audits.audit_shop, "raw_customers", 3),
        (cleaning.clean_orders, "raw_orders", 1),
        (exchange.export_clean_csv, "raw_orders", 1),
        (reports.quality_report, "raw_order_items", 1),
    ],
)
def test_job_avoids_redundant_scans_of_large_tables(
    spark, awkward_delivery, configure, job, table, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        job(spark, awkward_delivery)
    assert "".join(plans).count(f"{awkward_delivery}/{table}.parquet") == scans
