"""Tests for incremental loads into the published tables. Email addresses are synthetic."""

from datetime import date

from tablewash.jobs.next_delivery import apply_next_delivery
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import CUSTOMERS, ORDERS
from tablewash.statements import statement
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_records,
    rows,
    sql,
    read_parquet_rows,
)


def test_signup_replaces_duplicate_customer_and_rerun_is_idempotent(
    spark, deliver, output_dir
):
    lines = ["10,2,,,,,,", "11,2,2026-08-02,,,,,", "11,2,2026-08-03,,,,,", "cut off"]
    data_dir = deliver(
        raw_customers=make_records(
            "customer_id email registration_date",
            [(1, "a@x", "2025"), (2, "b@x", "2025")],
        ),
        raw_orders=make_records(
            "order_id customer_id order_date", [(10, 1, "2026-01-01")]
        ),
        customer_signups=make_records(
            "customer_id email registration_date origin",
            [(3, "A@x", "2020", "app")] * 2 + [(2, "c@x", "2026", "web")],
        ),
        order_csv_lines=[
            {"line_id": n, "file_name": "day.csv", "line_text": line}
            for n, line in enumerate(lines)
        ],
    )
    expected = [
        ("customers", 1, "deleted", 1, "a@x", None),
        ("customers", 3, "inserted", 3, "a@x", None),
        ("orders", 10, "updated", 3, None, date(2026, 1, 1)),
        ("orders", 11, "inserted", 2, None, date(2026, 8, 2)),
    ]

    assert_rows(apply_next_delivery(spark, data_dir, output_dir), expected)
    assert rows(apply_next_delivery(spark, data_dir, output_dir)) == []

    output = OutputFolder(spark, output_dir)
    assert rows(output.read("accepted_signups").select("customer_id", "origin")) == [
        (3, "app")
    ]
    assert rows(output.read("accepted_orders").select("order_id", "file_name")) == [
        (11, "day.csv")
    ]
    assert rows(
        output.read("order_line_quarantine").select("file_name", "line_text")
    ) == [("day.csv", "cut off")]


def test_incremental_load_matches_full_refresh(
    spark, small_delivery, deliver, output_dir
):
    def merge_new_rows(table, incoming_rows, schema):
        rows_by_id = {
            row[schema.names[0]]: row
            for row in read_parquet_rows(small_delivery, table)
        }
        for row in incoming_rows:
            rows_by_id.setdefault(
                row[schema.names[0]], {name: row[name] for name in schema.names}
            )
        return list(rows_by_id.values())

    lines = (
        sql(small_delivery, statement("import_orders_csv"))
        .sort_by("line_id")
        .to_pylist()
    )
    combined_dir = deliver(
        raw_customers=merge_new_rows(
            "raw_customers",
            read_parquet_rows(small_delivery, "customer_signups"),
            CUSTOMERS,
        ),
        raw_orders=merge_new_rows(
            "raw_orders", [line for line in lines if line["status"] == "loaded"], ORDERS
        ),
        city_mapping=read_parquet_rows(small_delivery, "city_mapping"),
    )

    apply_next_delivery(spark, small_delivery, output_dir)

    for name in ("customers", "orders"):
        assert_matches_sql(
            OutputFolder(spark, output_dir).read(name).toArrow(),
            f"clean_{name}",
            combined_dir,
        )
