"""Test jobs on small inputs with hand-computed expected results. All names and addresses are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from tablewash.jobs import consistency, master_data, reports, sales
from tests.support import assert_rows, make_records, read_parquet_rows


def test_flags_decimal_shift_only_when_price_ratio_is_near_power_of_ten(spark, deliver):
    sale_prices = [
        (1, 320),
        (2, 30),
        (3, 1000),
        (3, 1100),
        (3, 100),
        (4, 1),
        (4, 100),
        (4, 320),
        (5, 1250),
        (6, 1251),
    ]
    data_dir = deliver(
        raw_products=make_records(
            "product_id unit_price", [(product_id, 100) for product_id in range(1, 7)]
        ),
        raw_order_items=make_records(
            "order_item_id product_id unit_price_at_order",
            [(item_id, *row) for item_id, row in enumerate(sale_prices)] * 2,
        ),
    )
    expected = [
        (3, 100, 1, 2, "catalogue"),
        (4, 100, -2, 1, "lines"),
        (5, 100, 1, 1, "catalogue"),
    ]
    assert_rows(consistency.price_slips(spark, data_dir), expected)


def test_order_total_tolerance_is_one_cent_per_line(spark, deliver):
    # Expected total: two units at 10 with a 25% discount, plus one returned unit at 4, plus shipping of 5 = 24.
    lines = [
        (10 * order_id + i, order_id, *line)
        for order_id in (1, 2, 3)
        for i, line in enumerate([(2, 10, 25), (-1, 4, 0)])
    ]
    totals = [
        (1, Decimal("24.02"), 5),
        (2, Decimal("24.03"), 5),
        (3, 99, None),
        (4, 99, 5),
    ]
    data_dir = deliver(
        raw_orders=make_records("order_id total_amount shipping_cost", totals),
        raw_order_items=make_records(
            "order_item_id order_id quantity unit_price_at_order discount_pct",
            lines * 2,
        ),
    )
    assert_rows(
        consistency.order_total_mismatches(spark, data_dir),
        [(2, 2, Decimal("24.03"), 24)],
    )


def test_orders_before_registration_excludes_same_day_orders(spark, deliver):
    orders = [
        (1, 7, "01.03.2025"),
        (1, 7, "01.03.2025"),
        (2, 7, "2025-03-02"),
        (3, 7, "soon"),
        (4, 8, "2020-01-01"),
    ]
    data_dir = deliver(
        raw_customers=[{"customer_id": 7, "registration_date": "02/03/2025"}],
        raw_orders=make_records("order_id customer_id order_date", orders),
    )
    assert_rows(
        consistency.orders_before_registration(spark, data_dir),
        [(1, 7, date(2025, 3, 1), date(2025, 3, 2))],
    )


def test_duplicate_products_must_match_on_name_and_brand(spark, deliver):
    products = [
        (1, "Red ball", "Acme"),
        (2, " red  BALL", "acme"),
        (3, "Red ball", "ACME"),
        (4, "Red ball", "Zed"),
    ]
    data_dir = deliver(
        raw_products=make_records(
            "product_id product_name brand",
            [*products, (5, "Mug", None), (6, "Mug", None)],
        ),
        raw_order_items=make_records(
            "order_item_id product_id", [(1, 1), (2, 2), (2, 2), (3, 2)]
        ),
    )
    assert_rows(consistency.duplicate_products(spark, data_dir), [(2, 1, 2), (3, 1, 0)])


def test_reports_only_contact_defects_remaining_after_repair(spark, deliver):
    accounts = [
        (1, "Żaneta", " A@X.example", "500 100 200"),
        (2, "J4n", "b_dup@x", "call 12"),
        (3, None, None, None),
    ]
    data_dir = deliver(
        raw_customers=make_records("customer_id first_name email phone", accounts)
    )
    expected = [
        (2, "first_name", "outside_alphabet", "J4n"),
        *((2, "email", defect, "b_dup@x") for defect in ("malformed", "alias")),
        *(
            (2, "phone", defect, "call 12")
            for defect in ("letter", "digit_count", "nonstandard")
        ),
    ]
    assert_rows(reports.remaining_contact_defects(spark, data_dir), expected)


def test_allocates_stock_to_oldest_open_order_and_partitions_sales_by_month(
    spark, deliver, output_dir
):
    orders = [
        (1, None, "Processing"),
        (2, "02.03.2025", "Processing"),
        (3, "2025-01-01", "Sent"),
    ]
    lines = [(10, 1, 7, 4), (20, 2, 7, 3), (20, 2, 7, 3), (30, 3, 8, 9)]
    data_dir = deliver(
        raw_orders=make_records("order_id order_date order_status", orders),
        raw_order_items=[
            line | {"unit_price_at_order": Decimal("0.99"), "discount_pct": 15}
            for line in make_records(
                "order_item_id order_id product_id quantity", lines
            )
        ],
        raw_products=[{"product_id": 7, "unit_cost": Decimal("0.50")}],
        raw_inventory=make_records(
            "product_id stock_quantity", [(7, 2), (7, 2), (7, 1), (7, -6), (7, None)]
        ),
    )

    expected_allocations = [(10, 1, 7, 4, 2, 2, False), (20, 2, 7, 3, 3, 0, True)]
    assert_rows(sales.allocate_stock_to_orders(spark, data_dir), expected_allocations)

    sales_df = sales.publish_sales_table(spark, data_dir, output_dir).select(
        "order_month", "net_amount", "cost_amount"
    )
    march_row = (date(2025, 3, 1), Decimal("2.5245"), Decimal("1.5"))
    assert_rows(
        sales_df,
        [
            (None, Decimal("3.366"), 2),
            march_row,
            march_row,
            (date(2025, 1, 1), Decimal("7.5735"), 0),
        ],
    )
    assert len(list(Path(output_dir, "sales.parquet").glob("order_month=*"))) == 3


def test_consolidation_fills_missing_fields_transitively_except_for_placeholder_email(
    spark, deliver
):
    birth_date = date(1990, 1, 1)
    accounts = [
        (1, "a@x", "2020", "12", None),
        (2, "a_dup@x", "2023", "500100200", None),
        (3, "a_dup_dup@x", "2022", "500100300", birth_date),
        (4, "brak@sklep.example", "2020", None, None),
        (5, "brak@sklep.example", "2021", "500100500", birth_date),
    ]
    data_dir = deliver(
        raw_customers=make_records(
            "customer_id email registration_date phone birth_date", accounts
        )
    )
    consolidated_df = master_data.consolidate_customers(spark, data_dir).drop(
        "city", "postal_code", "address_from"
    )
    assert_rows(
        consolidated_df,
        [(1, 2, "+48500100300", 3, birth_date, 3), (4, 0, "unknown", None, None, None)],
    )


def test_unify_labels_uses_most_frequent_spelling_across_both_channel_columns(
    spark, deliver, output_dir
):
    data_dir = deliver(
        raw_customers=make_records(
            "customer_id marketing_channel", enumerate(["SEO", " ", None])
        ),
        raw_orders=make_records(
            "order_id marketing_channel order_status",
            [(1, "seo", "sent"), (2, " seo", "Sent")],
        ),
    )
    master_data.unify_labels(spark, data_dir, output_dir)
    assert [
        row["marketing_channel"]
        for row in read_parquet_rows(output_dir, "unified_customers")
    ] == ["seo", " ", None]
    assert [
        row["order_status"] for row in read_parquet_rows(output_dir, "unified_orders")
    ] == ["Sent", "Sent"]
