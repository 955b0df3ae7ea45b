from pyspark.sql import functions as F

from tablewash.operators import inserts, integrity
from tablewash.plans import catalogue, order_items
from tablewash.sources.delivery import read_table
from tests.support import assert_rows, rows


def test_null_keys_are_orphans_and_duplicate_parents_do_not_fan_out(frame):
    child_df = frame("key long", [1, 1, 9, 9, None])
    parent_df = frame("key long", [1, 1, 2, None])
    assert_rows(integrity.find_orphan_rows(child_df, parent_df, "key"), [9, 9, None])
    assert_rows(integrity.find_childless_parents(parent_df, child_df, "key"), [2, None])
    assert_rows(
        integrity.repair_orphans(child_df, parent_df, "key", -1), [1, 1, -1, -1, -1]
    )
    assert_rows(integrity.cascade_delete(child_df, parent_df, "key"), [9, 9, None])
    assert rows(integrity.referential_integrity_stats(child_df, parent_df, "key")) == [
        (5, 1, 2, 1, 1)
    ]


def test_insert_preserves_existing_rows_and_defaults_missing_columns(frame):
    target_df = frame("id long, name string, note string", [(1, "old", "kept")])
    merged_df = inserts.insert_if_absent(
        target_df, frame("id long", [1, 2]), "id", defaults={"name": "new"}
    )
    assert_rows(merged_df, [(1, "old", "kept"), (2, "new", None)])


def test_append_creates_missing_table(frame):
    assert rows(
        inserts.append_with_defaults(
            None, frame("id long", [1]), {"id": 0, "name": "new"}
        )
    ) == [(1, "new")]


def test_split_preserves_rows_with_null_condition(frame):
    negative_df, remaining_df = inserts.split_rows(
        frame("n int", [-2, 0, None]), F.col("n") < 0
    )
    assert (rows(negative_df), rows(remaining_df)) == ([-2], [0, None])


def test_returned_quantity_is_null_on_integer_overflow(frame):
    assert rows(
        frame("quantity int", [-2, -(2**31)]).select(order_items.returned_quantity())
    ) == [2, None]


def test_repair_products_rerun_keeps_flags_and_does_not_duplicate_placeholder(
    spark, deliver
):
    data_dir = deliver(
        raw_products=[
            {"product_id": -1, "product_name": "Own", "needs_review": False},
            {"product_id": 1, "unit_price": 5, "needs_review": True},
        ]
    )
    products = catalogue.repair_products(read_table(spark, data_dir, "raw_products"))
    assert_rows(
        products.select("product_id", "product_name", "needs_review"),
        [(-1, "Own", False), (1, None, True)],
    )


def test_duplicate_source_key_is_inserted_once(frame):
    schema = "id long, turn int"
    source_df = frame(schema, [(1, 1), (2, 3), (2, 2), (None, 4), (3, 5), (3, 5)])
    merged_df = inserts.insert_if_absent(
        frame(schema, [(1, 0), (None, 0)]), source_df, "id", order=["turn"]
    )
    assert_rows(merged_df, [(1, 0), (None, 0), (2, 2), (3, 5)])
