"""Tests for customer and order deduplication. Email addresses are synthetic."""

from datetime import date

import pytest

from tablewash.operators import dedup
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.sources.delivery import Delivery
from tests.support import assert_rows, make_records

ACCOUNTS_SCHEMA = "id long, email string, since string"


def test_keeps_earliest_record_with_nulls_last_and_id_tiebreak(frame):
    df = frame(
        ACCOUNTS_SCHEMA,
        [
            (1, "a", None),
            (3, "a", "2024"),
            (2, "a", "2024"),
            (2, "a", "2024"),
            *[(4, "b", None)] * 2,
        ],
    )
    dedup_args = ("id", ["email"], ["since"])
    assert_rows(dedup.dedup_entities(df, *dedup_args).select("id"), [2, 4])
    assert_rows(dedup.survivor_map(df, *dedup_args), [("a", 1, 2), ("a", 3, 2)])
    ranked_df = dedup.rank_duplicates(df, *dedup_args).select(
        "id", "dup_rank", "group_size"
    )
    assert_rows(ranked_df, [(2, 1, 3), (3, 2, 3), (1, 3, 3), (4, 1, 1)])


@pytest.mark.parametrize(
    ("missing_keys", "kept", "removed"),
    [("keep", [1, 2, 3, 4], []), ("group", [1, 3], [(2, 1), (4, 3)])],
)
def test_missing_keys_policy_keeps_or_groups_rows(frame, missing_keys, kept, removed):
    df = frame(
        "id long, email string", [(1, None), (1, None), (2, None), (3, ""), (4, "")]
    )
    result = dedup.dedup_transactions(df, "id", ["email"], missing_keys)
    assert_rows(result.kept().select("id"), kept)
    assert_rows(result.removed(), removed)


def test_unknown_missing_keys_policy_raises(frame):
    with pytest.raises(ValueError, match="missing_keys"):
        dedup.dedup_entities(
            frame(ACCOUNTS_SCHEMA, []), "id", ["email"], missing_keys="drop"
        )


def test_aliases_resolve_one_hop_and_require_existing_target(frame):
    df = frame(
        "id long, email string",
        [(1, "a@x"), (2, "a_dup@x"), (3, "a_dup_dup@x"), (4, "b_dup@x")],
    )
    aliases = dedup.build_alias_map(df, "id", "email", "_dup@", "@")
    assert_rows(dedup.drop_aliases(df, "email", aliases), [(1, "a@x"), (4, "b_dup@x")])
    assert_rows(
        dedup.remap_keys(frame("owner long", [2, 3, 4, None]), "owner", aliases),
        [1, 2, 4, None],
    )


def test_cleaning_steps_use_upstream_results(spark, deliver):
    accounts = [(1, "a@x"), (2, "a_dup@x"), (3, " A_DUP@x"), (4, None), (5, None)]
    orders = [
        (10, 1, "2024-09-08"),
        (11, 3, "2024-09-08"),
        (12, 2, "08.09.2024"),
        (13, 5, "soon"),
    ]
    order_items = [
        (20, 10, 7, 1),
        (21, 11, 7, -1),
        (22, 12, 8, 0),
        (23, 12, 7, -2),
        (24, 99, None, None),
    ]
    data_dir = deliver(
        raw_customers=make_records("customer_id email", accounts),
        raw_orders=make_records("order_id customer_id order_date", orders),
        raw_order_items=make_records(
            "order_item_id order_id product_id quantity", order_items
        ),
        raw_products=[{"product_id": 7}],
    )
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    day = date(2024, 9, 8)

    assert_rows(pipeline.accounts().select("customer_id"), [1, 4])
    clean_orders = pipeline.orders().select("order_id", "customer_id", "order_date")
    assert_rows(clean_orders, [(10, 1, day), (12, 1, day), (13, 5, None)])
    assert_rows(
        pipeline.order_items().select("order_item_id", "product_id"),
        [(20, 7), (22, -1), (24, -1)],
    )
    assert_rows(pipeline.returns(day), [(1, 23, 2, day)])
