"""Test query plans and task balance with broadcast joins disabled and a hot key holding a third of the rows."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewash.jobs import audits, duplicate_customers, sales
from tablewash.operators import dedup, integrity, quantiles, ranking
from tests.support import physical_plan, make_records, rows, watching_writes

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 0, and scale down the AQE size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000 + 1)
    return spark.range(N_ROWS, numPartitions=16).select("id", key.alias("key"))


def largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(
        count["counts"] for count in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_naive_join_to_aggregate_remains_skewed(skewed):
    assert largest_task_share(skewed.join(skewed.groupBy("key").count(), "key")) > 1 / 3


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: dedup.contested_rows(df, "id", ["key"]), id="contested_rows"
        ),
        pytest.param(
            lambda df: dedup.survivor_map(df, "id", ["key"]), id="survivor_map"
        ),
        pytest.param(
            lambda df: dedup.rank_duplicates(df, "id", ["key"]), id="rank_duplicates"
        ),
        pytest.param(
            lambda df: integrity.repair_orphans(df, df.filter("id < 99"), "key", -1),
            id="repair_orphans",
        ),
        pytest.param(
            lambda df: quantiles.with_fences(df, "id", ["key"]), id="with_fences"
        ),
        pytest.param(
            lambda df: ranking.assign_ids(df.select("key"), "n", ["key"]),
            id="assign_ids over copies",
        ),
    ],
)
def test_hot_key_is_distributed_across_tasks(skewed, operator):
    assert largest_task_share(operator(skewed)) < 0.1


def test_ranks_are_consecutive_when_group_spans_partitions(skewed):
    hot_key_df = dedup.rank_duplicates(skewed, "id", ["key"]).filter("key = 0")
    is_consecutive = F.every(F.col("dup_rank") == F.col("id") / 3 + 1)
    assert rows(hot_key_df.groupBy("group_size").agg(F.count("*"), is_consecutive)) == [
        (N_ROWS // 3, N_ROWS // 3, True)
    ]


def test_assigned_ids_are_stable_after_shuffle_output_loss(spark, skewed):
    # The sort key has many ties, which a recomputed sort would break differently.
    numbered_df = ranking.assign_ids(skewed, "n", ["key"])
    expected = numbered_df.toArrow()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert numbered_df.select("*").toArrow() == expected


def test_dedup_applies_window_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(
        dedup.dedup_entities(skewed, "id", ["key"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_identical_accounts_do_not_cause_join_explosion(spark, deliver):
    # Synthetic accounts; an all-pairs join would take 800 million comparisons.
    person = {
        "first_name": "Ola",
        "last_name": "Nikt",
        "postal_code": "00-000",
        "birth_date": date(1900, 1, 1),
    }
    accounts = [
        person | {"customer_id": i, "email": "a@x" if i else "b@x"}
        for i in range(40_000)
    ]
    pairs_df = duplicate_customers.near_duplicate_customers(
        spark, deliver(raw_customers=accounts)
    )
    assert rows(pairs_df.groupBy("customer_id_a").count()) == [(0, 39_999)]


def test_repair_orphans_avoids_shuffle_when_parent_exceeds_broadcast_threshold(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    repaired_df = integrity.repair_orphans(
        skewed, spark.range(5, 1_000_000).toDF("key"), "key", -1
    )
    assert "Exchange hashpartitioning" not in physical_plan(repaired_df)


def test_sales_table_limits_shuffles_and_computes_amounts_after_last_shuffle(
    spark, deliver, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = deliver(
        raw_orders=make_records(
            "order_id customer_id order_date",
            [(1, 5, "2025-03-02"), (2, 5, "2025-03-02")],
        ),
        raw_order_items=make_records(
            "order_item_id order_id product_id", [(10, 1, 7), (20, 2, 7), (30, None, 7)]
        ),
        raw_products=[{"product_id": 7}],
    )
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        sales_df = sales.publish_sales_table(spark, data_dir)

    assert sorted(rows(sales_df.select("order_item_id"))) == [10, 30]
    assert {file.split(".")[-2] for file in sales_df.inputFiles()} == {"zstd"}
    # The plan lists operators from last to first; the bottom shuffle joins order items to the product catalogue.
    *shuffle_keys, _ = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)",
        plans[-1].partition("FileScan")[0],
    )
    assert shuffle_keys == ["order_month", "order_id", "product_id"]
    assert "net_amount" not in plans[-1].partition("Exchange")[2]


def test_row_audits_push_down_filters_and_prune_columns_without_shuffle(
    spark, small_delivery, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(audits.below_bound_values(spark, small_delivery))
    assert "Exchange" not in plan
    assert "LessThan(stock_quantity,0)" in plan
    assert (
        "ReadSchema: struct<order_item_id:bigint,quantity:int,unit_price_at_order:decimal(12,2)>"
        in plan
    )
