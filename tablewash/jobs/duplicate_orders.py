"""Duplicate detection for orders and order lines. Uses raw customer ids, before any account merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.hashing import multiset_digest
from tablewash.operators import dedup, profile
from tablewash.operators.joins import lookup_join
from tablewash.plans import order_items, orders
from tablewash.sources.delivery import Delivery, read_table
from tablewash.sources.output import OutputFolder
from tablewash.sources.scratch import materialize

BASKET_COLUMNS = ["product_id", "quantity", "unit_price_at_order", "discount_pct"]


def same_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple orders that share a raw date string. Nulls compare as equal."""
    return profile.find_duplicate_combinations(
        read_table(spark, data_dir, "raw_orders"), ["customer_id", "order_date"]
    )


def repeated_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on multiple lines of the same order, most frequent first."""
    keys = ["order_id", "product_id"]
    duplicates = profile.find_duplicate_combinations(
        read_table(spark, data_dir, "raw_order_items"), keys, drop_nulls=True
    )
    return duplicates.withColumnRenamed("n_rows", "n_lines").orderBy(
        F.desc("n_lines"), *keys
    )


def dedup_orders_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders by customer and day, parsing dates first so that different formats match.

    Writes ``daily_orders`` and ``daily_order_items``, and returns each surviving order with the number of duplicate
    orders and lines removed. Orders with a missing customer or an unparseable date are always kept.
    """
    raw = Delivery(spark, data_dir)
    lines = raw["raw_order_items"]
    dedup_result = orders.dedup_by_day(raw["raw_orders"])
    removed_orders = materialize(dedup_result.removed(), "removed_orders")
    tables = {
        "daily_orders": dedup_result.kept(),
        "daily_order_items": order_items.drop_removed_order_items(
            lines, removed_orders
        ),
    }
    daily_orders = OutputFolder(spark, output_dir).publish_all(tables)["daily_orders"]

    removed_order_counts = removed_orders.groupBy("new_id").agg(
        F.count("*").alias("n_orders_removed")
    )
    removed_lines = lookup_join(lines, removed_orders, {"order_id": "old_id"}, "inner")
    removed_line_counts = removed_lines.groupBy("new_id").agg(
        F.count("*").alias("n_lines_removed")
    )
    removed_counts = removed_order_counts.join(
        removed_line_counts, "new_id", "left"
    ).withColumnRenamed("new_id", "order_id")
    summary = daily_orders.select("order_id", "customer_id", "order_day").join(
        removed_counts, "order_id", "left"
    )
    return summary.fillna({"n_orders_removed": 0, "n_lines_removed": 0})


def duplicate_orders_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions: orders with the same customer, day and basket as an earlier order.

    Only customers with multiple orders on a day are considered. Baskets are compared by an additive digest
    of their lines, so even very large baskets never need to be collected.
    """
    raw = Delivery(spark, data_dir)
    orders_with_day = raw["raw_orders"].withColumn("order_day", orders.order_day())
    candidates = dedup.contested_rows(
        orders_with_day, "order_id", ["customer_id", "order_day"]
    )
    candidates = candidates.select(
        "order_id", F.col("survivor_id").alias("first_of_day")
    ).distinct()
    candidates = materialize(candidates, "suspects")

    lines = lookup_join(raw["raw_order_items"], candidates, "order_id", "inner")
    lines = lines.select(
        *candidates.columns, "order_item_id", *BASKET_COLUMNS
    ).distinct()
    baskets = lines.groupBy(*candidates.columns).agg(
        multiset_digest(BASKET_COLUMNS).alias("basket")
    )
    return dedup.survivor_map(
        materialize(baskets, "baskets"), "order_id", ["first_of_day", "basket"]
    ).select(
        F.col("old_id").alias("order_id"),
        F.col("new_id").alias("kept_order_id"),
        F.col("basket.n_rows").alias("n_lines"),
    )
