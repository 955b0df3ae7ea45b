"""Cross-table consistency checks for errors that single-table validation cannot detect.

All checks read the raw tables and count duplicate rows once.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions import dates, text
from tablewash.operators import dedup
from tablewash.operators.joins import lookup_join
from tablewash.plans.conventions import DATE_LAYOUTS
from tablewash.plans.orders import order_day
from tablewash.sources.delivery import Delivery
from tablewash.sources.scratch import materialize

CENT = Decimal("0.01")

# Prices change over time, so a line-to-catalogue price ratio only needs to be within this factor of a power of ten.
DECIMAL_SHIFT_TOLERANCE = 1.25


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the discounted line total plus shipping by more than a cent per line.

    Returned lines use their absolute quantity. Orders with no lines, or with a null amount, quantity or
    discount, cannot be validated and are skipped.
    """
    raw = Delivery(spark, data_dir)
    units = F.abs(F.col("quantity").cast("decimal(10)"))
    percent_paid = 100 - F.col("discount_pct").cast("decimal(10)")
    line_amount = units * F.col("unit_price_at_order") * percent_paid * CENT
    lines = raw["raw_order_items"].drop("product_id").distinct()
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.when(F.every(line_amount.isNotNull()), F.sum(line_amount)).alias(
            "lines_value"
        ),
    )
    amount_aggs = (
        F.any_value(column).alias(column)
        for column in ("total_amount", "shipping_cost")
    )
    orders = raw["raw_orders"].groupBy("order_id").agg(*amount_aggs)
    expected_amount = F.round(F.col("lines_value") + F.col("shipping_cost"), 2).cast(
        "decimal(38,2)"
    )
    return (
        orders.join(line_totals, "order_id")
        .select(
            "order_id",
            "n_lines",
            "total_amount",
            expected_amount.alias("expected_amount"),
        )
        .filter(
            F.abs(F.col("total_amount") - F.col("expected_amount"))
            > F.col("n_lines") * CENT
        )
    )


def price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decimal shift errors, where a line price differs from the catalogue price by roughly a power of ten.

    ``shift`` is the exponent of the power of ten that matches the line-to-catalogue price ratio within
    ``DECIMAL_SHIFT_TOLERANCE``. ``suspect`` is ``catalogue`` if most of a product's priced lines have that
    shift, and ``lines`` otherwise.
    """
    raw = Delivery(spark, data_dir)
    products = (
        raw["raw_products"]
        .filter(F.col("unit_price") > 0)
        .select("product_id", "unit_price")
    )
    priced_lines = raw["raw_order_items"].filter(F.col("unit_price_at_order") > 0)
    price_counts = priced_lines.groupBy("product_id", "unit_price_at_order").agg(
        F.count_distinct("order_item_id").alias("n")
    )
    log_ratio = F.log10("unit_price_at_order") - F.log10("unit_price")
    within_tolerance = (
        F.round(F.pow(F.lit(10), F.abs(log_ratio - F.round(log_ratio))), 6)
        <= DECIMAL_SHIFT_TOLERANCE
    )
    shift = F.when(within_tolerance, F.round(log_ratio).cast("int")).otherwise(0)
    is_majority = 2 * F.col("n_lines") > F.sum("n_lines").over(
        Window.partitionBy("product_id")
    )
    return (
        lookup_join(price_counts, products, "product_id", "inner")
        .groupBy("product_id", "unit_price", shift.alias("shift"))
        .agg(F.sum("n").alias("n_lines"))
        .withColumn("suspect", F.when(is_majority, "catalogue").otherwise("lines"))
        .filter(F.col("shift") != 0)
    )


def orders_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders dated before their account's registration date."""
    raw = Delivery(spark, data_dir)
    registration_day = dates.parse_date("registration_date", DATE_LAYOUTS).alias(
        "registration_day"
    )
    accounts = materialize(
        raw["raw_customers"].select("customer_id", registration_day).distinct(),
        "accounts",
    )
    orders = raw["raw_orders"].select(
        "order_id", "customer_id", order_day().alias("order_day")
    )
    return (
        lookup_join(orders, accounts, "customer_id", "inner")
        .filter("order_day < registration_day")
        .distinct()
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with the same name and brand as an earlier product, with their order line counts.

    Matching ignores case and extra spaces. Products with a missing name or brand are never duplicates.
    """
    raw = Delivery(spark, data_dir)
    keys = ["product_name", "brand"]
    normalized_keys = {
        key: text.normalized(F.regexp_replace(key, " +", " ")) for key in keys
    }
    duplicates = dedup.survivor_map(
        raw["raw_products"].withColumns(normalized_keys), "product_id", keys
    )
    duplicates = materialize(
        duplicates.drop(*keys).toDF("product_id", "kept_product_id"),
        "repeated_products",
    )
    lines = lookup_join(raw["raw_order_items"], duplicates, "product_id", "left_semi")
    line_counts = lines.groupBy("product_id").agg(
        F.count_distinct("order_item_id").alias("n_lines")
    )
    return duplicates.join(line_counts, "product_id", "left").fillna({"n_lines": 0})
