"""Low-cost approximate profiling for deliveries that are too large to profile exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import sketches
from tablewash.operators.integrity import mark_orphans
from tablewash.operators.profile import count_violations
from tablewash.operators.repair import normalize_email
from tablewash.operators.reshape import union_with_label
from tablewash.plans.catalogue import unify_categories
from tablewash.plans.order_items import is_return
from tablewash.sources.delivery import Delivery, read_table
from tablewash.sources.schemas import RAW_TABLES

# Midpoint of the error bounds: keys with a frequency of at least 0.5% are always reported, and those below 0.4% never are.
FREQUENT_KEY_SHARE = 0.0045
SAMPLE_FRACTION = 0.1


def approx_category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per standardized category, with a relative rank error of at most 0.1%."""
    products = unify_categories(read_table(spark, data_dir, "raw_products"))
    quartiles = sketches.approx_group_quartiles(products, "unit_price", ["category"])
    return quartiles.withColumnRenamed("n_values", "n_prices")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to distinguish key, free-text and categorical columns."""
    raw = Delivery(spark, data_dir)
    return union_with_label(
        {name: sketches.approx_distinct_counts(raw[name]) for name in RAW_TABLES},
        "table_name",
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values and hot keys: product ids, customer ids and emails in at least 0.5% of rows."""
    raw = Delivery(spark, data_dir)
    tables_by_column = {
        "product_id": raw["raw_order_items"],
        "customer_id": raw["raw_orders"],
        "email": normalize_email(raw["raw_customers"], "email"),
    }
    frequent_keys = {
        column: sketches.approx_frequent_values(df, column, FREQUENT_KEY_SHARE).select(
            F.col("value").cast("string").alias("key_value"), "n_rows", "n_total"
        )
        for column, df in tables_by_column.items()
    }
    return union_with_label(frequent_keys, "column_name")


def sampled_violation_rates(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate rule violation rates for order lines from a 10% random sample."""
    raw = Delivery(spark, data_dir)
    lines = raw["raw_order_items"]
    sample = sketches.sample_parquet_rows(lines, SAMPLE_FRACTION, seed)
    rules = {
        "quantity_negative": is_return(),
        "price_missing": F.isnull("unit_price_at_order"),
        "price_not_positive": F.col("unit_price_at_order") <= 0,
        "product_orphan": F.col("orphan"),
    }
    return count_violations(
        mark_orphans(sample, raw["raw_products"], "product_id", "orphan"), rules
    ).select(
        "rule",
        lines.agg(F.count("*")).scalar().alias("n_rows"),
        F.col("n_rows").alias("n_sampled"),
        F.try_divide("n_violations", "n_rows").alias("rate"),
    )
