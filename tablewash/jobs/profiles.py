"""Profiling jobs for a raw delivery: distinct values, frequencies and extreme values per column.

The data is not cleaned first, and duplicate rows are counted unless a job says otherwise.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.operators import profile, quantiles, ranking
from tablewash.operators.repair import blank_to_null
from tablewash.operators.reshape import unpivot_columns, union_with_label, union_all
from tablewash.plans import catalogue
from tablewash.session import resolve_run_date
from tablewash.sources.delivery import Delivery, id_column, read_table
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import DATE, ID, MONEY

EXTREME_VALUES_LIMIT = 100


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the descriptive columns as strings."""
    columns = {
        "raw_customers": [
            "first_name",
            "last_name",
            "phone",
            "city",
            "registration_date",
            "marketing_channel",
            "loyalty_member",
        ],
        "raw_orders": [
            "order_date",
            "order_status",
            "payment_method",
            "shipping_cost",
            "total_amount",
            "marketing_channel",
        ],
        "raw_order_items": ["discount_pct"],
        "raw_products": ["product_name", "category", "brand"],
    }
    return profile.distinct_values(
        _unpivot_columns(spark, data_dir, columns),
        "raw_value",
        ["table_name", "column_name"],
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each city, discount, category, brand and active flag occurs."""
    columns = {
        "raw_customers": ["city"],
        "raw_order_items": ["discount_pct"],
        "raw_products": ["category", "brand", "is_active"],
    }
    return profile.value_counts(
        _unpivot_columns(spark, data_dir, columns), "raw_value", ["column_name"]
    )


def normalized_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and product names, ignoring case and surrounding whitespace."""
    columns = {"raw_customers": ["email"], "raw_products": ["product_name"]}
    return profile.find_normalized_duplicates(
        _unpivot_columns(spark, data_dir, columns), "raw_value", ["column_name"]
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, emails, categories and brands that differ only in case or surrounding whitespace."""
    columns = {
        "raw_customers": ["first_name", "email"],
        "raw_products": ["product_name", "category", "brand"],
    }
    return profile.find_spelling_variants(
        _unpivot_columns(spark, data_dir, columns), "raw_value", ["column_name"]
    )


def encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct city and category with its bytes to expose homoglyphs and encoding errors."""
    columns = {"raw_customers": ["city"], "raw_products": ["category"]}
    return profile.encoding_profile(
        _unpivot_columns(spark, data_dir, columns), "raw_value", ["column_name"]
    )


def format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize phone numbers, postal codes and date strings by format pattern, such as ``99-999``."""
    columns = {
        "raw_customers": ["phone", "postal_code", "registration_date"],
        "raw_orders": ["order_date"],
    }
    return profile.profile_text_patterns(
        _unpivot_columns(spark, data_dir, columns), "raw_value", ["column_name"]
    )


def lines_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines per order and per product, sorted by descending count."""
    keys = unpivot_columns(
        read_table(spark, data_dir, "raw_order_items"),
        ["order_id", "product_id"],
        value_type=ID,
    )
    return profile.count_rows_per_key(keys, "raw_value", ["column_name"]).toDF(
        "key_column", "key_value", "n_lines"
    )


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count for each customer id, including null, that has more than one order."""
    orders = read_table(spark, data_dir, "raw_orders")
    return profile.find_duplicate_keys(orders, "customer_id").withColumnRenamed(
        "n_rows", "n_orders"
    )


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing emails, missing phones and non-positive order totals as a quick check of a delivery."""
    raw = Delivery(spark, data_dir)
    customer_rules = {
        "email_missing": text.is_missing("email"),
        "phone_missing": text.is_null_or_empty("phone"),
    }
    order_rules = {"total_not_positive": F.col("total_amount") <= 0}
    return union_all(
        [
            profile.count_violations(raw["raw_customers"], customer_rules),
            profile.count_violations(raw["raw_orders"], order_rules),
        ]
    )


def missing_payments_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders without a payment method per status, to see whether cancellations explain them."""
    orders = blank_to_null(read_table(spark, data_dir, "raw_orders"), "payment_method")
    return profile.count_nulls_by_group(
        orders, "payment_method", "order_status"
    ).withColumnRenamed("n_rows", "n_orders")


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the range and mean of line prices, catalogue prices and costs, and the latest birth date."""
    raw = Delivery(spark, data_dir)
    lines = raw["raw_order_items"].select(
        F.col("unit_price_at_order").alias("line_price")
    )
    products = raw["raw_products"].select(
        F.col("unit_price").alias("price"), F.col("unit_cost").alias("cost")
    )
    birth_date_stats = profile.column_stats(raw["raw_customers"], ["birth_date"])
    table_stats = union_all(
        [
            profile.column_stats(lines, lines.columns),
            profile.column_stats(products, products.columns),
            birth_date_stats.select(F.col("birth_date_max").alias("latest_birth_date")),
        ]
    )
    return table_stats.agg(*(F.max(stat).alias(stat) for stat in table_stats.columns))


def customer_ages(
    spark: SparkSession, data_dir: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Compute each customer's age in completed years as of the run date, oldest first."""
    birth_dates = read_table(spark, data_dir, "raw_customers").select(
        "customer_id", "birth_date"
    )
    sorted_birth_dates = ranking.sort_non_null_rows(
        birth_dates, "customer_id", "birth_date", descending=False
    )
    return profile.with_age(
        sorted_birth_dates, "birth_date", resolve_run_date(spark, run_date)
    )


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 quantities and prices, and the 100 earliest and latest product launch dates."""
    raw = Delivery(spark, data_dir)

    def get_top_values(table: str, column: str, descending: bool) -> DataFrame:
        values = raw[table].select(F.col(id_column(table)).alias("row_id"), column)
        top_rows = ranking.top_rows(
            values, "row_id", column, EXTREME_VALUES_LIMIT, descending=descending
        )
        if values.schema[column].dataType == DATE:
            return top_rows.select(
                "position", "row_id", F.col(column).alias("date_value")
            )
        return top_rows.select(
            "position", "row_id", F.col(column).cast(MONEY).alias("number_value")
        )

    rankings = {
        "largest_quantity": get_top_values(
            "raw_order_items", "quantity", descending=True
        ),
        "dearest_line": get_top_values(
            "raw_order_items", "unit_price_at_order", descending=True
        ),
        "dearest_product": get_top_values(
            "raw_products", "unit_price", descending=True
        ),
        "first_launch": get_top_values("raw_products", "launch_date", descending=False),
        "last_launch": get_top_values("raw_products", "launch_date", descending=True),
    }
    return union_with_label(rankings, "list_name")


def lines_by_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number the order lines with a non-null price by descending price, and write ``lines_by_price`` in that order."""
    lines = read_table(spark, data_dir, "raw_order_items").filter(
        F.isnotnull("unit_price_at_order")
    )
    line_prices = lines.select("order_item_id", "product_id", "unit_price_at_order")
    ranked_lines = ranking.assign_ids(
        line_prices, "position", [F.desc("unit_price_at_order"), "order_item_id"]
    )
    OutputFolder(spark, output_dir).publish("lines_by_price", ranked_lines)
    return ranked_lines


def category_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct prices of each normalized category."""
    products = catalogue.unify_categories(read_table(spark, data_dir, "raw_products"))
    return profile.distinct_combinations(products, ["category", "unit_price"])


def category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact price quartiles and outlier fences of each normalized category."""
    products = catalogue.unify_categories(read_table(spark, data_dir, "raw_products"))
    stat_columns = (
        F.col(name).cast("double")
        for name in ("q1", "q3", "lower_fence", "upper_fence")
    )
    quartiles = quantiles.group_quartiles(products, "unit_price", ["category"])
    return quartiles.select(
        "category", F.col("n_values").alias("n_prices"), *stat_columns
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that are price outliers within their normalized category, by descending price.

    An outlier lies more than 1.5 interquartile ranges outside the quartiles. Outliers may be legitimate
    premium products, so they are only reported.
    """
    outliers = catalogue.price_outliers(read_table(spark, data_dir, "raw_products"))
    return outliers.orderBy(F.desc("unit_price"), "product_id")


def _unpivot_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot each table's given columns into one string column so a single aggregation can profile them all."""
    raw = Delivery(spark, data_dir)
    return union_with_label(
        {table: unpivot_columns(raw[table], names) for table, names in columns.items()},
        "table_name",
    )
