"""Business analyses that follow up on the cleaning job's findings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import dates
from tablewash.operators.integrity import mark_orphans
from tablewash.operators.joins import lookup_join
from tablewash.operators.quantiles import group_quantiles
from tablewash.plans import order_items, orders
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.plans.conventions import DATE_LAYOUTS, PLACEHOLDER_PRODUCT_ID
from tablewash.sources.delivery import Delivery
from tablewash.sources.scratch import materialize


def activation_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers without orders and compute the median days to first order for each cohort.

    Cohorts are defined by registration month and marketing channel. Days are counted from registration to the
    first dated order, after both customer merges.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    cohort_keys = ["cohort_month", "marketing_channel"]
    accounts = pipeline.accounts().select(
        "customer_id",
        "marketing_channel",
        dates.parse_date("registration_date", DATE_LAYOUTS).alias("registered"),
    )
    first_orders = pipeline.reassigned_orders().groupBy("customer_id")
    first_orders = first_orders.agg(
        F.min(orders.order_day()).alias("first_order"), F.lit(True).alias("has_ordered")
    )
    wait_counts = (
        accounts.join(first_orders, "customer_id", "left")
        .withColumn("cohort_month", F.trunc("registered", "month"))
        .groupBy(*cohort_keys, F.datediff("first_order", "registered").alias("wait"))
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.isnull("has_ordered")).alias("n_without_orders"),
        )
    )
    wait_counts = materialize(wait_counts, "waits")
    cohort_sizes = wait_counts.groupBy(*cohort_keys).agg(
        *(F.sum(name).alias(name) for name in ("n_customers", "n_without_orders"))
    )
    medians = group_quantiles(
        wait_counts,
        "wait",
        cohort_keys,
        {"median": Decimal("0.5")},
        weight="n_customers",
    )
    medians = medians.select(
        *cohort_keys, F.col("median").cast("double").alias("median_wait_days")
    )
    return lookup_join(cohort_sizes, medians, cohort_keys, nulls_match=True)


def negative_stock_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's negative stock, before it is clamped to zero, with its on-hand stock and sales."""
    raw = Delivery(spark, data_dir)
    stock = F.col("stock_quantity")
    shortages = (
        raw["raw_inventory"]
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            (-_total(stock, stock < 0)).alias("units_short"),
            _total(stock, stock > 0).alias("units_on_hand"),
        )
        .filter(F.col("units_short") > 0)
    )
    sold_items = raw["raw_order_items"].filter(F.col("quantity") > 0)
    demand = sold_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_ordered")
    )
    shortages_with_demand = shortages.join(demand, "product_id", "left").fillna(
        {"units_ordered": 0}
    )
    flagged = mark_orphans(
        shortages_with_demand, raw["raw_products"], "product_id", "unknown"
    )
    return flagged.withColumn("in_catalogue", ~F.col("unknown")).drop("unknown")


def sales_and_returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sold and returned order items and units by cleaned category, including the placeholder's.

    Items are pre-aggregated by product before joining the catalogue, so best sellers do not skew the join.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    is_return = F.coalesce(order_items.is_return(), F.lit(False))
    metrics = {
        "n_sold_lines": F.count_if(~is_return),
        "units_sold": _total(F.col("quantity"), ~is_return),
        "n_returned_lines": F.count_if(is_return),
        "units_returned": _total(order_items.returned_quantity(), is_return),
    }
    product_totals = pipeline.kept_lines().groupBy("product_id")
    product_totals = product_totals.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    products = pipeline.products().select(
        "product_id", "category", F.lit(True).alias("known")
    )
    fallback_category = (
        products.filter(F.col("product_id") == PLACEHOLDER_PRODUCT_ID)
        .select("category")
        .scalar()
    )
    category = F.when(F.col("known"), F.col("category")).otherwise(fallback_category)
    categorized = product_totals.join(products, "product_id", "left").withColumn(
        "category", category
    )
    return categorized.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _total(value: Column, condition: Column) -> Column:
    """Sum the values where the condition is true, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
