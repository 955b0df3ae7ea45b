"""Downstream jobs on the cleaned shop data: a denormalized sales table and stock allocation for open orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import running_total
from tablewash.plans import conventions as shop
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.plans.order_items import drop_removed_order_items
from tablewash.session import run_concurrently
from tablewash.sources.delivery import Delivery
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.schemas import ORDER_ITEMS
from tablewash.sources.scratch import materialize

PERCENT = Decimal("0.01")


def publish_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sales``, partitioned by ``order_month``: clean order lines with their order, city, category and amounts.

    Amounts use exact decimal arithmetic, and anomalous values are not corrected. Missing attributes are null.
    The table is published only after its row count is verified to match the number of order lines.
    """
    pipeline = CleaningPipeline.with_narrow_orders(
        Delivery(spark, data_dir), "order_status", "payment_method"
    )
    sold_lines, removed_orders = run_concurrently(
        spark, pipeline.sold_lines, pipeline.removed_orders
    )
    lines = drop_removed_order_items(sold_lines, removed_orders)
    orders = pipeline.orders().select(
        "order_id", "order_date", "order_status", "customer_id"
    )
    orders = lookup_join(
        orders, pipeline.customers().select("customer_id", "city"), "customer_id"
    )
    products = pipeline.products().select(
        "product_id", "category", "needs_review", "unit_cost"
    )

    # Join products first so that the wider order columns are shuffled only once, in the join on order_id.
    lines_with_products = lookup_join(
        sold_lines.select(*ORDER_ITEMS.names), products, "product_id"
    )
    facts = lookup_join(
        drop_removed_order_items(lines_with_products, removed_orders),
        orders,
        "order_id",
    )
    # Rebalancing produces a few large files per month while still splitting skewed months across tasks. The amounts
    # are wider than their operands, so they are computed after the shuffle.
    facts = facts.withColumn("order_month", F.trunc("order_date", "month")).hint(
        "rebalance", "order_month"
    )

    units = F.col("quantity").cast("decimal(10)")
    percent_paid = 100 - F.col("discount_pct").cast("decimal(10)")
    sales = facts.select(
        "order_item_id",
        "order_id",
        "order_date",
        "order_month",
        "order_status",
        "customer_id",
        "city",
        "product_id",
        "category",
        "needs_review",
        "quantity",
        (units * F.col("unit_price_at_order") * percent_paid * PERCENT)
        .cast("decimal(38,4)")
        .alias("net_amount"),
        (units * F.col("unit_cost")).cast("decimal(22,2)").alias("cost_amount"),
    )

    def verify_row_count(written_tables: Tables) -> None:
        n_sales, n_lines = run_concurrently(
            spark, written_tables["sales"].count, lines.count
        )
        if n_sales != n_lines:
            raise DataQualityError(
                f"the sales table has {n_sales} rows for {n_lines} order lines"
            )

    output = OutputFolder(spark, output_dir)
    published = output.publish_all(
        {"sales": sales},
        verify_row_count,
        partition_by=["order_month"],
        compression="zstd",
    )
    return published["sales"].select(*sales.columns)


def allocate_stock_to_orders(
    spark: SparkSession, data_dir: str, open_status: str = shop.OPEN_STATUS
) -> DataFrame:
    """Allocate the cleaned stock to open order lines in FIFO order, and flag the orders that are fully covered.

    Orders with a null date sort last, and lines are deduplicated. A line keeps its allocation even if another
    line of its order has a shortfall. The placeholder product has no stock, and the inventory is not modified.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    columns = ["order_item_id", "order_id", "product_id", "quantity"]
    lines = pipeline.order_items().filter(F.col("quantity") > 0).select(*columns)
    open_orders = (
        pipeline.orders()
        .filter(F.col("order_status") == open_status)
        .select("order_id", "order_date")
    )
    demand = lookup_join(
        lines, materialize(open_orders, "open_orders"), "order_id", "inner"
    ).distinct()
    fifo_order = [F.asc_nulls_last("order_date"), "order_id", "order_item_id"]
    cumulative_demand = running_total(
        materialize(demand, "demand"),
        "quantity",
        ["product_id"],
        fifo_order,
        "wanted_so_far",
    )

    inventory = pipeline.inventory().filter(
        F.col("product_id") != shop.PLACEHOLDER_PRODUCT_ID
    )
    stock = inventory.groupBy("product_id").agg(F.sum("stock_quantity").alias("stock"))
    excess_demand = F.col("wanted_so_far") - F.coalesce("stock", F.lit(0))
    shortfall = F.least(F.greatest(excess_demand, F.lit(0)), "quantity").cast("int")
    allocations = lookup_join(cumulative_demand, stock, "product_id").select(
        *columns,
        (F.col("quantity") - shortfall).alias("units_allocated"),
        shortfall.alias("units_short"),
    )
    allocations = materialize(allocations, "served_lines")
    order_coverage = allocations.groupBy("order_id").agg(
        (F.max("units_short") == 0).alias("order_covered")
    )
    return lookup_join(allocations, order_coverage, "order_id", "inner")
