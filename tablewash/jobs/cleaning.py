"""Single-table cleaning jobs. Each produces the same rows as the full pipeline in ``shop_run``."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tablewash.functions import dates
from tablewash.operators import profile, repair
from tablewash.operators.verify import require_no_violations
from tablewash.plans import catalogue, customers, order_items, orders, quality
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.plans.conventions import DATE_LAYOUTS
from tablewash.session import resolve_run_date
from tablewash.sources.delivery import Delivery, read_table, scan_table
from tablewash.sources.output import OutputFolder, Tables, register_view
from tablewash.sources.schemas import ORDERS


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair contact data, then merge accounts with the same email or an alias of it.

    Writes ``customers`` and a ``customer_id_map`` covering both merges, after verifying that emails are
    normalized and unique. Accounts without an email are merged into one; use ``merge_customers_keep_missing``
    to avoid this.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    tables = {
        "customers": pipeline.customers(),
        "customer_id_map": customers.build_id_map(pipeline.merges()),
    }

    def verify(outputs: Tables) -> None:
        quality.require_no_blocking_violations(
            quality.customer_violations(outputs["customers"])
        )

    return OutputFolder(spark, output_dir).publish_all(tables, verify)["customers"]


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign orders to merged customers, deduplicate, set blank payment methods to null and parse dates.

    Writes ``orders``, ``removed_orders`` and ``order_date_quarantine`` (unparseable dates), after verifying
    that orders are unique by customer and date string.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    deduped_orders = pipeline.kept_orders()
    tables = {
        "orders": orders.repair_orders(deduped_orders),
        "order_date_quarantine": orders.find_unparseable_dates(deduped_orders),
        "removed_orders": pipeline.removed_orders(),
    }

    def verify() -> None:
        quality.require_no_blocking_violations(
            quality.count_order_violations(deduped_orders, once_repaired=False)
        )

    return OutputFolder(spark, output_dir).publish_all(tables, meanwhile=[verify])[
        "orders"
    ]


def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Drop items from duplicate orders, split out returns and map unknown products to the placeholder.

    Writes ``order_items`` and ``returns`` after verifying that every order item references an existing product.
    """
    pipeline = CleaningPipeline.with_narrow_orders(Delivery(spark, data_dir))
    tables = {
        "order_items": pipeline.order_items,
        "returns": partial(pipeline.returns, resolve_run_date(spark, run_date)),
    }

    def verify(outputs: Tables) -> None:
        quality.require_no_blocking_violations(
            quality.count_order_item_violations(
                outputs["order_items"], pipeline.products()
            )
        )

    return OutputFolder(spark, output_dir).publish_all(tables, verify)["order_items"]


def split_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Move order items with a negative quantity into a new returns table, with IDs starting at 1.

    Writes ``returns`` and the remaining ``sold_lines``. Both exclude items from duplicate orders.
    Use ``append_returns`` to append to an existing table instead.
    """
    pipeline = CleaningPipeline.with_narrow_orders(Delivery(spark, data_dir))
    tables = {
        "returns": partial(pipeline.returns, resolve_run_date(spark, run_date)),
        "sold_lines": lambda: order_items.split_returns(pipeline.kept_lines())[1],
    }
    return OutputFolder(spark, output_dir).publish_all(tables)["returns"]


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize categories, flag non-positive prices for review and add the placeholder product.

    Writes ``products`` and ``price_outliers``.
    """
    products = read_table(spark, data_dir, "raw_products")
    tables = {
        "products": catalogue.repair_products(products),
        "price_outliers": partial(catalogue.price_outliers, products),
    }
    return OutputFolder(spark, output_dir).publish_all(tables)["products"]


def clean_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clamp negative stock to zero and trim warehouse locations. Writes ``inventory`` after verification."""
    tables = {
        "inventory": catalogue.repair_inventory(
            read_table(spark, data_dir, "raw_inventory")
        )
    }

    def verify(outputs: Tables) -> None:
        quality.require_no_blocking_violations(
            quality.inventory_violations(outputs["inventory"])
        )

    return OutputFolder(spark, output_dir).publish_all(tables, verify)["inventory"]


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of cleaned customers who have never ordered, for activation campaigns.

    The view is named ``customers_without_orders``. Cancelled orders and orders reassigned from a merged
    account both count as orders.
    """
    segment = CleaningPipeline(Delivery(spark, data_dir)).customers_without_orders()
    return register_view(segment, "customers_without_orders")


def retype_order_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert order dates from strings to dates and return each distinct string with its parsed value.

    Writes all orders to ``dated_orders``, with null for unparseable dates. With ``strict``, an unparseable date
    fails the job before anything is written. A column that is already ``DateType`` is left unchanged.
    """
    schema_without_date = StructType(
        [field for field in ORDERS if field.name != "order_date"]
    )
    raw_orders = scan_table(
        spark, Delivery(spark, data_dir).path("raw_orders"), schema_without_date
    )
    date_strings = raw_orders.select(
        F.col("order_date").cast("string").alias("date_text")
    ).dropna()
    format_label = (
        F.when(dates.matches_date_format("date_text", dates.ISO_FORMAT), "iso")
        .when(dates.matches_date_format("date_text", dates.DOT_FORMAT), "dotted")
        .when(dates.matches_date_format("date_text", dates.SLASH_FORMAT), "slashed")
        .otherwise("other")
    )
    parse_results = profile.value_counts(date_strings, "date_text").select(
        "date_text",
        format_label.alias("shape"),
        dates.parse_date("date_text", DATE_LAYOUTS).alias("order_day"),
        "n_rows",
    )
    if strict:
        require_no_violations(
            parse_results.filter(F.isnull("order_day")),
            "some order dates cannot be read",
        )
    parsed_orders = repair.retype_column(
        raw_orders,
        "order_date",
        DateType(),
        "raise" if strict else "null",
        DATE_LAYOUTS,
    )
    OutputFolder(spark, output_dir).publish("dated_orders", parsed_orders)
    return parse_results
