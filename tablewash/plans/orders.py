"""Remap customer ids, deduplicate orders and parse order dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tablewash.functions import dates
from tablewash.operators import dedup, repair
from tablewash.plans import conventions as shop


def order_day() -> Column:
    """Parse the ``order_date`` string to a date, or null if it is unparseable."""
    return dates.parse_date("order_date", shop.DATE_LAYOUTS)


def requires_payment() -> Column:
    """Return whether the order has a non-null status other than cancelled."""
    return F.col("order_status") != shop.CANCELLED


def remap_customer_ids(orders: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign the orders of merged accounts to the final survivors. One join covers both merge passes."""
    id_map = merges.filter(F.isnotnull("heir_id")).select(
        "old_id", F.col("heir_id").alias("new_id")
    )
    return dedup.remap_keys(orders, "customer_id", id_map)


def dedup_by_date_text(
    orders: DataFrame, materializer: dedup.Materializer | None = None
) -> dedup.DedupResult:
    """Keep the lowest id per customer and raw date string. Nulls match; the same date in two formats does not."""
    return dedup.dedup_transactions(
        orders, "order_id", ["customer_id", "order_date"], "group", materializer
    )


def dedup_by_day(orders: DataFrame) -> dedup.DedupResult:
    """Add ``order_day`` and keep the lowest id per customer and day. Orders missing either key are kept."""
    with_day = orders.withColumn("order_day", order_day())
    return dedup.dedup_transactions(
        with_day, "order_id", ["customer_id", "order_day"], missing_keys="keep"
    )


def repair_texts(orders: DataFrame) -> DataFrame:
    """Set blank payment methods to null and reformat day-first dates as ISO strings."""
    cleaned = repair.blank_to_null(orders, "payment_method")
    return repair.normalize_dates(cleaned, "order_date", shop.DAY_FIRST_LAYOUTS)


def repair_orders(orders: DataFrame) -> DataFrame:
    """Set blank payment methods to null and convert ``order_date`` to a date, or null if it is unparseable."""
    cleaned = repair.blank_to_null(orders, "payment_method")
    return repair.retype_column(
        cleaned, "order_date", DateType(), on_error="null", layouts=shop.DATE_LAYOUTS
    )


def find_unparseable_dates(orders: DataFrame) -> DataFrame:
    """Return the id and raw date string of orders whose date ``repair_orders`` cannot parse."""
    return orders.filter(F.isnotnull("order_date") & order_day().isNull()).select(
        "order_id", "order_date"
    )
