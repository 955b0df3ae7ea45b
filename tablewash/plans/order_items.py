"""Split returns from sales and repair orphaned product references in order items."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators import inserts, integrity
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import assign_ids
from tablewash.plans import conventions as shop


def is_return() -> Column:
    """Return whether the item has a negative quantity, which marks a return recorded among the sales."""
    return F.col("quantity") < 0


def returned_quantity() -> Column:
    """Negate a return's quantity to make it positive. The minimum integer overflows and yields null."""
    return F.try_subtract(F.lit(0), "quantity")


def drop_removed_order_items(items: DataFrame, removed_orders: DataFrame) -> DataFrame:
    """Drop items whose order is listed as ``old_id`` in ``removed_orders``."""
    return integrity.cascade_delete(
        items, removed_orders.withColumnRenamed("old_id", "order_id"), "order_id"
    )


def split_returns(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order items into ``(returned, sold)``. Zero and null quantities count as sold."""
    return inserts.split_rows(items, is_return())


def build_returns(
    returned_items: DataFrame, run_date: datetime.date, first_id: int = 1
) -> DataFrame:
    """Build the returns table: one row per item, dated ``run_date``, with ids assigned in ``order_item_id`` order."""
    returns = returned_items.select(
        "order_item_id", returned_quantity().alias("quantity_returned")
    )
    with_ids = assign_ids(returns, "return_id", ["order_item_id"], first_id)
    return inserts.with_defaults(with_ids, {"return_date": run_date})


def remap_orphan_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Remap null or unknown product ids to the placeholder product."""
    return integrity.repair_orphans(
        items, products, "product_id", shop.PLACEHOLDER_PRODUCT_ID
    )


def remap_orphan_products_by_ids(items: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Remap orphans like ``remap_orphan_products``, but with a single join and no materialization.

    Intended for a small set of items. ``product_ids`` must hold the catalogue's distinct ids.
    """
    joined = lookup_join(
        items, product_ids.withColumn("_known_id", F.col("product_id")), "product_id"
    )
    resolved_id = F.coalesce("_known_id", F.lit(shop.PLACEHOLDER_PRODUCT_ID))
    return joined.withColumn("product_id", resolved_id).drop("_known_id")
