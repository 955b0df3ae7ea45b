"""The cleaning pipeline and the dependencies between its tables.

Step order affects the result: customers are merged, orders are remapped to the surviving customers and
deduplicated before their dates are parsed, items of removed orders are dropped, and only then are returns
split out.
"""

import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from tablewash.operators import dedup, integrity, repair
from tablewash.plans import catalogue, customers, order_items, orders
from tablewash.session import run_concurrently
from tablewash.sources.delivery import Delivery
from tablewash.sources.output import StepCache
from tablewash.sources.scratch import materialize


class CleaningPipeline:
    """Builds the clean tables for one delivery. Each method reads only the raw tables it depends on.

    Shared intermediate results are computed once and cached in ``step_cache``: the account merges, the
    reassigned orders, and the duplicates among those orders. The clean tables themselves stay lazy.
    """

    def __init__(self, raw: Delivery, step_cache: StepCache | None = None):
        self.raw = raw
        self._steps = step_cache or StepCache(raw.spark)

    @classmethod
    def with_narrow_orders(cls, raw: Delivery, *columns: str) -> Self:
        """Prune orders to their id, deduplication keys and ``columns``, for jobs that do not publish orders."""
        pruned_orders = raw["raw_orders"].select(
            "order_id", "customer_id", "order_date", *columns
        )
        return cls(raw.with_tables(raw_orders=pruned_orders))

    def merges(self) -> DataFrame:
        """Return the accounts removed by merging; see ``customers.find_merges``."""
        return self._steps.once(
            "merges", lambda: customers.find_merges(self.raw["raw_customers"])
        )

    def accounts(self) -> DataFrame:
        """Return the clean customers with cities unchanged, for callers that do not need the city mapping."""
        return customers.merge_accounts(self.raw["raw_customers"], self.merges())

    def customers(self) -> DataFrame:
        """Return the clean customers."""
        return repair.map_values(self.accounts(), "city", self.raw["city_mapping"])

    def reassigned_orders(self) -> DataFrame:
        """Return all raw orders with customer ids remapped to the surviving accounts.

        They have the same customers and dates as the clean orders, which makes them the cheaper source
        wherever duplicates do not matter.
        """
        return orders.remap_customer_ids(self.raw["raw_orders"], self.merges())

    def kept_orders(self) -> DataFrame:
        """Return the deduplicated orders with their raw payment methods and date strings."""
        return self._order_duplicates().kept()

    def removed_orders(self) -> DataFrame:
        """Return a mapping from each duplicate order (``old_id``) to its surviving order (``new_id``)."""
        return self._order_duplicates().removed()

    def orders(self) -> DataFrame:
        """Return the clean orders."""
        return orders.repair_orders(self.kept_orders())

    def customers_without_orders(self) -> DataFrame:
        """Return the clean customers who have no orders."""
        return integrity.find_childless_parents(
            self.customers(), self.reassigned_orders(), "customer_id"
        )

    def kept_lines(self) -> DataFrame:
        """Return the order items, sold or returned, that do not belong to a removed order."""
        return order_items.drop_removed_order_items(
            self.raw["raw_order_items"], self.removed_orders()
        )

    def sold_lines(self) -> DataFrame:
        """Return the sold items with orphaned product ids remapped, including items of removed orders."""
        _, sold = order_items.split_returns(self.raw["raw_order_items"])
        return order_items.remap_orphan_products(sold, self.raw["raw_products"])

    def order_items(self) -> DataFrame:
        """Return the clean order items."""
        sold, removed_orders = run_concurrently(
            self.raw.spark, self.sold_lines, self.removed_orders
        )
        return order_items.drop_removed_order_items(sold, removed_orders)

    def returns(self, run_date: datetime.date) -> DataFrame:
        """Build the returns table. The few returned items are materialized first because sorting scans them twice."""
        returned, _ = order_items.split_returns(self.raw["raw_order_items"])
        materialize_returns = partial(
            materialize,
            returned.select("order_item_id", "order_id", "quantity"),
            "returned_lines",
        )
        returned, removed_orders = run_concurrently(
            self.raw.spark, materialize_returns, self.removed_orders
        )
        return order_items.build_returns(
            order_items.drop_removed_order_items(returned, removed_orders), run_date
        )

    def products(self) -> DataFrame:
        """Return the clean products."""
        return catalogue.repair_products(self.raw["raw_products"])

    def inventory(self) -> DataFrame:
        """Return the clean inventory."""
        return catalogue.repair_inventory(self.raw["raw_inventory"])

    def _order_duplicates(self) -> dedup.DedupResult:
        reassigned = self._steps.once("reassigned_orders", self.reassigned_orders)
        return orders.dedup_by_date_text(
            reassigned, partial(self._steps.once, "disputed_orders")
        )
