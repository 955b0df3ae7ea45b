"""Streaming jobs for orders and order items."""

import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.joins import lookup_join
from tablewash.operators.quantiles import with_fences
from tablewash.operators.reshape import union_with_label
from tablewash.plans import catalogue, order_items
from tablewash.session import resolve_run_date, run_concurrently
from tablewash.sources.output import StepCache
from tablewash.sources.schemas import ORDERS
from tablewash.streaming.job import StreamJob, cached


class DedupOrders(StreamJob):
    """Maintains ``orders``: the order with the lowest id and the order count per customer and raw date string.

    A late-arriving order with a lower id replaces the stored order.
    """

    feed = "raw_orders"
    ignores_redeliveries = True

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table("orders", self._merge).write(
            batch.withColumn("n_orders", F.lit(1)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("orders", self._merge).read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        first_order = F.min_by(F.struct(*ORDERS.names), "order_id").alias("first")
        merged = df.groupBy("customer_id", "order_date").agg(
            first_order, F.sum("n_orders").alias("n_orders")
        )
        return merged.select("first.*", "n_orders")


class RouteOrderItems(StreamJob):
    """Appends each order item to ``order_items``, or to ``returns`` if its quantity is negative.

    Orphan product ids are remapped to the placeholder product. Duplicates are preserved. The catalogue's ids are
    materialized once and refreshed on restart only if its files have changed. Without a ``run_date``, each
    batch uses its processing date.
    """

    feed = "raw_order_items"
    ignores_redeliveries = False

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        run_date: datetime.date | None = None,
    ):
        super().__init__(spark, data_dir, output_dir)
        self.run_date = run_date

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Filter the catalogue to the batch's products to avoid shuffling it, regardless of its size.
        ordered_ids = batch.select("product_id").distinct()
        with cached(batch), cached(
            lookup_join(self._product_ids, ordered_ids, "product_id", "left_semi")
        ) as valid_ids:
            returned, sold = order_items.split_returns(
                order_items.remap_orphan_products_by_ids(batch, valid_ids)
            )
            return_date = F.lit(resolve_run_date(self.spark, self.run_date))
            returns = returned.withColumns(
                {
                    "quantity": order_items.returned_quantity(),
                    "return_date": return_date,
                }
            )
            run_concurrently(
                self.spark,
                partial(self.table("order_items").write, sold, batch_id),
                partial(self.table("returns").write, returns, batch_id),
            )

    def result(self) -> DataFrame:
        routed = union_with_label(
            {name: self.table(name).read() for name in ("order_items", "returns")},
            "destination",
        )
        return routed.select(
            "destination",
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "return_date",
        )

    @cached_property
    def _product_ids(self) -> DataFrame:
        version = self.delivery.fingerprint("raw_products")
        ids = self.delivery["raw_products"].select("product_id")
        return StepCache(self.spark, self.output_dir).once(
            f"product_ids_{version}", ids.distinct
        )


class PriceAlerts(StreamJob):
    """Maintains ``price_alerts``: per-product counts of items priced below and above the category's outlier fences.

    The fences are computed from the catalogue on the first run and stored, so they stay the same across restarts.
    """

    feed = "raw_order_items"
    ignores_redeliveries = False

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select("product_id", "unit_price_at_order")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fences = StepCache(self.spark, self.output_dir).once(
            "product_fences", self._product_fences
        )
        price = F.col("unit_price_at_order")
        is_low = price < F.col("lower_fence")
        is_high = price > F.col("upper_fence")
        outliers = lookup_join(batch, fences, "product_id", "inner").filter(
            is_low | is_high
        )
        alerts = outliers.select(
            "product_id",
            "category",
            is_low.cast("int").alias("n_low"),
            is_high.cast("int").alias("n_high"),
            price.alias("min_price"),
            price.alias("max_price"),
        )
        self.table("price_alerts", self._merge).write(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.table("price_alerts", self._merge).read()

    def _product_fences(self) -> DataFrame:
        products = catalogue.unify_categories(self.delivery["raw_products"])
        products_with_fences = with_fences(products, "unit_price", ["category"])
        return products_with_fences.select(
            "product_id", "category", "lower_fence", "upper_fence"
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id", "category").agg(
            F.sum("n_low").alias("n_low"),
            F.sum("n_high").alias("n_high"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders as a stream, deduplicating by customer and raw date string regardless of arrival order."""
    return DedupOrders(spark, data_dir).replay()


def stream_route_order_items(
    spark: SparkSession, data_dir: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Replay order items as a stream, routing each to sales or returns."""
    return RouteOrderItems(spark, data_dir, run_date=run_date).replay()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order items as a stream, alerting on products sold at outlier prices for their category."""
    return PriceAlerts(spark, data_dir).replay()
