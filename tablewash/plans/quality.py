"""Data quality rules evaluated before and after cleaning.

All rules for a table, raw or clean, are evaluated in one pass, yielding ``rule``, ``n_violations`` and
``n_rows``. The same counts populate the quality report and determine whether a table may be published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.functions import dates, text
from tablewash.operators.integrity import mark_orphans
from tablewash.operators.profile import count_violations
from tablewash.operators.reshape import union_with_label
from tablewash.plans import conventions as shop
from tablewash.plans.customers import (
    has_alias_email,
    has_nonstandard_phone,
    has_valid_postal_code,
)
from tablewash.plans.order_items import is_return
from tablewash.plans.orders import repair_orders
from tablewash.sources.delivery import Delivery

# These rules must have no violations after cleaning. The others track issues that cleaning only flags or cannot fix.
BLOCKING_RULES = (
    "email_unnormalized",
    "email_surplus",
    "order_surplus",
    "product_orphan",
    "stock_negative",
    "location_untrimmed",
)


def customer_violations(customers: DataFrame) -> DataFrame:
    """Count email, phone and postal code violations."""
    under_review = F.col("postal_code") == shop.UNVERIFIED_POSTAL_CODE
    rules = {
        "email_unnormalized": text.is_unnormalized("email"),
        "email_alias": has_alias_email(),
        "phone_missing": text.is_null_or_empty("phone"),
        "phone_format": has_nonstandard_phone(),
        "postal_format": ~under_review & ~has_valid_postal_code(),
        "postal_review": under_review,
    }
    return count_violations(
        customers, rules, unique=("email_surplus", [text.normalized("email")])
    )


def count_order_violations(orders: DataFrame, *, once_repaired: bool) -> DataFrame:
    """Count duplicate orders and payment method and date violations.

    Duplicates are defined by the raw date string, which clean orders no longer have, so ``orders`` must always
    contain raw dates. Set ``once_repaired`` to evaluate the other rules on the repaired values.
    """
    orders = orders.withColumn("_date_text", F.col("order_date"))
    rules = {
        "payment_blank": text.is_blank("payment_method"),
        "date_format": ~dates.matches_date_format(
            F.col("order_date").cast("string"), dates.ISO_FORMAT
        ),
        "date_missing": F.isnull("order_date"),
    }
    orders_to_check = repair_orders(orders) if once_repaired else orders
    return count_violations(
        orders_to_check, rules, unique=("order_surplus", ["customer_id", "_date_text"])
    )


def count_order_item_violations(
    items: DataFrame, products: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count negative quantities and orphaned items, pre-aggregating by product before the catalogue join.

    ``weight`` optionally names a column holding the number of items each row represents.
    """
    counts = items.groupBy("product_id", is_return().alias("returned")).agg(
        F.sum(weight or F.lit(1)).alias("count")
    )
    rules = {"quantity_negative": F.col("returned"), "product_orphan": F.col("orphan")}
    return count_violations(
        mark_orphans(counts, products, "product_id", "orphan"), rules, weight="count"
    )


def product_violations(products: DataFrame) -> DataFrame:
    """Count products with a nonstandard category."""
    return count_violations(
        products, {"category_nonstandard": ~F.col("category").isin(*shop.CATEGORIES)}
    )


def inventory_violations(inventory: DataFrame) -> DataFrame:
    """Count negative stock quantities and untrimmed warehouse locations."""
    rules = {
        "stock_negative": F.col("stock_quantity") < 0,
        "location_untrimmed": text.is_untrimmed("warehouse_location"),
    }
    return count_violations(inventory, rules)


def raw_violations(raw: Delivery) -> DataFrame:
    """Count violations in all five raw tables, labeled by ``table_name``."""
    counts = {
        "customers": customer_violations(raw["raw_customers"]),
        "orders": count_order_violations(raw["raw_orders"], once_repaired=False),
        "order_items": count_order_item_violations(
            raw["raw_order_items"], raw["raw_products"]
        ),
        "products": product_violations(raw["raw_products"]),
        "inventory": inventory_violations(raw["raw_inventory"]),
    }
    return union_with_label(counts, "table_name")


def count_clean_table_violations(
    customers: DataFrame,
    kept_orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Count violations in all five clean tables, labeled by ``table_name``. ``kept_orders`` must have raw dates."""
    counts = {
        "customers": customer_violations(customers),
        "orders": count_order_violations(kept_orders, once_repaired=True),
        "order_items": count_order_item_violations(order_items, products),
        "products": product_violations(products),
        "inventory": inventory_violations(inventory),
    }
    return union_with_label(counts, "table_name")


def quality_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare raw and clean violation counts, returning ``table_name``, ``rule``, ``n_before`` and ``n_after``."""
    stages = {"n_before": before, "n_after": after}
    counts = (
        F.max(F.when(F.col("stage") == stage, F.col("n_violations"))).alias(stage)
        for stage in stages
    )
    return union_with_label(stages, "stage").groupBy("table_name", "rule").agg(*counts)


def require_no_blocking_violations(
    violations: DataFrame, count_column: str = "n_violations"
) -> None:
    """Raise ``DataQualityError`` if any blocking rule still has violations."""
    failed_rules = violations.filter(
        F.col("rule").isin(*BLOCKING_RULES) & (F.col(count_column) > 0)
    )
    if remaining := dict(failed_rules.select("rule", count_column).collect()):
        raise DataQualityError(
            f"rows still break these rules after cleaning: {remaining}"
        )
