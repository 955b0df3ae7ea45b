"""Cleaning rules for products and inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators import inserts, quantiles, repair
from tablewash.plans import conventions as shop

CATEGORY_SYNONYMS = {
    name.lower(): name for name in shop.CATEGORIES
} | shop.ENGLISH_CATEGORIES


def unify_categories(products: DataFrame) -> DataFrame:
    """Map known category variants to their canonical names, leaving unknown values unchanged."""
    return repair.map_synonyms(products, "category", CATEGORY_SYNONYMS)


def flag_nonpositive_prices(products: DataFrame) -> DataFrame:
    """Set ``needs_review`` for zero or negative prices. The products may be gifts, so prices are not changed."""
    return repair.flag_rows(products, F.col("unit_price") <= 0, "needs_review")


def repair_products(products: DataFrame) -> DataFrame:
    """Standardize categories, flag non-positive prices and add the placeholder product, which is not flagged."""
    placeholder_id = shop.PLACEHOLDER_PRODUCT_ID
    placeholder = products.sparkSession.range(
        placeholder_id, placeholder_id + 1, numPartitions=1
    ).toDF("product_id")
    repaired = flag_nonpositive_prices(unify_categories(products))
    return inserts.insert_if_absent(
        repaired, placeholder, "product_id", defaults=shop.PLACEHOLDER_PRODUCT
    )


def price_outliers(products: DataFrame) -> DataFrame:
    """Return products whose price is an IQR outlier within their standardized category."""
    prices = unify_categories(products).select(
        "product_id", "product_name", "category", "unit_price"
    )
    return quantiles.find_iqr_outliers(prices, "unit_price", ["category"])


def repair_inventory(inventory: DataFrame) -> DataFrame:
    """Clamp negative stock to zero and trim warehouse locations."""
    return repair.trim_columns(
        repair.clamp_min(inventory, "stock_quantity", 0), ["warehouse_location"]
    )
