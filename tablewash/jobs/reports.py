"""Reports on the records that the cleaning job changes, removes or leaves for manual review."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import audit, integrity, profile, repair
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import (
    diff_cells,
    label_violations,
    union_with_label,
    union_all,
)
from tablewash.plans import catalogue, customers, order_items, orders, quality
from tablewash.plans import conventions as shop
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.session import run_concurrently
from tablewash.sources.delivery import Delivery, id_column
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.scratch import materialize

# Relationship name -> (child table, parent table, join key).
FOREIGN_KEYS = {
    "orders_customers": ("orders", "customers", "customer_id"),
    "order_items_orders": ("order_items", "orders", "order_id"),
    "order_items_products": ("order_items", "products", "product_id"),
    "inventory_products": ("inventory", "products", "product_id"),
}


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``quality_report``: the number of rows violating each rule before and after cleaning."""
    raw = Delivery(spark, data_dir)
    pipeline = CleaningPipeline.with_narrow_orders(raw, "payment_method")

    def count_order_violations() -> list[DataFrame]:
        before = quality.count_order_violations(raw["raw_orders"], once_repaired=False)
        return [
            before,
            quality.count_order_violations(pipeline.kept_orders(), once_repaired=True),
        ]

    def count_line_violations() -> list[DataFrame]:
        """Count raw and clean order line violations from pre-aggregated counts, so the lines are scanned once."""
        lines = lookup_join(
            raw["raw_order_items"], pipeline.removed_orders(), {"order_id": "old_id"}
        )
        grouped = lines.groupBy(
            "product_id",
            F.signum("quantity").alias("quantity"),
            F.isnull("new_id").alias("kept"),
        )
        counts = materialize(grouped.count(), "line_counts")
        products = raw["raw_products"]
        _, sold_counts = order_items.split_returns(counts.filter("kept"))
        clean_counts = order_items.remap_orphan_products_by_ids(
            sold_counts, products.select("product_id").distinct()
        )
        stages = ((counts, products), (clean_counts, pipeline.products()))
        return [
            quality.count_order_item_violations(*stage, weight="count")
            for stage in stages
        ]

    counters = {
        "customers": lambda: map(
            quality.customer_violations, (raw["raw_customers"], pipeline.accounts())
        ),
        "orders": count_order_violations,
        "order_items": count_line_violations,
        "products": lambda: map(
            quality.product_violations, (raw["raw_products"], pipeline.products())
        ),
        "inventory": lambda: map(
            quality.inventory_violations, (raw["raw_inventory"], pipeline.inventory())
        ),
    }

    def build_table_report(table: str) -> DataFrame:
        before, after = (
            union_with_label({table: counts}, "table_name")
            for counts in counters[table]()
        )
        return materialize(quality.quality_report(before, after), "violations")

    report = union_all(
        run_concurrently(
            spark, *(partial(build_table_report, table) for table in counters)
        )
    )
    return OutputFolder(spark, output_dir).publish("quality_report", report.coalesce(1))


def broken_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphans and childless parents for each foreign key, before and after cleaning.

    The clean stage shows the orphans introduced by merging duplicates.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    clean_tables = {
        "customers": pipeline.accounts(),
        "orders": pipeline.kept_orders(),
        "order_items": pipeline.order_items(),
        "products": pipeline.products(),
        "inventory": pipeline.inventory(),
    }

    def compute_stats(tables: Tables) -> DataFrame:
        stats = {
            relationship: integrity.referential_integrity_stats(
                tables[child], tables[parent], join_key
            )
            for relationship, (child, parent, join_key) in FOREIGN_KEYS.items()
        }
        return union_with_label(stats, "link")

    raw_tables = {name: pipeline.raw[f"raw_{name}"] for name in clean_tables}
    return union_with_label(
        {"raw": compute_stats(raw_tables), "clean": compute_stats(clean_tables)},
        "stage",
    )


def removed_rows_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``removed_rows_log``: each removed customer, order and line, with the reason and any surviving id."""
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    removed_orders = pipeline.removed_orders()
    lines = lookup_join(
        pipeline.raw["raw_order_items"], removed_orders, {"order_id": "old_id"}
    )
    line_reason = F.when(F.isnotnull("new_id"), "order_removed").when(
        order_items.is_return(), "return"
    )
    removed_lines = lines.select(
        F.col("order_item_id").alias("old_id"), line_reason.alias("reason")
    )
    removed_rows = {
        "customers": pipeline.merges().select("old_id", "reason", "new_id"),
        "orders": removed_orders.withColumn("reason", F.lit("same_day")),
        "order_items": removed_lines.filter(F.isnotnull("reason")).distinct(),
    }
    log = union_with_label(removed_rows, "table_name").withColumnsRenamed(
        {"old_id": "row_id", "new_id": "kept_id"}
    )
    return OutputFolder(spark, output_dir).publish("removed_rows_log", log)


def repair_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``repair_change_log``: each string value that a repair overwrites, so it can be reviewed or restored."""
    raw = Delivery(spark, data_dir)
    repairs = {
        "raw_customers": (
            ["email", "phone", "city", "postal_code"],
            lambda df: customers.repair_contacts(df, raw["city_mapping"]),
        ),
        "raw_orders": (["payment_method", "order_date"], orders.repair_texts),
        "raw_products": (["category"], catalogue.unify_categories),
    }
    changes = {
        table: diff_cells(raw[table], id_column(table), columns, apply_repairs)
        for table, (columns, apply_repairs) in repairs.items()
    }
    return OutputFolder(spark, output_dir).publish(
        "repair_change_log", union_with_label(changes, "table_name").distinct()
    )


def review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``review_queue``: the records that need manual review after cleaning, one row per record and reason."""
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    accounts = pipeline.accounts()
    products = pipeline.raw["raw_products"]
    account_rules = {
        "postal_code": F.col("postal_code") == shop.UNVERIFIED_POSTAL_CODE,
        "phone": customers.has_nonstandard_phone(),
        "alias": customers.has_alias_email(),
    }
    order_rules = {
        "payment": F.isnull("payment_method") & orders.requires_payment(),
        "date": F.isnull("order_date"),
        "customer": F.col("orphan"),
    }
    flagged_orders = integrity.mark_orphans(
        pipeline.orders(), accounts, "customer_id", "orphan"
    )
    price_anomalies = {
        "price": catalogue.flag_nonpositive_prices(products)
        .filter("needs_review")
        .select("product_id"),
        "price_outlier": catalogue.price_outliers(products).select("product_id"),
    }
    negative_stock = (
        pipeline.raw["raw_inventory"]
        .filter(F.col("stock_quantity") < 0)
        .select("product_id")
        .distinct()
    )
    entries = {
        "customers": label_violations(accounts, account_rules, "reason").select(
            "customer_id", "reason"
        ),
        "orders": label_violations(flagged_orders, order_rules, "reason").select(
            "order_id", "reason"
        ),
        "products": union_with_label(price_anomalies, "reason").select(
            "product_id", "reason"
        ),
        "inventory": negative_stock.withColumn("reason", F.lit("negative_stock")),
    }
    queue = union_with_label(
        {table: df.toDF("row_id", "reason") for table, df in entries.items()},
        "table_name",
    )
    return OutputFolder(spark, output_dir).publish("review_queue", queue)


def remaining_contact_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the cleaned customers and list the names, emails and phones that the repairs could not fix."""
    name_columns = ["first_name", "last_name"]
    accounts = (
        CleaningPipeline(Delivery(spark, data_dir))
        .accounts()
        .select("customer_id", *name_columns, "email", "phone")
    )
    contacts = materialize(
        accounts.replace(shop.UNKNOWN_PHONE, None, "phone"), "contacts"
    )

    def find_defects(
        columns: list[str], check: Callable[..., DataFrame], *check_args: object
    ) -> DataFrame:
        return audit.find_invalid_cells(
            contacts, "customer_id", columns, lambda *args: check(*args, *check_args)
        )

    national_format = (shop.PHONE_PREFIX, shop.PHONE_LENGTH, shop.UNKNOWN_PHONE)
    defects = {
        "outside_alphabet": find_defects(
            name_columns, audit.outside_alphabet_rows, shop.NAME_ALPHABET
        ),
        "malformed": find_defects(["email"], audit.invalid_emails),
        "alias": find_defects(["email"], audit.marker_rows, shop.ALIAS_MARKER),
        "letter": find_defects(["phone"], audit.forbidden_char_rows, "A-Za-z"),
        "digit_count": find_defects(
            ["phone"], audit.digit_count_violations, *shop.PHONE_DIGIT_RANGE
        ),
        "nonstandard": find_defects(["phone"], audit.invalid_phones, *national_format),
    }
    return union_with_label(defects, "defect").select(
        F.col("row_id").alias("customer_id"),
        "column_name",
        "defect",
        F.col("raw_value").alias("clean_value"),
    )


def cleaning_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly order counts and total amounts before and after deduplication."""
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    stages = {"before": pipeline.raw["raw_orders"], "after": pipeline.kept_orders()}
    # Pre-aggregate by date string so that dates are parsed per distinct string rather than per order.
    daily_totals = union_all(
        df.groupBy("order_date").agg(
            F.count("*").alias(f"n_{stage}"),
            F.sum("total_amount").alias(f"amount_{stage}"),
        )
        for stage, df in stages.items()
    )
    agg_exprs = (
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in daily_totals.drop("order_date").schema
    )
    return daily_totals.groupBy(
        F.trunc(orders.order_day(), "month").alias("order_month")
    ).agg(*agg_exprs)


def city_mapping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per city after applying the city mapping, and flag whether each city is canonical."""
    raw = Delivery(spark, data_dir)
    raw_city_counts = profile.value_counts(raw["raw_customers"], "city").withColumn(
        "raw_city", F.col("city")
    )
    is_changed = ~F.equal_null("city", "raw_city")
    city_counts = (
        repair.map_values(raw_city_counts, "city", raw["city_mapping"])
        .groupBy("city")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(is_changed, F.col("n_rows")).otherwise(0)).alias("n_changed"),
            F.count("raw_city").alias("n_spellings"),
        )
    )
    canonical_cities = raw["city_mapping"].select(F.col("canonical").alias("city"))
    flagged_cities = integrity.mark_orphans(
        city_counts, canonical_cities, "city", "unknown"
    )
    return flagged_cities.withColumn("is_canonical", ~F.col("unknown")).drop("unknown")
