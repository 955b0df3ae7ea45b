"""Updates to the published customers and orders from new sign-ups and order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.jobs.exchange import parse_order_lines
from tablewash.operators import dedup, inserts, profile
from tablewash.operators.reshape import diff_rows, union_with_label, union_all
from tablewash.operators.verify import require_no_violations
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.sources.delivery import Delivery, id_column
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.schemas import CUSTOMERS, ORDERS, RAW_TABLES
from tablewash.sources.scratch import materialize

# Maps each raw table to the output table that accumulates its accepted incremental rows.
ACCEPTED_TABLES = {"raw_customers": "accepted_signups", "raw_orders": "accepted_orders"}


def apply_next_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``customer_signups`` and ``order_csv_lines`` to the published tables and return the row-level changes.

    If ``customers`` or ``orders`` is missing from the output folder, both are first published from the raw tables.
    They are then recomputed from the raw rows plus all accepted rows, so a new sign-up can replace an existing
    customer as the survivor and be assigned their orders. Rows with an existing id are ignored, which makes
    applying a delivery idempotent.

    Also writes ``delivery_changes``, ``accepted_signups`` (with origin), ``accepted_orders`` (with file name) and
    ``order_line_quarantine``, after verifying that ids, emails and (customer, raw date string) pairs are unique.
    """
    raw = Delivery(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    if not (output.has("customers") and output.has("orders")):
        initial_pipeline = CleaningPipeline(raw)
        output.publish_all(
            {"customers": initial_pipeline.customers, "orders": initial_pipeline.orders}
        )
    return apply_delivery(raw, output)


def apply_delivery(raw: Delivery, output: OutputFolder) -> DataFrame:
    """Run the update step of ``apply_next_delivery``, reading all prior state from the output folder."""
    loaded, rejected = parse_order_lines(raw["order_csv_lines"])
    signups = dedup.dedup_entities(
        raw["customer_signups"], "customer_id", ["customer_id"]
    )
    orders = dedup.dedup_entities(loaded, "line_id", ["order_id"])
    accepted = {
        "raw_customers": _merge_accepted_rows(
            raw, output, "raw_customers", signups.select(*CUSTOMERS.names, "origin")
        ),
        "raw_orders": _merge_accepted_rows(
            raw, output, "raw_orders", orders.select(*ORDERS.names, "file_name")
        ),
    }
    combined_tables = {
        name: union_all([raw[name], df.select(*RAW_TABLES[name].names)])
        for name, df in accepted.items()
    }
    pipeline = CleaningPipeline(raw.with_tables(**combined_tables))

    staging = output.draft()
    tables = {ACCEPTED_TABLES[name]: df for name, df in accepted.items()} | {
        "order_line_quarantine": rejected
    }
    written = staging.publish_all(
        tables | {"customers": pipeline.customers, "orders": pipeline.orders}
    )
    _require_unique_keys(written, pipeline.kept_orders())
    staging.publish("delivery_changes", _diff_tables(output, written))
    for name in ("delivery_changes", *written):
        output.take_over(name, staging)
    return output.read("delivery_changes")


def _merge_accepted_rows(
    raw: Delivery, output: OutputFolder, table_name: str, incoming: DataFrame
) -> DataFrame:
    """Combine previously accepted rows with incoming rows that have a new id, excluding ids in the raw table."""
    existing = output.read_or(ACCEPTED_TABLES[table_name], incoming.limit(0))
    merged = inserts.insert_if_absent(existing, incoming, id_column(table_name))
    return materialize(
        inserts.find_new_rows(merged, raw[table_name], id_column(table_name)),
        ACCEPTED_TABLES[table_name],
    )


def _require_unique_keys(written: Tables, deduped_orders: DataFrame) -> None:
    unique_keys = {
        "customer id": (written["customers"], ["customer_id"]),
        "email": (written["customers"], ["email"]),
        "order id": (written["orders"], ["order_id"]),
        "customer and date": (deduped_orders, ["customer_id", "order_date"]),
    }
    duplicates = {
        key: profile.find_duplicate_combinations(df, columns)
        for key, (df, columns) in unique_keys.items()
    }
    require_no_violations(
        union_with_label(duplicates, "key"), "the delivery would leave repeated keys"
    )


def _diff_tables(before: OutputFolder, after: Tables) -> DataFrame:
    diffs = {
        "customers": diff_rows(
            before.read("customers"), after["customers"], "customer_id", CUSTOMERS.names
        ),
        "orders": diff_rows(
            before.read("orders"), after["orders"], "order_id", ORDERS.names
        ),
    }
    changes = union_with_label(diffs, "table_name").withColumn(
        "row_id", F.coalesce("order_id", "customer_id")
    )
    return changes.select(
        "table_name", "row_id", "change_type", "customer_id", "email", "order_date"
    )
