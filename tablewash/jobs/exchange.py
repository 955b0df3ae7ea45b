"""CSV import and export jobs."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.inserts import split_rows
from tablewash.operators.profile import profile_text_columns
from tablewash.operators.reshape import (
    ensure_min_partitions,
    union_with_label,
    union_all,
)
from tablewash.operators.verify import WriteVerifier
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.session import resolve_run_date, run_concurrently
from tablewash.sources.csv_lines import LOADED, parse_csv_lines
from tablewash.sources.delivery import Delivery, read_table
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.schemas import (
    CLEAN_TABLES,
    ORDERS,
    RAW_TABLES,
    resolve_read_schema,
)
from tablewash.sources.scratch import materialize


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest the source extracts, one ``<table>.csv`` per raw table, as a delivery for downstream jobs.

    Uses explicit schemas and applies no cleaning: whitespace is preserved and empty strings stay distinct
    from nulls. A missing column or a type mismatch fails the load. Returns per-column control totals for
    reconciliation with the source system.

    With ``line_breaks`` enabled, fields may be multiline and each file is read by a single task, so a large extract
    must be split into a directory of files. With it disabled, a single file of any size is read in parallel.
    """
    extracts = Delivery(spark, data_dir, "csv", line_breaks=line_breaks)
    loaded = OutputFolder(spark, output_dir).publish_all(
        {name: extracts[name] for name in RAW_TABLES}
    )
    return union_with_label(
        {name: profile_text_columns(df) for name, df in loaded.items()}, "table_name"
    )


def import_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the daily order files and return each line's parse status and order columns.

    Writes valid rows to ``imported_orders`` with the raw orders schema, and malformed lines with their file
    names to ``order_line_quarantine``. Headers and empty lines are skipped.
    """
    loaded, rejected = parse_order_lines(read_table(spark, data_dir, "order_csv_lines"))
    tables = {
        "imported_orders": loaded.select(*ORDERS.names),
        "order_line_quarantine": rejected,
    }
    OutputFolder(spark, output_dir).publish_all(tables)
    return union_all([loaded, rejected]).select("line_id", "status", *ORDERS.names)


def parse_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into parsed orders and rejected lines. Both have a ``status``; only rejects keep the raw text."""
    parsed = parse_csv_lines(ensure_min_partitions(lines), "line_text", ORDERS)
    is_loaded = F.col("status") == LOADED
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~is_loaded, F.col("line_text"))),
        "parsed_lines",
    )
    loaded, rejected = split_rows(parsed, is_loaded)
    return loaded.drop("line_text"), rejected.select(*lines.columns, "status")


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Export the six clean tables as CSV directories for analysis tools, and return the products read from the export.

    Existing exports are replaced only after each new one has been read back with its declared schema and
    verified against its source table.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    builders = {
        "customers": pipeline.customers,
        "orders": pipeline.orders,
        "order_items": pipeline.order_items,
        "returns": partial(pipeline.returns, resolve_run_date(spark, run_date)),
        "products": pipeline.products,
        "inventory": pipeline.inventory,
    }
    verifiers: dict[str, WriteVerifier] = {}

    def build_with_verifier(name: str) -> DataFrame:
        df = builders[name]()
        verifiers[name] = WriteVerifier(
            df.to(resolve_read_schema(df.schema, CLEAN_TABLES[name], name)), name
        )
        return verifiers[name].rows

    def verify_round_trip(written: Tables) -> None:
        run_concurrently(
            spark,
            *(
                partial(verifier.require_same_rows, written[name])
                for name, verifier in verifiers.items()
            )
        )

    tables = {name: partial(build_with_verifier, name) for name in builders}
    return OutputFolder(spark, output_dir, "csv").publish_all(
        tables, verify_round_trip
    )["products"]
