"""The end-to-end cleaning job as a single resumable run."""

import datetime
import json
from collections.abc import Iterable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.jobs.incremental import add_city_mappings
from tablewash.operators import integrity
from tablewash.operators.reshape import union_with_label
from tablewash.operators.verify import require_consistent_ids
from tablewash.plans import orders, quality
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.session import resolve_run_date, run_concurrently, today
from tablewash.sources.delivery import Delivery, empty_table, id_column, read_table
from tablewash.sources.files import Folder
from tablewash.sources.output import OutputFolder, StepCache, TableBuilder
from tablewash.sources.schemas import CLEAN_TABLES, KEYED_TABLES, RAW_TABLES
from tablewash.sources.scratch import new_scratch_path

MAIN_OUTPUTS = CLEAN_TABLES | {"customers_without_orders": CLEAN_TABLES["customers"]}
OUTPUTS = (*MAIN_OUTPUTS, "order_date_quarantine", "quality_report")

_PARAMETERS_FILE = "run.json"
_ACCEPTED_INPUT = "accepted_input"
_VERIFIED = "verified"


class ShopRun:
    """A single run of the cleaning job, checkpointed in ``<output_dir>/_runs/<number>``.

    That folder records the run's input and date, and a table appears in it only once it is completely
    written. A restart therefore skips completed steps and ignores partial writes. The outputs
    move to ``output_dir`` after all of them are written and verified. Only one run per output folder may be
    active at a time.
    """

    def __init__(self, spark: SparkSession, output_dir: str, run_dir: str):
        self._spark = spark
        self._output = OutputFolder(spark, output_dir)
        self._steps = StepCache(spark, run_dir)
        self._progress = Folder(spark, run_dir)
        parameters = json.loads(self._progress.read_text(_PARAMETERS_FILE))
        self.raw = Delivery(
            spark, parameters["data_dir"], elsewhere=parameters.get("elsewhere")
        )
        self.run_date = datetime.date.fromisoformat(parameters["run_date"])
        self._builders = self._plan(CleaningPipeline(self.raw, self._steps))

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        run_date: datetime.date | None = None,
        elsewhere: dict[str, str] | None = None,
    ) -> Self:
        """Register a new run without computing anything. ``elsewhere`` overrides ``data_dir`` per table."""
        runs_folder = Folder(spark, f"{output_dir}/_runs")
        run_dir = runs_folder / str(_get_latest_run_number(runs_folder) + 1)
        run_date = resolve_run_date(spark, run_date)
        parameters = {
            "data_dir": str(data_dir),
            "elsewhere": elsewhere,
            "run_date": run_date.isoformat(),
        }
        Folder(spark, run_dir).write_text(_PARAMETERS_FILE, json.dumps(parameters))
        return cls(spark, output_dir, run_dir)

    @classmethod
    def resume(cls, spark: SparkSession, output_dir: str) -> Self:
        """Resume the latest run in an output folder with its original input and run date."""
        runs_folder = Folder(spark, f"{output_dir}/_runs")
        if not (run_number := _get_latest_run_number(runs_folder)):
            raise FileNotFoundError(f"no run has been started in {output_dir}")
        return cls(spark, output_dir, runs_folder / str(run_number))

    def write(self, table_names: Iterable[str]) -> None:
        """Stage any of the named outputs that are not yet written, without publishing them."""
        if self._progress.exists(_VERIFIED):
            return
        self._accept_input()
        run_concurrently(
            self._spark, *(partial(self._table, name) for name in table_names)
        )

    def finish(self) -> OutputFolder:
        """Write the remaining outputs, verify the repairs and publish. This is a no-op on a finished run."""
        if not self._progress.exists(_VERIFIED):
            self.write(OUTPUTS)
            quality.require_no_blocking_violations(
                self._table("quality_report"), "n_after"
            )
            self._progress.write_text(_VERIFIED, "")
        for name in filter(self._steps.tables.has, OUTPUTS):
            self._output.take_over(name, self._steps.tables)
        return self._output

    def row_counts(self) -> DataFrame:
        """Return ``rows_read`` (0 if there is no raw table) and ``rows_written`` for each main published output."""
        n_rows = F.count("*")
        input_counts = {
            name.removeprefix("raw_"): self.raw[name].agg(n_rows.alias("rows_read"))
            for name in RAW_TABLES
        }
        published = {
            name: self._output.read(name, schema)
            for name, schema in MAIN_OUTPUTS.items()
        }
        output_counts = {
            name: df.agg(n_rows.alias("rows_written")) for name, df in published.items()
        }
        counts = union_with_label(input_counts, "table_name").join(
            union_with_label(output_counts, "table_name"), "table_name", "right"
        )
        return counts.fillna({"rows_read": 0})

    def _plan(self, pipeline: CleaningPipeline) -> dict[str, TableBuilder]:
        """Return a builder per table. Downstream builders read checkpointed tables to avoid repeating shuffles."""
        kept_orders = pipeline.kept_orders

        def find_customers_without_orders() -> DataFrame:
            return integrity.find_childless_parents(
                self._table("customers"), self._table("orders"), "customer_id"
            )

        def build_quality_report() -> DataFrame:
            before = self._steps.once(
                "raw_violations", partial(quality.raw_violations, self.raw)
            )
            tables = {
                name: self._table(name)
                for name in ("customers", "order_items", "products", "inventory")
            }
            return quality.quality_report(
                before,
                quality.count_clean_table_violations(
                    kept_orders=kept_orders(), **tables
                ),
            )

        return {
            "customers": pipeline.customers,
            "orders": lambda: orders.repair_orders(kept_orders()),
            "order_date_quarantine": lambda: orders.find_unparseable_dates(
                kept_orders()
            ),
            "order_items": pipeline.order_items,
            "returns": partial(pipeline.returns, self.run_date),
            "products": pipeline.products,
            "inventory": pipeline.inventory,
            "customers_without_orders": find_customers_without_orders,
            "quality_report": build_quality_report,
        }

    def _table(self, name: str) -> DataFrame:
        return self._steps.once(name, self._builders[name])

    def _accept_input(self) -> None:
        """Validate the ids once. After a restart, check that the input fingerprint has not changed."""
        fingerprint = self.raw.fingerprint(*RAW_TABLES, "city_mapping")

        def check_ids(name: str) -> None:
            require_consistent_ids(self.raw[name], id_column(name), name)

        if not self._progress.exists(_ACCEPTED_INPUT):
            run_concurrently(
                self._spark, *(partial(check_ids, name) for name in KEYED_TABLES)
            )
            self._progress.write_text(_ACCEPTED_INPUT, fingerprint)
        elif self._progress.read_text(_ACCEPTED_INPUT) != fingerprint:
            raise DataQualityError(
                "the delivery has changed since this run began; start a new run"
            )


def clean_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Clean a whole delivery and count the rows read and written per output.

    Publishes the six clean tables, the customers without orders, a quarantine of unparseable order dates and
    the quality report. Fails without publishing if an id is null or shared by conflicting rows, or if a
    blocking rule is still violated after the repairs.
    """
    run = ShopRun.start(
        spark, data_dir, output_dir or new_scratch_path(spark, "shop"), run_date
    )
    run.finish()
    return run.row_counts()


def first_shop_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Bootstrap and clean a shop with no auxiliary tables yet, and list its city mapping, customer cities and returns.

    Requires only the five raw tables. ``city_mapping`` starts empty in the output folder and is seeded from the
    delivery's ``new_city_pairs``, if any; the outputs of ``clean_shop`` are then published. An initial run is
    never a rerun, so ``run_date`` defaults to today, ignoring any date set by a scheduler.
    """
    run_date = run_date or today(spark)
    output = OutputFolder(spark, output_dir)
    city_pairs = read_table(spark, data_dir, "new_city_pairs")
    add_city_mappings(
        output,
        output.read_or("city_mapping", empty_table(spark, "city_mapping")),
        city_pairs,
    )
    output_path = output.folder.path
    ShopRun.start(
        spark, data_dir, output_path, run_date, elsewhere={"city_mapping": output_path}
    ).finish()

    def read_output(table: str, key_column: str, *columns: str) -> DataFrame:
        return output.read(table).select(
            F.col(key_column).cast("string").alias("row_key"), *columns
        )

    tables = {
        "city_mapping": read_output(
            "city_mapping", "variant", "canonical"
        ).withColumnRenamed("canonical", "city"),
        "customers": read_output("customers", "customer_id", "city"),
        "returns": read_output("returns", "return_id", "order_item_id", "return_date"),
    }
    return union_with_label(tables, "table_name")


def resume_clean_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Simulate a restart of the cleaning job, and list the resulting order lines and returns.

    The run is interrupted at its riskiest point, after the returns are written but before the order lines are,
    and is then resumed using only the state persisted in the output folder.
    """
    output_dir = output_dir or new_scratch_path(spark, "shop")
    ShopRun.start(spark, data_dir, output_dir, run_date).write(
        ["customers", "orders", "returns"]
    )
    output = ShopRun.resume(spark, output_dir).finish()
    lines = output.read("order_items").select("order_item_id", "product_id", "quantity")
    returns = output.read("returns").withColumnRenamed("quantity_returned", "quantity")
    return union_with_label({"order_items": lines, "returns": returns}, "table_name")


def _get_latest_run_number(runs_folder: Folder) -> int:
    return max((int(name) for name in runs_folder.names() if name.isdigit()), default=0)
