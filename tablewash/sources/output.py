"""Staged publishing of results, so readers never see a partially written or unvalidated table."""

import datetime
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.session import run_concurrently
from tablewash.sources.csv import export_csv, read_csv
from tablewash.sources.files import Folder
from tablewash.sources.scratch import new_scratch_path

Tables = Mapping[str, DataFrame]
TableBuilder = Callable[[], DataFrame]

# Table subdirectory for the files of a pending append. Readers ignore names that start with "_".
_STAGING_DIR = "_incoming"

# Prevents another thread from replacing a temp view between its registration and lookup.
_VIEW_LOCK = threading.Lock()


class OutputFolder:
    """A directory of output tables, each stored as ``<name>.<format>``.

    A table is written under ``_staging`` and renamed into place only once it is complete. The previous
    version moves to ``_replaced``, so a bad run can be rolled back; nothing is ever deleted. Without a path
    the tables go to scratch space, which makes a job a dry run.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, file_format: str = "parquet"
    ):
        self.folder = Folder(spark, path or new_scratch_path(spark, "output"))
        self._spark = spark
        self._file_format = file_format

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self.folder.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        suffix = self._entry("")
        return sorted(
            entry.removesuffix(suffix)
            for entry in self.folder.names()
            if entry.endswith(suffix)
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a published table. CSV requires ``schema``; for other formats it only skips schema inference."""
        return self._load(self._entry(name), schema)

    def read_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read a published table, or return ``default_df`` if it does not exist yet."""
        return self.read(name) if self.has(name) else default_df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, replacing any previous version, and read it back."""
        return self.publish_all({name: df})[name]

    def publish_all(
        self,
        tables: Mapping[str, DataFrame | TableBuilder],
        verify: Callable[[Tables], None] | None = None,
        *,
        meanwhile: Sequence[Callable[[], None]] = (),
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> Tables:
        """Stage related tables concurrently and publish them only after all writes succeed.

        If building a table triggers Spark jobs, pass it as a callable so that those also run concurrently.
        ``verify`` receives the staged tables; if it raises, the previous versions stay in place. Checks in
        ``meanwhile`` run alongside the writes and also abort publishing if they raise. ``compression`` overrides
        the session's codec; like ``partition_by``, it does not apply to CSV.
        """
        staged = {name: self._staging_entry(name) for name in tables}
        options = {"compression": compression} if compression else {}
        writes = (
            partial(self._write, table, staged[name], partition_by, **options)
            for name, table in tables.items()
        )
        schemas = dict(
            zip(
                tables, run_concurrently(self._spark, *writes, *meanwhile), strict=False
            )
        )
        if verify:
            verify({name: self._load(staged[name], schemas[name]) for name in tables})
        for name in tables:
            self._install(name, self.folder, staged[name])
        return {name: self.read(name, schemas[name]) for name in tables}

    def open_for_appends(self, name: str, build_initial: TableBuilder) -> DataFrame:
        """Complete any interrupted append and return the table, creating it if it does not exist."""
        self._finish_append(name)
        return (
            self.read(name) if self.has(name) else self.publish(name, build_initial())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a published table, dropping extra columns and filling missing ones with nulls.

        The rows are staged first, and the table is temporarily moved to ``_appending`` while the new files are
        added, so readers never see a partial append.
        """
        table = self.read(name)
        staged = self._staging_entry(name)
        self._write(
            table.limit(0)
            .unionByName(df, allowMissingColumns=True)
            .select(*table.columns),
            staged,
        )
        self.folder.move(staged, self.folder / f"{self._entry(name)}/{_STAGING_DIR}")
        self._finish_append(name)

    def retire(self, name: str) -> None:
        """Archive a table under ``_replaced``, if it is published."""
        if self.has(name):
            now = datetime.datetime.now(datetime.UTC)
            self.folder.move(
                self._entry(name),
                self.folder / f"_replaced/{now:%Y%m%dT%H%M%S.%f}-{self._entry(name)}",
            )

    def draft(self) -> "OutputFolder":
        """Return a new ``_staging`` subdirectory for building dependent tables before ``take_over`` publishes them."""
        return OutputFolder(
            self._spark, self.folder / f"_staging/{uuid.uuid4().hex}", self._file_format
        )

    def take_over(self, name: str, source: "OutputFolder") -> None:
        """Publish a completed table by moving it from ``source`` into this directory."""
        self._install(name, source.folder, self._entry(name))

    def _entry(self, name: str) -> str:
        return f"{name}.{self._file_format}"

    def _staging_entry(self, name: str) -> str:
        return f"_staging/{uuid.uuid4().hex}-{self._entry(name)}"

    def _load(self, entry: str, schema: StructType | None) -> DataFrame:
        if self._file_format == "csv":
            return read_csv(self._spark, self.folder / entry, schema)
        return self._spark.read.load(self.folder / entry, self._file_format, schema)

    def _write(
        self,
        table: DataFrame | TableBuilder,
        entry: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> StructType:
        df = table if isinstance(table, DataFrame) else table()
        if self._file_format == "csv":
            export_csv(df, self.folder / entry)
        else:
            df.write.save(
                self.folder / entry,
                self._file_format,
                partitionBy=list(partition_by) or None,
                **options,
            )
        return df.schema

    def _install(self, name: str, source: Folder, source_entry: str) -> None:
        self.retire(name)
        source.move(source_entry, self.folder / self._entry(name))

    def _finish_append(self, name: str) -> None:
        """Commit a pending append. Each step is a single rename, and a retry skips the completed steps."""
        entry = self._entry(name)
        appending_entry = f"_appending/{self._entry(name)}"
        if self.folder.exists(f"{entry}/{_STAGING_DIR}"):
            self.folder.move(entry, self.folder / appending_entry)
        staging_dir = Folder(
            self._spark, self.folder / f"{appending_entry}/{_STAGING_DIR}"
        )
        if staging_dir.exists(""):
            for file in staging_dir.names():
                if not file.startswith("_"):
                    staging_dir.move(file, self.folder / f"{appending_entry}/{file}")
            staging_dir.move("", self.folder / self._staging_entry(name))
        if self.folder.exists(appending_entry):
            self.folder.move(appending_entry, self.folder / entry)


class StepCache:
    """A thread-safe cache of named results, each computed at most once. Persists across restarts if given a path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.tables = OutputFolder(spark, path)
        self._locks: dict[str, threading.Lock] = {}
        self._results: dict[str, DataFrame] = {}

    def once(self, name: str, build: TableBuilder) -> DataFrame:
        """Return the named result, building and storing it on a cache miss."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                is_published = self.tables.has(name)
                self._results[name] = (
                    self.tables.read(name)
                    if is_published
                    else self.tables.publish(name, build())
                )
            return self._results[name]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view and return a DataFrame that reads from it."""
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
