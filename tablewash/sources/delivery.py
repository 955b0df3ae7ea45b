"""Readers for the source tables delivered by the shop."""

import copy
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.hashing import multiset_digest
from tablewash.sources.csv import scan_csv
from tablewash.sources.files import Folder
from tablewash.sources.schemas import (
    DELIVERED_TABLES,
    OPTIONAL_TABLES,
    resolve_read_schema,
)


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a table with its declared types. Undeclared columns pass through; missing columns raise an error.

    ``line_breaks`` applies only to CSV; see ``read_csv``.
    """
    if file_format == "csv":
        return scan_csv(spark, path, schema, line_breaks=line_breaks)
    file_schema = spark.read.load(path, file_format).schema
    return spark.read.schema(resolve_read_schema(file_schema, schema, path)).load(
        path, file_format
    )


class Delivery:
    """A directory of source tables, each loaded lazily on first access.

    Missing optional tables are read as empty. ``elsewhere`` maps table names to directories that override
    ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        file_format: str = "parquet",
        *,
        elsewhere: Mapping[str, str] | None = None,
        line_breaks: bool = True,
    ):
        self.spark = spark
        self._folders = dict.fromkeys(DELIVERED_TABLES, data_dir) | dict(
            elsewhere or {}
        )
        self._file_format = file_format
        self._line_breaks = line_breaks
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of this delivery with the given tables overridden."""
        updated = copy.copy(self)
        updated._opened = self._opened | tables
        return updated

    def has(self, name: str) -> bool:
        """Return whether the table exists in storage."""
        return Folder(self.spark, self.path(name)).exists("")

    def path(self, name: str) -> str:
        """Return the path of the table's file or directory."""
        return f"{self._folders[name]}/{name}.{self._file_format}"

    def size(self, name: str) -> int:
        """Return the table's size in bytes."""
        return Folder(self.spark, self.path(name)).size("")

    def fingerprint(self, *names: str) -> str:
        """Hash the paths, sizes and modification times of the tables' files without opening them."""
        paths = [
            self.path(name)
            for name in names
            if name not in OPTIONAL_TABLES or self.has(name)
        ]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.agg(
            F.hex(F.xxhash64(multiset_digest(["path", "length", "modificationTime"])))
        ).first()[0]

    def _open(self, name: str) -> DataFrame:
        if name in OPTIONAL_TABLES and not self.has(name):
            return empty_table(self.spark, name)
        schema = DELIVERED_TABLES[name]
        return scan_table(
            self.spark,
            self.path(name),
            schema,
            self._file_format,
            line_breaks=self._line_breaks,
        )


# A directory path, or a Delivery instance when several jobs share its loaded tables.
Source = str | Delivery


def open_delivery(spark: SparkSession, data_dir: Source) -> Delivery:
    """Return a ``Delivery`` for ``data_dir``, reusing it if it already is one."""
    return data_dir if isinstance(data_dir, Delivery) else Delivery(spark, data_dir)


def read_table(spark: SparkSession, data_dir: Source, name: str) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return open_delivery(spark, data_dir)[name]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the source table's schema."""
    return spark.createDataFrame([], DELIVERED_TABLES[name]).limit(0)


def id_column(name: str) -> str:
    """Return the name of the source table's id column."""
    return DELIVERED_TABLES[name].names[0]
