"""Lossless CSV reading and writing.

By default, Spark trims whitespace on write and reads empty strings as null, which hides the defects an audit
looks for. Here an unquoted empty field is null, ``""`` is an empty string, quotes are escaped by doubling and
nothing else is special. This is the dialect commonly used by databases and spreadsheets.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.sources.schemas import resolve_read_schema

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header and with dates as YYYY-MM-DD."""
    df.write.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files whose header exactly matches the schema's columns. A malformed row fails the read.

    With ``line_breaks``, fields may span multiple lines and files are not splittable, so each file is read by
    one task and a large table must be delivered as many files. Otherwise files are split across tasks.
    """
    # Spark also reads any string equal to nullValue as null, so use a random sentinel that no file contains.
    options = {
        "multiLine": line_breaks,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files by header name, using declared types for known columns and strings for the rest."""
    header_schema = (
        spark.read.options(**_DIALECT, multiLine=line_breaks).csv(path).schema
    )
    return read_csv(
        spark,
        path,
        resolve_read_schema(header_schema, declared_schema, path),
        line_breaks=line_breaks,
    )
