"""Helpers for building test data and comparing results."""

import contextlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewash.sources.schemas import DELIVERED_TABLES
from tablewash.statements import statement


def frame(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(make_records(schema.names, rows), to_arrow_schema(schema)),
        schema,
    )


def make_records(columns, rows):
    """Convert tuples to dicts keyed by ``columns``, a list or a whitespace-separated string."""
    columns = columns.split() if isinstance(columns, str) else columns
    return [dict(zip(columns, row, strict=True)) for row in rows]


def write_delivery(data_dir, tables):
    for name, schema in DELIVERED_TABLES.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        for extra_column in sorted(
            {column for row in rows for column in row} - set(schema.names)
        ):
            table = table.append_column(
                extra_column, pa.array([row.get(extra_column) for row in rows])
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_parquet_rows(directory, name):
    """Read an input or output Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def files(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rows(df):
    """Collect rows in order as tuples, or as scalars for a single-column DataFrame."""
    return [tuple(row) if len(row) > 1 else row[0] for row in df.collect()]


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    assert Counter(rows(df)) == Counter(expected)


def sql(data_dir, query):
    """Run a DuckDB query over a delivery's tables and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in DELIVERED_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, rounding floats to 12 significant digits."""

    def to_multiset(table):
        return Counter(
            tuple(
                float(f"{value:.12g}") if isinstance(value, float) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def assert_matches_sql(table, name, data_dir):
    """Assert that an Arrow table equals the result of the named SQL statement."""
    assert_same_table(table, sql(data_dir, statement(name)))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the total number of shuffle records written. The DataFrame must already have been collected."""

    def count_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            count_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_written(df._jdf.queryExecution().executedPlan())


@contextlib.contextmanager
def watching_writes(notice):
    """Call ``notice`` with each DataFrame that is about to be written, from any thread."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df):
        notice(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", patched_init)
        yield


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous[j] + (left_char != right_char)
            current.append(min(substitution_cost, previous[j + 1] + 1, current[-1] + 1))
        previous = current
    return previous[-1]


def reference_components(edges):
    """Map each node to the set of nodes in its connected component, using breadth-first search."""
    neighbours, components = {}, {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    for start in neighbours:
        if start not in components:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - members
                )
            components |= dict.fromkeys(members, members)
    return components
