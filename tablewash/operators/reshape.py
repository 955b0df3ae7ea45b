"""Reshape DataFrames so that one operator can process many columns, rules or tables in a single pass."""

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns."""
    return df.select(*columns)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scanned table has at least one partition per core before expensive per-row work.

    Spark splits files by size alone. A table that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending each one's name as ``label_column``."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    value_type: DataType | str = "string",
) -> DataFrame:
    """Unpivot the given columns to long format: the ``id_columns``, ``column_name`` and ``raw_value``."""
    values = [F.col(column).cast(value_type).alias(column) for column in columns]
    return df.unpivot(list(id_columns), values, "column_name", "raw_value")


def label_violations(
    df: DataFrame, rules: Mapping[str, Column], label_column: str = "rule"
) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``label_column``."""
    rule_names = F.array(*(F.when(violated, name) for name, violated in rules.items()))
    return df.withColumn(label_column, F.explode(rule_names)).filter(
        F.isnotnull(label_column)
    )


def diff_rows(
    before: DataFrame, after: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return rows that differ between two versions of a table with unique ids, using null-safe equality.

    ``change_type`` is ``inserted``, ``updated`` or ``deleted``. Values come from ``after``, or from ``before``
    for deleted rows.
    """
    old, new = (
        df.select(id_column, F.struct(*columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed = old.join(new, id_column, "full").filter(~F.equal_null("old", "new"))
    return changed.withColumn("latest", F.coalesce("new", "old")).select(
        change_type.alias("change_type"), "latest.*"
    )


def diff_cells(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    repair: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the cells changed by ``repair``: ``row_id``, ``column_name``, ``old_value`` and ``new_value``."""
    repaired = repair(
        df.withColumns({f"_old_{column}": F.col(column) for column in columns})
    )
    changes = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"_old_{column}").alias("old_value"),
                F.col(column).alias("new_value"),
            )
            for column in columns
        )
    )
    compared = repaired.select(F.col(id_column).alias("row_id"), F.inline(changes))
    return compared.filter(~F.equal_null("old_value", "new_value"))
