"""Insert rows into a table and split tables by a condition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.dedup import dedup_entities
from tablewash.operators.joins import lookup_join
from tablewash.operators.repair import add_column_default
from tablewash.operators.reshape import union_all


def find_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in the target, using null-safe equality.

    The target is first semi-joined to the source keys, so a small batch can be checked against a large
    table without shuffling it.
    """
    existing_keys = lookup_join(
        target.select(key), source.select(key), key, "left_semi", nulls_match=True
    ).distinct()
    return lookup_join(source, existing_keys, key, "left_anti", nulls_match=True)


def insert_if_absent(
    target: DataFrame,
    source: DataFrame,
    key: str,
    defaults: Mapping[str, object] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Append rows like ``append_with_defaults``, without inserting duplicate keys.

    Existing rows take precedence. If several source rows share a new key, the first by ``order`` is inserted,
    with ties broken arbitrarily.
    """
    deduplicated = dedup_entities(source, key, [key], order, missing_keys="group")
    return append_with_defaults(
        target, find_new_rows(deduplicated, target, key), defaults or {}
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each missing column with its default value."""
    for column, default in defaults.items():
        df = add_column_default(df, column, default)
    return df


def append_with_defaults(
    target: DataFrame | None, source: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Append source rows to the target, if any. Missing columns get their default, or null if there is none."""
    filled = with_defaults(source, defaults)
    return filled if target is None else union_all([target, filled])


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows. A null condition counts as non-matching."""
    return df.filter(condition), df.filter(~F.coalesce(condition, F.lit(False)))
