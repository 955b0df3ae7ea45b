"""Deduplicate rows and remap foreign keys to the surviving records.

Rows with equal ``keys`` form a group. The survivor is the first row when sorted by the ``order`` columns
(ascending, nulls last) and then by id. Rows that share an id must be exact duplicates and are counted once.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions import text
from tablewash.operators.audit import marker_rows
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import assign_ids
from tablewash.sources.scratch import materialize

# How to handle null or empty keys: "keep" skips deduplication, "group" treats them like any other value.
NullKeyPolicy = Literal["keep", "group"]

Materializer = Callable[[Callable[[], DataFrame]], DataFrame]


@dataclass(frozen=True)
class DedupResult:
    """The kept rows and removed ids of ``dedup_transactions``, both derived from the same survivor selection.

    ``disputed`` holds the distinct rows of the groups that have more than one row, with their ``_survivor_id``.
    """

    df: DataFrame
    id_column: str
    disputed: DataFrame

    def kept(self) -> DataFrame:
        """Return the deduplicated rows."""
        unique_rows = lookup_join(
            self.df, self.disputed.select(self.id_column), self.id_column, "left_anti"
        )
        survivors = self.disputed.filter(F.col(self.id_column) == F.col("_survivor_id"))
        return unique_rows.union(survivors.drop("_survivor_id"))

    def removed(self) -> DataFrame:
        """Return a mapping from each removed id (``old_id``) to its survivor's id (``new_id``)."""
        return (
            self.disputed.select(self.id_column, "_survivor_id")
            .toDF("old_id", "new_id")
            .filter("old_id <> new_id")
        )


def dedup_entities(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
    missing_keys: NullKeyPolicy = "keep",
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the survivor of each group.

    Spark also applies the ``row_number`` filter before the shuffle, so each input partition shuffles
    one row per group, regardless of group size.
    """
    exempt_id = F.when(_is_exempt_from_dedup(df, keys, missing_keys), F.col(id_column))
    window = Window.partitionBy(*keys, exempt_id).orderBy(
        *map(F.asc_nulls_last, order), id_column
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def contested_rows(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
    missing_keys: NullKeyPolicy = "keep",
) -> DataFrame:
    """Return all rows of groups with multiple ids, including exact duplicates, with their ``survivor_id``.

    A window would shuffle an entire group to one task. Instead, survivors are selected by partial aggregation,
    and only groups with duplicates are materialized and joined back.
    """
    eligible_id = F.when(
        ~_is_exempt_from_dedup(df, keys, missing_keys), F.col(id_column)
    )
    groups = df.groupBy(*keys).agg(
        first_id(id_column, order).alias("survivor_id"),
        (F.min(eligible_id) < F.max(eligible_id)).alias("_several"),
    )
    duplicate_groups = materialize(
        groups.filter("_several").drop("_several"), "contested"
    )
    return lookup_join(df, duplicate_groups, keys, "inner", nulls_match=True)


def survivor_map(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
    missing_keys: NullKeyPolicy = "keep",
) -> DataFrame:
    """Map each id dropped by ``dedup_entities`` (``old_id``) to its survivor (``new_id``), with the group keys."""
    old_id = F.col(id_column)
    new_id = F.col("survivor_id")
    duplicates = contested_rows(df, id_column, keys, order, missing_keys).filter(
        old_id != new_id
    )
    return duplicates.select(
        *keys, old_id.alias("old_id"), new_id.alias("new_id")
    ).distinct()


def dedup_transactions(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    missing_keys: NullKeyPolicy = "keep",
    materializer: Materializer | None = None,
) -> DedupResult:
    """Keep the lowest id in each group and record the removed ids so that child rows can be remapped.

    Survivors are selected by partial aggregation on the keys, and only rows in duplicate groups are materialized.
    ``materializer`` takes a function that builds those rows and stores the result; the default is scratch storage.
    """

    def build_duplicate_rows() -> DataFrame:
        group_keys = [*keys, "_own_group"]
        rows = df.withColumn(
            "_own_group",
            F.when(_is_exempt_from_dedup(df, keys, missing_keys), F.col(id_column)),
        )
        groups = rows.groupBy(*group_keys).agg(
            first_id(id_column).alias("_survivor_id"), F.count("*").alias("_n")
        )
        duplicate_groups = materialize(
            groups.filter("_n > 1").drop("_n"), "repeated_groups"
        )
        duplicates = lookup_join(
            rows, duplicate_groups, group_keys, "inner", nulls_match=True
        ).drop("_own_group")
        return dedup_entities(duplicates, id_column, [id_column], missing_keys="group")

    return DedupResult(
        df,
        id_column,
        (
            materializer(build_duplicate_rows)
            if materializer
            else materialize(build_duplicate_rows(), "disputed")
        ),
    )


def rank_duplicates(
    df: DataFrame, id_column: str, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rows with ``dup_rank`` (1 for the survivor) and ``group_size``. Null keys group together.

    Rows are numbered in a single distributed sort, so a large group can span many tasks. The rank is derived
    from the offset to the group's first row number.
    """
    numbered = assign_ids(
        df.distinct(), "_number", [*keys, *map(F.asc_nulls_last, order), id_column]
    )
    groups = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"), F.count("*").alias("_size")
    )
    return lookup_join(
        numbered, groups.filter(F.col("_size") > 1), keys, nulls_match=True
    ).select(
        *df.columns,
        F.coalesce(F.col("_number") - F.col("_first") + 1, F.lit(1)).alias("dup_rank"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
    )


def build_alias_map(
    df: DataFrame, id_column: str, column: str, marker: str, replacement: str
) -> DataFrame:
    """Map each alias (``column``, ``old_id``) to the row (``new_id``) it matches once ``marker`` is replaced.

    Values in ``column`` must be unique. Unmatched aliases are omitted, and chains are not resolved.
    """
    original = F.replace(column, F.lit(marker), F.lit(replacement))
    aliases = (
        marker_rows(df, [column], marker)
        .select(column, id_column, original)
        .toDF(column, "old_id", "_original")
    )
    return aliases.join(
        df.select(column, id_column).toDF("_original", "new_id"), "_original"
    ).drop("_original")


def drop_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Drop the alias rows identified by ``build_alias_map``."""
    return df.join(
        aliases.select(F.col(column).alias("_alias")),
        F.col(column) == F.col("_alias"),
        "left_anti",
    )


def remap_keys(child: DataFrame, foreign_key: str, id_map: DataFrame) -> DataFrame:
    """Remap foreign keys from ``old_id`` to ``new_id``, for one hop only. Old ids must be unique."""
    mapping = id_map.select("old_id", F.col("new_id").alias("_new_id"))
    joined = lookup_join(child, mapping, {foreign_key: "old_id"})
    return joined.withColumn(foreign_key, F.coalesce("_new_id", foreign_key)).drop(
        "_new_id"
    )


def first_id(id_column: str, order: Sequence[str] = ()) -> Column:
    """Return an aggregate expression for the id of a group's survivor, ignoring null ids."""
    if not order:
        return F.min(id_column)
    nulls_last_keys = [expr for column in order for expr in (F.isnull(column), column)]
    return F.min_by(
        id_column, F.when(F.isnotnull(id_column), F.struct(*nulls_last_keys, id_column))
    )


def _is_exempt_from_dedup(
    df: DataFrame, keys: Sequence[str], missing_keys: NullKeyPolicy
) -> Column:
    if missing_keys == "group":
        return F.lit(False)
    if missing_keys != "keep":
        raise ValueError(
            f"missing_keys must be 'keep' or 'group', not {missing_keys!r}"
        )
    missing_conditions = (
        (
            text.is_null_or_empty(key)
            if isinstance(df.schema[key].dataType, StringType)
            else F.isnull(key)
        )
        for key in keys
    )
    return functools.reduce(operator.or_, missing_conditions)
