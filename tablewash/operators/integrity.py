"""Audit and repair referential integrity between child and parent tables that share the column ``key``.

Duplicate parent rows do not affect matching, and a null key never matches a parent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import union_all
from tablewash.sources.scratch import materialize


def dangling_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of orphan rows, including null, as a materialized table.

    Only keys are shuffled, and the result is usually small enough to broadcast even when the parent table
    is not. Joining against it then avoids shuffling the wide child rows.
    """
    orphan_keys = _aggregate_key_counts(child, parent, key).filter(
        ~F.col("_known") & (F.col("_children") > 0)
    )
    return materialize(orphan_keys.select(key), "dangling_keys")


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose key is null or has no matching parent."""
    return lookup_join(
        child, dangling_keys(child, parent, key), key, "left_semi", nulls_match=True
    )


def find_childless_parents(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Return parent rows that no child row references."""
    return lookup_join(parent, child.select(key).distinct(), key, "left_anti")


def mark_orphans(
    child: DataFrame, parent: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` indicating whether each child row is an orphan."""
    parent_keys = parent.select(key).distinct().withColumn(output_column, F.lit(False))
    return lookup_join(child, parent_keys, key).withColumn(
        output_column, F.isnull(output_column)
    )


def repair_orphans(
    child: DataFrame, parent: DataFrame, key: str, placeholder_id: int
) -> DataFrame:
    """Reassign orphans to a placeholder parent. Use ``insert_if_absent`` to add it to the parent table."""
    orphan_keys = dangling_keys(child, parent, key).withColumn(
        "_placeholder", F.lit(placeholder_id)
    )
    joined = lookup_join(child, orphan_keys, key, nulls_match=True)
    return joined.withColumn(key, F.coalesce("_placeholder", key)).drop("_placeholder")


def cascade_delete(child: DataFrame, deleted_parents: DataFrame, key: str) -> DataFrame:
    """Drop child rows that reference deleted parents. Existing orphans are kept.

    Spark would push an anti join below the child's other joins. This outer join is not reordered, so it
    can share its shuffle with a subsequent join on the same key.
    """
    deleted_keys = (
        deleted_parents.select(key).distinct().withColumn("_removed", F.lit(True))
    )
    return (
        lookup_join(child, deleted_keys, key)
        .filter(F.isnull("_removed"))
        .drop("_removed")
    )


def referential_integrity_stats(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row of metrics: ``n_rows``, ``n_null``, ``n_orphan``, ``n_missing_ids`` and ``n_childless``."""
    child_count = F.col("_children")
    is_orphan = F.isnotnull(key) & ~F.col("_known")
    stats = _aggregate_key_counts(child, parent, key).agg(
        F.sum(child_count).alias("n_rows"),
        F.sum(F.when(F.isnull(key), child_count)).alias("n_null"),
        F.sum(F.when(is_orphan, child_count)).alias("n_orphan"),
        F.count_if(is_orphan).alias("n_missing_ids"),
        F.count_if(F.col("_known") & (child_count == 0)).alias("n_childless"),
    )
    return stats.fillna(0)


def _aggregate_key_counts(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each key in either table with its child count (``_children``) and whether it has a parent (``_known``).

    Uses a union and partial aggregation instead of a join, so a hot key shuffles one row per partition.
    """
    key_dfs = [
        child.select(key, F.lit(True).alias("_child")),
        parent.select(key, F.col(key).alias("_parent")),
    ]
    grouped = union_all(key_dfs).groupBy(key)
    return grouped.agg(
        F.count("_child").alias("_children"), (F.count("_parent") > 0).alias("_known")
    )
