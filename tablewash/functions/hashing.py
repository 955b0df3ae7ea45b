"""Hash expressions for comparing rows and groups without shuffling the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import ColumnOrName


def row_hash(columns: Sequence[ColumnOrName], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    Spark's hash functions skip nulls, so null flags are added to keep ``(1, null)`` and ``(null, 1)`` distinct.
    """
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def multiset_digest(columns: Sequence[ColumnOrName]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent digest.

    The digest holds the row count and the sums of two independently seeded row hashes. Sums are partially
    aggregated before the shuffle, so a group of any size takes only a few bytes.
    """
    hash_sums = (
        F.sum(row_hash(columns, seed).cast("decimal(28,0)")).alias(f"sum_{seed}")
        for seed in (1, 2)
    )
    return F.struct(F.count("*").alias("n_rows"), *hash_sums)
