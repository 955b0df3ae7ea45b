"""Lookup join used by the other operators wherever join keys may be skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that usually has one row per key.

    ``on`` names the shared join keys, or maps columns of ``df`` to columns of ``lookup``. The columns of
    ``df`` keep their order, followed by the non-key columns of ``lookup``. Null keys do not match unless
    ``nulls_match`` is set.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small enough, and otherwise adaptive
    query execution (AQE) splits skewed partitions. AQE can only do so when both sides come directly from a
    shuffle, and with plain equality a table produced by ``groupBy`` on the join key would skip its shuffle.
    Null-safe equality hashes keys differently, so it is used even when nulls should not match.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    if not nulls_match:
        lookup = lookup.dropna(subset=list(on.values()))
    key_aliases = {key: f"_lookup_{key}" for key in on.values()}
    condition = [
        F.equal_null(key, key_aliases[lookup_key]) for key, lookup_key in on.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
