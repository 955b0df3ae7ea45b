"""Exact similarity joins on strings within edit distance 2, without an all-pairs comparison.

Each string is split into six segments based on its length. Two edits can affect at most two segments, so a
similar string contains the other four unchanged, shifted by at most one position per edit. One side is indexed
by a hash of each combination of four segments, the other probes each combination at each possible shift, and
only strings with equal hashes are compared. This is the pigeonhole filter of Li, Deng, Wang and Feng
("Pass-Join", 2011) with several segments per key: two thirds of a string must match, so a common first name or
prefix does not create a hot key, and the number of keys is independent of string length.

Each string has over a hundred blocking keys. Matching within blocks therefore shuffles the strings themselves,
in tiles of bounded size, and generates their keys only in the task that matches them.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.literals import array_literal
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 6

# For blocks up to this size, pairwise comparison is cheaper than indexing.
SMALL_BLOCK_SIZE = 32

# Approximate number of strings per tile. A task indexes one or two tiles at a time.
TILE_SIZE = 50_000

# Each string is shuffled once per tile in its block. Above this many tiles, shuffling its keys is cheaper.
MAX_TILES = 100

_MATCHES_PER_BATCH = 200_000
_LENGTH_CACHE_SIZE = 256


def fuzzy_join(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Return all distinct pairs of left and right rows within two edits, with their ``distance``.

    The two DataFrames must not share any column names.
    """
    probes = _explode_blocking_keys(
        left, left_column, _segment_masks_column(shifts=(-1, 0, 1))
    )
    index = _explode_blocking_keys(
        right, right_column, _segment_masks_column(shifts=(0,))
    )
    return _filter_by_edit_distance(
        probes.join(index, "_key").drop("_key"), left_column, right_column
    )


def fuzzy_match_within_blocks(
    df: DataFrame,
    block: Sequence[str],
    column: str,
    small_block: int = SMALL_BLOCK_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs of distinct strings in the same block that are within two edits.

    The result has the block columns, ``<column>_a`` and ``<column>_b`` (in byte order), and ``distance``.
    ``small_block`` and ``tile_size`` select the search strategy and never affect the result.
    """
    texts = df.select(*block, column).dropna().distinct()
    block_sizes = (
        texts.groupBy(*block)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
    )
    texts = materialize(
        lookup_join(texts, block_sizes, block, "inner"), "blocked_texts"
    )
    is_tiled = F.col("_size").between(small_block + 1, tile_size * MAX_TILES)

    def build_join_side(alias: str, shifts: Sequence[int]) -> DataFrame:
        cuts = F.when(F.col("_size") > small_block, _segment_masks_column(shifts))
        return _explode_blocking_keys(texts.filter(~is_tiled), column, cuts).select(
            *block, "_key", F.col(column).alias(alias)
        )

    col_a, col_b = f"{column}_a", f"{column}_b"
    # Force a sort-merge join: Spark's size estimates ignore the key explosion and could trigger a broadcast.
    candidates = (
        build_join_side(col_a, (-1, 0, 1))
        .join(build_join_side(col_b, (0,)).hint("merge"), [*block, "_key"])
        .drop("_key")
    )
    candidates = candidates.union(
        _generate_tiled_candidates(texts.filter(is_tiled), block, column, tile_size)
    )
    return _filter_by_edit_distance(
        candidates.filter(F.col(col_a) < F.col(col_b)), col_a, col_b
    )


def _generate_tiled_candidates(
    texts: DataFrame, block: Sequence[str], column: str, tile_size: int
) -> DataFrame:
    """Return the block columns and byte-ordered string pairs that share a key, over all tile pairs in a block."""
    n_tiles = F.ceil(F.col("_size") / tile_size)
    own_tile = F.col("_own")
    other_tile = F.col("_other")
    replicated = texts.select(
        F.struct(*block).alias("block"),
        F.col(column).cast("binary").alias("text"),
        F.pmod(F.xxhash64(column), n_tiles).alias("_own"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("_other"),
    )
    replicated = replicated.select(
        "block",
        F.least(own_tile, other_tile),
        F.greatest(own_tile, other_tile),
        "text",
        own_tile > other_tile,
    )
    group_keys = ["block", "low", "high"]
    tile_pairs = (
        replicated.toDF(*group_keys, "text", "visits")
        .repartition(*group_keys)
        .groupBy(*group_keys)
    )
    tile_pairs = tile_pairs.agg(
        F.collect_list(F.struct("text", "visits")).alias("members")
    )
    schema = (
        replicated.select("block", "text", "text")
        .toDF("block", "a", "b")
        .schema.toNullable()
    )
    pairs = tile_pairs.mapInArrow(_make_tile_matcher(), schema)
    return pairs.select(
        "block.*", F.least("a", "b").cast("string"), F.greatest("a", "b").cast("string")
    )


def _make_tile_matcher() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function for ``_generate_tiled_candidates``.

    The closure is serialized by value, so executors do not need to import this module.
    """
    index_cuts = tuple(_enumerate_segment_masks(shifts=(0,)))
    # Every string is both indexed and probed, so only the longer of a pair needs to probe for the shorter.
    probe_cuts = tuple(
        cut for cut in _enumerate_segment_masks(shifts=(-1, 0, 1)) if cut[-1] >= 0
    )

    def build_hash_weights(n_chars: int, cuts: tuple) -> np.ndarray:
        """Return a random weight per character and cut, by position in the indexed string, or zero if masked."""
        weights = np.zeros((n_chars + 1, len(cuts)), np.uint64)
        for cut_idx, (first, second, shift, length_delta) in enumerate(cuts):
            length = n_chars - length_delta
            random_weights = np.random.PCG64(
                [length + MAX_EDITS, first, second]
            ).random_raw(n_chars + 1)
            weights[0, cut_idx] = random_weights[0]
            for segment in set(range(SEGMENTS)) - {first, second}:
                positions = (
                    np.arange(
                        max(length, 0) * segment // SEGMENTS,
                        length * (segment + 1) // SEGMENTS,
                    )
                    + 1
                )
                shifted = positions + (
                    0
                    if segment < first
                    else shift if segment < second else length_delta
                )
                in_bounds = (shifted >= 1) & (shifted <= n_chars)
                weights[shifted[in_bounds], cut_idx] = random_weights[
                    positions[in_bounds]
                ]
        return weights

    def compute_keys(
        texts: list[str], get_weights: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Return a key per string and cut. ``texts`` must be sorted by length; a sentinel prefix distinguishes cuts."""
        keys = []
        for length, group in itertools.groupby(texts, len):
            code_points = np.frombuffer(
                "".join("\1" + text for text in group).encode("utf-32-le"), "<u4"
            )
            keys.append(code_points.reshape(-1, length + 1) @ get_weights(length))
        return np.concatenate(keys).ravel()

    def match_keys(
        probes: np.ndarray, index: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the string indices for every pair of equal keys, in batches of bounded size."""
        probe_order = np.argsort(probes)
        index_order = np.argsort(index)
        probes, index = probes[probe_order], index[index_order]
        starts, stops = (
            np.searchsorted(probes, index, side) for side in ("left", "right")
        )
        ends = np.cumsum(stops - starts)
        for offset in range(0, ends[-1], _MATCHES_PER_BATCH):
            match_idx = np.arange(offset, min(offset + _MATCHES_PER_BATCH, ends[-1]))
            key_idx = np.searchsorted(ends, match_idx, "right")
            yield probe_order[stops[key_idx] - ends[key_idx] + match_idx] // len(
                probe_cuts
            ), index_order[key_idx] // len(index_cuts)

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memoize = functools.lru_cache(_LENGTH_CACHE_SIZE)
        weight_fns = [
            memoize(functools.partial(build_hash_weights, cuts=cuts))
            for cuts in (probe_cuts, index_cuts)
        ]
        for batch in batches:
            for row, members in enumerate(batch["members"]):
                texts = [
                    text.decode(errors="replace")
                    for text in members.values.field("text").to_pylist()
                ]
                members = members.values.take(
                    np.argsort(list(map(len, texts)), kind="stable")
                )
                texts.sort(key=len)
                in_high_tile = np.asarray(members.field("visits"))
                same_tile = batch["low"][row] == batch["high"][row]
                for a, b in match_keys(
                    *(compute_keys(texts, weight_fn) for weight_fn in weight_fns)
                ):
                    is_candidate = (
                        a != b if same_tile else in_high_tile[a] != in_high_tile[b]
                    )
                    pairs = np.unique(
                        (np.minimum(a, b) * len(texts) + np.maximum(a, b))[is_candidate]
                    )
                    pair_texts = map(
                        members.field("text").take, np.divmod(pairs, len(texts))
                    )
                    yield pa.record_batch(
                        [batch["block"].take(np.full(len(pairs), row)), *pair_texts],
                        ["block", "a", "b"],
                    )

    return match_tiles


def _segment_masks_column(shifts: Sequence[int]) -> Column:
    return array_literal(_enumerate_segment_masks(shifts), "array<int>")


def _enumerate_segment_masks(shifts: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """List all segment masks (cuts): two omitted segments, the shift of the text between them, and the length delta."""
    cuts = {
        # Adjacent segments have no text between them, so only the total length delta matters.
        (
            first,
            second,
            first_shift if second > first + 1 else 0,
            first_shift + second_shift,
        )
        for first, second in itertools.combinations(range(SEGMENTS), MAX_EDITS)
        for first_shift, second_shift in itertools.product(shifts, repeat=MAX_EDITS)
    }
    return sorted(cuts)


def _explode_blocking_keys(df: DataFrame, column: str, cuts: Column) -> DataFrame:
    """Explode to one row per segment mask, with its ``_key``. Rows with null ``cuts`` all share a single key."""
    first, second, shift, length_delta = (F.get("_cut", index) for index in range(4))
    length = F.length(column) - length_delta

    def segment_start(segment: Column) -> Column:
        return (length * segment / SEGMENTS).cast("int")

    prefix = F.left(column, segment_start(first))
    middle = F.substring(
        column,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(column, length - segment_start(second + 1))
    key = F.xxhash64(length, first, second, prefix, middle, suffix)
    return (
        df.withColumn("_cut", F.explode_outer(cuts))
        .withColumn("_key", key)
        .drop("_cut")
    )


def _filter_by_edit_distance(
    candidates: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    scored = candidates.withColumn(
        "distance", F.levenshtein(left_column, right_column, MAX_EDITS)
    )
    return scored.filter(F.col("distance") >= 0).distinct()
