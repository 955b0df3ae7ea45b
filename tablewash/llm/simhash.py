"""Detect near-duplicate documents using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance must be nearly identical in at least one segment. Each segment gets
its own hash table, and probing the small Hamming ball around a segment's value finds every matching pair (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Fingerprints are deduplicated before indexing. Skewed buckets are split into tiles handled by different tasks, and
each task emits a spanning forest of its verified edges rather than every edge.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.literals import array_literal
from tablewash.llm.batches import batch_udf, to_utf8_bytes
from tablewash.llm.documents import document_key, replicate_documents
from tablewash.operators.graph import connected_components
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate number of fingerprints per tile, the part of a bucket that is stored and compared as a unit.
TILE_SIZE = 512

_MAX_EDGES_PER_FOREST = 1_000_000


class Segment(NamedTuple):
    """A bit range of a fingerprint and the Hamming radius used to probe its hash table."""

    bits: range
    radius: int

    def mask(self) -> int:
        return _make_bitmask(self.bits)

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` of the segment's bits."""
        counts = range(self.radius + 1)
        return [
            _make_bitmask(bits)
            for count in counts
            for bits in itertools.combinations(self.bits, count)
        ]


def find_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, ``fingerprint`` (64 bits as a long), ``component_id`` (the smallest
    id in the group) and ``kept``, which is true for exactly one row per group, a row with that id.
    A text that is null or has no words gets fingerprint 0 and is matched like any other. ``component_id`` is null
    only if all ids in the group are null, and duplicate rows share a group. Other columns are ignored, and empty
    input gives an empty result.
    """
    groups = _group_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return groups.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_copies`` marks as kept, with all columns unchanged."""
    canonical = _group_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    ).filter("kept")
    return replicate_documents(
        docs,
        document_key(id_column, text_column),
        canonical.select("key", F.lit(1).alias("copies")),
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = [
        -1,
        *np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")).tolist(),
        len(normalized),
    ]
    shingles = zip(
        boundaries, boundaries[min(shingle_words, len(boundaries) - 1) :], strict=False
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(normalized[boundary + 1 : end], HASH_SEED)
            for boundary, end in shingles
        ],
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost segments such that any pair within ``max_distance`` matches in at least one of them.

    Segments normally have radius at most 1. Fewer, wider segments are used only when the corpus is so large that
    random collisions cost more than probing larger Hamming balls: tens of millions of fingerprints at distance 4.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")

    def build_segments(count: int) -> list[Segment]:
        radius, remainder = divmod(max_distance, count)
        return [
            Segment(
                range(64 * k // count, 64 * (k + 1) // count), radius - (k > remainder)
            )
            for k in range(count)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(len(bits), flips) * (1 + n_fingerprints / 2 ** len(bits))
            for bits, radius in segments
            for flips in range(radius + 1)
        )

    return min(map(build_segments, range(1, max_distance // 2 + 2)), key=estimate_cost)


def find_hamming_edges(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each connected component of distinct fingerprints linked within ``max_distance``."""
    masks = array_literal([segment.mask() for segment in segments], "long")
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    ).select(
        "fingerprint",
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    tile_counts = entries.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    skewed_buckets = materialize(tile_counts.filter("parts > 1"), "crowded-buckets")

    def add_tile_count(df: DataFrame) -> DataFrame:
        return lookup_join(df, skewed_buckets, ["segment", "value"]).fillna(
            {"parts": 1}
        )

    tile = F.struct(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("set_in_all"),
        F.bit_or("fingerprint").alias("set_in_any"),
    )
    salted = add_tile_count(entries).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    tiles = materialize(
        salted.groupBy("segment", "value", "part").agg(tile.alias("tile")), "tiles"
    )

    flip_masks = F.get(
        F.array(*(array_literal(segment.ball(), "long") for segment in segments)),
        "segment",
    )
    target = F.struct("value", "part")
    probes = tiles.select(
        "segment",
        target.alias("origin"),
        F.col("tile").alias("probe"),
        F.explode(flip_masks).alias("flips"),
    ).withColumn("value", F.col("origin.value").bitwiseXOR(F.col("flips")))
    # Matching is symmetric, so probe only from the later tile of each pair. A multi-member tile also pairs with itself.
    probes = add_tile_count(probes.filter(F.col("value") <= F.col("origin.value")))
    probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    probes = probes.filter(
        (target < F.col("origin"))
        | ((target == F.col("origin")) & (F.size("probe.members") > 1))
    )

    matches = probes.join(tiles, ["segment", "value", "part"]).filter(
        _hamming_lower_bound("probe", "tile") <= max_distance
    )
    pairs = matches.select(
        F.col("probe.members").alias("left"), F.col("tile.members").alias("right")
    )
    return pairs.mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")


def _group_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    fingerprint_udf = batch_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    hashed_docs = docs.select(
        document_key(id_column, text_column).alias("key"),
        fingerprint_udf(to_utf8_bytes(text_column)).alias("fingerprint"),
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("row", F.monotonically_increasing_id()), "fingerprints"
    )
    sort_key = F.struct(
        F.isnull("key.id").alias("nameless"), "key.id", "key.content", "row"
    )
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    edges = find_hamming_edges(
        nodes, plan_segments(nodes.count(), max_distance), max_distance
    )
    linked_nodes = lookup_join(
        nodes, connected_components(edges), {"fingerprint": "node"}, "inner"
    )
    canonical = linked_nodes.groupBy("component_id").agg(F.min("first").alias("keeper"))
    assignments = lookup_join(linked_nodes, canonical, "component_id", "inner").select(
        "fingerprint", "keeper"
    )
    canonical_lookup = nodes.join(assignments, "fingerprint", "left").withColumn(
        "keeper", F.coalesce("keeper", "first")
    )
    return lookup_join(
        hashed_docs, canonical_lookup, "fingerprint", "inner"
    ).withColumns(
        {
            "component_id": F.col("keeper.id"),
            "kept": F.col("row") == F.col("keeper.row"),
        }
    )


def _hamming_lower_bound(left: str, right: str) -> Column:
    """Count the bits where all members of one tile differ from all of the other. Exact for single-member tiles."""

    def bits_set_only_in(tile: str, other: str) -> Column:
        return F.col(tile)["set_in_all"].bitwiseAND(
            F.bitwise_not(F.col(other)["set_in_any"])
        )

    return F.bit_count(
        bits_set_only_in(left, right).bitwiseOR(bits_set_only_in(right, left))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _verify_candidates(
    max_distance: int, tile_pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the full 64-bit Hamming distance between members of paired tiles and yield spanning forests of the matches."""
    for batch in tile_pairs:
        edges, n_buffered = [], 0
        for pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (tile.values.to_numpy() for tile in pair)
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            edges.append(np.stack([left[rows], right[columns]]))
            n_buffered += len(rows)
            if n_buffered >= _MAX_EDGES_PER_FOREST:
                yield _build_spanning_forest(np.hstack(edges))
                edges, n_buffered = [], 0
        if n_buffered:
            yield _build_spanning_forest(np.hstack(edges))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root fingerprint to its root, the smallest in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})


def _make_bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed long with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
