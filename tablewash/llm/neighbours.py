"""Approximate nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

The graph is initialised from the leaves of random projection trees. Each step then runs a local join, comparing
every node's forward and reverse neighbours with each other. A neighbourhood is processed in a single task, so
k squared comparisons require shuffling only k vectors. A neighbour list doubles in capacity when it fills with
links (pairs that meet the similarity threshold). Every link found is retained, even if no list has room for it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.batches import batch_udf, get_offsets
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import assign_ids
from tablewash.sources.scratch import materialize

_SIGNATURE_BITS = 48
_LISTS_PER_BLOCK = 4
_SMALL_SPACE_LEAVES = 32
_PAIR_SCHEMA = "node long, neighbour long, cosine double"
_NEIGHBOUR_LIST_SCHEMA = (
    f"{_PAIR_SCHEMA}, new boolean, rank int, floor double, crowded boolean"
)
_COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the neighbour graph.

    A link is a pair with a cosine similarity of at least ``threshold``. Neighbour list capacity starts at
    ``neighbours`` and doubles up to ``max_neighbours``; a node with that many links is flagged as ``crowded`` and
    deferred to an exact count. The graph is initialised from random projection trees with ``leaf_size`` nodes per
    leaf, using ``trees`` trees for a small space and more for larger ones.
    """

    threshold: float = 0.93
    neighbours: int = 4
    max_neighbours: int = 32
    trees: int = 10
    leaf_size: int = 64


class NeighbourGraph:
    """Neighbour lists over ``nodes``, a materialised DataFrame of ``node``, ``space`` and ``vector``.

    Only nodes in the same space are compared. Every step is materialised, so losing an executor requires
    recomputing only part of one step. Block members use sort-merge joins because they take far more memory than
    their stored size suggests.
    """

    def __init__(self, nodes: DataFrame, settings: NNDescentConfig):
        self._nodes, self._settings = nodes, settings
        self._steps = self._trees = 0
        self._pairs = self._lists = nodes.sparkSession.createDataFrame(
            [], _NEIGHBOUR_LIST_SCHEMA
        ).limit(0)
        multiplier = _tree_count_multiplier(F.count("*"), settings).alias("growth")
        self._spaces = materialize(nodes.groupBy("space").agg(multiplier), "spaces")

    def links(self) -> DataFrame:
        """Return the distinct links found, as undirected edges with columns ``a`` and ``b``."""
        links = self._pairs.filter(F.col("cosine") >= self._settings.threshold)
        return (
            links.select(F.least("node", "neighbour"), F.greatest("node", "neighbour"))
            .toDF("a", "b")
            .distinct()
        )

    def crowded(self) -> DataFrame:
        """Return the nodes whose neighbour lists have reached ``max_neighbours`` links."""
        return self._lists.filter("rank = 1 AND crowded").select("node")

    def seed(self, trees: int) -> None:
        """Build new random projection trees and compare the nodes within each leaf.

        Uses ``trees`` trees for a small space and more for larger ones. Sorting by the signs of random projections
        and splitting into consecutive chunks gives fixed-size leaves regardless of how the vectors cluster.
        """
        tree_counts = self._spaces.select(
            "space", F.round(F.col("growth") * trees).cast("int").alias("trees")
        )
        max_trees = tree_counts.agg(F.max("trees")).first()[0] or trees
        seeds = range(self._trees, self._trees + max_trees)
        self._trees += max_trees
        signature_udf = batch_udf(
            self._nodes.sparkSession, partial(_compute_signatures, seeds), "array<long>"
        )
        signatures = F.posexplode(F.slice(signature_udf("vector"), 1, "trees")).alias(
            "tree", "signature"
        )
        hashed_nodes = lookup_join(self._nodes, tree_counts, "space", "inner").select(
            "node", "space", signatures
        )
        ordered = assign_ids(
            materialize(hashed_nodes, "signatures"),
            "place",
            ["space", "tree", "signature", "node"],
        )
        by_leaf = Window.partitionBy(
            "space", "tree", F.floor(F.col("place") / self._settings.leaf_size)
        )
        self._compare(
            ordered.select(
                F.min("place").over(by_leaf).alias("block"),
                "node",
                F.lit(True).alias("new"),
            )
        )

    def descend(self) -> None:
        """Run local joins until a step adds no new link to the list of any node not flagged as ``crowded``.

        A block fits several maximum-size neighbour lists. Only the neighbourhood of a hub (a node that appears in
        many lists) is hash-partitioned across multiple blocks, with a different salt in each step.
        """
        block_size = _LISTS_PER_BLOCK * self._settings.max_neighbours
        symmetric_pairs = F.stack(
            F.lit(2), "node", "neighbour", "neighbour", "node"
        ).alias("pivot", "node")
        while True:
            self._steps += 1
            members = (
                self._lists.select(symmetric_pairs, "new")
                .groupBy("pivot", "node")
                .agg(F.min("new").alias("new"))
            )
            members = lookup_join(
                members, self.crowded(), {"pivot": "node"}, "left_anti"
            )
            pivots = members.groupBy("pivot").agg(
                F.ceil(F.count("*") / block_size).alias("parts"),
                F.max("new").alias("changed"),
            )
            members = lookup_join(
                members, pivots.filter("changed").hint("merge"), "pivot", "inner"
            )
            bucket = F.pmod(F.xxhash64("node", F.lit(self._steps)), "parts")
            self._compare(
                members.select(
                    F.struct("pivot", bucket.alias("part")).alias("block"),
                    "node",
                    "new",
                )
            )
            if (
                self._lists.filter("new AND NOT crowded")
                .filter(F.col("cosine") >= self._settings.threshold)
                .isEmpty()
            ):
                return

    def _compare(self, members: DataFrame) -> None:
        """Compare the nodes within each ``block`` and merge the candidate pairs into the neighbour lists."""
        cutoffs = self._lists.filter("rank = 1").select("node", "floor")
        vectors = (
            self._nodes.select("node", "vector")
            .join(cutoffs, "node", "left")
            .fillna({"floor": _COSINE_SENTINEL})
        )
        blocks = (
            lookup_join(members, vectors.hint("merge"), "node", "inner")
            .repartition("block")
            .groupBy("block")
            .agg(
                F.collect_list(F.struct("node", "new", "floor", "vector")).alias(
                    "members"
                )
            )
        )
        candidates = blocks.select("members").mapInArrow(
            partial(_generate_candidates, self._settings), _PAIR_SCHEMA
        )
        links = self._pairs.filter(F.col("cosine") >= self._settings.threshold)
        existing_pairs = self._lists.select(*candidates.columns).union(
            links.select(*candidates.columns)
        )
        pairs = existing_pairs.withColumn("new", F.lit(False)).union(
            candidates.withColumn("new", F.lit(True))
        )
        merged = pairs.groupBy("node", "neighbour").agg(
            F.max("cosine").alias("cosine"), F.min("new").alias("new")
        )
        self._pairs = materialize(merged, "pairs")
        self._lists = materialize(self._best(self._pairs), "neighbour-lists")

    def _best(self, pairs: DataFrame) -> DataFrame:
        """Select each node's nearest neighbours, using the smallest list capacity that exceeds its link count.

        Lists are capped at ``max_neighbours``. ``floor`` is the lowest similarity in the list, or null if the list
        has fewer than ``neighbours`` entries.
        """
        settings = self._settings
        by_node = Window.partitionBy("node")
        ranked = pairs.withColumn(
            "rank", F.row_number().over(by_node.orderBy(F.desc("cosine"), "neighbour"))
        )
        ranked = ranked.filter(F.col("rank") <= settings.max_neighbours)
        ranked = ranked.withColumn(
            "links", F.count_if(F.col("cosine") >= settings.threshold).over(by_node)
        )
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 0.5) / settings.neighbours)), F.lit(0)
        )
        top_k = ranked.filter(
            F.col("rank") <= settings.neighbours * F.pow(F.lit(2), doublings)
        )
        cutoff = F.when(
            F.count("*").over(by_node) >= settings.neighbours,
            F.min("cosine").over(by_node),
        )
        return top_k.withColumns(
            {"floor": cutoff, "crowded": F.col("links") >= settings.max_neighbours}
        ).drop("links")


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return L2-normalised vectors as rows of a float64 matrix. Inputs must be finite, non-zero and equal-sized."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _tree_count_multiplier(n_nodes: Column, settings: NNDescentConfig) -> Column:
    """Return the tree count multiplier that gives ``n_nodes`` the same recall on isolated links as a small space.

    Each doubling of the leaf count adds a hyperplane, which separates a pair with probability angle / pi.
    """
    collision_probability = 1 - math.acos(max(settings.threshold, 0)) / math.pi
    n_extra_planes = F.greatest(
        F.log2(n_nodes / (settings.leaf_size * _SMALL_SPACE_LEAVES)), F.lit(0.0)
    )
    return F.pow(F.lit(1 / collision_probability), n_extra_planes)


def _compute_signatures(seeds: range, vectors: pa.ListArray) -> pa.ListArray:
    """Compute a SimHash signature for each vector and seed, with one sign bit per random hyperplane."""
    signatures = np.zeros((len(vectors), len(seeds)), np.int64)
    dims = np.diff(get_offsets(vectors))
    for dim in np.unique(dims):
        unit_vectors = to_unit_vectors(vectors.filter(dims == dim))
        for seed_index, seed in enumerate(seeds):
            planes = np.random.default_rng(seed).standard_normal((dim, _SIGNATURE_BITS))
            signatures[dims == dim, seed_index] = (unit_vectors @ planes > 0) @ (
                1 << np.arange(_SIGNATURE_BITS)
            )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * len(seeds), signatures.ravel()
    )


def _generate_candidates(
    settings: NNDescentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block member's links, plus its top-k neighbours in the block with similarity above its ``floor``."""
    for batch in batches:
        if candidates := [
            _generate_block_candidates(settings, block.values)
            for block in batch["members"]
        ]:
            columns = [
                np.concatenate(chunks) for chunks in zip(*candidates, strict=True)
            ]
            yield pa.record_batch(columns, ["node", "neighbour", "cosine"])


def _generate_block_candidates(
    settings: NNDescentConfig, members: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, is_new, cutoffs = (
        np.asarray(members.field(name)) for name in ("node", "new", "floor")
    )
    unit_vectors = to_unit_vectors(members.field("vector"))
    cosines = unit_vectors @ unit_vectors.T
    cosines[np.eye(len(nodes), dtype=bool) | ~(is_new[:, None] | is_new)] = -np.inf
    kth_best = np.sort(cosines, axis=1)[:, -min(settings.neighbours, len(nodes))]
    is_candidate = (cosines >= kth_best[:, None]) & (cosines > cutoffs[:, None])
    node_indices, neighbour_indices = np.nonzero(
        is_candidate | (cosines >= settings.threshold)
    )
    return (
        nodes[node_indices],
        nodes[neighbour_indices],
        cosines[node_indices, neighbour_indices],
    )
