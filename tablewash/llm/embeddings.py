"""Near-duplicate detection for embeddings, using connected components over an NN-descent similarity graph.

Identical vectors are deduplicated into one node. A component whose neighbour lists overflow is considered dense. It
is expanded by an exact search of nearby nodes, and its edges are counted exactly without being materialized, so a
huge cluster of near duplicates causes neither a quadratic row count nor a skewed task. Recall for the other nodes is
audited against a brute-force search, and the approximate search is widened until it meets the target.

Spark estimates table size from compressed files and ignores that ``explode`` multiplies rows. Joins of tiles, edges
and summaries therefore use a merge hint: a broadcast would load many times the estimated size into one process.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.neighbours import NNDescentConfig, NeighbourGraph, to_unit_vectors
from tablewash.operators.graph import connected_components
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

MIN_RECALL = 0.98

# Approximate number of query vectors per audit block. Blocks are sampled by hash and compared with all rows.
AUDIT_QUERIES = 2000

# The audit samples blocks until this many vectors outside dense components have an edge, or all are sampled.
AUDIT_LINKED = 1000

# Maximum number of search attempts. Each retry doubles the number of trees.
MAX_ATTEMPTS = 4

# Approximate number of vectors per tile on each side of an exact comparison.
TILE_SIZE = 1024

# Upper bound on the rounding error of an angle computed from its cosine.
_ANGLE_TOLERANCE = 1e-6

_DEGREE_SCHEMA = "node long, reach long, partners long"


@dataclass(frozen=True)
class SimilarVectors:
    """Search result. ``rows`` holds the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``recall`` is the mean fraction of true edges found per audited vector outside dense components. It is computed
    separately for vectors with one neighbour and with several, and the lower value is reported. Dense components are
    exact. If no vector outside them has an edge, the audit has checked every such vector and the recall is 1.
    """

    rows: DataFrame
    recall: float


def find_similar_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    settings: NNDescentConfig = NNDescentConfig(),
    min_recall: float = MIN_RECALL,
    audit_queries: int = AUDIT_QUERIES,
) -> SimilarVectors:
    """Link vectors that share a label and whose double-precision cosine similarity is at least ``settings.threshold``.

    There are no false positives. Each component is identified by its smallest id, and rows with that id are kept.
    A row has no links if its label is null, or its vector is null, zero or contains a null or non-finite value.
    Vectors of different lengths are never linked. Duplicate rows link to each other, and a component id is null
    only if the component has no non-null id. Other columns are ignored, and empty input gives an empty result.
    Emits a warning if recall is still below ``min_recall`` after the last attempt.
    """
    label = F.col(label_column)
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    space = F.struct(label.alias("label"), F.size(vector).alias("length"))
    point = F.when(is_valid, F.struct(space.alias("space"), vector.alias("vector")))
    rows = embeddings.select(F.col(id_column).alias("id"), point.alias("point"))
    nodes = _nodes(rows)

    graph = NeighbourGraph(nodes, settings)
    audit = _RecallAudit(nodes, settings.threshold, audit_queries)
    for attempt in range(MAX_ATTEMPTS):
        graph.seed(settings.trees << attempt)
        graph.descend()
        node_summary = materialize(
            _summarize_nodes(nodes, graph, settings.threshold), "linked-nodes"
        )
        recall = audit.recall(node_summary)
        if recall >= min_recall:
            break
    else:
        warnings.warn(
            f"the audit found a recall of {recall:.3f}, short of {min_recall}",
            stacklevel=2,
        )

    node_results = nodes.join(node_summary.hint("merge"), "node", "left").select(
        F.struct("space", "vector").alias("point"),
        (F.coalesce("reach", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest_id", "first_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "id")
    result = lookup_join(rows, node_results, "point").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("id", component_id).alias("kept"),
    )
    return SimilarVectors(result, recall)


class _RecallAudit:
    """Estimates recall against brute-force ground truth for a growing sample of nodes outside dense components."""

    def __init__(self, nodes: DataFrame, threshold: float, block_size: int):
        self._nodes = nodes.select("space", "node", "copies", "vector")
        self._threshold = threshold
        self._blocks = math.ceil(nodes.count() / block_size)
        self._drawn = 0
        self._truth = nodes.sparkSession.createDataFrame(
            [], "node long, true_reach long, partners long"
        ).limit(0)

    def recall(self, node_summary: DataFrame) -> float:
        """Return the lower of single- and multi-neighbour recall, so clusters cannot mask hard-to-find single edges."""
        node_summary = node_summary.hint("merge")
        dense_nodes = node_summary.filter("in_crowd").select("node")
        while (
            self._drawn < self._blocks
            and self._truth.join(dense_nodes, "node", "left_anti").count()
            < AUDIT_LINKED
        ):
            self._draw(self._nodes.join(dense_nodes, "node", "left_anti"))
        audited = self._truth.join(dense_nodes, "node", "left_anti").join(
            node_summary, "node", "left"
        )
        node_recall = F.coalesce("reach", F.lit(0)) / F.col("true_reach")
        recalls = audited.groupBy(F.col("partners") == 1).agg(
            F.avg(node_recall).alias("recall")
        )
        return min((row.recall for row in recalls.collect()), default=1.0)

    def _draw(self, eligible: DataFrame) -> None:
        """Compare the next blocks with all nodes. The sample grows fourfold to limit passes when edges are rare."""
        first_block, self._drawn = self._drawn, max(4 * self._drawn, 1)
        is_sampled = F.pmod(F.xxhash64("vector"), F.lit(self._blocks)).between(
            first_block, self._drawn - 1
        )
        tile_pairs = _join_tiles(
            materialize(eligible.filter(is_sampled), "audit-queries"),
            self._nodes,
            "space",
        )
        degrees = tile_pairs.mapInArrow(
            partial(_count_query_degrees, self._threshold), _DEGREE_SCHEMA
        )
        ground_truth = degrees.groupBy("node").agg(
            F.sum("reach").alias("true_reach"), F.sum("partners").alias("partners")
        )
        self._truth = self._truth.union(materialize(ground_truth, "audit"))


def _nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate valid vectors into nodes, each with a node id, a row count (``copies``) and its smallest row id."""
    grouped = rows.dropna(subset="point").groupBy("point")
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    nodes = deduplicated.select(
        F.monotonically_increasing_id().alias("node"), "point.*", "copies", "first_id"
    )
    return materialize(nodes, "nodes")


def _summarize_nodes(
    nodes: DataFrame, graph: NeighbourGraph, threshold: float
) -> DataFrame:
    """Return each linked node's ``reach`` (total row count of its neighbours) and its component's ``smallest_id``."""
    edges = materialize(graph.links(), "links")
    members = _expand_dense_components(nodes, edges, graph.crowded(), threshold)
    directed_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    graph_degrees = lookup_join(
        directed_edges,
        members.select("node", "copies").hint("merge"),
        {"other": "node"},
        "inner",
    )
    graph_degrees = graph_degrees.groupBy("node").agg(F.sum("copies").alias("listed"))
    dense_degrees = _count_dense_component_degrees(members, graph.crowded(), threshold)
    min_ids = members.groupBy("component_id").agg(
        F.min("first_id").alias("smallest_id")
    )
    with_min_id = lookup_join(
        members.select("node", "component_id"), min_ids, "component_id", "inner"
    )
    return (
        with_min_id.join(graph_degrees, "node", "left")
        .join(dense_degrees, "node", "left")
        .select(
            "node",
            "smallest_id",
            F.coalesce("counted", "listed").alias("reach"),
            F.isnotnull("counted").alias("in_crowd"),
        )
    )


def _expand_dense_components(
    nodes: DataFrame, edges: DataFrame, crowded: DataFrame, threshold: float
) -> DataFrame:
    """Expand dense components to every node connected to them, and return all linked nodes with their ``component_id``.

    The search repeats from newly added nodes until no edge leaves a dense component.
    """
    visited = crowded.limit(0)
    while True:
        members = materialize(
            connected_components(edges).join(nodes, "node"), "members"
        )
        dense_component_ids = (
            members.join(crowded, "node").select("component_id").distinct()
        )
        dense_nodes = lookup_join(members, dense_component_ids, "component_id", "inner")
        frontier = materialize(
            dense_nodes.join(visited, "node", "left_anti"), "unsearched"
        )
        if frontier.isEmpty():
            return members
        nodes_with_component = nodes.join(
            members.select("node", "component_id"), "node", "left"
        )
        cross_edges = materialize(
            _find_cross_component_edges(frontier, nodes_with_component, threshold),
            "bridges",
        )
        if cross_edges.isEmpty():
            return members
        edges = cross_edges.union(members.select("node", "component_id"))
        visited = dense_nodes.select("node")


def _find_cross_component_edges(
    dense_nodes: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` where node ``a`` links to one of ``dense_nodes`` in a different component ``b``.

    By the triangle inequality, such a node's angle to the centre of those members is at most their radius plus the
    threshold angle, so only candidates within that bound are compared with the members.
    """
    centres = dense_nodes.groupBy("component_id").agg(
        F.min_by("vector", "node").alias("centre")
    )
    with_centre = lookup_join(dense_nodes, centres, "component_id", "inner").select(
        "component_id", "vector", "centre"
    )
    angles = with_centre.mapInArrow(
        _compute_angles_to_centres, "node long, angle double"
    )
    radii = angles.groupBy("node").agg(F.max("angle").alias("radius"))
    balls = materialize(
        nodes.join(radii, "node").select("space", "node", "vector", "radius"), "balls"
    )
    queries = nodes.select(
        "space",
        "node",
        "vector",
        F.coalesce("component_id", "node").alias("component_id"),
    )
    candidates = _join_tiles(queries, balls, "space").mapInArrow(
        partial(_find_nodes_near_balls, threshold), "node long, component_id long"
    )
    candidates = materialize(
        lookup_join(candidates, nodes.select("node", "vector"), "node", "inner"),
        "surroundings",
    )
    tile_pairs = _join_tiles(
        candidates, dense_nodes.select("component_id", "node", "vector"), "component_id"
    )
    return tile_pairs.mapInArrow(
        partial(_find_linked_queries, threshold), "a long, b long"
    ).distinct()


def _join_tiles(queries: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Pair every tile of ``queries`` with every tile of ``targets`` on the join key, distributed across tasks."""

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / TILE_SIZE).alias(f"{side}_tiles")
        )

    def build_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("node"), f"{side}_tiles").alias(f"{side}_tile")
        tiles = lookup_join(df, tile_counts, key, "inner").groupBy(
            key, f"{other_side}_tiles", tile_id
        )
        tiles = tiles.agg(F.collect_list(F.struct(*df.columns)).alias(side))
        return tiles.withColumn(
            f"{other_side}_tile",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
        )

    tile_counts = materialize(
        count_tiles(queries, "visitors").join(count_tiles(targets, "members"), key),
        "tile-counts",
    )
    left = build_tiles(queries, "visitors", "members")
    right = build_tiles(targets, "members", "visitors")
    return left.join(
        right.hint("merge"), [key, "visitors_tile", "members_tile"]
    ).select("visitors", "members")


def _count_dense_component_degrees(
    members: DataFrame, crowded: DataFrame, threshold: float
) -> DataFrame:
    """Compute the exact row-weighted degree of every node in a component that contains a ``crowded`` node.

    One such node serves as the centre, and members within half the threshold angle of it form the core: by the triangle
    inequality they all link to each other. Only the other (fringe) nodes are compared with every member, tile by tile.
    """
    centres = (
        members.join(crowded, "node")
        .groupBy("component_id")
        .agg(F.min_by("vector", "node").alias("centre"))
    )
    is_near_centre = (
        F.nanvl(_cosine("vector", "centre"), F.lit(0.0))
        > math.cos(math.acos(threshold) / 2) + 1e-9
    )
    dense_nodes = lookup_join(members, centres, "component_id", "inner").withColumn(
        "core", F.coalesce(is_near_centre, F.lit(False))
    )
    dense_nodes = materialize(
        dense_nodes.select("component_id", "node", "copies", "vector", "core"), "crowds"
    )
    is_core = F.col("core")
    component_stats = dense_nodes.groupBy("component_id").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(~is_core) / TILE_SIZE).alias("fringe_tiles"),
        F.ceil(F.count_if(is_core) / TILE_SIZE).alias("core_tiles"),
    )
    dense_nodes = lookup_join(dense_nodes, component_stats, "component_id", "inner")
    core_degrees = dense_nodes.filter(is_core).select(
        "node", (F.col("core_rows") - F.col("copies")).alias("reach")
    )

    # Fringe tile ids count up from 0 and core tile ids down from -1, so a fringe tile joins all tiles up to its own id.
    node_hash = F.xxhash64("node")
    tile_id = F.when(is_core, -1 - F.pmod(node_hash, "core_tiles")).otherwise(
        F.pmod(node_hash, "fringe_tiles")
    )
    tiles = dense_nodes.filter("fringe_tiles > 0").groupBy(
        "component_id", "core_tiles", tile_id.alias("tile")
    )
    tiles = tiles.agg(
        F.sort_array(F.collect_list(F.struct("node", "copies", "vector"))).alias(
            "members"
        )
    )
    query_tiles = tiles.filter("tile >= 0").select(
        "component_id",
        F.col("members").alias("visitors"),
        F.explode(F.sequence(-F.col("core_tiles"), "tile")).alias("tile"),
    )
    tile_pairs = query_tiles.join(tiles.hint("merge"), ["component_id", "tile"]).select(
        "visitors", "members"
    )
    tile_degrees = tile_pairs.mapInArrow(
        partial(_count_degrees_between_tiles, threshold), _DEGREE_SCHEMA
    ).drop("partners")
    return (
        core_degrees.union(tile_degrees)
        .groupBy("node")
        .agg(F.sum("reach").alias("counted"))
    )


def _cosine(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _compute_angles_to_centres(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosines = (
            to_unit_vectors(batch["vector"]) * to_unit_vectors(batch["centre"])
        ).sum(axis=1)
        yield pa.record_batch(
            {"node": batch["component_id"], "angle": np.arccos(cosines.clip(-1, 1))}
        )


def _find_nodes_near_balls(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, balls in _iter_tile_pairs(batches):
        node_ids, query_components = (
            queries.field(name).to_numpy() for name in ("node", "component_id")
        )
        ball_components = balls.field("node").to_numpy()
        max_angles = (
            balls.field("radius").to_numpy() + math.acos(threshold) + _ANGLE_TOLERANCE
        )
        min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)
        query_idx, ball_idx = np.nonzero(
            (_cosine_matrix(queries, balls) >= min_cosines)
            & (query_components[:, None] != ball_components)
        )
        yield pa.record_batch(
            {"node": node_ids[query_idx], "component_id": ball_components[ball_idx]}
        )


def _find_linked_queries(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, targets in _iter_tile_pairs(batches):
        linked_queries = queries.filter(
            (_cosine_matrix(queries, targets) >= threshold).any(axis=1)
        )
        yield pa.record_batch(
            {
                "a": linked_queries.field("node"),
                "b": linked_queries.field("component_id"),
            }
        )


def _iter_tile_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    for batch in batches:
        for queries, targets in zip(batch["visitors"], batch["members"], strict=True):
            yield queries.values, targets.values


def _cosine_matrix(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    return (
        to_unit_vectors(left.field("vector")) @ to_unit_vectors(right.field("vector")).T
    )


def _count_degrees_between_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, targets in zip(batch["visitors"], batch["members"], strict=True):
            yield _compute_degrees(queries.values, targets.values, threshold)
            if queries[0]["node"] != targets[0]["node"]:
                yield _compute_degrees(targets.values, queries.values, threshold)


def _count_query_degrees(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, targets in _iter_tile_pairs(batches):
        yield _compute_degrees(queries, targets, threshold)


def _compute_degrees(
    queries: pa.StructArray, targets: pa.StructArray, threshold: float
) -> pa.RecordBatch:
    """For each query with neighbours in ``targets``, count the neighbours (``partners``) and their rows (``reach``)."""
    node_ids = queries.field("node").to_numpy()
    adjacency = (_cosine_matrix(queries, targets) >= threshold) & (
        node_ids[:, None] != targets.field("node").to_numpy()
    )
    weighted_degrees = adjacency @ targets.field("copies").to_numpy()
    return pa.record_batch(
        {"node": node_ids, "reach": weighted_degrees, "partners": adjacency.sum(axis=1)}
    ).filter(weighted_degrees > 0)
