"""Resolve transitive links between ids in a number of iterations logarithmic in the path length.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor costs
at most one iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.operators.dedup import remap_keys
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def resolve_id_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``old_id`` to the final ``new_id`` in its chain, with the number of ``hops``.

    Old ids must be unique, and a cycle raises ``DataQualityError``. Uses pointer jumping, which doubles
    the distance covered in each iteration.
    """
    paths = links.select(
        "old_id",
        "new_id",
        F.lit(1).cast("long").alias("hops"),
        F.lit(True).alias("open"),
    )
    for _ in range(links.count().bit_length() + 1):
        successors = paths.select(
            "old_id", F.struct("new_id", "hops", "open").alias("next")
        )
        extended_paths = lookup_join(paths, successors, {"new_id": "old_id"}).select(
            "old_id",
            F.coalesce("next.new_id", "new_id").alias("new_id"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.open", F.lit(False)).alias("open"),
        )
        paths = materialize(extended_paths, "paths")
        if paths.filter("open").isEmpty():
            return paths.drop("open")
    raise DataQualityError("the links form a cycle")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its component's lowest id and size.

    The graph is contracted until no edges remain. Each iteration assigns new random priorities and labels
    every node with the first node, by priority, that it is known to be connected to. This shrinks any graph,
    including long chains, by a constant factor (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each task propagates labels transitively within its chunk of edges, which saves
    iterations; a node's edges never need to be colocated in one task.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    label_maps = []
    while not label_maps or not edges.isEmpty():
        labels = materialize(
            _contract_graph(edges, len(label_maps), edges_per_chunk), "names"
        )
        label_maps.append(labels)
        relabeled = remap_keys(remap_keys(edges, "a", labels), "b", labels).filter(
            F.col("a") != F.col("b")
        )
        undirected = relabeled.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(undirected.distinct(), "edges")

    final_labels = label_maps.pop()
    for labels in reversed(label_maps):
        final_labels = remap_keys(labels, "new_id", final_labels)
    components = final_labels.groupBy("new_id").agg(
        F.min("old_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        lookup_join(final_labels, components, "new_id", "inner")
        .drop("new_id")
        .withColumnRenamed("old_id", "node")
    )


def _contract_graph(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Run one contraction step, mapping each node (``old_id``) to its label (``new_id``)."""

    def priority(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column)

    prioritized = edges.select(
        "a", "b", priority("a").alias("priority_a"), priority("b").alias("priority_b")
    )
    candidate_labels = prioritized.mapInArrow(
        _make_chunk_labeler(edges_per_chunk), "old_id long, new_id long"
    )
    return candidate_labels.groupBy("old_id").agg(
        F.min_by("new_id", priority("new_id")).alias("new_id")
    )


def _make_chunk_labeler(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function for ``_contract_graph``.

    The closure is serialized by value, so executors do not need to import it.
    """

    def label_nodes(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate([priority_a, priority_b])[first_indices]
        )
        nodes = nodes[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"old_id": nodes, "new_id": nodes[root]})

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                n_edges += chunk[-1].num_rows
                if n_edges >= edges_per_chunk:
                    yield label_nodes(chunk)
                    chunk, n_edges = [], 0
        if n_edges:
            yield label_nodes(chunk)

    return label_chunks
