import math
import re

import numpy as np
import pytest

from tablewash.llm import embeddings
from tablewash.llm.embeddings import find_similar_vectors
from tablewash.llm.neighbours import NNDescentConfig, NeighbourGraph
from tests.support import (
    assert_rows,
    reference_components,
    physical_plan,
    rows,
    watching_writes,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clusters(cluster_specs, dimensions=32):
    """Generate a Gaussian cluster around a random centre for each (size, spread) pair."""
    rng = np.random.default_rng(1)
    return np.vstack(
        [
            rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions))
            for size, spread in cluster_specs
        ]
    )


def adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T >= 0.93


def make_isolated_pairs(count, cosine=0.935):
    anchors, orthogonal = np.linalg.qr(
        np.random.default_rng(4).normal(size=(count, 64, 2))
    ).Q.transpose(2, 0, 1)
    return np.vstack(
        [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
    )


def test_pairs_and_clusters_of_varying_density_match_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 16)
    vectors = make_clusters(
        [(1, 0)] * 300
        + [(2, 0.2)] * 30
        + [(25, 0.22), (150, 0.05), (200, 0.14), (150, 0.23)]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = adjacency_matrix(vectors) & (labels[:, None] == labels)
    components = reference_components(np.argwhere(adjacency).tolist())
    result = find_similar_vectors(
        corpus([(i, list(v), labels[i]) for i, v in enumerate(vectors)], VECTORS_SCHEMA)
    )
    assert result.recall == 1
    assert_rows(
        result.rows,
        [
            (i, adjacency[i].sum() - 1, min(components[i]), i == min(components[i]))
            for i in range(len(vectors))
        ],
    )


def test_low_degree_border_vectors_join_large_cluster(frame):
    rng = np.random.default_rng(3)
    centre = np.eye(64)[0]
    cluster = centre + 0.015 * rng.normal(size=(3000, 64))
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    orthogonal = rng.normal(size=(600, 64)) * (1 - centre)
    candidates = 0.918 * centre + math.sqrt(
        1 - 0.918**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    border = candidates[
        np.isin((candidates @ cluster.T >= 0.93).sum(axis=1), range(1, 6))
    ][:100]
    vectors = np.vstack([cluster, border, border - 0.47 * centre])
    adjacency = adjacency_matrix(vectors)
    assert len(border) == 100 and not adjacency[:3000, 3100:].any()
    result = find_similar_vectors(
        frame(
            VECTORS_SCHEMA, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
        )
    ).rows
    assert result.filter("kept").count() == 1
    assert_rows(
        result, [(i, adjacency[i].sum() - 1, 0, i == 0) for i in range(len(vectors))]
    )


def test_finds_isolated_pairs_just_above_threshold_but_not_below(frame):
    rng = np.random.default_rng(2)
    cosines = np.repeat([0.9301, 0.9299, 0.0], [400, 400, 2200])[:, None]
    anchors, orthogonal = np.linalg.qr(
        rng.normal(size=(len(cosines), 64, 2))
    ).Q.transpose(2, 0, 1)
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = find_similar_vectors(
        frame(
            VECTORS_SCHEMA, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
        )
    ).rows
    component_ids = rows(result.filter("NOT kept").select("component_id"))
    assert max(component_ids) < 400 and len(component_ids) >= 0.97 * 400


def test_isolates_invalid_vectors_and_groups_duplicates(corpus):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    singletons = [
        *((i, vector, 1) for i, vector in enumerate(invalid)),
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    singletons += [
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
        (24, [-1.0, -1.0], 1),
        (None, [1.0, -1.0], 1),
    ]
    duplicates = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1.1e-300], 1),
    ]
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 3, 30, i == 30) for i, *_ in duplicates
    ]
    assert_rows(
        find_similar_vectors(corpus(singletons + duplicates, VECTORS_SCHEMA)).rows,
        expected,
    )


def test_nn_descent_recovers_from_poor_seeding_and_grows_full_neighbour_lists(frame):
    vectors = make_clusters([(20, 0.1)] * 10)
    nodes = frame(
        "node long, space int, vector array<double>",
        [(i, 0, list(v)) for i, v in enumerate(vectors)],
    )
    graph = NeighbourGraph(nodes, NNDescentConfig(neighbours=2, leaf_size=4))
    graph.seed(trees=4)
    expected = set(
        map(tuple, np.argwhere(np.triu(adjacency_matrix(vectors), 1)).tolist())
    )
    assert graph.links().count() < 0.6 * len(expected)
    graph.descend()
    assert set(rows(graph.links())) == expected


def test_audit_warns_on_low_recall(corpus, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_ATTEMPTS", 1)
    vectors_df = corpus(
        [(i, list(v), 0) for i, v in enumerate(make_clusters([(2, 0.2)] * 300))],
        VECTORS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="recall"):
        assert (
            find_similar_vectors(
                vectors_df, settings=NNDescentConfig(trees=1, leaf_size=2)
            ).recall
            < 0.6
        )


def test_audit_detects_missed_pairs_despite_large_cluster(frame):
    vectors = np.vstack(
        [make_isolated_pairs(40), make_clusters([(1, 0)] * 3000 + [(2000, 0.05)], 64)]
    )
    vectors_df = frame(
        VECTORS_SCHEMA, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
    )
    result = find_similar_vectors(vectors_df, settings=NNDescentConfig(trees=3))
    assert result.rows.filter("vec_id < 80 AND NOT kept").count() == 40


def test_audit_keeps_sampling_when_initial_queries_have_no_neighbours(
    frame, monkeypatch
):
    monkeypatch.setattr(embeddings, "MAX_ATTEMPTS", 1)
    vectors = np.vstack([make_isolated_pairs(5), make_clusters([(1, 0)] * 1000, 64)])
    vectors_df = frame(
        VECTORS_SCHEMA, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
    )
    with pytest.warns(UserWarning, match="recall"):
        result = find_similar_vectors(
            vectors_df, settings=NNDescentConfig(trees=1, leaf_size=2), audit_queries=20
        )
    assert result.recall == pytest.approx(result.rows.filter("NOT kept").count() / 5)


def test_seeding_uses_more_trees_for_space_with_many_leaves(frame):
    vectors = make_isolated_pairs(10_000)
    nodes = frame(
        "node long, space int, vector array<double>",
        [(i, 0, v.tolist()) for i, v in enumerate(vectors)],
    )
    graph = NeighbourGraph(nodes, NNDescentConfig(leaf_size=16))
    graph.seed(trees=10)
    assert graph.links().count() >= 0.98 * 10_000


def test_tiles_neighbourhoods_and_edges_are_not_broadcast_despite_small_size_estimates(
    frame, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 16)
    vectors = make_clusters([(2, 0.2)] * 20 + [(80, 0.14)])
    plans = []

    def capture_final_plan(df):
        df.collect()
        plans.append(physical_plan(df))

    with watching_writes(capture_final_plan):
        find_similar_vectors(
            frame(
                VECTORS_SCHEMA,
                [(i, list(vector), 0) for i, vector in enumerate(vectors)],
            )
        )

    for join_key in ("visitors_tile", "tile", "pivot", "other"):
        assert set(
            re.findall(rf"(\w+Join)\S* \[.*\b{join_key}#.*\], Inner", "\n".join(plans))
        ) == {"SortMergeJoin"}


def test_empty_input_returns_empty_result(corpus):
    assert find_similar_vectors(corpus([], VECTORS_SCHEMA)).rows.isEmpty()
