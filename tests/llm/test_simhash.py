import itertools
import random

import pytest
import xxhash

from tablewash.llm.simhash import (
    drop_near_duplicates,
    find_near_copies,
    find_hamming_edges,
    plan_segments,
)
from tests.llm.corpora import make_edge_case_texts, prose
from tests.support import assert_rows, reference_components, rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.product(fingerprints, repeat=2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_clusters_match_brute_force(corpus):
    texts = make_edge_case_texts()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    clusters = reference_components(
        find_close_pairs([value for _, value in fingerprints])
    )

    def min_doc_id(value):
        return min(
            (
                i
                for i, other in fingerprints
                if other in clusters[value] and i is not None
            ),
            default=None,
        )

    result_df = find_near_copies(corpus(texts))
    assert_rows(
        result_df.drop("kept"),
        [(doc_id, value, min_doc_id(value)) for doc_id, value in fingerprints],
    )
    assert_rows(
        result_df.filter("kept").select("doc_id"),
        map(min_doc_id, {min(cluster) for cluster in clusters.values()}),
    )


@pytest.mark.parametrize("corpus_size", [10, 10**10])
def test_components_are_independent_of_segment_plan(frame, corpus_size):
    rng = random.Random(1)
    values = {0, -1, 2**63 - 1, -(2**63)}
    for flip_counts, size in [(range(7), 4)] * 60 + [(range(2, 5), 150)]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            values.add(
                to_signed_int64(
                    centre
                    ^ sum(
                        1 << bit
                        for bit in rng.sample(range(64), rng.choice(flip_counts))
                    )
                )
            )
    edges = rows(
        find_hamming_edges(
            frame("fingerprint long", values),
            plan_segments(corpus_size, 4),
            4,
            tile_size=8,
        )
    )
    assert reference_components(
        [*edges, *zip(values, values, strict=True)]
    ) == reference_components(find_close_pairs(values))


def test_segments_widen_only_for_very_large_corpus():
    radii = [
        [segment.radius for segment in plan_segments(size, 4)]
        for size in (10, 10**6, 10**10)
    ]
    assert radii == [[1, 1, 0], [1, 1, 0], [2, 1]]


def test_large_clique_avoids_quadratic_edge_count(frame):
    clique = [1 << a | 1 << b for a, b in itertools.combinations(range(63), 2)]
    edges = rows(
        find_hamming_edges(
            frame("fingerprint long", clique), plan_segments(10**6, 4), 4
        )
    )
    assert len(reference_components(edges)[3]) == len(clique)
    assert len(edges) < 20 * len(clique)


def test_dedup_keeps_one_unmodified_row_per_cluster(corpus):
    text = prose(1, 3000)
    docs = corpus(
        [
            (2, text),
            (2, text),
            (3, f"{text} edited"),
            (4, prose(2, 3000)),
            (5, None),
            (None, ""),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "fingerprint"),
        [(2, "extra"), (4, "extra"), (5, "extra")],
    )
