import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewash.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_copies,
    split_into_chunks,
)
from tests.llm.corpora import make_edge_case_texts, prose
from tests.support import assert_rows


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize(
    "options", [{}, {"chunk_bytes": 32, "digest": lambda chunk: F.length(chunk)}]
)
def test_duplicate_groups_are_exact_despite_hash_collisions(corpus, options):
    texts = [*make_edge_case_texts(), (20, "eno"), (21, "ENO")]
    assert_rows(find_exact_copies(corpus(texts), **options), brute_force_dedup(texts))


def test_keeps_one_unchanged_row_per_duplicate_group(corpus):
    docs = corpus(
        [
            (1, "Same"),
            (3, "sAME"),
            (3, "sAME"),
            (3, "other"),
            (None, None),
            (4, "É"),
            (5, "é"),
        ]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, "sAME"), (3, "other"), (None, None), (4, "É"), (5, "é")]
    assert_rows(
        deduped_df.select("doc_id", "text", "_key", "copies"),
        [(*row, "extra", "extra") for row in expected],
    )


def test_chunk_boundaries_are_stable_after_prefix_insertion():
    text = prose(1, 5000).encode()
    chunks = split_into_chunks(text, 256)
    shifted = split_into_chunks(b"inserted " + text, 256)
    assert b"".join(chunks) == text
    assert all(64 <= len(chunk) <= 1024 for chunk in chunks[:-1])
    assert len(set(chunks) - set(shifted)) <= 2


@pytest.mark.parametrize("filler", [b"\0", b"a"])
def test_chunk_sizes_stay_within_bounds_for_repeated_byte(filler):
    assert all(
        64 <= len(chunk) <= 1024
        for chunk in split_into_chunks(filler * 10_000, 256)[:-1]
    )
