import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tablewash.llm.count_min import ShardedSketch
from tablewash.llm.documents import read_corpus_table
from tablewash.llm.passages import remove_repeated_passages
from tests.llm.corpora import make_edge_case_texts, prose, write_corpus
from tests.support import assert_rows, physical_plan


def brute_force_dedup(texts, window):
    tokenized = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in texts
    ]
    first_seen = {}
    for _, sort_key, words in sorted(tokenized, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for doc_id, sort_key, words in tokenized:
        starts = [
            s
            for s in range(len(words) - window + 1)
            if first_seen[tuple(words[s : s + window])] < sort_key
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        deduped_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text.decode()


@pytest.mark.parametrize(
    ("window", "counters_per_byte"), [(50, 1.0), (50, 1e-4), (2, 1.0)]
)
def test_matches_brute_force_even_with_saturated_sketch(
    corpus, window, counters_per_byte
):
    texts = [
        *make_edge_case_texts(),
        *(
            (100 + length, f"{prose(length, 9)} {prose(7, length)} #{length}")
            for length in (48, 49, 50, 51, 80)
        ),
        (200, f"{prose(8, 60)} {prose(8, 60)}"),
    ]
    deduped_df = remove_repeated_passages(
        corpus(texts), window=window, counters_per_byte=counters_per_byte
    )
    assert_rows(deduped_df.drop("removed"), brute_force_dedup(texts, window))


def test_handles_duplicate_rows_exceeding_block_size(corpus):
    texts = [(1, prose(1, 60)), *[(2, prose(1, 70))] * 500, *[(None, None)] * 3]
    deduped_df = remove_repeated_passages(corpus(texts), block_bytes=2000)
    assert_rows(deduped_df.drop("removed"), brute_force_dedup(texts, 50))


def test_all_passes_reuse_one_text_shuffle(spark, tmp_path):
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, write_corpus(tmp_path, [(1, prose(1, 60))]))
    )
    deduped_df.collect()
    assert physical_plan(deduped_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_reports_removed_ranges_and_matches_windows_against_original_text(corpus):
    deduped_df = remove_repeated_passages(
        corpus([(1, "a b c"), (2, "a b c d e"), (3, "x c d e y a b c")]), window=3
    )
    expected = {1: ([], "a b c"), 2: ([(0, 3)], "d e"), 3: ([(1, 4), (5, 8)], "x y")}
    assert {
        row.doc_id: (row.removed, row.kept_text) for row in deduped_df.collect()
    } == expected


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    unique_hashes = np.random.default_rng(1).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    blocks = [
        np.r_[unique_hashes[:10_000], unique_hashes[:50]],
        np.r_[unique_hashes[10_000:], unique_hashes[50:100]],
    ]
    sketch = ShardedSketch.of_size(depth=2, width=200_000, min_slabs=3)
    partials = pa.concat_tables(
        sketch.sketch(block_id, hashes) for block_id, hashes in enumerate(blocks)
    )
    merged = pa.concat_tables(
        sketch.merge(partials.filter(pc.field("slab") == shard_id))
        for shard_id in range(6)
    )
    for block_id, hashes in enumerate(blocks):
        estimated = sketch.estimated_repeated(
            hashes, merged.filter(pc.field("block") == block_id)
        )
        is_duplicate = np.isin(hashes, unique_hashes[:100])
        assert estimated[is_duplicate].all()
        assert estimated[~is_duplicate].mean() < 0.02
