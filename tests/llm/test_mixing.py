import math
import random
from collections import Counter

import numpy as np
import pytest

from tablewash.llm.mixing import MixConfig, mix_sources, plan_mix, round_rates
from tests.support import assert_rows, rows

SOURCE_TEXTS_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5)


def make_documents(words_by_source):
    """Generate documents of up to 200 words that add up to each source's word count."""
    rng, docs = random.Random(1), []
    for source, remaining_words in words_by_source.items():
        while remaining_words:
            size = min(rng.randint(1, 200), remaining_words)
            docs.append((len(docs), "word\t" * size, source))
            remaining_words -= size
    return docs


def test_exponential_tilting_meets_source_targets(corpus):
    docs = make_documents({"a": 60_000, "Z": 5000, "é": 20_000, None: 15_000})
    # Weights follow code point order: Z=3, a=1, é=2, null=3. All sources except "a" are capped at twice their size.
    targets = {"Z": 10_000, "a": 70_000, "é": 40_000, None: 30_000}
    plan = plan_mix(corpus(docs, SOURCE_TEXTS_SCHEMA), RECIPE).collect()
    assert sorted(row.doc_id for row in plan) == list(range(len(docs)))
    for source, target in targets.items():
        source_rows = [row for row in plan if docs[row.doc_id][2] == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=10)
        assert (
            np.ptp(
                [math.log(row.rate) / row.size for row in source_rows if row.rate < 2]
                or [0]
            )
            < 1e-12
        )
    assert all(
        row.taken in (0, row.size, 2 * row.size) and abs(row.copies - row.rate) < 1
        for row in plan
    )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(corpus):
    docs = make_documents({"web": 30_000, "books": 10_000, "spam": 500})
    config = MixConfig({"web": 1, "books": 1}, volume=0.9, max_copies=3)
    plan = plan_mix(corpus(docs, SOURCE_TEXTS_SCHEMA), config)
    mixed_df = mix_sources(
        corpus(docs[::-1], SOURCE_TEXTS_SCHEMA).repartition(3), config
    )
    assert mixed_df.columns == corpus([], SOURCE_TEXTS_SCHEMA).columns
    sampled_rows = rows(mixed_df.select("doc_id", "text", "source"))
    assert Counter(sampled_rows) == +Counter(
        {docs[row.doc_id]: row.copies for row in plan.collect()}
    )
    word_counts = Counter(
        source for _, text, source in sampled_rows for _ in text.split()
    )
    assert dict(word_counts) == pytest.approx(
        dict.fromkeys(["web", "books"], 0.9 * 40_500 / 2), abs=10
    )


def test_plan_preserves_null_and_duplicate_rows(corpus):
    docs = [(1, "a b", "s")] * 4 + [(None, None, "s"), (2, " ", None)]
    expected = [(1, 2, 8, 12.0, taken) for taken in (4, 4, 2, 2)] + [
        (None, 0, 8, 12.0, 0),
        (2, 0, 0, 0.0, 0),
    ]
    assert_rows(
        plan_mix(corpus(docs, SOURCE_TEXTS_SCHEMA), RECIPE).drop("rate", "copies"),
        expected,
    )


def test_small_documents_offset_rounding_error_of_large_document():
    sizes = np.array([1000, *[10] * 80])
    rates = np.array([0.55, *[0.01] * 80])
    assert abs(round_rates(sizes, rates) @ sizes - rates @ sizes) <= 5


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=())
