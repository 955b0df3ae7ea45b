import math

import numpy as np
import pyarrow as pa
import pytest

from tablewash.errors import DataQualityError
from tablewash.llm import queries
from tablewash.llm.language import (
    MAX_LANGUAGES,
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import prose
from tests.support import read_parquet_rows

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbb",
]
WORDS = ["a", "abab", "bababba", "abbbbbé"]
LABELLED_SCHEMA = "text string, lang string"


def segmentations(word):
    if not word:
        yield []
    for piece_id, token in enumerate(VOCABULARY):
        if word.startswith(token):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(token) :]))


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)), 2).T


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    trie = PieceTrie(VOCABULARY)
    expected = [
        sum(
            probabilities[pieces].prod(axis=0)
            for pieces in segmentations(word.encode())
        )
        for word in WORDS
    ]
    actual = Lattice(pa.array(WORDS), trie).log_likelihoods(
        probabilities * trie.scales[:, None]
    )
    np.testing.assert_allclose(actual, np.log(expected))


def test_expected_counts_are_weighted_over_all_segmentations(probabilities):
    trie = PieceTrie(VOCABULARY)
    languages = np.array([0, 1, 1, 0])
    counts = np.array([5, 1, 2, 3])
    expected = np.zeros(probabilities.shape)
    for word, language, count in zip(WORDS, languages, counts, strict=True):
        paths = [
            (pieces, probabilities[pieces, language].prod())
            for pieces in segmentations(word.encode())
        ]
        for pieces, weight in paths:
            np.add.at(
                expected[:, language],
                pieces,
                count * weight / math.fsum(weight for _, weight in paths),
            )
    actual = Lattice(pa.array(WORDS), trie).expected_counts(
        probabilities * trie.scales[:, None], languages, counts
    )
    np.testing.assert_allclose(actual, expected)


def test_scores_full_text_and_marks_text_without_letters_undetermined(corpus):
    def make_cjk_text(seed, n_words):
        return prose(seed, n_words, "東京都大阪府")

    training = [
        (make_text(seed, 50), lang)
        for lang, make_text in (("west", prose), ("east", make_cjk_text))
        for seed in range(20)
    ]
    model = fit_language_model(
        corpus([*training, (None, "west"), ("zzz", None)], LABELLED_SCHEMA),
        VOCABULARY,
        max_bytes=3000,
    )
    expected = {
        prose(90, 5).upper(): "west",
        f"{prose(91, 2000)} {make_cjk_text(91, 8000)}": "east",
        make_cjk_text(92, 20_000).replace(" ", ""): "east",
        None: "und",
        "": "und",
        " 12 ½ 😀 _": "und",
    }
    predictions = identify_languages(
        corpus([(text, "west") for text in expected], LABELLED_SCHEMA), model
    ).collect()
    assert {row.text: row.lang_pred for row in predictions} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_rejects_label_column_with_too_many_languages(frame):
    with pytest.raises(DataQualityError, match="languages"):
        fit_language_model(
            frame(
                LABELLED_SCHEMA, [("text", str(i)) for i in range(MAX_LANGUAGES + 1)]
            ),
            VOCABULARY,
        )


def test_held_out_accuracy_meets_threshold(spark, medium_delivery):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_delivery, "documents")
    }
    held_out = queries.languages(spark, medium_delivery).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97
