import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm import queries, toxicity
from tablewash.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import make_edge_case_texts, prose, write_corpus
from tests.support import assert_rows, rows, read_parquet_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words that stand in for insults.
INSULTS = ["zork", "blargh", "snivelwort", "quux"]


def make_toxic_text(seed, n_words, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labelled_texts(count=200, insults=INSULTS):
    texts = [
        (i, prose(i, 60) if i % 4 else make_toxic_text(i, 60, insults))
        for i in range(count)
    ]
    return texts, [(i, int(i % 4 == 0)) for i in range(count)]


@pytest.fixture(scope="module")
def model(corpus):
    texts, labels = make_labelled_texts()
    edge_case_labels = [(None, 1), (1, None), (4, 0), (9999, 1), (500, 0)]
    return fit_toxicity(
        corpus([*texts, *texts[:9], (500, None)]),
        corpus([*labels, *labels[:9], *edge_case_labels], LABELS_SCHEMA),
    )


def test_non_toxic_edge_cases_are_scored_and_kept(corpus, model):
    docs = corpus(make_edge_case_texts())
    assert all(
        0 <= score < 0.5 for score in rows(score_toxicity(docs, model).select("score"))
    )
    assert_rows(drop_toxic(docs, model), rows(docs))


def test_detects_toxic_span_at_end_of_long_text(corpus, model):
    docs = corpus(
        [
            (1, f"{prose(900, 30_000)} Zork, you BLARGH!"),
            (2, make_toxic_text(901, 40)),
            (3, prose(902, 40)),
        ]
    )
    assert_rows(drop_toxic(docs, model).select("doc_id"), [3])


def test_detects_unseen_insult_variants_by_stem(corpus):
    texts, labels = make_labelled_texts(
        insults=[f"blargh{suffix}" for suffix in range(10_000)]
    )
    model = fit_toxicity(corpus(texts), corpus(labels, LABELS_SCHEMA))
    assert model(
        pa.array([make_toxic_text(900, 40, ["blarghing", "blarghest"])])
    ).field("predicted").to_pylist() == [1]


def test_toxic_near_duplicates_do_not_bias_benign_words(corpus):
    texts, labels = make_labelled_texts()
    benign_text = prose(1, 80, ("pra", "sto", "vex", "wum", "ty"))
    duplicates = [(1000 + i, f"{benign_text} zork blargh {i}") for i in range(40)]
    model = fit_toxicity(
        corpus(texts + duplicates),
        corpus(labels + [(i, 1) for i, _ in duplicates], LABELS_SCHEMA),
    )
    assert model(pa.array([benign_text])).field("predicted").to_pylist() == [0]


def test_toxic_duplicates_with_every_fifth_word_changed_do_not_bias_benign_words(
    corpus,
):
    texts, labels = make_labelled_texts()
    benign_text = prose(1, 80, ("pra", "sto", "vex", "wum", "ty"))
    edited = [
        [w if (i + n) % 5 else f"e{i}x{n}" for n, w in enumerate(benign_text.split())]
        for i in range(40)
    ]
    duplicates = [
        (1000 + i, " ".join([*words, "zork"])) for i, words in enumerate(edited)
    ]
    model = fit_toxicity(
        corpus(texts + duplicates),
        corpus(labels + [(i, 1) for i, _ in duplicates], LABELS_SCHEMA),
    )
    assert model(pa.array([benign_text])).field("predicted").to_pylist() == [0]


def test_detects_toxic_bigram_in_held_out_texts(corpus):
    texts, labels = [prose(i, 60).split() for i in range(400)], [
        (i, int(i % 4 == 0)) for i in range(400)
    ]
    for i in range(0, 400, 4):
        # A phrase made up for the test.
        texts[i].insert(i % 59, "snivelwort quux")
    texts = [" ".join(words) for words in texts]
    model = fit_toxicity(
        corpus(list(enumerate(texts))), corpus(labels[:200], LABELS_SCHEMA)
    )
    predicted = model(pa.array(texts[200:])).field("predicted").to_pylist()
    assert sum(predicted) == 50 and predicted == [label for _, label in labels[200:]]


def test_size_limited_dictionary_keeps_informative_terms(corpus, monkeypatch):
    monkeypatch.setattr(toxicity, "DICTIONARY_BYTES", 1024)
    insults = [f"z{number}rk" for number in range(80)]
    texts, labels = make_labelled_texts(2400, insults)
    texts = [
        (i, " ".join(w if w in insults else f"{w}{i % 50}" for w in text.split()))
        for i, text in texts
    ]
    model = fit_toxicity(corpus(texts), corpus(labels[:2000], LABELS_SCHEMA))
    assert 0 < len(model.dictionaries.toxic) <= 1024
    predicted = (
        model(pa.array([text for _, text in texts[2000:]]))
        .field("predicted")
        .to_numpy()
    )
    assert np.mean(predicted == [label for _, label in labels[2000:]]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts, labels = make_labelled_texts()
    flipped = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 5 == 0)) for i, label in labels
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), texts, label_rows)
        for label_rows in (labels, flipped)
    ]
    assert_rows(
        queries.toxicity_scores(spark, data_dirs[0]),
        rows(queries.toxicity_scores(spark, data_dirs[1])),
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0), (3, 0)]])
def test_keeps_all_documents_when_training_data_is_insufficient(corpus, labels):
    docs = corpus([(1, "some words"), (2, "other words"), (3, "")])
    assert (
        drop_toxic(docs, fit_toxicity(docs, corpus(labels, LABELS_SCHEMA))).count() == 3
    )


def test_held_out_recall_meets_per_class_thresholds(spark, medium_delivery):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_rows(medium_delivery, "labels")
    }
    held_out = (
        queries.toxicity_scores(spark, medium_delivery).filter("held_out").collect()
    )
    for label, min_recall in ((0, 0.97), (1, 0.6)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
