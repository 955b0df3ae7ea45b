"""Compression-based toxicity classifier that compares text windows under two Zstandard dictionaries.

Toxic documents consist mostly of ordinary words, so dictionaries trained on raw text would differ mostly by
noise. Each class's dictionary is therefore trained only on that class's discriminative terms. Texts are
compressed in a fixed-width encoding (eight bytes per word and eight for its stem), so a short insult saves
as many bytes as a long one and a shared suffix alone never produces a match.

A window's gain is its compressed size with the ordinary dictionary minus its size with the toxic one. Gain
thresholds, their log-likelihood ratios and the document score are calibrated on held-out texts. A document
is scored by its most toxic contiguous span of windows, so document length does not dilute the score.
"""

import itertools
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewash.llm.batches import batch_udf, lengths_to_offsets, to_valid_utf8
from tablewash.llm.documents import with_struct_fields
from tablewash.operators.reshape import union_all
from tablewash.sources.scratch import materialize

# Per-class limits on the training sample.
MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_BYTES = 6 << 20

WINDOW_WORDS = 16
STEM_LETTERS = 5
DICTIONARY_BYTES = 32 << 10

# A term is discriminative only if the ratio of its in-class to out-of-class frequency exceeds this value.
MIN_LIFT = 5

# Repeated sequences of at least this many words count as duplicates; shorter ones are common phrases.
MIN_DUPLICATE_WORDS = 8

# Near-duplicate detection: max distance between repeated bigrams and max offset drift from edits, in words.
_DUPLICATE_SEARCH_RADIUS = 16
_DUPLICATE_OFFSET_TOLERANCE = 4

_CHANCE_THRESHOLD_FACTOR = 0.75
_MIN_TRAINING_SAMPLES = 16
_CALIBRATION_FOLDS = 4
_TOKEN_PATTERN = re.compile(r"\w+")
_STEM_SEED = 1
_BYTES_PER_WORD = 16

# Zstandard stores a block uncompressed unless it shrinks by a minimum margin. Padding each window ensures it does.
_PADDING = bytes(16)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the ordinary (non-toxic) and toxic dictionaries."""

    ordinary: bytes = b""
    toxic: bytes = b""

    def gains(self, encoded_texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, for each text, the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        compress_ordinary, compress_toxic = (
            self._compressor(content).compress
            for content in (self.ordinary, self.toxic)
        )

        def compute_window_gains(codes: np.ndarray) -> np.ndarray:
            windows = (
                _PADDING + window + _PADDING
                for window in _iter_windows(codes.tobytes())
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return [compute_window_gains(codes) for codes in encoded_texts]

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        """Build a compressor. Dictionaries load at equal length without entropy tables, so only their matches differ."""
        length = max(len(self.ordinary), len(self.toxic)) + len(_PADDING)
        dictionary = zstandard.ZstdCompressionDict(
            content.ljust(length, b"\xff"), zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            window_log=17,
            hash_log=17,
            min_match=5,
            target_length=1,
        )
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries and their calibration parameters.

    ``evidence[k]`` is the log-likelihood ratio of a window whose gain meets exactly ``k`` of the ``thresholds``.
    A text's log-odds are ``intercept + slope * log(1 + evidence of its most toxic span)``.
    """

    dictionaries: CompressionDictionaries
    thresholds: np.ndarray
    evidence: np.ndarray
    intercept: float
    slope: float

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        gains = self.dictionaries.gains(
            [encode_words(text) for text in texts.to_pylist()]
        )
        scores = _sigmoid(
            self.intercept
            + self.slope * _compute_raw_scores(gains, self.thresholds, self.evidence)
        )
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on documents joined by id to ``labels`` (1 for toxic, 0 for non-toxic).

    Each class contributes at most ``max_documents`` whole texts and ``max_bytes``, sampled by id hash. Null ids
    and labels are ignored, rows are deduplicated, and conflicting labels resolve to toxic. If either class has
    no examples, the model returns a constant low score so that no documents are rejected.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter(F.isnotnull("id") & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = materialize(valid_labels, "labels")
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    texts = docs.select(
        F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    sample = _sample_training_rows(texts, valid_labels, max_documents, max_bytes)
    sample.sort(key=lambda row: (zlib.crc32(row.text.encode()), row.label))
    toxic_prior = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    return _fit_model(
        [row.text for row in sample],
        np.array([row.label for row in sample], bool),
        toxic_prior,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the document is toxic) and ``predicted`` (1 if the score is at least 0.5).

    Scores depend only on the text; null or wordless texts get the model's minimum score. Rows, including duplicates,
    are scored independently without a shuffle. Columns with either output name are overwritten; others are preserved.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model, text_column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving all columns unchanged."""
    return docs.filter(_predict_toxicity(docs, model, text_column)["predicted"] == 0)


def encode_words(text: str) -> np.ndarray:
    """Encode text as one fixed-width (word hash, stem hash) row per lowercased word."""
    words = _TOKEN_PATTERN.findall(text.lower())
    codes = np.empty((len(words), 2), "<u8")
    codes[:, 0] = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    codes[:, 1] = [
        xxhash.xxh3_64_intdigest(word[:STEM_LETTERS].encode(), _STEM_SEED)
        for word in words
    ]
    return codes


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    return batch_udf(docs.sparkSession, model, "score double, predicted int")(
        to_valid_utf8(text_column)
    )


def _sample_training_rows(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> list[Row]:
    """Collect the training sample. Ids are sampled first and broadcast to avoid shuffling the corpus."""
    sample_order = [F.xxhash64("id"), "id"]
    sampled_labels = union_all(
        labels.filter(F.col("label") == label)
        .orderBy(*sample_order)
        .limit(max_documents)
        for label in (0, 1)
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").filter(
        F.octet_length("text") <= max_bytes
    )
    examples = materialize(
        examples.groupBy("id", "label").agg(F.max("text").alias("text")), "examples"
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy(*sample_order)
    )
    ids_within_budget = examples.select("id", cumulative_bytes.alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    return (
        examples.join(F.broadcast(ids_within_budget), "id")
        .select("label", "text")
        .collect()
    )


def _fit_model(
    texts: list[str], toxic: np.ndarray, toxic_prior: float
) -> ToxicityModel:
    encoded_texts = [encode_words(text) for text in texts]
    has_words = np.array([len(codes) > 0 for codes in encoded_texts], bool)
    if len(set(toxic[has_words])) < 2:
        return ToxicityModel(
            CompressionDictionaries(),
            np.empty(0),
            np.zeros(1),
            intercept=-5.0,
            slope=0.0,
        )

    terms = _extract_deduplicated_terms(encoded_texts)
    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    gains = {}
    for fold in range(_CALIBRATION_FOLDS):
        dictionaries = _train_class_dictionaries(
            list(itertools.compress(terms, folds != fold)), toxic[folds != fold]
        )
        held_out = np.flatnonzero(folds == fold)
        gains.update(
            zip(
                held_out,
                dictionaries.gains([encoded_texts[index] for index in held_out]),
                strict=True,
            )
        )
    gains = [gains[index] for index in range(len(texts))]

    thresholds, evidence = _calibrate_windows(gains, toxic)
    intercept, slope = _calibrate_scores(
        _compute_raw_scores(gains, thresholds, evidence), toxic, toxic_prior
    )
    return ToxicityModel(
        _train_class_dictionaries(terms, toxic), thresholds, evidence, intercept, slope
    )


def _extract_deduplicated_terms(encoded_texts: list[np.ndarray]) -> list[np.ndarray]:
    """Return each text's distinct words and their stems, excluding spans that duplicate earlier text.

    Otherwise every word in a toxic text with a few duplicates or near-duplicates would look toxic. Short
    phrases shared by unrelated texts still count in each text.
    """
    lengths = np.array([len(codes) for codes in encoded_texts])
    keep_masks = np.split(
        ~_flag_duplicated_words(np.concatenate(encoded_texts)[:, 0], lengths),
        lengths_to_offsets(lengths)[1:-1],
    )
    deduplicated = (
        codes[mask] for codes, mask in zip(encoded_texts, keep_masks, strict=True)
    )
    return [
        codes[np.unique(codes[:, 0], return_index=True)[1]].ravel()
        for codes in deduplicated
    ]


def _flag_duplicated_words(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flag words in the concatenated texts that belong to a long repeated n-gram or a near-duplicate span.

    A near-duplicate repeats, from a single earlier span, as many bigrams as a long n-gram contains, or half of a
    short text's bigrams. Nearby unigrams that match the earlier span are also flagged, as are all nearby repeated
    bigrams, since their first occurrence may be in a different copy.
    """
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    distances = _distances_to_first_occurrence(words, text_ids, 2)
    is_repeated = distances > 0
    aligned_counts = is_repeated.astype(np.int16)
    for offset in range(1, _DUPLICATE_SEARCH_RADIUS + 1):
        is_aligned = (
            is_repeated[offset:]
            & is_repeated[:-offset]
            & (text_ids[offset:] == text_ids[:-offset])
        )
        is_aligned &= (
            np.abs(distances[offset:] - distances[:-offset])
            <= _DUPLICATE_OFFSET_TOLERANCE
        )
        aligned_counts[offset:] += is_aligned
        aligned_counts[:-offset] += is_aligned
    anchor_mask = (
        aligned_counts >= np.clip(lengths // 2, 1, MIN_DUPLICATE_WORDS - 1)[text_ids]
    )
    bigram_mask, unigram_mask = np.zeros((2, len(words)), bool)
    for _, neighbors in _iter_nearby_positions(anchor_mask, text_ids):
        bigram_mask[neighbors] = is_repeated[neighbors]
    for positions, neighbors in _iter_nearby_positions(bigram_mask, text_ids):
        unigram_mask[neighbors] |= (
            words[neighbors] == words[neighbors - distances[positions]]
        )
    ngram_mask = (
        _distances_to_first_occurrence(words, text_ids, MIN_DUPLICATE_WORDS) > 0
    )
    return np.any(
        [
            unigram_mask,
            bigram_mask,
            np.roll(bigram_mask, 1),
            *(np.roll(ngram_mask, shift) for shift in range(MIN_DUPLICATE_WORDS)),
        ],
        axis=0,
    )


def _iter_nearby_positions(
    mask: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flagged positions and their same-text neighbors for each offset within ``_DUPLICATE_SEARCH_RADIUS``."""
    for offset in range(-_DUPLICATE_SEARCH_RADIUS, _DUPLICATE_SEARCH_RADIUS + 1):
        positions = np.flatnonzero(mask & (text_ids == np.roll(text_ids, -offset)))
        yield positions, (positions + offset) % len(text_ids)


def _distances_to_first_occurrence(
    words: np.ndarray, text_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return each ``length``-word n-gram's distance to its first occurrence, or 0 if it is new or spans texts."""
    ngram_hashes = np.zeros_like(words)
    for offset in range(length):
        ngram_hashes = ngram_hashes * np.uint64(3) + np.roll(words, -offset)
    starts = np.flatnonzero(text_ids[length - 1 :] == text_ids[: 1 - length])
    _, first_indices, ngram_ids = np.unique(
        ngram_hashes[starts], return_index=True, return_inverse=True
    )
    distances = np.zeros(len(words), np.int64)
    distances[starts] = starts - starts[first_indices[ngram_ids]]
    return distances


def _train_class_dictionaries(
    terms: list[np.ndarray], toxic: np.ndarray
) -> CompressionDictionaries:
    """Train each dictionary on its class's texts, filtered to the most discriminative terms for that class.

    A term's association score must approach the maximum expected by chance for a vocabulary of this size. The
    ordinary dictionary still gets as many terms as the toxic one, to avoid bias from dictionary size.
    """
    lengths = [len(text_terms) for text_terms in terms]
    vocabulary, term_ids = np.unique(np.concatenate(terms), return_inverse=True)
    in_toxic_text = np.repeat(toxic, lengths)
    counts = _count_by_class(term_ids, in_toxic_text, len(vocabulary))
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    rates = counts / np.maximum(expected, 1e-9)
    association_scores = (counts * np.log(np.maximum(rates, 1e-9))).sum(axis=0)
    chance_threshold = _CHANCE_THRESHOLD_FACTOR * np.log(
        np.count_nonzero(counts.sum(axis=0) > 2) + 2
    )
    candidate_ids = [
        np.flatnonzero(rates[label] > MIN_LIFT * rates[1 - label]) for label in (0, 1)
    ]
    n_ordinary, n_toxic = (
        np.count_nonzero(association_scores[ids] > chance_threshold)
        for ids in candidate_ids
    )

    contents = []
    for label, count in enumerate((max(n_ordinary, n_toxic), n_toxic)):
        selected_ids = candidate_ids[label][
            np.argsort(-association_scores[candidate_ids[label]], kind="stable")[:count]
        ]
        masks = np.split(
            np.isin(term_ids, selected_ids) & (in_toxic_text == label),
            lengths_to_offsets(lengths)[1:-1],
        )
        filtered_texts = (
            text_terms[mask].tobytes()
            for text_terms, mask in zip(terms, masks, strict=True)
        )
        contents.append(
            _train_dictionary(
                [window for text in filtered_texts for window in _iter_windows(text)]
            )
        )
    return CompressionDictionaries(*contents)


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    if len(samples) < _MIN_TRAINING_SAMPLES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
    ).as_bytes()


def _iter_windows(encoded_text: bytes) -> Iterator[bytes]:
    step = WINDOW_WORDS * _BYTES_PER_WORD
    return (
        encoded_text[start : start + step]
        for start in range(0, len(encoded_text), step)
    )


def _calibrate_windows(
    gains: list[np.ndarray], toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gain thresholds and per-bin log-likelihood ratios, pooling adjacent bins until the ratios strictly increase."""
    unique_gains, gain_ids = np.unique(
        np.maximum(np.concatenate(gains), 0), return_inverse=True
    )
    counts = _count_by_class(
        gain_ids,
        np.repeat(toxic, [len(text_gains) for text_gains in gains]),
        len(unique_gains),
    ).T
    totals = counts.sum(axis=0)

    def log_likelihood_ratio(window_counts: np.ndarray) -> float:
        ordinary_rate, toxic_rate = window_counts / totals + 1 / totals.sum()
        return np.log(toxic_rate / ordinary_rate)

    bins = []
    for lower_bound, window_counts in zip(unique_gains, counts, strict=True):
        while bins and log_likelihood_ratio(bins[-1][1]) >= log_likelihood_ratio(
            window_counts
        ):
            lower_bound, previous_counts = bins.pop()
            window_counts = window_counts + previous_counts
        bins.append((lower_bound, window_counts))
    return np.array([lower_bound for lower_bound, _ in bins[1:]]), np.array(
        [log_likelihood_ratio(window_counts) for _, window_counts in bins]
    )


def _calibrate_scores(
    raw_scores: np.ndarray, toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Fit a logistic regression on the raw scores, reweighting classes to match the full label distribution."""
    weights = np.where(
        toxic, toxic_prior / toxic.mean(), (1 - toxic_prior) / (1 - toxic.mean())
    )
    features = np.stack([np.ones(len(toxic)), raw_scores], axis=1)
    coefficients, l2_penalty = np.zeros(2), 0.1
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - toxic)) + l2_penalty * coefficients
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _compute_raw_scores(
    gains: list[np.ndarray], thresholds: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return ``log(1 + e)`` for each text, where ``e`` is the maximum sum of evidence over consecutive windows."""
    prefix_sums = (
        np.append(
            0.0, evidence[np.searchsorted(thresholds, text_gains, "right")].cumsum()
        )
        for text_gains in gains
    )
    return np.log1p(
        [(sums - np.minimum.accumulate(sums)).max() for sums in prefix_sums]
    )


def _count_by_class(values: np.ndarray, toxic: np.ndarray, n_values: int) -> np.ndarray:
    return np.stack(
        [
            np.bincount(values[toxic == label], minlength=n_values)
            for label in (False, True)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
