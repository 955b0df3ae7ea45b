"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is the sum over all of its
tokenisations, computed with the forward algorithm. The probabilities are fitted by expectation maximisation
(EM) over the same lattice (Kudo, "Subword regularization", 2018); the vocabulary itself is never changed.

Words are lower-cased, split on whitespace and prefixed with a space to match the vocabulary. Each distinct
word in a batch of texts is scored only once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.llm.batches import (
    batch_udf,
    get_offsets,
    pack_bytes,
    lengths_to_offsets,
    unpack_bytes,
    to_valid_utf8,
)
from tablewash.llm.documents import with_struct_fields
from tablewash.sources.scratch import materialize

UNDETERMINED = "und"

# Approximate limit on the training text sampled per language.
MAX_TRAINING_BYTES = 8 << 20

# Limits the model size: it is sent to every task and stores one value per language and piece.
MAX_LANGUAGES = 500

EM_STEPS = 3

# Longer words are split into consecutive segments of this many bytes, and every segment is scored.
SEGMENT_BYTES = 64

# Smoothing weights for interpolating each language's distribution with the pooled and uniform distributions.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001

# Piece probabilities are scaled by exp(_LOG_SCALE) per byte to keep a segment's likelihood within float64 range.
_LOG_SCALE = 9.0

# Size limit for one lattice, in bytes times languages.
_LATTICE_CELLS = 1 << 20


class PieceTrie:
    """Vocabulary trie with vectorised edge lookups. Node 0 is the root."""

    def __init__(self, vocabulary: Sequence[bytes]):
        edges, node_to_piece = {}, {}
        for piece_id, token in enumerate(vocabulary):
            node = 0
            for byte in token:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            node_to_piece[node] = piece_id
        self._edges = pd.Index(list(edges), np.int64)
        self.piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(edges) + 1)]
        )
        self.scales = np.exp(
            _LOG_SCALE * np.minimum([len(token) for token in vocabulary], SEGMENT_BYTES)
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child of each node for its next byte, or 0 if there is no such edge."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """Tokenisation lattice for a batch of words, with one arc per piece occurrence, grouped by offset and length.

    The arcs in a group belong to different words, and the groups are ordered by offset, so a pass over the lattice
    takes one array operation per group. No word may be longer than ``SEGMENT_BYTES``.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = unpack_bytes(words)
        word_ids = np.arange(len(words))
        self.lengths = np.diff(offsets)
        self.first_places = offsets[:-1] + word_ids
        self.last_places = self.first_places + self.lengths
        self.n_places = len(data) + len(words)

        self.arcs = []
        for offset in range(self.lengths.max(initial=0)):
            word_ids = word_ids[self.lengths[word_ids] > offset]
            active_ids = word_ids
            nodes = np.zeros(len(word_ids), np.int64)
            end = offset
            while len(active_ids):
                nodes = trie.follow(nodes, data[offsets[active_ids] + end])
                end += 1
                matched = np.flatnonzero(trie.piece_at[nodes] >= 0)
                self.arcs.append(
                    (offset, end, active_ids[matched], trie.piece_at[nodes[matched]])
                )
                extendable = np.flatnonzero(
                    (nodes > 0) & (self.lengths[active_ids] > end)
                )
                active_ids = active_ids[extendable]
                nodes = nodes[extendable]

    def forward(
        self, weights: Callable[[np.ndarray, np.ndarray], np.ndarray], *model_dims: int
    ) -> np.ndarray:
        """Return the total weight of all paths to each position. ``weights`` takes the arcs' word and piece ids."""
        alpha = np.zeros((self.n_places, *model_dims))
        alpha[self.first_places] = 1
        for offset, end, word_ids, piece_ids in self.arcs:
            word_starts = self.first_places[word_ids]
            incoming = alpha.take(word_starts + offset, axis=0) * weights(
                word_ids, piece_ids
            )
            alpha[word_starts + end] = alpha.take(word_starts + end, axis=0) + incoming
        return alpha

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return a (word, language) log-likelihood matrix, given scaled (piece, language) probabilities."""
        alpha = self.forward(
            lambda _, piece_ids: weights.take(piece_ids, axis=0), weights.shape[1]
        )
        return np.log(alpha[self.last_places]) - _LOG_SCALE * self.lengths[:, None]

    def expected_counts(
        self, weights: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected (piece, language) counts by forward-backward, given each word's language and count."""
        alpha = self.forward(
            lambda word_ids, piece_ids: weights[piece_ids, languages[word_ids]]
        )
        beta = np.zeros(self.n_places)
        expected = np.zeros(weights.shape)
        beta[self.last_places] = 1
        for offset, end, word_ids, piece_ids in reversed(self.arcs):
            word_starts = self.first_places[word_ids]
            cells = (piece_ids, languages[word_ids])
            outgoing = weights[cells] * beta[word_starts + end]
            beta[word_starts + offset] += outgoing
            posteriors = (
                alpha[word_starts + offset]
                * outgoing
                / alpha[self.last_places[word_ids]]
            )
            np.add.at(expected, cells, posteriors * counts[word_ids])
        return expected


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier. ``probabilities`` has one row per piece and one column per language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = split_words(texts)
        encoded = pc.dictionary_encode(words.values)
        weights = self.probabilities * self.trie.scales[:, None]
        word_scores = np.empty(
            (len(self.languages), len(encoded.dictionary)), np.float32
        )
        for chunk in _parts(encoded.dictionary, len(self.languages)):
            word_scores[:, chunk] = (
                Lattice(encoded.dictionary[chunk], self.trie).log_likelihoods(weights).T
            )
        word_ids = encoded.indices.to_numpy()
        text_starts = get_offsets(words)[:-1]
        return np.stack(
            [
                np.add.reduceat(scores[word_ids], text_starts, dtype=float)
                for scores in word_scores
            ],
            axis=1,
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        if self.languages and has_letters.any():
            log_joint = (
                self.log_likelihoods(texts.filter(has_letters)) + self.log_priors
            )
            predicted_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    text_column: str = "text",
    language_column: str = "lang",
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a model on the rows with a language label. Duplicate rows all count, and null texts are treated as empty.

    A language with more than ``max_bytes`` of text is downsampled to about that size by hashing whole texts.
    Only counts by language and piece are collected to the driver. Raises ``DataQualityError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    trie = PieceTrie(vocabulary)
    labelled = docs.select(
        F.col(language_column).cast("string").alias("name"),
        to_valid_utf8(text_column).alias("text"),
    )
    labelled = labelled.dropna().withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    )
    fraction = F.greatest(
        F.try_divide(F.lit(max_bytes), F.sum(F.octet_length("text"))), F.min("draw")
    )
    language_stats = sorted(
        labelled.groupBy("name")
        .agg(F.count("*"), fraction)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise DataQualityError(
            f"{language_column} holds more than {MAX_LANGUAGES} languages"
        )
    if not language_stats:
        return LanguageModel(trie, [], np.empty(0), np.empty((len(vocabulary), 0)))

    names, n_texts, fractions = map(list, zip(*language_stats, strict=True))
    lookup = spark.createDataFrame(
        pa.table({"name": names, "language": range(len(names)), "share": fractions})
    )
    sample = labelled.join(F.broadcast(lookup), "name").filter(
        F.col("draw") <= F.col("share")
    )
    words = sample.select(
        "language",
        F.explode(batch_udf(spark, split_words, "array<binary>")("text")).alias("word"),
    )
    words = materialize(words.groupBy("language", "word").count(), "words")

    probabilities = np.full((len(vocabulary), len(names)), 1 / len(vocabulary))
    for _ in range(EM_STEPS):
        probabilities = _smooth_counts(
            _compute_expected_counts(words, trie, probabilities)
        )
    return LanguageModel(
        trie, names, np.log(np.divide(n_texts, sum(n_texts))), probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its probability.

    Predictions depend only on the text, and ties resolve to the first language by name. Text that is null or has
    no letters gets ``und`` with score 0, as does all text if the model has no languages. Each row is scored
    independently, including duplicates. Existing ``lang_pred`` and ``score`` columns are overwritten and all other
    columns are preserved. No shuffle is required.
    """
    predict = batch_udf(docs.sparkSession, model, "lang_pred string, score double")
    return with_struct_fields(docs, predict(to_valid_utf8(text_column)))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased, space-prefixed words, segmenting long ones. Empty text yields one word."""
    words = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    )
    data, offsets = unpack_bytes(pc.binary_join_element_wise("", words.values, " "))
    n_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
    bounds = lengths_to_offsets(n_segments)
    starts = (
        np.repeat(offsets[:-1] - bounds[:-1] * SEGMENT_BYTES, n_segments)
        + np.arange(bounds[-1]) * SEGMENT_BYTES
    )
    segments = pack_bytes(data, np.append(starts, len(data)))
    return pa.ListArray.from_arrays(
        bounds[get_offsets(words)].astype(np.int32), segments
    )


def _compute_expected_counts(
    words: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    count_pieces = partial(_count_pieces, trie, probabilities * trie.scales[:, None])
    partial_counts = words.mapInArrow(count_pieces, "cell long, count double")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(probabilities.shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return counts


def _count_pieces(
    trie: PieceTrie, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(weights.shape)
    for batch in batches:
        for chunk in _parts(batch["word"], 1):
            languages, counts = (
                batch[name][chunk].to_numpy() for name in ("language", "count")
            )
            expected += Lattice(batch["word"][chunk], trie).expected_counts(
                weights, languages, counts
            )
    cells = np.flatnonzero(expected)
    yield pa.record_batch({"cell": cells, "count": expected.flat[cells]})


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    counts = counts + 1e-6
    per_language = counts / counts.sum(axis=0)
    pooled = counts.sum(axis=1, keepdims=True) / counts.sum()
    return (
        (1 - _POOLED_SHARE - _UNIFORM_SHARE) * per_language
        + _POOLED_SHARE * pooled
        + _UNIFORM_SHARE / len(counts)
    )


def _parts(words: pa.Array, n_models: int) -> list[slice]:
    """Return slices that split the words into chunks whose lattices fit in memory."""
    starts = np.flatnonzero(
        np.diff(get_offsets(words)[:-1] * n_models // _LATTICE_CELLS, prepend=-1)
    )
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(words)], strict=False)
    ]
