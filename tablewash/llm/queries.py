"""Queries that run each operator on a corpus directory with production settings, reporting one row per input row.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding, label). Where an operator returns texts, tokens or spans, the report contains their digests.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import bpe, credentials, personal_data
from tablewash.llm.batches import batch_udf
from tablewash.llm.documents import read_corpus_table
from tablewash.llm.embeddings import find_similar_vectors
from tablewash.llm.exact_copies import find_exact_copies
from tablewash.llm.language import fit_language_model, identify_languages
from tablewash.llm.mixing import MixConfig, plan_mix
from tablewash.llm.passages import remove_repeated_passages
from tablewash.llm.simhash import find_near_copies
from tablewash.llm.spans import format_spans
from tablewash.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tablewash.llm.vocabulary import read_vocabulary, resolve_tokenizer_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)

TOKEN_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL reference implementations of two reports. Both assume unique ids.
EXACT_DUPLICATES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW same AS (PARTITION BY text)
"""
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one of five folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_copies(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_language_model(
        docs.filter(~held_out),
        read_vocabulary(resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)),
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return find_exact_copies(read_corpus_table(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of near duplicates with the same label."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings")).rows


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, tokens and token count, with digests of the token ids and the decoded text."""
    spark = docs.sparkSession
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(TOKEN_VOCABULARY, tokenizer_dir)
    )
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        batch_udf(spark, _ids_sha256, "string")("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode(spark, vocabulary), 256).alias("decoded_sha256"),
        "token_ids",
        "token_offsets",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return tokenize(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids", "token_offsets"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data: seed counts, a digest of the seeds, and all spans by kind and start."""

    def sort_key(span: Column) -> list[Column]:
        return [
            F.array_position(F.lit(list(personal_data.KINDS)), span["kind"]),
            span["start"],
        ]

    spans = F.col("personal_data")
    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ),
        F.sha2(
            format_spans(
                _filter_spans_by_kind(spans, *personal_data.SEED_KINDS), sort_key
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans, sort_key).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of fixed-pattern matches, all spans, and live and example spans.

    Each source is treated as an owner, and each of its documents as a repository.
    """

    def sort_key(span: Column) -> list[Column]:
        return [
            span["start"],
            F.array_position(F.lit(list(credentials.KINDS)), span["kind"]),
        ]

    def format_verdict_spans(verdict: str) -> Column:
        return format_spans(
            F.filter(spans, lambda span: span["verdict"] == verdict), sort_key
        ).alias(f"{verdict}_spans")

    spans = F.col("secrets")
    return credentials.scan_secrets(
        read_corpus_table(spark, data_dir), "source", "doc_id"
    ).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.BASE_KINDS
        ),
        F.sha2(
            format_spans(
                _filter_spans_by_kind(spans, *credentials.BASE_KINDS), sort_key
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans, sort_key).alias("spans"),
        format_verdict_spans("live"),
        format_verdict_spans("example"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(fold)
    )


def _filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _ids_sha256(ids: pa.ListArray) -> pa.Array:
    """Return the SHA-256 digest of each row's ids, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ],
        pa.string(),
    )
