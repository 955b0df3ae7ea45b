"""Exact deduplication using chunk manifests.

Texts are split with content-defined chunking. Chunks are deduplicated by their bytes, which is the only step
that shuffles text and reveals which digests map to exactly one chunk. Each document is then represented by its
manifest (the ``recipe`` column), an ordered list of chunk identifiers. Two documents are equal if and only if
their manifests are equal. Correctness does not depend on hashes being collision-free.
"""

import bisect
import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import batch_udf, to_utf8_bytes
from tablewash.llm.documents import join_results, document_key, replicate_documents
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

CHUNK_BYTES = 1024

# Fibonacci hashing multiplier (2**64 divided by the golden ratio), applied to the eight bytes before each offset.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNKED_TEXT_TYPE = pa.struct(
    {"chunks": pa.list_(pa.binary()), "text_sha256": pa.string()}
)


def _md5(chunk: Column) -> Column:
    return F.unhex(F.md5(chunk))


def find_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    digest: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the largest id in each group as kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the lowercased text. Null text is treated as empty, and null ids sort lowest. Every duplicate row counts
    towards the group size, and exactly one row per group is kept. Other columns are ignored, and empty input
    produces an empty result. ``chunk_bytes`` and ``digest`` affect only performance.
    """
    groups = _group_duplicates(docs, id_column, text_column, chunk_bytes, digest)
    return groups.select(
        F.col("key.id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_copies`` marks as kept, with all columns unchanged."""
    deduplicated = _group_duplicates(
        docs, id_column, text_column, CHUNK_BYTES, _md5
    ).filter("kept")
    return replicate_documents(
        docs,
        document_key(id_column, text_column),
        deduplicated.select("key", F.lit(1).alias("copies")),
    )


def split_into_chunks(data: bytes, avg_size: int) -> list[bytes]:
    """Split ``data`` into content-defined chunks, so that an insertion shifts only nearby boundaries.

    Boundaries fall where the hash of the preceding bytes is below a threshold. Every chunk except the last is
    between a quarter of and four times ``avg_size`` bytes long.
    """
    min_size = max(avg_size // 4, 8)
    max_size = max(avg_size * 4, 8)
    if len(data) <= min_size:
        return [data] if data else []
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    boundaries = [
        *(np.flatnonzero(hashes <= (2**64 - 1) // avg_size) + 8).tolist(),
        len(data),
    ]
    chunks, start = [], 0
    while start < len(data):
        end = min(
            boundaries[
                bisect.bisect_left(boundaries, start + min_size, hi=len(boundaries) - 1)
            ],
            start + max_size,
        )
        chunks.append(data[start:end])
        start = end
    return chunks


def _group_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    chunk_bytes: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    chunk_udf = batch_udf(
        docs.sparkSession,
        partial(_chunk_texts, chunk_bytes),
        "chunks array<binary>, text_sha256 string",
    )
    key = document_key(id_column, text_column)
    chunked_docs = docs.select(
        key.alias("key"), chunk_udf(to_utf8_bytes(text_column)).alias("text")
    )
    manifests = _build_chunk_manifests(chunked_docs.select("key", "text.*"), digest)
    manifests = materialize(
        manifests.withColumn("row", F.monotonically_increasing_id()), "recipes"
    )
    groups = manifests.groupBy("recipe").agg(
        F.max(F.struct("key.id", "key.content", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(manifests, groups, "recipe", "inner").withColumns(
        {"keep_id": F.col("keeper.id"), "kept": F.col("row") == F.col("keeper.row")}
    )


def _build_chunk_manifests(
    chunked_docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Build each row's manifest of chunk digests, adding the full content of any chunks whose digests collide."""
    occurrences = chunked_docs.select(
        "key", F.posexplode("chunks").alias("place", "chunk")
    )
    chunk_digests = (
        occurrences.select("chunk")
        .distinct()
        .select(digest(F.col("chunk")).alias("digest"))
    )
    colliding_digests = materialize(
        chunk_digests.groupBy("digest").count().filter("count > 1").select("digest"),
        "ambiguous",
    )

    manifests = chunked_docs.select(
        "key", "text_sha256", F.transform("chunks", digest).alias("recipe")
    )
    if colliding_digests.isEmpty():
        return manifests
    colliding_chunks = lookup_join(
        occurrences.withColumn("digest", digest(F.col("chunk"))),
        colliding_digests,
        "digest",
        "left_semi",
    )
    hex_chunks = F.sort_array(F.collect_set(F.struct("place", F.hex("chunk"))))
    collisions_by_doc = colliding_chunks.groupBy("key").agg(hex_chunks.alias("spelled"))
    return (
        join_results(manifests, F.col("key"), collisions_by_doc)
        .withColumn("recipe", F.struct("recipe", "spelled"))
        .drop("spelled")
    )


def _chunk_texts(chunk_bytes: int, texts: pa.Array) -> pa.StructArray:
    lowercased_texts = (text.lower() for text in texts.to_pylist())
    rows = [
        (split_into_chunks(text, chunk_bytes), hashlib.sha256(text).hexdigest())
        for text in lowercased_texts
    ]
    return pa.array(rows, _CHUNKED_TEXT_TYPE)
