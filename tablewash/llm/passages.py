"""Passage-level deduplication: remove passages that already appear in an earlier document.

Nearly all word windows in a corpus are unique, and grouping them would shuffle many times the corpus size. The
first pass therefore counts them in a count-min sketch, at about three bytes per window. The second pass groups
only the windows that the sketch flags as duplicates, keyed on 128 bits of the SHA-256 of their words, which
eliminates the sketch's false positives.

The corpus is hash-partitioned into blocks by content, and all passes reuse that shuffle.
"""

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    pack_bytes,
    lengths_to_offsets,
    to_utf8_bytes,
    unpack_bytes,
)
from tablewash.llm.count_min import LOOKUP_RESULT_SCHEMA, SKETCH_SCHEMA, ShardedSketch
from tablewash.llm.documents import document_key, repeat_rows

WINDOW_WORDS = 50

# Approximate amount of text a task holds in memory at a time.
BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 16

# With one counter per byte of prose in each sketch row, the false positive rate is about 1%.
SKETCH_DEPTH = 2
COUNTERS_PER_BYTE = 1.0

# The rolling hash base can be any odd number; this is the 64-bit FNV prime.
_ROLLING_HASH_BASE = 0x100000001B3

_START_DTYPE = np.dtype("<i4")
_CANDIDATE_SCHEMA = "high long, low long, id long, block long, starts binary"
_RESULT_SCHEMA = "id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept binary, copies long"
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_byte: float = COUNTERS_PER_BYTE,
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also appears in a document with a smaller integer id.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based,
    end exclusive) and ``kept_text``, the remaining words joined by single spaces. Windows are matched against the
    original text, before any removal. Null text has no words. Rows with the same id, including duplicate rows, are
    not deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input produces
    an empty result. ``block_bytes`` and ``counters_per_byte`` affect only performance.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    corpus, total_bytes = _with_copy_counts(rows, block_bytes)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, math.ceil(total_bytes / block_bytes))
    sketch = ShardedSketch.of_size(
        SKETCH_DEPTH, math.ceil(total_bytes * counters_per_byte), n_partitions
    )

    def group_by_block() -> GroupedData:
        block_id = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
        return corpus.select(block_id.alias("block"), "id", "text", "copies").groupBy(
            "block"
        )

    partial_sketches = group_by_block().applyInArrow(
        lambda block: _build_block_sketch(_Block(block, window), sketch), SKETCH_SCHEMA
    )
    lookup_results = partial_sketches.groupBy("slab").applyInArrow(
        lambda shard: sketch.merge(shard), LOOKUP_RESULT_SCHEMA
    )
    with_lookups = group_by_block().cogroup(lookup_results.groupBy("block"))
    candidates = with_lookups.applyInArrow(
        lambda block, lookups: _find_candidate_windows(
            _Block(block, window), sketch, lookups
        ),
        _CANDIDATE_SCHEMA,
    )
    with_owner = candidates.withColumn(
        "owner", F.min("id").over(Window.partitionBy("high", "low"))
    )
    duplicate_windows = with_owner.filter(
        F.isnull("high") | (F.col("owner") < F.col("id"))
    ).select("block", "starts")
    with_duplicates = group_by_block().cogroup(duplicate_windows.groupBy("block"))
    deduplicated = with_duplicates.applyInArrow(
        lambda block, duplicates: _cut(_Block(block, window), duplicates),
        _RESULT_SCHEMA,
    )
    return repeat_rows(deduplicated, "copies", "copy").select(
        F.col("id").alias(id_column),
        "n_words",
        "n_removed",
        "removed",
        F.col("kept").cast("string").alias("kept_text"),
    )


def _with_copy_counts(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with ``copies``, the number of input rows each represents, and their total size in bytes.

    Duplicate rows hash to the same block. If the duplicates of any row would exceed ``block_bytes``, all duplicate
    rows are collapsed, at the cost of an extra shuffle.
    """
    size = F.octet_length("text") + _BYTES_PER_ROW
    doc_sizes = rows.groupBy(document_key("id", "text")).agg(
        F.sum(size).alias("all"), F.max(size).alias("one")
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = doc_sizes.agg(
        F.sum("all"), F.sum("one"), F.max(F.col("all") - F.col("one"))
    ).first()
    if total_bytes and max_duplicate_bytes > block_bytes:
        return (
            rows.groupBy("id", "text").agg(F.count("*").alias("copies")),
            distinct_bytes,
        )
    return rows.withColumn("copies", F.lit(1).cast("long")), total_bytes or 0


class _Block:
    """A block's rows flattened into one word list, in a deterministic order across passes."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        words_by_row = [text.split() for text in rows["text"].to_pylist()]
        self.number = rows["block"][0].as_py()
        self.window = window
        self.ids, self.copies = rows["id"], rows["copies"]
        self.words = list(itertools.chain.from_iterable(words_by_row))
        self.bounds = lengths_to_offsets([len(words) for words in words_by_row])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and rolling hash of each window that does not cross a row boundary."""
        n_words = len(self.words)
        starts = np.flatnonzero(
            np.arange(n_words) + self.window
            <= np.repeat(self.bounds[1:], np.diff(self.bounds))
        )
        powers, inverse_powers = (
            np.cumprod(np.full(n_words, base, np.uint64))
            for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n_words)
            * powers,
            out=prefix_sums[1:],
        )
        return (
            starts,
            (prefix_sums[starts + self.window] - prefix_sums[starts])
            * inverse_powers[starts],
        )

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the first 128 bits of each window's SHA-256 digest as two 64-bit halves."""
        text = b" ".join([b"", *self.words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        spans = zip(
            space_offsets[starts].tolist(),
            space_offsets[starts + self.window].tolist(),
            strict=True,
        )
        digests = b"".join(
            [hashlib.sha256(text[start:end]).digest() for start, end in spans]
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 4)[:, :2].T

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        """Return the document id for each word index, mapping null ids to the maximum int64."""
        ids = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.bounds, starts, "right") - 1]


def _build_block_sketch(block: _Block, sketch: ShardedSketch) -> pa.Table:
    """Build a block's partial sketch, counting each window once per row since repeats within a text are kept."""
    starts, hashes = block.windows()
    hashes_by_row = np.split(hashes, np.searchsorted(starts, block.bounds[1:-1]))
    return sketch.sketch(
        block.number,
        np.concatenate([pd.unique(row_hashes) for row_hashes in hashes_by_row]),
    )


def _find_candidate_windows(
    block: _Block, sketch: ShardedSketch, lookup_results: pa.Table
) -> pa.Table:
    """Return one row per candidate digest (``high``, ``low``), with the smallest ``id`` and that id's ``starts``.

    Pre-aggregating within the block prevents a very common passage from becoming a hot key. Windows from the
    block's larger ids are already known to be duplicates, and are packed into a final row with a null ``high``.
    """
    starts, hashes = block.windows()
    starts = starts[sketch.estimated_repeated(hashes, lookup_results)]
    columns = np.stack([starts, block.ids_at(starts), *block.digests(starts)])
    starts, ids, low, high = columns[:, np.lexsort(columns[1:])]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    has_min_id = ids == ids[is_first][np.cumsum(is_first) - 1]

    grouped_starts = np.concatenate([starts[has_min_id], starts[~has_min_id]]).astype(
        _START_DTYPE
    )
    bounds = np.append(
        np.flatnonzero(is_first[has_min_id]),
        [np.count_nonzero(has_min_id), len(grouped_starts)],
    )
    candidates = pa.table(
        {
            "high": pa.concat_arrays(
                [pa.array(high[is_first]), pa.nulls(1, pa.int64())]
            ),
            "low": np.append(low[is_first], block.number),
            "id": np.append(ids[is_first], 0),
            "block": np.full(len(bounds) - 1, block.number),
            "starts": pack_bytes(
                grouped_starts.view(np.uint8), bounds * _START_DTYPE.itemsize
            ),
        }
    )
    # Sort by text position so adjacent rows have similar ids and starts, which improves shuffle compression.
    return candidates.take(np.argsort(np.append(starts[is_first], len(block.words))))


def _cut(block: _Block, duplicate_windows: pa.Table) -> pa.Table:
    starts = unpack_bytes(duplicate_windows["starts"].combine_chunks())[0].view(
        _START_DTYPE
    )
    n_starts, n_ends = (
        np.bincount(indices, minlength=len(block.words) + 1)
        for indices in (starts, starts + block.window)
    )
    is_duplicate = np.cumsum(n_starts - n_ends) > 0
    results = []
    for doc_id, (start, end) in zip(
        block.ids.to_pylist(), itertools.pairwise(block.bounds), strict=True
    ):
        words = block.words[start:end]
        is_removed = is_duplicate[start:end]
        ranges = []
        if n_removed := np.count_nonzero(is_removed):
            ranges = (
                np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
            words = itertools.compress(words, (~is_removed).tolist())
        values = (
            doc_id,
            end - start,
            n_removed,
            [tuple(pair) for pair in ranges],
            b" ".join(words),
        )
        results.append(dict(zip(_RESULT_ARROW_SCHEMA.names, values, strict=True)))
    return pa.Table.from_pylist(results, _RESULT_ARROW_SCHEMA).append_column(
        "copies", block.copies
    )
