"""Byte-level BPE encoding and decoding without a shuffle.

Each task pre-tokenizes a batch of texts into pieces, runs BPE on each distinct uncached piece, and gathers the ids
of all pieces by index. Each token's byte offset is kept, so any byte range can be decoded independently.
"""

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    batch_udf,
    get_offsets,
    pack_bytes,
    lengths_to_offsets,
    unpack_bytes,
    to_valid_utf8,
)
from tablewash.llm.documents import with_struct_fields
from tablewash.llm.pretokenizer import Pretokenizer

# Maximum total bytes of pieces that a task caches with their token ids, excluding the vocabulary itself.
CACHE_BYTES = 4 << 20

# Pieces up to this many bytes use a vectorized matrix merge; longer ones are merged individually with a heap.
_MATRIX_WIDTH = 64

_NO_TOKEN = -1


def encode(
    docs: DataFrame, vocabulary: Sequence[bytes], text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the UTF-8 text.

    ``vocabulary`` lists the tokens by rank; there are no special tokens. Null or empty text yields no tokens. Rows
    are encoded independently, including duplicates. Existing columns with those two names are replaced.
    """
    encode_udf = batch_udf(
        docs.sparkSession,
        Encoder(vocabulary),
        "token_ids array<int>, token_offsets array<int>",
    )
    return with_struct_fields(docs, encode_udf(to_valid_utf8(text_column)))


def decode(
    spark: SparkSession, vocabulary: Sequence[bytes], ids: Column | str = "token_ids"
) -> Column:
    """Decode an array of token ids to bytes. Null decodes as empty, and an unknown id raises an error."""
    return batch_udf(
        spark, partial(_decode, pa.array(vocabulary, pa.binary())), "binary"
    )(ids)


def decode_range(
    spark: SparkSession, vocabulary: Sequence[bytes], start: Column, end: Column
) -> Column:
    """Return the byte range ``[start, end)`` of an encoded row's text, decoding only the overlapping tokens."""
    first = F.greatest(
        F.size(F.filter("token_offsets", lambda offset: offset <= start)), F.lit(1)
    )
    last = F.size(F.filter("token_offsets", lambda offset: offset < end))
    decoded = decode(
        spark,
        vocabulary,
        F.slice("token_ids", first, F.greatest(last - first + 1, F.lit(0))),
    )
    return F.substring(
        decoded,
        start - F.coalesce(F.get("token_offsets", first - 1), F.lit(0)) + 1,
        end - start,
    )


class Encoder:
    """Encodes batches of texts, caching the first pieces seen, which tend to be the most frequent."""

    def __init__(self, vocabulary: Sequence[bytes], cache_bytes: int = CACHE_BYTES):
        self._split = Pretokenizer()
        self._merge = PairMerger(vocabulary)
        self._token_bytes = np.array([len(token) for token in vocabulary], np.int32)
        self._cache_limit = int(self._token_bytes.sum()) + cache_bytes
        self._cached_pieces = pa.array(vocabulary, pa.binary())
        self._cached_ids = pa.array(
            [[token_id] for token_id in range(len(vocabulary))], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        pieces = self._split(texts)
        piece_ids = self._ids_of(pieces.values)
        row_bounds = get_offsets(piece_ids)[get_offsets(pieces)].astype(np.int32)
        batch_offsets = lengths_to_offsets(
            self._token_bytes[piece_ids.values.to_numpy()]
        )
        offsets = (
            batch_offsets[:-1]
            - np.repeat(batch_offsets[row_bounds[:-1]], np.diff(row_bounds))
        ).astype(np.int32)
        columns = [
            pa.ListArray.from_arrays(row_bounds, values)
            for values in (piece_ids.values, offsets)
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "token_offsets"])

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        n_cached = len(self._cached_pieces)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._cached_pieces, pieces])
        )
        ids = pa.concat_arrays(
            [self._cached_ids, self._merge(dict_encoded.dictionary[n_cached:])]
        )
        n_to_cache = np.searchsorted(
            get_offsets(dict_encoded.dictionary)[1:], self._cache_limit, "right"
        )
        self._cached_pieces, self._cached_ids = (
            dict_encoded.dictionary[:n_to_cache],
            ids[:n_to_cache],
        )
        return ids.take(dict_encoded.indices[n_cached:])


class PairMerger:
    """Merges the lowest-ranked adjacent token pair in each piece, leftmost first, until no merge applies."""

    def __init__(self, vocabulary: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        # Sentinel one past the last id, used both for piece boundaries and as the rank of an unmergeable pair.
        self._none = len(vocabulary)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pair_ranks), np.int64)
        self._indexed_ranks = np.array(
            [*self._pair_ranks.values(), self._none], np.int32
        )

    def __call__(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return each piece's token ids, writing them into its byte range of a buffer that is then compacted."""
        data, offsets = unpack_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        is_short = lengths <= _MATRIX_WIDTH
        self._merge_in_matrix(byte_ids, starts[is_short], lengths[is_short], ids)
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            ids[start : start + length] = self._merge_alone(
                byte_ids[start : start + length].tolist()
            )
        has_token = ids != _NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_token)[offsets].astype(np.int32), ids[has_token]
        )

    def _merge_in_matrix(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge short pieces in a matrix whose rows hold ``width`` tokens each, dropping one column per merge."""
        max_len = lengths.max(initial=0)
        offsets = starts[:0]
        tokens = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_offsets = starts[lengths == width]
            new_tokens = np.pad(
                byte_ids[new_offsets[:, None] + np.arange(width)],
                ((0, 0), (1, 1)),
                constant_values=self._none,
            )
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            is_done = merged_ids == self._none
            out[offsets[is_done, None] + np.arange(width)] = tokens[is_done, 1:-1]

            keep_mask = ~is_done[:, None] & (np.arange(width + 2) != merge_pos[:, None])
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            offsets = offsets[~is_done]
            merge_pos = merge_pos[~is_done]
            merged_ids = merged_ids[~is_done]
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks(
                merged_ids, tokens[rows, merge_pos + 1]
            )

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Merge one long piece with a heap in O(n log n). A merged token keeps the position of its first byte."""
        n_bytes = len(tokens)
        tokens = [*tokens, self._none]
        prev_pos = list(range(-1, n_bytes))
        next_pos = list(range(1, n_bytes + 1))

        def get_pair_rank(pos: int) -> int:
            return self._pair_ranks.get(
                self._pair(tokens[pos], tokens[next_pos[pos]]), self._none
            )

        heap = sorted(get_pair_rank(pos) * n_bytes + pos for pos in range(n_bytes))
        while heap and heap[0] < self._none * n_bytes:
            rank, pos = divmod(heapq.heappop(heap), n_bytes)
            if tokens[pos] == _NO_TOKEN or get_pair_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = rank, _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (
                    changed_pos >= 0
                    and (rank := get_pair_rank(changed_pos)) != self._none
                ):
                    heapq.heappush(heap, rank * n_bytes + changed_pos)
        return tokens[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pair_index.get_indexer(
            self._pair(left.astype(np.int64), right).ravel()
        )
        return self._indexed_ranks[indices].reshape(left.shape)

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self._none + 1) + right


def _decode(vocabulary: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    data, token_offsets = unpack_bytes(vocabulary.take(ids.flatten()))
    row_bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return pack_bytes(data, token_offsets[row_bounds])
