"""A distributed count-min sketch that scales with the corpus, so it is never collected or broadcast.

Each corpus block builds a sparse sketch of its items and shuffles it by shard (the ``slab`` column). The task
for a shard merges the partial sketches and returns a bitmap to each block, with one bit per counter that the
block updated, set if the count is at least two. An item is a candidate duplicate if all its bits are set.
Counters never underestimate the true count, so there are no false negatives (Cormode and Muthukrishnan, 2005).
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

# Maximum number of one-byte counters that a task holds in memory.
MAX_COUNTERS_PER_SLAB = 1 << 25

SKETCH_SCHEMA = "slab long, block long, counters binary"
LOOKUP_RESULT_SCHEMA = "slab long, block long, n_counters long, repeated binary"

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class ShardedSketch:
    """Sketch dimensions: ``depth`` rows, each with ``slabs_per_row`` shards of ``slab_counters`` counters."""

    depth: int
    slabs_per_row: int
    slab_counters: int

    @classmethod
    def of_size(cls, depth: int, width: int, min_slabs: int) -> "ShardedSketch":
        """Create a sketch with at least ``width`` counters and ``min_slabs`` shards per row."""
        num_shards = max(min_slabs, math.ceil(width / MAX_COUNTERS_PER_SLAB))
        return cls(depth, num_shards, max(math.ceil(width / num_shards), 1))

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a block's partial sketch from its 64-bit item hashes, with one row per updated shard."""
        counter_indices, counts = np.unique(self._counters(hashes), return_counts=True)
        shard_ids, offsets = np.divmod(counter_indices, self.slab_counters)
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(_pack_counters(offsets[start:end], counts[start:end]))
            for start, end in itertools.pairwise([*shard_starts, len(counter_indices)])
        ]
        block_ids = np.full(len(shard_starts), block_id)
        return pa.table(
            {
                "slab": shard_ids[shard_starts],
                "block": block_ids,
                "counters": pa.array(payloads, pa.binary()),
            }
        )

    def merge(self, partial_sketches: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and return a bitmap per block of its counters that reached two."""
        decompressor = zstandard.ZstdDecompressor()
        payloads = partial_sketches["counters"].to_pylist()
        totals = np.zeros(self.slab_counters, np.uint8)
        for payload in payloads:
            offsets, counts = _unpack_counters(decompressor.decompress(payload))
            totals[offsets] = np.minimum(totals[offsets] + counts, 2)
        repeated_masks = [
            totals[_unpack_counters(decompressor.decompress(payload))[0]] == 2
            for payload in payloads
        ]
        return pa.table(
            {
                "slab": partial_sketches["slab"],
                "block": partial_sketches["block"],
                "n_counters": [len(mask) for mask in repeated_masks],
                "repeated": [np.packbits(mask).tobytes() for mask in repeated_masks],
            }
        )

    def estimated_repeated(
        self, hashes: np.ndarray, lookup_results: pa.Table
    ) -> np.ndarray:
        """Return a mask of the block's items that may be duplicated in the corpus, given the shards' bitmaps."""
        bitmaps = [
            np.unpackbits(
                np.frombuffer(row["repeated"], np.uint8), count=row["n_counters"]
            )
            for row in lookup_results.sort_by("slab").to_pylist()
        ]
        bit_indices = np.unique(self._counters(hashes), return_inverse=True)[1]
        return (
            np.concatenate([np.empty(0, np.uint8), *bitmaps])[bit_indices]
            .reshape(self.depth, -1)
            .all(axis=0)
        )

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Return each item's global counter index for every sketch row, flattened in row-major order."""
        increment, first_multiplier, second_multiplier = map(np.uint64, _SPLITMIX)
        row_indices = np.arange(self.depth, dtype=np.uint64)[:, None]
        mixed = hashes + row_indices * increment
        mixed = (mixed ^ mixed >> 30) * first_multiplier
        mixed = (mixed ^ mixed >> 27) * second_multiplier
        width = np.uint64(self.slabs_per_row * self.slab_counters)
        return (
            (row_indices * width + (mixed ^ mixed >> 31) % width)
            .astype(np.int64)
            .ravel()
        )


def _pack_counters(offsets: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted offsets, flag counts above one in the low bit, and byte-shuffle for better compression."""
    entries = (np.diff(offsets, prepend=0) << 1 | (counts > 1)).astype("<u4")
    return entries.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_counters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(
        np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes(), "<u4"
    )
    return np.cumsum(entries >> 1, dtype=np.int64), (entries & 1).astype(np.uint8) + 1
