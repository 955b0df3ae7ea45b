"""Arrow helpers for passing text to Python UDFs in batches bounded by size rather than row count."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``BATCH_BYTES`` of whole strings or arrays at a time.

    Spark's default batch size is 16 times that, which uses too much memory for two Python workers on a small
    executor, so it is lowered for the session unless it has been set explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _split_batch(values)])

    return F.arrow_udf(apply_in_chunks, return_type)


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def to_valid_utf8(text_column: str) -> Column:
    """Replace invalid UTF-8 with U+FFFD so that Python can decode the column, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(text_column), F.lit("")))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each value in a string, binary or list array, followed by the end offset."""
    large_type_checks = (
        pa.types.is_large_string,
        pa.types.is_large_binary,
        pa.types.is_large_list,
    )
    dtype = (
        np.int64 if any(check(values.type) for check in large_type_checks) else np.int32
    )
    if not len(values):
        return np.zeros(1, np.int64)
    return np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values within them."""
    offsets = get_offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _split_batch(values: pa.Array) -> Iterator[pa.Array]:
    starts = get_offsets(values)[:-1]
    split_indices = np.flatnonzero(np.diff((starts - starts[:1]) // BATCH_BYTES)) + 1
    return (
        values[start:end]
        for start, end in itertools.pairwise([0, *split_indices, len(values)])
    )
