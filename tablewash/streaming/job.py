"""Shared logic for streaming jobs: file source ingestion, deduplication and checkpoint recovery."""

import abc
import contextlib
import threading
from collections.abc import Callable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.session import configured
from tablewash.sources.delivery import Delivery
from tablewash.sources.files import Folder
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import DELIVERED_TABLES
from tablewash.sources.scratch import new_scratch_path
from tablewash.streaming.running_table import IncrementalTable

REPLAY_DELIVERIES = 3
REPLAY_BYTES_PER_PARTITION = 128 * 1024**2

SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 64 * 1024**3,
    # By default Spark ignores files more than a week older than the latest one it has seen.
    "maxFileAge": "36500d",
}

# Deduplication uses no watermark, so its state is unbounded and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()

_CHECKPOINT_DIR = "_checkpoint"
_WRITER_MARKER = "_written_by"


class StreamJob(abc.ABC):
    """Base class for jobs that update tables in ``output_dir`` from Parquet files arriving in an input directory.

    The checkpoint is stored next to the tables, so a new job with the same ``output_dir`` resumes where the
    previous one stopped. Lookup tables are read from ``data_dir``.
    """

    feed: ClassVar[str]
    """Name of the source table that defines the input schema."""

    ignores_redeliveries: ClassVar[bool]
    """Whether to deduplicate the stream by id before calling ``process``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.delivery = Delivery(spark, data_dir)
        self.output_dir = output_dir or new_scratch_path(spark, "stream")

    @abc.abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent, as a batch may be retried."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def select(self, stream: DataFrame) -> DataFrame:
        """Select the columns that ``process`` needs. The id must come first if deduplication is enabled."""
        return stream

    def table(
        self, name: str, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> IncrementalTable:
        """Return the named output table."""
        return IncrementalTable(self.spark, f"{self.output_dir}/{name}", merge)

    def start(
        self, input_dir: str, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start streaming ``input_dir`` recursively, triggering every ``interval`` or, if unset, with ``availableNow``.

        ``partitions`` sets the state partition count (default: the session's) and is fixed after the first start.
        """
        reader = self.spark.readStream.schema(DELIVERED_TABLES[self.feed]).options(
            **SOURCE_OPTIONS
        )
        stream = self.select(reader.parquet(input_dir))
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        if self.ignores_redeliveries:
            stream = dedup_stream(stream, stream.columns[0])
            settings |= (
                {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._process_own).trigger(**trigger)
        # A query copies the session configuration when it starts.
        with _START_LOCK, configured(self.spark, settings):
            return writer.start(
                checkpointLocation=f"{self.output_dir}/{_CHECKPOINT_DIR}"
            )

    def catch_up(self, input_dir: str, partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, partitions=partitions).awaitTermination()

    def replay(self, num_splits: int = REPLAY_DELIVERIES) -> DataFrame:
        """Replay the source table through a new job and return the result, to test it on historical data.

        The unmodified rows are hashed into ``num_splits`` splits that arrive one at a time. The job processes
        each split and stops, as it would in a scheduled run.
        """
        pending = OutputFolder(self.spark)
        input_dir = OutputFolder(self.spark)
        history = self.delivery[self.feed]
        parallelism = self.spark.sparkContext.defaultParallelism
        partitions = max(
            parallelism, self.delivery.size(self.feed) // REPLAY_BYTES_PER_PARTITION
        )
        split_id = F.pmod(F.xxhash64("_metadata.row_index"), num_splits)
        for name in pending.publish_all(
            {str(i): history.filter(split_id == i) for i in range(num_splits)}
        ):
            input_dir.take_over(name, pending)
            self.catch_up(input_dir.folder.path, partitions)
        return self.result()

    def _process_own(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch. Raise if the output belongs to another checkpoint, to avoid overwriting its batches."""
        folder = Folder(self.spark, self.output_dir)
        stream_id = folder.read_text(f"{_CHECKPOINT_DIR}/metadata")
        if not folder.exists(_WRITER_MARKER):
            folder.write_text(_WRITER_MARKER, stream_id)
        elif folder.read_text(_WRITER_MARKER) != stream_id:
            raise FileExistsError(
                f"{self.output_dir} was written by another stream; was the checkpoint lost?"
            )
        # Stateful streams disable adaptive query execution, but joins within the batch need it to handle skew.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.process(batch, batch_id)


def dedup_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, emitting each id in the batch where it first appears. State stores only ids.

    Each Arrow batch is deduplicated before the shuffle to limit skew, as all duplicates of an id go to one task.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column].dictionary_encode("encode").indices.to_numpy()
            yield batch.take(np.unique(ids, return_index=True)[1])

    return stream.mapInArrow(dedup_batches, stream.schema).dropDuplicates([id_column])


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across a micro-batch's writes, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
