"""Exactly-once micro-batch appends and upserts on plain Parquet."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.reshape import union_all
from tablewash.sources.output import OutputFolder


class IncrementalTable:
    """A table that a stream updates incrementally, without a full rewrite for every batch.

    Each batch publishes one part, named by its batch id, so a batch retried after a failure overwrites its
    own part and creates no duplicates. Without ``merge`` the table is append-only. With it the table is an
    upsert target: ``merge`` reduces rows of the table's schema to one per key, and must be associative and
    commutative, like sum and min.

    By default, every 8th part also compacts the previous 7 batches, every 64th the previous 63, and so on. Both
    the number of parts to read and the number of times a row is rewritten therefore grow logarithmically with
    the number of batches. Superseded parts move to ``_replaced``. The compaction factor, ``batches_per_fold``,
    must not change for the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_fold: int = 8,
    ):
        self._parts = OutputFolder(spark, path)
        self._merge = merge or (lambda df: df)
        self._batches_per_fold = batches_per_fold

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append or upsert the rows of a batch. Every batch must be written, even an empty one."""
        if self._last_batch() > batch_id:
            raise FileExistsError(
                f"{self._parts.folder.path} is ahead of batch {batch_id}; was the checkpoint lost?"
            )
        # The previous batch is committed and will not be retried, so the parts it compacted can be archived.
        for superseded in self._folded_into(batch_id - 1) if batch_id else []:
            self._parts.retire(superseded)
        parts_to_compact = map(self._parts.read, self._folded_into(batch_id))
        self._parts.publish(
            str(batch_id), self._merge(union_all([df, *parts_to_compact]))
        )

    def read(self) -> DataFrame:
        """Read the table as of the last written batch."""
        if (last_batch_id := self._last_batch()) < 0:
            raise FileNotFoundError(
                f"no batch has been written to {self._parts.folder.path}"
            )
        return self._merge(
            union_all(
                map(self._parts.read, self._part_names(after=-1, through=last_batch_id))
            )
        )

    def _last_batch(self) -> int:
        return max(map(int, self._parts.names()), default=-1)

    def _folded_into(self, batch_id: int) -> Iterator[str]:
        return self._part_names(
            after=batch_id - self._span(batch_id), through=batch_id - 1
        )

    def _part_names(self, after: int, through: int) -> Iterator[str]:
        while through > after:
            yield str(through)
            through -= self._span(through)

    def _span(self, batch_id: int) -> int:
        """Return the number of consecutive batches, ending at ``batch_id``, that its part covers."""
        span = 1
        while (batch_id + 1) % (span * self._batches_per_fold) == 0:
            span *= self._batches_per_fold
        return span
