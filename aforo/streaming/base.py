"""Directory layout and run modes shared by all streaming jobs.

No job relies on a watermark. A backlog is split into batches by file rather than by event time, so a watermark would
advance past unprocessed rows. Jobs keep their state in their own time-partitioned tables instead, and each batch reads
only the partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aforo.operators.partitions import small_task_count, small_tasks, task_count
from aforo.session import temporary_settings
from aforo.storage import Location, scratch_scope
from aforo.streaming.replay import Replay

# On a mounted disk, renames are atomic and Hadoop maintains its own checksums. The default checkpoint
# file manager would spawn several processes for every small file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in ``output_dir`` and resumes when restarted with that directory."""

    # The job's checkpoint name, and the input columns it reads (None for all columns).
    name: str
    input_columns: Sequence[str] | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    @contextmanager
    def running(
        self, stream: DataFrame, batch_bytes: int = 0, **trigger_options
    ) -> Iterator[StreamingQuery]:
        """Run the job for the duration of the block, passing ``trigger_options`` to ``DataStreamWriter.trigger``.

        ``batch_bytes`` is the total file size of the largest batch, if known. Larger batches use more shuffle partitions.
        """
        with small_tasks(self.spark, batch_bytes):
            with temporary_settings(self.spark, self._settings(batch_bytes)):
                writer = self.writer(self._input(stream)).trigger(**trigger_options)
                query = writer.start(
                    checkpointLocation=f"{self.output_dir}/checkpoints/{self.name}"
                )
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, stream: DataFrame, batch_bytes: int = 0) -> None:
        """Process all available data, then stop."""
        with self.running(stream, batch_bytes, availableNow=True) as query:
            query.awaitTermination()

    @scratch_scope()
    def replay(self, table: DataFrame, n_batches: int | None = None) -> DataFrame:
        """Replay a stored table through a new job in ``fetched_at`` order and return the result.

        The job stops after each batch and resumes from its checkpoint for the next, as it would on a schedule.
        """
        replay = Replay(self._input(table), n_batches)
        for _ in replay.deliveries():
            self.catch_up(replay.stream, replay.largest_batch_bytes)
        return self.result()

    def _settings(self, batch_bytes: int) -> dict[str, str]:
        # Spark does not coalesce the partitions of a cached batch, and each partition adds files to every table.
        settings = {
            "spark.sql.shuffle.partitions": str(
                max(task_count(self.spark), small_task_count(batch_bytes))
            )
        }
        if str(Location(self.spark, self.output_dir)).startswith("file:"):
            settings |= _MOUNTED_DISK_SETTINGS
        return settings

    def _input(self, df: DataFrame) -> DataFrame:
        return df.select(*self.input_columns) if self.input_columns else df


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def merge_by_sum(*keys: str) -> MergeFunction:
    """Return a function that merges existing and incoming rows by summing all non-key columns."""
    return lambda existing_df, incoming_df: sum_by(
        existing_df.unionByName(incoming_df), *keys
    )
