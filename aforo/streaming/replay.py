"""Replay a stored table as a stream, to run streaming jobs over historical data."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from aforo.functions.times import time_literal
from aforo.operators.partitions import (
    MIN_SPLIT_BYTES,
    estimated_bytes,
    small_tasks,
    task_count,
    ensure_parallelism,
)
from aforo.session import temporary_settings
from aforo.storage import temporary_folder
from aforo.streaming.lateness import MAX_LATENESS_MINUTES

MIN_BATCHES = 3
# Let each task keep one file open per batch, up to this limit. By default it would sort all its rows by batch.
_OPEN_FILE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Replay:
    """Splits a table into equal ``fetched_at`` intervals and feeds them to ``stream`` one batch at a time."""

    def __init__(self, table: DataFrame, n_batches: int | None = None):
        spark = table.sparkSession
        fetched_at = col("fetched_at")
        earliest, latest = table.agg(F.min(fetched_at), F.max(fetched_at)).first()
        n_batches = n_batches or _choose_batch_count(
            table, latest - earliest if earliest else timedelta()
        )
        start_time = time_literal(earliest)
        end_time = time_literal(latest)
        offset_seconds, total_seconds = (
            (timestamp - start_time).cast("bigint")
            for timestamp in (fetched_at, end_time)
        )
        batch_no = floor(offset_seconds * n_batches / (total_seconds + 1))

        replay_dir = temporary_folder(spark, "replay")
        self._n_batches = n_batches
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        batched_df = ensure_parallelism(table, "fetched_at").withColumn(
            "batch_no", batch_no
        )
        with small_tasks(spark), temporary_settings(spark, _OPEN_FILE_SETTINGS):
            batched_df.write.partitionBy("batch_no").parquet(str(self._waiting))
        reader = spark.read.schema(table.schema)
        batches = (
            reader.parquet(f"{self._waiting}/{name}")
            for name in self._waiting.names("batch_no=*")
        )
        self.largest_batch_bytes = max(map(estimated_bytes, batches), default=0)
        self._inbox.make_folder()
        self.stream = spark.readStream.schema(table.schema).parquet(
            str(self._inbox), recursiveFileLookup=True
        )

    def deliveries(self) -> Iterator[int]:
        """Atomically move each batch in turn into the stream's source directory and yield its batch number."""
        for batch_no in range(self._n_batches):
            batch_dir = self._waiting / f"batch_no={batch_no}"
            if batch_dir.exists():
                batch_dir.move_to(self._inbox / f"batch-{batch_no}")
                yield batch_no


def _choose_batch_count(table: DataFrame, duration: timedelta) -> int:
    """Scale the batch count with table size, until batches shrink to the lateness window that each rereads anyway."""
    count_by_size = estimated_bytes(table) // (
        task_count(table.sparkSession) * MIN_SPLIT_BYTES
    )
    return max(
        MIN_BATCHES,
        min(count_by_size, duration // timedelta(minutes=MAX_LATENESS_MINUTES)),
    )
