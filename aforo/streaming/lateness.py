"""Allowed lateness for streamed readings, and time partitioning for streaming tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from aforo.functions.times import minutes, time_bucket_id

MAX_LATENESS_MINUTES = 120
PARTITION_MINUTES = 60


def is_on_time() -> Column:
    """Return whether a reading's event time is at most two hours before its fetch time, and not after it."""
    fetched_at = col("fetched_at")
    return coalesce(
        col("fecha_hora").between(
            fetched_at - minutes(MAX_LATENESS_MINUTES), fetched_at
        ),
        lit(False),
    )


def time_partition(time_col: str) -> Column:
    """Return the partition ID for a timestamp column. Partitions past the allowed lateness are never read again."""
    return time_bucket_id(col(time_col), PARTITION_MINUTES)
