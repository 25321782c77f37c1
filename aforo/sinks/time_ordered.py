"""Cluster rows by time, so that a range query reads only the files, row groups and pages it needs.

Spark pushes integer filters down to Parquet statistics, but not TIMESTAMP_NTZ filters. A time-ordered table therefore
also stores its timestamp as epoch minutes, and may be partitioned by day. These data-skipping columns are named after
the time column, as in ``ts__minute``, and identified by a comment on the minute column. :func:`filter_time_range`
filters on them as well, but only if that comment is present.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, xxhash64

from aforo.errors import JobError
from aforo.functions.times import time_bucket_id
from aforo.operators.partitions import small_tasks

_DATA_SKIPPING_COMMENT = "minutes since 1970, for skipping data"


class TimeProfile(NamedTuple):
    """A table's row count and its minimum and maximum timestamps."""

    n_rows: int
    ts_min: datetime | None
    ts_max: datetime | None


def minute_column(time_col: str) -> str:
    return f"{time_col}__minute"


def day_column(time_col: str) -> str:
    return f"{time_col}__day"


def minute_column_ddl(time_col: str) -> str:
    """Return the DDL definition of the minute column."""
    return f"{minute_column(time_col)} bigint COMMENT '{_DATA_SKIPPING_COMMENT}'"


def with_minute(df: DataFrame, time_col: str) -> DataFrame:
    """Add or recompute the minute column. Raises :class:`JobError` if the input uses a reserved column name."""
    conflicts = {minute_column(time_col), day_column(time_col)} & set(df.columns)
    if conflicts and not _has_data_skipping_column(df, time_col):
        raise JobError(
            f"the column name {min(conflicts)} is reserved for tables that are stored in time order"
        )
    return df.withColumn(
        minute_column(time_col), time_bucket_id(col(time_col), 1)
    ).withMetadata(minute_column(time_col), {"comment": _DATA_SKIPPING_COMMENT})


def sort_by_time(df: DataFrame, time_col: str, *leading_keys: str) -> DataFrame:
    """Range-partition and sort rows so that each output file covers its own time range, with nulls last."""
    sort_keys = [*leading_keys, col(time_col).asc_nulls_last()]
    # Salt with a row hash so that a skewed timestamp, or a large number of nulls, can span several files.
    partitioned_df = df.repartitionByRange(*sort_keys, xxhash64(*df.columns))
    return with_minute(partitioned_df, time_col).sortWithinPartitions(*sort_keys)


def write_by_day(df: DataFrame, time_col: str, path: str) -> None:
    """Write Parquet partitioned by day, with each file sorted by time, without a shuffle."""
    dated_df = with_minute(df, time_col).withColumn(
        day_column(time_col), to_date(time_col)
    )
    sorted_df = dated_df.sortWithinPartitions(day_column(time_col), time_col)
    with small_tasks(df.sparkSession):
        sorted_df.write.parquet(
            path, partitionBy=day_column(time_col), compression="zstd"
        )


def filter_time_range(
    df: DataFrame, time_col: str, start: Column, end: Column | None = None
) -> DataFrame:
    """Return the rows where ``time_col`` is at or after ``start``, and before ``end`` if given."""
    skipping_cols = {
        minute_column(time_col): lambda ts: time_bucket_id(ts, 1),
        day_column(time_col): to_date,
    }
    for name in (
        skipping_cols.keys() & df.columns
        if _has_data_skipping_column(df, time_col)
        else ()
    ):
        df = df.filter(col(name) >= skipping_cols[name](start))
        df = df if end is None else df.filter(col(name) <= skipping_cols[name](end))
    df = df.filter(col(time_col) >= start)
    return df if end is None else df.filter(col(time_col) < end)


def profile_columns(time_col: str) -> list[Column]:
    """Return the aggregates used to verify a load: row count, minimum and maximum timestamp."""
    return [
        count("*").alias("n_rows"),
        F.min(time_col).alias("ts_min"),
        F.max(time_col).alias("ts_max"),
    ]


def _has_data_skipping_column(df: DataFrame, time_col: str) -> bool:
    name = minute_column(time_col)
    return (
        name in df.columns
        and df.schema[name].metadata.get("comment") == _DATA_SKIPPING_COMMENT
    )
