"""Partitioning helpers. Rows are partitioned deterministically by value, so a retried task gets the same rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod

from aforo.session import is_local_mode, temporary_settings

# Spark's default minimum split size for scans, and the size of a Parquet row group, which it cannot split.
MIN_SPLIT_BYTES = 4 << 20
ROW_GROUP_BYTES = 128 << 20
# A reading takes 10 bytes on disk but 300 in a sort, so a task of Spark's default size needs gigabytes of memory.
SMALL_TASK_BYTES = 8 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def task_count(spark: SparkSession) -> int:
    """Return the task count for expensive stages. In local mode, more than one task per core only adds overhead."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, shuffle_partitions(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before compute-heavy work, whose small partitions adaptive execution would otherwise coalesce."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_round_robin(
    rows: DataFrame, key_col: str, chunk_index: Column | str
) -> DataFrame:
    """Assign each key's numbered chunks to partitions round-robin. Hashing a few large chunks would cause skew."""
    n_tasks = task_count(rows.sparkSession)
    position = F.hash(key_col).cast("bigint") + floor(chunk_index)
    return rows.repartitionById(n_tasks, pmod(position, lit(n_tasks)).cast("int"))


def ensure_parallelism(
    rows: DataFrame, *keys: str, split_bytes: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition streaming inputs and inputs with too few splits for most tasks. Larger inputs are unchanged."""
    has_enough_splits = (
        not rows.isStreaming
        and estimated_bytes(rows) >= task_count(rows.sparkSession) * split_bytes / 2
    )
    return rows if has_enough_splits else spread(rows, *keys)


def small_task_count(n_bytes: int) -> int:
    """Return the number of tasks of ``SMALL_TASK_BYTES`` needed for ``n_bytes`` of input files."""
    return -(-n_bytes // SMALL_TASK_BYTES)


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so that tasks can sort in memory. Existing lower limits are preserved.

    Also raises the shuffle partition count if it is too low for ``input_bytes`` of input files.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(min(parse_bytes(spark.conf.get(name)), SMALL_TASK_BYTES))
        for name in _TASK_SIZE_SETTINGS
    }
    if small_task_count(input_bytes) > shuffle_partitions(spark):
        settings["spark.sql.shuffle.partitions"] = str(small_task_count(input_bytes))
    with temporary_settings(spark, settings):
        yield


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the stored source tables of ``rows``, ignoring tables of unknown size."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        size for table in tables if (size := table.stats().sizeInBytes()) < unknown_size
    )
