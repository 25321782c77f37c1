"""Spark session setup for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results. The first two can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw tables hold a whole document per row, so the default batch of 4,096 rows can be huge.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Readings take only a few bytes each, so the default minimum split size of 4 MB puts a million rows on one core.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults. Settings from spark-submit or ``overrides`` take precedence."""
    spark = (
        SparkSession.builder.appName("aforo")
        .config(map=_STARTUP_SETTINGS | (overrides or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings for the duration of a ``with`` block. A streaming query started inside it keeps them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Returns their results in order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
