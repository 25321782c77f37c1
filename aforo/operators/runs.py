"""Detection of runs of consecutive equal values (gaps and islands) in long time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, lit, when

from aforo.functions.times import floor_time
from aforo.operators.partitions import small_tasks, estimate_source_bytes
from aforo.storage import materialize


def find_constant_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value: Column,
    level: Column,
    wanted: Column,
    max_gap: Column | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows that share ``value`` and are at most ``max_gap`` apart.

    ``df`` must have one row per key and timestamp. Returns the key, ``value``, ``first_time``,
    ``last_time``, ``n_rows`` and ``peak`` (the maximum ``level``) of each run matching the ``wanted`` predicate.

    No task processes a key's whole series: runs are found per hour, and only the first and last run
    of each hour are merged across hours. Nearly every row can be its own run, so the result is
    materialized eagerly, using as many small tasks as the input size requires.
    """
    single_row_runs = df.select(
        key_col,
        floor_time(time_col, 60).alias("_scope"),
        value.alias("value"),
        col(time_col).alias("first_time"),
        col(time_col).alias("last_time"),
        lit(1).alias("n_rows"),
        level.alias("peak"),
    )
    hourly_runs = _merge_adjacent_runs(
        single_row_runs, key_col, max_gap, may_continue=lit(True)
    )
    # A run that is neither first nor last in its hour is final: filter it early and give it its own window partition.
    is_final = ~col("_is_first") & ~col("_is_last")
    regrouped = hourly_runs.filter(~is_final | wanted).withColumn(
        "_scope", when(is_final, col("first_time"))
    )
    runs = _merge_adjacent_runs(
        regrouped, key_col, max_gap, may_continue=col("_is_first")
    )
    with small_tasks(df.sparkSession, estimate_source_bytes(df)):
        return materialize(
            runs.filter(wanted).drop("_scope", "_is_first", "_is_last"), "runs"
        )


def _merge_adjacent_runs(
    runs: DataFrame, key_col: str, max_gap: Column | None, may_continue: Column
) -> DataFrame:
    window = Window.partitionBy(key_col, "_scope").orderBy("first_time")
    previous_end = lag("last_time").over(window)
    is_continuation = may_continue & (lag("value").over(window) == col("value"))
    if max_gap is not None:
        is_continuation &= col("first_time") <= previous_end + max_gap
    flagged = runs.withColumns(
        {
            "_starts": when(is_continuation, 0).otherwise(1),
            "_is_first": previous_end.isNull(),
            "_is_last": lead("first_time").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn(
            "_run",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key_col, "_scope", "_run", "value")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_rows").alias("n_rows"),
            F.max("peak").alias("peak"),
            bool_or("_is_first").alias("_is_first"),
            bool_or("_is_last").alias("_is_last"),
        )
        .drop("_run")
    )
