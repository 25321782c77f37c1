"""Timestamp parsing, time-sorted storage and daily summaries for the 15-minute traffic history."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    explode,
    floor,
    hour,
    lead,
    least,
    length,
    lit,
    lpad,
    minute,
    replace,
    sequence,
    split,
    struct,
    to_date,
    when,
)

from aforo.errors import DataValidationError
from aforo.functions.numbers import is_finite, nan_to_null
from aforo.functions.times import TIME_FORMATS, floor_time, minutes, parse_time
from aforo.operators.columns import prevent_inlining, first_existing_column
from aforo.operators.partitions import ensure_parallelism
from aforo.sinks.catalog import open_table, publish_table
from aforo.sinks.formats import CSV, PARQUET
from aforo.sinks.time_ordered import sort_by_time, profile_columns
from aforo.storage import cached, unique_name

log = logging.getLogger(__name__)

HISTORY_TABLE = "history"
# Candidate names for a history file's timestamp column, in order of preference.
TIME_HEADERS = ("fecha_hora", "fecha")

SLOT_MINUTES = 15
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES
_SLOTS_PER_MASK = SLOTS_PER_DAY // 2
# The longest gap, in slots, that is filled by interpolation.
MAX_FILLED_SLOTS = 4
_SLOTS_PER_BUCKET = 4096


def with_ts(history: DataFrame, formats: Sequence[str] = TIME_FORMATS) -> DataFrame:
    """Add the parsed timestamp column ``ts``, which is null where parsing fails."""
    raw_time = col(first_existing_column(history, TIME_HEADERS)).cast("string")
    return history.withColumn("ts", prevent_inlining(parse_time(raw_time, formats)))


def is_valid_count() -> Column:
    """Return a predicate for rows with a point id and a finite, non-negative count (not a fault or a gap)."""
    return (
        col("id").isNotNull() & (col("intensidad") >= 0) & is_finite(col("intensidad"))
    )


def get_valid_counts(history: DataFrame) -> DataFrame:
    """Return ``id``, ``ts`` and ``intensidad`` for rows with a valid count and timestamp."""
    return (
        with_ts(history.filter(is_valid_count()))
        .filter(col("ts").isNotNull())
        .select("id", "ts", "intensidad")
    )


def store_history(
    history: DataFrame, output_dir: str, table_name: str = HISTORY_TABLE
) -> DataFrame:
    """Write history rows unchanged to a new folder and publish them as a table."""
    folder = f"history-{unique_name()}"
    written = PARQUET.write(
        ensure_parallelism(history, *history.columns), output_dir, folder
    )
    return publish_table(
        history.sparkSession, table_name, f"{output_dir}/{folder}", written.schema
    )


def cluster_by_time(
    spark: SparkSession, output_dir: str, table_name: str = HISTORY_TABLE
) -> DataFrame:
    """Rebuild a Parquet history table under the same name using :func:`write_time_sorted_history`."""
    return write_time_sorted_history(
        open_table(spark, table_name), output_dir, table_name
    )


def write_time_sorted_history(
    history: DataFrame, output_dir: str, table_name: str = HISTORY_TABLE
) -> DataFrame:
    """Publish a time-sorted copy of Parquet-backed history, with ``ts`` added.

    The copy is written to a new folder and registered under the table name only after its row count is
    validated, so an interruption at any point leaves a complete table.
    """
    folder = f"history-{unique_name()}"
    # The source row index distinguishes duplicate rows, so that they too can be spread across partitions.
    indexed = history.withColumn("_place", col("_metadata.row_index"))
    rebuilt = PARQUET.write(
        sort_by_time(with_ts(indexed), "ts").drop("_place"), output_dir, folder
    )
    if rebuilt.count() != history.count():
        raise DataValidationError(
            f"the rebuilt copy of {table_name} has a different number of rows"
        )
    log.info("Rebuilt %s in time order in %s/%s", table_name, output_dir, folder)
    return publish_table(
        history.sparkSession, table_name, f"{output_dir}/{folder}", rebuilt.schema
    )


def compute_daily_time_profile(df: DataFrame) -> DataFrame:
    """Return the row count and time range per calendar day of ``ts``."""
    return df.groupBy(to_date("ts").alias("dia")).agg(*profile_columns("ts"))


def mean_measure_aggs() -> list[Column]:
    """Return aggregates for mean intensity and occupancy, treating both NaN and null as missing."""
    return [
        avg(nan_to_null(name)).alias(f"{name}_media")
        for name in ("intensidad", "ocupacion")
    ]


def export_summary(
    history: DataFrame, output_dir: str, time: str = "fecha", key: str = "id"
) -> DataFrame:
    """Write the means per raw time and point as Parquet and CSV, by descending time string, and return them."""
    summary = history.groupBy(time, key).agg(*mean_measure_aggs())
    with cached(summary.orderBy(col(time).desc_nulls_last(), key)) as sorted_summary:
        CSV.write(sorted_summary, output_dir, "summary.csv")
        return PARQUET.write(sorted_summary, output_dir, "summary.parquet")


def compute_daily_summary(history: DataFrame) -> DataFrame:
    """Return the row count, means, peak intensity and earliest peak time per point and day."""
    intensity = nan_to_null("intensidad")
    timestamped = with_ts(history).filter(col("ts").isNotNull())
    return timestamped.groupBy("id", to_date("ts").alias("dia")).agg(
        count("*").alias("n_rows"),
        *mean_measure_aggs(),
        F.max(intensity).alias("intensidad_max"),
        F.min(when(intensity.isNotNull(), struct(-intensity, "ts")))["ts"].alias(
            "peak_time"
        ),
    )


def compute_completeness(history: DataFrame) -> DataFrame:
    """Return the 15-minute slot coverage and longest gap for every day from each point's first to its last."""
    slot = ((hour("ts") * 60 + minute("ts")) / SLOT_MINUTES).cast("int")
    slot_bit = call_function("shiftleft", lit(1).cast("bigint"), slot % _SLOTS_PER_MASK)
    # Encode each day as two bitmasks, so it takes 16 bytes regardless of its row count.
    masks = (
        get_valid_counts(history)
        .groupBy("id", to_date("ts").alias("seen"))
        .agg(
            bit_or(when(slot >= _SLOTS_PER_MASK, slot_bit).otherwise(0)).alias("late"),
            bit_or(when(slot < _SLOTS_PER_MASK, slot_bit).otherwise(0)).alias("early"),
        )
    )
    next_observed_day = lead("seen").over(Window.partitionBy("id").orderBy("seen"))
    days = masks.withColumn(
        "until", coalesce(date_sub(next_observed_day, 1), "seen")
    ).withColumn("dia", explode(sequence("seen", "until")))
    coverage_bits = concat(
        *(lpad(F.bin(name), _SLOTS_PER_MASK, "0") for name in ("late", "early"))
    )
    days = days.withColumn(
        "slots",
        when(col("dia") == col("seen"), coverage_bits).otherwise("0" * SLOTS_PER_DAY),
    )
    n_slots = length(replace("slots", lit("0")))
    return days.select(
        "id",
        "dia",
        n_slots.alias("n_slots"),
        length(array_max(split("slots", "1"))).alias("longest_gap"),
        (n_slots / SLOTS_PER_DAY).alias("coverage"),
    )


def resample_intensity(
    history: DataFrame, max_filled_slots: int = MAX_FILLED_SLOTS
) -> DataFrame:
    """Resample each point's intensity to a mean per 15-minute ``slot``, from its first count to its last.

    ``origin`` is 'measured', 'filled' (linearly interpolated across a gap of at most ``max_filled_slots``) or
    'missing'. Counts are aggregated to slots before the shuffle, so a point with many rows does not cause skew.
    """
    by_slot = get_valid_counts(history).groupBy(
        "id", floor_time("ts", SLOT_MINUTES).alias("measured_at")
    )
    slot_means = by_slot.agg(
        avg("intensidad").alias("mean"), count("*").alias("n_rows")
    )
    point_window = Window.partitionBy("id").orderBy("measured_at")
    seconds_to_next = (
        lead("measured_at").over(point_window) - col("measured_at")
    ).cast("bigint")
    n_steps = coalesce(floor(seconds_to_next / (60 * SLOT_MINUTES)), lit(1))
    intervals = slot_means.withColumns(
        {"n_steps": n_steps, "next_mean": lead("mean").over(point_window)}
    )

    # A faulty clock can produce a gap of centuries, so explode gaps in buckets to limit the array size.
    step = col("step")
    last_step = col("n_steps") - 1
    buckets = intervals.withColumn(
        "first", explode(sequence(lit(0), last_step, lit(_SLOTS_PER_BUCKET)))
    )
    bucket_steps = sequence(
        "first", least(col("first") + _SLOTS_PER_BUCKET - 1, last_step)
    )
    is_measured = step == 0
    is_short_gap = last_step <= max_filled_slots
    interpolated = col("mean") + (col("next_mean") - col("mean")) * step / col(
        "n_steps"
    )
    return buckets.withColumn("step", explode(bucket_steps)).select(
        "id",
        (col("measured_at") + step * minutes(SLOT_MINUTES)).alias("slot"),
        when(is_measured, col("mean"))
        .when(is_short_gap, interpolated)
        .alias("intensidad"),
        when(is_measured, "measured")
        .when(is_short_gap, "filled")
        .otherwise("missing")
        .alias("origin"),
        when(is_measured, col("n_rows")).otherwise(0).alias("n_rows"),
        when(is_measured, 0).otherwise(last_step).alias("gap_slots"),
    )
