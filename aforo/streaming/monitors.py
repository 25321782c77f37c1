"""Streaming jobs that monitor the state of each point and the data quality of each snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from aforo.functions.times import floor_time, minutes, seconds_between, time_literal
from aforo.operators.latest import max_per_key
from aforo.sinks.versioned import VersionedTable
from aforo.streaming.base import StreamJob, merge_by_sum
from aforo.streaming.lateness import MAX_LATENESS_MINUTES, is_on_time
from aforo.traffic.quality import (
    LEVEL_RANGE,
    OCCUPANCY_RANGE,
    ROW_COUNT_BOUNDS,
    TIME_NOT_NULL,
    count_check_failures,
)

OUTAGE_MINUTES = 15

_STATE_ORDER = (
    "fecha_hora",
    "fetched_at",
    "intensidad",
    "ocupacion",
    "nivel_servicio",
    "st_x",
    "st_y",
)
_LOG_NAMES = {
    TIME_NOT_NULL.name: "n_no_time",
    OCCUPANCY_RANGE.name: "n_bad_ocupacion",
    LEVEL_RANGE.name: "n_bad_nivel",
}
_LOG_COUNTS = ("n_rows", *_LOG_NAMES.values())
_UNSETTLED = "unsettled"


class LatestState(StreamJob):
    """Maintains the latest reading for each point. Accepts any lateness, but drops future-dated readings."""

    name = "latest_state"
    input_columns = ("idelem", *_STATE_ORDER)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.state = VersionedTable(
            spark,
            f"{output_dir}/latest_state",
            "idelem bigint, fecha_hora timestamp_ntz, fetched_at timestamp_ntz, intensidad double, "
            "ocupacion double, nivel_servicio double, st_x double, st_y double",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.filter(
            col("idelem").isNotNull() & (col("fecha_hora") <= col("fetched_at"))
        )
        return valid_df.writeStream.foreachBatch(self._upsert)

    def _upsert(self, readings: DataFrame, batch_id: int) -> None:
        def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return max_per_key(
                existing_df.unionByName(incoming_df), ["idelem"], _STATE_ORDER
            )

        self.state.merge(readings, merge_latest, batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


class QualityLog(StreamJob):
    """Accumulates data quality check results per snapshot, across all batches that contain its readings.

    The log is partitioned by fetch date, so a batch rewrites only the current day's partition.
    """

    name = "quality_log"
    input_columns = (
        "snapshot_id",
        "fecha_hora",
        "ocupacion",
        "nivel_servicio",
        "fetched_at",
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "fetched_on date, snapshot_id bigint, " + ", ".join(
            f"{name} bigint" for name in _LOG_COUNTS
        )
        self.log = VersionedTable(
            spark, f"{output_dir}/quality_log", schema, col("fetched_on")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        dated_df = stream.withColumn("fetched_on", to_date("fetched_at"))
        return dated_df.writeStream.foreachBatch(self._add)

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        group_keys = ["fetched_on", "snapshot_id"]

        def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return merge_by_sum(*group_keys)(
                existing_df,
                count_check_failures(incoming_df, group_keys).withColumnsRenamed(
                    _LOG_NAMES
                ),
            )

        self.log.merge(readings, merge_counts, batch_id)

    def result(self) -> DataFrame:
        totals_df = (
            self.log.read()
            .groupBy("snapshot_id")
            .agg(*(F.sum(name).alias(name) for name in _LOG_COUNTS))
        )
        passed = (greatest(*_LOG_NAMES.values()) == 0) & col("n_rows").between(
            *ROW_COUNT_BOUNDS
        )
        return totals_df.withColumn("passed", passed)


class PointOutages(StreamJob):
    """Detects reporting gaps longer than 15 minutes for each point, along with the recovery time.

    The table stores each point's intervals of continuous reporting; an outage is the gap after an interval. An interval
    is finalized once no on-time reading can precede the next one. Finalized intervals are partitioned by day, and a
    batch reprocesses only the days from its earliest reading onward, so files may arrive out of order.
    """

    name = "outages"
    input_columns = ("idelem", "fecha_hora", "fetched_at")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.spans = VersionedTable(
            spark,
            f"{output_dir}/outages",
            "idelem bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, back_at timestamp_ntz, "
            "is_outage boolean, settled_on date",
            partition=coalesce(col("settled_on").cast("string"), lit(_UNSETTLED)),
        )
        self.clock = VersionedTable(
            spark, f"{output_dir}/newest_fetch", "fetched_at timestamp_ntz"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._advance)

    def _advance(self, readings: DataFrame, batch_id: int) -> None:
        fetches_df = readings.unionByName(self.clock.read(), allowMissingColumns=True)
        valid_event_time = when(is_on_time(), col("fecha_hora"))
        max_fetched_at, min_event_time = fetches_df.agg(
            F.max("fetched_at"), F.min(valid_event_time)
        ).first()
        if max_fetched_at is None or self.spans.has_batch(batch_id):
            return
        start_date = str((min_event_time or max_fetched_at).date())
        affected_partitions = [
            name
            for name in self.spans.partitions()
            if name == _UNSETTLED or name >= start_date
        ]
        # An outage cannot fit within one time bucket, so only each bucket's first and last timestamps are needed.
        on_time_df = readings.filter(col("idelem").isNotNull() & is_on_time())
        buckets_df = on_time_df.groupBy(
            "idelem", floor_time("fecha_hora", OUTAGE_MINUTES)
        ).agg(
            F.min("fecha_hora").alias("first_seen"),
            F.max("fecha_hora").alias("last_seen"),
        )
        interval_cols = ["idelem", "first_seen", "last_seen"]
        intervals_df = _merge_intervals(
            self.spans.read(affected_partitions)
            .select(interval_cols)
            .union(buckets_df.select(interval_cols))
        )

        now = time_literal(max_fetched_at)
        today = max_fetched_at.date()
        recovered_at = col("back_at")
        flagged_df = intervals_df.withColumns(
            {
                "is_outage": coalesce(recovered_at, now)
                > col("last_seen") + minutes(OUTAGE_MINUTES),
                "settled_on": when(
                    recovered_at <= now - minutes(MAX_LATENESS_MINUTES), today
                ),
            }
        )
        self.clock.replace(
            self.spark.range(1, numPartitions=1).select(now.alias("fetched_at"))
        )
        self.spans.replace(flagged_df, affected_partitions, batch_id)

    def result(self) -> DataFrame:
        outage_seconds = seconds_between(col("last_seen"), col("back_at")).alias(
            "silent_s"
        )
        return (
            self.spans.read()
            .filter("is_outage")
            .select("idelem", "last_seen", "back_at", outage_seconds)
        )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are within the outage threshold. ``back_at`` is the next interval's start."""
    point_window = Window.partitionBy("idelem").orderBy("first_seen")
    previous_max_end = F.max("last_seen").over(
        point_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_outage = col("first_seen") > previous_max_end + minutes(OUTAGE_MINUTES)
    numbered_df = intervals_df.withColumn("follows_outage", follows_outage).withColumn(
        "span_no", count_if("follows_outage").over(point_window)
    )
    merged_df = numbered_df.groupBy("idelem", "span_no").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return merged_df.withColumn("back_at", lead("first_seen").over(point_window)).drop(
        "span_no"
    )
