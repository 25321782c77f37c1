"""Streaming jobs that incrementally maintain windowed aggregates, including windows that are still open.

Their tables store sums and counts, so batches can be merged in any order. The tables are partitioned by hour,
and each batch rewrites only the partitions it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    to_date,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from aforo.functions.numbers import null_if_negative
from aforo.functions.times import floor_time, minutes
from aforo.operators.ranking import top_rows_per_group
from aforo.session import run_concurrently
from aforo.sinks.versioned import VersionedTable
from aforo.sources.tables import READINGS
from aforo.storage import cached
from aforo.streaming.base import StreamJob, merge_by_sum
from aforo.streaming.lateness import is_on_time, time_partition
from aforo.traffic.districts import with_district
from aforo.traffic.readings import CONGESTED_LEVEL

_JAMMED_LEVEL = 3
_WINDOW_MINUTES, _SLIDE_MINUTES = 60, 15


class MinuteSummary(StreamJob):
    """Computes mean intensity and occupancy per minute, subarea and service level. Quarantines rows that are not on time."""

    name = "minute_summary"
    input_columns = READINGS.columns

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = VersionedTable(
            spark,
            f"{output_dir}/minute_summary",
            "minuto timestamp_ntz, subarea string, nivel_servicio double, n_rows bigint, "
            "intensidad_media double, ocupacion_media double, "
            "n_intensidad bigint, sum_intensidad double, n_ocupacion bigint, sum_ocupacion double",
            partition=time_partition("minuto"),
        )
        self.untimely = VersionedTable(
            spark, f"{output_dir}/set_aside", READINGS.schema, to_date("fetched_at")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take)

    def _take(self, readings: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._add(readings.filter(is_on_time()), batch_id),
            lambda: self.untimely.append(readings.filter(~is_on_time()), batch_id),
        )

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        group_keys = ["minuto", "subarea", "nivel_servicio"]
        mean_cols = {
            f"{measure}_media": _mean(measure)
            for measure in ("intensidad", "ocupacion")
        }

        def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return merge_by_sum(*group_keys)(
                existing_df.drop(*mean_cols), incoming_df
            ).withColumns(mean_cols)

        grouped = readings.withColumn("minuto", floor_time("fecha_hora", 1)).groupBy(
            group_keys
        )
        with cached(
            grouped.agg(
                count("*").alias("n_rows"),
                *_count_and_sum("intensidad"),
                *_count_and_sum("ocupacion"),
            )
        ) as totals_df:
            self.summary.merge(totals_df, merge_totals, batch_id)

    def result(self) -> DataFrame:
        return self.summary.read().drop(
            "n_intensidad", "sum_intensidad", "n_ocupacion", "sum_ocupacion"
        )

    def set_aside(self) -> DataFrame:
        """Return the readings quarantined for being too late, future-dated or missing a timestamp."""
        return self.untimely.read()


class DistrictTraffic(StreamJob):
    """Aggregates traffic per district in 15-minute tumbling windows."""

    name = "district_traffic"
    input_columns = (
        "idelem",
        "fecha_hora",
        "intensidad",
        "nivel_servicio",
        "fetched_at",
    )

    def __init__(self, spark: SparkSession, output_dir: str, points: DataFrame):
        super().__init__(spark, output_dir)
        self.points = points
        self.totals = VersionedTable(
            spark,
            f"{output_dir}/district_traffic",
            "window_start timestamp_ntz, distrito string, n_rows bigint, n_congested bigint, "
            "n_measured bigint, sum_intensidad double",
            partition=time_partition("window_start"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter(is_on_time()).writeStream.foreachBatch(self._add)

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        intensity = null_if_negative(col("intensidad"))

        def merge_district_totals(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            point_totals_df = incoming_df.groupBy("window_start", "idelem").agg(
                count("*").alias("n_rows"),
                count_if(
                    col("nivel_servicio").between(CONGESTED_LEVEL, _JAMMED_LEVEL)
                ).alias("n_congested"),
                count(intensity).alias("n_measured"),
                F.sum(intensity).alias("sum_intensidad"),
            )
            return merge_by_sum("window_start", "distrito")(
                existing_df, with_district(point_totals_df, self.points).drop("idelem")
            )

        windowed_df = readings.withColumn("window_start", floor_time("fecha_hora", 15))
        self.totals.merge(windowed_df, merge_district_totals, batch_id)

    def result(self) -> DataFrame:
        mean_intensity = try_divide("sum_intensidad", "n_measured").alias(
            "intensidad_media"
        )
        return self.totals.read().select(
            "window_start", "distrito", "n_rows", "n_congested", mean_intensity
        )


class TopPoints(StreamJob):
    """Ranks the top points by mean intensity in one-hour windows sliding every 15 minutes. Late readings update the ranking."""

    name = "top_points"
    input_columns = ("idelem", "fecha_hora", "intensidad", "fetched_at")

    def __init__(self, spark: SparkSession, output_dir: str, limit: int = 15):
        super().__init__(spark, output_dir)
        self.limit = limit
        # Keep totals for all points, because a late reading can drop one from the top N and promote any other.
        self.totals = VersionedTable(
            spark,
            f"{output_dir}/window_totals",
            "window_start timestamp_ntz, idelem bigint, n_intensidad bigint, sum_intensidad double",
            partition=time_partition("window_start"),
        )
        self.ranking = VersionedTable(
            spark,
            f"{output_dir}/top_points",
            "window_start timestamp_ntz, row_no int, idelem bigint, intensidad_media double",
            partition=time_partition("window_start"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.filter(
            is_on_time() & col("idelem").isNotNull() & col("intensidad").isNotNull()
        )
        return valid_df.writeStream.foreachBatch(self._revise)

    def _revise(self, readings: DataFrame, batch_id: int) -> None:
        grouped = readings.groupBy(
            floor_time("fecha_hora", _SLIDE_MINUTES).alias("slide"), "idelem"
        )
        window_starts = array(
            *(
                col("slide") - minutes(offset)
                for offset in range(0, _WINDOW_MINUTES, _SLIDE_MINUTES)
            )
        )
        with cached(grouped.agg(*_count_and_sum("intensidad"))) as totals_df:
            windowed_df = totals_df.withColumn(
                "window_start", explode(window_starts)
            ).drop("slide")
            affected_partitions = self.totals.merge(
                windowed_df, merge_by_sum("window_start", "idelem"), batch_id
            )
        if affected_partitions:
            means_df = self.totals.read(affected_partitions).withColumn(
                "intensidad_media", _mean("intensidad")
            )
            sort_order = [desc("intensidad_media"), asc("idelem")]
            self.ranking.replace(
                top_rows_per_group(means_df, "window_start", self.limit, sort_order),
                affected_partitions,
            )

    def result(self) -> DataFrame:
        return self.ranking.read()


def _count_and_sum(measure: str) -> list[Column]:
    return [
        count(measure).alias(f"n_{measure}"),
        F.sum(measure).alias(f"sum_{measure}"),
    ]


def _mean(measure: str) -> Column:
    return try_divide(f"sum_{measure}", f"n_{measure}")
