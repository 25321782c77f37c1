"""Streaming jobs that ingest raw files and deduplicate readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from aforo.operators.columns import create_empty_df
from aforo.portals.conversion import Converter
from aforo.session import run_concurrently
from aforo.sinks.versioned import VersionedTable
from aforo.sources.feed_xml import FEED_COLUMNS, FEED_READINGS_SCHEMA, feed_readings
from aforo.storage import Location, cached, materialize, scratch_scope
from aforo.streaming.base import StreamJob, sum_by
from aforo.streaming.lateness import is_on_time, time_partition
from aforo.traffic.readings import MEASURES


class FeedIngest(StreamJob):
    """Appends the readings of XML snapshots as they land, exactly once. Malformed snapshots produce no rows."""

    name = "readings"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            feed_readings(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.output_dir}/readings")
        )

    def result(self) -> DataFrame:
        readings_dir = Location(self.spark, f"{self.output_dir}/readings")
        if readings_dir.exists():
            readings = self.spark.read.schema(FEED_READINGS_SCHEMA).parquet(
                str(readings_dir)
            )
        else:
            readings = create_empty_df(self.spark, FEED_READINGS_SCHEMA)
        return readings.select(
            "snapshot_id", "pm_no", "zone_id", "fetched_at", *FEED_COLUMNS
        )


class Deduplication(StreamJob):
    """Deduplicates on-time readings. A correction with different values counts as a new reading.

    Each batch is deduplicated before any shuffle, then anti-joined against the existing output in the same time
    partitions. The job therefore keeps no state beyond its output, and reads only the most recent hours of it.
    """

    name = "unique_readings"
    input_columns = ("idelem", "fecha_hora", *MEASURES, "fetched_at")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "idelem bigint, fecha_hora timestamp_ntz, " + ", ".join(
            f"{name} double" for name in MEASURES
        )
        self.passed_on = VersionedTable(
            spark, f"{output_dir}/unique_readings", schema, time_partition("fecha_hora")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.filter(is_on_time() & col("idelem").isNotNull())
        return valid_df.select(self.passed_on.schema.names).writeStream.foreachBatch(
            self._pass_on
        )

    def _pass_on(self, readings: DataFrame, batch_id: int) -> None:
        with cached(readings.distinct()) as distinct_df:
            existing_df = self.passed_on.read(
                self.passed_on.partitions_of(distinct_df)
            ).select(struct("*").alias("seen"))
            new_df = distinct_df.join(
                existing_df, struct(*distinct_df.columns) == col("seen"), "left_anti"
            )
            self.passed_on.append(new_df, batch_id)

    def result(self) -> DataFrame:
        return self.passed_on.read()


class FileConversion(StreamJob):
    """Converts downloads as they land. Each batch writes only its own ledger rows and download counts.

    A batch replayed after a restart uses the ledger to identify files that were already converted.
    """

    name = "conversion"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.converter = Converter(spark, output_dir)
        self.download_counts = VersionedTable(
            spark, f"{output_dir}/download_counts", "url string, n_downloads bigint"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._convert)

    @scratch_scope()
    def _convert(self, downloads: DataFrame, batch_id: int) -> None:
        if "path" in downloads.columns:
            # Materialize to avoid repeating the file lookups each time the batch is used.
            downloads = materialize(downloads, "landed")
        counts_df = downloads.groupBy("url").agg(count("*").alias("n_downloads"))
        run_concurrently(
            self.spark,
            lambda: self.converter.update(downloads),
            lambda: self.download_counts.append(
                counts_df, batch_id, lambda df: sum_by(df, "url")
            ),
        )

    def result(self) -> DataFrame:
        return self.converter.ledger.read().join(
            sum_by(self.download_counts.read(), "url"), "url"
        )
