"""Ingestion jobs for raw feed snapshots, and data quality reports on the ingested data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, to_date, when

from aforo.errors import EmptyInputError
from aforo.sinks.catalog import publish_table
from aforo.sinks.formats import PARQUET
from aforo.sinks.reloads import resolve_load_folder, reloading
from aforo.sinks.time_ordered import day_column, with_minute, write_by_day
from aforo.sources.content import fingerprints, http_failed
from aforo.sources.feed_xml import (
    SNAPSHOT_COLUMNS,
    feed_readings,
    extract_raw_fields,
    typed_fields,
)
from aforo.traffic.quality import build_check_report

log = logging.getLogger(__name__)

READINGS_TABLE = "feed_readings"
READINGS_FOLDER = "readings"

# Parquet readers ignore files whose name starts with an underscore.
_LATEST_FETCH_FILE = "_newest_fetch"


def ingest_feed(
    snapshots: DataFrame,
    output_dir: str,
    table_name: str = READINGS_TABLE,
    source_zone: str = "UTC",
) -> DataFrame:
    """Parse the snapshots in a single pass and write the result with :func:`store_readings`."""
    return store_readings(feed_readings(snapshots, source_zone), output_dir, table_name)


def store_readings(
    readings: DataFrame, output_dir: str, table_name: str = READINGS_TABLE
) -> DataFrame:
    """Overwrite the ``readings`` folder, partitioned by day, and publish it as a table.

    The previous load is preserved if this one fails. Raises :class:`EmptyInputError` if there are no readings, so
    that a feed outage cannot empty the table.
    """
    spark = readings.sparkSession
    observation = Observation()
    max_time_aggs = [
        F.max(name).cast("string").alias(name) for name in ("fecha_hora", "fetched_at")
    ]
    with reloading(spark, output_dir, READINGS_FOLDER) as folder:
        write_by_day(
            readings.observe(observation, F.count("*").alias("n_rows"), *max_time_aggs),
            "fecha_hora",
            str(folder),
        )
        metrics = observation.get
        if not metrics.get("n_rows"):
            raise EmptyInputError("no snapshot holds a reading")
        (folder / _LATEST_FETCH_FILE).create_text(metrics["fetched_at"])
    log.info(
        "Loaded %d readings into %s; the newest is from %s",
        metrics["n_rows"],
        table_name,
        metrics["fecha_hora"],
    )
    partition_column = day_column("fecha_hora")
    schema = (
        with_minute(readings, "fecha_hora")
        .withColumn(partition_column, to_date("fecha_hora"))
        .schema
    )
    return publish_table(
        spark, table_name, f"{output_dir}/{READINGS_FOLDER}", schema, partition_column
    )


def newest_fetch(spark: SparkSession, output_dir: str) -> datetime | None:
    """Return the latest ``fetched_at`` recorded when the readings were loaded, or None if none was recorded."""
    marker_file = (
        resolve_load_folder(spark, output_dir, READINGS_FOLDER) / _LATEST_FETCH_FILE
    )
    return (
        datetime.fromisoformat(marker_file.read_text())
        if marker_file.exists()
        else None
    )


def validate_snapshots(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write the readings to ``checked_readings``, then run the data quality checks on them per snapshot."""
    written = PARQUET.write(feed_readings(snapshots), output_dir, "checked_readings")
    return build_check_report(written, groups=snapshots.select("snapshot_id")).drop(
        "column_name"
    )


def write_ingest_report(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write and return each snapshot's outcome, reading count and latest timestamp."""
    report = (
        extract_raw_fields(snapshots)
        .groupBy("snapshot_id", "zone_id", "outcome")
        .agg(
            F.count("pm_no").alias("n_rows"),
            F.max(typed_fields()["fecha_hora"]).alias("last_time"),
        )
    )
    return PARQUET.write(report, output_dir, "ingest_report")


def find_duplicate_documents(snapshots: DataFrame) -> DataFrame:
    """Return byte-identical documents fetched more than once from a zone, with their first and last fetch times."""
    content_hashes = fingerprints(snapshots.filter(~http_failed()), SNAPSHOT_COLUMNS)
    documents = content_hashes.groupBy("zone_id", "sha256").agg(
        F.min("snapshot_id").alias("snapshot_id"),
        F.count("*").alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return documents.filter(col("n_fetches") > 1)


def audit_fields(snapshots: DataFrame) -> DataFrame:
    """Count parsed, missing and unparseable values per zone and typed field, with the most common invalid value."""
    # Keep the raw text only when parsing fails, so all valid values of a field fall into one group.
    unparsed_columns = {
        name: when(value.isNull(), col(name)) for name, value in typed_fields().items()
    }
    raw_values = (
        extract_raw_fields(snapshots)
        .filter(col("pm_no").isNotNull())
        .withColumns(unparsed_columns)
    )
    fields = array(
        *(
            struct(lit(name).alias("field_name"), col(name).alias("text"))
            for name in unparsed_columns
        )
    )
    counts = (
        raw_values.select("zone_id", inline(fields))
        .groupBy("zone_id", "field_name", "text")
        .count()
    )

    text, count = col("text"), col("count")
    return counts.groupBy("zone_id", "field_name").agg(
        F.sum(when(text.isNull(), count).otherwise(0)).alias("n_read"),
        F.sum(when(text == "", count).otherwise(0)).alias("n_missing"),
        F.sum(when(text != "", count).otherwise(0)).alias("n_unreadable"),
        F.min(when(text != "", struct(-count, text)))["text"].alias("top_bad_text"),
    )
