"""Real-time pipeline from raw files to queryable views."""

import logging

from pyspark.sql import DataFrame, SparkSession

from aforo.errors import EmptyInputError
from aforo.sinks.catalog import qualify_name
from aforo.sources.landing import read_raw
from aforo.sources.tables import POINT_FILES, SNAPSHOTS
from aforo.traffic.feed import READINGS_TABLE, ingest_feed
from aforo.traffic.points import POINTS_TABLE, ingest_points, publish_stored_points
from aforo.traffic.views import ENRICHED_VIEW, publish_views

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def run_live_flow(
    spark: SparkSession,
    feed_location: str,
    points_location: str,
    output_dir: str,
    source_timezone: str = "UTC",
    database: str | None = None,
) -> DataFrame:
    """Ingest the feed and the current point lists, publish both views, and query the enriched view.

    Each location is a landing folder or a Parquet table of payloads. Reruns are idempotent and
    overwrite all output. If the lists yield no points, the previously loaded points are retained.
    """
    snapshots = read_raw(spark, SNAPSHOTS, feed_location)
    point_lists = read_raw(spark, POINT_FILES, points_location)
    ingest_feed(
        snapshots, output_dir, qualify_name(database, READINGS_TABLE), source_timezone
    )
    try:
        ingest_points(
            point_lists,
            output_dir,
            qualify_name(database, POINTS_TABLE),
            current_only=True,
        )
    except EmptyInputError as exc:
        log.warning("The points stay as they were: %s", exc)
        publish_stored_points(spark, output_dir, qualify_name(database, POINTS_TABLE))
    publish_views(spark, database)
    result_df = spark.table(qualify_name(database, ENRICHED_VIEW)).select(
        "snapshot_id",
        "pm_no",
        "fecha_hora",
        "idelem",
        "desc_punto",
        "intensidad",
        "ocupacion",
        "nivel_servicio",
    )
    preview = [result_df.columns, *result_df.take(PREVIEW_ROWS)]
    log.info(
        "Preview of %s:\n%s",
        ENRICHED_VIEW,
        "\n".join(" | ".join(map(str, row)) for row in preview),
    )
    return result_df
