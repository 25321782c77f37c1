"""Ingestion queries for raw feed snapshots and point lists."""

from pyspark.sql import DataFrame, SparkSession

from aforo.sources.feed_xml import FEED_COLUMNS
from aforo.sources.tables import POINT_FILES, READINGS, SNAPSHOTS
from aforo.storage import scratch_folder
from aforo.traffic import feed, points
from aforo.traffic.live_tables import CurrentSnapshots, ReadingStore
from aforo.traffic.readings import MEASURES
from aforo.traffic.realtime import run_live_flow


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML snapshots into one typed table of readings.

    Every ``pm`` element of a well-formed, successfully fetched snapshot produces a row. Missing strings become
    '', and unparseable numbers and timestamps become null.
    """
    readings = feed.ingest_feed(
        SNAPSHOTS.load(spark, data_dir), scratch_folder(spark, "feed")
    )
    return readings.select("snapshot_id", "pm_no", *FEED_COLUMNS)


def feed_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's ingestion status, failure reason and content summary.

    Ingestion silently skips invalid snapshots; this report lists them as 'http_error', 'no_payload',
    'ill_formed' or 'empty'.
    """
    return feed.write_ingest_report(
        SNAPSHOTS.load(spark, data_dir), scratch_folder(spark, "feed")
    )


def feed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null during ingestion, per zone and field.

    Missing and unparseable values are counted separately. The most frequent unparseable value is included to
    help diagnose the cause.
    """
    return feed.audit_fields(SNAPSHOTS.load(spark, data_dir))


REPEATED_DOCUMENTS_SQL = """
SELECT zone_id, sha256(payload) AS sha256, min(snapshot_id) AS snapshot_id, count(*) AS n_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_snapshots WHERE http_status < 400 AND payload IS NOT NULL GROUP BY zone_id, payload HAVING count(*) > 1
"""


def feed_repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones whose feed repeatedly returns an identical document.

    A stale feed still responds and loads successfully, so no other check detects it. ``snapshot_id``
    identifies one copy of the document.
    """
    return feed.find_duplicate_documents(SNAPSHOTS.load(spark, data_dir))


def feed_validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots and run the data quality checks on each.

    Returns four rows per snapshot, computed from the written readings. A snapshot with no readings fails the
    row count check.
    """
    return feed.validate_snapshots(
        SNAPSHOTS.load(spark, data_dir), scratch_folder(spark, "feed")
    )


def feed_replace_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live table with each zone's latest valid snapshot.

    A zone whose latest download failed or is empty keeps its previous readings, so the map always has data
    to display.
    """
    readings = CurrentSnapshots(spark, scratch_folder(spark, "feed")).refresh(
        SNAPSHOTS.load(spark, data_dir)
    )
    return readings.select(
        "zone_id", "snapshot_id", "pm_no", "fecha_hora", "idelem", *MEASURES, "subarea"
    )


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the store with the existing readings, then upsert the new snapshots.

    The latest record is kept for each point and timestamp, so corrections overwrite earlier values. ``origin``
    indicates whether a key was stored, inserted or matched.
    """
    store = ReadingStore(spark, scratch_folder(spark, "feed"))
    store.initialize(READINGS.load(spark, data_dir))
    return store.upsert(SNAPSHOTS.load(spark, data_dir))


def realtime_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time pipeline from raw snapshots and point lists to the enriched view.

    Loads both inputs, publishes both views, logs a preview, and returns each reading enriched with its
    point's description from the current lists.
    """
    snapshots_path = SNAPSHOTS.path_in(data_dir)
    point_lists_path = POINT_FILES.path_in(data_dir)
    return run_live_flow(
        spark, snapshots_path, point_lists_path, scratch_folder(spark, "live")
    )


def points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly point lists into one typed table.

    Columns are matched by header name, regardless of order or delimiter. Codes remain strings to preserve
    leading zeros, and every version of a list is kept.
    """
    return points.ingest_points(
        POINT_FILES.load(spark, data_dir), scratch_folder(spark, "points")
    )


def points_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each point list's ingestion status and its accepted and dropped record counts.

    A list without a key column produces no points, which would otherwise surface only as unmatched
    readings.
    """
    return points.build_point_list_report(POINT_FILES.load(spark, data_dir))


def points_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the points that each monthly list adds, removes or changes.

    The latest version for each month is compared with the zone's previous list. Removed points are reported
    with their previous values.
    """
    return points.compute_monthly_changes(
        points.listed_points(POINT_FILES.load(spark, data_dir))
    )
