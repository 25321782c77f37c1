"""Streaming jobs that replay a stored table in fetch order, in several batches with restarts between them."""

from pyspark.sql import DataFrame, SparkSession

from aforo.plans.places import POINT_DISTRICTS_SQL
from aforo.sources.tables import DOWNLOADS, POINTS, READINGS, SNAPSHOTS
from aforo.storage import scratch_folder
from aforo.streaming.ingest import Deduplication, FeedIngest, FileConversion
from aforo.streaming.monitors import LatestState, PointOutages, QualityLog
from aforo.streaming.summaries import DistrictTraffic, MinuteSummary, TopPoints

ON_TIME_READINGS_SQL = "SELECT * FROM traffic_readings WHERE fecha_hora BETWEEN fetched_at - INTERVAL 2 HOURS AND fetched_at"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's readings exactly once as it lands.

    The output table has the same rows as ``feed_ingest``, plus each row's zone and fetch time.
    """
    return FeedIngest(spark, scratch_folder(spark, "stream")).replay(
        SNAPSHOTS.load(spark, data_dir)
    )


def stream_file_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert downloads as they land and update the ledger.

    Each URL's outcome is determined by its latest download, regardless of arrival order.
    """
    ledger = FileConversion(spark, scratch_folder(spark, "stream")).replay(
        DOWNLOADS.load(spark, data_dir)
    )
    return ledger.select(
        "url",
        "file_id",
        "n_downloads",
        "status",
        "reason",
        "sha256",
        "n_tables",
        "n_rows",
    )


UNIQUE_READINGS_SQL = f"""
SELECT DISTINCT idelem, fecha_hora, intensidad, ocupacion, nivel_servicio FROM ({ON_TIME_READINGS_SQL})
WHERE idelem IS NOT NULL
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that each reading is emitted once.

    A correction with different values is emitted as a new reading. Readings more than two hours old at
    fetch time are rejected.
    """
    return Deduplication(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )


ON_TIME_MINUTE_SUMMARY_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, fecha_hora) AS minuto, subarea, nivel_servicio, count(*) AS n_rows,
       avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM ({ON_TIME_READINGS_SQL}) GROUP BY ALL
"""


def stream_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-minute summary, allowing two hours of lateness.

    Readings that arrive later, are future-dated or have no timestamp are written to a separate table.
    """
    return MinuteSummary(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )


DISTRICT_TRAFFIC_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, fecha_hora) AS window_start, distrito, count(*) AS n_rows,
       count(*) FILTER (nivel_servicio BETWEEN 2 AND 3) AS n_congested,
       avg(intensidad) FILTER (intensidad >= 0) AS intensidad_media
FROM ({ON_TIME_READINGS_SQL}) LEFT JOIN ({POINT_DISTRICTS_SQL}) USING (idelem) GROUP BY ALL
"""


def stream_district_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain traffic metrics per district in 15-minute tumbling windows.

    Counts total and congested on-time readings. Mean intensity excludes fault values.
    """
    job = DistrictTraffic(
        spark, scratch_folder(spark, "stream"), POINTS.load(spark, data_dir)
    )
    return job.replay(READINGS.load(spark, data_dir))


SLIDING_TOP_POINTS_SQL = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY avg(intensidad) DESC, idelem)::INT AS row_no,
       idelem, avg(intensidad) AS intensidad_media
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, fecha_hora) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM ({ON_TIME_READINGS_SQL}) WHERE idelem IS NOT NULL AND intensidad IS NOT NULL
)
GROUP BY window_start, idelem QUALIFY row_no <= 15
"""


def stream_top_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 15 points for each one-hour sliding window.

    Windows slide every 15 minutes. Readings up to two hours late update the rankings of the windows they
    fall in.
    """
    return TopPoints(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )


LATEST_STATE_SQL = """
SELECT idelem, fecha_hora, fetched_at, intensidad, ocupacion, nivel_servicio, st_x, st_y
FROM traffic_readings WHERE idelem IS NOT NULL AND fecha_hora <= fetched_at
QUALIFY row_number() OVER (PARTITION BY idelem ORDER BY fecha_hora DESC, fetched_at DESC, intensidad DESC,
                           ocupacion DESC, nivel_servicio DESC, st_x DESC, st_y DESC) = 1
"""


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each point's latest reading by event time, regardless of arrival order.

    Readings dated after their fetch time are ignored, since clock skew could otherwise block a point's updates.
    """
    return LatestState(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )


QUALITY_LOG_SQL = """
SELECT *, n_no_time + n_bad_ocupacion + n_bad_nivel = 0 AND n_rows <= 50000 AS passed
FROM (
    SELECT snapshot_id, count(*) AS n_rows, count(*) - count(fecha_hora) AS n_no_time,
           count(*) FILTER (ocupacion NOT BETWEEN 0 AND 100) AS n_bad_ocupacion,
           count(*) FILTER (nivel_servicio NOT BETWEEN 0 AND 3) AS n_bad_nivel
    FROM traffic_readings GROUP BY ALL
)
"""


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a log of data quality results per snapshot.

    A snapshot that spans several batches is still validated as a whole.
    """
    return QualityLog(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )


OUTAGES_SQL = f"""
SELECT *, (epoch_us(back_at) - epoch_us(last_seen)) / 1e6 AS silent_s
FROM (
    SELECT idelem, fecha_hora AS last_seen, lead(fecha_hora) OVER (PARTITION BY idelem ORDER BY fecha_hora) AS back_at
    FROM (SELECT DISTINCT idelem, fecha_hora FROM ({ON_TIME_READINGS_SQL}) WHERE idelem IS NOT NULL)
)
WHERE coalesce(back_at, (SELECT max(fetched_at) FROM traffic_readings)) > last_seen + INTERVAL 15 MINUTES
"""


def stream_point_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a point stops reporting for more than 15 minutes, and when it recovers.

    ``back_at`` is null for an ongoing outage. A reading that arrives up to two hours late can shorten or
    cancel an outage.
    """
    return PointOutages(spark, scratch_folder(spark, "stream")).replay(
        READINGS.load(spark, data_dir)
    )
