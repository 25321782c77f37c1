"""Views, data quality checks and audits over the loaded readings."""

from pyspark.sql import DataFrame, SparkSession

from aforo.sinks.catalog import publish_view
from aforo.sources.tables import POINTS, READINGS
from aforo.storage import scratch_folder
from aforo.traffic import exports, geo, points, quality, readings, views

ENRICHED_SQL = """
SELECT r.*, p.descripcion AS desc_punto, p.* EXCLUDE (id, descripcion)
FROM traffic_readings r LEFT JOIN measure_points p ON p.id = r.idelem
"""


def traffic_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``traffic_enriched`` view: readings left-joined to their measurement points.

    Unmatched readings are kept with null point columns. A duplicate point ID duplicates that point's
    readings.
    """
    enriched_df = views.enriched(
        READINGS.load(spark, data_dir), POINTS.load(spark, data_dir)
    )
    return publish_view(enriched_df, views.ENRICHED_VIEW)


MINUTE_SUMMARY_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, fecha_hora) AS minuto, subarea, nivel_servicio,
       avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM traffic_readings GROUP BY ALL
"""


def traffic_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mean intensity and occupancy per minute, subarea and service level.

    The view is ``traffic_summary``. It aggregates the raw readings, including duplicates and fault values.
    """
    return publish_view(
        views.minute_summary(READINGS.load(spark, data_dir)), views.SUMMARY_VIEW
    )


CHECK_REPORT_SQL = """
SELECT *, n_failed = 0 AS passed FROM (
    SELECT 'fecha_hora_not_null' AS check_name, 'fecha_hora' AS column_name, count(*) AS n_rows,
           count(*) - count(fecha_hora) AS n_failed
    FROM traffic_readings
    UNION ALL
    SELECT 'ocupacion_range', 'ocupacion', count(*), count(*) FILTER (ocupacion < 0 OR ocupacion > 100)
    FROM traffic_readings
    UNION ALL
    SELECT 'nivel_servicio_range', 'nivel_servicio', count(*),
           count(*) FILTER (nivel_servicio < 0 OR nivel_servicio > 3)
    FROM traffic_readings
    UNION ALL
    SELECT 'row_count', NULL, count(*), if(count(*) BETWEEN 1 AND 50000, 0, 1) FROM traffic_readings
)
"""


def traffic_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the readings for null timestamps, out-of-range values and a plausible row count.

    Returns one row per check with its failure count. Failed checks do not raise an exception.
    """
    return quality.build_check_report(READINGS.load(spark, data_dir))


QUARANTINE_SQL = """
SELECT snapshot_id, fetched_at, fecha_hora, idelem, intensidad, ocupacion, nivel_servicio,
       if(fecha_hora IS NULL, ['fecha_hora_not_null'], [])
       || if(ocupacion < 0 OR ocupacion > 100, ['ocupacion_range'], [])
       || if(nivel_servicio < 0 OR nivel_servicio > 3, ['nivel_servicio_range'], []) AS failed_checks
FROM traffic_readings WHERE len(failed_checks) > 0
"""


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into accepted and quarantined rows, and return the quarantined rows.

    Both outputs are written with all their columns. ``failed_checks`` lists every check that a row fails.
    """
    rejected = quality.quarantine(
        READINGS.load(spark, data_dir), scratch_folder(spark, "quality")
    )
    return rejected.select(
        "snapshot_id",
        "fetched_at",
        "fecha_hora",
        "idelem",
        *readings.MEASURES,
        "failed_checks",
    )


DEDUPLICATED_SQL = """
SELECT idelem, fecha_hora, intensidad, ocupacion, nivel_servicio, fetched_at,
       min(fetched_at) OVER reading AS first_fetched_at, count(*) OVER reading AS n_deliveries
FROM traffic_readings WHERE idelem IS NOT NULL AND fecha_hora IS NOT NULL
WINDOW reading AS (PARTITION BY idelem, fecha_hora)
QUALIFY row_number() OVER (
    reading ORDER BY fetched_at DESC, intensidad DESC, ocupacion DESC, nivel_servicio DESC) = 1
"""


def readings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping snapshots, keeping the latest delivery per point and timestamp.

    Later deliveries are treated as corrections. Each row also includes the reading's delivery count and
    first fetch time.
    """
    return readings.deduplicate(READINGS.load(spark, data_dir))


DELAY_REPORT_SQL = """
SELECT date_trunc('hour', fetched_at) AS hora, count(*) AS n_rows, count(*) - count(delay) AS n_no_time,
       count(*) FILTER (delay < 0) AS n_ahead, count(*) FILTER (delay BETWEEN 0 AND 1800) AS n_fresh,
       count(*) FILTER (delay > 1800 AND delay <= 7200) AS n_late, count(*) FILTER (delay > 7200) AS n_expired,
       median(delay) AS median_delay_s
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(fecha_hora)) / 1e6 AS delay FROM traffic_readings)
GROUP BY ALL
"""


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of readings per fetch hour.

    Readings over 30 minutes old are excluded from the live lists, and those over two hours old are also
    excluded from the charts. The median delay is exact.
    """
    return readings.delay_report(READINGS.load(spark, data_dir))


STUCK_RUNS_SQL = f"""
SELECT idelem, min(fecha_hora) AS first_time, max(fecha_hora) AS last_time, count(*) AS n_readings, intensidad
FROM (
    SELECT *, row_number() OVER (PARTITION BY idelem ORDER BY fecha_hora)
              - row_number() OVER (PARTITION BY idelem, intensidad ORDER BY fecha_hora) AS run
    FROM ({DEDUPLICATED_SQL}) WHERE intensidad >= 0
)
GROUP BY idelem, intensidad, run HAVING count(*) >= 12
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report the same intensity across consecutive timestamps.

    Twelve or more consecutive equal values (an hour of readings) are treated as a fault. Duplicate
    deliveries count once.
    """
    return readings.stuck_runs(READINGS.load(spark, data_dir))


KEY_AUDIT_SQL = """
SELECT id, CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent'
                WHEN n_listed > 1 THEN 'listed_twice' ELSE 'ok' END AS finding,
       n_readings, n_listed, n_readings * greatest(n_listed - 1, 0) AS n_extra_rows, last_fetched_at
FROM (
    SELECT id, count(fetched_at) AS n_readings, count(*) - count(fetched_at) AS n_listed,
           max(fetched_at) AS last_fetched_at
    FROM (SELECT idelem AS id, fetched_at FROM traffic_readings UNION ALL SELECT id, NULL FROM measure_points)
    WHERE id IS NOT NULL GROUP BY id
)
"""


def point_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join keys for point IDs that are unmatched, duplicated or have no readings.

    The per-ID results explain the nulls and extra rows in the enriched view.
    """
    return points.audit_join_keys(
        READINGS.load(spark, data_dir), POINTS.load(spark, data_dir)
    )


CONTROL_TOTALS_SQL = """
SELECT unnest(['csv', 'jsonl', 'parquet']) AS format, * FROM (
    SELECT date_trunc('hour', fetched_at) AS hora, count(*) AS n_rows, count(*) - count(fecha_hora) AS n_no_time,
           max(fecha_hora) AS last_time, max(fetched_at) AS last_fetched_at,
           count(*) FILTER (subarea = '') AS n_empty_subarea, sum(length(descripcion))::BIGINT AS n_text_chars,
           sum(intensidad) AS sum_intensidad
    FROM traffic_readings GROUP BY ALL
)
"""


def open_formats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as CSV, JSON Lines and Parquet, and return control totals for reconciliation.

    Each export is read back and aggregated per hour. The totals are chosen to detect lost rows, corrupted
    text or timestamps, and empty strings converted to null.
    """
    return exports.export_readings(
        READINGS.load(spark, data_dir), scratch_folder(spark, "export")
    )


def geo_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the points with their coordinates as GeoJSON and GeoParquet.

    Each point uses its most frequently reported position. Each row includes the geometry and references
    the two files that contain it.
    """
    output_dir = scratch_folder(spark, "export")
    return geo.export_points(
        READINGS.load(spark, data_dir), POINTS.load(spark, data_dir), output_dir
    )
