"""Queries for lists, charts and maps of recent readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.plans.history import PARSED_HISTORY_SQL
from aforo.sinks.catalog import temporary_views
from aforo.sources.tables import HISTORY, POINTS, READINGS
from aforo.storage import unique_name
from aforo.traffic import maps, recent
from aforo.traffic.history import with_ts
from aforo.traffic.views import enriched

RECENT_READINGS_SQL = """(
    SELECT * FROM traffic_readings
    WHERE fecha_hora >= (SELECT max(fetched_at) FROM traffic_readings) - to_minutes({})
)"""

LATEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha_hora DESC, idelem, intensidad, ocupacion, nivel_servicio)::INT AS row_no,
       fecha_hora, idelem, intensidad, ocupacion, nivel_servicio
FROM {RECENT_READINGS_SQL.format(30)} QUALIFY row_no <= 50
"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest readings from the last 30 minutes.

    As in all queries on recent readings, the window is relative to the latest fetch time rather than the
    wall clock, so results are reproducible.
    """
    return recent.newest_readings(READINGS.load(spark, data_dir))


LATEST_ENRICHED_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha_hora DESC, idelem, intensidad, ocupacion, nivel_servicio,
                                   p.descripcion, distrito, barrio)::INT AS row_no,
       fecha_hora, idelem, p.descripcion, distrito, barrio, intensidad, ocupacion, nivel_servicio
FROM {RECENT_READINGS_SQL.format(90)} LEFT JOIN measure_points p ON p.id = idelem QUALIFY row_no <= 100
"""


def latest_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest readings from the last 90 minutes, enriched with point details.

    Unmatched readings have null point columns. Extra rows from duplicate point IDs count toward the limit.
    """
    return recent.newest_with_points(
        READINGS.load(spark, data_dir), POINTS.load(spark, data_dir)
    )


SUBAREA_SUMMARY_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, fecha_hora) AS minuto, subarea,
       avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM {RECENT_READINGS_SQL.format(120)} GROUP BY ALL
"""


def recent_subarea_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last two hours per minute and subarea, newest first.

    Returns the mean intensity and occupancy of the raw readings.
    """
    return recent.subarea_summary(READINGS.load(spark, data_dir))


INTENSITY_SERIES_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, fecha_hora) AS minuto, avg(intensidad) AS intensidad_media
FROM {RECENT_READINGS_SQL.format(120)} GROUP BY ALL
"""


def minute_intensity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's mean intensity per minute over the last two hours.

    Rows are sorted oldest first. Minutes without readings are omitted.
    """
    return recent.intensity_series(READINGS.load(spark, data_dir)).drop("n_rows")


BUSIEST_INSTANTS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg(intensidad) DESC, idelem, fecha_hora)::INT AS row_no,
       idelem, fecha_hora, avg(intensidad) AS intensidad_media
FROM {RECENT_READINGS_SQL.format(60)} GROUP BY idelem, fecha_hora QUALIFY row_no <= 10
"""


def top_point_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (point, timestamp) pairs by mean intensity in the last hour.

    A point may appear more than once. Ties are broken by lowest ID, then earliest timestamp.
    """
    return recent.busiest(
        READINGS.load(spark, data_dir), ["idelem", "fecha_hora"], limit=10
    )


BUSIEST_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg(intensidad) DESC, idelem)::INT AS row_no,
       idelem, avg(intensidad) AS intensidad_media
FROM {RECENT_READINGS_SQL.format(60)} GROUP BY idelem QUALIFY row_no <= 15
"""


def top_points_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 points by mean intensity in the last hour.

    Ties are broken by lowest ID.
    """
    return recent.busiest(READINGS.load(spark, data_dir), ["idelem"], limit=15)


MARKERS_SQL = rf"""
SELECT row_number() OVER (ORDER BY fecha_hora DESC, idelem, intensidad, ocupacion, st_x, st_y,
                                   descripcion)::INT AS row_no,
       fecha_hora, idelem, st_x AS lon, st_y AS lat, intensidad, ocupacion, descripcion,
       if(intensidad IS NULL, NULL, greatest(3, least(10, intensidad / 100))) AS radius,
       printf('<b>idelem:</b> %s<br><b>hora:</b> %s<br><b>intensidad:</b> %s<br>'
              || '<b>ocupación:</b> %s<br><b>punto:</b> %s',
              coalesce(idelem::TEXT, 'NA'), strftime(fecha_hora, '%Y-%m-%d %H:%M:%S'),
              coalesce(regexp_replace(intensidad::TEXT, '\.0$', ''), 'NA'),
              coalesce(regexp_replace(ocupacion::TEXT, '\.0$', ''), 'NA'), descripcion) AS popup
FROM {RECENT_READINGS_SQL.format(30)} WHERE st_x IS NOT NULL AND st_y IS NOT NULL QUALIFY row_no <= 1000
"""


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build live map markers for the 1,000 latest readings with coordinates from the last 30 minutes.

    Each marker has a radius scaled by intensity and an HTML popup. ``lon`` and ``lat`` are the feed's
    original coordinates, without reprojection.
    """
    return maps.markers(READINGS.load(spark, data_dir))


FALLBACK_SERIES_SQL = f"""
SELECT source_name, date_trunc('minute', ts) AS minuto, time_column, count(*) AS n_rows,
       avg(intensidad) FILTER (NOT isnan(intensidad)) AS intensidad_media
FROM (
    SELECT 'history' AS source_name, 'ts' AS time_column, ts, intensidad FROM ({PARSED_HISTORY_SQL})
    QUALIFY ts >= max(ts) OVER () - INTERVAL 2 HOURS
    UNION ALL
    SELECT 'enriched', 'fecha_hora', fecha_hora, intensidad
    FROM {RECENT_READINGS_SQL.format(120)} LEFT JOIN measure_points ON id = idelem
) GROUP BY ALL
"""


def source_fallback_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intensity series twice: with only the history view, then with the enriched view available.

    The source and time column are resolved from the available views, so the chart works before the live
    feed is first loaded.
    """
    # Use unique names so that views published earlier in the session do not affect the result.
    view_names = {
        source: f"{source}_{unique_name()}" for source in ("enriched", "history")
    }

    def build_series() -> DataFrame:
        source = recent.resolve_source(spark, list(view_names.values()))
        return recent.intensity_series(source.rows).select(
            lit(source.name.partition("_")[0]).alias("source_name"),
            "minuto",
            lit(source.time_column).alias("time_column"),
            "n_rows",
            "intensidad_media",
        )

    with temporary_views(
        {view_names["history"]: with_ts(HISTORY.load(spark, data_dir))}
    ):
        history_series = build_series()
        enriched_df = enriched(
            READINGS.load(spark, data_dir), POINTS.load(spark, data_dir)
        )
        with temporary_views({view_names["enriched"]: enriched_df}):
            return history_series.unionByName(build_series())
