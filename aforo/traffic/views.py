"""Traffic views for SQL users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from aforo.functions.numbers import nan_to_null
from aforo.functions.text import null_to_empty
from aforo.functions.times import floor_time
from aforo.operators.columns import require_columns
from aforo.sinks.catalog import publish_permanent_view, qualify_name
from aforo.traffic.feed import READINGS_TABLE
from aforo.traffic.history import with_ts
from aforo.traffic.points import POINTS_TABLE

ENRICHED_VIEW = "traffic_enriched"
SUMMARY_VIEW = "traffic_summary"
UNIFIED_VIEW = "traffic_unified"

_UNIFIED_COLUMNS = (
    "source_name fecha_hora idelem intensidad ocupacion carga velocidad nivel_servicio error subarea "
    "tipo_elem st_x st_y"
).split()

# The catalog stores views as SQL text, so these queries mirror :func:`enriched` and :func:`minute_summary`.
_ENRICHED_VIEW_SQL = """
SELECT r.*, p.descripcion AS desc_punto, p.cod_cent, p.distrito, p.barrio
FROM {readings} r LEFT JOIN {points} p ON p.id = r.idelem
"""
_SUMMARY_VIEW_SQL = """
SELECT fecha_hora - make_dt_interval(0, 0, 0, extract(SECOND FROM fecha_hora)) AS minuto, subarea, nivel_servicio,
       avg(intensidad) AS intensidad_media, avg(ocupacion) AS ocupacion_media
FROM {readings} GROUP BY ALL
"""


def publish_views(spark: SparkSession, database: str | None = None) -> None:
    """Create or replace the enriched and summary views, visible to all sessions that share the catalog.

    The views are not materialized, so they reflect every reload. A session that was reading them during a reload
    must run ``REFRESH TABLE`` on the reloaded table, because Spark caches its file listing.
    """
    tables = {
        "readings": qualify_name(database, READINGS_TABLE),
        "points": qualify_name(database, POINTS_TABLE),
    }
    publish_permanent_view(
        spark, qualify_name(database, ENRICHED_VIEW), _ENRICHED_VIEW_SQL, tables
    )
    publish_permanent_view(
        spark, qualify_name(database, SUMMARY_VIEW), _SUMMARY_VIEW_SQL, tables
    )


def enriched(
    readings: DataFrame, points: DataFrame, point_key: str = "id"
) -> DataFrame:
    """Left join readings to their point attributes. All readings are kept; duplicate point ids cause join fan-out.

    Evaluation is lazy. Each query broadcasts the points if they fit within the session's broadcast
    threshold, and otherwise relies on adaptive query execution to handle skewed ids.
    """
    require_columns(readings, ["idelem"], "the readings table")
    require_columns(
        points,
        [point_key, "descripcion", "cod_cent", "distrito", "barrio"],
        "the points table",
    )
    point_attributes = points.select(
        col(point_key).alias("idelem"),
        col("descripcion").alias("desc_punto"),
        "cod_cent",
        "distrito",
        "barrio",
    )
    return readings.join(point_attributes, "idelem", "left").select(
        *readings.columns, *point_attributes.columns[1:]
    )


def mean_reading_aggs() -> list[Column]:
    """Return aggregate expressions for mean intensity and mean occupancy."""
    return [
        avg("intensidad").alias("intensidad_media"),
        avg("ocupacion").alias("ocupacion_media"),
    ]


def minute_summary(readings: DataFrame) -> DataFrame:
    """Compute mean intensity and occupancy per minute, subarea and service level, without cleaning the readings."""
    minute = floor_time("fecha_hora", 1).alias("minuto")
    return readings.groupBy(minute, "subarea", "nivel_servicio").agg(
        *mean_reading_aggs()
    )


def compute_hourly_control_totals(
    spark: SparkSession, database: str | None = None
) -> DataFrame:
    """Compute hourly control totals for both published views, reading them from the catalog as a SQL user would."""
    for table in (READINGS_TABLE, POINTS_TABLE):
        spark.catalog.refreshTable(qualify_name(database, table))
    enriched_df, summary_df = (
        spark.table(qualify_name(database, name))
        for name in (ENRICHED_VIEW, SUMMARY_VIEW)
    )
    enriched_totals = enriched_df.groupBy(
        floor_time("fecha_hora", 60).alias("hora")
    ).agg(
        count("*").alias("n_enriched"),
        count("distrito").alias("n_with_district"),
        avg("intensidad").alias("intensidad_media"),
    )
    summary_totals = summary_df.groupBy(floor_time("minuto", 60).alias("hour")).agg(
        count("*").alias("n_summary")
    )
    return enriched_totals.join(
        summary_totals, col("hora").eqNullSafe(col("hour"))
    ).drop("hour")


def history_as_readings(history: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map history rows to the feed's column names and append ``extra_cols``. Missing columns are filled with null."""
    timestamped_df = history if "ts" in history.columns else with_ts(history)
    return timestamped_df.select(
        col("ts").alias("fecha_hora"),
        col("id").alias("idelem"),
        *(
            nan_to_null(name).alias(name)
            for name in ("intensidad", "ocupacion", "carga")
        ),
        nan_to_null("vmed").alias("velocidad"),
        null_to_empty("error").alias("error"),
        "tipo_elem",
        lit(None).cast("string").alias("subarea"),
        *(
            lit(None).cast("double").alias(name)
            for name in ("nivel_servicio", "st_x", "st_y")
        ),
        *extra_cols,
    )


def union_readings_and_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Union live readings and history under a common schema, with ``source_name`` identifying each row's source."""
    live_df = readings.withColumns(
        {"source_name": lit("feed"), "tipo_elem": lit(None).cast("string")}
    )
    historical_df = history_as_readings(history).withColumn(
        "source_name", lit("history")
    )
    return live_df.select(_UNIFIED_COLUMNS).unionByName(historical_df)
