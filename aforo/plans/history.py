"""Queries that load, store and aggregate the 15-minute traffic history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aforo.functions.times import time_literal
from aforo.sinks.catalog import publish_view
from aforo.sinks.time_ordered import profile_columns
from aforo.sources.tables import ARCHIVES, HISTORY, READINGS
from aforo.storage import scratch_folder, scratch_scope, temporary_folder
from aforo.traffic import history, history_load, views

# Default cutoff for the first run in history_backfill_resume.
BACKFILL_CUTOFF = datetime(2025, 2, 15)


def history_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly archives into one typed table, partitioned by month and sorted by time.

    The latest loadable archive is used for each zone and month. Its first CSV is read; records with too many
    fields are dropped, and unparseable values become null.
    """
    history_df = history_load.load_months(
        ARCHIVES.load(spark, data_dir), scratch_folder(spark, "history")
    )
    return history_df.select(
        "archive_id", "record_no", "zone_id", "archive_month", *HISTORY.columns, "ts"
    )


def history_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's load status, source entry and content summary.

    Superseded versions are included. The counts and the time range show whether a month is complete.
    """
    return history_load.load_report(ARCHIVES.load(spark, data_dir))


def history_backfill_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Backfill archives fetched before ``stopped_at``, then resume with all archives and report on the second run.

    ``action`` indicates whether each zone and month was kept without extraction, added, replaced by a newer
    version, or is still missing.
    """
    archives = ARCHIVES.load(spark, data_dir)
    output_dir = scratch_folder(spark, "history")
    history_load.Backfill(spark, output_dir).run(
        archives.filter(col("fetched_at") < time_literal(stopped_at))
    )
    return history_load.Backfill(spark, output_dir).run(archives)


PARSED_HISTORY_SQL = r"""
SELECT *, if(regexp_matches(trim(fecha), '^\d{4}[-/]|^\d\d?/\d\d?/\d{4}'),
             try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y/%m/%d %H:%M:%S',
                                        '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y']), NULL) AS ts
FROM traffic_history
"""
VALID_COUNTS_SQL = f"""
SELECT id, ts, intensidad FROM ({PARSED_HISTORY_SQL})
WHERE id IS NOT NULL AND ts IS NOT NULL AND isfinite(intensidad) AND intensidad >= 0
"""


def history_parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a timestamp to every history row, parsed from any of the five supported formats.

    Ambiguous dates are parsed day-first. An unsupported format or invalid timestamp produces a null ``ts``;
    no rows are dropped.
    """
    return history.with_ts(HISTORY.load(spark, data_dir))


TABLE_PROFILE_SQL = f"SELECT count(*) AS n_rows, min(ts) AS ts_min, max(ts) AS ts_max FROM ({PARSED_HISTORY_SQL})"


def history_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's row count and minimum and maximum timestamps as a sanity check.

    The count includes rows with unparseable timestamps.
    """
    return history_parse_times(spark, data_dir).agg(*profile_columns("ts"))


DAILY_PROFILE_SQL = f"""
SELECT ts::DATE AS dia, count(*) AS n_rows, min(ts) AS ts_min, max(ts) AS ts_max
FROM ({PARSED_HISTORY_SQL}) GROUP BY ALL
"""


def history_time_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history as a table, rewrite it clustered by time, and profile the result by day.

    Files in the clustered table cover non-overlapping time ranges, so a query over a few days reads only a
    few files.
    """
    with scratch_scope():
        history.store_history(
            HISTORY.load(spark, data_dir), str(temporary_folder(spark, "unordered"))
        )
        return history.compute_daily_time_profile(
            history.cluster_by_time(spark, scratch_folder(spark, "history"))
        )


EXPORTED_SUMMARY_SQL = """
SELECT fecha, id, avg(intensidad) FILTER (NOT isnan(intensidad)) AS intensidad_media,
       avg(ocupacion) FILTER (NOT isnan(ocupacion)) AS ocupacion_media
FROM traffic_history GROUP BY ALL
"""


def history_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the means per raw timestamp and point as Parquet and CSV.

    The timestamp remains an unparsed string, and both exports are sorted by it in descending order.
    NaN is treated as missing.
    """
    return history.export_summary(
        HISTORY.load(spark, data_dir), scratch_folder(spark, "export")
    )


DAILY_SUMMARY_SQL = f"""
SELECT id, ts::DATE AS dia, count(*) AS n_rows, avg(counted) AS intensidad_media,
       avg(ocupacion) FILTER (NOT isnan(ocupacion)) AS ocupacion_media, max(counted) AS intensidad_max,
       first(ts ORDER BY counted DESC, ts) FILTER (counted IS NOT NULL) AS peak_time
FROM (SELECT *, if(isnan(intensidad), NULL, intensidad) AS counted FROM ({PARSED_HISTORY_SQL}))
WHERE ts IS NOT NULL GROUP BY ALL
"""


def history_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history per point and day, including the daily peak.

    Timestamps are parsed first, so their source format does not affect grouping. NaN is treated as missing.
    """
    return history.compute_daily_summary(HISTORY.load(spark, data_dir))


COMPLETENESS_SQL = f"""
WITH covered AS (
    SELECT DISTINCT id, ts::DATE AS dia, hour(ts) * 4 + minute(ts) // 15 AS slot FROM ({VALID_COUNTS_SQL})
), days AS (
    SELECT id, unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY))::DATE AS dia FROM covered GROUP BY id
), gaps AS (
    SELECT id, dia, slot - lag(slot) OVER (PARTITION BY id, dia ORDER BY slot) - 1 AS gap
    FROM (FROM covered UNION ALL SELECT id, dia, unnest([-1, 96]) FROM days)
)
SELECT id, dia, (count(*) - 2)::INT AS n_slots, max(gap)::INT AS longest_gap, (count(*) - 2) / 96 AS coverage
FROM gaps GROUP BY id, dia
"""


def history_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the history per point and day.

    Returns the fraction of the day's 96 15-minute slots that have a valid count, and the longest gap.
    Days with no valid counts are included.
    """
    return history.compute_completeness(HISTORY.load(spark, data_dir))


UNIFIED_SQL = f"""
SELECT 'feed' AS source_name, fecha_hora, idelem, intensidad, ocupacion, carga, velocidad, nivel_servicio,
       error, subarea, NULL AS tipo_elem, st_x, st_y
FROM traffic_readings
UNION ALL
SELECT 'history', ts, id, if(isnan(intensidad), NULL, intensidad), if(isnan(ocupacion), NULL, ocupacion),
       if(isnan(carga), NULL, carga), if(isnan(vmed), NULL, vmed), NULL, coalesce(error, ''), NULL, tipo_elem,
       NULL, NULL
FROM ({PARSED_HISTORY_SQL})
"""


def traffic_unified_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the union of live readings and history with a common schema.

    The ``traffic_unified`` view lets one query cover both sources. Columns missing from a source are null, and
    no rows are merged or dropped.
    """
    unified_df = views.union_readings_and_history(
        READINGS.load(spark, data_dir), HISTORY.load(spark, data_dir)
    )
    return publish_view(unified_df, views.UNIFIED_VIEW)


RESAMPLED_SERIES_SQL = f"""
WITH measured AS (
    SELECT id, time_bucket(INTERVAL 15 MINUTES, ts) AS slot, avg(intensidad) AS mean, count(*) AS n_rows
    FROM ({VALID_COUNTS_SQL}) GROUP BY ALL
), grid AS (
    SELECT id, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTES)) AS slot FROM measured GROUP BY id
), placed AS (
    SELECT g.id, g.slot, a.mean AS before, b.mean AS after, a.n_rows,
           date_diff('minute', a.slot, g.slot) // 15 AS step, date_diff('minute', a.slot, b.slot) // 15 AS n_steps
    FROM grid g
    ASOF JOIN measured a ON a.id = g.id AND g.slot >= a.slot
    ASOF JOIN measured b ON b.id = g.id AND g.slot <= b.slot
)
SELECT id, slot,
       CASE WHEN step = 0 THEN before WHEN n_steps <= 5 THEN before + (after - before) * step / n_steps END
           AS intensidad,
       CASE WHEN step = 0 THEN 'measured' WHEN n_steps <= 5 THEN 'filled' ELSE 'missing' END AS origin,
       if(step = 0, n_rows, 0) AS n_rows, if(step = 0, 0, n_steps - 1) AS gap_slots
FROM placed
"""


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to a regular 15-minute time series per point, for use in models and charts.

    Gaps of up to an hour are linearly interpolated and longer ones remain null; ``origin`` indicates which values
    were measured.
    """
    return history.resample_intensity(HISTORY.load(spark, data_dir))
