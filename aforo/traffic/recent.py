"""Queries over recent time windows, used by lists, charts and the live map."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, desc_nulls_last, lit

from aforo.functions.numbers import nan_to_null
from aforo.functions.times import floor_time, minutes, time_literal
from aforo.operators.columns import first_existing_column, require_columns
from aforo.operators.ranking import top_rows
from aforo.sinks.catalog import open_first_existing_table
from aforo.sinks.time_ordered import filter_time_range
from aforo.storage import materialize
from aforo.traffic.history import HISTORY_TABLE
from aforo.traffic.readings import MEASURES
from aforo.traffic.views import ENRICHED_VIEW, enriched, mean_reading_aggs

# Candidate names for a source's parsed timestamp column, in priority order.
TIME_COLUMNS = ("fecha_hora", "ts")


@dataclass(frozen=True)
class ChartSource:
    """A chart's source table or view and its timestamp column."""

    name: str
    rows: DataFrame
    time_column: str


def resolve_source(
    spark: SparkSession, names: Sequence[str] = (ENRICHED_VIEW, HISTORY_TABLE)
) -> ChartSource:
    """Return the first existing table or view in ``names``, so charts have a fallback before the feed is loaded."""
    name, rows = open_first_existing_table(spark, names)
    return ChartSource(name, rows, first_existing_column(rows, TIME_COLUMNS))


def filter_recent_window(
    rows: DataFrame, window_minutes: int, now: datetime | None = None
) -> DataFrame:
    """Return rows from ``window_minutes`` before ``now`` onwards, including future-dated rows.

    ``now`` defaults to the latest fetch time, or the latest event time if the source has no fetch times. This keeps
    results deterministic and prevents sensor clock skew from shifting the window. It is passed to the plan
    as a literal to enable predicate pushdown.
    """
    window_start = time_literal(now or get_latest_timestamp(rows)) - minutes(
        window_minutes
    )
    return filter_time_range(
        rows, first_existing_column(rows, TIME_COLUMNS), window_start
    )


def get_latest_timestamp(rows: DataFrame) -> datetime | None:
    """Return the latest fetch time, or the latest event time if the source has no fetch times."""
    return rows.agg(_latest(rows)).first()[0]


def ascending_nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for breaking ties."""
    return [col(name).asc_nulls_last() for name in names]


def get_latest_rows(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    tiebreakers: Sequence[str],
    window_minutes: int,
    limit: int,
    now: datetime | None,
) -> DataFrame:
    """Return the latest ``limit`` rows of ``transform(rows)`` in the window, numbered by ``row_no``, in one scan.

    The window's latest rows are a subset of the overall top N. When ``now`` is None, the top-N scan therefore also
    observes the latest timestamp, and the window filter is applied to its result.
    """
    sort_order = [desc("fecha_hora"), *ascending_nulls_last(*tiebreakers)]
    if now is not None:
        return top_rows(
            transform(filter_recent_window(rows, window_minutes, now)),
            limit,
            sort_order,
        )
    observation = Observation()
    latest_df = (
        transform(rows.observe(observation, _latest(rows).cast("string").alias("now")))
        .orderBy(*sort_order)
        .limit(limit)
    )
    candidates = rows.sparkSession.createDataFrame(
        latest_df.toArrow(), latest_df.schema
    ).coalesce(1)
    window_start = lit(observation.get.get("now")).cast("timestamp_ntz") - minutes(
        window_minutes
    )
    return top_rows(
        filter_time_range(candidates, "fecha_hora", window_start), limit, sort_order
    )


def newest_readings(
    readings: DataFrame,
    window_minutes: int = 30,
    limit: int = 50,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest readings, numbered by ``row_no``. Ties are broken by value for a deterministic order."""
    require_columns(readings, ["idelem"], "the readings table")
    tiebreakers = ["idelem", *MEASURES]
    return get_latest_rows(
        readings,
        lambda rows: rows.select("fecha_hora", *tiebreakers),
        tiebreakers,
        window_minutes,
        limit,
        now,
    )


def newest_with_points(
    readings: DataFrame,
    points: DataFrame,
    window_minutes: int = 90,
    limit: int = 100,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest readings enriched with their point's description, district and neighbourhood.

    The left join yields at least one row per reading, so only the first ``limit`` readings need to be joined.
    """
    require_columns(points, ["id"], "the points table")
    latest_df = materialize(
        newest_readings(readings, window_minutes, limit, now), "newest"
    )
    matched_points = points.join(
        broadcast(latest_df.select(col("idelem").alias("id"))), "id", "left_semi"
    )
    enriched_df = enriched(latest_df, matched_points).select(
        "fecha_hora",
        "idelem",
        col("desc_punto").alias("descripcion"),
        "distrito",
        "barrio",
        *MEASURES
    )
    tiebreakers = ascending_nulls_last(
        "idelem", *MEASURES, "descripcion", "distrito", "barrio"
    )
    return top_rows(enriched_df, limit, [desc("fecha_hora"), *tiebreakers])


def subarea_summary(
    readings: DataFrame, window_minutes: int = 120, now: datetime | None = None
) -> DataFrame:
    """Compute mean intensity and occupancy per minute and subarea, newest first."""
    by_minute = filter_recent_window(readings, window_minutes, now).groupBy(
        _minute(readings), "subarea"
    )
    return by_minute.agg(*mean_reading_aggs()).orderBy(desc("minuto"), "subarea")


def intensity_series(
    rows: DataFrame, window_minutes: int = 120, now: datetime | None = None
) -> DataFrame:
    """Compute row count and network-wide mean intensity per minute from readings or history, oldest first."""
    by_minute = filter_recent_window(rows, window_minutes, now).groupBy(_minute(rows))
    return by_minute.agg(count("*").alias("n_rows"), _mean_intensity()).orderBy(
        "minuto"
    )


def busiest(
    readings: DataFrame,
    keys: Sequence[str],
    limit: int,
    window_minutes: int = 60,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top ``limit`` groups by mean intensity."""
    means = (
        filter_recent_window(readings, window_minutes, now)
        .groupBy(*keys)
        .agg(_mean_intensity())
    )
    return top_rows(
        means,
        limit,
        [desc_nulls_last("intensidad_media"), *ascending_nulls_last(*keys)],
    )


def _latest(rows: DataFrame) -> Column:
    return F.max(first_existing_column(rows, ("fetched_at", *TIME_COLUMNS)))


def _minute(rows: DataFrame) -> Column:
    return floor_time(first_existing_column(rows, TIME_COLUMNS), 1).alias("minuto")


def _mean_intensity() -> Column:
    return avg(nan_to_null("intensidad")).alias("intensidad_media")
