"""Refresh the dashboard panels from a single source, as of the same timestamp."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aforo.errors import MissingInputError
from aforo.operators.columns import create_empty_df
from aforo.sinks.catalog import open_table
from aforo.sinks.time_ordered import minute_column
from aforo.traffic import maps, recent
from aforo.traffic.feed import READINGS_TABLE
from aforo.traffic.history import HISTORY_TABLE
from aforo.traffic.points import POINTS_TABLE
from aforo.traffic.views import ENRICHED_VIEW, history_as_readings

# Each builder takes the source DataFrame, and optionally ``window_minutes`` and ``now``.
_SOURCE_AGNOSTIC_PANELS: dict[str, Callable[..., DataFrame]] = {
    "latest_readings": recent.newest_readings,
    "recent_subarea_summary": recent.subarea_summary,
    "top_point_instants": partial(
        recent.busiest, keys=["idelem", "fecha_hora"], limit=10
    ),
    "minute_intensity_series": recent.intensity_series,
    "top_points_last_hour": partial(recent.busiest, keys=["idelem"], limit=15),
    "map_markers": maps.markers,
}
_ENRICHED_PANEL = "latest_enriched_readings"
PANELS = (*_SOURCE_AGNOSTIC_PANELS, _ENRICHED_PANEL)

_UNIFIED_SCHEMA = (
    "source_name string, panel string, row_no int, instante timestamp_ntz, subarea string, idelem bigint, "
    "intensidad double, ocupacion double, nivel_servicio double, descripcion string, distrito string, barrio string, "
    "lon double, lat double, radius double, popup string"
)
_UNIFIED_COLUMN_NAMES = {
    "fecha_hora": "instante",
    "minuto": "instante",
    "intensidad_media": "intensidad",
    "ocupacion_media": "ocupacion",
}


@dataclass(frozen=True)
class DashboardSnapshot:
    """One DataFrame per panel, computed from either the 'enriched' or the 'history' source."""

    source_name: str
    panels: dict[str, DataFrame]

    def as_one_table(self, spark: SparkSession) -> DataFrame:
        """Union all panels into a common schema, filling missing columns with nulls."""
        unified_df = create_empty_df(spark, _UNIFIED_SCHEMA)
        columns = unified_df.columns
        for name, panel_df in self.panels.items():
            labelled_df = panel_df.withColumns(
                {"source_name": lit(self.source_name), "panel": lit(name)}
            )
            unified_df = unified_df.unionByName(
                labelled_df.withColumnsRenamed(_UNIFIED_COLUMN_NAMES),
                allowMissingColumns=True,
            )
        return unified_df.select(columns)


def refresh(
    spark: SparkSession,
    panels: Sequence[str] = PANELS,
    now: datetime | None = None,
    window_minutes: Mapping[str, int] | None = None,
    name_prefix: str = "",
) -> DashboardSnapshot:
    """Build the panels from the enriched view, falling back to the history table if the view does not exist.

    Table and view names are prefixed with ``name_prefix``, such as a database name followed by a dot.

    ``now`` defaults to the source's latest timestamp, and ``window_minutes`` overrides the default window per panel. The
    history table has no coordinates or point metadata, so it produces no markers and no enriched readings panel. Raises
    :class:`MissingInputError` if the source or its time column is missing, or if a panel name is unknown.
    """
    window_minutes = window_minutes or {}
    if unknown_panels := {*panels, *window_minutes} - set(PANELS):
        raise MissingInputError(
            f"there is no panel named {min(unknown_panels)}; choose from {', '.join(PANELS)}"
        )
    source = recent.resolve_source(
        spark, [name_prefix + name for name in (ENRICHED_VIEW, HISTORY_TABLE)]
    )
    is_enriched = source.name == name_prefix + ENRICHED_VIEW
    readings = (
        source.rows if source.time_column == "fecha_hora" else _as_readings(source.rows)
    )
    builders = {
        name: partial(builder, readings)
        for name, builder in _SOURCE_AGNOSTIC_PANELS.items()
    }
    if is_enriched and _ENRICHED_PANEL in panels:
        tables = (
            open_table(spark, name_prefix + name)
            for name in (READINGS_TABLE, POINTS_TABLE)
        )
        builders[_ENRICHED_PANEL] = partial(recent.newest_with_points, *tables)
    for name in window_minutes.keys() & builders.keys():
        builders[name] = partial(builders[name], window_minutes=window_minutes[name])
    now = now or recent.get_latest_timestamp(readings)
    return DashboardSnapshot(
        "enriched" if is_enriched else "history",
        {name: builders[name](now=now) for name in panels if name in builders},
    )


def _as_readings(history: DataFrame) -> DataFrame:
    """Convert history to the readings schema, renaming any minute column so window filters keep their data skipping."""
    minute_cols = [
        col(name).alias(minute_column("fecha_hora"))
        for name in history.columns
        if name == minute_column("ts")
    ]
    return history_as_readings(
        history, lit(None).cast("string").alias("descripcion"), *minute_cols
    )
