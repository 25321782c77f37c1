"""Map datasets: individual markers for the live view, and grid aggregates for maps too large for markers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    lit,
    substring_index,
)

from aforo.functions.numbers import clamp, null_if_negative, format_decimal
from aforo.functions.text import null_to_empty
from aforo.functions.times import floor_time
from aforo.operators.columns import first_existing_column
from aforo.traffic.recent import get_latest_rows

# Candidate column names for each coordinate, in order of preference.
X_COLUMNS = ("st_x", "lon", "long", "longitude")
Y_COLUMNS = ("st_y", "lat", "latitude")


def marker_radius(intensity: Column) -> Column:
    """Return the marker radius: one pixel per 100 vehicles per hour, clamped to between 3 and 10."""
    return clamp(intensity / 100, 3.0, 10.0)


def markers(
    readings: DataFrame,
    window_minutes: int = 30,
    limit: int = 1000,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest readings that have coordinates, with their marker radius and popup text."""
    x, y = (
        col(first_existing_column(readings, names)) for names in (X_COLUMNS, Y_COLUMNS)
    )

    def select_marker_rows(df: DataFrame) -> DataFrame:
        description = null_to_empty("descripcion").alias("descripcion")
        return df.filter(x.isNotNull() & y.isNotNull()).select(
            "fecha_hora",
            "idelem",
            x.alias("lon"),
            y.alias("lat"),
            "intensidad",
            "ocupacion",
            description,
        )

    tie_breakers = ["idelem", "intensidad", "ocupacion", "lon", "lat", "descripcion"]
    latest = get_latest_rows(
        readings, select_marker_rows, tie_breakers, window_minutes, limit, now
    )
    return latest.withColumns(
        {"radius": marker_radius(col("intensidad")), "popup": _popup_html()}
    )


def _popup_html() -> Column:
    # Map each popup label to its display value.
    fields = {
        "idelem": col("idelem").cast("string"),
        "hora": substring_index(col("fecha_hora").cast("string"), ".", 1),
        "intensidad": format_decimal(col("intensidad")),
        "ocupación": format_decimal(col("ocupacion")),
        "punto": col("descripcion"),
    }
    return concat_ws(
        "<br>",
        *(
            concat(lit(f"<b>{label}:</b> "), coalesce(text, lit("NA")))
            for label, text in fields.items()
        ),
    )


def aggregate_intensity_by_grid(
    readings: DataFrame, cell_metres: float = 500
) -> DataFrame:
    """Return the reading count, distinct point count and mean intensity per hour and square grid cell."""
    cells = readings.dropna(subset=["fecha_hora", "st_x", "st_y"]).groupBy(
        floor_time("fecha_hora", 60).alias("hora"),
        floor(col("st_x") / cell_metres).alias("cell_x"),
        floor(col("st_y") / cell_metres).alias("cell_y"),
    )
    return cells.agg(
        count("*").alias("n_readings"),
        count_distinct("idelem").alias("n_points"),
        avg(null_if_negative(col("intensidad"))).alias("intensidad_media"),
    ).withColumn("radius", marker_radius(col("intensidad_media")))
