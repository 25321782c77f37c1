"""Export measurement points as spatial data. Point lists have no coordinates, so these come from the readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aforo.functions.geo import utm_to_lon_lat
from aforo.operators.latest import max_per_key
from aforo.sinks.geo import write_point_layers
from aforo.traffic.points import POINT_ATTRIBUTES


def resolve_point_positions(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per id in ``points`` with its most frequently reported position, or null if it has none."""
    by_position = readings.dropna(subset=["idelem", "st_x", "st_y"]).groupBy(
        col("idelem").alias("id"), "st_x", "st_y"
    )
    positions = max_per_key(
        by_position.count(), ["id"], ["count", "st_x", "st_y"]
    ).drop("count")
    unique_points = max_per_key(
        points.filter(col("id").isNotNull()), ["id"], POINT_ATTRIBUTES
    )
    return unique_points.join(positions, "id", "left")


def export_points(
    readings: DataFrame, points: DataFrame, output_dir: str, utm_zone: int | None = None
) -> DataFrame:
    """Write a new version of the points as GeoJSON and GeoParquet, and return the rows read back from it.

    If the coordinates are in a northern UTM zone, pass ``utm_zone`` to convert them to longitude and latitude, as
    web maps expect. Otherwise they are written unchanged, in metres, with the CRS marked as unknown.
    """
    x, y = col("st_x"), col("st_y")
    if utm_zone is not None:
        x, y = utm_to_lon_lat(x, y, utm_zone)
    point_positions = resolve_point_positions(readings, points)
    return write_point_layers(
        point_positions,
        "id",
        x,
        y,
        output_dir,
        "points",
        is_lon_lat=utm_zone is not None,
    )
