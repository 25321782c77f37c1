"""Congestion analysis: episodes over time for each point, and spatial clusters of congested points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from aforo.functions.times import floor_time, minutes
from aforo.operators.proximity import proximity_clusters
from aforo.operators.runs import find_constant_runs
from aforo.traffic.quality import LEVEL_RANGE
from aforo.traffic.readings import CONGESTED_LEVEL, READING_KEY, has_key


def find_episodes(readings: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Return each point's continuous congestion episodes, with their length and worst service level."""
    level = col("level")
    levels_df = (
        _filter_valid_levels(readings)
        .groupBy(READING_KEY)
        .agg(F.max("nivel_servicio").alias("level"))
    )
    runs_df = find_constant_runs(
        levels_df,
        *READING_KEY,
        value=level >= CONGESTED_LEVEL,
        level=level,
        wanted=col("value"),
        max_gap=minutes(max_gap_minutes),
    )
    return runs_df.select(
        "idelem",
        "first_time",
        "last_time",
        col("n_rows").alias("n_instants"),
        col("peak").alias("worst_level"),
    )


def find_jams(
    readings: DataFrame, min_mean_level: float = 1.5, radius_metres: float = 300
) -> DataFrame:
    """Cluster each hour's congested points into jams, defined as connected components of neighbouring points."""
    hourly_df = (
        _filter_valid_levels(readings)
        .dropna(subset=["st_x", "st_y"])
        .groupBy(floor_time("fecha_hora", 60).alias("hora"), "idelem")
        .agg(
            avg("nivel_servicio").alias("nivel_medio"),
            F.min(struct(col("st_x").alias("x"), col("st_y").alias("y"))).alias(
                "position"
            ),
        )
    )
    congested_df = (
        hourly_df.filter(col("nivel_medio") >= min_mean_level)
        .select("*", "position.*")
        .drop("position")
    )
    return proximity_clusters(congested_df, "hora", "idelem", radius_metres).drop(
        "x", "y"
    )


def _filter_valid_levels(readings: DataFrame) -> DataFrame:
    return readings.filter(
        has_key() & col("nivel_servicio").isNotNull() & ~LEVEL_RANGE.fails()
    )
