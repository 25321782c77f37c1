"""Per-point traffic baselines and anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    percentile_approx,
    stddev_samp,
    try_divide,
    weekday,
    when,
)

from aforo.functions.times import is_weekend
from aforo.operators.joins import lookup_join
from aforo.operators.ranking import exact_medians
from aforo.storage import materialize
from aforo.traffic.history import is_valid_count, get_valid_counts

QUANTILES = {"p50": 0.50, "p85": 0.85, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_weekly_profile(history: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and relative level of intensity per point, weekday (1 = Monday) and hour."""
    hour_of_week = [
        (weekday("ts") + 1).alias("weekday_no"),
        hour("ts").alias("hour_no"),
    ]
    by_hour = get_valid_counts(history).groupBy("id", *hour_of_week)
    profile = by_hour.agg(
        count("*").alias("n_rows"),
        avg("intensidad").alias("intensidad_media"),
        stddev_samp("intensidad").alias("intensidad_sd"),
        F.sum("intensidad").alias("total"),
    )
    point_window = Window.partitionBy("id")
    overall_mean = F.sum("total").over(point_window) / F.sum("n_rows").over(
        point_window
    )
    return profile.withColumn(
        "relative_level", try_divide("intensidad_media", overall_mean)
    ).drop("total")


def detect_anomalies(
    history: DataFrame, factor: float = 2, min_samples: int = 8, min_median: float = 50
) -> DataFrame:
    """Return rows more than ``factor`` times above or below the median for their point, day type and hour."""
    group_keys = ["id", "weekend", "hour_no"]
    counts = get_valid_counts(history).withColumns(
        {"weekend": is_weekend("ts"), "hour_no": hour("ts")}
    )
    histogram = materialize(
        counts.groupBy(*group_keys, "intensidad").count(), "intensities"
    )
    medians = exact_medians(histogram, group_keys, "intensidad", "count")
    baselines = medians.withColumnsRenamed(
        {"median": "usual", "n_values": "n_peers"}
    ).filter((col("n_peers") >= min_samples) & (col("usual") >= min_median))
    intensity = col("intensidad")
    median = col("usual")
    anomaly_type = when(intensity > median * factor, "spike").when(
        intensity < median / factor, "drop"
    )
    joined = lookup_join(counts, materialize(baselines, "norms"), group_keys, "inner")
    return joined.filter(anomaly_type.isNotNull()).select(
        "id", "ts", "intensidad", "usual", "n_peers", anomaly_type.alias("kind")
    )


def compute_intensity_quantiles(history: DataFrame) -> DataFrame:
    """Return each point's row count, maximum intensity, and approximate median and upper percentiles."""
    summary = (
        history.filter(is_valid_count())
        .groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            F.max("intensidad").alias("intensidad_max"),
            percentile_approx(
                "intensidad", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    return summary.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")
