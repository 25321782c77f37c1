"""Queries for traffic profiles, anomaly detection and models."""

from pyspark.sql import DataFrame, SparkSession

from aforo.plans.history import VALID_COUNTS_SQL
from aforo.sources.tables import HISTORY, READINGS
from aforo.traffic import models, patterns

WEEKLY_PROFILE_SQL = f"""
SELECT id, isodow(ts)::INT AS weekday_no, hour(ts)::INT AS hour_no, count(*) AS n_rows,
       avg(intensidad) AS intensidad_media, stddev_samp(intensidad) AS intensidad_sd,
       avg(intensidad) / nullif(any_value(overall), 0) AS relative_level
FROM (SELECT *, avg(intensidad) OVER (PARTITION BY id) AS overall FROM ({VALID_COUNTS_SQL})) GROUP BY ALL
"""


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's weekly traffic profile by day of week and hour.

    Invalid and missing counts are excluded. ``relative_level`` is the hourly mean divided by the point's
    overall mean, which makes large and small roads comparable.
    """
    return patterns.compute_weekly_profile(HISTORY.load(spark, data_dir))


ANOMALIES_SQL = f"""
SELECT *, if(intensidad > usual, 'spike', 'drop') AS kind
FROM (
    SELECT *, median(intensidad) OVER peers AS usual, count(*) OVER peers AS n_peers
    FROM ({VALID_COUNTS_SQL}) WINDOW peers AS (PARTITION BY id, isodow(ts) > 5, hour(ts))
)
WHERE n_peers >= 8 AND usual >= 50 AND (intensidad > 2 * usual OR intensidad < usual / 2)
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag history rows that are outliers for their point, day type (weekday or weekend) and hour.

    A spike is more than twice the group median, and a drop is less than half of it. Groups with fewer than
    8 rows or a median below 50 are excluded as unreliable baselines.
    """
    return patterns.detect_anomalies(HISTORY.load(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's median and upper percentiles of intensity.

    Road capacity planning uses the 85th and 99th percentiles rather than the mean. The rank error is at most
    0.1%.
    """
    return patterns.compute_intensity_quantiles(HISTORY.load(spark, data_dir))


def intensity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each point's hourly intensity and backtest on the last three days.

    Those days are held out from training. Each holdout hour has its ``actual`` value, the ``predicted``
    value, and the point's mean as a naive ``baseline``.
    """
    return models.backtest_forecast(HISTORY.load(spark, data_dir))


def service_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the service level from the measures, and impute it where missing from the feed.

    The last two hours are held out and predicted as well; their ``labelled`` rows can be used to evaluate
    model accuracy.
    """
    return models.predict_service_levels(READINGS.load(spark, data_dir))


def point_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points by their hourly weekday traffic profile.

    A profile holds each hour's share of a point's traffic, so it is independent of total volume. The four
    clusters separate patterns such as morning peaks and night-time traffic.
    """
    return models.cluster_profiles(HISTORY.load(spark, data_dir))
