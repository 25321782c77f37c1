"""Models trained on the readings. Results are independent of input partitioning."""

import math
from datetime import timedelta
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    ln,
    median,
    rint,
    size,
    sqrt,
    to_date,
    transform,
    try_divide,
    when,
    zip_with,
)

from aforo.functions.times import floor_time, is_weekend, minutes, time_literal
from aforo.operators.columns import collect_sorted
from aforo.session import run_concurrently
from aforo.storage import materialize
from aforo.traffic.history import get_valid_counts

SERVICE_LEVELS = (0, 1, 2, 3)
HOURS_PER_DAY = 24

# Weight of the network-wide daily profile (the prior) in a forecast, in days of a point's own data.
_PRIOR_DAYS = 0.1
# Binning for each service-level feature: (bin width, number of linear bins before they become logarithmic).
_FEATURE_GRID = {"ocupacion": (1, 101), "carga": (1, 101), "intensidad": (200, 20)}
# Enough bins for the tree to consider every grid cell instead of a sample.
_TREE_BINS = 1024
_TREE_DEPTH = 7
_CLUSTERING_SEEDS = (1, 2, 3)
_PROFILES_PER_TASK = 200_000


def backtest_forecast(history: DataFrame, held_out_days: int = 3) -> DataFrame:
    """Forecast each point's hourly intensity for the last ``held_out_days``, training on the preceding days.

    The forecast is the point's median for that hour and day type, shrunk towards a prior: the point's mean
    scaled by the network-wide daily profile. The prior alone is used where the point has no data for the hour.
    Returns the ``actual`` and ``predicted`` values, with the point's overall mean as ``baseline``.
    """
    slot_keys = ["weekend", "hour_no"]
    by_hour = get_valid_counts(history).groupBy(
        "id", floor_time("ts", 60).alias("hora")
    )
    hourly = materialize(by_hour.agg(avg("intensidad").alias("actual")), "hourly")
    hourly = hourly.withColumns(
        {"weekend": is_weekend("hora"), "hour_no": F.hour("hora")}
    )
    last_day = hourly.agg(F.max(to_date("hora"))).first()[0]
    is_held_out = to_date("hora") > lit(
        last_day and last_day - timedelta(days=held_out_days)
    )

    point_window = Window.partitionBy("id")
    point_stats = (
        hourly.filter(~is_held_out)
        .groupBy("id", *slot_keys)
        .agg(
            median("actual").alias("typical"),
            count("*").alias("n_days"),
            F.sum("actual").alias("total"),
        )
        .withColumn(
            "baseline",
            F.sum("total").over(point_window) / F.sum("n_days").over(point_window),
        )
    )
    point_stats = materialize(point_stats, "point-hours")
    expected_total = F.sum(col("baseline") * col("n_days"))
    # Small enough to broadcast: at most 48 rows (2 day types x 24 hours).
    network_profile = broadcast(
        point_stats.groupBy(*slot_keys).agg(
            try_divide(F.sum("total"), expected_total).alias("shape")
        )
    )

    test_data = (
        hourly.filter(is_held_out)
        .join(point_stats.groupBy("id").agg(F.max("baseline").alias("baseline")), "id")
        .join(point_stats.drop("baseline"), ["id", *slot_keys], "left")
        .join(network_profile, slot_keys, "left")
        .fillna({"typical": 0.0, "n_days": 0, "shape": 1.0})
    )
    weighted_sum = col("n_days") * col("typical") + _PRIOR_DAYS * col("baseline") * col(
        "shape"
    )
    predicted = F.round(weighted_sum / (col("n_days") + _PRIOR_DAYS), 4)
    return test_data.select(
        "id", "hora", "actual", "baseline", predicted.alias("predicted")
    )


def predict_service_levels(
    readings: DataFrame, held_out_minutes: int = 120
) -> DataFrame:
    """Predict the service level where it is missing or invalid, and for the latest readings as a holdout set.

    A decision tree is trained on the remaining readings, aggregated to counts on an unbounded grid of the
    three binned features, so training needs one pass over the readings and little work after that.
    """
    latest_fetch = readings.agg(F.max("fetched_at")).first()[0]
    is_labelled = coalesce(col("nivel_servicio").isin(*SERVICE_LEVELS), lit(False))
    is_training = is_labelled & (
        col("fetched_at") < time_literal(latest_fetch) - minutes(held_out_minutes)
    )
    valid_readings = readings.filter(
        least(*(coalesce(name, lit(-1.0)) for name in _FEATURE_GRID)) >= 0
    )
    bin_columns = {
        f"cell_{name}": _bin_feature(col(name) / width, n_linear_bins)
        for name, (width, n_linear_bins) in _FEATURE_GRID.items()
    }
    valid_readings = valid_readings.withColumns(bin_columns)
    features = array_to_vector(array(*bin_columns)).alias("features")

    training_data = materialize(
        valid_readings.filter(is_training)
        .groupBy(*bin_columns, "nivel_servicio")
        .count(),
        "examples",
    )
    scoring_data = valid_readings.filter(~is_training).select("*", features)
    if training_data.isEmpty():
        predictions = scoring_data.withColumn("prediction", lit(SERVICE_LEVELS[0]))
    else:
        tree = DecisionTreeClassifier(
            labelCol="nivel_servicio",
            weightCol="count",
            maxDepth=_TREE_DEPTH,
            maxBins=_TREE_BINS,
            seed=1,
        )
        predictions = tree.fit(training_data.select("*", features)).transform(
            scoring_data
        )
    return predictions.select(
        *"snapshot_id idelem fecha_hora intensidad ocupacion carga nivel_servicio".split(),
        is_labelled.alias("labelled"),
        col("prediction").cast("int").alias("predicted"),
    )


def _bin_feature(scaled_value: Column, n_linear_bins: int) -> Column:
    """Bin linearly up to ``n_linear_bins`` and logarithmically above, so that high values are not clipped."""
    return rint(
        when(scaled_value <= n_linear_bins, scaled_value).otherwise(
            n_linear_bins * (1 + ln(scaled_value / n_linear_bins))
        )
    )


def compute_working_day_profiles(history: DataFrame) -> DataFrame:
    """Return each hour's share of a point's Monday-to-Friday traffic, for points with data for all 24 hours."""
    by_hour = (
        get_valid_counts(history)
        .filter(~is_weekend("ts"))
        .groupBy("id", F.hour("ts").alias("hour_no"))
    )
    profiles = (
        by_hour.agg(avg("intensidad").alias("mean"))
        .groupBy("id")
        .agg(collect_sorted("hour_no", "mean").alias("means"))
    )
    profiles = profiles.withColumn("total", _array_sum(col("means")))
    complete_profiles = profiles.filter(
        (size("means") == HOURS_PER_DAY) & (col("total") > 0)
    )
    return complete_profiles.select(
        "id", transform("means", lambda mean: mean / col("total")).alias("profile")
    )


def cluster_profiles(history: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster points by working-day profile, keeping the lowest-cost of several seeded k-means models."""
    profiles = materialize(compute_working_day_profiles(history), "profiles")
    n_points, profiles_differ = profiles.agg(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    # K-means initialization samples per partition, so make partitioning and row order depend only on the data.
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    training_data = vectors.repartition(
        math.ceil(n_points / _PROFILES_PER_TASK), "id"
    ).sortWithinPartitions("id")
    estimators = [
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no")
        for seed in _CLUSTERING_SEEDS
    ]
    models = run_concurrently(
        history.sparkSession,
        *(partial(estimator.fit, training_data) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    assignments = best_model.transform(vectors).drop("features")

    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    )
    distance = sqrt(
        _array_sum(zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)))
    )
    return assignments.join(centroids, "cluster_no").select(
        "id", "profile", "cluster_no", distance.alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
