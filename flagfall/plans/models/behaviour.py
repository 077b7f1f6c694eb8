"""Cluster taxis by their shares of night, long-distance and very short trips."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, var_pop

from flagfall.functions.numbers import finite_or_null
from flagfall.functions.text import is_filled
from flagfall.functions.times import utc_hour
from flagfall.plans.models.features import with_valid_start_time
from flagfall.schemas import SHORT_TRIP_SECONDS
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize_with_metrics

_SHARE_COLUMNS = ("night_share", "long_share", "short_share")
_DAY_HOURS = (6, 19)
_LONG_RIDE_MILES = 8

# K-means can converge to a poor local optimum, so fit it with this many different seeds.
_KMEANS_RESTARTS = 6


def build_behaviour_features(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute each taxi's trip count and shares of night, long-distance and very short trips."""

    def compute_share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    has_meter_readings = (
        col("trip_seconds").isNotNull() & finite_or_null("trip_miles").isNotNull()
    )
    trips_by_taxi = with_valid_start_time(
        trips.filter(is_filled("taxi_id") & has_meter_readings)
    ).groupBy("taxi_id")
    return trips_by_taxi.agg(
        count("*").alias("trips"),
        compute_share(~utc_hour("started_at").between(*_DAY_HOURS)).alias(
            "night_share"
        ),
        compute_share(col("trip_miles") > _LONG_RIDE_MILES).alias("long_share"),
        compute_share(col("trip_seconds") < SHORT_TRIP_SECONDS).alias("short_share"),
    ).filter(col("trips") >= min_trips)


def behaviour_clusters(
    trips: DataFrame, clusters: int = 4, min_trips: int = 10
) -> DataFrame:
    """Return each taxi's behaviour features and `cluster` from the best of six k-means fits."""
    total_sum_of_squares = sum(var_pop(name) for name in _SHARE_COLUMNS) * count("*")
    taxis_df, metrics = materialize_with_metrics(
        build_behaviour_features(trips, min_trips), spread=total_sum_of_squares
    )
    if not metrics["spread"]:
        return taxis_df.withColumn("cluster", lit(0))
    features_df = taxis_df.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    model = _fit_best_kmeans(features_df, clusters)
    return model.transform(features_df).drop("features")


def taxi_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the taxis in the typed trips into four behaviour clusters."""
    return behaviour_clusters(load(spark, data_dir, "trip_telemetry"))


def _fit_best_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    seeds = range(_KMEANS_RESTARTS)
    models = (
        KMeans(k=clusters, seed=seed, predictionCol="cluster").fit(features_df)
        for seed in seeds
    )
    return min(models, key=lambda model: model.summary.trainingCost)
