"""Predict trip duration from features available at the start of the trip.

The model is linear in log duration, which makes traffic effects multiplicative and limits the
influence of outliers such as meters left running. It is fitted in a single pass.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log, log1p

from flagfall.functions.geo import centroid, haversine_distance_m, is_valid_location
from flagfall.functions.text import is_blank
from flagfall.plans.models.features import (
    HOLDOUT_START_DATE,
    is_weekend,
    split_by_start_date,
    time_of_day_fourier_terms,
    with_valid_start_time,
)
from flagfall.schemas import MAX_TRIP_SECONDS, SHORT_TRIP_SECONDS
from flagfall.sources.datasets import load
from flagfall.sources.workspace import new_work_folder

# Linear spline knots, in kilometres, where the slope of the distance effect can change.
_SPLINE_KNOTS_KM = (0, 1, 3, 8, 20)
# Longer distances are more likely to be coordinate errors than real trips.
_MAX_KM = 60.0
_TYPICAL_TRIP_SECONDS = 600


def train_duration_model(trips: DataFrame, model_path: str) -> None:
    """Train and save a model on typed trips with a valid duration, start time and locations."""
    training_df = _with_features(_filter_valid_durations(trips)).select(
        "features", log("trip_seconds").alias("label"), lit(1.0).alias("weight")
    )
    # A weak prior keeps the fit defined on empty input and is negligible given any real trip.
    prior_df = trips.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(lit([0.0] * len(_build_feature_columns()))),
        log(lit(_TYPICAL_TRIP_SECONDS)),
        lit(1e-6),
    )
    regression = GeneralizedLinearRegression(
        family="gaussian", regParam=1e-4, weightCol="weight"
    )
    regression.fit(training_df.union(prior_df)).save(model_path)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Return trips with a valid start and locations, adding `started_at` and `predicted_seconds`."""
    seconds = greatest(exp("prediction"), lit(SHORT_TRIP_SECONDS))
    predicted_seconds = least(seconds, lit(MAX_TRIP_SECONDS)).alias("predicted_seconds")
    model = GeneralizedLinearRegressionModel.load(model_path)
    return model.transform(_with_features(trips)).select(
        *trips.columns, "started_at", predicted_seconds
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_held_out: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a model on earlier trips; return actual and predicted holdout durations."""
    training_df, holdout_df = split_by_start_date(
        load(spark, data_dir, "trip_telemetry"), first_held_out
    )
    model_path = new_work_folder(spark, "duration-model")
    train_duration_model(training_df, model_path)
    return predict_durations(_filter_valid_durations(holdout_df), model_path).select(
        "trip_id",
        "started_at",
        col("trip_seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def _filter_valid_durations(trips: DataFrame) -> DataFrame:
    return trips.filter(
        col("trip_seconds").between(SHORT_TRIP_SECONDS, MAX_TRIP_SECONDS)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    pickup = centroid("pickup")
    dropoff = centroid("dropoff")
    valid_df = with_valid_start_time(
        trips.filter(is_valid_location(pickup) & is_valid_location(dropoff))
    )
    distance_df = valid_df.withColumn(
        "km", haversine_distance_m(pickup, dropoff) / 1000
    )
    return distance_df.withColumn(
        "features", array_to_vector(array(*_build_feature_columns()))
    )


def _build_feature_columns() -> list[Column]:
    km = col("km")
    weekend = is_weekend()
    fourier_terms = time_of_day_fourier_terms(4)
    log_distance = log1p(least(km, lit(_MAX_KM)))
    # When tracts are suppressed, locations are area centroids, so 0 km is less informative.
    is_same_location = km == 0
    is_tract_missing = is_blank("pickup_census_tract")
    return [
        *(
            greatest(log_distance - math.log1p(knot), lit(0.0))
            for knot in _SPLINE_KNOTS_KM
        ),
        *(
            flag.cast("double")
            for flag in (
                is_same_location,
                is_tract_missing,
                is_same_location & is_tract_missing,
                km > _MAX_KM,
            )
        ),
        weekend,
        *fourier_terms,
        *(term * weekend for term in fourier_terms),
    ]
