"""Estimate each company's effective tariff: a base fare plus rates per mile and per minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from flagfall.functions.text import is_filled
from flagfall.schemas import MAX_TRIP_SECONDS, SHORT_TRIP_SECONDS
from flagfall.sources.datasets import load

_MAX_MILES = 100
_MAX_FARE = 500
# Miles and minutes are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return the least-squares tariff and RMSE per company, or nulls if the fit is not unique.

    The fit needs only means and covariances, so a single aggregation fits all companies.
    """
    miles, fare = col("trip_miles"), col("fare")
    minutes = col("trip_seconds") / 60
    valid_trips = trips.filter(
        is_filled("company")
        & col("trip_seconds").between(SHORT_TRIP_SECONDS, MAX_TRIP_SECONDS)
        & ((miles > 0) & (miles <= _MAX_MILES))
        & ((fare > 0) & (fare <= _MAX_FARE))
    )

    var_product = var_pop(miles) * var_pop(minutes)
    feature_cov = covar_pop(miles, minutes)
    determinant = var_product - feature_cov * feature_cov
    # Detect constant columns by their range, as floating-point error can make the variance nonzero.
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    determinant = when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_product), determinant
    )
    fare_miles_cov = covar_pop(fare, miles)
    fare_minutes_cov = covar_pop(fare, minutes)
    per_mile = (
        fare_miles_cov * var_pop(minutes) - fare_minutes_cov * feature_cov
    ) / determinant
    per_minute = (
        fare_minutes_cov * var_pop(miles) - fare_miles_cov * feature_cov
    ) / determinant
    residual_var = (
        var_pop(fare) - per_mile * fare_miles_cov - per_minute * fare_minutes_cov
    )
    tariffs = valid_trips.groupBy("company").agg(
        count("*").alias("trips"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
    )
    return tariffs.filter(col("trips") >= min_trips)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's tariff on the typed trips."""
    return fit_tariffs(load(spark, data_dir, "trip_telemetry"))
