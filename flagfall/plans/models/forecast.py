"""Forecast daily pickups per area from historical trips.

A forecast is the area's mean daily pickups times a weekday factor. Most areas have too few trips
for reliable weekday factors, so these are shrunk towards the citywide factors.
The full history is used, with older days given less weight.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_diff,
    explode,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from flagfall.plans.models.features import HOLDOUT_START_DATE
from flagfall.plans.reports.demand import count_daily_pickups
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Trip count at which an area's weekday factor and the citywide factor have equal weight.
_PRIOR_TRIPS = 200
# Recency weights decay hyperbolically: to 1/2 at this age and to 1/3 at twice this age.
_HALF_LIFE_DAYS = 56


def forecast_demand(
    trips: DataFrame, areas: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Return actual, baseline and forecast pickups per area and day from `start_date`.

    The baseline repeats the last week before `start_date`. Both the baseline and the forecast
    use only trips before that date.
    """
    trip_date = col("trip_date")
    start = lit(start_date)
    counts = count_daily_pickups(trips, areas).withColumn("weekday", weekday(trip_date))
    weight = 1 / (1 + date_diff(start, trip_date) / _HALF_LIFE_DAYS)
    history = counts.filter(trip_date < start).withColumn("weight", weight)
    last_week = history.filter(trip_date >= start_date - timedelta(weeks=1))

    forecast_dates = explode(sequence(start, date_add(start, days - 1))).alias(
        "trip_date"
    )
    date_spine = areas.select("area_id", forecast_dates).withColumn(
        "weekday", weekday(trip_date)
    )
    baseline = last_week.select("area_id", "weekday", col("trips").alias("last_week"))
    joined = (
        date_spine.join(counts, ["area_id", "trip_date", "weekday"], "left")
        .join(baseline, ["area_id", "weekday"], "left")
        .join(_estimate_expected_pickups(history), ["area_id", "weekday"], "left")
    )
    return joined.select(
        "area_id",
        "trip_date",
        zeroifnull("trips").alias("actual_trips"),
        zeroifnull("last_week").alias("baseline_trips"),
        zeroifnull("expected").alias("forecast_trips"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors `forecast_mse` and `baseline_mse`."""
    models = ("forecast", "baseline")
    errors = {name: col(f"{name}_trips") - col("actual_trips") for name in models}
    return forecast.agg(
        *(avg(error**2).alias(f"{name}_mse") for name, error in errors.items())
    )


def backtest_forecast(
    trips: DataFrame, areas: DataFrame, start_date: date
) -> DataFrame:
    """Run `forecast_demand` on a past period and log the forecast and baseline MSE."""
    forecast = materialize(forecast_demand(trips, areas, start_date))
    logger.info(
        "Mean squared error: forecast %s, baseline %s",
        *evaluate_forecast(forecast).first(),
    )
    return forecast


def area_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return a two-week pickup forecast per area, with actuals from the typed trips."""
    trips = load(spark, data_dir, "trip_telemetry")
    areas = load(spark, data_dir, "community_areas")
    return backtest_forecast(trips, areas, start_date)


def _estimate_expected_pickups(history: DataFrame) -> DataFrame:
    """Estimate `expected` pickups per area and weekday, ignoring days with no trips citywide."""
    history = history.withColumn("trips", col("trips") * col("weight"))
    daily = history.groupBy("trip_date", "weekday", "weight").agg(
        F.sum("trips").alias("trips")
    )
    citywide = daily.groupBy("weekday").agg(
        F.sum("weight").alias("days"), F.sum("trips").alias("city_trips")
    )
    totals = history.groupBy("area_id").agg(F.sum("trips").alias("area_trips"))
    totals = totals.withColumn("weekday", explode(lit(list(range(7))))).join(
        citywide, "weekday"
    )
    observed = history.groupBy("area_id", "weekday").agg(F.sum("trips").alias("trips"))

    total_city_trips = F.sum("city_trips").over(Window.partitionBy("area_id"))
    prior_estimate = col("area_trips") * (col("city_trips") / total_city_trips)
    area_factor = (zeroifnull("trips") + _PRIOR_TRIPS) / (prior_estimate + _PRIOR_TRIPS)
    return totals.join(observed, ["area_id", "weekday"], "left").select(
        "area_id",
        "weekday",
        (prior_estimate * area_factor / col("days")).alias("expected"),
    )
