"""Shared helpers for trip models: the temporal train/holdout split and start time features."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import cos, pmod, sin, unix_seconds, weekday

from flagfall.functions.times import DAY_SECONDS, parse_trip_date, to_time, utc_date
from flagfall.operators.projections import select_with_pushdown_barrier

# Dataset jobs train on trips before this date and evaluate on the rest.
HOLDOUT_START_DATE = date(2023, 12, 4)


def with_valid_start_time(trips: DataFrame) -> DataFrame:
    """Parse the trip start time into `started_at` and drop trips where it is invalid."""
    parsed_df = select_with_pushdown_barrier(
        trips, "*", to_time("trip_start_timestamp").alias("started_at")
    )
    return parsed_df.dropna(subset="started_at")


def split_by_start_date(
    trips: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those starting before `holdout_start` and those starting on or after it."""
    is_training = parse_trip_date("trip_start_timestamp") < holdout_start
    return trips.filter(is_training), trips.filter(~is_training)


def time_of_day_fourier_terms(harmonics: int) -> list[Column]:
    """Return sine and cosine terms of the start time so linear models can fit daily seasonality."""
    angle = pmod(unix_seconds("started_at"), DAY_SECONDS) * (math.tau / DAY_SECONDS)
    return [
        trig_fn(angle * k) for k in range(1, harmonics + 1) for trig_fn in (sin, cos)
    ]


def is_weekend() -> Column:
    """Return 1.0 if the trip starts on a Saturday or Sunday, otherwise 0.0."""
    return (weekday(utc_date("started_at")) >= 5).cast("double")
