"""Demand reports: pickups by area and time, and origin-destination flows.

Each report aggregates the typed trips first, so its joins and windows run only on counts whose
size is bounded by the number of areas and dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    sequence,
    try_divide,
    weekday,
    when,
)

from flagfall.functions.numbers import finite_or_null
from flagfall.functions.times import parse_trip_date, to_time, utc_date, utc_hour
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.operators.quantiles import median_value, rank_values
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

_ROUTE_COLUMNS = ["pickup_area", "dropoff_area"]
_DAYS_PER_WEEK = 7


def hourly_profile(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Count pickups per area, weekday (1 is Monday) and hour. Unknown areas form one null group."""
    pickups = select_with_pushdown_barrier(
        trips,
        "pickup_community_area",
        to_time("trip_start_timestamp").alias("started_at"),
    ).dropna(subset="started_at")
    counts = pickups.groupBy(
        "pickup_community_area",
        (weekday(utc_date("started_at")) + 1).alias("weekday"),
        utc_hour("started_at").alias("start_hour"),
    ).count()
    enriched = counts.join(
        areas, col("pickup_community_area") == col("area_id"), "left"
    )
    profile = enriched.groupBy(
        "area_id", "area_name", "district", "weekday", "start_hour"
    ).agg(F.sum("count").alias("trips"))
    area_trips = F.sum("trips").over(Window.partitionBy("area_id"))
    return profile.withColumn("area_share", col("trips") / area_trips)


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Return trips each way, origin share, median duration and mean distance per area pair."""
    seconds = when(col("trip_seconds") > 0, col("trip_seconds"))
    miles = when(col("trip_miles") > 0, finite_or_null("trip_miles"))
    grouped = trips.dropna(
        subset=["pickup_community_area", "dropoff_community_area"]
    ).groupBy(
        col("pickup_community_area").alias("pickup_area"),
        col("dropoff_community_area").alias("dropoff_area"),
        seconds.alias("seconds"),
    )
    counts = grouped.agg(
        count("*").alias("trips"),
        count(seconds).alias("value_rows"),
        F.sum(miles).alias("miles"),
        count(miles).alias("measured_trips"),
    )
    ranked = rank_values(materialize(counts), _ROUTE_COLUMNS, "seconds")
    routes = ranked.groupBy(*_ROUTE_COLUMNS).agg(
        F.sum("trips").alias("trips"),
        median_value("seconds").alias("median_seconds"),
        try_divide(F.sum("miles"), F.sum("measured_trips")).alias("mean_miles"),
    )
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_area"))
    two_way_total = F.sum("trips").over(
        Window.partitionBy(least(*_ROUTE_COLUMNS), greatest(*_ROUTE_COLUMNS))
    )
    is_same_area = col("pickup_area") == col("dropoff_area")
    return routes.select(
        *_ROUTE_COLUMNS,
        "trips",
        (col("trips") / origin_total).alias("origin_share"),
        when(is_same_area, col("trips"))
        .otherwise(two_way_total - col("trips"))
        .alias("return_trips"),
        "median_seconds",
        "mean_miles",
    )


def count_daily_pickups(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Return materialized `trips` counts per known `area_id` and `trip_date`, omitting zeros."""
    pickups = select_with_pushdown_barrier(
        trips,
        col("pickup_community_area").alias("area_id"),
        parse_trip_date("trip_start_timestamp").alias("trip_date"),
    )
    counts = (
        pickups.dropna().groupBy("area_id", "trip_date").agg(count("*").alias("trips"))
    )
    return materialize(counts.join(areas.select("area_id"), "area_id"))


def daily_trend(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Return daily pickups per area with a 7-day rolling mean and week-over-week change."""
    counts = count_daily_pickups(trips, areas)
    date_range = counts.agg(sequence(F.min("trip_date"), F.max("trip_date"))).scalar()
    date_spine = areas.select("area_id", date_range.alias("calendar")).select(
        "area_id", explode("calendar").alias("trip_date")
    )
    series = date_spine.join(counts, ["area_id", "trip_date"], "left").fillna(
        0, "trips"
    )
    area_window = Window.partitionBy("area_id").orderBy("trip_date")
    week_window = area_window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    return series.withColumns(
        {
            "mean_7d": when(
                count("*").over(week_window) == _DAYS_PER_WEEK,
                avg("trips").over(week_window),
            ),
            "week_change": col("trips")
            - lag("trips", _DAYS_PER_WEEK).over(area_window),
        }
    )


def area_hour_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickups of each named area by weekday and hour."""
    trips = load(spark, data_dir, "trip_telemetry")
    areas = load(spark, data_dir, "community_areas")
    return hourly_profile(trips, areas)


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of the typed trips."""
    return flow_matrix(load(spark, data_dir, "trip_telemetry"))


def area_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily pickup time series for every area."""
    trips = load(spark, data_dir, "trip_telemetry")
    areas = load(spark, data_dir, "community_areas")
    return daily_trend(trips, areas)
