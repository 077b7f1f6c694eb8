"""Delivery metrics for the bronze table: duplicates, ingestion lag and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    struct,
    unix_micros,
    when,
)

from flagfall.functions.text import hash_columns, is_filled
from flagfall.functions.times import parse_trip_date, stamp_instant, utc_date
from flagfall.operators.joins import lookup_join
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.operators.quantiles import percentile_value, rank_values
from flagfall.schemas import RECORD_TIME, INGESTION_TIMESTAMP, TRIP_COLUMNS
from flagfall.sources.datasets import load


def duplicate_trips(bronze: DataFrame) -> DataFrame:
    """Find trips with multiple rows and classify the `kind` of duplicate.

    A 'conflict' has rows that differ, a 'replay' was resent with a new ingestion timestamp, and a
    'retry' is a redelivery of the same message. Most trips appear only once, so rows are first
    filtered to the duplicated ids.
    """
    valid_rows = bronze.filter(is_filled("trip_id"))
    duplicate_ids = (
        valid_rows.groupBy("trip_id").count().filter("count > 1").select("trip_id")
    )
    records = valid_rows.select(
        "trip_id",
        hash_columns(*TRIP_COLUMNS).alias("version"),
        INGESTION_TIMESTAMP,
        RECORD_TIME,
    )
    grouped = lookup_join(records, duplicate_ids, ["trip_id"], "left_semi").groupBy(
        "trip_id"
    )
    duplicate_stats = grouped.agg(
        count("*").alias("copies"),
        count_distinct("version").alias("versions"),
        # Wrap in a struct so that a null timestamp counts as a distinct value.
        count_distinct(struct(INGESTION_TIMESTAMP)).alias("sendings"),
        F.min(RECORD_TIME).alias("first_record"),
        F.max(RECORD_TIME).alias("last_record"),
    )
    kind = (
        when(col("versions") > 1, "conflict")
        .when(col("sendings") > 1, "replay")
        .otherwise("retry")
    )
    return duplicate_stats.withColumn("kind", kind)


def ingest_lag(bronze: DataFrame) -> DataFrame:
    """Compute exact lag percentiles (record time minus producer timestamp) per UTC record date."""
    lag = unix_micros(RECORD_TIME) - unix_micros(stamp_instant(INGESTION_TIMESTAMP))
    counts = bronze.groupBy(
        utc_date(RECORD_TIME).alias("record_date"), lag.alias("lag")
    ).count()
    non_null_count = when(col("lag").isNotNull(), col("count")).otherwise(0)
    ranked = rank_values(
        counts.withColumn("value_rows", non_null_count), ["record_date"], "lag"
    )
    return ranked.groupBy("record_date").agg(
        F.sum("count").alias("row_count"),
        F.sum("value_rows").alias("timed_rows"),
        F.sum(when(col("lag") < 0, col("count")).otherwise(0)).alias("negative_rows"),
        *(
            percentile_value("lag", percent).alias(f"p{percent}_micros")
            for percent in (50, 95, 99)
        ),
        F.max("lag").alias("max_micros"),
    )


def arrival_completeness(bronze: DataFrame) -> DataFrame:
    """Return the count and cumulative share of arrived trips per trip date and days late."""
    records = select_with_pushdown_barrier(
        bronze.filter(is_filled("trip_id") & col("ingestion_date").isNotNull()),
        "trip_id",
        parse_trip_date("trip_start_timestamp").alias("trip_date"),
        "ingestion_date",
    ).dropna(subset="trip_date")
    arrivals = records.groupBy("trip_id", "trip_date").agg(
        date_diff(F.min("ingestion_date"), "trip_date").alias("days_late")
    )
    counts = arrivals.groupBy("trip_date", "days_late").agg(count("*").alias("trips"))
    date_window = Window.partitionBy("trip_date")
    cumulative_trips = F.sum("trips").over(date_window.orderBy("days_late"))
    return counts.withColumn(
        "complete_share", cumulative_trips / F.sum("trips").over(date_window)
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips that appear more than once in the bronze table."""
    return duplicate_trips(load(spark, data_dir, "bronze_trips"))


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily lag between producer timestamp and record time in the bronze table."""
    return ingest_lag(load(spark, data_dir, "bronze_trips"))


def late_arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all of a date's trips to reach the bronze table."""
    return arrival_completeness(load(spark, data_dir, "bronze_trips"))
