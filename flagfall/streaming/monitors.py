"""Windowed streaming aggregations for topic health and demand per area.

The state is one small row per window, so it grows with the time range, not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    month,
    octet_length,
    window,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.numbers import to_number, to_whole_number
from flagfall.functions.times import to_time, utc_date
from flagfall.operators.messages import extract_payload_fields
from flagfall.operators.projections import (
    has_required_ids,
    select_with_pushdown_barrier,
)
from flagfall.schemas import RECORD_TIME
from flagfall.sources.datasets import trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import Table
from flagfall.sources.topics import Topic
from flagfall.streaming.running import (
    StreamRun,
    create_temp_run_config,
    start_upsert_stream,
)

# Partition the demand table by month so that a batch rewrites only the affected months.
DEMAND_PARTITION = ("window_month",)

# An hourly window triggers an alert if more than one in this many records is invalid.
_ALERT_RATE_DENOMINATOR = 20


def start_health_monitor(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Upsert record, byte and invalid message counts per UTC hour of record time."""
    messages = extract_payload_fields(
        topic.read_stream(), ["trip_id", "taxi_id"], keep=["record_value"]
    )
    hourly_stats = messages.groupBy(
        window(RECORD_TIME, "1 hour")["start"].alias("window_start")
    ).agg(
        count("*").alias("records"),
        F.sum(zeroifnull(octet_length("record_value"))).alias("value_bytes"),
        count_if(~col("has_payload")).alias("unreadable"),
        count_if(col("has_payload") & ~has_required_ids()).alias("missing_ids"),
    )
    should_alert = (
        col("unreadable") + col("missing_ids")
    ) * _ALERT_RATE_DENOMINATOR > col("records")
    return start_upsert_stream(
        hourly_stats.withColumn("alert", should_alert), ["window_start"], table, run
    )


def start_demand_windows(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Upsert pickups and fares per area in one-hour trip start windows, sliding by 15 minutes."""
    fields = ["trip_start_timestamp", "pickup_community_area", "fare"]
    pickups = select_with_pushdown_barrier(
        extract_payload_fields(topic.read_stream(), fields),
        to_time("trip_start_timestamp").alias("started_at"),
        to_whole_number("pickup_community_area").alias("pickup_area"),
        to_number("fare").alias("fare"),
    ).dropna(subset=["started_at", "pickup_area"])
    window_start = window("started_at", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    demand_df = pickups.groupBy(window_start, "pickup_area").agg(
        count("*").alias("pickups"), F.sum("fare").alias("fares")
    )
    window_date = utc_date("window_start")
    with_month_df = demand_df.withColumn(
        "window_month", year(window_date) * 100 + month(window_date)
    )
    return start_upsert_stream(
        with_month_df, ["window_start", "pickup_area"], table, run
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly health metrics for the trip topic."""
    table = create_work_table(spark, "health")
    start_health_monitor(
        trip_topic(spark, data_dir), table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read()


def stream_area_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window demand per area for the trip topic."""
    table = create_work_table(spark, "demand-windows", DEMAND_PARTITION)
    start_demand_windows(
        trip_topic(spark, data_dir), table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read().drop(*DEMAND_PARTITION)
