"""Streaming queries that track each taxi's sessions and latest position from the topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.geo import is_valid_location
from flagfall.functions.numbers import floor_div, to_number
from flagfall.functions.text import is_filled
from flagfall.functions.times import HOUR_SECONDS, to_time, utc_date
from flagfall.operators.messages import extract_payload_fields
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.operators.versions import greatest_per_key
from flagfall.schemas import POSITION_COLUMNS, RECORD_TIME
from flagfall.sources.datasets import trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import MicroBatch, Partition, Table
from flagfall.sources.topics import Topic
from flagfall.sources.workspace import materialize
from flagfall.streaming.running import (
    StreamRun,
    create_temp_run_config,
    key_bucket,
    start_foreach_materialized_batch,
    start_upsert_stream,
)

# Partition sessions by the dates they span so a message's date can be used for partition pruning.
SESSION_PARTITION = ("last_seen_date", "days_before", "taxi_bucket")


def start_taxi_sessions(
    topic: Topic,
    table: Table,
    run: StreamRun,
    gap_seconds: int = HOUR_SECONDS,
    buckets: int | None = None,
) -> StreamingQuery:
    """Sessionize each taxi's messages, splitting on inactivity longer than `gap_seconds`.

    The table serves as the state, so arbitrarily late messages can extend or merge sessions. Each
    batch reads only the dates within the gap of its messages, in the `buckets` of its taxis. It
    merges only those taxis' sessions and rewrites only the partitions that contain them.
    """
    messages_df = extract_payload_fields(topic.read_stream(), ["taxi_id"]).filter(
        is_filled("taxi_id")
    )
    events_df = messages_df.select("taxi_id", RECORD_TIME)
    bucket = key_bucket(table.spark, run, "taxi_id", buckets)
    start_date = utc_date("first_seen")
    end_date = utc_date("last_seen")
    partition_exprs = dict(
        zip(SESSION_PARTITION, (end_date, date_diff(end_date, start_date), bucket))
    )

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            affected_df = existing_df.join(
                partial_sessions_df, "taxi_id", "left_semi"
            ).drop(*SESSION_PARTITION)
            merged_df = _merge_partial_sessions(
                affected_df.unionByName(partial_sessions_df), gap_seconds
            ).withColumns(partition_exprs)
            return table.clustered(
                existing_df.join(
                    partial_sessions_df, "taxi_id", "left_anti"
                ).unionByName(merged_df)
            )

        partial_sessions_df = materialize(
            _build_partial_sessions(batch_df, gap_seconds)
        )
        candidates_df = table.read(
            _find_overlapping_partitions(
                table, partial_sessions_df, bucket, gap_seconds
            )
        )
        table.rewrite(
            table.partitions_of(
                candidates_df.join(partial_sessions_df, "taxi_id", "left_semi")
            ),
            merge_sessions,
            batch,
        )

    empty_events_df = table.spark.createDataFrame([], events_df.schema)
    table.add_columns(
        _build_partial_sessions(empty_events_df, gap_seconds)
        .withColumns(partition_exprs)
        .schema
    )
    return start_foreach_materialized_batch(events_df, merge_batch, run)


def start_taxi_positions(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Upsert each taxi's latest drop-off by trip end time; late data never replaces newer data."""
    latitude_column = "dropoff_centroid_latitude"
    longitude_column = "dropoff_centroid_longitude"
    fields = [
        "taxi_id",
        "trip_id",
        "trip_end_timestamp",
        latitude_column,
        longitude_column,
    ]
    dropoffs_df = select_with_pushdown_barrier(
        extract_payload_fields(topic.read_stream(), fields, POSITION_COLUMNS).filter(
            is_filled("taxi_id")
        ),
        "taxi_id",
        "trip_id",
        to_time("trip_end_timestamp").alias("ended_at"),
        to_number(latitude_column).alias("latitude"),
        to_number(longitude_column).alias("longitude"),
        RECORD_TIME,
        *POSITION_COLUMNS,
    ).filter(
        col("ended_at").isNotNull()
        & is_valid_location((col("latitude"), col("longitude")))
    )
    order_columns = ["ended_at", RECORD_TIME, *POSITION_COLUMNS]
    latest_df = greatest_per_key(
        dropoffs_df, ["taxi_id"], order_columns, messages=count("*")
    )
    return start_upsert_stream(
        latest_df.drop(RECORD_TIME, *POSITION_COLUMNS), ["taxi_id"], table, run
    )


def stream_taxi_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of every taxi on the trip topic, including open sessions."""
    table = create_work_table(spark, "sessions", SESSION_PARTITION)
    start_taxi_sessions(
        trip_topic(spark, data_dir), table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read().drop(*SESSION_PARTITION)


def stream_taxi_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known drop-off of every taxi on the trip topic."""
    table = create_work_table(spark, "positions")
    start_taxi_positions(
        trip_topic(spark, data_dir), table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read()


def _find_overlapping_partitions(
    table: Table, partial_sessions_df: DataFrame, bucket: Column, gap_seconds: int
) -> list[Partition]:
    """Return partitions with dates within the gap of a partial session in the same bucket."""
    gap = make_dt_interval(secs=lit(gap_seconds))
    date_range = sequence(
        utc_date(col("first_seen") - gap), utc_date(col("last_seen") + gap)
    )
    bucket_dates = set(
        map(
            tuple,
            partial_sessions_df.select(bucket, explode(date_range))
            .distinct()
            .collect(),
        )
    )
    return [
        (end_date, span_days, bucket_id)
        for end_date, span_days, bucket_id in table.partitions()
        if any(
            (bucket_id, end_date - timedelta(day_offset)) in bucket_dates
            for day_offset in range(span_days + 1)
        )
    ]


def _build_partial_sessions(events_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate per taxi in gap-sized tumbling windows, which cannot span a session boundary.

    Even the busiest taxi then has only a few rows per day for `_merge_partial_sessions` to sort.
    """
    window_index = floor_div(unix_seconds(RECORD_TIME), gap_seconds).alias("stretch")
    partial_sessions_df = events_df.groupBy("taxi_id", window_index).agg(
        F.min(RECORD_TIME).alias("first_seen"),
        F.max(RECORD_TIME).alias("last_seen"),
        count("*").alias("messages"),
    )
    return partial_sessions_df.drop("stretch")


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    taxi_window = Window.partitionBy("taxi_id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inactivity_micros = unix_micros("first_seen") - unix_micros(previous_end)
    numbered_df = partial_sessions_df.withColumn(
        "is_break", inactivity_micros > gap_seconds * 1_000_000
    ).withColumn("session_no", count_if("is_break").over(taxi_window))
    sessions_df = numbered_df.groupBy("taxi_id", "session_no").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )
    return sessions_df.drop("session_no")
