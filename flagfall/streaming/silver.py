"""Streaming upserts from the topic directly into the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.times import parse_trip_date, stamp_instant
from flagfall.operators.messages import extract_payload_fields
from flagfall.operators.projections import has_required_ids, typed_trips
from flagfall.schemas import POSITION_COLUMNS, RECORD_TIME, INGESTION_TIMESTAMP
from flagfall.sources.datasets import trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import MicroBatch, Table
from flagfall.sources.topics import Topic
from flagfall.streaming.changes import STATE_GROUPS, deduplicate_by_version
from flagfall.streaming.running import (
    StreamRun,
    pin_checkpoint_setting,
    create_temp_run_config,
    key_bucket,
    validate_checkpoint_for_table,
    start_foreach_materialized_batch,
)

SILVER_STREAM_PARTITION = ("trip_date", "id_bucket")


def start_silver_merge(
    topic: Topic,
    silver: Table,
    run: StreamRun,
    buckets: int | None = None,
    state_groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Upsert the latest typed row per trip, by ingestion time, record time, partition and offset.

    The state stores each trip's version and date, which avoids a table scan. New trips are
    appended, and an update rewrites only one of the `buckets` for the trip's previous date.

    The number of `state_groups` is pinned when the checkpoint is created.
    """
    arrival_columns = [RECORD_TIME, *POSITION_COLUMNS]
    messages_df = extract_payload_fields(
        topic.read_stream(), keep=POSITION_COLUMNS
    ).filter(has_required_ids())
    trips_df = typed_trips(messages_df, arrival_columns).withColumn(
        "trip_date", parse_trip_date("trip_start_timestamp")
    )
    version_timestamps = [
        unix_micros(stamp_instant(INGESTION_TIMESTAMP)),
        unix_micros(RECORD_TIME),
    ]
    validate_checkpoint_for_table(silver, run)
    num_state_groups = pin_checkpoint_setting(
        silver.spark, run, "state_groups", state_groups
    )
    latest_df = deduplicate_by_version(
        trips_df,
        "trip_id",
        [*version_timestamps, *map(col, POSITION_COLUMNS)],
        ["trip_date"],
        num_state_groups,
    )
    is_update = col("replaced").isNotNull()
    changes_df = latest_df.drop(*arrival_columns).withColumns(
        {
            "outcome": when(is_update, "updated").otherwise("inserted"),
            "id_bucket": key_bucket(silver.spark, run, "trip_id", buckets),
        }
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(updates_df, "trip_id", "left_anti")
            return silver.clustered(unchanged_df.unionByName(batch_df.drop("replaced")))

        updates_df = batch_df.filter(is_update).select(
            "trip_id", "replaced.trip_date", "id_bucket"
        )
        silver.rewrite(silver.partitions_of(updates_df), merge_changes, batch)

    silver.add_columns(changes_df.drop("replaced").schema)
    return start_foreach_materialized_batch(changes_df, upsert_batch, run)


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed row for each trip on the trip topic, by ingestion timestamp."""
    silver = create_work_table(spark, "silver", SILVER_STREAM_PARTITION)
    start_silver_merge(
        trip_topic(spark, data_dir), silver, create_temp_run_config(spark)
    ).awaitTermination()
    return silver.read().drop("outcome", "id_bucket")
