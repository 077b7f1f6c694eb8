"""Publish and decode typed trips as messages, preserving numeric types and nulls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, json_object_keys

from flagfall.operators.messages import (
    decode_envelope,
    encode_json,
    parse_json_payload,
    add_ingestion_timestamp,
)
from flagfall.schemas import TYPED_COLUMNS, TYPED_TRIP_SCHEMA
from flagfall.sources.datasets import FIXED_CLOCK, load
from flagfall.sources.topics import FolderTopic, Topic
from flagfall.sources.workspace import new_work_folder


def publish_typed_trips(
    trips_df: DataFrame, topic: Topic, ingestion_time: datetime | None = None
) -> int:
    """Publish each typed trip as one message, adding an ingestion timestamp only if missing."""
    timestamped_df = add_ingestion_timestamp(
        trips_df.select(*TYPED_COLUMNS), ingestion_time, only_missing=True
    )
    return topic.publish(encode_json(timestamped_df))


def decode_typed_trips(records: DataFrame) -> DataFrame:
    """Return each message's JSON payload, key count and 22 typed fields."""
    return parse_json_payload(decode_envelope(records), TYPED_TRIP_SCHEMA).select(
        col("json_payload").alias("payload"),
        array_size(json_object_keys("json_payload")).alias("key_count"),
        "payload.*",
    )


def typed_record_publish(
    spark: SparkSession, data_dir: str, ingestion_time: datetime = FIXED_CLOCK
) -> DataFrame:
    """Publish the typed trips to a new topic and read them back."""
    topic = FolderTopic(spark, new_work_folder(spark, "topic"), "typed_trips")
    publish_typed_trips(load(spark, data_dir, "trip_telemetry"), topic, ingestion_time)
    return decode_typed_trips(topic.read())
