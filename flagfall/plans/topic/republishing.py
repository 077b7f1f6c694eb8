"""Republish bronze rows to a topic for consumers that need messages the log no longer retains."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.messages import encode_json, extract_payload_fields
from flagfall.schemas import TEXT_COLUMNS
from flagfall.sources.datasets import load
from flagfall.sources.topics import FolderTopic, Topic
from flagfall.sources.workspace import new_work_folder


def republish_rows(bronze_df: DataFrame, topic: Topic) -> int:
    """Publish each row's 24 string fields as one message and return the message count.

    Unlike replaying an extract, this preserves nulls and the original ingestion timestamps, so
    re-ingesting the messages yields the same fields and dates as the original ingestion.
    """
    return topic.publish(encode_json(bronze_df.select(*TEXT_COLUMNS)))


def bronze_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all bronze rows to a new topic and read their fields back."""
    topic = FolderTopic(spark, new_work_folder(spark, "topic"))
    republish_rows(load(spark, data_dir, "bronze_trips"), topic)
    return extract_payload_fields(topic.read()).select(*TEXT_COLUMNS)
