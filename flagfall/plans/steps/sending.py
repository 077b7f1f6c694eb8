"""Producer-side pipeline steps, from cleaned CSV rows to topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flagfall.operators.messages import (
    encode_json,
    extract_payload_fields,
    add_ingestion_timestamp,
)
from flagfall.operators.projections import split_by_required_ids, typed_trips
from flagfall.plans.bronze.browsing import paginate_rows
from flagfall.schemas import TEXT_COLUMNS
from flagfall.sources.csv_files import read_csv_raw, write_csv
from flagfall.sources.datasets import FIXED_CLOCK, load
from flagfall.sources.topics import FolderTopic, Topic
from flagfall.sources.workspace import new_work_folder


def read_published_trips(topic: Topic) -> DataFrame:
    """Return the topic name and the 24 string fields of every message on the topic."""
    return extract_payload_fields(topic.read(), keep=["topic"]).select(
        "topic", *TEXT_COLUMNS
    )


def cleaned_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one page of the cleaned trips, sorted by all columns."""
    return paginate_rows(load(spark, data_dir, "cleaned_trips"), page)


def cleaned_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips to CSV and read them back."""
    path = new_work_folder(spark, "csv")
    write_csv(load(spark, data_dir, "cleaned_trips"), path)
    return read_csv_raw(spark, path)


def cleaned_as_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast cleaned trips to the typed schema, defaulting ingestion timestamps to `FIXED_CLOCK`."""
    typed_df = typed_trips(load(spark, data_dir, "cleaned_trips"))
    return add_ingestion_timestamp(typed_df, FIXED_CLOCK, only_missing=True)


def cleaned_id_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips with the result of validating their required IDs."""
    valid_df, rejected_df = split_by_required_ids(
        load(spark, data_dir, "cleaned_trips")
    )
    return valid_df.withColumn("verdict", lit("valid")).unionByName(rejected_df)


def stamped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips with the producer's ingestion timestamp."""
    return add_ingestion_timestamp(load(spark, data_dir, "cleaned_trips"), FIXED_CLOCK)


def encoded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each timestamped trip to its JSON payload string."""
    messages_df = encode_json(stamped_trips(spark, data_dir))
    return messages_df.select(col("record_value").cast("string").alias("json_payload"))


def published_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timestamped trips to a new topic in one batch and read them back."""
    topic = FolderTopic(spark, new_work_folder(spark, "topic"))
    topic.publish(encode_json(stamped_trips(spark, data_dir)))
    return read_published_trips(topic)
