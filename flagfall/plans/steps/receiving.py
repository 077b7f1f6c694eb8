"""Consumer-side pipeline steps, from topic records to bronze rows."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.numbers import safe_numeric_cast
from flagfall.operators.messages import (
    bronze_rows,
    add_date_partitions,
    decode_envelope,
    ingestion_date,
    parse_json_payload,
    extract_payload_fields,
)
from flagfall.operators.projections import flatten_struct
from flagfall.plans.bronze.browsing import short_trips
from flagfall.schemas import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_TIME,
    INGESTION_TIMESTAMP,
    TEXT_COLUMNS,
    text_schema,
)
from flagfall.sources.datasets import load, load_stream, trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.streaming.ingest import start_ingest
from flagfall.streaming.running import create_temp_run_config, start_append_stream


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trip topic records into a table from the earliest offset and return them."""
    archive_table = create_work_table(spark, "archive")
    records = trip_topic(spark, data_dir).read_stream()
    start_append_stream(
        records, archive_table, create_temp_run_config(spark)
    ).awaitTermination()
    return archive_table.read()


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload string and record timestamp of each message on the trip topic."""
    return decode_envelope(trip_topic(spark, data_dir).read())


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip record's partition, offset, `has_payload` flag and parsed fields."""
    fields_df = extract_payload_fields(
        trip_topic(spark, data_dir).read(), keep=POSITION_COLUMNS
    )
    return fields_df.select(*POSITION_COLUMNS, "has_payload", *TEXT_COLUMNS)


def flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's 24 parsed fields into columns, followed by the record timestamp."""
    parsed_df = parse_json_payload(
        decoded_records(spark, data_dir), text_schema(TEXT_COLUMNS)
    )
    return flatten_struct(parsed_df, "payload", [RECORD_TIME])


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ingestion timestamp and the ingestion date derived from it."""
    timestamps_df = extract_payload_fields(
        trip_topic(spark, data_dir).read(), [INGESTION_TIMESTAMP], POSITION_COLUMNS
    )
    return ingestion_date(timestamps_df.select(*POSITION_COLUMNS, INGESTION_TIMESTAMP))


def filed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze partition columns for each message."""
    return add_date_partitions(dated_records(spark, data_dir))


def partitioned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain Parquet snapshot of bronze, streamed into a table partitioned by ingestion date."""
    bronze_table = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    stream_df = load_stream(spark, data_dir, "bronze_trips")
    start_append_stream(
        stream_df, bronze_table, create_temp_run_config(spark)
    ).awaitTermination()
    return bronze_table.read()


def resumed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, restart from the checkpoint and return bronze rows with their partition offsets."""
    bronze_table = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    topic = trip_topic(spark, data_dir)
    run_config = create_temp_run_config(spark)
    for _ in range(2):
        start_ingest(
            topic, bronze_table, run_config, keep_position=True
        ).awaitTermination()
    return bronze_table.read()


def cast_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's duration, both raw and cast to double with `try_cast` semantics."""
    seconds = safe_numeric_cast("trip_seconds").alias("seconds")
    return load(spark, data_dir, "bronze_trips").select(
        "trip_id", "trip_seconds", seconds
    )


def topic_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance of every short trip on the trip topic, without writing to bronze."""
    return short_trips(bronze_rows(trip_topic(spark, data_dir).read()))
