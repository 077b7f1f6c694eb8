"""Bronze ingestion: append every record of the trip topic to a date-partitioned raw table."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.messages import bronze_rows
from flagfall.schemas import PARTITION_COLUMNS, POSITION_COLUMNS, RECORD_TIME
from flagfall.sources.datasets import copy_bronze_table, trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import Table
from flagfall.sources.topics import Offsets, Topic
from flagfall.streaming.metrics import start_append_stream_with_metrics
from flagfall.streaming.running import (
    StreamRun,
    pin_checkpoint_setting,
    create_temp_run_config,
    start_append_stream,
)

logger = logging.getLogger(__name__)


def start_ingest(
    topic: Topic,
    bronze: Table,
    run: StreamRun,
    *,
    start_time: datetime | None = None,
    extra_fields: Sequence[str] = (),
    keep_position: bool = False,
    strict: bool = False,
    metrics: Table | None = None,
) -> StreamingQuery:
    """Stream a topic into a bronze table, one row per record, without a shuffle.

    - `start_time` starts a new checkpoint at that time instead of at the earliest offset.
    - `extra_fields` are additional payload fields to store. They are added to an existing schema.
    - `keep_position` stores each record's partition and offset.
    - `strict` fails the stream if an ingestion timestamp yields no date, instead of writing null.
    - `metrics` receives one row per batch. For a given checkpoint, set it always or never.
    """
    if topic.has_time_index:
        records = topic.read_stream(start_time)
    else:
        records = topic.read_stream(
            resolve_starting_offsets(topic, run.checkpoint, start_time)
        )
    passthrough_columns = POSITION_COLUMNS if keep_position else ()
    transform = partial(
        bronze_rows, extra_fields=extra_fields, keep=passthrough_columns, strict=strict
    )
    if metrics is None:
        return start_append_stream(transform(records), bronze, run)
    return start_append_stream_with_metrics(records, transform, bronze, metrics, run)


def resolve_starting_offsets(
    topic: Topic, checkpoint: str, start_time: datetime | None
) -> Offsets | None:
    """Return a checkpoint's starting offset per partition, or None to start from the earliest.

    The offsets are resolved and saved when the checkpoint is new, so a restart cannot change them.
    """
    spark, run = topic.spark, StreamRun(checkpoint)
    should_seek = start_time is not None and run.is_new(spark)
    requested_offsets = (
        sorted(topic.offsets_at(start_time).items()) if should_seek else None
    )
    if (
        saved_offsets := pin_checkpoint_setting(
            spark, run, "starting_offsets", requested_offsets
        )
    ) is None:
        return None
    offsets = dict(saved_offsets)
    logger.info(
        "The partitions of %s are read from these offsets: %s", topic.name, offsets
    )
    return offsets


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole trip topic and return the resulting bronze table."""
    bronze = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    start_ingest(
        trip_topic(spark, data_dir), bronze, create_temp_run_config(spark)
    ).awaitTermination()
    return bronze.read()


def ingest_from_timestamp(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = datetime(2024, 1, 31, 12, tzinfo=UTC),
) -> DataFrame:
    """Ingest the trip topic from `start_time` into a new bronze table and return its records."""
    bronze = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    topic = trip_topic(spark, data_dir)
    run = create_temp_run_config(spark)
    start_ingest(
        topic, bronze, run, start_time=start_time, keep_position=True
    ).awaitTermination()
    return bronze.read().select(
        *POSITION_COLUMNS, RECORD_TIME, "trip_id", "ingestion_date"
    )


def ingest_with_new_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("vehicle_type", "shared_ride"),
) -> DataFrame:
    """Ingest into a copy of bronze with schema evolution, and count rows by date and `fields`."""
    bronze = copy_bronze_table(spark, data_dir)
    topic = trip_topic(spark, data_dir)
    run = create_temp_run_config(spark)
    start_ingest(topic, bronze, run, extra_fields=fields).awaitTermination()
    return (
        bronze.read()
        .groupBy("ingestion_date", *fields)
        .agg(count("*").alias("row_count"))
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip topic and return each batch's row count, offsets, duration and throughput."""
    bronze = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    metrics = create_work_table(spark, "batch-metrics")
    topic = trip_topic(spark, data_dir)
    run = create_temp_run_config(spark)
    start_ingest(topic, bronze, run, metrics=metrics).awaitTermination()
    return metrics.read()
