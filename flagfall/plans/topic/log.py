"""Record counts and offset gaps in the message log. `records` inputs follow `RECORD_SCHEMA`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from flagfall.operators.scans import add_row_numbers, bucket_by_offset
from flagfall.schemas import POSITION_COLUMNS
from flagfall.sources.datasets import load

_TOPIC_PARTITION_COLUMNS = ("topic", "record_partition")


def count_records(records: DataFrame) -> DataFrame:
    """Count the records sent to each topic."""
    return records.groupBy("topic").agg(count("*").alias("records_sent"))


def partition_balance(records: DataFrame) -> DataFrame:
    """Return each partition's record count, bytes, offsets and load relative to the topic mean.

    Producers choose the partition for keyless messages, and a hot partition fills its broker first.
    """
    value_size = zeroifnull(octet_length("record_value"))
    partition_stats_df = records.groupBy(*_TOPIC_PARTITION_COLUMNS).agg(
        count("*").alias("records"),
        F.sum(value_size).alias("value_bytes"),
        F.max(value_size).alias("largest_value"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.max("record_timestamp").alias("last_record"),
    )
    mean_records = avg("records").over(Window.partitionBy("topic"))
    return partition_stats_df.withColumn("load_factor", col("records") / mean_records)


def progress_marks(records: DataFrame, every: int = 1000) -> DataFrame:
    """Report when each topic's record count reached each multiple of `every` and its total."""
    order_by = ["record_timestamp", *POSITION_COLUMNS]
    numbered_df = add_row_numbers(
        records.select("topic", *order_by), order_by, by=["topic"]
    )
    is_final = col("row_no") == col("group_rows")
    return numbered_df.filter((col("row_no") % every == 0) | is_final).select(
        "topic",
        col("row_no").alias("records_sent"),
        col("record_timestamp").alias("reached_at"),
        is_final.alias("is_final"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records of each topic partition.

    Records are bucketed by offset so that the buckets can be sorted in parallel. Only the first
    and last records of each bucket are compared across the partition.
    """
    record = struct("record_offset", "record_timestamp").alias("record")
    bucket_id = bucket_by_offset().alias("slice_no")
    bucketed_df = records.select(*_TOPIC_PARTITION_COLUMNS, bucket_id, record)

    bucket_window = Window.partitionBy(*_TOPIC_PARTITION_COLUMNS, "slice_no").orderBy(
        "record.record_offset"
    )
    intra_bucket_gaps_df = _find_offset_gaps(
        bucketed_df, lag("record").over(bucket_window), col("record")
    )
    bounds_df = bucketed_df.groupBy(*_TOPIC_PARTITION_COLUMNS, "slice_no").agg(
        F.min("record").alias("first"), F.max("record").alias("last")
    )
    partition_window = Window.partitionBy(*_TOPIC_PARTITION_COLUMNS).orderBy("slice_no")
    return intra_bucket_gaps_df.union(
        _find_offset_gaps(bounds_df, lag("last").over(partition_window), col("first"))
    )


def audit_positions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count one topic's records that are stored once, duplicated or missing, per partition.

    The `stored` table must have been ingested with partition and offset columns. `not_on_topic`
    counts stored offsets that are absent from the topic, usually because they have expired.
    """
    combined_df = records.select(*POSITION_COLUMNS, lit(True).alias("is_record")).union(
        stored.select(*POSITION_COLUMNS, lit(False)).dropna()
    )
    positions_df = combined_df.groupBy(*POSITION_COLUMNS).agg(
        bool_or("is_record").alias("on_topic"),
        count_if(~col("is_record")).alias("copies"),
    )
    on_topic = col("on_topic")
    copies = col("copies")
    missing_offset = when(copies == 0, col("record_offset"))
    return positions_df.groupBy("record_partition").agg(
        count_if(on_topic).alias("records"),
        count_if(on_topic & (copies == 1)).alias("stored_once"),
        count_if(on_topic & (copies > 1)).alias("repeated"),
        count(missing_offset).alias("missing"),
        F.min(missing_offset).alias("first_missing"),
        F.max(missing_offset).alias("last_missing"),
        count_if(~on_topic).alias("not_on_topic"),
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each topic of the log."""
    return count_records(load(spark, data_dir, "topic_records"))


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic in the log."""
    return partition_balance(load(spark, data_dir, "topic_records"))


def replay_progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's progress every 1,000 records and at the final total."""
    return progress_marks(load(spark, data_dir, "topic_records"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the log, which may indicate data loss."""
    return offset_gaps(load(spark, data_dir, "topic_records"))


def _find_offset_gaps(
    df: DataFrame, prev_record: Column, next_record: Column
) -> DataFrame:
    pairs_df = df.select(
        *_TOPIC_PARTITION_COLUMNS,
        prev_record.alias("before"),
        next_record.alias("after"),
    )
    prev_offset = col("before.record_offset")
    next_offset = col("after.record_offset")
    return pairs_df.filter(next_offset - prev_offset > 1).select(
        *_TOPIC_PARTITION_COLUMNS,
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_records"),
        col("before.record_timestamp").alias("time_before"),
        col("after.record_timestamp").alias("time_after"),
    )
