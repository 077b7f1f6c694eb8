"""Streaming jobs that handle resent trips, whether duplicates or corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    greatest,
    lit,
    log10,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.numbers import to_number
from flagfall.functions.text import blank_to_null, hash_columns, is_filled
from flagfall.functions.times import parse_trip_date
from flagfall.operators.joins import lookup_join
from flagfall.operators.messages import extract_payload_fields
from flagfall.schemas import POSITION_COLUMNS, RECORD_TIME, TRIP_COLUMNS
from flagfall.sources.datasets import load, trip_topic
from flagfall.sources.parquet_table import ParquetTable, create_work_table
from flagfall.sources.tables import MicroBatch, Table
from flagfall.sources.topics import Topic
from flagfall.sources.workspace import materialize
from flagfall.streaming.changes import STATE_GROUPS, deduplicate_by_version
from flagfall.streaming.running import (
    StreamRun,
    pin_checkpoint_setting,
    create_temp_run_config,
    validate_checkpoint_for_table,
    start_append_stream,
    start_foreach_materialized_batch,
)

# Partition both revenue tables by trip date so that a batch rewrites only the affected dates.
REVENUE_PARTITION = ("trip_date",)

# Amounts are summed exactly within bands of this many orders of magnitude. Band 0 starts at 0.001.
_BAND_DIGITS = 9
_USUAL_BAND_START = -3
_LOWEST_BAND = -34
_DEDUP_SALTS = 1024


def start_resend_dedup(
    topic: Topic, table: Table, run: StreamRun, forget_after: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each trip version, however far apart its duplicates arrive.

    The state holds 32-byte hashes instead of rows. Spark shuffles all duplicates of a key to one
    task, so rows are first deduplicated on a salted key, which bounds the skew from hot keys.

    `forget_after`, such as '30 days', is the state TTL: a duplicate arriving after it may be
    written again. It uses processing time, so no record is ever dropped as late data.
    """
    trips = _read_messages_with_trip_id(topic, TRIP_COLUMNS).select(
        *TRIP_COLUMNS,
        hash_columns(*TRIP_COLUMNS).alias("version"),
        pmod(F.hash(*POSITION_COLUMNS), _DEDUP_SALTS).alias("salt"),
    )
    if forget_after:
        timestamped_df = trips.withColumn("arrived_at", current_timestamp())
        trips = timestamped_df.withWatermark("arrived_at", forget_after)

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.dropDuplicatesWithinWatermark(keys)
            if forget_after
            else df.dropDuplicates(keys)
        )

    partially_deduped_df = deduplicate(trips, ["version", "salt"])
    deduped_df = deduplicate(partially_deduped_df, ["version"]).select(*TRIP_COLUMNS)
    return start_append_stream(deduped_df, table, run)


def start_known_trip_check(
    topic: Topic,
    history: DataFrame,
    table: Table,
    run: StreamRun,
    bucket_rows: int = 200_000,
) -> StreamingQuery:
    """Label each message 'new', 'resent' or 'changed' against a static bronze history.

    A new checkpoint builds an index of trip IDs and row hashes once, bucketed by ID with about
    `bucket_rows` rows per bucket. A batch reads only its IDs' buckets, regardless of history size.
    """
    spark = table.spark
    version = hash_columns(*TRIP_COLUMNS).alias("version")
    index = ParquetTable(spark, f"{run.checkpoint}/history_index", ["bucket"])
    required_buckets = None if index.exists() else history.count() // bucket_rows + 1
    num_buckets = pin_checkpoint_setting(
        spark, run, "history_buckets", required_buckets
    )
    bucket = pmod(xxhash64("trip_id"), lit(num_buckets)).alias("bucket")
    if not index.exists():
        version_counts = (
            history.filter(is_filled("trip_id"))
            .groupBy(bucket, "trip_id", version)
            .count()
        )
        index.append(index.clustered(version_counts))

    def label_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        candidates = index.read(index.partitions_of(batch_df.select(bucket))).drop(
            "bucket"
        )
        trip_ids = batch_df.select("trip_id").distinct()
        known_versions = materialize(
            lookup_join(candidates, trip_ids, ["trip_id"], "left_semi")
        )
        history_counts = known_versions.groupBy("trip_id").agg(
            F.sum("count").alias("history_rows")
        )
        joined_df = lookup_join(batch_df, history_counts, ["trip_id"], "left")
        joined_df = lookup_join(
            joined_df, known_versions.drop("trip_id"), ["version"], "left"
        )
        table.append(_add_match_status(joined_df), batch)

    messages = _read_messages_with_trip_id(topic, TRIP_COLUMNS).select(
        *POSITION_COLUMNS, "trip_id", version
    )
    placeholder_columns = dict.fromkeys(
        ["history_rows", "count"], lit(None).cast("bigint")
    )
    table.add_columns(
        _add_match_status(messages.withColumns(placeholder_columns)).schema
    )
    return start_foreach_materialized_batch(messages, label_batch, run)


def start_corrected_revenue(
    topic: Topic,
    sums: Table,
    summary: Table,
    run: StreamRun,
    state_groups: int = STATE_GROUPS,
) -> StreamingQuery:
    """Maintain daily revenue per company, using only the latest message for each trip.

    The state holds each trip's current contribution. A batch adds its new amounts to the small
    `sums` table and retracts the ones they replace, so stored trips are never rescanned. The sums
    are decimals, so rounding errors do not accumulate. A group with no trips left is deleted.

    `state_groups` is fixed when the checkpoint is created.
    """
    revenue_columns = ["trip_date", "company", "trip_total"]
    versions = _read_messages_with_trip_id(
        topic, ["trip_id", "trip_start_timestamp", *revenue_columns[1:]]
    ).select(
        "trip_id",
        parse_trip_date("trip_start_timestamp").alias("trip_date"),
        blank_to_null("company").alias("company"),
        to_number("trip_total").alias("trip_total"),
        unix_micros(RECORD_TIME).alias("recorded"),
        *POSITION_COLUMNS,
    )
    order_by = [col(name) for name in ("recorded", *POSITION_COLUMNS)]
    validate_checkpoint_for_table(sums, run)
    num_groups = pin_checkpoint_setting(sums.spark, run, "state_groups", state_groups)
    latest_versions = deduplicate_by_version(
        versions, "trip_id", order_by, revenue_columns, num_groups
    )
    changes = latest_versions.select(*revenue_columns, "replaced")

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_deltas(existing_df: DataFrame) -> DataFrame:
            return sums.clustered(
                _sum_deltas(existing_df.unionByName(deltas)).filter("trips > 0")
            )

        replaced_df = batch_df.filter("replaced IS NOT NULL").select("replaced.*")
        deltas = _to_signed_deltas(batch_df, 1).unionByName(
            _to_signed_deltas(replaced_df, -1)
        )
        dates = sums.partitions_of(deltas)
        sums.rewrite(dates, merge_deltas, batch)
        summary.rewrite(
            dates,
            lambda _: summary.clustered(_aggregate_daily_revenue(sums.read(dates))),
            batch,
        )

    sums.add_columns(_to_signed_deltas(changes, 1).schema)
    summary.add_columns(_aggregate_daily_revenue(sums.read([])).schema)
    return start_foreach_materialized_batch(changes, apply_batch, run)


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct trip version in the trip topic."""
    table = create_work_table(spark, "versions")
    start_resend_dedup(
        trip_topic(spark, data_dir), table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read()


def stream_known_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip topic's messages with their match status against the bronze table."""
    table = create_work_table(spark, "labelled")
    topic = trip_topic(spark, data_dir)
    history = load(spark, data_dir, "bronze_trips")
    start_known_trip_check(
        topic, history, table, create_temp_run_config(spark)
    ).awaitTermination()
    return table.read()


def stream_revenue_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per company from the trip topic, with corrections applied."""
    sums = create_work_table(spark, "counted-trips", REVENUE_PARTITION)
    summary = create_work_table(spark, "revenue", REVENUE_PARTITION)
    topic = trip_topic(spark, data_dir)
    start_corrected_revenue(
        topic, sums, summary, create_temp_run_config(spark)
    ).awaitTermination()
    return summary.read()


def _read_messages_with_trip_id(topic: Topic, fields: Sequence[str]) -> DataFrame:
    return extract_payload_fields(topic.read_stream(), fields, POSITION_COLUMNS).filter(
        is_filled("trip_id")
    )


def _add_match_status(joined_df: DataFrame) -> DataFrame:
    status = (
        when(col("history_rows").isNull(), "new")
        .when(col("count").isNotNull(), "resent")
        .otherwise("changed")
    )
    history_rows = zeroifnull("history_rows").alias("history_rows")
    return joined_df.select(
        *POSITION_COLUMNS, "trip_id", history_rows, status.alias("status")
    )


def _to_signed_deltas(trips: DataFrame, sign: int) -> DataFrame:
    """Convert trips to signed deltas, banded by magnitude so small amounts keep their precision."""
    total = col("trip_total")
    band = zeroifnull(floor((log10(F.abs(total)) - _USUAL_BAND_START) / _BAND_DIGITS))
    banded_df = trips.withColumn("band", greatest(band, lit(_LOWEST_BAND)))
    return banded_df.select(
        "trip_date",
        "company",
        when(total.isNotNull(), col("band")).alias("band"),
        lit(sign).cast("long").alias("trips"),
        (sign * total / _band_scale_factor()).cast("decimal(38,20)").alias("amount"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy("trip_date", "company", "band")
    return grouped.agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))


def _aggregate_daily_revenue(sums: DataFrame) -> DataFrame:
    revenue = F.sum(col("amount").cast("double") * _band_scale_factor()).alias(
        "revenue"
    )
    return sums.groupBy("trip_date", "company").agg(
        F.sum("trips").alias("trips"), revenue
    )


def _band_scale_factor() -> Column:
    return F.pow(10.0, col("band") * _BAND_DIGITS)
