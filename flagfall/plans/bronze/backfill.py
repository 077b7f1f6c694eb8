"""Reconcile bronze with its source CSV and backfill missing trips."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from flagfall.functions.text import hash_columns, is_filled
from flagfall.functions.times import fixed_or_current_timestamp, format_iso_timestamp
from flagfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from flagfall.operators.joins import lookup_join, materialize_and_check_broadcast
from flagfall.operators.messages import (
    add_date_partitions,
    ingestion_date,
    add_ingestion_timestamp,
)
from flagfall.operators.projections import add_missing_text_columns
from flagfall.schemas import (
    BRONZE_COLUMNS,
    RECORD_TIME,
    INGESTION_TIMESTAMP,
    TRIP_COLUMNS,
)
from flagfall.sources.datasets import FIXED_CLOCK, copy_bronze_table, load
from flagfall.sources.tables import Table
from flagfall.sources.workspace import materialize_with_count

# Gives the Bloom filter a false positive rate of about 1%.
_BLOOM_BITS_PER_ID = 10


def reconcile(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each source trip ID as 'missing' from bronze, 'differs', 'surplus' or 'matched'.

    Nulls and empty strings are treated as equal because CSV cannot distinguish them. Both sides
    are hashed, unioned and counted instead of being joined row by row.
    """
    row_hash = hash_columns(*TRIP_COLUMNS).alias("version")
    source_hashes_df = _normalize_trips_with_id(source).select(
        "trip_id", row_hash, lit(True).alias("is_source")
    )
    bronze_hashes_df = _filter_by_source_ids(
        _normalize_trips_with_id(bronze), source, row_hash
    )
    combined_df = source_hashes_df.union(
        bronze_hashes_df.withColumn("is_source", lit(False))
    )
    version_counts_df = combined_df.groupBy("trip_id", "version").agg(
        count_if("is_source").alias("sent"), count_if(~col("is_source")).alias("landed")
    )
    trip_counts_df = version_counts_df.groupBy("trip_id").agg(
        F.sum("sent").alias("source_rows"),
        F.sum("landed").alias("bronze_rows"),
        F.sum(when(col("landed") == 0, col("sent")).otherwise(0)).alias(
            "unmatched_rows"
        ),
    )
    status = (
        when(col("bronze_rows") == 0, "missing")
        .when(col("unmatched_rows") > 0, "differs")
        .when(col("bronze_rows") > col("source_rows"), "surplus")
        .otherwise("matched")
    )
    return trip_counts_df.filter(col("source_rows") > 0).withColumn("status", status)


def backfill_missing_trips(
    source: DataFrame, bronze: Table, clock: datetime | None = None
) -> int:
    """Append distinct source rows whose trip ID is missing from bronze and return their count.

    Rows are timestamped as if they had been replayed at `clock`. The backfill is idempotent.
    """
    clock = clock or datetime.now(UTC)
    existing_ids_df = _filter_by_source_ids(
        bronze.read().select("trip_id"), source
    ).distinct()
    missing_df = lookup_join(
        _normalize_trips_with_id(source), existing_ids_df, ["trip_id"], "left_anti"
    ).distinct()
    missing_df, missing_count = materialize_with_count(missing_df)
    if missing_count:
        timestamped_df = add_ingestion_timestamp(missing_df, clock).withColumn(
            RECORD_TIME, fixed_or_current_timestamp(clock)
        )
        bronze.append(
            add_date_partitions(ingestion_date(timestamped_df)).select(*BRONZE_COLUMNS)
        )
    return missing_count


def source_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cleaned CSV trip is matched, duplicated, changed or missing in bronze."""
    return reconcile(
        load(spark, data_dir, "cleaned_trips"), load(spark, data_dir, "bronze_trips")
    )


def bronze_backfill_missing_trips(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Backfill a copy of bronze and return the added rows. A second run verifies completeness."""
    source = load(spark, data_dir, "cleaned_trips")
    bronze = copy_bronze_table(spark, data_dir)
    backfill_missing_trips(source, bronze, clock)
    if missing_count := backfill_missing_trips(source, bronze, clock):
        raise RuntimeError(
            f"{missing_count} trips were still missing after the backfill."
        )
    return bronze.read().filter(
        col(INGESTION_TIMESTAMP)
        == format_iso_timestamp(fixed_or_current_timestamp(clock))
    )


def _filter_by_source_ids(
    df: DataFrame, source: DataFrame, *columns: Column
) -> DataFrame:
    """Select `trip_id` and `columns` from rows whose ID is in `source`, shuffling nothing else.

    A Bloom filter can be broadcast even when the ID set is far too large to. It removes most
    non-matching rows before the exact join.
    """
    ids_df, id_count = materialize_with_count(
        _normalize_trips_with_id(source).select("trip_id").distinct()
    )
    bloom_filter_df, can_broadcast = materialize_and_check_broadcast(
        build_bloom_filter(ids_df, id_count, _BLOOM_BITS_PER_ID)
    )
    if can_broadcast:
        df = probe_bloom_filter(
            df, ["trip_id"], broadcast(bloom_filter_df), "likely"
        ).filter("likely")
    # Use an inner join: Spark would push a semi join below the projection and shuffle full rows.
    return lookup_join(df.select("trip_id", *columns), ids_df, ["trip_id"], "inner")


def _normalize_trips_with_id(df: DataFrame) -> DataFrame:
    trips_df = add_missing_text_columns(df, TRIP_COLUMNS).select(*TRIP_COLUMNS)
    return trips_df.filter(is_filled("trip_id")).fillna("")
