"""Build and upsert the silver table (one typed row per trip) from bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from flagfall.functions.times import parse_trip_date, stamp_instant
from flagfall.operators.projections import (
    has_required_ids,
    split_by_required_ids,
    typed_trips,
)
from flagfall.operators.versions import greatest_per_key
from flagfall.schemas import (
    RECORD_TIME,
    INGESTION_TIMESTAMP,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
    TYPED_TRIP_SCHEMA,
)
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import Table
from flagfall.sources.workspace import materialize

SILVER_PARTITION_COLUMNS = ("trip_date",)
# The `outcome` column is added by the first import or merge.
SILVER_SCHEMA = (
    StructType([*TYPED_TRIP_SCHEMA]).add("trip_date", "date").add("outcome", "string")
)


def write_valid_and_rejected(
    bronze_df: DataFrame, valid_table: Table, rejected_table: Table
) -> None:
    """Write rows with both required IDs to one table and the rest, with a reason, to another."""
    valid_df, rejected_df = split_by_required_ids(bronze_df)
    valid_table.overwrite(valid_df)
    rejected_table.overwrite(rejected_table.clustered(rejected_df))


def get_latest_trips(bronze_df: DataFrame) -> DataFrame:
    """Return the latest typed row per trip by record timestamp, skipping rows missing either ID."""
    valid_df = bronze_df.filter(has_required_ids()).select(*TEXT_COLUMNS, RECORD_TIME)
    return _with_trip_date(
        typed_trips(greatest_per_key(valid_df, ["trip_id"], [RECORD_TIME]))
    )


def rebuild_silver(bronze_df: DataFrame, silver_table: Table) -> None:
    """Overwrite the silver table with the latest version of every trip in bronze."""
    silver_table.overwrite(silver_table.clustered(get_latest_trips(bronze_df)))


def import_silver(trips_df: DataFrame, silver_table: Table) -> None:
    """Overwrite the silver table with already typed trips, keeping the latest row per trip."""
    latest_df = _deduplicate_trips(
        trips_df.filter(has_required_ids()).select(*TYPED_COLUMNS)
    )
    silver_table.overwrite(
        silver_table.clustered(
            _with_trip_date(latest_df).withColumn("outcome", lit("kept"))
        )
    )


def merge_into_silver(bronze_df: DataFrame, silver_table: Table) -> None:
    """Upsert into silver: insert new trips and update those with a later ingestion timestamp.

    Only partitions containing an outdated trip are rewritten, so merging the same rows again
    modifies no files. The `outcome` column records how each row was written: 'inserted' or
    'updated' by a merge, otherwise 'kept' or null.
    """
    incoming_df = typed_trips(bronze_df.filter(has_required_ids()))
    silver_table.add_columns(SILVER_SCHEMA)
    existing_df = materialize(_find_existing_trips(incoming_df, silver_table))
    is_outdated = col("is_outdated")
    outdated_ids_df = existing_df.filter(is_outdated).select("trip_id")

    joined_df = _deduplicate_trips(incoming_df).join(
        existing_df.hint("merge"), "trip_id", "left"
    )
    outcome = (
        when(is_outdated, "updated")
        .when(is_outdated.isNull(), "inserted")
        .alias("outcome")
    )
    upserts_df = _with_trip_date(
        joined_df.select(*TYPED_COLUMNS, outcome).dropna(subset="outcome")
    )

    def apply_upserts(target_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.join(outdated_ids_df, "trip_id", "left_anti")
        return silver_table.clustered(upserts_df.unionByName(unchanged_df))

    silver_table.rewrite(
        silver_table.partitions_of(existing_df.filter(is_outdated)), apply_upserts
    )


def typed_trip_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every bronze row to the typed trip schema."""
    return typed_trips(load(spark, data_dir, "bronze_trips"))


def required_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid and rejected tables and return each row's validation result."""
    valid_table = create_work_table(spark, "valid")
    rejected_table = create_work_table(spark, "rejected")
    write_valid_and_rejected(
        load(spark, data_dir, "bronze_trips"), valid_table, rejected_table
    )
    combined_df = (
        valid_table.read()
        .withColumn("verdict", lit("valid"))
        .unionByName(rejected_table.read())
    )
    return combined_df.select("trip_id", "taxi_id", RECORD_TIME, "verdict")


def silver_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table from the full bronze table and return its rows."""
    silver_table = create_work_table(spark, "silver", SILVER_PARTITION_COLUMNS)
    rebuild_silver(load(spark, data_dir, "bronze_trips"), silver_table)
    return silver_table.read()


def silver_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a silver table with existing typed trips, upsert bronze into it and return its rows."""
    silver_table = create_work_table(spark, "silver", SILVER_PARTITION_COLUMNS)
    import_silver(load(spark, data_dir, "trip_telemetry"), silver_table)
    merge_into_silver(load(spark, data_dir, "bronze_trips"), silver_table)
    return silver_table.read().drop(*SILVER_PARTITION_COLUMNS)


def _deduplicate_trips(trips_df: DataFrame) -> DataFrame:
    """Keep the latest row per trip by ingestion timestamp. Invalid timestamps sort as oldest."""
    timestamped_df = trips_df.withColumn(
        "stamped_at", stamp_instant(INGESTION_TIMESTAMP)
    )
    return greatest_per_key(timestamped_df, ["trip_id"], ["stamped_at"]).drop(
        "stamped_at"
    )


def _find_existing_trips(incoming_df: DataFrame, silver_table: Table) -> DataFrame:
    """Return the ID, partition and `is_outdated` flag of silver rows that match incoming trips."""
    max_timestamps_df = incoming_df.groupBy("trip_id").agg(
        F.max(stamp_instant(INGESTION_TIMESTAMP)).alias("offered_at")
    )
    # The join key is unique on both sides, so the join has no key skew.
    matched_df = silver_table.read().join(materialize(max_timestamps_df), "trip_id")
    incoming_ts = col("offered_at")
    is_outdated = coalesce(
        incoming_ts > stamp_instant(INGESTION_TIMESTAMP), incoming_ts.isNotNull()
    )
    return matched_df.select(
        "trip_id", *silver_table.partition_by, is_outdated.alias("is_outdated")
    )


def _with_trip_date(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn("trip_date", parse_trip_date("trip_start_timestamp"))
