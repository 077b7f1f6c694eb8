"""Subcommands that maintain the bronze table or derive other tables from it."""

from datetime import date

from flagfall.cli.job import (
    BRONZE_TABLE_OPTION,
    CSV_OPTION,
    RESULT_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    Job,
    optional_option,
    required_option,
)
from flagfall.plans.bronze import maintenance
from flagfall.plans.bronze.backfill import backfill_missing_trips
from flagfall.plans.bronze.browsing import export_date_range, filter_by_ingestion_date
from flagfall.plans.bronze.quarantine import recover_quarantined_messages
from flagfall.plans.quality import rules
from flagfall.plans.silver import trips
from flagfall.plans.topic.republishing import republish_rows
from flagfall.plans.topic.typed_messages import publish_typed_trips
from flagfall.schemas import PARTITION_COLUMNS
from flagfall.sources.parquet_table import ParquetTable
from flagfall.sources.tables import Table

commands = CommandRegistry()

_TABLE_OPTION = required_option("--table", "path of the table")
_SILVER_OPTION = required_option("--silver", "path of the silver table")
_TRIPS_OPTION = required_option("--trips", "path of a table of typed trips")
_DATE_RANGE_OPTIONS = (
    required_option("--first", "first ingestion day", type=date.fromisoformat),
    required_option("--last", "last ingestion day", type=date.fromisoformat),
)
_MEGABYTE = 2**20


@commands.add(
    BRONZE_TABLE_OPTION,
    *_DATE_RANGE_OPTIONS,
    required_option("--output", "folder for the CSV files"),
)
def extract(job: Job) -> None:
    """Export an ingestion date range as CSV for sharing or replay."""
    export_date_range(
        job.bronze().read(), job.options.first, job.options.last, job.options.output
    )


@commands.add(BRONZE_TABLE_OPTION, *_DATE_RANGE_OPTIONS, *TOPIC_OPTIONS)
def republish(job: Job) -> None:
    """Republish an ingestion date range to a topic, preserving the original timestamps."""
    filtered_df = filter_by_ingestion_date(
        job.bronze().read(), job.options.first, job.options.last
    )
    print(f"{republish_rows(filtered_df, job.topic())} messages sent")


@commands.add(CSV_OPTION, BRONZE_TABLE_OPTION)
def backfill(job: Job) -> None:
    """Backfill the bronze table with missing trips from cleaned CSV files."""
    print(f"{backfill_missing_trips(job.csv(), job.bronze())} rows added")


@commands.add(
    _TABLE_OPTION,
    optional_option(
        "--partition-by", "its partition columns", nargs="*", default=PARTITION_COLUMNS
    ),
    optional_option(
        "--target-mb",
        "file size to aim for",
        type=int,
        default=maintenance.TARGET_FILE_BYTES // _MEGABYTE,
    ),
    *RESULT_OPTIONS,
)
def compact(job: Job) -> None:
    """Compact a table's small files. Safe to run concurrently with ingestion."""
    table = job.table(job.options.table, job.options.partition_by)
    job.show(maintenance.compact(table, job.options.target_mb * _MEGABYTE))


@commands.add(
    BRONZE_TABLE_OPTION,
    required_option("--before", "first day to keep", type=date.fromisoformat),
    *RESULT_OPTIONS,
)
def purge(job: Job) -> None:
    """Delete bronze rows ingested before a cutoff date."""
    job.show(
        maintenance.purge_before(job.bronze(), job.options.before).orderBy(
            "ingestion_date"
        )
    )


@commands.add(BRONZE_TABLE_OPTION, *RESULT_OPTIONS)
def file_undated(job: Job) -> None:
    """Move bronze rows without an ingestion date to the partition for their record timestamp."""
    job.show(maintenance.repair_undated_rows(job.bronze()).orderBy(*PARTITION_COLUMNS))


@commands.add(
    BRONZE_TABLE_OPTION, required_option("--quarantine", "path of the quarantine table")
)
def release(job: Job) -> None:
    """Move quarantined messages to bronze if unnormalized keys were their only error."""
    print(
        f"{recover_quarantined_messages(job.table(job.options.quarantine), job.bronze())} messages released"
    )


@commands.add(_TABLE_OPTION)
def retired_files(job: Job) -> None:
    """List directories that a Parquet table no longer references and that can be deleted."""
    for path in ParquetTable(job.spark, job.options.table).retired_paths():
        print(path)


@commands.add(
    BRONZE_TABLE_OPTION,
    required_option("--valid", "path of the table for rows with both ids"),
    required_option("--rejected", "path of the table for the others"),
)
def split_ids(job: Job) -> None:
    """Split bronze rows into valid and rejected tables, requiring both a trip id and a taxi id."""
    valid_table = job.table(job.options.valid, PARTITION_COLUMNS)
    trips.write_valid_and_rejected(
        job.bronze().read(), valid_table, job.table(job.options.rejected)
    )


@commands.add(
    BRONZE_TABLE_OPTION,
    required_option("--failures", "path of the table for failing rows"),
    *RESULT_OPTIONS,
)
def validate(job: Job) -> None:
    """Store bronze rows that fail a data quality rule, and score each ingestion date."""
    scores_df = rules.validate(job.bronze().read(), job.table(job.options.failures))
    job.show(scores_df.orderBy("ingestion_date", "rule_name"))


@commands.add(BRONZE_TABLE_OPTION, _SILVER_OPTION)
def silver_rebuild(job: Job) -> None:
    """Overwrite the silver table with the latest typed version of each bronze trip."""
    trips.rebuild_silver(job.bronze().read(), _get_silver_table(job))


@commands.add(_TRIPS_OPTION, _SILVER_OPTION)
def silver_import(job: Job) -> None:
    """Overwrite the silver table with trips that are already typed."""
    trips.import_silver(job.table(job.options.trips).read(), _get_silver_table(job))


@commands.add(
    BRONZE_TABLE_OPTION,
    _SILVER_OPTION,
    optional_option(
        "--since",
        "merge only the ingestion days from this one",
        type=date.fromisoformat,
    ),
)
def silver_merge(job: Job) -> None:
    """Upsert new and corrected bronze trips into the silver table."""
    bronze_df = job.bronze().read()
    start_date = job.options.since
    incoming_df = (
        filter_by_ingestion_date(bronze_df, start_date, date.max)
        if start_date
        else bronze_df
    )
    trips.merge_into_silver(incoming_df, _get_silver_table(job))


@commands.add(_TRIPS_OPTION, *TOPIC_OPTIONS)
def publish_typed(job: Job) -> None:
    """Publish typed trips to a topic, preserving numeric types and nulls."""
    print(
        f"{publish_typed_trips(job.table(job.options.trips).read(), job.topic())} messages sent"
    )


def _get_silver_table(job: Job) -> Table:
    return job.table(job.options.silver, trips.SILVER_PARTITION_COLUMNS)
