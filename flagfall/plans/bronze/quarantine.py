"""Recover messages that were quarantined only because of unnormalized field names."""

from pyspark.sql.functions import col

from flagfall.functions.times import stamp_instant
from flagfall.operators.messages import add_date_partitions, ingestion_date
from flagfall.operators.projections import (
    has_required_ids,
    select_with_pushdown_barrier,
)
from flagfall.plans.topic.payloads import recover_uncleaned
from flagfall.schemas import (
    BRONZE_COLUMNS,
    POSITION_COLUMNS,
    RECORD_TIME,
    INGESTION_TIMESTAMP,
)
from flagfall.sources.tables import Table
from flagfall.sources.workspace import materialize_with_count


def recover_quarantined_messages(quarantine: Table, bronze: Table) -> int:
    """Move messages that are valid after field name normalization to bronze; return their count.

    Both tables must come from an ingest with quarantine enabled. Bronze is written first and
    skips log positions it already contains, so rerunning completes an interrupted recovery.
    """
    unparsed_df = quarantine.read().filter(col("verdict") == "no_trip_fields")
    records_df = unparsed_df.withColumnRenamed(RECORD_TIME, "record_timestamp")
    recovered_df = recover_uncleaned(records_df, keep=[*POSITION_COLUMNS, RECORD_TIME])
    is_valid = has_required_ids() & stamp_instant(INGESTION_TIMESTAMP).isNotNull()
    valid_df, valid_count = materialize_with_count(
        select_with_pushdown_barrier(recovered_df, "*").filter(is_valid)
    )
    if valid_count:
        positions_df = valid_df.select(*POSITION_COLUMNS)
        existing_df = bronze.read().join(
            positions_df, positions_df.columns, "left_semi"
        )
        new_df = add_date_partitions(
            ingestion_date(
                valid_df.join(existing_df, positions_df.columns, "left_anti")
            )
        )
        bronze.append(
            bronze.clustered(new_df.select(*BRONZE_COLUMNS, *POSITION_COLUMNS))
        )
        quarantine.rewrite(
            quarantine.partitions(),
            lambda df: df.join(positions_df, positions_df.columns, "left_anti"),
        )
    return valid_count
