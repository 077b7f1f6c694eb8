"""Bronze table maintenance: compaction, retention and repair of missing ingestion dates.

Each job is idempotent, commits atomically and rewrites only the affected partitions. Each returns
a report of its changes.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from flagfall.functions.times import utc_date
from flagfall.operators.messages import add_date_partitions
from flagfall.schemas import PARTITION_COLUMNS, RECORD_TIME
from flagfall.sources.datasets import copy_bronze_table
from flagfall.sources.tables import Partition, Table, partition_condition
from flagfall.sources.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20

_PARTITIONS_PER_COMMIT = 100


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a table's small files and return `files_before` and `files_after` per partition.

    Partitions below the target size are compacted into one file. Larger ones are skipped if their
    files average about half the target or more; otherwise they are rewritten without a shuffle,
    one task per output file. Commits are batched so that an interrupted run keeps its progress.
    """
    keys = table.partition_by
    target_file_count = greatest(ceil(F.sum("file_bytes") / target_bytes), lit(1))
    grouped_files = table.data_files().groupBy(*keys)
    before_df = materialize(
        grouped_files.agg(
            F.count("*").alias("files_before"), target_file_count.alias("_files")
        )
    )
    fragmented_df = before_df.filter(col("files_before") >= 2 * col("_files"))
    targets = [
        (tuple(row[: len(keys)]), row["_files"]) for row in fragmented_df.collect()
    ]
    for start in range(0, len(targets), _PARTITIONS_PER_COMMIT):
        _compact_partitions(
            table, dict(targets[start : start + _PARTITIONS_PER_COMMIT])
        )
    after_df = table.data_files().groupBy(*keys).agg(F.count("*").alias("files_after"))
    return _combine_counts(keys, before_df.drop("_files"), after_df)


def compact_bronze(bronze: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Run `compact` and also report each partition's resulting row and distinct trip ID counts."""
    file_counts_df = compact(bronze, target_bytes)
    grouped_rows = bronze.read().groupBy(*bronze.partition_by)
    row_counts_df = grouped_rows.agg(
        F.count("*").alias("row_count"), count_distinct("trip_id").alias("trip_ids")
    )
    return _combine_counts(bronze.partition_by, row_counts_df, file_counts_df)


def purge_before(bronze: Table, cutoff: date) -> DataFrame:
    """Delete rows ingested before `cutoff` and return before and after row counts per date.

    Rows without an ingestion date fall back to the UTC date of their record timestamp.
    """
    ingestion_date = col("ingestion_date")
    # Avoid coalesce so that Parquet statistics can be used to skip fully expired files.
    is_retained = (ingestion_date >= cutoff) | (
        ingestion_date.isNull() & (utc_date(RECORD_TIME) >= cutoff)
    )
    grouped_rows = bronze.read().groupBy(*bronze.partition_by, ingestion_date)
    before_df = materialize(
        grouped_rows.agg(
            F.count("*").alias("rows_before"), count_if(is_retained).alias("staying")
        )
    )
    if partitions := bronze.partitions_of(
        before_df.filter(col("staying") < col("rows_before"))
    ):
        bronze.rewrite(partitions, lambda df: df.filter(is_retained))
    after_df = (
        bronze.read().groupBy(ingestion_date).agg(F.count("*").alias("rows_after"))
    )
    report_df = _combine_counts(
        ["ingestion_date"], before_df.select(ingestion_date, "rows_before"), after_df
    )
    return report_df.withColumn("rows_deleted", col("rows_before") - col("rows_after"))


def repair_undated_rows(bronze: Table) -> DataFrame:
    """Move rows with any null ingestion date column to the partition for their record timestamp.

    Returns each partition's total `row_count` and the number of `moved_rows` it received.
    """
    is_undated = col("ingestion_date").isNull()
    for name in PARTITION_COLUMNS:
        is_undated |= col(name).isNull()

    def get_corrected_rows(df: DataFrame) -> DataFrame:
        undated_df = df.filter(is_undated)
        return add_date_partitions(
            undated_df.withColumn("ingestion_date", utc_date(RECORD_TIME))
        )

    def repair_partitions(df: DataFrame) -> DataFrame:
        return bronze.clustered(
            df.filter(~is_undated).unionByName(get_corrected_rows(df))
        )

    with_origin_df = bronze.read().withColumn("origin", struct(*PARTITION_COLUMNS))
    moved_counts_df = materialize(
        get_corrected_rows(with_origin_df)
        .groupBy("origin", *PARTITION_COLUMNS)
        .agg(F.count("*").alias("moved_rows"))
    )
    if partitions := bronze.partitions_of(moved_counts_df.select("origin.*")):
        bronze.rewrite(partitions, repair_partitions)
    after_df = (
        bronze.read().groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("row_count"))
    )
    return _combine_counts(
        list(PARTITION_COLUMNS), after_df, moved_counts_df.drop("origin")
    )


def bronze_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Run a retention purge on a copy of the bronze table and return the report."""
    return purge_before(copy_bronze_table(spark, data_dir), cutoff)


def bronze_undated_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair undated rows in a copy of the bronze table and return the report."""
    return repair_undated_rows(copy_bronze_table(spark, data_dir))


def _compact_partitions(table: Table, file_counts: Mapping[Partition, int]) -> None:
    """Rewrite partitions in a single commit, each into at most the given number of files."""
    keys = table.partition_by
    large_partitions = {
        partition: count for partition, count in file_counts.items() if count > 1
    }

    def repartition_for_write(df: DataFrame) -> DataFrame:
        small_df = df.filter(f"NOT ({partition_condition(keys, large_partitions)})")
        repartitioned_df = (
            small_df.repartition(*keys) if keys else small_df.repartition(1)
        )
        coalesced_dfs = (
            df.filter(partition_condition(keys, [partition])).coalesce(count)
            for partition, count in large_partitions.items()
        )
        return reduce(DataFrame.union, coalesced_dfs, repartitioned_df)

    table.rewrite(file_counts.keys(), repartition_for_write)


def _combine_counts(
    keys: list[str], left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Sum the counts from both inputs per key, including null keys. Missing counts become 0."""
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    count_columns = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
