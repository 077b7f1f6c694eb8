"""Bronze table queries: ad hoc SQL, short trips, pagination, partition stats and extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
)

from flagfall.functions.columns import ColumnOrName
from flagfall.functions.numbers import to_double
from flagfall.functions.text import blank_to_null
from flagfall.operators.scans import add_row_numbers
from flagfall.schemas import (
    PARTITION_COLUMNS,
    RECORD_TIME,
    SHORT_TRIP_SECONDS,
    TEXT_COLUMNS,
    TRIP_COLUMNS,
)
from flagfall.sources.csv_files import read_csv_raw, write_csv
from flagfall.sources.datasets import copy_bronze_table, load, table_path
from flagfall.sources.parquet_table import ParquetTable
from flagfall.sources.workspace import new_work_folder, work_scope

BRONZE_VIEW = "bronze_trips"
PAGE_ROWS = 20

# Default query when the user provides none: companies ranked by number of short trips.
SHORT_TRIPS_BY_COMPANY = f"""
SELECT company, count(*) AS short_trips
FROM {BRONZE_VIEW}
WHERE try_cast(trip_seconds AS double) < {SHORT_TRIP_SECONDS}
GROUP BY company
ORDER BY short_trips DESC, company NULLS FIRST
"""

_PREVIEW_COLUMNS = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_seconds",
    "trip_miles",
)
# Pages that end within this many rows use a per-task top-N instead of a full sort.
_SHALLOW_ROWS = 10_000


def run_bronze_sql(
    bronze: DataFrame, statement: str, view_name: str = BRONZE_VIEW
) -> DataFrame:
    """Register `bronze` as the temporary view `view_name` and run a Spark SQL statement."""
    bronze.createOrReplaceTempView(view_name)
    return bronze.sparkSession.sql(statement)


def short_trips(
    bronze: DataFrame,
    max_seconds: float = SHORT_TRIP_SECONDS,
    columns: Sequence[str] = ("trip_miles",),
) -> DataFrame:
    """Return the raw values of `columns` for rows with a parsed duration below `max_seconds`."""
    return bronze.filter(to_double("trip_seconds") < max_seconds).select(*columns)


def paginate_rows(
    rows: DataFrame,
    page: int = 1,
    page_size: int = PAGE_ROWS,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return one page of rows with a `row_no` column, sorting by all columns by default.

    Pages never overlap, provided rows with equal sort keys are identical in every column.
    """
    if page < 1 or page_size < 1:
        raise ValueError("Pages and their rows are counted from 1.")
    order_by = order_by or rows.columns
    last_row_no = page * page_size
    if last_row_no <= _SHALLOW_ROWS:
        row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered_df = (
            rows.orderBy(*order_by).limit(last_row_no).withColumn("row_no", row_no)
        )
    else:
        numbered_df = add_row_numbers(rows, order_by)
    is_on_page = col("row_no").between(last_row_no - page_size + 1, last_row_no)
    return numbered_df.filter(is_on_page).select("row_no", *rows.columns)


def preview_latest_rows(
    bronze: DataFrame, page: int = 1, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Return one page of the main bronze columns, latest records first."""
    order_by = [desc(RECORD_TIME), *_PREVIEW_COLUMNS]
    return paginate_rows(
        bronze.select(RECORD_TIME, *_PREVIEW_COLUMNS), page, page_size, order_by
    )


def partition_inventory(bronze: DataFrame) -> DataFrame:
    """Summarize each partition: row count, distinct trips and taxis, unparsed rows, time range."""
    return bronze.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct(blank_to_null("trip_id")).alias("trips"),
        count_distinct(blank_to_null("taxi_id")).alias("taxis"),
        count_if(coalesce(*TRIP_COLUMNS).isNull()).alias("unparsed_rows"),
        F.min(RECORD_TIME).alias("first_record"),
        F.max(RECORD_TIME).alias("last_record"),
    )


def filter_by_ingestion_date(bronze: DataFrame, first: date, last: date) -> DataFrame:
    """Return rows ingested from `first` to `last` inclusive, pruning all other partitions."""

    def to_partition_struct(day: date) -> Column:
        fields = zip(PARTITION_COLUMNS, (day.year, day.month, day.day))
        return struct(*(lit(value).alias(name) for name, value in fields))

    is_in_range = struct(*PARTITION_COLUMNS).between(
        to_partition_struct(first), to_partition_struct(last)
    )
    return bronze.dropna(subset=PARTITION_COLUMNS).filter(is_in_range)


def export_date_range(
    bronze: DataFrame, first: date, last: date, output_path: str
) -> None:
    """Export the text columns for an ingestion date range to CSV for sharing or replay."""
    write_csv(
        filter_by_ingestion_date(bronze, first, last).select(*TEXT_COLUMNS), output_path
    )


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the committed rows of the bronze table."""
    return ParquetTable(spark, table_path(data_dir, "bronze_trips")).read()


def bronze_short_trips(
    spark: SparkSession, data_dir: str, max_seconds: float = SHORT_TRIP_SECONDS
) -> DataFrame:
    """Return the distance of each short trip, leaving the `bronze_trips` view registered."""
    bronze_scan(spark, data_dir).createOrReplaceTempView(BRONZE_VIEW)
    return short_trips(spark.table(BRONZE_VIEW), max_seconds)


def bronze_statement(
    spark: SparkSession, data_dir: str, statement: str = SHORT_TRIPS_BY_COMPANY
) -> DataFrame:
    """Run a SQL statement against `bronze_trips` and return the full result."""
    return run_bronze_sql(bronze_scan(spark, data_dir), statement)


def bronze_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = SHORT_TRIPS_BY_COMPANY
) -> DataFrame:
    """Run a SQL statement against `bronze_trips` and return the first page of results."""
    return bronze_statement(spark, data_dir, statement).limit(PAGE_ROWS)


def bronze_page_preview(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """Return one deterministic page of the bronze table, latest records first."""
    return preview_latest_rows(load(spark, data_dir, "bronze_trips"), page)


def bronze_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partition of the bronze table."""
    return partition_inventory(load(spark, data_dir, "bronze_trips"))


def bronze_date_range_extract(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 30),
    last: date = date(2024, 1, 2),
) -> DataFrame:
    """Export an ingestion date range to CSV and read the files back."""
    output_path = new_work_folder(spark, "extract")
    with work_scope(spark):
        export_date_range(
            copy_bronze_table(spark, data_dir).read(), first, last, output_path
        )
    return read_csv_raw(spark, output_path)
