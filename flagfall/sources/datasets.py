"""Dataset readers. A dataset is a directory with one `<table>.parquet` snapshot per stage.

- `export_lines`: raw CSV exports, one row per record (`file_id`, `line_no`, `line_text`).
- `cleaned_trips`: the 23 trip columns of a cleaned CSV.
- `topic_records`: the message log, as received by a consumer.
- `bronze_trips`: the raw table with 29 columns.
- `trip_telemetry`: typed trip records with 22 fields.
- `community_areas`: the city's areas with their district and centre.

Every function in this package that takes `(spark, data_dir)` runs one job on a dataset. The dataset
is never modified; all job output is written to a new work directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.schemas import PARTITION_COLUMNS, TRIP_TOPIC
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import Table
from flagfall.sources.topics import FolderTopic

# Jobs running on a dataset timestamp rows with this value so that results are reproducible.
FIXED_CLOCK = datetime(2024, 2, 12, 6, 0, 0, 250_000, tzinfo=UTC)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    reader = spark.readStream.schema(load(spark, data_dir, table_name).schema)
    return reader.parquet(table_path(data_dir, table_name), recursiveFileLookup=True)


def trip_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the trip topic backed by a dataset's message log."""
    return FolderTopic(spark, table_path(data_dir, "topic_records"), TRIP_TOPIC)


def copy_bronze_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy a dataset's bronze rows into a date-partitioned table that a job can safely modify."""
    table = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    table.append(table.clustered(load(spark, data_dir, "bronze_trips")))
    return table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{table_name}.parquet"
