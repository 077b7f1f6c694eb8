"""Helpers for building small test inputs and comparing results with DuckDB SQL.

All IDs, names and messages generated by the tests are synthetic.
"""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.schemas import (
    RECORD_SCHEMA,
    RECORD_TIME,
    TEXT_COLUMNS,
    TRIP_TOPIC,
    TYPED_TRIP_SCHEMA,
    text_schema,
)

# Force small inputs through the large-data code paths: salted joins, and many slices and tasks.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)

BRONZE_SCHEMA = (
    text_schema(TEXT_COLUMNS)
    .add(RECORD_TIME, "timestamp")
    .add("ingestion_date", "date")
    .add("ingestion_year", "integer")
    .add("ingestion_month", "integer")
    .add("ingestion_day", "integer")
)


def dataset_path(name: str) -> str:
    """Return the directory of a sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def minutes_after_noon(minutes: float) -> datetime:
    """Return `NOON` plus the given number of minutes."""
    return NOON + timedelta(minutes=minutes)


def format_trip_time(minutes: float) -> str:
    """Format `minutes_after_noon(minutes)` as a trip timestamp string."""
    return f"{minutes_after_noon(minutes):%Y-%m-%d %H:%M:%S}"


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(row_dicts, schema), schema)


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, ({RECORD_TIME: NOON, **row} for row in rows), BRONZE_SCHEMA)


def make_typed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, TYPED_TRIP_SCHEMA)


def make_record(
    offset: int,
    value: dict | str | bytes | None,
    timestamp: datetime = NOON,
    **overrides,
) -> dict:
    """Build a record on partition 0 of the trip topic, then apply any field `overrides`."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "record_offset": offset,
        "record_partition": 0,
        "topic": TRIP_TOPIC,
        "record_value": payload.encode() if isinstance(payload, str) else payload,
        "record_timestamp": timestamp,
        **overrides,
    }


def append_to_log(log_dir: Path, records: Iterable[dict]) -> None:
    """Append one Parquet file to a message log, with a later mtime than all previous files."""
    log_dir.mkdir(exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    path = log_dir / f"{file_index:04}.parquet"
    pq.write_table(make_arrow_table(records, RECORD_SCHEMA), path)
    os.utime(path, (minutes_after_noon(file_index).timestamp(),) * 2)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def diff_against_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> str | None:
    """Describe the first mismatch between `result` and the SQL output, or return None if equal."""
    result = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(statement, data_dir)
    if _describe_columns(result) != _describe_columns(expected):
        return f"columns {_describe_columns(result)} instead of {_describe_columns(expected)}"
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (result, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_match, row, expected_row)):
            return f"{row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    )


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {str(field.type).partition('[')[0]}" for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
