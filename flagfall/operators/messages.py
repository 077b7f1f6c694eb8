"""Serialize rows to timestamped JSON messages, and deserialize topic records to rows.

A message has a payload if its value is exactly one JSON object in UTF-8. Keys match exactly,
duplicate keys take the last value, and non-string values are read as compact JSON strings.
"""

import secrets
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    day,
    format_string,
    from_json,
    get,
    inline,
    lit,
    month,
    raise_error,
    struct,
    to_json,
    try_validate_utf8,
    when,
    year,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from flagfall.functions.columns import named
from flagfall.functions.numbers import finite_or_null
from flagfall.functions.times import (
    fixed_or_current_timestamp,
    format_iso_timestamp,
    stamp_date,
)
from flagfall.operators.projections import flatten_struct
from flagfall.schemas import (
    BRONZE_COLUMNS,
    PARTITION_COLUMNS,
    RECORD_TIME,
    INGESTION_TIMESTAMP,
    TEXT_COLUMNS,
    text_schema,
)

# Schema for a payload whose keys are not known in advance. Entry order is preserved.
STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def add_ingestion_timestamp(
    df: DataFrame, fixed_time: datetime | None = None, *, only_missing: bool = False
) -> DataFrame:
    """Set `ingestion_timestamp` to the send time, on all rows or only where it is null."""
    timestamp = format_iso_timestamp(fixed_or_current_timestamp(fixed_time))
    if only_missing and INGESTION_TIMESTAMP in df.columns:
        timestamp = coalesce(INGESTION_TIMESTAMP, timestamp)
    return df.withColumn(INGESTION_TIMESTAMP, timestamp)


def encode_json(df: DataFrame) -> DataFrame:
    """Serialize each row to `record_value`, a UTF-8 JSON object with all columns in order.

    Null fields are included. JSON has no NaN or infinity, so those become null too.
    """
    fields = []
    for column in df.schema:
        is_float = isinstance(column.dataType, (DoubleType, FloatType))
        value = named(column.name)
        fields.append(finite_or_null(value).alias(column.name) if is_float else value)
    json_text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return df.select(json_text.cast("binary").alias("record_value"))


def decode_envelope(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode records to `json_payload` (null if invalid UTF-8), the record time and `keep`."""
    return records.select(
        try_validate_utf8(col("record_value").cast("string")).alias("json_payload"),
        col("record_timestamp").alias(RECORD_TIME),
        *keep,
    )


def parse_json_payload(messages: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Parse `json_payload` into `payload`, which is null unless it is exactly one JSON object."""
    # `from_json` ignores anything after the first value, and parses `null` like `{}`. Wrapping the
    # payload in an array that ends with a sentinel element detects both. The sentinel is random,
    # so a message cannot forge that element or the array's key.
    sentinel = f"_{secrets.token_hex(8)}"
    is_map = isinstance(schema, MapType)
    element_schema = schema if is_map else StructType([*schema]).add(sentinel, "string")
    wrapped = concat(
        lit(f'{{"{sentinel}":['), "json_payload", lit(f',{{"{sentinel}":""}}]}}')
    )
    wrapper_schema = (
        StructType().add(sentinel, ArrayType(element_schema)).add("_corrupt", "string")
    )
    parsed = from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    is_valid = col("_corrupt").isNull() & get(sentinel, 1)[sentinel].isNotNull()
    payload = get(sentinel, 0) if is_map else get(sentinel, 0).dropFields(sentinel)
    # The generator blocks predicate pushdown, which would repeat the parse in each later filter.
    parsed_df = messages.select("*", inline(array(parsed)))
    return parsed_df.withColumn("payload", when(is_valid, payload)).drop(
        *wrapper_schema.names
    )


def extract_payload_fields(
    records: DataFrame, fields: Sequence[str] = TEXT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return payload `fields` as strings, the record time, `keep` and `has_payload` per record."""
    parsed_df = parse_json_payload(decode_envelope(records, keep), text_schema(fields))
    flagged_df = parsed_df.withColumn("has_payload", col("payload").isNotNull())
    return flatten_struct(flagged_df, "payload", [RECORD_TIME, *keep, "has_payload"])


def ingestion_date(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `ingestion_date`, parsed from the date prefix of the ingestion timestamp.

    A timestamp without a date gives null, or fails the job if `strict`. Nulls never fail the job.
    """
    date = stamp_date(INGESTION_TIMESTAMP)
    if strict:
        error_message = format_string(
            "Malformed ingestion stamp: '%s'", INGESTION_TIMESTAMP
        )
        date = coalesce(
            date, when(col(INGESTION_TIMESTAMP).isNotNull(), raise_error(error_message))
        )
    return df.withColumn("ingestion_date", date)


def add_date_partitions(df: DataFrame) -> DataFrame:
    """Derive the year, month and day partition columns from `ingestion_date`."""
    date_parts: list[Column] = [
        extract("ingestion_date") for extract in (year, month, day)
    ]
    return df.withColumns(dict(zip(PARTITION_COLUMNS, date_parts)))


def bronze_rows(
    records: DataFrame,
    *,
    extra_fields: Sequence[str] = (),
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Convert topic records to bronze rows, appending the payload's `extra_fields` and `keep`.

    No record is dropped: one without a payload gives a row of nulls.
    """
    fields_df = extract_payload_fields(records, [*TEXT_COLUMNS, *extra_fields], keep)
    bronze_df = add_date_partitions(ingestion_date(fields_df, strict=strict))
    return bronze_df.select(*BRONZE_COLUMNS, *map(named, extra_fields), *keep)
