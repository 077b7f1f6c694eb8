"""Detect payload schema drift and recover trips that the fixed schema cannot parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_overlap,
    col,
    count,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from flagfall.functions.text import snake_case
from flagfall.operators.messages import (
    STRING_MAP_TYPE,
    decode_envelope,
    parse_json_payload,
)
from flagfall.schemas import POSITION_COLUMNS, RECORD_TIME, TEXT_COLUMNS, TRIP_COLUMNS
from flagfall.sources.datasets import trip_topic

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+")'
# Maps the first character of a JSON value to its type, once `_mark_strings` has been applied.
_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def key_types(records: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level key and JSON type."""
    marked_df = decode_envelope(records).withColumn(
        "json_payload", _mark_strings("json_payload")
    )
    payloads_df = parse_json_payload(marked_df, STRING_MAP_TYPE)
    # Nearly all messages share a few schemas, so aggregate by schema before exploding the keys.
    first_chars = transform(map_values("payload"), lambda value: substring(value, 1, 1))
    grouped_by_schema = _reverse_entries(
        payloads_df, map_keys("payload"), first_chars
    ).groupBy("keys", "values")
    schema_stats_df = grouped_by_schema.agg(
        count("*").alias("messages"),
        F.min(RECORD_TIME).alias("first_seen"),
        F.max(RECORD_TIME).alias("last_seen"),
    )
    entries_df = schema_stats_df.withColumn("key", explode(array_distinct("keys")))
    json_type = _json_type(_lookup_value(col("key"))).alias("json_type")
    field_stats_df = entries_df.groupBy(
        substr("key", lit(2)).alias("field_name"), json_type
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return field_stats_df.withColumn("in_schema", col("field_name").isin(*TEXT_COLUMNS))


def recover_uncleaned(
    records: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Recover trips that land in bronze as nulls because their payload keys are raw CSV headers.

    The `keep` columns precede the 24 string fields and may include the record's partition, offset
    and timestamp.
    """
    trip_columns = lit(list(TRIP_COLUMNS))
    raw_keys = map_keys("payload")
    payloads_df = parse_json_payload(
        decode_envelope(records, POSITION_COLUMNS), STRING_MAP_TYPE
    )
    unmatched_df = payloads_df.filter(~arrays_overlap(raw_keys, trip_columns))
    normalized_df = _reverse_entries(
        unmatched_df, transform(raw_keys, snake_case), map_values("payload")
    )
    return normalized_df.filter(arrays_overlap("keys", trip_columns)).select(
        *keep, *(_lookup_value(lit(name)).alias(name) for name in TEXT_COLUMNS)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key and JSON type on the trip topic to show what the fixed schema drops."""
    return key_types(trip_topic(spark, data_dir).read())


def uncleaned_payload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips that were published to the trip topic without header normalization."""
    return recover_uncleaned(trip_topic(spark, data_dir).read())


def _mark_strings(json_column: str) -> Column:
    """Prefix every JSON string, including keys, with a space to distinguish "12" from 12."""
    # Without escapes each quote opens or closes a string, and a space after a string is harmless.
    all_quotes_marked = replace(json_column, lit('"'), lit('" '))
    opening_quotes_marked = regexp_replace(json_column, _JSON_STRING_PATTERN, '" $1')
    return when(col(json_column).contains("\\"), opening_quotes_marked).otherwise(
        all_quotes_marked
    )


def _reverse_entries(payloads_df: DataFrame, keys: Column, values: Column) -> DataFrame:
    """Add reversed `keys` and `values` arrays so lookups find the last value of a duplicate key."""
    return payloads_df.withColumns({"keys": reverse(keys), "values": reverse(values)})


def _lookup_value(key: Column) -> Column:
    return get("values", (array_position("keys", key) - 1).cast("int"))


def _json_type(first_char: Column) -> Column:
    json_type = when(first_char.isNull(), "null")
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")
