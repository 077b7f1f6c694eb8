"""DuckDB SQL equivalents of the message log reports."""

from flagfall.functions.sql import (
    MESSAGE_CTES,
    TEXT_SELECT_LIST,
    TRIP_COLUMN_NAMES,
    format_each,
    to_snake_case,
    to_utc,
)
from flagfall.schemas import TEXT_COLUMNS

RECORD_COUNTS = (
    "SELECT topic, count(*) AS records_sent FROM topic_records GROUP BY topic"
)

REPUBLISHED_FIELDS = f"SELECT {TEXT_SELECT_LIST} FROM bronze_trips"

PARTITION_BALANCE = f"""
SELECT topic, record_partition, count(*) AS records,
       sum(size)::BIGINT AS value_bytes, max(size)::INTEGER AS largest_value,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       {to_utc("max(record_timestamp)")} AS last_record,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_factor
FROM (SELECT *, coalesce(octet_length(record_value), 0) AS size FROM topic_records)
GROUP BY topic, record_partition
"""

PROGRESS_MARKS = f"""
SELECT topic,
       row_number() OVER (
           PARTITION BY topic ORDER BY record_timestamp, record_partition, record_offset
       ) AS records_sent,
       {to_utc("record_timestamp")} AS reached_at,
       records_sent = count(*) OVER (PARTITION BY topic) AS is_final
FROM topic_records
QUALIFY records_sent % 1000 = 0 OR is_final
"""

OFFSET_GAPS = f"""
SELECT topic, record_partition,
       lag(record_offset) OVER log + 1 AS first_missing, record_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_records,
       {to_utc("lag(record_timestamp) OVER log")} AS time_before,
       {to_utc("record_timestamp")} AS time_after
FROM topic_records
WINDOW log AS (PARTITION BY topic, record_partition ORDER BY record_offset)
QUALIFY missing_records > 0
"""

KEY_TYPES = f"""
WITH {MESSAGE_CTES},
entries AS (
    SELECT record_timestamp, keys, list_reverse(json_type(payload, '$.*')) AS types,
           unnest(list_distinct(keys)) AS field_name
    FROM payloads
)
SELECT field_name,
       regexp_replace(
           lower(types[list_position(keys, field_name)]), '.*int|double', 'number'
       ).replace('varchar', 'string') AS json_type,
       count(*) AS messages,
       min(record_timestamp) AS first_seen, max(record_timestamp) AS last_seen,
       list_contains({list(TEXT_COLUMNS)}, field_name) AS in_schema
FROM entries GROUP BY ALL
"""

RECOVERED_TRIPS = f"""
WITH {MESSAGE_CTES},
unread AS (
    SELECT *, [{to_snake_case("name")} FOR name IN keys] AS clean_keys
    FROM payloads WHERE NOT list_has_any(keys, {TRIP_COLUMN_NAMES})
)
SELECT record_partition, record_offset,
       {format_each("texts[list_position(clean_keys, '{0}')] AS {0}", TEXT_COLUMNS)}
FROM unread WHERE list_has_any(clean_keys, {TRIP_COLUMN_NAMES})
"""
