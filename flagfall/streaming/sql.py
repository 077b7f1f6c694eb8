"""DuckDB SQL reference queries for the final output of each stream over the trip topic."""

from flagfall.functions.sql import (
    BRONZE_SELECT_LIST,
    ENDED_AT,
    HAS_IDS,
    MESSAGE_CTES,
    STARTED_AT,
    TRIP_SELECT_LIST,
    TRIP_COLUMN_NAMES,
    TYPED_SELECT_LIST,
    format_each,
    is_not_blank,
    number,
    parse_timestamp_micros,
    blank_to_null,
    is_valid_location,
    whole,
)

_LATEST_RECORD_FIRST = (
    "record_timestamp DESC, record_partition DESC, record_offset DESC"
)

BRONZE_ROWS = f"WITH {MESSAGE_CTES} SELECT {BRONZE_SELECT_LIST} FROM messages"

REWOUND_ROWS = f"""
WITH {MESSAGE_CTES}
SELECT record_partition, record_offset, record_timestamp AS kafka_record_timestamp,
       trip_id, ingestion_date
FROM messages
QUALIFY max(record_timestamp) OVER (PARTITION BY record_partition ORDER BY record_offset)
        >= TIMESTAMP '2024-01-31 12:00:00'
"""

WIDENED_TABLE_COUNTS = f"""
WITH {MESSAGE_CTES},
widened AS (
    SELECT ingestion_date, texts[list_position(keys, 'vehicle_type')] AS vehicle_type,
           texts[list_position(keys, 'shared_ride')] AS shared_ride
    FROM messages
    UNION ALL
    SELECT ingestion_date, NULL, NULL FROM bronze_trips
)
SELECT *, count(*) AS row_count FROM widened GROUP BY ALL
"""

RECORD_VALIDATION_RESULTS = f"""
WITH {MESSAGE_CTES}
SELECT record_partition, record_offset,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_object'
            WHEN NOT list_has_any(keys, {TRIP_COLUMN_NAMES}) THEN 'no_trip_fields'
            WHEN NOT {HAS_IDS} THEN 'missing_id'
            WHEN {parse_timestamp_micros("ingestion_timestamp")} IS NULL THEN 'bad_stamp'
            ELSE 'accepted' END AS verdict,
       trip_id, if(verdict = 'accepted', NULL, octet_length(record_value)) AS quarantined_bytes
FROM messages
"""

LATE_RECORDS = f"""
WITH {MESSAGE_CTES}, timed AS (SELECT *, {ENDED_AT} AS ended_at FROM messages)
SELECT record_partition, record_offset, trip_id, ended_at,
       max(ended_at) OVER (
           PARTITION BY record_partition ORDER BY record_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS high_water,
       date_diff('second', ended_at, high_water) AS seconds_behind
FROM timed QUALIFY seconds_behind > 6 * 3600
"""

DISTINCT_VERSIONS = f"""
WITH {MESSAGE_CTES} SELECT DISTINCT {TRIP_SELECT_LIST} FROM messages WHERE {is_not_blank("trip_id")}
"""

KNOWN_TRIP_LABELS = f"""
WITH {MESSAGE_CTES}
SELECT record_partition, record_offset, m.trip_id, count(b.trip_id) AS history_rows,
       CASE WHEN history_rows = 0 THEN 'new'
            WHEN bool_or({format_each("m.{0} IS NOT DISTINCT FROM b.{0}", between=" AND ")}) THEN 'resent'
            ELSE 'changed' END AS status
FROM messages m LEFT JOIN bronze_trips b ON b.trip_id = m.trip_id
WHERE {is_not_blank("m.trip_id")} GROUP BY 1, 2, 3
"""

CORRECTED_REVENUE = f"""
WITH {MESSAGE_CTES},
latest AS (
    SELECT * FROM messages WHERE {is_not_blank("trip_id")}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_LATEST_RECORD_FIRST}) = 1
)
SELECT ({STARTED_AT})::DATE AS trip_date, {blank_to_null("company")} AS company,
       count(*) AS trips, sum({number("trip_total")}) AS revenue
FROM latest GROUP BY 1, 2
"""

HOURLY_HEALTH = f"""
WITH {MESSAGE_CTES}
SELECT date_trunc('hour', record_timestamp) AS window_start, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (payload IS NULL) AS unreadable,
       count(*) FILTER (payload IS NOT NULL AND NOT {HAS_IDS}) AS missing_ids,
       (unreadable + missing_ids) * 20 > records AS alert
FROM messages GROUP BY 1
"""

DEMAND_WINDOWS = f"""
WITH {MESSAGE_CTES},
pickups AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, {STARTED_AT})
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           {whole("pickup_community_area")} AS pickup_area, {number("fare")} AS fare
    FROM messages
)
SELECT window_start, pickup_area, count(*) AS pickups, sum(fare) AS fares
FROM pickups WHERE window_start IS NOT NULL AND pickup_area IS NOT NULL GROUP BY ALL
"""

TAXI_SESSIONS = f"""
WITH {MESSAGE_CTES},
gaps AS (
    SELECT taxi_id, record_timestamp AS seen,
           epoch_us(seen) - lag(epoch_us(seen)) OVER (PARTITION BY taxi_id ORDER BY seen) AS gap
    FROM messages WHERE {is_not_blank("taxi_id")}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY taxi_id ORDER BY seen) AS spell
    FROM gaps
)
SELECT taxi_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS messages
FROM numbered GROUP BY taxi_id, spell
"""

TAXI_POSITIONS = f"""
WITH {MESSAGE_CTES},
dropoffs AS (
    SELECT *, {ENDED_AT} AS ended_at, {number("dropoff_centroid_latitude")} AS latitude,
           {number("dropoff_centroid_longitude")} AS longitude
    FROM messages
)
SELECT taxi_id, trip_id, ended_at, latitude, longitude,
       count(*) OVER (PARTITION BY taxi_id) AS messages
FROM dropoffs
WHERE {is_not_blank("taxi_id")} AND ended_at IS NOT NULL AND {is_valid_location("latitude", "longitude")}
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY ended_at DESC, {_LATEST_RECORD_FIRST}) = 1
"""

LATEST_TYPED_TRIPS = f"""
WITH {MESSAGE_CTES},
newest AS (
    FROM messages WHERE {HAS_IDS}
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY {parse_timestamp_micros("ingestion_timestamp")} DESC NULLS LAST, {_LATEST_RECORD_FIRST}
    ) = 1
)
SELECT *, ({STARTED_AT})::DATE AS trip_date FROM (SELECT {TYPED_SELECT_LIST} FROM newest)
"""
