"""DuckDB SQL for the data quality reports."""

from flagfall.functions.sql import (
    DECIMAL_PATTERN,
    ENDED_AT,
    STARTED_AT,
    TEXT_SELECT_LIST,
    TRIP_SELECT_LIST,
    TRIP_COLUMN_NAMES,
    is_not_blank,
    number,
    parse_timestamp_micros,
    is_valid_location,
    to_utc,
)
from flagfall.schemas import TEXT_COLUMNS

_RECORD_TIME = to_utc("kafka_record_timestamp")
_POINT_PATTERN = rf"'^POINT \(({DECIMAL_PATTERN}) ({DECIMAL_PATTERN})\)$'"

COLUMN_PROFILE = f"""
WITH names AS (SELECT unnest({list(TEXT_COLUMNS)}) AS column_name),
cells AS (
    SELECT unnest({list(TEXT_COLUMNS)}) AS column_name, unnest([{TEXT_SELECT_LIST}]) AS cell FROM bronze_trips
),
counts AS (
    SELECT column_name, cell, {is_not_blank("cell")} AS is_filled, {number("cell")} AS num, count(*) AS n
    FROM cells GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (cell IS NOT NULL AND NOT is_filled), 0)::BIGINT AS blank_rows,
       count(*) FILTER (is_filled) AS distinct_values,
       (max(length(cell)) FILTER (is_filled))::INTEGER AS max_length,
       coalesce(sum(n) FILTER (num IS NOT NULL), 0)::BIGINT AS number_rows,
       min(num) AS min_number, max(num) AS max_number,
       first(cell ORDER BY n DESC, cell) FILTER (is_filled) AS top_value,
       coalesce(max(n) FILTER (is_filled), 0) AS top_rows
FROM names LEFT JOIN counts USING (column_name) GROUP BY column_name
"""

BLANK_VALUE_DRIFT = f"""
WITH cells AS (
    SELECT ingestion_date, unnest({TRIP_COLUMN_NAMES}) AS column_name, unnest([{TRIP_SELECT_LIST}]) AS cell
    FROM bronze_trips WHERE ingestion_date IS NOT NULL
),
days AS MATERIALIZED (
    SELECT ingestion_date, column_name, count(*) AS n, count(*) FILTER (NOT {is_not_blank("cell")}) AS k
    FROM cells GROUP BY ALL
),
compared AS (
    SELECT one.*, sum(other.n) AS other_n, sum(other.k) AS other_k,
           (one.k + other_k) / (one.n + other_n) AS pooled
    FROM days one LEFT JOIN days other
      ON one.column_name = other.column_name AND one.ingestion_date <> other.ingestion_date
    GROUP BY one.ingestion_date, one.column_name, one.n, one.k
)
SELECT ingestion_date, column_name, n AS row_count, k / n AS blank_share,
       other_k / other_n AS usual_share,
       (blank_share - usual_share
           > greatest(0.02, 4 * sqrt(pooled * (1 - pooled) * (1 / n + 1 / other_n)))
       ) IS TRUE AS alert
FROM compared
"""

CENTROID_AGREEMENT = f"""
WITH ends AS (
    SELECT unnest(['pickup', 'dropoff']) AS side,
           unnest([pickup_centroid_latitude, dropoff_centroid_latitude]) AS latitude,
           unnest([pickup_centroid_longitude, dropoff_centroid_longitude]) AS longitude,
           unnest([pickup_centroid_location, dropoff_centroid_location]) AS point
    FROM bronze_trips
),
numbers AS (
    SELECT side, {number("latitude")} AS lat, {number("longitude")} AS lon,
           {number(f"regexp_extract(point, {_POINT_PATTERN}, 1)")} AS x,
           {number(f"regexp_extract(point, {_POINT_PATTERN}, 2)")} AS y
    FROM ends
)
SELECT side,
       CASE WHEN x + y IS NULL AND lat + lon IS NULL THEN 'neither'
            WHEN lat + lon IS NULL THEN 'point_only'
            WHEN x + y IS NULL THEN 'columns_only'
            WHEN abs(x - lon) <= 1e-6 AND abs(y - lat) <= 1e-6 THEN 'agree'
            WHEN abs(y - lon) <= 1e-6 AND abs(x - lat) <= 1e-6 THEN 'swapped'
            ELSE 'differ' END AS status,
       count(*) AS row_count
FROM numbers GROUP BY ALL
"""

RULE_SCORES = f"""
WITH numbers AS (
    SELECT ingestion_date, {ENDED_AT} < {STARTED_AT} AS is_reversed,
           {number("trip_seconds")} AS secs, {number("trip_miles")} AS miles,
           {number("fare")} AS base, {number("trip_total")} AS total,
           base + {number("tips")} + {number("tolls")} + {number("extras")} AS parts,
           {number("pickup_centroid_latitude")} AS lat,
           {number("pickup_centroid_longitude")} AS lon
    FROM bronze_trips
),
verdicts AS (
    SELECT ingestion_date,
           unnest(['duration_range', 'end_before_start', 'too_fast', 'negative_fare',
                   'total_mismatch', 'pickup_coordinates']) AS rule_name,
           unnest([secs < 0 OR secs > 21600, is_reversed,
                   if(secs IS NULL, NULL, miles > 1 AND miles > secs / 32), base < 0,
                   abs(total - parts) > 0.005,
                   if(lat + lon IS NULL, NULL, NOT {is_valid_location("lat", "lon")})]) AS failed
    FROM numbers
)
SELECT ingestion_date, rule_name, count(failed) AS checked_rows,
       count(*) FILTER (failed) AS failed_rows, count(*) FILTER (failed IS NULL) AS unchecked_rows
FROM verdicts GROUP BY ALL
"""

DUPLICATE_TRIPS = f"""
SELECT trip_id, count(*) AS copies, count(DISTINCT [{TRIP_SELECT_LIST}]) AS versions,
       count(DISTINCT [ingestion_timestamp]) AS sendings,
       min({_RECORD_TIME}) AS first_record, max({_RECORD_TIME}) AS last_record,
       CASE WHEN versions > 1 THEN 'conflict'
            WHEN sendings > 1 THEN 'replay'
            ELSE 'retry' END AS kind
FROM bronze_trips WHERE {is_not_blank("trip_id")}
GROUP BY trip_id HAVING copies > 1
"""

INGEST_LAG = f"""
WITH lags AS (
    SELECT {_RECORD_TIME}::DATE AS record_date,
           epoch_us(kafka_record_timestamp) - {parse_timestamp_micros("ingestion_timestamp")} AS micros
    FROM bronze_trips
),
days AS (
    SELECT record_date, count(*) AS row_count, count(micros) AS timed_rows,
           count(*) FILTER (micros < 0) AS negative_rows,
           list(micros ORDER BY micros) FILTER (micros IS NOT NULL) AS ranked
    FROM lags GROUP BY record_date
)
SELECT * EXCLUDE (ranked),
       ranked[(timed_rows * 50 + 99) // 100] AS p50_micros,
       ranked[(timed_rows * 95 + 99) // 100] AS p95_micros,
       ranked[(timed_rows * 99 + 99) // 100] AS p99_micros,
       ranked[-1] AS max_micros
FROM days
"""

ARRIVAL_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT trip_id, ({STARTED_AT})::DATE AS trip_date, min(ingestion_date) AS arrived
    FROM bronze_trips WHERE {is_not_blank("trip_id")} GROUP BY ALL
)
SELECT trip_date, (arrived - trip_date)::INTEGER AS days_late, count(*) AS trips,
       sum(count(*)) OVER (PARTITION BY trip_date ORDER BY arrived)
           / sum(count(*)) OVER (PARTITION BY trip_date) AS complete_share
FROM arrivals WHERE arrived - trip_date IS NOT NULL GROUP BY trip_date, arrived
"""
