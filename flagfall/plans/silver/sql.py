"""DuckDB reference queries for the typed, cleaned and versioned trips."""

from flagfall.functions.sql import (
    HAS_IDS,
    LATEST_FIRST,
    STARTED_AT,
    TRIP_SELECT_LIST,
    TRIP_COLUMN_NAMES,
    TYPED_SELECT_LIST,
    format_each,
    is_not_blank,
    number,
    parse_timestamp_micros,
    parse_trip_time,
    is_valid_location,
    to_utc,
)
from flagfall.schemas import TYPED_COLUMNS

_RECORD_TIME = to_utc("kafka_record_timestamp")
_MEASURES = [
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
]
_TWELVE_HOUR_PATTERN = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"


def _parse_formatted_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%m/%d/%Y %I:%M:%S %p')"
    return f"if(regexp_full_match({text}, '{_TWELVE_HOUR_PATTERN}'), {parsed}, {parse_trip_time(text)})"


def _normalize_tract(text: str) -> str:
    return (
        rf"lpad(nullif(regexp_extract({text}, '^(\d{{1,11}})(\.0)?$', 1), ''), 11, '0')"
    )


ID_STATUS_EXPR = f"""
CASE WHEN {HAS_IDS} THEN 'valid'
     WHEN {is_not_blank("taxi_id")} THEN 'no_trip_id'
     WHEN {is_not_blank("trip_id")} THEN 'no_taxi_id'
     ELSE 'no_ids' END
"""

TYPED_TRIPS = f"SELECT {TYPED_SELECT_LIST} FROM bronze_trips"

ID_VALIDATION_RESULTS = f"""
SELECT trip_id, taxi_id, {_RECORD_TIME} AS kafka_record_timestamp, {ID_STATUS_EXPR} AS verdict
FROM bronze_trips
"""

LATEST_TRIPS = f"""
WITH latest AS (
    SELECT * FROM bronze_trips WHERE {HAS_IDS}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {LATEST_FIRST}) = 1
)
SELECT {TYPED_SELECT_LIST}, ({STARTED_AT})::DATE AS trip_date FROM latest
"""

MERGED_TRIPS = f"""
WITH both_sides AS (
    SELECT *, true AS is_stored FROM trip_telemetry
    UNION ALL
    SELECT {TYPED_SELECT_LIST}, false FROM bronze_trips
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY trip_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM both_sides WHERE {HAS_IDS}
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY {parse_timestamp_micros("ingestion_timestamp")} DESC NULLS LAST, is_stored DESC,
             {format_each("{0} DESC NULLS LAST", TYPED_COLUMNS)}
) = 1
"""

REPAIRED_VALUES = f"""
SELECT trip_id, {_RECORD_TIME} AS kafka_record_timestamp,
       {_parse_formatted_time("trip_start_timestamp")} AS started_at,
       {_parse_formatted_time("trip_end_timestamp")} AS ended_at,
       {format_each(number("regexp_replace({0}, '[,$]', '', 'g')") + " AS {0}", _MEASURES)},
       {_normalize_tract("pickup_census_tract")} AS pickup_census_tract,
       {_normalize_tract("dropoff_census_tract")} AS dropoff_census_tract
FROM bronze_trips
"""

COMPANY_NAME_VARIANTS = r"""
WITH spellings AS (
    SELECT company, count(*) AS row_count,
           trim(regexp_replace(lower(company), '[^\pL\pN]+', ' ', 'g')) AS company_key
    FROM bronze_trips GROUP BY company
)
SELECT company, company_key,
       first(company) OVER (
           PARTITION BY company_key ORDER BY row_count DESC, company
       ) AS canonical_name,
       row_count
FROM spellings WHERE company_key <> ''
"""

NEAREST_AREAS = f"""
WITH ends AS (
    SELECT trip_id, unnest(['pickup', 'dropoff']) AS side,
           unnest([pickup_community_area, dropoff_community_area]) AS given_area,
           unnest([pickup_centroid_latitude, dropoff_centroid_latitude]) AS lat,
           unnest([pickup_centroid_longitude, dropoff_centroid_longitude]) AS lon
    FROM trip_telemetry
),
unplaced AS MATERIALIZED (
    SELECT * FROM ends ANTI JOIN community_areas ON given_area = area_id
    WHERE {is_valid_location("lat", "lon")}
)
SELECT trip_id, side, given_area, if(metres <= 3000, area_id, NULL) AS filled_area,
       if(metres <= 3000, round(metres)::BIGINT, NULL) AS distance_m
FROM unplaced, LATERAL (
    SELECT area_id, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(centroid_latitude - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(centroid_latitude))
            * sin(radians(centroid_longitude - lon) / 2) ** 2
    ))) AS metres
    FROM community_areas ORDER BY metres, area_id LIMIT 1
)
"""

FIELD_CHANGES = f"""
WITH ordered AS (
    SELECT trip_id, {_RECORD_TIME} AS changed_at, [{TRIP_SELECT_LIST}] AS fields,
           lag([{TRIP_SELECT_LIST}]) OVER trip AS previous, row_number() OVER trip AS place
    FROM bronze_trips WHERE {is_not_blank("trip_id")}
    WINDOW trip AS (PARTITION BY trip_id ORDER BY kafka_record_timestamp, {format_each("{0} NULLS FIRST")})
),
versions AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY trip_id ORDER BY place) AS version_no
    FROM ordered WHERE place > 1 AND fields IS DISTINCT FROM previous
),
cells AS (
    SELECT trip_id, version_no::INTEGER AS version_no, unnest({TRIP_COLUMN_NAMES}) AS column_name,
           unnest(previous) AS old_value, unnest(fields) AS new_value, changed_at
    FROM versions
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
"""

COMPANY_PERIODS = f"""
WITH counts AS (
    SELECT taxi_id, ({STARTED_AT})::DATE AS active, company, count(*) AS n FROM bronze_trips
    WHERE {is_not_blank("taxi_id")} AND {is_not_blank("company")} AND active IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT taxi_id, active, first(company ORDER BY n DESC, company) AS company
    FROM counts GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY active)
              - row_number() OVER (PARTITION BY taxi_id, company ORDER BY active) AS run
    FROM days
)
SELECT taxi_id, min(active) AS valid_from, company,
       lead(min(active)) OVER (PARTITION BY taxi_id ORDER BY min(active)) AS valid_to,
       count(*) AS active_days
FROM runs GROUP BY taxi_id, company, run
"""
