"""DuckDB SQL equivalents of the bronze queries and maintenance job results."""

from flagfall.functions.sql import (
    DATE_PARTS,
    FIXED_TIMESTAMP,
    TRIP_SELECT_LIST,
    COALESCED_TRIP_SELECT_LIST,
    format_each,
    is_not_blank,
    is_short_trip,
    blank_to_null,
    to_utc,
)
from flagfall.schemas import PARTITION_COLUMNS, TEXT_COLUMNS

_RECORD_TIME = to_utc("kafka_record_timestamp")
_PREVIEW = ["trip_id", "taxi_id", "trip_start_timestamp", "trip_seconds", "trip_miles"]

ALL_ROWS = (
    f"SELECT * REPLACE ({_RECORD_TIME} AS kafka_record_timestamp) FROM bronze_trips"
)

SHORT_TRIP_MILES = (
    f"SELECT trip_miles FROM bronze_trips WHERE {is_short_trip('trip_seconds')}"
)

SHORT_TRIPS_BY_COMPANY = """
SELECT company, count(*) AS short_trips
FROM bronze_trips WHERE TRY_CAST(trip_seconds AS DOUBLE) < 100
GROUP BY company ORDER BY short_trips DESC, company NULLS FIRST
"""

TOP_SHORT_TRIP_COMPANIES = f"{SHORT_TRIPS_BY_COMPANY} LIMIT 20"

THIRD_PAGE = f"""
SELECT row_number() OVER (
           ORDER BY kafka_record_timestamp DESC, {format_each("{0} NULLS FIRST", _PREVIEW)}
       ) AS row_no,
       {_RECORD_TIME} AS kafka_record_timestamp, {format_each("{0}", _PREVIEW)}
FROM bronze_trips QUALIFY row_no BETWEEN 41 AND 60
"""

PARTITION_INVENTORY = f"""
SELECT ingestion_year, ingestion_month, ingestion_day, count(*) AS row_count,
       count(DISTINCT {blank_to_null("trip_id")}) AS trips,
       count(DISTINCT {blank_to_null("taxi_id")}) AS taxis,
       count(*) FILTER ({format_each("{0} IS NULL", between=" AND ")}) AS unparsed_rows,
       min({_RECORD_TIME}) AS first_record, max({_RECORD_TIME}) AS last_record
FROM bronze_trips GROUP BY ALL
"""

DATE_RANGE_EXTRACT = f"""
SELECT {format_each("coalesce({0}, '') AS {0}", TEXT_COLUMNS)}
FROM bronze_trips
WHERE {format_each("{0} IS NOT NULL", PARTITION_COLUMNS, " AND ")}
  AND ingestion_year * 10000 + ingestion_month * 100 + ingestion_day BETWEEN 20231230 AND 20240102
"""

RECONCILIATION = f"""
WITH source AS (SELECT {COALESCED_TRIP_SELECT_LIST} FROM cleaned_trips WHERE {is_not_blank("trip_id")}),
landed AS (SELECT DISTINCT {COALESCED_TRIP_SELECT_LIST}, true AS found FROM bronze_trips),
counted AS (
    SELECT trip_id, count(*) AS source_rows, count(*) FILTER (found IS NULL) AS unmatched_rows
    FROM source LEFT JOIN landed USING ({TRIP_SELECT_LIST}) GROUP BY trip_id
),
compared AS (
    SELECT trip_id, source_rows,
           (SELECT count(*) FROM bronze_trips b WHERE b.trip_id = counted.trip_id) AS bronze_rows,
           unmatched_rows
    FROM counted
)
SELECT *, CASE WHEN bronze_rows = 0 THEN 'missing'
               WHEN unmatched_rows > 0 THEN 'differs'
               WHEN bronze_rows > source_rows THEN 'surplus'
               ELSE 'matched' END AS status
FROM compared
"""

BACKFILLED_ROWS = f"""
SELECT DISTINCT {COALESCED_TRIP_SELECT_LIST}, {FIXED_TIMESTAMP} AS ingestion_timestamp,
       TIMESTAMP '2024-02-12 06:00:00.25' AS kafka_record_timestamp,
       DATE '2024-02-12' AS ingestion_date, {DATE_PARTS}
FROM cleaned_trips ANTI JOIN bronze_trips USING (trip_id)
WHERE {is_not_blank("trip_id")}
UNION ALL
{ALL_ROWS} WHERE ingestion_timestamp = {FIXED_TIMESTAMP}
"""

PURGE_COUNTS = f"""
SELECT ingestion_date, count(*) AS rows_before,
       count(*) FILTER (
           coalesce(ingestion_date, {_RECORD_TIME}::DATE) >= DATE '2024-01-01'
       ) AS rows_after,
       rows_before - rows_after AS rows_deleted
FROM bronze_trips GROUP BY ingestion_date
"""

REPAIRED_PARTITIONS = f"""
WITH marked AS (
    SELECT *, {_RECORD_TIME} AS recorded,
           {format_each("{0} IS NULL", ["ingestion_date", *PARTITION_COLUMNS], " OR ")} AS undated
    FROM bronze_trips
)
SELECT if(undated, year(recorded), ingestion_year)::INTEGER AS ingestion_year,
       if(undated, month(recorded), ingestion_month)::INTEGER AS ingestion_month,
       if(undated, day(recorded), ingestion_day)::INTEGER AS ingestion_day,
       count(*) AS row_count, count(*) FILTER (undated) AS moved_rows
FROM marked GROUP BY 1, 2, 3
"""
