"""DuckDB SQL equivalents of the individual pipeline steps."""

from flagfall.functions.sql import (
    BRONZE_SELECT_LIST,
    DATE_PARTS,
    FIXED_TIMESTAMP,
    MESSAGE_CTES,
    TEXT_SELECT_LIST,
    COALESCED_TRIP_SELECT_LIST,
    TYPED_SELECT_LIST,
    format_each,
    is_short_trip,
)
from flagfall.plans.silver.sql import ID_STATUS_EXPR
from flagfall.schemas import RECORD_SCHEMA, TRIP_TOPIC

_POSITION_COLUMNS = "record_partition, record_offset"
_RECORD_TIME = "record_timestamp AS kafka_record_timestamp"


def _select_from_messages(columns: str) -> str:
    return f"WITH {MESSAGE_CTES} SELECT {columns} FROM messages"


FIRST_CLEANED_PAGE = f"""
SELECT row_number() OVER (ORDER BY {format_each("{0} NULLS FIRST")}) AS row_no, *
FROM cleaned_trips QUALIFY row_no <= 20
"""
CLEANED_CELLS = f"SELECT {COALESCED_TRIP_SELECT_LIST} FROM cleaned_trips"
CLEANED_ID_VALIDATION_RESULTS = (
    f"SELECT *, {ID_STATUS_EXPR} AS verdict FROM cleaned_trips"
)
STAMPED_TRIPS = f"SELECT *, {FIXED_TIMESTAMP} AS ingestion_timestamp FROM cleaned_trips"
CLEANED_AS_TYPED = f"SELECT {TYPED_SELECT_LIST} FROM ({STAMPED_TRIPS})"
PUBLISHED_TRIPS = f"SELECT '{TRIP_TOPIC}' AS topic, * FROM ({STAMPED_TRIPS})"

ARCHIVED_RECORDS = _select_from_messages(format_each("{0}", RECORD_SCHEMA.names))
DECODED_RECORDS = _select_from_messages(f"json_payload, {_RECORD_TIME}")
PARSED_RECORDS = _select_from_messages(
    f"{_POSITION_COLUMNS}, payload IS NOT NULL AS has_payload, {TEXT_SELECT_LIST}"
)
FLATTENED_RECORDS = _select_from_messages(f"{TEXT_SELECT_LIST}, {_RECORD_TIME}")
DATED_RECORDS = _select_from_messages(
    f"{_POSITION_COLUMNS}, ingestion_timestamp, ingestion_date"
)
PARTITIONED_RECORDS = _select_from_messages(
    f"{_POSITION_COLUMNS}, ingestion_timestamp, ingestion_date, {DATE_PARTS}"
)
BRONZE_ROWS_WITH_OFFSETS = _select_from_messages(
    f"{BRONZE_SELECT_LIST}, {_POSITION_COLUMNS}"
)
TOPIC_SHORT_TRIP_MILES = (
    _select_from_messages("trip_miles") + f" WHERE {is_short_trip('trip_seconds')}"
)
CAST_DURATIONS = """
SELECT trip_id, trip_seconds, TRY_CAST(trip_seconds AS DOUBLE) AS seconds FROM bronze_trips
"""
