"""DuckDB SQL equivalents of the column functions.

The `sql` modules next to the jobs use these to build reference queries, written for clarity rather
than scale. The tests compare the Spark jobs' results against those queries.
"""

from collections.abc import Iterable

from flagfall.schemas import TEXT_COLUMNS, TRIP_COLUMNS, TRIP_TOPIC, TYPED_TRIP_SCHEMA

DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
FIXED_TIMESTAMP = "'2024-02-12T06:00:00.250000+00:00'"


def format_each(
    template: str, names: Iterable[str] = TRIP_COLUMNS, between: str = ", "
) -> str:
    """Substitute each name for `{0}` in the template and join the results with `between`."""
    return between.join(template.replace("{0}", name) for name in names)


def is_not_blank(text: str) -> str:
    return f"(coalesce(trim({text}, ' '), '') <> '')"


def blank_to_null(text: str) -> str:
    return f"CASE WHEN {is_not_blank(text)} THEN {text} END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    value = finite_or_null(f"TRY_CAST({text} AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') THEN {value} END"
    )


def whole(text: str) -> str:
    decimal_value = f"TRY_CAST({text} AS DECIMAL(38, 18))"
    is_integral = f"{number(text)} % 1 = 0 AND {decimal_value} % 1 = 0"
    return f"CASE WHEN {is_integral} THEN TRY_CAST({decimal_value} AS BIGINT) END"


def is_short_trip(text: str) -> str:
    without_suffix = rf"regexp_replace({text}, '([0-9.])[dDfF] *$', '\1')"
    return f"({number(without_suffix)} < 100 OR lower(trim({text}, ' ')) IN ('-inf', '-infinity'))"


def parse_trip_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    parsed = f"TRY_CAST({text} AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp_micros(text: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    micros = f"epoch_us(TRY_CAST({text} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {micros} END"


def parse_timestamp_date(text: str) -> str:
    return (
        rf"TRY_CAST(regexp_extract({text}, '^(\d{{4}}-\d\d-\d\d)(T| |$)', 1) AS DATE)"
    )


def is_valid_location(latitude: str, longitude: str) -> str:
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return f"({in_range} AND NOT ({latitude} = 0 AND {longitude} = 0))"


def to_snake_case(name: str) -> str:
    return rf"trim(regexp_replace(lower({name}), '[^\pL\pN_]+', '_', 'g'), '_')"


def split_csv_record(record: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    unquoted_field = """if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)"""
    return f"[{unquoted_field} FOR cell IN {raw_fields}]"


def _cast_column(name: str, data_type: str) -> str:
    return {"bigint": whole, "double": number, "string": str}[data_type](
        name
    ) + f" AS {name}"


TRIP_SELECT_LIST = format_each("{0}")
TEXT_SELECT_LIST = format_each("{0}", TEXT_COLUMNS)
TRIP_COLUMN_NAMES = str(list(TRIP_COLUMNS))
COALESCED_TRIP_SELECT_LIST = format_each("coalesce({0}, '') AS {0}")
TYPED_SELECT_LIST = ", ".join(
    _cast_column(field.name, field.dataType.simpleString())
    for field in TYPED_TRIP_SCHEMA
)
HAS_IDS = f"({is_not_blank('trip_id')} AND {is_not_blank('taxi_id')})"
STARTED_AT = parse_trip_time("trip_start_timestamp")
ENDED_AT = parse_trip_time("trip_end_timestamp")
LATEST_FIRST = "kafka_record_timestamp DESC, " + format_each(
    "{0} DESC NULLS LAST", TEXT_COLUMNS
)

# CTEs for a WITH clause. `payloads` holds each trip topic record with its JSON keys and values in
# reverse order; `messages` adds the 24 string fields and the ingestion date.
MESSAGE_CTES = f"""
texts AS (
    SELECT * REPLACE ({to_utc("record_timestamp")} AS record_timestamp),
           try(decode(record_value)) AS json_payload
    FROM topic_records WHERE topic = '{TRIP_TOPIC}'
),
objects AS (
    SELECT *, CASE WHEN try(json_type(json_payload)) = 'OBJECT' THEN json_payload END AS payload
    FROM texts
),
payloads AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(payload)) AS keys,
           list_reverse(json_extract_string(payload, '$.*')) AS texts
    FROM objects
),
messages AS MATERIALIZED (
    SELECT *, {format_each("texts[list_position(keys, '{0}')] AS {0}", TEXT_COLUMNS)},
           {parse_timestamp_date("ingestion_timestamp")} AS ingestion_date
    FROM payloads
)
"""
DATE_PARTS = format_each(
    "{0}(ingestion_date)::INTEGER AS ingestion_{0}", ["year", "month", "day"]
)
BRONZE_SELECT_LIST = f"{TEXT_SELECT_LIST}, record_timestamp AS kafka_record_timestamp, ingestion_date, {DATE_PARTS}"
