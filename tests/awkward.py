"""Generate a small synthetic dataset full of edge cases and deliberately malformed values.

Values are drawn from short lists so that ties, duplicates and boundary values are frequent. Keys
are skewed: one taxi ID and one trip ID each account for about a third of the rows.
"""

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import (
    PARTITION_COLUMNS,
    RECORD_SCHEMA,
    RECORD_TIME,
    SIDES,
    INGESTION_TIMESTAMP,
    TRIP_COLUMNS,
    TYPED_TRIP_SCHEMA,
    text_schema,
)
from tests.support import BRONZE_SCHEMA, make_arrow_table, make_record

BLANK_VALUES = [None, "", "  "]
EDGE_CASE_NUMBERS = [
    *BLANK_VALUES,
    "NA",
    "n/a",
    "NaN",
    "-inf",
    "Infinity",
    "1,200",
    "-$5.25",
    " 99 ",
    "1e1",
]
EDGE_CASE_NUMBERS += [
    "+45",
    ".5",
    "5.",
    "60.5",
    "-3",
    "0",
    "100",
    "1e-30",
    "9007199254740993",
    "1e30",
]
EDGE_CASE_TRIP_TIMES = [
    *BLANK_VALUES,
    "2024-02-30 10:00:00",
    "2024-01-10 24:00:00",
    "2024-1-5 10:00:00",
]
EDGE_CASE_TRIP_TIMES += [
    "2024-01-10T10:00:00",
    "1900-01-01 00:00:00",
    "2024-01-10 10:00:00\n",
    "unknown",
]
EDGE_CASE_TRIP_TIMES += [
    "01/31/2024 12:15:00 AM",
    "01/31/2024 12:15:00 PM",
    "02/30/2024 07:15:00 PM",
]
EDGE_CASE_TIMESTAMPS = [
    *BLANK_VALUES,
    "not set",
    "2024-01-05",
    "2024-01-05 07:00",
    "2024-02-30T07:00:00Z",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-01-05T23:30:00-06:00",
    "2024-01-05T07:00:00.5Z",
    "2024-01-05T07:00:00",
]
COMPANIES = [
    "Étoile Cab",
    "ÉTOILE  CAB",
    "Étoile-Cab.",
    'Night "Owl", Inc.',
    "c\\o\ndepot 🚕",
    "--",
]
EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"\x00\xff\xfe",
    b'{"trip_id": "\xff"}',
    "null",
    "{}",
    "[]",
    "ok",
    '"x"',
]
EDGE_CASE_MESSAGES += [
    '{"trip_id": "t1"',
    '[{"trip_id": "t1"}]',
    '{"trip_id": "t1"} {"trip_id": "t2"}',
]
EDGE_CASE_MESSAGES += [
    '{"fare": null}',
    '{"trip_id": "t1", "trip_id": 2, "extras": {"a": [1, true]}}',
]
EDGE_CASE_MESSAGES += [
    '{"Trip ID": "t1", "TRIP-ID": "t2", " Fare ($) ": 1.5, "Tips": null}'
]
EDGE_CASE_MESSAGES += [
    '{"Trip ID": "t1", "fare": "1"}',
    '{"a\\"b": "true", "": false, "c": "[1]"}',
]

_FIRST_TRIP_TIME = datetime(2023, 12, 29, 20, tzinfo=UTC)
_FIRST_RECORD_TIME = datetime(2024, 1, 28, 20, tzinfo=UTC)
_AREAS = [
    (1, 36.30, -41.70),
    (2, 36.32, -41.70),
    (3, 36.31, -41.66),
    (4, 89.99, 179.99),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    trips = [_generate_trip(rng) for _ in range(400)]
    trips += [_generate_resent_trip(rng, rng.choice(trips)) for _ in range(250)]
    trips += [_generate_resent_trip(rng, rng.choice(trips[400:])) for _ in range(150)]
    bronze_rows = [_generate_bronze_row(rng, trip) for trip in trips]
    records = [
        _generate_record(rng, index, rng.choice(bronze_rows)) for index in range(500)
    ]
    areas = [
        {
            "area_id": area,
            "area_name": f"Area {area}",
            "district": "North" if area < 3 else "South",
            "centroid_latitude": latitude,
            "centroid_longitude": longitude,
        }
        for area, latitude, longitude in _AREAS
    ]
    cleaned_rows = rng.choices(trips, k=100) + 2 * [
        _generate_trip(rng) for _ in range(30)
    ]
    typed_rows = [
        _to_typed_row(_generate_bronze_row(rng, rng.choice(cleaned_rows + trips)))
        for _ in range(700)
    ]
    tables = {
        "bronze_trips": make_arrow_table(
            bronze_rows + rng.sample(bronze_rows, 40), BRONZE_SCHEMA
        ),
        "cleaned_trips": make_arrow_table(cleaned_rows, text_schema(TRIP_COLUMNS)),
        "trip_telemetry": make_arrow_table(typed_rows, TYPED_TRIP_SCHEMA),
        "topic_records": make_arrow_table(records, RECORD_SCHEMA),
        "community_areas": pa.Table.from_pylist(areas),
        "export_lines": pa.Table.from_pylist(_generate_export_lines(rng, trips)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _maybe_inject_edge_case(rng: Random, value: object, edge_cases: list) -> object:
    return value if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_trip(rng: Random) -> dict:
    start = _FIRST_TRIP_TIME + timedelta(minutes=30 * rng.randrange(500))
    end = start + timedelta(minutes=rng.choice([0, 30, 30, 60, 120, 150, 1500, -30]))
    trip_id = "hot" if rng.random() < 0.4 else f"t{rng.randrange(10_000)}"
    seconds = rng.choice(["60", "300", "480.0", "21601"])
    trip = {
        "trip_id": _maybe_inject_edge_case(rng, trip_id, BLANK_VALUES),
        "taxi_id": _maybe_inject_edge_case(
            rng, rng.choice(["hot", "hot", "a", "b", "B", "é"]), BLANK_VALUES
        ),
        "trip_start_timestamp": _maybe_inject_edge_case(
            rng, f"{start:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TRIP_TIMES
        ),
        "trip_end_timestamp": _maybe_inject_edge_case(
            rng, f"{end:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TRIP_TIMES
        ),
        "trip_seconds": _maybe_inject_edge_case(rng, seconds, EDGE_CASE_NUMBERS),
        "payment_type": _maybe_inject_edge_case(
            rng, rng.choice(["Cash", "CASH ", "Card"]), BLANK_VALUES
        ),
        "company": _maybe_inject_edge_case(
            rng, rng.choice(COMPANIES[:1] * 5 + COMPANIES), BLANK_VALUES
        ),
    }
    for name in ("trip_miles", "fare", "tips", "tolls", "extras", "trip_total"):
        trip[name] = _maybe_inject_edge_case(
            rng, rng.choice(["0", "2.50", "2.5", "7.5"]), EDGE_CASE_NUMBERS[:-2]
        )
    for side in SIDES:
        lat = f"36.3{rng.randrange(900):03}"
        lon = f"-41.{rng.randrange(600, 760)}"
        edge_case_points = [
            *BLANK_VALUES,
            f"POINT ({lat} {lon})",
            f"POINT ({lon}  {lat})",
            "POINT (0 0)",
            "POINT EMPTY",
        ]
        tract = f"039170{rng.randrange(30):05}"
        area = rng.choice(["1", "02", "3.0"])
        trip |= {
            f"{side}_census_tract": _maybe_inject_edge_case(
                rng, tract, [*BLANK_VALUES, "3917000001.0", "1" * 12]
            ),
            f"{side}_community_area": _maybe_inject_edge_case(
                rng, area, EDGE_CASE_NUMBERS
            ),
            f"{side}_centroid_latitude": _maybe_inject_edge_case(
                rng, lat, [*BLANK_VALUES, "0", "91", "89.995", "NaN"]
            ),
            f"{side}_centroid_longitude": _maybe_inject_edge_case(
                rng, lon, [*BLANK_VALUES, "0", "-180", "181"]
            ),
            f"{side}_centroid_location": _maybe_inject_edge_case(
                rng, f"POINT ({lon} {lat})", edge_case_points
            ),
        }
    return trip


def _generate_resent_trip(rng: Random, trip: dict) -> dict:
    """Return a resent copy of the trip: unchanged, corrected, or with a new ID."""
    other_trip = _generate_trip(rng)
    changed_columns = rng.choice(
        [[], ["trip_id"], ["trip_total", "company"], ["trip_start_timestamp"]]
    )
    return trip | {name: other_trip[name] for name in changed_columns}


def _generate_bronze_row(rng: Random, trip: dict) -> dict:
    record_time = _FIRST_TRIP_TIME + timedelta(hours=4 * rng.randrange(30))
    ingestion_time = record_time - timedelta(
        microseconds=rng.choice([0, 1, 250_000, -5, 86_400_000_000])
    )
    day = ingestion_time.date()
    partition_values = zip(
        ["ingestion_date", *PARTITION_COLUMNS], [day, day.year, day.month, day.day]
    )
    return {
        **(trip if rng.random() < 0.98 else {}),
        INGESTION_TIMESTAMP: _maybe_inject_edge_case(
            rng, ingestion_time.isoformat(), EDGE_CASE_TIMESTAMPS
        ),
        RECORD_TIME: record_time,
        **{name: value for name, value in partition_values if rng.random() < 0.99},
    }


def _to_typed_row(row: dict) -> dict:
    def cast_value(text: str | None, data_type: str) -> object:
        try:
            float_value = float(text or "")
        except ValueError:
            float_value = None
        int_value = (
            int(float_value)
            if float_value is not None and math.fabs(float_value) < 1e9
            else None
        )
        return {"string": text, "double": float_value, "bigint": int_value}[data_type]

    column_types = {
        field.name: field.dataType.simpleString() for field in TYPED_TRIP_SCHEMA
    }
    typed_row = {
        name: cast_value(row.get(name), data_type)
        for name, data_type in column_types.items()
    }
    # A single start time in 1900 would make every daily time series span over a century.
    if typed_row["trip_start_timestamp"] == "1900-01-01 00:00:00":
        typed_row["trip_start_timestamp"] = None
    return typed_row


def _generate_record(rng: Random, index: int, row: dict) -> dict:
    payload = {
        name: row[name] for name in (*TRIP_COLUMNS, INGESTION_TIMESTAMP) if name in row
    }
    payload |= rng.choice([{}, {}, {"vehicle_type": "van", "shared_ride": True}])
    return make_record(
        5_000_000_000 + (index // 2) + 70_000 * (index // 50),
        _maybe_inject_edge_case(rng, json.dumps(payload), EDGE_CASE_MESSAGES),
        _FIRST_RECORD_TIME
        + timedelta(minutes=30 * (index // 3 + rng.randrange(-20, 20))),
        record_partition=index % 2,
        **({"topic": "other"} if rng.random() < 0.05 else {}),
    )


def _generate_export_lines(rng: Random, trips: list[dict]) -> list[dict]:
    def format_csv_line(cells: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    def generate_export(
        header_names: list[str], columns: list[str], num_rows: int
    ) -> list[str]:
        header = format_csv_line(header_names)
        rows = [[trip[name] for name in columns] for trip in trips[:num_rows]]
        ragged_rows = [
            _maybe_inject_edge_case(rng, row, [row[:2], [*row, "surplus", ""]])
            for row in rows
        ]
        return [
            header,
            *(
                _maybe_inject_edge_case(
                    rng, format_csv_line(row), ["", header, "  ", ",,"]
                )
                for row in ragged_rows
            ),
        ]

    display_names = [name.replace("_", " ").title() for name in TRIP_COLUMNS]
    column_subset = ["company", "trip_seconds", "tolls", "trip_id"]
    files = [
        generate_export(display_names, TRIP_COLUMNS, 200),
        generate_export(
            [" COMPANY ", "Trip-Seconds", "Note, Révisée", "File ID"], column_subset, 60
        ),
        generate_export(["Trip ID"], ["trip_id"], 30),
        generate_export(["Trip ID", "Trip-ID"], column_subset[:2], 5),
        generate_export(["Trip ID", "%"], column_subset[:2], 5),
        generate_export(display_names, TRIP_COLUMNS, 0),
        [
            "\N{ZERO WIDTH NO-BREAK SPACE}Fare,Tips,Tolls",
            "1, +2 ,NA",
            "9223372036854775808,3,",
        ],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines)
    ]
    return [*lines, {"file_id": len(files), "line_no": 1, "line_text": "no,header"}]
