"""Tests for encoding, parsing and casting trips. Messages are synthetic, some deliberately corrupt."""

import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from flagfall.operators import messages, projections
from flagfall.plans.steps.sending import encoded_trips, stamped_trips
from flagfall.plans.topic.typed_messages import typed_record_publish
from flagfall.schemas import (
    RECORD_SCHEMA,
    INGESTION_TIMESTAMP,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
)
from flagfall.sources.datasets import load
from tests.support import (
    BRONZE_SCHEMA,
    NOON,
    to_multiset,
    make_df,
    make_record,
    collect_rows,
)

PAYLOADS = {
    '{"a": "1", "b": ""}': ("1", ""),
    '{"a": 1.50, "b": true}': ("1.5", "true"),
    '{"a": {"x": "\\u00e9"}, "b": [1, 2]}': ('{"x":"é"}', "[1,2]"),
    '{"A": "1", "z": 2}': (None, None),
    '{"a": "1", "a": "2", "b": "1", "b": null}': ("2", None),
    '{"_corrupt": "1", "a": "1"}': ("1", None),
    " {}\n": (None, None),
}
INVALID_PAYLOADS = [
    None,
    b"",
    b'{"a": "\xff"}',
    "null",
    "nope",
    '"a"',
    "{'a': '1'}",
    '[{"a": "1"}]',
]
INVALID_PAYLOADS += [
    '{"a": "1"} x',
    '{"a": "1"}, {"a": "2"}',
    '{"a": "1"}, {}]}',
    '{"a": "1"}]}',
]
INVALID_PAYLOADS += [
    '{"a": NaN}',
    '{"a": [tru], "b": "1"}',
    '{"a": "1",}',
    '{"a": "1", "b":',
]
INVALID_PAYLOADS += ['{}],"_values":[{"a":"y"}', '{"a":"x"},null],"_ended":true} junk']
INVALID_PAYLOADS += [
    '{"a":"x"},{"a":""}]} junk',
    '{"a":"x"},null],"other":[1',
    '{"a":"x"},{"b":[1',
]


def make_records_df(spark, values):
    return make_df(
        spark,
        [make_record(*indexed_value) for indexed_value in enumerate(values)],
        RECORD_SCHEMA,
    )


def test_payload_fields_are_parsed_as_strings(spark):
    fields_df = messages.extract_payload_fields(
        make_records_df(spark, PAYLOADS), ["a", "b"]
    )
    assert collect_rows(fields_df.filter("has_payload").select("a", "b")) == list(
        PAYLOADS.values()
    )


def test_payload_parses_to_null_unless_single_json_object(spark):
    records_df = make_records_df(spark, INVALID_PAYLOADS)
    fields_df = messages.extract_payload_fields(records_df, ["a", "b"]).select(
        "has_payload", "a", "b"
    )
    assert collect_rows(fields_df) == [(False, None, None)] * len(INVALID_PAYLOADS)
    maps_df = messages.parse_json_payload(
        messages.decode_envelope(records_df), messages.STRING_MAP_TYPE
    )
    assert collect_rows(maps_df.select("payload")) == [(None,)] * len(INVALID_PAYLOADS)


def test_bronze_rows_match_table_schema(spark):
    bronze_df = messages.bronze_rows(make_records_df(spark, ["{}"]))
    assert bronze_df.schema.simpleString() == BRONZE_SCHEMA.simpleString()


def test_strict_mode_raises_only_on_malformed_timestamp(spark):
    accepted_df = make_records_df(
        spark,
        [
            {INGESTION_TIMESTAMP: "2024-01-05T07:00:00Z"},
            {INGESTION_TIMESTAMP: None},
            "nope",
        ],
    )
    assert len(messages.bronze_rows(accepted_df, strict=True).collect()) == 3
    with pytest.raises(
        SparkRuntimeException, match="Malformed ingestion stamp: 'soon'"
    ):
        messages.bronze_rows(
            make_records_df(spark, [{INGESTION_TIMESTAMP: "soon"}]), strict=True
        ).collect()


def test_add_ingestion_timestamp_overwrites_or_fills_nulls(spark):
    df = make_df(spark, [("",), (None,)], f"{INGESTION_TIMESTAMP} string")
    noon = "2024-01-10T12:00:00.000000+00:00"
    assert collect_rows(messages.add_ingestion_timestamp(df, NOON)) == [
        (noon,),
        (noon,),
    ]
    assert collect_rows(
        messages.add_ingestion_timestamp(df, NOON, only_missing=True)
    ) == [("",), (noon,)]

    start_time = datetime.now(UTC)
    ingestion_ts = messages.add_ingestion_timestamp(df).first()[INGESTION_TIMESTAMP]
    assert start_time <= datetime.fromisoformat(ingestion_ts) <= datetime.now(UTC)


def test_json_round_trip_preserves_trips(spark, awkward_dir):
    payloads = [
        json.loads(text) for (text,) in collect_rows(encoded_trips(spark, awkward_dir))
    ]
    assert {tuple(payload) for payload in payloads} == {TEXT_COLUMNS}
    assert to_multiset(tuple(payload.values()) for payload in payloads) == to_multiset(
        stamped_trips(spark, awkward_dir)
    )


def test_typed_trips_round_trip_through_topic(spark, awkward_dir):
    def to_expected_row(row):
        *fields, ingestion_ts = (
            None if isinstance(v, float) and not math.isfinite(v) else v for v in row
        )
        return (
            *fields,
            (
                "2024-02-12T06:00:00.250000+00:00"
                if ingestion_ts is None
                else ingestion_ts
            ),
        )

    received_rows = collect_rows(typed_record_publish(spark, awkward_dir))
    source_rows = collect_rows(load(spark, awkward_dir, "trip_telemetry"))
    assert to_multiset(row[2:] for row in received_rows) == to_multiset(
        map(to_expected_row, source_rows)
    )
    for payload, key_count, *fields in received_rows:
        assert key_count == 22
        assert list(json.loads(payload).items()) == list(zip(TYPED_COLUMNS, fields))


def test_missing_optional_fields_default_to_null(spark):
    df = make_df(
        spark,
        [("t", "x", "60.0")],
        "trip_id string, taxi_id string, trip_seconds string",
    )
    typed_row = projections.typed_trips(df).first().asDict()
    populated_fields = {"trip_id": "t", "taxi_id": "x", "trip_seconds": 60}
    assert typed_row == dict.fromkeys(TYPED_COLUMNS) | populated_fields


def test_column_names_are_normalized_or_rejected(spark):
    df = make_df(spark, [(1, 2)], "a int, b int")
    assert projections.normalize_column_names(df.toDF("A.b", " C ($)")).columns == [
        "a_b",
        "c",
    ]
    for names in (["Trip ID", "Trip-ID"], ["fine", "%%%"]):
        with pytest.raises(ValueError, match=names[1]):
            projections.normalize_column_names(df.toDF(*names))
