"""Tests for column functions on individual values. Malformed inputs are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal, InvalidOperation
from random import Random

import pytest
from pyspark.sql.functions import lit

from flagfall.functions import geo, numbers, text, times
from flagfall.operators.projections import normalize_name
from tests.support import make_df, collect_rows


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def expect_null_for(*values):
    return dict.fromkeys([None, "", " ", *values])


HEADER_NAMES = {
    " Trip ID ": "trip_id",
    "Dropoff Centroid  Location": "dropoff_centroid_location",
    "Fare ($)": "fare",
    "a _b": "a__b",
    "__x__": "x",
    "Café Né": "café_né",
    "meterVersion": "meterversion",
    "m² 出租车": "m²_出租车",
    "%%%": "",
}

CASES = {
    numbers.to_number: {
        "60.0": 60,
        " 99 ": 99,
        "1e1": 10,
        "+45": 45,
        ".5": 0.5,
        "5.": 5,
        "-3": -3,
    }
    | expect_null_for(
        "n/a",
        "1,200",
        "$5",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "5d",
        "0x1p3",
        "5\n",
        ".",
    ),
    numbers.to_double: {
        "-inf": -math.inf,
        " +INFINITY": math.inf,
        "7": 7,
        "5d": 5,
        "1e1F ": 10,
    }
    | expect_null_for("NaN", "infin"),
    numbers.to_displayed_number: {"1,200": 1200, "-$5.25": -5.25}
    | expect_null_for("$", "5 USD"),
    numbers.safe_numeric_cast: {"60.5": 60.5, "5d": 5} | expect_null_for("1,200"),
    numbers.to_integer: {"007": 7, " -1 ": -1}
    | expect_null_for("1.0", "1e1", str(2**63)),
    numbers.to_whole_number: {
        "60.0": 60,
        " 08 ": 8,
        "1e1": 10,
        "1200e-2": 12,
        "-.0": 0,
        "0e999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "-9223372036854775808.00": -(2**63),
    }
    | expect_null_for(
        "60.5", "1e-1", "1e-999999999", "1e19", str(2**63), "1." + "0" * 30 + "1"
    ),
    times.to_time: {
        "2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "1900-01-01 00:00:00": utc(1900, 1, 1),
    }
    | expect_null_for(
        "2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01", "2024-1-1 00:00:00"
    )
    | expect_null_for(
        "2024-01-01T00:00:00", "2024-01-01 00:00:00\n", "0000-01-01 00:00:00"
    ),
    times.to_displayed_time: {
        "01/31/2024 07:15:00 PM": utc(2024, 1, 31, 19, 15),
        "01/31/2024 12:15:00 AM": utc(2024, 1, 31, 0, 15),
        "2024-01-31 12:15:00": utc(2024, 1, 31, 12, 15),
    }
    | expect_null_for(
        "02/30/2024 07:15:00 PM", "01/31/2024 13:15:00 PM", "13/01/2024 01:15:00 PM"
    ),
    times.stamp_instant: {
        "2024-01-01T23:30:00.123456-06:00": utc(2024, 1, 2, 5, 30, 0, 123456),
        "2024-01-01T23:30:00Z": utc(2024, 1, 1, 23, 30),
    }
    | expect_null_for(
        "2024-01-01T23:30:00", "2024-02-30T00:00:00Z", "2024-01-01T00:00:00+99:00"
    ),
    times.stamp_date: dict.fromkeys(
        ["2024-01-01T23:30:00-06:00", "2024-01-01 x", "2024-01-01"], date(2024, 1, 1)
    )
    | expect_null_for("bad", "2024-02-30T00:00:00Z", "2024-01-011"),
    geo.repair_tract: {"3917310100.0": "03917310100", "7": "00000000007"}
    | expect_null_for("1" * 12, "7.00", " 7"),
    text.snake_case: HEADER_NAMES,
    text.match_key: {" Étoile-CAB,  Inc. ": "étoile cab inc", "a_b": "a b", "--": ""},
    text.is_filled: {None: False, "": False, "  ": False, "\t": True, "a": True},
}


@pytest.mark.parametrize("function", CASES)
def test_column_function_returns_expected_values(spark, function):
    df = make_df(spark, [(value,) for value in CASES[function]], "value string")
    assert dict(collect_rows(df.select("value", function("value")))) == CASES[function]


def test_numeric_parsing_matches_python_decimal_on_random_strings(spark):
    def parse_with_decimal(value):
        try:
            number = Decimal(value)
        except InvalidOperation:
            return None, None
        is_int64 = -(2**63) <= number < 2**63 and number == number.to_integral_value()
        return float(number) if math.isfinite(number) else None, (
            int(number) if is_int64 else None
        )

    rng = Random(6)
    tokens = ["0", "00", "1", "5", "922337203", "6854775807", *".e-+ "]
    values = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(30_000)}
    values = {value for value in values if len(value.partition("e")[2]) < 12}
    parsed_df = make_df(spark, [(value,) for value in values], "value string").select(
        "value", numbers.to_number("value"), numbers.to_whole_number("value")
    )
    assert [
        row for row in collect_rows(parsed_df) if row[1:] != parse_with_decimal(row[0])
    ] == []


def test_normalize_name_matches_header_normalization():
    assert {name: normalize_name(name) for name in HEADER_NAMES} == HEADER_NAMES


def test_timestamps_are_formatted_in_utc_with_microseconds(spark):
    timestamps = [utc(2024, 3, 10, 2, 30), utc(1969, 12, 31, 23, 59, 59, 1), None]
    df = make_df(spark, [(ts,) for ts in timestamps], "at timestamp")
    assert collect_rows(df.select(times.format_iso_timestamp("at"))) == [
        ("2024-03-10T02:30:00.000000+00:00",),
        ("1969-12-31T23:59:59.000001+00:00",),
        (None,),
    ]


def test_hash_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
        ("", ""),
    ]
    hashes_df = make_df(spark, pairs * 2, "x string, y string").select(
        text.hash_columns("x", "y")
    )
    assert hashes_df.distinct().count() == len(pairs)


def test_haversine_distance_across_antimeridian(spark):
    distance_m = geo.haversine_distance_m(
        (lit(0.0), lit(179.5)), (lit(0.0), lit(-179.5))
    )
    assert spark.range(1).select(distance_m).first()[0] == pytest.approx(111_194.93)
