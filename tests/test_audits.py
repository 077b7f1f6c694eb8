"""Tests for audits, using synthetic input that contains the defects they should detect."""

from datetime import date

from flagfall.plans.quality.profile import blank_value_drift
from flagfall.plans.topic.log import audit_positions, offset_gaps, progress_marks
from flagfall.schemas import RECORD_SCHEMA
from tests.support import (
    make_bronze_df,
    make_df,
    minutes_after_noon,
    make_record,
    collect_rows,
)


def make_records_at_offsets(spark, *offsets):
    return make_df(
        spark,
        [make_record(n, "{}", minutes_after_noon(-n % 100)) for n in offsets],
        RECORD_SCHEMA,
    )


def test_distinguishes_missing_duplicate_and_expired_offsets(spark):
    partition_offsets = [(0, 0), (0, 1), (0, 2), (0, 2), (None, None)]
    stored_df = make_df(
        spark, partition_offsets, "record_partition long, record_offset long"
    )
    assert audit_positions(
        make_records_at_offsets(spark, 1, 2, 3, 5), stored_df
    ).first().asDict() == {
        "record_partition": 0,
        "records": 4,
        "stored_once": 1,
        "repeated": 1,
        "missing": 2,
        "first_missing": 3,
        "last_missing": 5,
        "not_on_topic": 1,
    }


def test_detects_offset_gaps_within_and_across_buckets(spark):
    gaps_df = offset_gaps(
        make_records_at_offsets(spark, 5, 6, 9, 99_999, 100_000, 700_000)
    )
    assert sorted(collect_rows(gaps_df.select("first_missing", "last_missing"))) == [
        (7, 8),
        (10, 99_998),
        (100_001, 699_999),
    ]


def test_last_record_on_progress_interval_is_not_duplicated(spark):
    progress_df = progress_marks(
        make_records_at_offsets(spark, 1, 2, 3, 4), every=2
    ).drop("topic")
    assert sorted(collect_rows(progress_df)) == [
        (2, minutes_after_noon(97), False),
        (4, minutes_after_noon(99), True),
    ]


def test_daily_spike_in_blank_values_triggers_alert(spark):
    def make_daily_rows(day, fares):
        return [{"ingestion_date": date(2024, 1, day), "fare": fare} for fare in fares]

    baseline_fares = ["5"] * 90 + [""] * 10
    rows = (
        make_daily_rows(1, baseline_fares)
        + make_daily_rows(2, baseline_fares)
        + make_daily_rows(3, ["5", None] * 50)
        + make_daily_rows(4, ["5", None])
    )
    alerts_df = blank_value_drift(make_bronze_df(spark, rows)).filter("alert")
    assert collect_rows(alerts_df.select("ingestion_date", "column_name")) == [
        (date(2024, 1, 3), "fare")
    ]
