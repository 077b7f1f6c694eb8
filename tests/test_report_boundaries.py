"""Boundary cases for report rules, with hand-computed results. Times are minutes after noon."""

from datetime import date

from flagfall.plans.reports import fleet, revenue
from flagfall.plans.silver import history
from flagfall.schemas import RECORD_TIME
from tests.support import (
    to_multiset,
    make_bronze_df,
    minutes_after_noon,
    format_trip_time,
    make_typed_df,
)

SECOND, DAY, MIDNIGHT = 1 / 60, 24 * 60, 12 * 60


def make_trip(trip_id, start, end, taxi_id="x", **fields):
    timestamps = {
        "trip_start_timestamp": format_trip_time(start),
        "trip_end_timestamp": format_trip_time(end),
    }
    return {"trip_id": trip_id, "taxi_id": taxi_id, **timestamps, **fields}


def test_shift_ends_only_when_gap_after_latest_trip_end_exceeds_two_hours(spark):
    trips = [
        make_trip("long", 0, 60),
        make_trip("inside", 10, 20),
        make_trip("inside", 10, 20),
    ]
    trips += [
        make_trip("two hours on", 180, 190),
        make_trip("a second more", 310 + SECOND, 310 + SECOND),
    ]
    trips += [make_trip("backwards", 200, 199), make_trip(" ", 200, 300)]
    assert to_multiset(fleet.shifts(make_bronze_df(spark, trips))) == to_multiset(
        [
            ("x", minutes_after_noon(0), minutes_after_noon(190), 3, 70 * 60),
            (
                "x",
                minutes_after_noon(310 + SECOND),
                minutes_after_noon(310 + SECOND),
                1,
                0,
            ),
        ]
    )


def test_adjacent_and_zero_duration_trips_do_not_overlap(spark):
    trips = [
        make_trip("a", 0, 30),
        make_trip("a", 0, 30),
        make_trip("a", 5, 10),
        make_trip("b", 10, 20),
    ]
    trips += [
        make_trip("touches", 30, 40),
        make_trip("no time", 7, 7),
        make_trip("other taxi", 0, 30, "y"),
    ]
    assert to_multiset(
        fleet.overlapping_trips(make_bronze_df(spark, trips))
    ) == to_multiset(
        [
            ("x", "a", minutes_after_noon(0), minutes_after_noon(30), 2),
            ("x", "a", minutes_after_noon(5), minutes_after_noon(10), 1),
            ("x", "b", minutes_after_noon(10), minutes_after_noon(20), 1),
        ]
    )


def test_waits_are_counted_from_zero_to_two_hours_inclusive(spark):
    def make_area_trip(start, end, pickup, dropoff):
        return make_trip(
            "t",
            start,
            end,
            pickup_community_area=pickup,
            dropoff_community_area=dropoff,
        )

    valid_wait_trips = [
        make_area_trip(0, 10, 5, 1),
        make_area_trip(10, 20, 2, 1),
        make_area_trip(140, 150, None, 2),
    ]
    out_of_range_wait_trips = [
        make_area_trip(270 + SECOND, 280, 2, 3),
        make_area_trip(279, 290, 3, None),
    ]
    trips_df = make_typed_df(
        spark,
        [*valid_wait_trips, *out_of_range_wait_trips, make_area_trip(291, 300, 4, 4)],
    )
    assert to_multiset(fleet.waits_by_area(trips_df)) == to_multiset(
        [(1, 2, 3600.0, 1), (None, 1, 60.0, 0)]
    )


def test_peak_concurrency_includes_overnight_trips_and_excludes_just_ended_trips(spark):
    first_day_trips = [
        make_trip("a", 0, 10),
        make_trip("b", 10, 20),
        make_trip("night", MIDNIGHT - 5, MIDNIGHT + 60),
    ]
    second_day_trips = [
        make_trip("c", MIDNIGHT, MIDNIGHT + 5),
        make_trip("d", MIDNIGHT + 5, MIDNIGHT + 9),
    ]
    peaks_df = fleet.peak_concurrency(
        make_bronze_df(spark, [*first_day_trips, *second_day_trips, *second_day_trips])
    )
    assert to_multiset(peaks_df) == to_multiset(
        [
            (date(2024, 1, 10), 3, 1, minutes_after_noon(0)),
            (date(2024, 1, 11), 2, 2, minutes_after_noon(MIDNIGHT)),
        ]
    )


def test_new_version_starts_only_when_raw_string_value_changes(spark):
    def make_row(minute, fare, tips=None, trip_id="t"):
        return {
            "trip_id": trip_id,
            "fare": fare,
            "tips": tips,
            RECORD_TIME: minutes_after_noon(minute),
        }

    rows = [
        make_row(0, "60"),
        make_row(1, "60"),
        make_row(2, "60.0", ""),
        make_row(3, "60", ""),
        make_row(3, "5", ""),
    ]
    unchanged_rows = [make_row(minute, "1", trip_id="steady") for minute in (0, 1)]
    assert to_multiset(
        history.field_changes(make_bronze_df(spark, rows + unchanged_rows))
    ) == to_multiset(
        [
            ("t", 2, "fare", "60", "60.0", minutes_after_noon(2)),
            ("t", 2, "tips", None, "", minutes_after_noon(2)),
            ("t", 3, "fare", "60.0", "5", minutes_after_noon(3)),
            ("t", 4, "fare", "5", "60", minutes_after_noon(3)),
        ]
    )


def test_company_period_spans_idle_days_and_switching_back_starts_new_period(spark):
    companies_by_day = {0: "aaB", 3: "a", 4: "aB", 5: "a  "}
    trips = [
        make_trip("t", day * DAY, day * DAY, company=company)
        for day, companies in companies_by_day.items()
        for company in companies
    ]
    assert to_multiset(
        history.company_periods(make_bronze_df(spark, trips))
    ) == to_multiset(
        [
            ("x", date(2024, 1, 10), "a", date(2024, 1, 14), 2),
            ("x", date(2024, 1, 14), "B", date(2024, 1, 15), 1),
            ("x", date(2024, 1, 15), "a", None, 1),
        ]
    )


def test_fare_outlier_must_exceed_upper_fence_on_route_with_at_least_eight_fares(spark):
    def make_route_trips(pickup, *fares):
        areas = {"pickup_community_area": pickup, "dropoff_community_area": "9"}
        return [{"fare": str(fare), **areas} for fare in fares]

    # Q1 is 2 and Q3 is 6, so the upper fence is 18.
    eligible_trips = (
        make_route_trips("8", 1, 2, 3, 4, 0, "$5")
        + make_route_trips("08", 5, 6)
        + make_route_trips("8.0", 18, 18.5)
    )
    small_sample_trips = make_route_trips("7", 1, 1, 1, 1, 1, 1, 500)
    outliers_df = revenue.fare_outliers(
        make_bronze_df(spark, eligible_trips + small_sample_trips)
    )
    assert to_multiset(outliers_df) == to_multiset([(None, 8, 9, 18.5, 2.0, 6.0, 8)])
