"""Tests that approximate reports stay within their error bounds of the exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.plans.reports import sketches, sql
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table
from tests.support import dataset_path, collect_rows, run_sql, make_typed_df


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, as_if_large, awkward_dir):
    return awkward_dir if request.param == "awkward" else dataset_path("sf0.1")


def assert_heavy_routes(reported_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (pickup, dropoff): trip_count
        for pickup, dropoff, trip_count, _ in reported_rows
    }
    assert {row[3] for row in reported_rows} == {total}
    assert {
        route
        for route, trip_count in exact_counts.items()
        if trip_count > 0.002 * total
    } <= set(estimates)
    for route, trip_count in estimates.items():
        assert (
            exact_counts[route]
            >= 0.001 * total
            >= abs(trip_count - exact_counts[route])
        )


def test_distinct_counts(spark, data_dir):
    exact_counts = collect_rows(run_sql(sql.EXACT_DISTINCT_IDS, data_dir))
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    }
    estimates = collect_rows(sketches.approx_distinct_counts(spark, data_dir))
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_duration_quantiles(spark, data_dir):
    durations = dict(collect_rows(run_sql(sql.DURATIONS_BY_AREA, data_dir)))
    estimates = collect_rows(sketches.approx_duration_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        a: len(d) for a, d in durations.items()
    }
    for area, row_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations[area]
            assert (
                sum(duration < estimate for duration in durations[area]) / row_count
                <= probability + 0.005
            )
            assert (
                sum(duration <= estimate for duration in durations[area]) / row_count
                >= probability - 0.005
            )


def test_heavy_routes(spark, data_dir):
    reported_rows = collect_rows(sketches.approx_heavy_routes(spark, data_dir))
    assert_heavy_routes(
        reported_rows, Counter(collect_rows(run_sql(sql.TRIP_ROUTES, data_dir)))
    )


def test_heavy_routes_when_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    tract_expr = "string(CASE WHEN id % 490 < 3 THEN id % 490 WHEN id % 3 = 0 THEN -1 ELSE id END)"
    trips_df = spark.range(200_000).selectExpr(
        f"{tract_expr} AS pickup_census_tract", "'x' AS dropoff_census_tract"
    )
    assert_heavy_routes(
        collect_rows(sketches.heavy_routes(trips_df)), Counter(collect_rows(trips_df))
    )


def test_heavy_routes_is_empty_without_route_data(spark):
    assert sketches.heavy_routes(make_typed_df(spark, [{}])).isEmpty()


def test_known_trip_screen(spark, data_dir):
    is_known = {
        row[:2]: row[2] for row in collect_rows(run_sql(sql.KNOWN_TRIP_IDS, data_dir))
    }
    maybe_known = {
        row[:2]: row[2]
        for row in collect_rows(sketches.approx_known_trip_screen(spark, data_dir))
    }
    assert maybe_known.keys() == is_known.keys()
    confusion_matrix = Counter((is_known[key], maybe_known[key]) for key in is_known)
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )


def test_stored_filter_uses_under_four_bytes_per_row(spark):
    bronze_df = load(spark, dataset_path("sf0.1"), "bronze_trips")
    filter_table = create_work_table(spark, "filter")
    filter_table.overwrite(sketches.trip_id_filter(bronze_df))
    assert (
        filter_table.data_files().agg(F.sum("file_bytes")).first()[0]
        < 4 * bronze_df.count()
    )
