"""Tests that validate models against closed-form solutions and holdout trips."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.plans.models import behaviour, durations, forecast, sql, tariffs, tips
from flagfall.plans.models.features import HOLDOUT_START_DATE
from flagfall.sources.datasets import load
from tests.support import (
    to_multiset,
    dataset_path,
    make_df,
    collect_rows,
    run_sql,
    format_trip_time,
    make_typed_df,
)

parametrize_scale = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


def get_train_test_rows(scale, query):
    """Return the training and holdout sets as (trip ID, start time, label) rows."""
    rows = collect_rows(run_sql(query, dataset_path(scale)))
    train_rows = [row for row in rows if row[1].date() < HOLDOUT_START_DATE]
    return train_rows, [row for row in rows if row[1].date() >= HOLDOUT_START_DATE]


def test_tariff_fit_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    miles = rng.uniform(1, 20, 200)
    seconds = rng.integers(100, 4000, 200)
    design_matrix = np.column_stack([np.ones(200), miles, seconds / 60])
    fares = design_matrix @ [3, 2, 0.3] + rng.normal(size=200)
    coefficients = np.linalg.lstsq(design_matrix, fares)[0]
    rmse = np.sqrt(np.mean((design_matrix @ coefficients - fares) ** 2))

    invalid_rows = [
        (np.nan, 600, 9.0),
        (1.0, 99, 9.0),
        (1.0, 600, np.inf),
        (1.0, None, 9.0),
    ]
    rows = [("Cab", *row) for row in [*zip(miles, seconds, fares), *invalid_rows]]
    trips_df = make_df(
        spark, rows, "company string, trip_miles double, trip_seconds long, fare double"
    )
    assert collect_rows(tariffs.fit_tariffs(trips_df)) == [
        pytest.approx(("Cab", 200, *coefficients, rmse))
    ]


def test_tariff_fit_is_null_without_unique_solution(spark):
    miles_fn_by_company = {
        "constant": lambda n: 0.1,
        "collinear": lambda n: n / 7,
        "exact": lambda n: 1 + n % 5,
    }
    rows = [
        {
            "company": company,
            "trip_seconds": 60 * n,
            "trip_miles": miles_fn(n),
            "fare": 3 + miles_fn(n) + n,
        }
        for company, miles_fn in miles_fn_by_company.items()
        for n in range(2, 32)
    ]
    assert {
        row[0]: row[2:]
        for row in collect_rows(tariffs.fit_tariffs(make_typed_df(spark, rows)))
    } == {
        "constant": (None,) * 4,
        "collinear": (None,) * 4,
        "exact": pytest.approx((3, 1, 1, 0), abs=1e-6),
    }


@parametrize_scale
def test_duration_model_beats_median_baseline_on_holdout(spark, scale):
    train_rows, holdout_rows = get_train_test_rows(scale, sql.TRIP_DURATIONS)
    result = collect_rows(durations.trip_duration_model(spark, dataset_path(scale)))
    assert to_multiset(row[:3] for row in result) == to_multiset(holdout_rows)

    actual, predicted = np.array([row[2:] for row in result]).T
    median = np.median([row[2] for row in train_rows])
    assert predicted.min() > 0
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(median - actual).mean()


@parametrize_scale
def test_tip_model_beats_base_rate_on_holdout(spark, scale):
    train_rows, holdout_rows = get_train_test_rows(scale, sql.TRIPS_TIPPED)
    result = collect_rows(tips.tip_likelihood_model(spark, dataset_path(scale)))
    assert to_multiset(row[:3] for row in result) == to_multiset(holdout_rows)

    tipped, probability = np.array([row[2:] for row in result]).T
    base_rate = np.mean([row[2] for row in train_rows])
    assert 0 <= probability.min() <= probability.max() <= 1
    assert np.mean((probability - tipped) ** 2) <= 0.6 * np.mean(
        (base_rate - tipped) ** 2
    )


@pytest.mark.parametrize(
    "job", [durations.trip_duration_model, tips.tip_likelihood_model]
)
def test_holdout_data_does_not_leak_into_training(spark, awkward_dir, job):
    """All trips in the edge-case dataset are held out, so predictions must be constant."""
    (prediction,) = {row[3] for row in collect_rows(job(spark, awkward_dir))}
    assert prediction in (pytest.approx(600), pytest.approx(0.5))


@parametrize_scale
def test_clusters_explain_at_least_75_percent_of_variance(spark, scale):
    feature_rows = collect_rows(run_sql(sql.BEHAVIOUR_FEATURES, dataset_path(scale)))
    expected = {row[0]: pytest.approx(row[1:]) for row in feature_rows}
    result = collect_rows(behaviour.taxi_behaviour_clusters(spark, dataset_path(scale)))
    assert {row[0]: row[1:5] for row in result} == expected

    points = np.array([row[2:5] for row in result])
    labels = np.array([row[5] for row in result])
    clusters = [points[labels == label] for label in range(4)]
    assert sum(map(len, clusters)) == len(points)
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.25 * len(points) * points.var(axis=0).sum()


@pytest.mark.parametrize("patterns", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, patterns):
    base_trip = {"trip_start_timestamp": format_trip_time(0), "trip_seconds": 500}
    rows = [
        {**base_trip, "taxi_id": str(n), "trip_miles": 9 * (n % patterns)}
        for n in range(6)
    ]
    result_df = behaviour.behaviour_clusters(make_typed_df(spark, rows), min_trips=1)
    assert result_df.select("long_share", "cluster").distinct().count() == patterns
    assert result_df.select("cluster").distinct().count() == patterns


@parametrize_scale
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    pickups = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(sql.DAILY_PICKUPS, dataset_path(scale)))
    }
    result_df = forecast.area_demand_forecast(spark, dataset_path(scale))
    assert (
        result_df.count()
        == 14 * load(spark, dataset_path(scale), "community_areas").count()
    )
    for area, day, actual, baseline, predicted in collect_rows(result_df):
        baseline_date = date(2023, 11, 27) + timedelta(days=day.weekday())
        assert actual == pickups.get((area, day), 0)
        assert baseline == pickups.get((area, baseline_date), 0)
        assert predicted >= 0
    forecast_mse, baseline_mse = forecast.evaluate_forecast(result_df).first()
    assert forecast_mse <= 0.9 * baseline_mse


def test_future_trips_do_not_leak_into_forecast(spark):
    def make_pickups(week, count):
        start_time = format_trip_time(week * 7 * 24 * 60)
        return [
            {"pickup_community_area": 1, "trip_start_timestamp": start_time}
        ] * count

    trips_df = make_typed_df(
        spark, make_pickups(-2, 2) + make_pickups(-1, 4) + make_pickups(0, 50)
    )
    areas_df = make_df(spark, [(1,), (2,)], "area_id long")
    result_df = forecast.forecast_demand(trips_df, areas_df, date(2024, 1, 10), days=1)
    rounded_df = result_df.drop("trip_date").withColumn(
        "forecast_trips", F.round("forecast_trips", 9)
    )
    # The two preceding weeks have weights of 8/10 and 8/9.
    assert sorted(collect_rows(rounded_df)) == [
        (1, 50, 4, round(58 / 19, 9)),
        (2, 0, 0, 0.0),
    ]


def test_forecast_uses_full_history_weighted_by_recency(spark):
    def run_forecast(*weekly_pickups):
        start_times = [
            format_trip_time(week * 7 * 24 * 60)
            for week, n in weekly_pickups
            for _ in range(n)
        ]
        trips = [
            {"pickup_community_area": 1, "trip_start_timestamp": start_time}
            for start_time in start_times
        ]
        areas_df = make_df(spark, [(1,)], "area_id long")
        forecast_date = date(2024, 1, 10)
        return forecast.forecast_demand(
            make_typed_df(spark, trips), areas_df, forecast_date, 1
        ).first()[-1]

    assert run_forecast((-13, 6), (-10, 6)) == pytest.approx(6)
    assert 2 < run_forecast((-30, 10), (-1, 2)) < 6
