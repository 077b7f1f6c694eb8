"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest

from flagfall.operators.messages import (
    bronze_rows,
    encode_json,
    add_ingestion_timestamp,
)
from flagfall.operators.projections import has_required_ids, typed_trips
from flagfall.plans.bronze import browsing
from flagfall.plans.bronze.backfill import reconcile
from flagfall.plans.quality.delivery import ingest_lag
from flagfall.plans.reports import fleet
from flagfall.plans.silver.repairs import missing_area_fill
from flagfall.plans.silver.trips import get_latest_trips
from flagfall.session import session_settings
from flagfall.sources.datasets import copy_bronze_table, load, trip_topic
from flagfall.sources.workspace import materialize
from tests.support import make_bronze_df, plan_of


@pytest.fixture
def bronze(spark, awkward_dir):
    return load(spark, awkward_dir, "bronze_trips")


def get_final_plan(df):
    df.collect()
    return plan_of(df).partition("== Initial Plan ==")[0]


def test_main_pipeline_has_no_shuffles_or_python_udfs(spark, awkward_dir, bronze):
    records_df = trip_topic(spark, awkward_dir).read()
    for df in (
        encode_json(add_ingestion_timestamp(bronze)),
        bronze_rows(records_df),
        typed_trips(bronze),
    ):
        assert not re.search("Exchange|Python", plan_of(df))


def test_json_is_parsed_once_despite_downstream_filters(spark, awkward_dir):
    df = bronze_rows(trip_topic(spark, awkward_dir).read()).filter(has_required_ids())
    plan = plan_of(browsing.short_trips(df))
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic," in plan


def test_short_trips_prunes_unused_columns(bronze):
    plan = plan_of(browsing.short_trips(bronze))
    assert "ReadSchema: struct<trip_seconds:string,trip_miles:string>" in plan


def test_ingestion_date_filter_prunes_partitions(spark, awkward_dir):
    table = copy_bronze_table(spark, awkward_dir)
    filtered_df = browsing.filter_by_ingestion_date(
        table.read(), date(2023, 12, 31), date(2024, 1, 1)
    )
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2 < len(table.partitions())


def test_pagination_uses_top_k_without_shuffle(bronze):
    plan = plan_of(browsing.preview_latest_rows(bronze, page=3))
    assert "TakeOrderedAndProject(limit=60" in plan
    assert "Exchange" not in plan


def test_deduplication_and_ranking_reduce_rows_before_shuffle(bronze):
    assert "partial_max" in plan_of(get_latest_trips(bronze))
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(fleet.suspect_meters(bronze))
    )


def test_exact_percentiles_scan_the_table_once(bronze):
    assert get_final_plan(ingest_lag(bronze)).count("FileScan") == 1


def test_overlaps_are_counted_without_a_join(bronze):
    assert "Join" not in plan_of(fleet.overlapping_trips(bronze))


def test_nearest_area_lookup_avoids_shuffle_and_cross_join(spark, awkward_dir):
    plan = plan_of(missing_area_fill(spark, awkward_dir))
    assert not re.search(r"\bExchange|NestedLoop|Cartesian", plan)


def get_shuffle_metrics(plan):
    """Yield the row and byte counts of each shuffle. The plan must have run with AQE disabled."""
    if plan.nodeName() == "Exchange":
        yield [
            plan.metrics().apply(name).value()
            for name in ("shuffleRecordsWritten", "dataSize")
        ]
    for i in range(plan.children().size()):
        yield from get_shuffle_metrics(plan.children().apply(i))


# A 500-byte threshold allows broadcasting the Bloom filter of source IDs, but not the IDs themselves.
@pytest.mark.parametrize(("broadcast_bytes", "most_rows"), [("-1", 2000), ("500", 400)])
def test_reconciliation_shuffles_hashes_of_candidate_rows(
    spark, broadcast_bytes, most_rows
):
    def make_trips(trip_ids, fill_char):
        return [
            {"trip_id": str(trip_id), "company": fill_char * 2000}
            for trip_id in trip_ids
        ]

    source_df = make_bronze_df(
        spark, make_trips(range(-1, 99), "a") + make_trips([99], "b")
    )
    bronze_df = make_bronze_df(spark, make_trips([0, *range(1999)], "a"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        report_df = reconcile(materialize(source_df), materialize(bronze_df))
        statuses = {row.trip_id: row.status for row in report_df.collect()}
    expected_mismatches = {"-1": "missing", "0": "surplus", "99": "differs"}
    assert (
        statuses
        == {str(trip_id): "matched" for trip_id in range(1, 99)} | expected_mismatches
    )
    shuffle_metrics = list(
        get_shuffle_metrics(report_df._jdf.queryExecution().executedPlan())
    )
    assert max(row_count for row_count, _ in shuffle_metrics) <= most_rows
    assert (
        max(size_bytes / row_count for row_count, size_bytes in shuffle_metrics) < 200
    )
