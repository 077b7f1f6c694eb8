"""Tests that table maintenance jobs modify only the intended data and are idempotent."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from flagfall.plans.bronze import maintenance
from flagfall.plans.bronze.backfill import backfill_missing_trips
from flagfall.plans.bronze.maintenance import (
    compact,
    compact_bronze,
    repair_undated_rows,
    purge_before,
)
from flagfall.plans.quality.rules import validate
from flagfall.plans.silver import trips
from flagfall.schemas import PARTITION_COLUMNS, RECORD_TIME, INGESTION_TIMESTAMP
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table
from tests.support import NOON, to_multiset, make_bronze_df, collect_rows, make_typed_df


def make_partitioned_row(day, **values):
    """Build a bronze row in the partition for the given day of January 2024."""
    partition = dict(zip(PARTITION_COLUMNS, (2024, 1, day)))
    return {"ingestion_date": date(2024, 1, day), **partition, **values}


def make_undated_row(day, **values):
    return {RECORD_TIME: datetime(2024, 1, day, tzinfo=UTC), **values}


def list_data_files(table, *partitions):
    return set(table.read(partitions or None).inputFiles())


@pytest.fixture
def bronze(spark):
    return create_work_table(spark, "bronze", PARTITION_COLUMNS)


def test_compaction_preserves_rows_and_partitions(spark, bronze, awkward_dir):
    for _ in range(2):
        bronze.append(load(spark, awkward_dir, "bronze_trips"))
    bronze.append(make_bronze_df(spark, [make_partitioned_row(31)]))
    rows_before = to_multiset(bronze.read())
    untouched_files = list_data_files(bronze, (2024, 1, 31))

    report = compact_bronze(bronze).collect()
    assert {(row.files_before, row.files_after) for row in report} == {(1, 1), (2, 1)}
    assert sum(row.row_count for row in report) == rows_before.total()
    assert to_multiset(bronze.read()) == rows_before

    compacted_files = list_data_files(bronze)
    compact(bronze)
    assert untouched_files < compacted_files == list_data_files(bronze)


def test_large_partition_is_compacted_into_multiple_files(spark):
    table = create_work_table(spark, "large")
    table.append(
        spark.range(0, 40_000, 1, 20).withColumn("text", expr("sha1(string(id))"))
    )
    total_bytes = table.data_files().agg(F.sum("file_bytes")).first()[0]
    files_before, files_after = compact(table, target_bytes=total_bytes // 4).first()
    assert files_before == 20
    assert 2 <= files_after <= 5
    assert table.read().agg(count("*"), count_distinct("id")).first() == (
        40_000,
        40_000,
    )


def test_interrupted_compaction_resumes_without_data_loss(spark, monkeypatch):
    def commit_then_fail(*args):
        type(table).rewrite(table, *args)
        raise RuntimeError("lost")

    table = create_work_table(spark, "mixed", ["day"])
    day_expr = (
        "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 100 = 1 THEN NULL ELSE 2 END AS day"
    )
    table.append(
        spark.range(0, 40_000, 1, 10).selectExpr(
            "id", "sha1(string(id)) AS text", day_expr
        )
    )
    rows_before = to_multiset(table.read())
    total_bytes = table.data_files().agg(F.sum("file_bytes")).first()[0]
    monkeypatch.setattr(maintenance, "_PARTITIONS_PER_COMMIT", 2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(table, "rewrite", commit_then_fail)
        compact(table, target_bytes=total_bytes // 2)
    assert to_multiset(table.read()) == rows_before

    report = compact(table, target_bytes=total_bytes // 2).collect()
    assert sum(row.files_before == 10 for row in report) == 1
    assert {row.day: row.files_after for row in report} == {1: 1, 2: 2, None: 1}
    assert to_multiset(table.read()) == rows_before


def test_purge_does_not_rewrite_unexpired_partitions(spark, bronze):
    mispartitioned_row = make_partitioned_row(3, ingestion_date=date(2024, 1, 9))
    bronze.append(
        make_bronze_df(
            spark,
            [
                make_partitioned_row(4),
                make_partitioned_row(5),
                mispartitioned_row,
                make_undated_row(4),
                make_undated_row(5),
            ],
        )
    )
    untouched_files = list_data_files(bronze, (2024, 1, 3), (2024, 1, 5))

    report_df = purge_before(bronze, date(2024, 1, 5))
    assert {row[0] and row[0].day: row[1:] for row in collect_rows(report_df)} == {
        4: (1, 0, 1),
        5: (1, 1, 0),
        9: (1, 1, 0),
        None: (2, 1, 1),
    }
    files_after_purge = list_data_files(bronze)
    assert purge_before(bronze, date(2024, 1, 5)).filter("rows_deleted > 0").isEmpty()
    assert untouched_files < files_after_purge == list_data_files(bronze)


def test_repair_moves_undated_rows_and_is_idempotent(spark, bronze):
    rows = [
        make_partitioned_row(4),
        make_undated_row(4, **{INGESTION_TIMESTAMP: "bad"}),
        make_partitioned_row(5, ingestion_date=None),
        make_partitioned_row(5),
    ]
    bronze.append(make_bronze_df(spark, rows))
    untouched_files = list_data_files(bronze, (2024, 1, 4))

    report_df = repair_undated_rows(bronze).select(
        "ingestion_day", "row_count", "moved_rows"
    )
    assert sorted(collect_rows(report_df)) == [(4, 2, 1), (5, 1, 0), (NOON.day, 1, 1)]
    moved_df = (
        bronze.read().filter(col(INGESTION_TIMESTAMP) == "bad").select("ingestion_date")
    )
    assert collect_rows(moved_df) == [(date(2024, 1, 4),)]

    files_after_repair = list_data_files(bronze)
    assert repair_undated_rows(bronze).filter("moved_rows > 0").isEmpty()
    assert untouched_files < files_after_repair == list_data_files(bronze)


def test_backfill_inserts_each_missing_row_once(spark, bronze):
    bronze.append(make_bronze_df(spark, [make_partitioned_row(4, trip_id="known")] * 2))
    new_rows = [{"trip_id": "new", "fare": fare} for fare in (None, "", "5")]
    source_df = make_bronze_df(
        spark, [*new_rows, {"trip_id": "known", "fare": "9"}, {"trip_id": " "}]
    )
    assert [backfill_missing_trips(source_df, bronze, NOON) for _ in range(2)] == [2, 0]
    assert to_multiset(
        bronze.read().select("trip_id", "fare", "ingestion_day")
    ) == to_multiset(
        [("known", None, 4), ("known", None, 4), ("new", "", 10), ("new", "5", 10)]
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark):
    def make_trip(trip_id, day, ingestion_ts):
        start_ts = f"2024-01-{day:02} 10:00:00"
        return {
            "trip_id": trip_id,
            "taxi_id": "x",
            "trip_start_timestamp": start_ts,
            INGESTION_TIMESTAMP: ingestion_ts,
        }

    noon, earlier, later = (
        f"2024-01-10T12:00:00{offset}" for offset in ("Z", "+01:00", "-01:00")
    )
    silver = create_work_table(spark, "silver", trips.SILVER_PARTITION_COLUMNS)
    existing_rows = [
        make_trip("quiet", 1, noon),
        *(make_trip(trip_id, 2, noon) for trip_id in ("moved", "stale", "tie")),
    ]
    trips.import_silver(make_typed_df(spark, existing_rows), silver)
    untouched_files = list_data_files(silver, (date(2024, 1, 1),))

    timestamps = {"moved": later, "stale": earlier, "tie": noon, "new": "bad"}
    incoming_df = make_bronze_df(
        spark, [make_trip(trip_id, 3, ts) for trip_id, ts in timestamps.items()]
    )
    for _ in range(2):
        trips.merge_into_silver(incoming_df, silver)
        assert sorted(
            collect_rows(silver.read().select("trip_id", F.day("trip_date"), "outcome"))
        ) == [
            ("moved", 3, "updated"),
            ("new", 3, "inserted"),
            ("quiet", 1, "kept"),
            ("stale", 2, "kept"),
            ("tie", 2, "kept"),
        ]
    assert untouched_files < list_data_files(silver)


def test_merge_of_stale_or_equal_versions_rewrites_no_files(spark):
    def make_versions(**timestamps):
        return [
            {"trip_id": trip_id, "taxi_id": "x", INGESTION_TIMESTAMP: ts}
            for trip_id, ts in timestamps.items()
        ]

    noon = NOON.isoformat()
    silver = create_work_table(spark, "silver", trips.SILVER_PARTITION_COLUMNS)
    trips.import_silver(
        make_typed_df(spark, make_versions(a=noon, b=noon, c=None)), silver
    )
    files_before = list_data_files(silver)
    trips.merge_into_silver(
        make_bronze_df(spark, make_versions(a=noon, b="bad", c="bad")), silver
    )
    assert list_data_files(silver) == files_before

    trips.merge_into_silver(make_bronze_df(spark, make_versions(c=noon)), silver)
    outcomes_df = silver.read().select("trip_id", "outcome")
    assert dict(outcomes_df.collect()) == {"a": "kept", "b": "kept", "c": "updated"}


def test_rebuild_overwrites_silver_and_supports_later_merges(spark):
    def make_single_trip_df(trip_id):
        return make_bronze_df(spark, [{"trip_id": trip_id, "taxi_id": "x"}])

    silver = create_work_table(spark, "silver", trips.SILVER_PARTITION_COLUMNS)
    trips.rebuild_silver(make_single_trip_df("first"), silver)
    trips.rebuild_silver(make_single_trip_df("second"), silver)
    trips.merge_into_silver(make_single_trip_df("third"), silver)
    assert sorted(row.trip_id for row in silver.read().collect()) == ["second", "third"]


def test_validation_stores_invalid_rows_with_violated_rules(spark):
    rows = [
        {"trip_id": "bad", "fare": "-1", "trip_seconds": "21601"},
        {"fare": "0"},
        {},
    ]
    failures_table = create_work_table(spark, "failures")
    validate(make_bronze_df(spark, rows), failures_table)
    assert collect_rows(failures_table.read().select("trip_id", "broken_rules")) == [
        ("bad", ["duration_range", "negative_fare"])
    ]
