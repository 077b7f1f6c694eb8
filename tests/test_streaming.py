"""Tests for streaming queries across micro-batches, restarts and failures, using synthetic data."""

import logging
import os
from datetime import date
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flagfall.plans.bronze.maintenance import compact
from flagfall.plans.bronze.quarantine import recover_quarantined_messages
from flagfall.plans.exports.loading import load_exports
from flagfall.plans.steps.sending import read_published_trips
from flagfall.schemas import PARTITION_COLUMNS, INGESTION_TIMESTAMP
from flagfall.session import session_settings
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import ParquetTable
from flagfall.sources.topics import FolderTopic
from flagfall.streaming import monitors, resends, routing, silver, sql, taxis
from flagfall.streaming.ingest import (
    start_ingest,
    resolve_starting_offsets,
    stream_batch_metrics,
)
from flagfall.streaming.replay import replay_csv
from flagfall.streaming.running import StreamRun, await_termination
from tests.support import (
    NOON,
    to_multiset,
    make_bronze_df,
    append_to_log,
    diff_against_sql,
    minutes_after_noon,
    make_record,
    collect_rows,
    run_sql,
    format_trip_time,
)


class FailAfterCommitTable(ParquetTable):
    """Commits a batch and then raises, simulating a crash before the checkpoint is updated."""

    def _change(self, rows, replaced, batch, new_schema):
        super()._change(rows, replaced, batch, new_schema)
        if batch:
            raise RuntimeError("lost after the commit")


class StreamHarness:
    """Keeps a topic log, tables and checkpoint in one directory, reopened per run to simulate a restart."""

    def __init__(self, spark, folder, start, *layouts):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.layouts = layouts

    def table(self, index=0, table_class=ParquetTable):
        return table_class(
            self.spark, self.folder / f"table-{index}", self.layouts[index]
        )

    def run(self, *batches, failing=None, **settings):
        for records in batches:
            append_to_log(self.folder / "log", records)
        table_classes = [
            FailAfterCommitTable if n == failing else ParquetTable
            for n in range(len(self.layouts))
        ]
        tables = [
            self.table(index, table_class)
            for index, table_class in enumerate(table_classes)
        ]
        topic = FolderTopic(self.spark, self.folder / "log", max_files_per_batch=1)
        run_config = StreamRun(str(self.folder / "checkpoint"), interval=None)
        query = self.start(topic, *tables, run_config, **settings)
        await_termination(query)
        return query

    def forget_batch(self, batch_id):
        """Delete a batch's checkpoint commit files so that Spark reprocesses it."""
        for commit_file in (self.folder / "checkpoint/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()

    def files(self):
        return set(self.folder.glob("table-*/[!_]*/**/*.parquet"))


QUARANTINED_SQL = f"""
SELECT * EXCLUDE (quarantined_bytes) FROM ({sql.RECORD_VALIDATION_RESULTS}) WHERE verdict <> 'accepted'
"""

# Stream start function -> (partition columns per table, result table index, expected result SQL).
STREAM_CASES = {
    start_ingest: ([PARTITION_COLUMNS], 0, sql.BRONZE_ROWS),
    routing.start_quarantined_ingest: ([PARTITION_COLUMNS, ()], 1, QUARANTINED_SQL),
    routing.start_late_routing: ([PARTITION_COLUMNS, (), ()], 1, sql.LATE_RECORDS),
    resends.start_resend_dedup: ([()], 0, sql.DISTINCT_VERSIONS),
    resends.start_corrected_revenue: (
        [resends.REVENUE_PARTITION] * 2,
        1,
        sql.CORRECTED_REVENUE,
    ),
    silver.start_silver_merge: (
        [silver.SILVER_STREAM_PARTITION],
        0,
        sql.LATEST_TYPED_TRIPS,
    ),
    monitors.start_health_monitor: ([()], 0, sql.HOURLY_HEALTH),
    monitors.start_demand_windows: ([monitors.DEMAND_PARTITION], 0, sql.DEMAND_WINDOWS),
    taxis.start_taxi_sessions: ([taxis.SESSION_PARTITION], 0, sql.TAXI_SESSIONS),
    taxis.start_taxi_positions: ([()], 0, sql.TAXI_POSITIONS),
}


def run_in_thirds_with_a_failure(stream, data_dir):
    records = pq.read_table(Path(data_dir) / "topic_records.parquet").to_pylist()
    stream.run(records[:150])
    if (stream.folder / "table-0/_spark_metadata").exists():
        stream.run(records[150:300])
        stream.forget_batch(1)
    else:
        with pytest.raises(StreamingQueryException, match="lost after the commit"):
            stream.run(records[150:300], failing=0)
    stream.run(records[300:])


@pytest.mark.parametrize("start", STREAM_CASES)
def test_result_is_unaffected_by_batching_and_failure(
    spark, tmp_path, awkward_dir, start
):
    layouts, result_index, expected_sql = STREAM_CASES[start]
    stream = StreamHarness(spark, tmp_path, start, *layouts)
    run_in_thirds_with_a_failure(stream, awkward_dir)
    result_df = (
        stream.table(result_index)
        .read()
        .select(run_sql(expected_sql, awkward_dir).column_names)
    )
    assert diff_against_sql(result_df, expected_sql, awkward_dir) is None
    if start in (routing.start_quarantined_ingest, routing.start_late_routing):
        stored_count = stream.table(0).read().count() + result_df.count()
        assert stored_count == run_sql(sql.BRONZE_ROWS, awkward_dir).num_rows


def test_known_trip_check_recovers_from_failure(spark, tmp_path, awkward_dir):
    def start(topic, table, run_config):
        history_df = load(spark, awkward_dir, "bronze_trips")
        return resends.start_known_trip_check(topic, history_df, table, run_config)

    stream = StreamHarness(spark, tmp_path, start, ())
    run_in_thirds_with_a_failure(stream, awkward_dir)
    assert (
        diff_against_sql(stream.table().read(), sql.KNOWN_TRIP_LABELS, awkward_dir)
        is None
    )


def test_interrupted_quarantine_recovery_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    raw_trip = {"Trip ID": "t1", "Taxi ID": "x", INGESTION_TIMESTAMP: NOON.isoformat()}
    stream = StreamHarness(
        spark, tmp_path, routing.start_quarantined_ingest, PARTITION_COLUMNS, ()
    )
    stream.run(
        [
            make_record(0, raw_trip),
            make_record(1, raw_trip | {"Taxi ID": ""}),
            make_record(2, "nope"),
        ]
    )
    bronze_table = stream.table(0)
    interrupted_table = stream.table(1)
    monkeypatch.setattr(interrupted_table, "rewrite", lambda *_: None)

    quarantine_tables = interrupted_table, stream.table(1), stream.table(1)
    assert [
        recover_quarantined_messages(quarantine, bronze_table)
        for quarantine in quarantine_tables
    ] == [1, 1, 0]
    recovered_df = bronze_table.read().select(
        "trip_id", "record_offset", "ingestion_date"
    )
    assert collect_rows(recovered_df) == [("t1", 0, NOON.date())]
    assert sorted(row.record_offset for row in stream.table(1).read().collect()) == [
        1,
        2,
    ]


@pytest.mark.parametrize(("forget_after", "copies"), [("30 days", 1), ("0 seconds", 2)])
def test_bounded_dedup_expires_state_without_dropping_late_records(
    spark, tmp_path, forget_after, copies
):
    stream = StreamHarness(spark, tmp_path, resends.start_resend_dedup, ())
    duplicates = [make_record(offset, {"trip_id": "t"}) for offset in range(3)]
    late_record = make_record(3, {"trip_id": "old"}, NOON.replace(year=2013))
    for batch in (duplicates[:2], [duplicates[2], late_record]):
        stream.run(batch, forget_after=forget_after)
    assert to_multiset(stream.table().read().select("trip_id")) == {
        ("t",): copies,
        ("old",): 1,
    }


def test_late_message_merges_two_sessions_across_midnight(spark, tmp_path):
    def make_taxi_records(*minutes):
        return [
            make_record(round(minute), {"taxi_id": "a"}, minutes_after_noon(minute))
            for minute in minutes
        ]

    stream = StreamHarness(
        spark, tmp_path, taxis.start_taxi_sessions, taxis.SESSION_PARTITION
    )
    stream.run(make_taxi_records(690, 810, 870.001), make_taxi_records(750))
    assert sorted(
        collect_rows(stream.table().read().drop(*taxis.SESSION_PARTITION))
    ) == [
        ("a", minutes_after_noon(690), minutes_after_noon(810), 3),
        ("a", minutes_after_noon(870.001), minutes_after_noon(870.001), 1),
    ]


def test_correction_moves_trip_to_new_partition_and_stale_message_is_ignored(
    spark, tmp_path
):
    def make_version_batch(offset, start, total):
        trip = {"trip_id": "t", "trip_start_timestamp": start, "trip_total": total}
        return [make_record(offset, trip, minutes_after_noon(offset))]

    layouts = [resends.REVENUE_PARTITION] * 2
    stream = StreamHarness(spark, tmp_path, resends.start_corrected_revenue, *layouts)
    stream.run(
        make_version_batch(2, "unknown", "5"),
        make_version_batch(3, format_trip_time(0), "7"),
        make_version_batch(1, "", "9"),
    )
    assert collect_rows(stream.table(1).read()) == [(NOON.date(), None, 1, 7.0)]


def test_silver_merge_applies_corrections_when_batch_is_reprocessed(spark, tmp_path):
    def make_version_batch(version, ingestion_minute):
        trip = {"trip_id": "t", "taxi_id": "x", "fare": version}
        return [
            make_record(
                version,
                trip
                | {
                    INGESTION_TIMESTAMP: minutes_after_noon(
                        ingestion_minute
                    ).isoformat()
                },
            )
        ]

    stream = StreamHarness(
        spark, tmp_path, silver.start_silver_merge, silver.SILVER_STREAM_PARTITION
    )
    stream.run(make_version_batch(1, 0), make_version_batch(2, 5))
    stream.forget_batch(1)
    stream.run(make_version_batch(3, -5))
    assert collect_rows(stream.table().read().select("fare", "outcome")) == [
        (2.0, "updated")
    ]


def test_start_time_applies_only_to_new_checkpoint(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, start_ingest, PARTITION_COLUMNS)
    first_batch = [
        make_record(n, {"trip_id": n}, minutes_after_noon(minute))
        for n, minute in enumerate([-5, 1, -9])
    ]
    stream.run(first_batch, start_time=NOON)
    stream.run(
        [make_record(3, {"trip_id": 3}, minutes_after_noon(-20))],
        start_time=minutes_after_noon(-60),
    )
    assert sorted(row.trip_id for row in stream.table().read().collect()) == [
        "1",
        "2",
        "3",
    ]
    topic = FolderTopic(spark, tmp_path / "log")
    assert resolve_starting_offsets(topic, tmp_path / "checkpoint", None) == {0: 1}


def test_strict_ingest_rejects_entire_batch_with_malformed_timestamp(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, start_ingest, PARTITION_COLUMNS)
    records = [
        make_record(0, {INGESTION_TIMESTAMP: "2024-01-05T23:00:00-06:00"}),
        make_record(1, {INGESTION_TIMESTAMP: ""}),
    ]
    with pytest.raises(StreamingQueryException, match="Malformed ingestion stamp"):
        stream.run(records, strict=True)
    assert stream.table().read().isEmpty()
    stream.run()
    assert stream.table().partitions() == [(2024, 1, 5), (None, None, None)]


def test_ingest_writes_one_metrics_row_per_batch_despite_failure(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, start_ingest, PARTITION_COLUMNS)
    metrics_table = ParquetTable(spark, tmp_path / "metrics")
    first_batch = [
        make_record(4, "{}"),
        make_record(5, None),
        make_record(70, "", record_partition=1),
    ]
    with pytest.raises(StreamingQueryException, match="lost after the commit"):
        stream.run(first_batch, failing=0, metrics=metrics_table)
    stream.run([make_record(9, "abc")], metrics=metrics_table)
    metric_columns = ["batch_id", "input_rows", "value_bytes", "partition_offsets"]
    metrics_df = (
        metrics_table.read()
        .filter("duration_ms > 0 AND rows_per_second > 0")
        .select(metric_columns)
    )
    assert sorted(metrics_df.collect()) == [
        (0, 3, 2, [(0, 2, 4, 5), (1, 1, 70, 70)]),
        (1, 1, 3, [(0, 1, 9, 9)]),
    ]
    assert stream.table().read().count() == 4
    with pytest.raises(ValueError, match="writes in another way"):
        stream.run()


def test_metrics_input_rows_sum_to_topic_record_count(spark, awkward_dir):
    total_input_rows = (
        stream_batch_metrics(spark, awkward_dir).agg(F.sum("input_rows")).first()[0]
    )
    assert total_input_rows == run_sql(sql.BRONZE_ROWS, awkward_dir).num_rows


def test_replay_resumes_from_existing_checkpoint_and_restarts_with_new_checkpoint(
    spark, tmp_path, caplog
):
    def start_replay(checkpoint_name, **settings):
        run_config = StreamRun(tmp_path / checkpoint_name, None)
        return replay_csv(
            tmp_path / "csv", topic, run_config, NOON, files_per_batch=2, **settings
        )

    (tmp_path / "csv").mkdir()
    for name in "abc":
        (tmp_path / f"csv/{name}.csv").write_text(
            f"trip_id,{INGESTION_TIMESTAMP}\n{name},old\n,old\n"
        )
    topic = FolderTopic(spark, tmp_path / "log")
    stop_event = Event()
    caplog.set_level(logging.INFO, "flagfall")

    assert (
        start_replay(
            "first", stop=stop_event, on_sent=lambda _: stop_event.set()
        ).wait()
        == 4
    )
    assert topic.read().count() == 4
    assert [start_replay(name).wait() for name in ("first", "first", "second")] == [
        2,
        0,
        6,
    ]
    published_df = read_published_trips(topic).select("trip_id", INGESTION_TIMESTAMP)
    expected_timestamp = "2024-01-10T12:00:00.000000+00:00"
    assert to_multiset(published_df) == to_multiset(
        (trip_id, expected_timestamp) for trip_id in ["a", "b", "c", "", "", ""] * 2
    )
    assert "ended after 6 messages" in caplog.text


def test_replay_includes_new_file_with_old_modification_time(spark, tmp_path):
    def add_csv_file(name, modified_at):
        file = tmp_path / f"{name}.csv"
        file.write_text(f"trip_id\n{name}\n")
        os.utime(file, (modified_at.timestamp(),) * 2)
        file.rename(tmp_path / "csv" / file.name)

    (tmp_path / "csv").mkdir()
    topic = FolderTopic(spark, tmp_path / "log")
    run_config = StreamRun(tmp_path / "checkpoint", None)
    for name, modified_at in (("recent", NOON), ("archived", NOON.replace(year=2013))):
        add_csv_file(name, modified_at)
        assert replay_csv(tmp_path / "csv", topic, run_config).wait() == 1


def test_single_file_replay_reports_progress_and_resumes_after_stop(spark, tmp_path):
    def record_progress(sent_count):
        progress_reports.append((sent_count, topic.read().count()))
        if len(progress_reports) == 2:
            stop_event.set()

    file = tmp_path / "trips.csv"
    progress_reports = []
    stop_event = Event()
    file.write_text(
        "trip_id,company\n" + "".join(f'{n},"two\nlines"\n' for n in range(4000))
    )
    topic = FolderTopic(spark, tmp_path / "log")
    run_config = StreamRun(tmp_path / "checkpoint", None)
    first_replay = replay_csv(
        file,
        topic,
        run_config,
        lines_per_step=2400,
        stop=stop_event,
        on_sent=record_progress,
    )
    assert (first_replay.wait(), first_replay.marks, progress_reports) == (
        2400,
        2,
        [(1200, 1200), (2400, 2400)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20001"}):
        assert replay_csv(file, topic, run_config, lines_per_step=7).wait() == 1600
    published_df = read_published_trips(topic).select("trip_id", "company")
    assert to_multiset(published_df) == to_multiset(
        (str(n), "two\nlines") for n in range(4000)
    )


def test_repeated_load_ingests_only_new_exports(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/first.csv").write_text("Trip ID,Trip Seconds\nt1,60\n")
    topic = FolderTopic(spark, tmp_path / "log")
    bronze_table = ParquetTable(spark, tmp_path / "bronze", PARTITION_COLUMNS)
    load_args = tmp_path / "exports", topic, bronze_table, tmp_path / "state", NOON
    assert [load_exports(*load_args) for _ in range(2)] == [1, 0]
    (tmp_path / "exports/second.csv").write_text("Fare,Trip ID\n5,t2\n")
    assert load_exports(*load_args) == 1
    loaded_df = bronze_table.read().select(
        "trip_id", "trip_seconds", "fare", "ingestion_date"
    )
    expected_date = date(2024, 1, 10)
    assert sorted(collect_rows(loaded_df)) == [
        ("t1", "60", None, expected_date),
        ("t2", None, "5", expected_date),
    ]


def test_file_sink_and_maintenance_can_write_to_same_table(spark, tmp_path):
    def make_trip_batch(offset):
        return [
            make_record(
                offset, {"trip_id": offset, INGESTION_TIMESTAMP: NOON.isoformat()}
            )
        ]

    stream = StreamHarness(spark, tmp_path, start_ingest, PARTITION_COLUMNS)
    stream.run(make_trip_batch(0))
    top_level_paths, (data_file,) = (
        set((tmp_path / "table-0").iterdir()),
        stream.files(),
    )
    stream.run(make_trip_batch(1), make_trip_batch(2))
    assert set((tmp_path / "table-0").iterdir()) == top_level_paths
    assert spark.read.parquet(stream.table().path).count() == 3

    # Simulate a truncated orphan file left by a failed task.
    data_file.with_name("part-00000-lost.c000.snappy.parquet").write_bytes(b"cut off")
    stream.table().append(stream.table().read().filter("trip_id = '0'"))
    assert compact(stream.table()).first()[-2:] == (4, 1)
    stream.run(make_trip_batch(3))
    assert sorted(row.trip_id for row in stream.table().read().collect()) == [*"00123"]

    topic = FolderTopic(spark, tmp_path / "log")
    other_run_config = StreamRun(tmp_path / "other", None)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_ingest(topic, stream.table(), other_run_config)


def test_late_routing_fails_on_out_of_order_offsets(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, routing.start_late_routing, PARTITION_COLUMNS, (), ()
    )
    end_times_by_offset = {5: format_trip_time(600), 1: format_trip_time(0)}
    with pytest.raises(StreamingQueryException, match="did not arrive in offset order"):
        stream.run(
            *(
                [make_record(offset, {"trip_end_timestamp": end})]
                for offset, end in end_times_by_offset.items()
            )
        )
    assert stream.table(1).read().isEmpty()


def test_json_wrapper_injection_is_quarantined_as_not_object(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, routing.start_quarantined_ingest, PARTITION_COLUMNS, ()
    )
    injection_payloads = [
        '{}],"_values":[{"trip_id":"y"}',
        '{"trip_id":"x"},null],"_ended":true} junk',
    ]
    stream.run(
        [
            make_record(*offset_and_payload)
            for offset_and_payload in enumerate(injection_payloads)
        ]
    )
    quarantined_df = stream.table(1).read().select("verdict", "trip_id")
    assert collect_rows(quarantined_df) == [("not_object", None)] * 2


def test_highest_offset_breaks_timestamp_ties_within_and_across_batches(
    spark, tmp_path
):
    def make_version_record(offset, trip_id, fare):
        trip = {
            "trip_id": trip_id,
            "taxi_id": "x",
            "fare": fare,
            INGESTION_TIMESTAMP: NOON.isoformat(),
        }
        return make_record(offset, trip)

    stream = StreamHarness(
        spark, tmp_path, silver.start_silver_merge, silver.SILVER_STREAM_PARTITION
    )
    same_batch_versions = [
        make_version_record(0, "together", 9),
        make_version_record(1, "together", 5),
    ]
    first_batch = [
        *same_batch_versions,
        make_version_record(2, "apart", 9),
        make_version_record(9, "overtaken", 5),
    ]
    stream.run(
        first_batch,
        [make_version_record(3, "apart", 5), make_version_record(4, "overtaken", 9)],
    )
    fares = dict(stream.table().read().select("trip_id", "fare").collect())
    assert fares == dict.fromkeys(["together", "apart", "overtaken"], 5.0)


def test_correcting_extreme_amount_leaves_no_floating_point_error(spark, tmp_path):
    def make_totals_batch(start_offset, **totals_by_trip):
        trips = (
            {"trip_id": trip_id, "trip_total": total}
            for trip_id, total in totals_by_trip.items()
        )
        return [
            make_record(offset, trip) for offset, trip in enumerate(trips, start_offset)
        ]

    layouts = [resends.REVENUE_PARTITION] * 2
    stream = StreamHarness(spark, tmp_path, resends.start_corrected_revenue, *layouts)
    stream.run(
        make_totals_batch(0, a="0.1", b="1e300", c="5e-324"),
        make_totals_batch(5, b="0.2", c="n/a"),
    )
    assert collect_rows(stream.table(1).read()) == [(None, None, 3, 0.3)]


def make_daily_trip(offset, trip_index, total):
    """Build the record for `trip_index` in a history of ten trips per day, one per taxi."""
    start_minute = trip_index // 10 * 24 * 60
    trip = {
        "trip_id": trip_index,
        "taxi_id": trip_index % 10,
        "trip_start_timestamp": format_trip_time(start_minute),
    }
    return make_record(
        offset, trip | {"trip_total": total}, minutes_after_noon(start_minute)
    )


def count_scannable_rows(monkeypatch, action):
    """Run `action` and return the total row count of the Parquet files its scans could read."""

    def counting_scan(table, schema, paths, file_format):
        df = original_scan(table, schema, paths, file_format)
        if file_format == "parquet":
            row_counts.extend(
                pq.read_metadata(file).num_rows for file in df.inputFiles()
            )
        return df

    row_counts, original_scan = [], ParquetTable._scan
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "_scan", counting_scan)
        action()
    return sum(row_counts)


@pytest.mark.parametrize(
    "start",
    [
        resends.start_corrected_revenue,
        silver.start_silver_merge,
        taxis.start_taxi_sessions,
    ],
)
def test_late_message_scans_and_rewrites_few_historical_rows(
    spark, tmp_path, monkeypatch, start
):
    settings = {} if start is resends.start_corrected_revenue else {"buckets": 4}
    stream = StreamHarness(spark, tmp_path, start, *STREAM_CASES[start][0])
    stream.run([make_daily_trip(index, index, 1) for index in range(300)], **settings)
    files_before = stream.files()
    correction_batch = [make_daily_trip(300, 15, 2)]
    assert count_scannable_rows(monkeypatch, lambda: stream.run(correction_batch)) < 10
    new_files = stream.files() - files_before
    assert 1 <= len(new_files) == len(files_before - stream.files()) <= 2
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 5


def test_single_message_lookup_scans_one_history_bucket(spark, tmp_path, monkeypatch):
    def start(topic, table, run_config):
        return resends.start_known_trip_check(
            topic, history_df, table, run_config, bucket_rows=50
        )

    history_df = make_bronze_df(
        spark, ({"trip_id": str(index)} for index in range(1000))
    )
    stream = StreamHarness(spark, tmp_path, start, ())
    resent_batch = [make_record(0, {"trip_id": "7"})]
    assert count_scannable_rows(monkeypatch, lambda: stream.run(resent_batch)) < 100
    assert collect_rows(stream.table().read().select("history_rows", "status")) == [
        (1, "resent")
    ]


def get_state_row_counts(query):
    """Return the (updated, total) state store row counts for each recent micro-batch."""
    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    return [
        (operator.numRowsUpdated, operator.numRowsTotal) for operator in state_operators
    ]


def test_trips_in_same_state_group_are_counted_and_corrected_independently(
    spark, tmp_path
):
    def make_total_record(offset, trip_index, amount):
        return make_record(offset, {"trip_id": f'"é{trip_index}', "trip_total": amount})

    layouts = [resends.REVENUE_PARTITION] * 2
    stream = StreamHarness(spark, tmp_path, resends.start_corrected_revenue, *layouts)
    first_batch = [make_total_record(100 + n, n, 1) for n in range(60)] + [
        make_total_record(n, n, 500) for n in range(60)
    ]
    # Use a small batch size so a trip's two versions reach the stateful operator in different Arrow batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert get_state_row_counts(stream.run(first_batch, state_groups=3)) == [(3, 3)]
    correction_batch = [make_total_record(200, 7, 10)]
    stale_batch = [make_total_record(99, 8, 500)]
    assert get_state_row_counts(
        stream.run(correction_batch, stale_batch, state_groups=50)
    ) == [(1, 3), (0, 3)]
    assert collect_rows(stream.table(1).read()) == [(None, None, 60, 69.0)]


def test_silver_trips_in_same_state_group_change_partition_only_when_corrected(
    spark, tmp_path
):
    stream = StreamHarness(
        spark, tmp_path, silver.start_silver_merge, silver.SILVER_STREAM_PARTITION
    )
    history = [make_daily_trip(index, index, 1) for index in range(30)]
    assert get_state_row_counts(stream.run(history, buckets=2, state_groups=1)) == [
        (1, 1)
    ]
    correction = make_record(30, {"trip_id": 4, "taxi_id": 4, "trip_total": 2})
    assert get_state_row_counts(
        stream.run([correction, make_daily_trip(31, 30, 3), history[5]])
    ) == [(1, 1)]
    unchanged_rows = [
        (str(n), date(2024, 1, 10 + n // 10), 1, "inserted")
        for n in range(30)
        if n != 4
    ]
    changed_rows = [("4", None, 2, "updated"), ("30", date(2024, 1, 13), 3, "inserted")]
    silver_df = (
        stream.table().read().select("trip_id", "trip_date", "trip_total", "outcome")
    )
    assert to_multiset(silver_df) == to_multiset(unchanged_rows + changed_rows)
