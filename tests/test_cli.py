"""Tests for the CLI, run in the shared test SparkSession with synthetic trips."""

import inspect
import os
import shlex
import signal
from datetime import UTC, datetime, timedelta
from threading import Thread
from time import monotonic, sleep

import pytest

from flagfall.cli import build_parser, main
from flagfall.cli.reports import REPORTS
from flagfall.session import session_settings
from flagfall.sources.parquet_table import ParquetTable
from tests.support import append_to_log, make_record, collect_rows

EXPORT_CSV = (
    "Trip ID,Taxi ID,Trip Seconds,Trip Miles\nt1,x,60,0.25\nt2,x,600,3.75\nt3,,n/a,9\n"
)


@pytest.fixture
def run(spark, tmp_path, awkward_dir, capsys):
    """Return a CLI runner that expands `@` to a temp directory and `~` to the edge-case dataset."""

    def run_command(command):
        expanded_command = command.replace("@/", f"{tmp_path}/").replace(
            "~/", f"{awkward_dir}/"
        )
        # The CLI sets the session time zone, which must not leak into other tests.
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main(shlex.split(expanded_command))
        return capsys.readouterr().out

    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return run_command


def test_ingestion_commands_end_to_end(spark, run, tmp_path):
    run("clean --input @/export.csv --output @/cleaned")
    run("replay --csv @/cleaned --log @/log --checkpoint @/replay")
    run(
        "ingest --log @/log --table @/bronze --checkpoint @/ingest --once --metrics @/metrics"
    )
    output = run("short-trips --table @/bronze")
    assert "0.25" in output and "3.75" not in output
    assert "t3" in run("preview --table @/bronze --page 2 --rows 2")
    assert "3.75" in run("preview-csv --csv @/export.csv --infer-types")

    run(
        "sql 'SELECT count(*) AS trips FROM bronze_trips' --table @/bronze --save @/count"
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "count"))) == [(3,)]
    assert ParquetTable(spark, tmp_path / "metrics").read().first().input_rows == 3


def test_table_maintenance_commands_end_to_end(spark, run, tmp_path):
    today = datetime.now(UTC).date()
    end_date = today + timedelta(days=2)
    (tmp_path / "more.csv").write_text("trip_id,taxi_id\nt1,x\nt4,x\n")

    assert "0.25" in run(
        "load --input @/export.csv --state @/state --log @/log --table @/bronze"
    )
    assert "missing" in run("report-reconciliation --csv @/more.csv --table @/bronze")
    assert "1 rows added" in run("backfill --csv @/more.csv --table @/bronze")
    run("compact --table @/bronze")
    run("file-undated --table @/bronze")
    run("split-ids --table @/bronze --valid @/valid --rejected @/rejected")
    assert "too_fast" in run("validate --table @/bronze --failures @/failures")
    run("silver-rebuild --table @/valid --silver @/silver")
    run(f"silver-merge --table @/bronze --silver @/silver --since {today}")
    run("silver-import --trips @/silver --silver @/imported")
    assert "3 messages sent" in run(
        "publish-typed --trips @/imported --log @/log --topic typed"
    )
    run(
        f"extract --table @/bronze --first {today} --last {end_date} --output @/extract"
    )
    assert "t4" in run("preview-csv --csv @/extract")
    date_range_args = f"--first {today} --last {end_date}"
    assert "4 messages sent" in run(
        f"republish --table @/bronze {date_range_args} --log @/log --topic again"
    )

    run(f"purge --table @/bronze --before {end_date}")
    assert ParquetTable(spark, tmp_path / "bronze").read().isEmpty()
    assert "bronze/_replaced/" in run("retired-files --table @/bronze")


@pytest.mark.parametrize(
    "job",
    [
        "stream-quarantine --table @/bronze --quarantine @/out",
        "stream-late --table @/bronze --late @/out",
        "stream-known --table ~/bronze_trips.parquet --output @/out",
        "stream-revenue --output @/out",
        "stream-demand --output @/out",
        "stream-sessions --output @/out",
    ],
)
def test_streaming_jobs_populate_output_tables(spark, run, tmp_path, job):
    run(f"{job} --log ~/topic_records.parquet --checkpoint @/checkpoint --once")
    assert not ParquetTable(spark, tmp_path / "out").read().isEmpty()


def test_running_ingest_processes_new_records_and_stops_on_sigterm(
    spark, run, tmp_path
):
    def wait_for_path(relative_path):
        deadline = monotonic() + 60
        while not (tmp_path / relative_path).exists() and monotonic() < deadline:
            sleep(0.05)

    def publish_then_stop():
        wait_for_path("checkpoint/metadata")
        append_to_log(tmp_path / "outbox", [make_record(0, {"trip_id": "t1"})])
        (tmp_path / "outbox").rename(tmp_path / "log/delivery")
        wait_for_path("checkpoint/offsets/0")
        os.kill(os.getpid(), signal.SIGTERM)

    Thread(target=publish_then_stop, daemon=True).start()
    run(
        "ingest --log @/log --table @/bronze --checkpoint @/checkpoint --interval '1 second'"
    )
    assert ParquetTable(spark, tmp_path / "bronze").read().first().trip_id == "t1"
    assert (tmp_path / "checkpoint/commits/0").exists()


def test_reports_run_on_each_input_type(run):
    assert "missing" in run("report-headers --input @/export.csv")
    assert "trip_id" in run(
        "report-payload-keys --log ~/topic_records.parquet --rows 100"
    )
    trips_arg = "--trips ~/trip_telemetry.parquet"
    assert "North" in run(
        f"report-tipping {trips_arg} --areas ~/community_areas.parquet"
    )
    run("report-id-filter --table ~/bronze_trips.parquet --save @/filter")
    run("clean --input @/export.csv --output @/cleaned")
    assert "maybe_known" in run("report-known-ids --csv @/cleaned --summary @/filter")


def test_saved_model_is_reused_for_prediction(run):
    trips_arg = "--trips ~/trip_telemetry.parquet"
    run(f"train duration {trips_arg} --model @/model")
    assert "predicted_seconds" in run(f"predict duration {trips_arg} --model @/model")
    areas_arg = "--areas ~/community_areas.parquet"
    assert "forecast_trips" in run(
        f"forecast {trips_arg} {areas_arg} --first 2024-01-06"
    )


def test_report_inputs_match_function_signatures():
    for report_fn, *input_types in REPORTS.values():
        inspect.signature(report_fn).bind(*input_types)
    assert "report-shifts" in build_parser().format_help()
