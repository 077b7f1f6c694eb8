"""Tests for tables, topics and temporary work files."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error, upper
from pyspark.sql.streaming import DataStreamWriter

from flagfall.schemas import RECORD_SCHEMA, text_schema
from flagfall.sources import workspace
from flagfall.sources.delta_table import DeltaTable
from flagfall.sources.files import HadoopPath
from flagfall.sources.parquet_table import ConcurrentModificationError, ParquetTable
from flagfall.sources.tables import MicroBatch, partition_condition
from flagfall.sources.topics import FolderTopic, KafkaTopic, records_from_kafka
from tests.support import (
    NOON,
    to_multiset,
    append_to_log,
    make_df,
    minutes_after_noon,
    make_record,
    collect_rows,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, rows, "day date, name string")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: ParquetTable(spark, tmp_path / "table", ["day"])


def test_micro_batch_append_is_idempotent_per_stream(days, reopen):
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
        MicroBatch("a", 0),
    ):
        reopen().append(days((None, f"{batch.stream_id}{batch.number}")), batch)
    assert to_multiset(reopen().read()) == to_multiset(
        [(None, "a0"), (None, "b0"), (None, "a1")]
    )


def test_rewrite_replaces_only_selected_partitions(days, reopen):
    table = reopen()
    table.append(days((MONDAY, "stays"), (None, "moves"), (TUESDAY, "goes")))
    monday_files = set(table.read([(MONDAY,)]).inputFiles())
    reopen().rewrite(
        [(None,), (TUESDAY,)],
        lambda df: df.filter("name = 'moves'").withColumn("day", lit(MONDAY)),
    )
    assert to_multiset(reopen().read()) == to_multiset(
        [(MONDAY, "stays"), (MONDAY, "moves")]
    )
    assert reopen().partitions() == [(MONDAY,)]
    assert monday_files < set(table.read().inputFiles())
    (retired_path,) = table.retired_paths()
    assert to_multiset(
        table.spark.read.parquet(retired_path).select("name")
    ) == to_multiset([("moves",), ("goes",)])


def test_failed_overwrite_leaves_data_and_files_unchanged(days, reopen, tmp_path):
    reopen().append(days((MONDAY, "a")))
    paths_before = set(tmp_path.glob("table/**/*"))
    failing_df = days((MONDAY, "b")).withColumn(
        "name", raise_error("lost").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        reopen().overwrite(failing_df)
    assert collect_rows(reopen().read()) == [(MONDAY, "a")]
    assert set(tmp_path.glob("table/**/*")) == paths_before


def test_rewrite_preserves_concurrent_append(days, reopen):
    def transform_with_concurrent_append(df):
        reopen().append(days((MONDAY, "meanwhile")))
        return df.withColumn("name", upper("name"))

    reopen().append(days((MONDAY, "a")))
    reopen().rewrite([(MONDAY,)], transform_with_concurrent_append)
    assert to_multiset(reopen().read()) == to_multiset(
        [(MONDAY, "A"), (MONDAY, "meanwhile")]
    )


def test_concurrent_rewrites_of_same_partition_conflict(days, reopen):
    def overwrite_concurrently(df):
        reopen().overwrite(days((MONDAY, "first")))
        return df

    reopen().append(days((MONDAY, "a")))
    with pytest.raises(ConcurrentModificationError):
        reopen().rewrite([(MONDAY,)], overwrite_concurrently)
    assert collect_rows(reopen().read()) == [(MONDAY, "first")]


@pytest.mark.parametrize("moves_done", range(7))
def test_overwrite_is_atomic_when_interrupted_between_file_moves(
    days, reopen, monkeypatch, moves_done
):
    def move_or_fail(source, target):
        if next(move_counter) == moves_done:
            raise RuntimeError("lost")
        original_merge_into(source, target)

    old_rows = [(MONDAY, "old"), (TUESDAY, "old")]
    new_rows = [(MONDAY, "new"), (None, "new")]
    reopen().append(days(*old_rows))
    original_merge_into = HadoopPath.merge_into
    move_counter = count()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(HadoopPath, "merge_into", move_or_fail)
        reopen().overwrite(days(*new_rows), MicroBatch("stream", 0))
    assert to_multiset(reopen().read()) == to_multiset(
        new_rows if moves_done else old_rows
    )
    assert reopen().holds(MicroBatch("stream", 0)) == bool(moves_done)


def test_writer_deletes_only_its_own_replaced_files(spark, days, reopen):
    reopen().append(days((MONDAY, "another writer's")))
    table = reopen()
    table.rewrite([(MONDAY,)], lambda _: days((MONDAY, "own, then replaced")))
    table.rewrite([(MONDAY,)], lambda _: days((MONDAY, "live")))
    assert collect_rows(table.read()) == [(MONDAY, "live")]
    assert collect_rows(spark.read.parquet(*table.retired_paths())) == [
        ("another writer's", MONDAY)
    ]


def test_delta_writes_set_options_required_for_atomicity(
    spark, days, tmp_path, monkeypatch
):
    def record_call(writer, *args, **options):
        calls.append(options | ({"arguments": args} if args else {}))
        return writer

    def capture_writer_calls(operation, *args):
        calls.clear()
        operation(*args)
        return [call["arguments"] for call in calls if "arguments" in call], {
            key: value
            for call in calls
            for key, value in call.items()
            if key != "arguments"
        }

    calls = []
    df = days((MONDAY, "a"))
    table = DeltaTable(spark, tmp_path, ["day"])
    for method in ("format", "partitionBy", "options", "save"):
        monkeypatch.setattr(DataFrameWriter, method, record_call)
    monkeypatch.setattr(DataStreamWriter, "start", record_call)
    monkeypatch.setattr(table, "read", lambda partitions: df)

    expected_args = [("delta",), ("day",), (table.path,)]
    txn_options = {"txnAppId": "s", "txnVersion": 7}
    assert capture_writer_calls(table.append, df, MicroBatch("s", 7)) == (
        expected_args,
        txn_options | {"mode": "append"},
    )
    assert capture_writer_calls(table.overwrite, df)[1] == {
        "mode": "overwrite",
        "overwriteSchema": True,
    }
    assert capture_writer_calls(table.add_columns, df.schema)[1] == {
        "mode": "append",
        "mergeSchema": True,
    }
    rewrite_options = capture_writer_calls(
        table.rewrite, [(None,)], lambda stored_df: stored_df, MicroBatch("s", 7)
    )[1]
    assert rewrite_options == txn_options | {
        "mode": "overwrite",
        "replaceWhere": "(`day` IS NULL)",
    }
    sink_calls = capture_writer_calls(
        table.start_sink, spark.readStream.format("rate").load().writeStream, True
    )
    assert sink_calls == ([(table.path, "delta")], {"partitionBy": ["day"]})


def test_add_columns_does_not_rewrite_data_files(days, reopen):
    table = reopen()
    table.append(days((MONDAY, "old")))
    evolved_df = days((MONDAY, "new")).withColumn("note", lit("x"))
    files_before = table.read().inputFiles()
    with pytest.raises(ValueError, match="note"):
        table.append(evolved_df)
    table.add_columns(text_schema(["name", "note"]))
    assert table.read().inputFiles() == files_before
    table.append(evolved_df)
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "old", None), (MONDAY, "new", "x")]
    )


def test_upsert_uses_null_safe_key_matching(spark, reopen):
    def make_counts_df(*rows):
        return make_df(spark, rows, "day date, name string, trips int")

    table = reopen()
    table.append(make_counts_df((MONDAY, None, 1), (MONDAY, "a", 1)))
    table.upsert(make_counts_df((MONDAY, None, 2), (TUESDAY, "a", 2)), ["day", "name"])
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, None, 2), (MONDAY, "a", 1), (TUESDAY, "a", 2)]
    )


def test_plain_parquet_directory_is_read_only(days, reopen, tmp_path):
    days((MONDAY, "a")).write.parquet(str(tmp_path / "table"))
    assert collect_rows(reopen().read()) == [(MONDAY, "a")]
    with pytest.raises(ValueError, match="holds other files"):
        reopen().append(days((MONDAY, "b")))


def test_append_rejects_mismatched_partition_columns(spark, days, reopen):
    reopen().append(days((MONDAY, "a")))
    with pytest.raises(ValueError, match="partitioned by"):
        ParquetTable(spark, reopen().path).append(days((MONDAY, "b")))


def test_folder_topic_offsets_are_contiguous_across_publishes(spark, tmp_path):
    messages_df = spark.range(0, 6, 1, 2).selectExpr(
        "binary(string(id)) AS record_value"
    )
    topic = FolderTopic(spark, tmp_path)
    reopened_topic = FolderTopic(spark, tmp_path)
    published_counts = [
        topic.publish(messages_df, MicroBatch("s", batch_id)) for batch_id in (0, 1, 1)
    ]
    published_counts += [
        reopened_topic.publish(messages_df),
        FolderTopic(spark, tmp_path, "other").publish(messages_df),
    ]
    assert published_counts == [6, 6, 0, 6, 6]
    offsets_df = topic.read().select("record_partition", "record_offset", "record_key")
    assert sorted(collect_rows(offsets_df)) == [
        (p, offset, None) for p in (0, 1) for offset in range(9)
    ]


def test_new_folder_topic_is_empty(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path / "log")
    topic.create()
    assert topic.read().schema == RECORD_SCHEMA
    assert topic.offsets_at(NOON) == {}


def test_offsets_at_returns_first_offset_at_or_after_timestamp_or_end_offset(
    spark, tmp_path
):
    out_of_order_records = [
        make_record(5, "{}", minutes_after_noon(-1)),
        make_record(7, "{}", NOON),
        make_record(8, "{}", minutes_after_noon(-9)),
    ]
    append_to_log(
        tmp_path,
        [
            *out_of_order_records,
            make_record(3, "{}", minutes_after_noon(-1), record_partition=1),
        ],
    )
    assert FolderTopic(spark, tmp_path).offsets_at(NOON) == {0: 7, 1: 4}


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(spark, "broker:9092", "trips", max_records_per_batch=10)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "10",
    }
    assert json.loads(topic.read_options({0: 7})["startingOffsets"]) == {
        "trips": {"0": 7}
    }
    timestamp_options = topic.read_options(NOON.replace(tzinfo=None))
    assert (
        timestamp_options["startingTimestamp"] == "1704888000000"
        and "startingOffsets" not in timestamp_options
    )

    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
    )
    kafka_schema += "timestamp timestamp, timestampType int"
    kafka_df = make_df(spark, [(None, b"{}", "trips", 1, 7, NOON, 0)], kafka_schema)
    records_df = records_from_kafka(kafka_df)
    assert records_df.schema == RECORD_SCHEMA
    assert collect_rows(records_df) == [(7, 1, "trips", None, b"{}", NOON)]


def test_partition_condition_selects_only_requested_partitions(spark):
    partitions = [(MONDAY, 1), (MONDAY, None), (None, 1), (TUESDAY, 1)]
    df = make_df(spark, partitions, "day date, shard int")
    for requested in (partitions[:3], []):
        assert (
            collect_rows(df.filter(partition_condition(df.columns, requested)))
            == requested
        )
    assert collect_rows(df.filter(partition_condition([], [()]))) == partitions


def test_work_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = workspace.materialize(spark.range(3))
    with workspace.work_scope(spark):
        workspace.materialize(outer_df)
        assert len(list(checkpoint_dir.glob("flagfall-rows-*"))) == 2
    assert len(list(checkpoint_dir.glob("flagfall-rows-*"))) == 1
    assert outer_df.count() == 3


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_work_folder(spark, "rows")
