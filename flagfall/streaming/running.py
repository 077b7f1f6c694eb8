"""Start, monitor and stop streaming queries with exactly-once table writes."""

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from threading import Event
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.session import local_settings, session_defaults
from flagfall.sources.files import FILE_LISTING_SCHEMA, HadoopPath, file_stream_reader
from flagfall.sources.tables import MicroBatch, Table
from flagfall.sources.workspace import materialize, new_work_folder, work_scope

DEFAULT_INTERVAL = "5 seconds"

BatchHandler = Callable[[DataFrame, MicroBatch], None]

_POLL_SECONDS = 0.2
_STOP_POLL_SECONDS = 0.002
# Status message Spark reports while a query is processing a micro-batch.
_BATCH_IN_PROGRESS_STATUS = "Processing new data"
# RocksDB allows state to grow beyond executor memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With `interval=None`, the query processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def folder(self, spark: SparkSession) -> HadoopPath:
        return HadoopPath(spark, self.checkpoint)

    def is_new(self, spark: SparkSession) -> bool:
        """Return True if no query has been started with this checkpoint."""
        return not (self.folder(spark) / "metadata").exists()


def create_temp_run_config(spark: SparkSession) -> StreamRun:
    """Create an available-now run config with a new checkpoint in a work folder."""
    return StreamRun(new_work_folder(spark, "checkpoint"), interval=None)


def pin_checkpoint_setting(
    spark: SparkSession, run: StreamRun, name: str, value: Any
) -> Any:
    """Persist a setting on first use and return that value for the checkpoint's lifetime."""
    setting_path = run.folder(spark) / f"{name}.json"
    if not setting_path.exists():
        # Stage the write so a crash cannot leave a partial file to be read on restart.
        staging_path = run.folder(spark) / f"_staged-{uuid.uuid4().hex}"
        staging_path.write_json(value)
        staging_path.merge_into(setting_path)
    return setting_path.read_json()


def key_bucket(
    spark: SparkSession, run: StreamRun, key: str, buckets: int | None
) -> Column:
    """Hash a key into a bucket. The count is pinned per checkpoint and defaults to one per core."""
    num_buckets = pin_checkpoint_setting(
        spark, run, "buckets", buckets or spark.sparkContext.defaultParallelism
    )
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def validate_checkpoint_for_table(table: Table, run: StreamRun) -> None:
    """Reject a new checkpoint for a non-empty table, as its state would lack the existing rows."""
    if run.is_new(table.spark) and table.exists() and not table.read().isEmpty():
        raise ValueError(
            f"{table.path} was not filled from the checkpoint {run.checkpoint}."
        )


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, run: StreamRun
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch.

    Spark replays the last batch after a failure. For exactly-once writes, the handler must pass
    its `MicroBatch` to every table it modifies.
    """
    spark = stream_df.sparkSession

    @cache
    def get_query_id() -> str:
        # Unlike the checkpoint path, the query ID changes when the checkpoint is recreated.
        return (run.folder(spark) / "metadata").read_json()["id"]

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(spark):
            handler(batch_df, MicroBatch(get_query_id(), batch_id))

    return (
        _writer(stream_df, run, "handler")
        .outputMode("update")
        .foreachBatch(handle_batch)
        .start()
    )


def start_foreach_file_batch(
    spark: SparkSession,
    path: str,
    handler: Callable[[list[str], MicroBatch], None],
    run: StreamRun,
    files_per_batch: int,
) -> StreamingQuery:
    """Call `handler` with the paths of new files under `path`, in batches of `files_per_batch`."""

    def handle_files(files_df: DataFrame, batch: MicroBatch) -> None:
        if paths := [row.path for row in files_df.collect()]:
            handler(paths, batch)

    reader = file_stream_reader(spark, files_per_batch).format("binaryFile")
    files_df = reader.load(
        str(path), schema=FILE_LISTING_SCHEMA, recursiveFileLookup=True
    )
    with session_defaults(spark, local_settings(spark)):
        return start_foreach_batch(files_df.select("path"), handle_files, run)


def start_foreach_materialized_batch(
    stream_df: DataFrame, handler: BatchHandler, run: StreamRun
) -> StreamingQuery:
    """Like `start_foreach_batch`, but materialize each batch before calling `handler`.

    This lets the handler read the batch multiple times or skip it, which stateful queries do not
    otherwise allow. Aggregations emit only the groups updated by the batch.
    """
    spark = stream_df.sparkSession

    def materialize_and_handle(batch_df: DataFrame, batch: MicroBatch) -> None:
        handler(materialize(batch_df, spark=spark), batch)

    # A query captures the session settings at startup.
    with session_defaults(spark, _ROCKSDB_STATE_STORE_CONF | local_settings(spark)):
        return start_foreach_batch(stream_df, materialize_and_handle, run)


def start_append_stream(
    stream_df: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Create the table or evolve its schema, then append the stream using its native sink."""
    spark = stream_df.sparkSession
    table.add_columns(stream_df.schema)
    with session_defaults(spark, _ROCKSDB_STATE_STORE_CONF | local_settings(spark)):
        return table.start_sink(_writer(stream_df, run, "sink"), run.is_new(spark))


def start_upsert_stream(
    stream_df: DataFrame, key_columns: list[str], table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each micro-batch to keep a table in sync with a streaming aggregation."""
    table.add_columns(stream_df.schema)
    return start_foreach_materialized_batch(
        stream_df,
        lambda batch_df, batch: table.upsert(batch_df, key_columns, batch),
        run,
    )


def await_termination(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Wait for a query to terminate. If `stop_event` is set, stop it after the current batch."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_event is not None and stop_event.is_set():
                _stop_between_batches(query)
    finally:
        if query.isActive:
            query.stop()


def _writer(stream_df: DataFrame, run: StreamRun, output_type: str) -> DataStreamWriter:
    # Native sinks and batch handlers track only their own commits, so cannot share a checkpoint.
    if (
        pin_checkpoint_setting(stream_df.sparkSession, run, "output", output_type)
        != output_type
    ):
        raise ValueError(
            f"{run.checkpoint} belongs to a stream that writes in another way."
        )
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", str(run.checkpoint)
    )


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop once idle. A batch that races the stop commits nothing and is replayed on restart."""
    while query.isActive and query.status["message"] == _BATCH_IN_PROGRESS_STATUS:
        time.sleep(_STOP_POLL_SECONDS)
    query.stop()
