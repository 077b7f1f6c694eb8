"""Streaming ingestion that writes one row of metrics per micro-batch."""

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.times import fixed_or_current_timestamp
from flagfall.sources.tables import MicroBatch, Table
from flagfall.streaming.running import StreamRun, start_foreach_batch


def start_append_stream_with_metrics(
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    metrics_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append each transformed micro-batch to `table` and its metrics to `metrics_table`.

    Both writes happen within the batch and use its ID, so each batch has exactly one metrics row
    even after a failure. The timings come from the attempt that completed the batch.
    """

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        table.append(transform(batch_df), batch)
        metrics_table.append(
            _compute_batch_metrics(
                batch_df, batch, started_at, time.monotonic() - timer_start
            ),
            batch,
        )

    table.add_columns(transform(records).schema)
    metrics_table.add_columns(
        _compute_batch_metrics(records, MicroBatch("", 0), datetime.now(UTC), 1).schema
    )
    return start_foreach_batch(records, append_batch, run)


def _compute_batch_metrics(
    records: DataFrame, batch: MicroBatch, started_at: datetime, duration_seconds: float
) -> DataFrame:
    partition_stats = records.groupBy("record_partition").agg(
        count("*").alias("records"),
        F.min("record_offset").alias("lowest_offset"),
        F.max("record_offset").alias("highest_offset"),
        F.sum(octet_length("record_value")).alias("bytes"),
    )
    row_count = zeroifnull(F.sum("records"))
    offsets = struct(*partition_stats.drop("bytes").columns)
    return partition_stats.agg(
        lit(batch.stream_id).alias("stream_id"),
        lit(batch.number).cast("long").alias("batch_id"),
        fixed_or_current_timestamp(started_at).alias("started_at"),
        row_count.alias("input_rows"),
        zeroifnull(F.sum("bytes")).alias("value_bytes"),
        sort_array(collect_list(offsets)).alias("partition_offsets"),
        lit(round(1000 * duration_seconds)).cast("long").alias("duration_ms"),
        (row_count / duration_seconds).alias("rows_per_second"),
    )
