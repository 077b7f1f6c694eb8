"""Replay historical trips to a topic to simulate live traffic."""

import logging
from collections.abc import Callable
from datetime import datetime
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.functions.numbers import floor_div
from flagfall.operators.joins import lookup_join
from flagfall.operators.messages import encode_json, add_ingestion_timestamp
from flagfall.sources.csv_files import RowReader, shared_header_reader
from flagfall.sources.csv_records import CsvFiles
from flagfall.sources.tables import MicroBatch
from flagfall.sources.topics import Topic
from flagfall.sources.workspace import materialize
from flagfall.streaming.running import (
    StreamRun,
    pin_checkpoint_setting,
    await_termination,
    start_foreach_file_batch,
)

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 1000
MESSAGES_PER_PROGRESS_MARKER = 1000
_CHUNK_LINES_PER_CORE = 100_000


class _StopRequested(Exception):
    """Raised to abort a micro-batch before it commits, so that Spark retries it on restart."""


class Replay:
    """A running `replay_csv` job. `sent` and `marks` count its messages and progress markers."""

    def __init__(
        self,
        path: str,
        topic: Topic,
        run: StreamRun,
        ingestion_time: datetime | None = None,
        *,
        reader: Callable[[CsvFiles], RowReader] = shared_header_reader,
        files_per_batch: int = FILES_PER_BATCH,
        lines_per_step: int | None = None,
        stop: Event | None = None,
        on_sent: Callable[[int], None] = lambda total: None,
    ):
        spark = topic.spark
        default_chunk_size = (
            _CHUNK_LINES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self._step_lines = pin_checkpoint_setting(
            spark, run, "lines_per_step", lines_per_step or default_chunk_size
        )
        self._path = path
        self._topic = topic
        self._clock = ingestion_time
        self._reader = reader
        self._stop = stop or Event()
        self._on_sent = on_sent
        self._was_cut_short = False
        self._positions = run.folder(spark) / "sent_steps"
        self.sent = self.marks = 0
        topic.create()
        self.query = start_foreach_file_batch(
            spark, path, self._send, run, files_per_batch
        )

    def wait(self) -> int:
        """Block until the input ends or a stop is requested. Return this run's message count."""
        try:
            await_termination(self.query, self._stop)
        except StreamingQueryException:
            if not self._was_cut_short:
                raise
        finally:
            logger.info(
                "Replay to %s ended after %d messages", self._topic.name, self.sent
            )
        return self.sent

    def _send(self, paths: list[str], batch: MicroBatch) -> None:
        source = CsvFiles(self._topic.spark, self._path, paths)
        if not source.line_count:
            return
        parse_records = self._reader(source)
        chunk_ids = range(-(-source.line_count // self._step_lines))
        records = self._with_steps(source) if len(chunk_ids) > 1 else source.records()
        completed_chunks = set(self._positions.glob(f"{batch.number}/*"))
        for chunk_id in chunk_ids:
            if (chunk_key := f"{batch.number}/{chunk_id}") in completed_chunks:
                continue
            if self._stop.is_set():
                self._was_cut_short = True
                raise _StopRequested(
                    "The replay was asked to stop, and will resume from here."
                )
            chunk_df = parse_records(
                records.filter(col("step") == chunk_id)
                if len(chunk_ids) > 1
                else records
            )
            messages = encode_json(add_ingestion_timestamp(chunk_df, self._clock))
            count = self._topic.publish(
                messages, MicroBatch(batch.stream_id, batch.number << 32 | chunk_id)
            )
            if chunk_id != chunk_ids[-1]:
                (self._positions / chunk_key).write_json(count)
            self._report(count)

    def _with_steps(self, source: CsvFiles) -> DataFrame:
        """Materialize the records with a chunk ID (`step`), so each chunk reads only its rows."""
        joined_df = lookup_join(source.records(), source.lines_before(), ["file_id"])
        chunk_id = floor_div(col("lines_before") + col("line_no"), self._step_lines)
        return materialize(joined_df.withColumn("step", chunk_id))

    def _report(self, count: int) -> None:
        """Report progress. Called only after publishing, so unsent messages are never counted."""
        self.sent += count
        while (self.marks + 1) * MESSAGES_PER_PROGRESS_MARKER <= self.sent:
            self.marks += 1
            logger.info(
                "%d messages sent to %s",
                self.marks * MESSAGES_PER_PROGRESS_MARKER,
                self._topic.name,
            )
        self._on_sent(self.sent)


def replay_csv(
    path: str,
    topic: Topic,
    run: StreamRun,
    ingestion_time: datetime | None = None,
    **settings: object,
) -> Replay:
    """Start publishing each row of the CSV files under `path` as a timestamped JSON message.

    No rows are validated or dropped. Files are read `files_per_batch` at a time and published in
    chunks of `lines_per_step` lines, regardless of file size. After each chunk, progress is
    checkpointed and logged, `on_sent` receives the running total, and the replay ends if `stop` is
    set. Reusing a checkpoint resumes from there; a new checkpoint republishes everything.
    `reader` parses records into rows; by default all files must have the same header.
    """
    return Replay(path, topic, run, ingestion_time, **settings)
