"""Shared CLI options and helpers for opening the tables, files and topics they refer to."""

import argparse
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flagfall.plans.bronze.browsing import PAGE_ROWS
from flagfall.plans.exports.cleaning import is_cleaned_folder, read_cleaned
from flagfall.schemas import PARTITION_COLUMNS, TRIP_TOPIC
from flagfall.sources.csv_files import read_csv_raw
from flagfall.sources.delta_table import DeltaTable
from flagfall.sources.files import replacing_folder
from flagfall.sources.parquet_table import ParquetTable
from flagfall.sources.tables import Table
from flagfall.sources.topics import FolderTopic, KafkaTopic, Topic
from flagfall.streaming.running import DEFAULT_INTERVAL, StreamRun, await_termination

# A flag or positional argument name, and its keyword arguments for `add_argument`.
Option = tuple[str, dict[str, Any]]

_TABLE_FORMATS = {"parquet": ParquetTable, "delta": DeltaTable}
_KAFKA_PREFIX = "kafka://"


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    return flag, {"action": "store_true", "help": help_text}


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


COMMON_OPTIONS = (
    optional_option(
        "--table-format",
        "how tables are stored",
        choices=_TABLE_FORMATS,
        default="parquet",
    ),
    optional_option(
        "--conf",
        "a Spark setting, as KEY=VALUE",
        type=setting,
        action="append",
        default=[],
    ),
)
BRONZE_TABLE_OPTION = required_option("--table", "path of the bronze table")
CSV_OPTION = required_option(
    "--csv", "headed CSV files, or the output of the clean job"
)
TOPIC_OPTIONS = (
    required_option(
        "--log",
        f"where the topic is: a folder, or {_KAFKA_PREFIX}HOST:PORT[,HOST:PORT...]",
    ),
    optional_option("--topic", "name of the topic", default=TRIP_TOPIC),
)
CHECKPOINT_OPTION = required_option(
    "--checkpoint", "folder in which the stream saves its position"
)
STREAM_OPTIONS = (
    *TOPIC_OPTIONS,
    CHECKPOINT_OPTION,
    optional_option("--interval", "time between batches", default=DEFAULT_INTERVAL),
    flag_option("--once", "take what is available, then stop"),
    optional_option(
        "--batch-limit", "most records (Kafka) or files (folder) in one batch", type=int
    ),
)
RESULT_OPTIONS = (
    optional_option(
        "--rows", "number of result rows to show", type=int, default=PAGE_ROWS
    ),
    optional_option(
        "--save", "write the whole result to this folder as Parquet, and show that"
    ),
)


@dataclass(frozen=True)
class Job:
    """Execution context for one run of a subcommand."""

    spark: SparkSession
    options: argparse.Namespace

    def table(self, path: str, partition_by: Sequence[str] = ()) -> Table:
        return _TABLE_FORMATS[self.options.table_format](self.spark, path, partition_by)

    def bronze(self) -> Table:
        return self.table(self.options.table, PARTITION_COLUMNS)

    def csv(self) -> DataFrame:
        if is_cleaned_folder(self.spark, self.options.csv):
            return read_cleaned(self.spark, self.options.csv)
        return read_csv_raw(self.spark, self.options.csv)

    def topic(self) -> Topic:
        location = self.options.log
        name = self.options.topic
        batch_limit = getattr(self.options, "batch_limit", None)
        if location.startswith(_KAFKA_PREFIX):
            return KafkaTopic(
                self.spark, location.removeprefix(_KAFKA_PREFIX), name, batch_limit
            )
        return FolderTopic(self.spark, location, name, batch_limit)

    def stream(
        self, start_query: Callable[..., StreamingQuery], *args: Any, **kwargs: Any
    ) -> None:
        """Run a streaming query on the topic until it terminates or a stop signal is received."""
        options, topic = self.options, self.topic()
        if not options.once:
            # A long-running consumer may start before the first producer.
            topic.create()
        run_config = StreamRun(
            options.checkpoint, None if options.once else options.interval
        )
        with stop_on_signal() as stop_event:
            await_termination(
                start_query(topic, *args, run_config, **kwargs), stop_event
            )

    def show(self, result_df: DataFrame) -> None:
        """Print the first rows of a result, after writing it in full if `--save` is set."""
        if self.options.save:
            with replacing_folder(self.spark, self.options.save) as staging_dir:
                result_df.write.parquet(staging_dir)
            result_df = self.spark.read.parquet(self.options.save)
        result_df.show(self.options.rows, truncate=64)


class Command(NamedTuple):
    name: str
    description: str
    options: Sequence[Option]
    run: Callable[[Job], None]


class CommandRegistry(list[Command]):
    """The subcommands registered by one module."""

    def add(
        self, *options: Option
    ) -> Callable[[Callable[[Job], None]], Callable[[Job], None]]:
        """Return a decorator that registers a function as a subcommand named after it."""

        def register(handler: Callable[[Job], None]) -> Callable[[Job], None]:
            self.append(
                Command(
                    handler.__name__.replace("_", "-"),
                    handler.__doc__,
                    options,
                    handler,
                )
            )
            return handler

        return register


@contextmanager
def stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT (Ctrl-C) or SIGTERM, allowing a graceful shutdown."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
