"""Topics: replayable message logs, backed by Kafka or by a folder of Parquet files.

Both backends return records in `RECORD_SCHEMA`, so every job runs on either.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from flagfall.functions.times import fixed_or_current_timestamp, ensure_timezone
from flagfall.schemas import RECORD_SCHEMA, TRIP_TOPIC
from flagfall.sources.files import HadoopPath, file_stream_reader
from flagfall.sources.parquet_table import ParquetTable
from flagfall.sources.tables import MicroBatch

# Maps each topic partition to an offset.
Offsets = Mapping[int, int]

# The bits of `monotonically_increasing_id` that hold the row index within a task.
_ROW_INDEX_MASK = 2**33 - 1
# Maximum number of partitions in a folder topic, and so of concurrent publish tasks.
_MAX_PARTITIONS = 4096
# Without a limit, Spark reads each Kafka partition in one task, however large its backlog.
_KAFKA_RECORDS_PER_TASK = 500_000


class Topic(ABC):
    """Base class for a named topic."""

    # Whether `read_stream` also accepts a start timestamp and can seek to it without a scan.
    has_time_index = False

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def read_stream(self, start: Offsets | None = None) -> DataFrame:
        """Stream records from the given offsets, or from the earliest offset by default."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> int:
        """Publish each row's `record_value` as a keyless message and return the number sent."""

    def create(self) -> None:
        """Create the topic so it can be read while empty. A broker does this automatically."""

    def offsets_at(self, timestamp: datetime) -> Offsets:
        """Return each partition's first offset at or after `timestamp`, or else its end offset."""
        offset = col("record_offset")
        first_offset = F.min(
            when(
                col("record_timestamp") >= fixed_or_current_timestamp(timestamp), offset
            )
        )
        by_partition = self.read().groupBy("record_partition")
        return dict(
            by_partition.agg(coalesce(first_offset, F.max(offset) + 1)).collect()
        )


class FolderTopic(Topic):
    """A topic backed by a folder of Parquet files, for running without a broker.

    The folder may hold several topics. Each micro-batch is published exactly once.
    Offsets are unique as long as the folder has one publisher at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TRIP_TOPIC,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(spark, name)
        self._log = ParquetTable(spark, path)
        self._max_files_per_batch = max_files_per_batch
        # Cached end offset of each partition, based on the files scanned so far.
        self._ends: dict[int, int] = {}
        self._seen_until = 0

    def create(self) -> None:
        HadoopPath(self.spark, self._log.path).make_folder()

    def read(self) -> DataFrame:
        return self._all_files(self.spark.read)

    def read_stream(self, start: Offsets | None = None) -> DataFrame:
        records = self._all_files(
            file_stream_reader(self.spark, self._max_files_per_batch)
        )
        if not start:
            return records
        # Safe to broadcast: one row per topic partition, already in driver memory.
        start_offsets_df = self.spark.createDataFrame(
            pa.table({"of": [*start], "first": [*start.values()]})
        )
        joined_df = records.join(
            broadcast(start_offsets_df), col("record_partition") == col("of"), "left"
        )
        return joined_df.filter("first IS NULL OR record_offset >= first").select(
            *records.columns
        )

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> int:
        if self._log.holds(batch):
            return 0
        # Use the Spark partition ID as the topic partition to avoid a shuffle.
        partition = spark_partition_id()
        end_offsets = from_json(lit(json.dumps(self._end_offsets())), "array<bigint>")
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        records = messages.coalesce(_MAX_PARTITIONS).select(
            (zeroifnull(get(end_offsets, partition)) + row_index).alias(
                "record_offset"
            ),
            partition.cast("bigint").alias("record_partition"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("record_key"),
            "record_value",
            current_timestamp().alias("record_timestamp"),
        )
        observation = Observation()
        self._log.append(
            records.observe(observation, count("*").alias("messages")), batch
        )
        return observation.get["messages"]

    def _all_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        log_df = reader.schema(RECORD_SCHEMA).parquet(
            self._log.path, recursiveFileLookup=True
        )
        return log_df.filter(col("topic") == self.name)

    def _end_offsets(self) -> list[int]:
        """Return each partition's next offset. Only the first publish scans the whole log."""
        if self._log.exists():
            modified_ms = unix_millis("_metadata.file_modification_time")
            recent_df = self._all_files(self.spark.read).filter(
                modified_ms >= self._seen_until
            )
            end_offsets_df = recent_df.groupBy("record_partition").agg(
                F.max("record_offset") + 1, F.max(modified_ms)
            )
            for partition, end_offset, last_modified_ms in end_offsets_df.collect():
                self._ends[partition] = end_offset
                self._seen_until = max(self._seen_until, last_modified_ms)
        return [
            self._ends.get(partition_id, 0)
            for partition_id in range(max(self._ends, default=-1) + 1)
        ]


class KafkaTopic(Topic):
    """A Kafka topic. The session must have Spark's Kafka connector.

    Delivery is at-least-once: a retried task or batch sends its messages again.
    """

    has_time_index = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = TRIP_TOPIC,
        max_records_per_batch: int | None = None,
    ):
        super().__init__(spark, name)
        self._connection = {"kafka.bootstrap.servers": servers}
        self._max_records_per_batch = max_records_per_batch

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options())
        return records_from_kafka(reader.load())

    def read_stream(self, start: Offsets | datetime | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return records_from_kafka(reader.load())

    def read_options(self, start: Offsets | datetime | None = None) -> dict[str, str]:
        """Build the Kafka source options. Batch reads ignore `maxOffsetsPerTrigger`."""
        options = {
            **self._connection,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(
                round(ensure_timezone(start).timestamp() * 1000)
            )
            # A partition with no record at or after the timestamp starts at its latest offset.
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = (
                json.dumps({self.name: start}) if start else "earliest"
            )
        if self._max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self._max_records_per_batch)
        return options

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> int:
        observation = Observation()
        values_df = messages.select(col("record_value").alias("value"))
        writer = values_df.observe(
            observation, count("*").alias("messages")
        ).write.format("kafka")
        writer.options(**self._connection, topic=self.name).save(mode="append")
        return observation.get["messages"]


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match `RECORD_SCHEMA`."""
    column_mapping = {
        name.removeprefix("record_"): name for name in RECORD_SCHEMA.names
    }
    return df.withColumnsRenamed(column_mapping).to(RECORD_SCHEMA)
