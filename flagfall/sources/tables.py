"""Table interface used by the jobs, with atomic writes and idempotent micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Partition values in partition column order. Each is an integer, a date or None.
Partition = tuple


class MicroBatch(NamedTuple):
    """Identifier of a stream's micro-batch. A table commits each batch at most once."""

    stream_id: str
    number: int


class Table(ABC):
    """A table addressed by path. Writes are atomic, even if interrupted.

    `partition_by` sets a new table's partition columns, and must match when writing to an
    existing table.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has at least one commit."""

    @abstractmethod
    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""

    @abstractmethod
    def partitions(self) -> list[Partition]:
        """Return the non-empty partitions."""

    @abstractmethod
    def data_files(self) -> DataFrame:
        """Return the partition columns, `file_path` and `file_bytes` of each active data file."""

    @abstractmethod
    def start_sink(
        self, writer: DataStreamWriter, is_new_stream: bool
    ) -> StreamingQuery:
        """Start an append-only stream into the table using the format's native sink."""

    @abstractmethod
    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows. Missing columns are null; columns not in the table schema raise an error."""

    @abstractmethod
    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Replace all rows and the schema."""

    @abstractmethod
    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the given partitions with the result of applying `transform` to their rows.

        All other files are left untouched. Output rows for other partitions are appended to them.
        """

    @abstractmethod
    def add_columns(self, columns: StructType) -> None:
        """Add missing columns without rewriting any rows, creating the table if necessary."""

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to write few files per partition. Spark splits oversized partitions."""
        return df.hint("rebalance", *self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`, sorted with nulls last."""
        partitions = map(tuple, df.select(*self.partition_by).distinct().collect())
        return sorted(
            partitions, key=lambda values: [(value is None, value) for value in values]
        )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Insert rows, replacing any with the same key. The key must determine the partition."""

        def merge(existing_df: DataFrame) -> DataFrame:
            upsert_keys = df.select(struct(*key_cols).alias("_key"))
            unmatched_df = existing_df.join(
                upsert_keys, struct(*key_cols) == col("_key"), "left_anti"
            )
            return self.clustered(unmatched_df.unionByName(df))

        self.rewrite(
            self.partitions_of(df) if self.partition_by else [()], merge, batch
        )


def partition_condition(
    partition_cols: Sequence[str], partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate that matches exactly the rows in the given partitions."""

    def null_safe_eq(name: str, value: date | int | None) -> str:
        if value is None:
            return f"`{name}` IS NULL"
        return f"`{name}` <=> " + (
            f"DATE'{value}'" if isinstance(value, date) else f"{value:d}"
        )

    predicates = (
        " AND ".join(map(null_safe_eq, partition_cols, values)) or "TRUE"
        for values in partitions
    )
    return " OR ".join(f"({predicate})" for predicate in predicates) or "FALSE"
