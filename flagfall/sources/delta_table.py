"""Delta Lake tables. Requires a session with the Delta connector and its SQL extension."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.session import session_settings
from flagfall.sources.files import HadoopPath
from flagfall.sources.tables import MicroBatch, Partition, Table, partition_condition

# Session settings required by Delta Lake.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

# Allow a `replaceWhere` overwrite to also insert rows outside the replaced partitions.
_DISABLE_REPLACE_WHERE_CHECK = {
    "spark.databricks.delta.replaceWhere.constraintCheck.enabled": "false"
}


class DeltaTable(Table):
    """A Delta table addressed by path."""

    def exists(self) -> bool:
        return (HadoopPath(self.spark, self.path) / "_delta_log").exists()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        df = self.spark.read.format("delta").load(self.path)
        if partitions is None:
            return df
        return df.filter(partition_condition(self.partition_by, partitions))

    def partitions(self) -> list[Partition]:
        return self.partitions_of(self.read()) if self.exists() else []

    def data_files(self) -> DataFrame:
        file_size = col("_metadata.file_size").alias("file_bytes")
        return (
            self.read()
            .select(*self.partition_by, "_metadata.file_path", file_size)
            .distinct()
        )

    def start_sink(
        self, writer: DataStreamWriter, is_new_stream: bool
    ) -> StreamingQuery:
        return writer.start(self.path, "delta", partitionBy=self.partition_by)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        self._writer(df, batch).save(self.path, mode="append")

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        self._writer(df, batch).save(self.path, mode="overwrite", overwriteSchema=True)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        predicate = partition_condition(self.partition_by, partitions)
        df = transform(self.read(partitions))
        with session_settings(df.sparkSession, _DISABLE_REPLACE_WHERE_CHECK):
            self._writer(df, batch).save(
                self.path, mode="overwrite", replaceWhere=predicate
            )

    def add_columns(self, columns: StructType) -> None:
        current_schema = self.read().schema if self.exists() else StructType()
        new_columns = [
            column for column in columns if column.name not in current_schema.names
        ]
        if new_columns:
            empty_df = self.spark.createDataFrame(
                [], StructType([*current_schema, *new_columns])
            )
            self._writer(empty_df, None).save(
                self.path, mode="append", mergeSchema=True
            )

    def _writer(self, df: DataFrame, batch: MicroBatch | None) -> DataFrameWriter:
        writer = df.write.format("delta").partitionBy(*self.partition_by)
        if batch:
            writer = writer.options(txnAppId=batch.stream_id, txnVersion=batch.number)
        return writer
