"""Tables stored as plain directories of partitioned Parquet files, using only built-in Spark.

Append-only streams write through Spark's file sink. All other writes are staged in a hidden
directory and committed by moving that directory into `_pending`. The files are then moved into
place by the writer or, if the writer is interrupted, by the next reader or writer of the table.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, IntegralType, StructType

from flagfall.functions.columns import named
from flagfall.session import local_settings, session_defaults
from flagfall.sources.files import FILE_LISTING_SCHEMA, HadoopPath
from flagfall.sources.tables import MicroBatch, Partition, Table
from flagfall.sources.workspace import new_work_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINK_LOG = "_spark_metadata"
_SINK_PREFIX = "part-"
# File creation dominates the cost of writing small files, so parallelize even small writes.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class ConcurrentModificationError(RuntimeError):
    """A concurrent writer modified the same rows. Nothing was committed; retry the job."""


class ParquetTable(Table):
    """A Parquet table. A stream and appends may run concurrently with a single rewrite job.

    Replaced files are archived under `_replaced`, or deleted if this instance wrote them. A scan
    planned before its files were replaced fails and must be retried. Parquet data written by other
    tools can be read through this class, but not modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path, partition_by)
        self._root = HadoopPath(spark, self.path)
        self._own_prefix = f"rows-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._layout() is not None

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether this batch, or a later one from the same stream, is already committed."""
        self._finish_changes()
        return any(
            int(marker.rpartition("-")[2]) >= batch.number
            for marker in self._marks(batch)
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        if partitions is None and not self.exists():
            return self.spark.read.parquet(self.path)
        schema, partition_cols = self._required_layout()
        return self._committed(
            schema, self._scanned_paths(partition_cols, partitions), "parquet"
        )

    def partitions(self) -> list[Partition]:
        return self.partitions_of(self.data_files()) if self.exists() else []

    def data_files(self) -> DataFrame:
        return self._files(None)

    def retired_paths(self) -> list[str]:
        """Return the archive directories of replaced files, which are safe to delete."""
        self._finish_changes()
        return self._absolute(self._root.glob("_replaced/*"))

    def start_sink(
        self, writer: DataStreamWriter, is_new_stream: bool
    ) -> StreamingQuery:
        # With a new checkpoint, the sink would silently skip batch IDs the previous stream wrote.
        if is_new_stream and self._root.glob(f"{_SINK_LOG}/[0-9]*"):
            raise ValueError(
                f"{self.path} is written by a stream with another checkpoint."
            )
        return writer.start(self.path, "parquet", partitionBy=self.partition_by)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        if not self.holds(batch):
            self._change(df, [], batch, None if self.exists() else df.schema)

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        if not self.holds(batch):
            self._change(df, self._root.glob("[!_.]*"), batch, df.schema)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        if not self.holds(batch):
            schema, partition_cols = self._required_layout()
            file_rows = (
                self._files(partitions).select("file_path").collect()
                if partitions
                else []
            )
            files = [
                "/".join(path.split("/")[-1 - len(partition_cols) :])
                for (path,) in file_rows
            ]
            existing_df = self._scan(schema, self._absolute(files), "parquet")
            self._change(
                transform(existing_df.select(*map(named, schema.names))),
                files,
                batch,
                None,
            )

    def add_columns(self, columns: StructType) -> None:
        schema, _ = self._layout() or (StructType(), ())
        if new_columns := [
            column for column in columns if column.name not in schema.names
        ]:
            self._change(None, [], None, StructType([*schema, *new_columns]))

    def _change(
        self,
        df: DataFrame | None,
        replaced_paths: list[str],
        batch: MicroBatch | None,
        new_schema: StructType | None,
    ) -> None:
        """Stage any new rows, schema and batch marker, then commit them together."""
        self._check_fit(df, new_schema or self._required_layout()[0])
        self._require_unchanged(replaced_paths)
        commit_id = f"{self._own_prefix}-{uuid.uuid4().hex}"
        staging_dir = self._root / f"_staged-{commit_id}"
        stale_metadata = self._marks(batch)
        try:
            if df is not None:
                writer = df.write.option("mapreduce.output.basename", self._own_prefix)
                with session_defaults(
                    df.sparkSession,
                    _SMALL_PARTITION_SETTINGS if self.partition_by else {},
                ):
                    writer.parquet(f"{staging_dir}/new", partitionBy=self.partition_by)
                (staging_dir / "new/_SUCCESS").remove()
            if new_schema is not None:
                schema_json = new_schema.toNullable().jsonValue()
                layout = {"schema": schema_json, "levels": self.partition_by}
                (staging_dir / f"new/_layout/{commit_id}").write_json(layout)
                stale_metadata += self._root.glob("_layout/*")
            if batch:
                marker = f"_batches/{batch.stream_id}/{self._own_prefix}-{batch.number}"
                (staging_dir / f"new/{marker}").write_json(None)
            (staging_dir / "replaced.json").write_json(replaced_paths + stale_metadata)
            self._require_unchanged(replaced_paths)
            staging_dir.merge_into(self._root / f"_pending/{commit_id}")
        finally:
            staging_dir.remove()
        self._finish_changes()

    def _finish_changes(self) -> None:
        """Apply pending commits. Each step is idempotent, so an interrupted run can be retried."""
        for path in self._root.glob("_pending/*"):
            commit_dir = self._root / path
            archive_dir = self._root / f"_replaced/{commit_dir.name}"
            is_own_commit = self._own_prefix in commit_dir.name
            # Mark the manifest done before moving new files in, as they may reuse directory names.
            if (manifest := commit_dir / "replaced.json").exists():
                for old_path in manifest.read_json():
                    if self._own_prefix in old_path:
                        (self._root / old_path).remove()
                    elif not (archive_dir / old_path).exists():
                        (self._root / old_path).merge_into(archive_dir / old_path)
                manifest.merge_into(commit_dir / "done.json")
            (commit_dir / "new").merge_into(self._root)
            if is_own_commit:
                commit_dir.remove()
            else:
                commit_dir.merge_into(archive_dir / "_change")

    def _require_unchanged(self, paths: list[str]) -> None:
        self._finish_changes()
        if not all((self._root / path).exists() for path in paths):
            raise ConcurrentModificationError(
                f"{self.path} was changed by another writer."
            )

    def _check_fit(self, df: DataFrame | None, schema: StructType) -> None:
        layout = self._layout()
        if layout is None and self._root.glob("[!_.]*"):
            raise ValueError(
                f"{self.path} holds other files; a table needs its own folder."
            )
        if layout is not None and layout[1] != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {layout[1]}.")
        for name in self.partition_by:
            if not isinstance(schema[name].dataType, (IntegralType, DateType)):
                raise ValueError(
                    f"Partition column {name} must be an integer or a date."
                )
        if df is not None and (
            mismatched_cols := _column_types(df.schema) - _column_types(schema)
        ):
            raise ValueError(f"{self.path} has no columns {sorted(mismatched_cols)}.")

    def _files(self, partitions: Collection[Partition] | None) -> DataFrame:
        schema, partition_cols = self._required_layout()
        columns = [
            *StructType.fromDDL(FILE_LISTING_SCHEMA),
            *(schema[name] for name in partition_cols),
        ]
        paths = self._scanned_paths(partition_cols, partitions)
        files = self._committed(StructType(columns), paths, "binaryFile")
        return files.select("path", "length", *partition_cols).toDF(
            "file_path", "file_bytes", *partition_cols
        )

    def _committed(
        self, schema: StructType, paths: list[str], file_format: str
    ) -> DataFrame:
        """Scan `paths`, excluding files from batches that the file sink has not committed.

        Spark uses the sink's metadata log only when reading the root directory. Paths below the
        root are read by file listing, which can include uncommitted files.
        """
        if not paths or not (self._root / _SINK_LOG).exists():
            return self._scan(schema, paths, file_format).select(
                *map(named, schema.names)
            )
        file_name = col("_metadata.file_name")
        listing_schema = StructType.fromDDL(FILE_LISTING_SCHEMA)
        committed = self.spark.read.load(
            self.path, "binaryFile", ignoreMissingFiles=True
        ).select(file_name)
        df = self._scan(schema, paths, file_format)
        sink_files = self._scan(listing_schema, paths, "binaryFile").filter(
            file_name.startswith(_SINK_PREFIX)
        )
        uncommitted = [
            row.file_name
            for row in sink_files.select(file_name).exceptAll(committed).collect()
        ]
        df = df.filter(~file_name.isin(uncommitted)) if uncommitted else df
        return df.select(*map(named, schema.names))

    def _scan(
        self, schema: StructType, paths: list[str], file_format: str
    ) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        with session_defaults(self.spark, local_settings(self.spark)):
            return reader.load(paths)

    def _scanned_paths(
        self, partition_cols: list[str], partitions: Collection[Partition] | None
    ) -> list[str]:
        if partitions is None or (partitions and not partition_cols):
            pattern = f"{partition_cols[0]}=*" if partition_cols else "*.parquet"
            return self._absolute([pattern] if self._root.has_match(pattern) else [])
        partition_dirs = {
            _partition_path(partition_cols, partition) for partition in partitions
        }
        return self._absolute(
            [path for path in partition_dirs if (self._root / path).exists()]
        )

    def _absolute(self, paths: list[str]) -> list[str]:
        return [f"{self._root}/{path}" for path in sorted(paths)]

    def _marks(self, batch: MicroBatch | None) -> list[str]:
        return self._root.glob(f"_batches/{batch.stream_id}/*") if batch else []

    def _layout(self) -> tuple[StructType, list[str]] | None:
        """Return the schema and partition columns, persisted so that empty tables retain them."""
        self._finish_changes()
        for path in self._root.glob("_layout/*"):
            layout = (self._root / path).read_json()
            return StructType.fromJson(layout["schema"]), layout["levels"]
        return None

    def _required_layout(self) -> tuple[StructType, list[str]]:
        if (layout := self._layout()) is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return layout


def create_work_table(
    spark: SparkSession, purpose: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return a Parquet table located in a new work directory."""
    return ParquetTable(spark, new_work_folder(spark, purpose), partition_by)


def _partition_path(partition_cols: Sequence[str], partition: Partition) -> str:
    values = (_NULL_PARTITION if value is None else value for value in partition)
    return "".join(f"{name}={value}/" for name, value in zip(partition_cols, values))


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(column.name, column.dataType.simpleString()) for column in schema}
