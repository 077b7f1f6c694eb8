"""Path utilities for any file system that the Spark session is configured to use."""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

logger = logging.getLogger(__name__)

# Schema of Spark's `binaryFile` source, used to list files without opening them.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_MAX_FILE_AGE = "36500d"


class HadoopPath:
    """A local or cluster path, accessed uniformly through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/") or "/"
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        self._path = self._path_class(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}".rstrip("/")
        child._path = self._path_class(child._text)
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def make_folder(self) -> None:
        """Create a directory unless the path already exists."""
        if not self.exists():
            self._system.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        pattern_depth = pattern.count("/") + 1
        matches = self._system.globStatus((self / pattern)._path) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-pattern_depth:]) for path in paths)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write `content` to this path as JSON. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Atomically rename this path. Raises `FileExistsError` if the target exists."""
        context = self._java_class("org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        option_class = self._java_class("org.apache.hadoop.fs.Options$Rename")
        empty_options = self._spark.sparkContext._gateway.new_array(option_class, 0)
        try:
            context.rename(
                self._system.makeQualified(self._path),
                self._system.makeQualified(target._path),
                empty_options,
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(str(target)) from error
            raise
        # On a local file system, the source ends up nested inside a concurrently created target.
        if (nested_path := target / self.name).exists():
            nested_path.move_to(self)
            raise FileExistsError(str(target))

    def merge_into(self, target: HadoopPath) -> None:
        """Move this path to `target`, merging recursively if that is an existing directory.

        Does nothing if the source does not exist.
        """
        if not self.exists():
            return
        if target.is_folder():
            for name in self.glob("*"):
                (self / name).merge_into(target / name)
            return
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path) and self.exists():
            raise OSError(f"{self} could not be moved to {target}.")

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths created by the current process."""
        self._system.delete(self._path, True)

    def _java_class(self, name: str) -> Any:
        return getattr(self._spark._jvm, name)


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that ingests every new file in a directory, regardless of age.

    By default Spark skips files more than a week older than the latest one it has read, which
    often applies to copies of old exports.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces `path` when the `with` block succeeds.

    On failure, the previous output is unchanged. On success, it is backed up to a hidden sibling
    directory. Existing data that was not written by Spark is never replaced.
    """
    target = HadoopPath(spark, path)
    if target.exists() and not (target / "_SUCCESS").exists():
        if not target.is_folder() or target.glob("*"):
            raise FileExistsError(
                f"{path} holds files that are not the output of an earlier run."
            )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = target.parent / f"_{target.name}.staged-{run_id}"
    try:
        yield str(staging_dir)
        if target.exists():
            backup_dir = target.parent / f"_{target.name}.replaced-{run_id}"
            target.move_to(backup_dir)
            logger.info("The earlier content of %s is kept in %s", target, backup_dir)
        staging_dir.move_to(target)
    finally:
        staging_dir.remove()
