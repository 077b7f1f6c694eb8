"""Materialize intermediate results to storage shared by all executors.

Jobs truncate long or reused lineage by writing Parquet under `spark.checkpoint.dir`. The files
survive executor loss, and reading them back gives the planner accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from flagfall.session import is_local, session_defaults
from flagfall.sources.files import HadoopPath

# Once a DataFrame is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_work_folders: ContextVar[list[str] | None] = ContextVar(
    "work_folders", default=None
)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a path under the shared folder that is unique across jobs and runs."""
    folder = f"{_shared_folder(spark)}/flagfall-{purpose}-{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_work_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Track the work folders created inside the block and delete them on exit.

    DataFrames built inside the block may read those folders, so use them before it exits.
    """
    tracked_folders: list[str] = []
    token = _scoped_work_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_work_folders.reset(token)
        for folder in tracked_folders:
            HadoopPath(spark, folder).remove()


def materialize(
    df: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back in `spark`, or by default in its own session.

    `folder` must not exist yet, and defaults to a new work folder.
    """
    spark = spark or df.sparkSession
    folder = folder or new_work_folder(spark, "rows")
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *aggregates)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows_stored=count("*"))
    return materialized_df, metrics["rows_stored"]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_folder = tempfile.mkdtemp(prefix="flagfall-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")
