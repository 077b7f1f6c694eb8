"""Spark session setup for command-line jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings do not affect correctness; the library returns the same results in any session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which are generated when parsing many columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each application runs one job, so its streaming and batch queries can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column operation triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in _filter_unset_settings(spark, local_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides that reduce shuffle partitions and avoid file listing jobs."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `session_settings`, but without overriding values that are already set."""
    return session_settings(spark, _filter_unset_settings(spark, settings))


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
