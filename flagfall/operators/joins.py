"""Joins between a large DataFrame and a lookup table that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from flagfall.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_FIELD_BYTES = 8
# Salted keys are hash-partitioned, so a hot key needs many salts to be distributed evenly.
_MIN_SALTS = 16


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that has one or a few rows per key.

    The lookup is materialized and sized first. It is broadcast if it is within the session's
    `spark.sql.autoBroadcastJoinThreshold`, and joined through `SaltedJoiner` otherwise. `how` is
    'inner', 'left', 'left_semi' or 'left_anti'.
    """
    materialized_df, can_broadcast = materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(broadcast(materialized_df), list(on), how)
    # Force a sort-merge join, or Spark might broadcast the lookup based on its compressed size.
    return SaltedJoiner(rows, on).join(materialized_df, how, strategy="merge")


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a computed lookup, relying on adaptive query execution (AQE) to handle skew.

    Spark splits a hot key only if both sides are shuffled for the join alone, so the lookup is
    materialized first and the result must not be grouped by the same key. Unlike `lookup_join`,
    this needs no extra scan of the rows to find the hot keys.
    """
    return rows.join(materialize(lookup), list(on), how)


class SaltedJoiner:
    """Runs shuffle joins, salting hot keys to distribute their rows over several tasks.

    A key is hot if it has more than half the rows of an average partition, so there are fewer
    hot keys than twice the number of shuffle partitions. Only their lookup rows are replicated.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows, self._on = rows, list(on)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
        rows_per_salt = key_counts.agg(
            F.sum("_rows") / (2 * num_partitions * _MIN_SALTS)
        ).scalar()
        salt_counts = key_counts.select(
            *on, ceil(col("_rows") / rows_per_salt).alias("_salts")
        )
        hot_keys, count = materialize_with_count(
            salt_counts.filter(col("_salts") > _MIN_SALTS)
        )
        self._hot_keys = broadcast(hot_keys) if count else None

    def join(
        self, lookup: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join the rows to a lookup table that has one row per key. `strategy` is a join hint."""
        rows, join_keys = self._rows, self._on
        if self._hot_keys is not None:
            num_salts = coalesce("_salts", lit(1))
            # Salts must be deterministic across task retries, so use a hash, not a random number.
            # Including the partition id spreads out exact duplicate rows.
            hashed_df = rows.withColumn("_salt", xxhash64(spark_partition_id(), "*"))
            rows = self._salted(hashed_df, pmod("_salt", num_salts))
            lookup = self._salted(lookup, explode(sequence(lit(0), num_salts - 1)))
            join_keys = [*join_keys, "_salt"]
        return rows.join(
            lookup.hint(strategy) if strategy else lookup, join_keys, how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot_keys, self._on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )


def materialize_and_check_broadcast(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup and whether its uncompressed size allows a broadcast."""
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    materialized_df, metrics = materialize_with_metrics(
        lookup, size=F.sum(_estimate_row_bytes(lookup))
    )
    return materialized_df, (metrics["size"] or 0) <= threshold


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_FIELD_BYTES * len(rows.columns))
    for column in rows.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(column.name))
        elif not isinstance(column.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(column.name)))
    return size
