"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by`, plus aggregates over all rows for that key.

    Ties are broken by the greatest remaining columns from left to right, with nulls lowest, so
    the result is independent of input order. Partial aggregation before the shuffle prevents
    keys with many versions from causing skew.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated_df.select(*columns, *aggregates)
