"""Exact quantiles for groups of any size.

Spark's `percentile` keeps all distinct values of a group in the memory of one task. Here the
caller counts the rows per value, `rank_values` ranks those counts in parallel buckets, and
the aggregates below select values by rank:

    counts = trips.groupBy("area", "fare").agg(F.count("fare").alias("value_rows"))
    rank_values(counts, ["area"], "fare").groupBy("area").agg(percentile_value("fare", 95))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, rint, signum, struct, when

from flagfall.operators.scans import add_window_aggregates

# Buckets are log-scaled: each spans about a thousandth of its lower bound.
_BUCKETS_PER_LOG_UNIT = 1024
# Cap the width to bound the number of distinct integers in a dense bucket.
_MAX_BUCKET_WIDTH = 1_000_000


def rank_values(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `rows_below` and `group_rows` to a table of `value_rows` counts per group and value.

    A null value is allowed as long as its `value_rows` is 0.
    """
    magnitude = log1p(F.abs(col(value_col).cast("double")))
    log_bucket = floor(signum(value_col) * magnitude * _BUCKETS_PER_LOG_UNIT)
    return add_window_aggregates(
        counts_df,
        by=group_cols,
        order_by=[value_col],
        slice_by=struct(log_bucket, rint(col(value_col) / _MAX_BUCKET_WIDTH)),
        sum_before={"rows_below": "value_rows"},
        sum_of_group={"group_rows": "value_rows"},
    )


def percentile_value(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least `percent`% of the group at or below it."""
    return F.min(
        when(_cumulative_count() * 100 >= col("group_rows") * percent, col(value_col))
    )


def median_value(value_col: str) -> Column:
    """Aggregate to the median as a double, averaging the two middle values for an even count."""
    upper_median = F.min(
        when(_cumulative_count() * 2 > col("group_rows"), col(value_col))
    )
    return percentile_value(value_col, 50) / 2 + upper_median / 2


def _cumulative_count() -> Column:
    return col("rows_below") + col("value_rows")
