"""Running totals and row numbers over groups of any size.

A window partitioned by a key sorts all rows for that key in one task. To avoid this, each group
is split into consecutive slices that are processed in parallel. Only one summary row per slice
goes through the group-level window.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.numbers import floor_div
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import materialize

_NO_AGGREGATES: Mapping[str, ColumnOrName] = MappingProxyType({})
_OFFSETS_PER_BUCKET = 100_000


def add_window_aggregates(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order_by: Sequence[str],
    slice_by: ColumnOrName,
    sum_before: Mapping[str, ColumnOrName] = _NO_AGGREGATES,
    max_before: Mapping[str, ColumnOrName] = _NO_AGGREGATES,
    sum_of_group: Mapping[str, ColumnOrName] = _NO_AGGREGATES,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, or over the entire group.

    `sum_before`, `max_before` and `sum_of_group` map output column names to the values to
    aggregate. For the first row in a group, preceding sums are 0 and preceding maxima are null.

    `slice_by` must be non-decreasing in `order_by` order, such as the date of a timestamp. Choose
    it so that both the rows per slice and the slices per group fit in a single task.
    """
    running_aggs = {
        **dict.fromkeys(sum_before, F.sum),
        **dict.fromkeys(max_before, F.max),
    }
    inputs = {"_slice": slice_by, **sum_before, **max_before, **sum_of_group}
    sliced_df = rows.withColumns(
        {name: as_column(value) for name, value in inputs.items()}
    )

    group_window = Window.partitionBy(*by)
    prior_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_df = sliced_df.groupBy(*by, "_slice").agg(
        *(
            agg(agg(name)).over(prior_slices).alias(name)
            for name, agg in running_aggs.items()
        ),
        *(F.sum(F.sum(name)).over(group_window).alias(name) for name in sum_of_group),
    )
    seed_df = seed_df.dropna(how="all", subset=[*running_aggs, *sum_of_group])

    # Prepend each slice's initial aggregate values as a seed row to avoid a join.
    seeded_df = sliced_df.withColumn("_is_row", lit(True)).unionByName(
        seed_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy("_is_row", *order_by)
    prior_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregated_df = seeded_df.withColumns(
        {name: coalesce(F.sum(name).over(prior_rows), lit(0)) for name in sum_before}
        | {name: F.max(name).over(prior_rows) for name in max_before}
        | {name: first(name).over(prior_rows) for name in sum_of_group}
    )
    return aggregated_df.filter("_is_row").drop("_is_row", "_slice")


def bucket_by_offset() -> Column:
    """Bucket a topic partition by offset. Its offsets are unique, so bucket size is bounded."""
    return floor_div("record_offset", _OFFSETS_PER_BUCKET)


def add_range_buckets(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows into similarly sized slices, adding `slice_no` and `position`.

    Use this when the sort order has no natural slice key. Tied rows share a slice, so the order
    should have few ties. `position` increases in sort order and is consecutive within a slice.
    The result is materialized because Spark may pick different boundaries on recomputation.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    columns = {
        "slice_no": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(columns))


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, and `group_rows`, the group size."""
    bucketed_df = add_range_buckets(rows, [*by, *order_by]).withColumn(
        "_run", struct(*by, "slice_no")
    )
    group_window = Window.partitionBy(*(f"_run.{name}" for name in by))
    run_stats_df = bucketed_df.groupBy("_run").agg(
        count("*").alias("rows"), F.max("position").alias("last")
    )
    offsets_df = run_stats_df.select(
        "_run",
        (F.sum("rows").over(group_window.orderBy("last")) - col("last")).alias(
            "_shift"
        ),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    row_no = (col("position") + col("_shift")).alias("row_no")
    return lookup_join(bucketed_df, offsets_df, ["_run"]).select(
        *rows.columns, row_no, "group_rows"
    )
