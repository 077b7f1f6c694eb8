"""History tables derived from bronze: the trip change log and each taxi's company history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
)

from flagfall.functions.text import hash_columns, is_filled
from flagfall.functions.times import parse_trip_date
from flagfall.operators.joins import lookup_join
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.operators.scans import add_window_aggregates, add_range_buckets
from flagfall.schemas import RECORD_TIME, TRIP_COLUMNS
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

_TRACKED_COLUMNS = [name for name in TRIP_COLUMNS if name != "trip_id"]


def field_changes(bronze: DataFrame) -> DataFrame:
    """Return one row for each field that differs between consecutive versions of a trip.

    Few trips ever change, so they are detected by row hash first and only their rows are sorted.
    """
    valid_rows = bronze.filter(is_filled("trip_id"))
    row_hash = hash_columns(*_TRACKED_COLUMNS).alias("version")
    by_trip_id = valid_rows.select("trip_id", row_hash).groupBy("trip_id")
    changed_trips = by_trip_id.agg(
        (F.min("version") != F.max("version")).alias("changes")
    ).filter("changes")
    trip_records = lookup_join(
        valid_rows.select(
            "trip_id", RECORD_TIME, array(*_TRACKED_COLUMNS).alias("fields")
        ),
        changed_trips.select("trip_id"),
        ["trip_id"],
        "left_semi",
    ).distinct()

    window_kwargs = {
        "by": ["trip_id"],
        "order_by": ["position"],
        "slice_by": "slice_no",
    }
    with_previous = add_window_aggregates(
        add_range_buckets(trip_records, ["trip_id", RECORD_TIME, "fields"]),
        max_before={"previous": struct("position", "fields")},
        **window_kwargs,
    )
    versions = add_window_aggregates(
        materialize(with_previous.filter(col("fields") != col("previous.fields"))),
        sum_before={"earlier_changes": lit(1)},
        **window_kwargs,
    )
    exploded = versions.select(
        "*", posexplode(lit(_TRACKED_COLUMNS)).alias("place", "column_name")
    )
    return exploded.select(
        "trip_id",
        (col("earlier_changes") + 2).cast("int").alias("version_no"),
        "column_name",
        get("previous.fields", "place").alias("old_value"),
        get("fields", "place").alias("new_value"),
        col(RECORD_TIME).alias("changed_at"),
    ).filter(_is_distinct_from(col("old_value"), col("new_value")))


def company_periods(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each taxi's company, using its most frequent company per day.

    The window functions process one row per taxi and day, regardless of the taxi's trip count.
    """
    company_records = select_with_pushdown_barrier(
        bronze.filter(is_filled("taxi_id") & is_filled("company")),
        "taxi_id",
        parse_trip_date("trip_start_timestamp").alias("valid_from"),
        "company",
    ).dropna(subset="valid_from")
    most_frequent_company = F.min(struct(-col("count"), "company"))["company"].alias(
        "company"
    )
    counts = company_records.groupBy("taxi_id", "valid_from", "company").count()
    daily_companies = counts.groupBy("taxi_id", "valid_from").agg(most_frequent_company)

    taxi_window = Window.partitionBy("taxi_id")
    ordered_window = taxi_window.orderBy("valid_from")
    period_starts = daily_companies.withColumns(
        {
            "day_no": row_number().over(ordered_window),
            "days": count("*").over(taxi_window),
            "is_first": _is_distinct_from(
                col("company"), lag("company").over(ordered_window)
            ),
        }
    ).filter("is_first")
    next_day_no = coalesce(lead("day_no").over(ordered_window), col("days") + 1)
    return period_starts.select(
        *daily_companies.columns,
        lead("valid_from").over(ordered_window).alias("valid_to"),
        (next_day_no - col("day_no")).alias("active_days"),
    )


def trip_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log from the bronze table."""
    return field_changes(load(spark, data_dir, "bronze_trips"))


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each taxi's company history from the bronze table, with validity dates."""
    return company_periods(load(spark, data_dir, "bronze_trips"))


def _is_distinct_from(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)
