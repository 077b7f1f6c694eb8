"""Profile the raw text columns and check WKT points against their coordinate columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from flagfall.functions.geo import centroid, parse_wkt_point
from flagfall.functions.numbers import to_number
from flagfall.functions.text import blank_to_null, is_blank
from flagfall.schemas import SIDES, TEXT_COLUMNS, TRIP_COLUMNS
from flagfall.sources.datasets import load

_DEGREE_TOLERANCE = 0.000001
# How far a day's share of blank values must exceed the baseline to raise an alert.
_DRIFT_MARGIN = 0.02
_DRIFT_STANDARD_ERRORS = 4


def column_profile(
    bronze: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile each text column: missing, distinct and numeric counts, range and top value.

    Value counts are computed in one scan, so each distinct value is parsed once, not once per row.
    """
    unpivoted = bronze.unpivot([], list(columns), "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("rows"))
    # Add a zero count for every column so that an empty table still produces a profile.
    zero_counts = bronze.sparkSession.range(1).select(
        explode(lit(list(columns))), lit(None).cast("string"), lit(0)
    )
    values = counts.union(zero_counts).withColumns(
        {"filled": blank_to_null("value"), "number": to_number("value")}
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_filled = col("filled").isNotNull()
    frequency_sort_key = when(is_filled, struct(-col("rows"), "filled"))
    return values.groupBy("column_name").agg(
        count_rows_where(col("value").isNull()).alias("null_rows"),
        count_rows_where(col("value").isNotNull() & ~is_filled).alias("blank_rows"),
        count("filled").alias("distinct_values"),
        F.max(length("filled")).alias("max_length"),
        count_rows_where(col("number").isNotNull()).alias("number_rows"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min(frequency_sort_key)["filled"].alias("top_value"),
        F.max(when(is_filled, col("rows")).otherwise(0)).alias("top_rows"),
    )


def blank_value_drift(
    bronze: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Compare each column's share of blank values per ingestion date with all other dates.

    A producer that renames or drops a key causes nulls rather than errors. `alert` flags dates
    where the increase both exceeds a minimum margin and is statistically significant.
    """
    blank_counts = [count_if(is_blank(name)).alias(name) for name in columns]
    dated_rows = bronze.dropna(subset="ingestion_date")
    daily = dated_rows.groupBy("ingestion_date").agg(
        count("*").alias("row_count"), *blank_counts
    )
    unpivoted = daily.unpivot(
        ["ingestion_date", "row_count"], None, "column_name", "blank_rows"
    )

    rows = col("row_count")
    blanks = col("blank_rows")
    total_rows, total_blanks = (
        F.sum(n).over(Window.partitionBy("column_name")) for n in (rows, blanks)
    )
    share = blanks / rows
    baseline = try_divide(total_blanks - blanks, total_rows - rows)
    pooled = total_blanks / total_rows
    std_error = sqrt(
        pooled * (1 - pooled) * (1 / rows + try_divide(lit(1), total_rows - rows))
    )
    alert = share - baseline > greatest(
        lit(_DRIFT_MARGIN), _DRIFT_STANDARD_ERRORS * std_error
    )
    return unpivoted.select(
        "ingestion_date",
        "column_name",
        rows,
        share.alias("blank_share"),
        baseline.alias("usual_share"),
        coalesce(alert, lit(False)).alias("alert"),
    )


def centroid_agreement(bronze: DataFrame) -> DataFrame:
    """Count pickups and dropoffs by whether the WKT point matches the coordinate columns."""

    def build_location_struct(side: str) -> Column:
        latitude, longitude = map(to_number, centroid(side))
        y, x = parse_wkt_point(f"{side}_centroid_location")
        fields = {
            "side": lit(side),
            "latitude": latitude,
            "longitude": longitude,
            "y": y,
            "x": x,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def is_close(left: str, right: str) -> Column:
        return F.abs(col(left) - col(right)) <= _DEGREE_TOLERANCE

    has_point = col("x").isNotNull() & col("y").isNotNull()
    has_lat_lon = col("latitude").isNotNull() & col("longitude").isNotNull()
    status = (
        when(~has_point & ~has_lat_lon, "neither")
        .when(~has_lat_lon, "point_only")
        .when(~has_point, "columns_only")
        .when(is_close("x", "longitude") & is_close("y", "latitude"), "agree")
        .when(is_close("x", "latitude") & is_close("y", "longitude"), "swapped")
        .otherwise("differ")
    )
    locations = bronze.select(inline(array(*map(build_location_struct, SIDES))))
    return locations.groupBy("side", status.alias("status")).agg(
        count("*").alias("row_count")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 24 text columns of the bronze table."""
    return column_profile(load(spark, data_dir, "bronze_trips"))


def bronze_blank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the dates on which a trip column of the bronze table was blank unusually often."""
    return blank_value_drift(load(spark, data_dir, "bronze_trips"))


def centroid_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by dropping the WKT point columns, which the typed record omits."""
    return centroid_agreement(load(spark, data_dir, "bronze_trips"))
