"""Row-level validation rules for trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from flagfall.functions.columns import all_of
from flagfall.functions.geo import is_valid_location
from flagfall.functions.numbers import to_number
from flagfall.functions.times import to_time
from flagfall.schemas import MAX_TRIP_SECONDS
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import Table
from flagfall.sources.workspace import materialize

# The fastest plausible pace for a taxi.
_MIN_SECONDS_PER_MILE = 32
_AMOUNT_TOLERANCE = 0.005

_TIMESTAMP_COLUMNS = ("trip_start_timestamp", "trip_end_timestamp")

# Maps each rule name to its required columns and a predicate that is true on a violation.
RULES = {
    "duration_range": (
        ("trip_seconds",),
        lambda seconds: ~seconds.between(0, MAX_TRIP_SECONDS),
    ),
    "end_before_start": (_TIMESTAMP_COLUMNS, lambda start, end: end < start),
    "too_fast": (
        ("trip_miles", "trip_seconds"),
        lambda miles, seconds: (miles > 1) & (miles > seconds / _MIN_SECONDS_PER_MILE),
    ),
    "negative_fare": (("fare",), lambda fare: fare < 0),
    "total_mismatch": (
        ("trip_total", "fare", "tips", "tolls", "extras"),
        lambda total, *amounts: F.abs(total - sum(amounts)) > _AMOUNT_TOLERANCE,
    ),
    "pickup_coordinates": (
        ("pickup_centroid_latitude", "pickup_centroid_longitude"),
        lambda *coordinates: ~is_valid_location(coordinates),
    ),
}


def validate(bronze: DataFrame, failures: Table) -> DataFrame:
    """Overwrite `failures` with the failing rows and their `broken_rules`; return daily metrics.

    The metrics have one row per ingestion date and rule, counting rows that were checked, that
    failed, and that lack a required value. Bronze is read once for both outputs.
    """
    violations = {name: col(f"breaks.{name}") for name in RULES}
    failing_row = when(greatest(*violations.values()), struct(*bronze.columns)).alias(
        "row"
    )
    results = materialize(
        _evaluate_rules(bronze).select("ingestion_date", "breaks", failing_row)
    )

    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in violations.items()))
    )
    failures.overwrite(
        results.dropna(subset="row").select("row.*", failed_rules.alias("broken_rules"))
    )

    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count(failed).alias("checked_rows"),
            count_if(failed).alias("failed_rows"),
            count_if(failed.isNull()).alias("unchecked_rows"),
        )
        for name, failed in violations.items()
    ]
    daily_metrics = results.groupBy("ingestion_date").agg(
        array(*rule_metrics).alias("scores")
    )
    return daily_metrics.select("ingestion_date", inline("scores"))


def trip_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze table and return metrics per ingestion date and rule."""
    return validate(
        load(spark, data_dir, "bronze_trips"), create_work_table(spark, "rule-failures")
    )


def _evaluate_rules(bronze: DataFrame) -> DataFrame:
    """Add a `breaks` struct of violation flags, each null if an input is missing or unparseable."""
    required = dict.fromkeys(
        column for columns, _ in RULES.values() for column in columns
    )
    parsed = {
        f"read_{name}": (to_time if name in _TIMESTAMP_COLUMNS else to_number)(name)
        for name in required
    }
    violations = []
    for name, (columns, is_violated) in RULES.items():
        values = [col(f"read_{column}") for column in columns]
        all_parsed = all_of(value.isNotNull() for value in values)
        violations.append(when(all_parsed, is_violated(*values)).alias(name))
    return bronze.withColumns(parsed).withColumn("breaks", struct(*violations))
