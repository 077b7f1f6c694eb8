"""Revenue reports: company revenue, tipping and fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
)

from flagfall.functions.numbers import to_number, to_whole_number
from flagfall.functions.payments import has_fare_and_tips, payment_method
from flagfall.functions.text import blank_to_null, is_filled
from flagfall.functions.times import parse_trip_date
from flagfall.operators.joins import lookup_join
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.operators.quantiles import percentile_value, rank_values
from flagfall.operators.versions import greatest_per_key
from flagfall.schemas import RECORD_TIME, TEXT_COLUMNS
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table

_ROUTE_COLUMNS = ["pickup_area", "dropoff_area"]
# Subtotal grain labels, indexed by the `grouping_id` of district and payment.
_GRAINS = ["district_payment", "district", "payment", "total"]


def company_revenue(bronze: DataFrame) -> DataFrame:
    """Aggregate trips, taxis, miles and revenue by date and company, using each trip's latest row."""
    # Text columns break ties in order, so those after the last one used cannot affect the result.
    tiebreak_cols = TEXT_COLUMNS[: TEXT_COLUMNS.index("company") + 1]
    versions = bronze.filter(is_filled("trip_id")).select(*tiebreak_cols, RECORD_TIME)
    trips = greatest_per_key(versions, ["trip_id"], [RECORD_TIME])
    return trips.groupBy(
        parse_trip_date("trip_start_timestamp").alias("trip_date"),
        blank_to_null("company").alias("company"),
    ).agg(
        count("*").alias("trips"),
        count_distinct(blank_to_null("taxi_id")).alias("taxis"),
        F.sum(to_number("trip_miles")).alias("miles"),
        F.sum(to_number("fare")).alias("fares"),
        F.sum(to_number("tips")).alias("tips"),
        F.sum(to_number("trip_total")).alias("revenue"),
    )


def tipping(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate fares and tips by pickup district and payment method, with all subtotals."""
    paid_trips = trips.filter(has_fare_and_tips())
    # Pre-aggregate by area and raw payment type to reduce the input to the join and the cube.
    area_totals = paid_trips.groupBy(
        col("pickup_community_area").alias("area_id"), "payment_type"
    ).agg(
        count("*").alias("trips"),
        count_if(col("tips") > 0).alias("tipped_trips"),
        F.sum("fare").alias("fares"),
        F.sum("tips").alias("tips"),
    )
    measures = ["trips", "tipped_trips", "fares", "tips"]
    enriched = area_totals.join(areas, "area_id", "left").withColumn(
        "payment", payment_method()
    )
    subtotals = enriched.cube("district", "payment").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        *(F.sum(name).alias(name) for name in measures),
    )
    tip_rate = (col("tips") / col("fares")).alias("tip_rate")
    return subtotals.select("grain", "district", "payment", *measures, tip_rate)


def fare_outliers(
    bronze: DataFrame, min_route_rows: int = 8, spreads: float = 3.0
) -> DataFrame:
    """Return rows whose fare is more than `spreads` interquartile ranges above their route's Q3."""
    fares = select_with_pushdown_barrier(
        bronze,
        "trip_id",
        to_whole_number("pickup_community_area").alias("pickup_area"),
        to_whole_number("dropoff_community_area").alias("dropoff_area"),
        to_number("fare").alias("fare"),
    )
    fares = fares.dropna(subset=_ROUTE_COLUMNS).filter(col("fare") > 0)
    fare_counts = fares.groupBy(*_ROUTE_COLUMNS, "fare").agg(
        count("*").alias("value_rows")
    )
    ranked = rank_values(fare_counts, _ROUTE_COLUMNS, "fare").filter(
        col("group_rows") >= min_route_rows
    )
    route_stats = ranked.groupBy(*_ROUTE_COLUMNS).agg(
        percentile_value("fare", 25).alias("q1"),
        percentile_value("fare", 75).alias("q3"),
        F.max("group_rows").alias("route_rows"),
    )
    upper_bound = col("q3") + spreads * (col("q3") - col("q1"))
    outliers = lookup_join(fares, route_stats, _ROUTE_COLUMNS).filter(
        col("fare") > upper_bound
    )
    return outliers.select(*fares.columns, "q1", "q3", "route_rows")


def daily_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per company from bronze, write it to a work table and read it back."""
    revenue_table = create_work_table(spark, "daily-revenue")
    revenue_table.overwrite(company_revenue(load(spark, data_dir, "bronze_trips")))
    return revenue_table.read()


def payment_tip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and tips from the typed trips by district and payment method."""
    trips = load(spark, data_dir, "trip_telemetry")
    areas = load(spark, data_dir, "community_areas")
    return tipping(trips, areas)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with an unusually high fare for their route."""
    return fare_outliers(load(spark, data_dir, "bronze_trips"))
