"""Approximate reports that use bounded-size sketches to avoid shuffling every id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    trunc,
    zeroifnull,
)

from flagfall.functions.numbers import to_number, to_whole_number
from flagfall.functions.text import blank_to_null, is_filled
from flagfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from flagfall.operators.projections import select_with_pushdown_barrier
from flagfall.sources.datasets import load
from flagfall.sources.parquet_table import create_work_table

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)
# Partial sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 256


def daily_id_sketches(bronze: DataFrame) -> DataFrame:
    """Build row counts and trip/taxi id HyperLogLog sketches per ingestion date, including null."""
    return bronze.groupBy("ingestion_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(blank_to_null("trip_id"), _HLL_LOG_REGISTERS).alias("trips"),
        hll_sketch_agg(blank_to_null("taxi_id"), _HLL_LOG_REGISTERS).alias("taxis"),
    )


def distinct_id_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and taxis per day, per month and overall from `daily_id_sketches`."""
    measures = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
        hll_sketch_estimate(hll_union_agg("taxis")).alias("approx_taxis"),
    ]
    period_starts = {
        "day": col("ingestion_date"),
        "month": trunc("ingestion_date", "month"),
    }
    periods = sketches.dropna(subset="ingestion_date").withColumns(period_starts)
    periods = periods.unpivot(
        sketches.columns, list(period_starts), "grain", "period_start"
    )
    overall = sketches.agg(*measures).withColumn("grain", lit("all"))
    estimates = periods.groupBy("grain", "period_start").agg(*measures)
    return estimates.unionByName(overall, allowMissingColumns=True)


def duration_quantiles(bronze: DataFrame) -> DataFrame:
    """Count valid trip durations and estimate their p50, p90 and p99 per pickup area."""
    durations = select_with_pushdown_barrier(
        bronze,
        to_whole_number("pickup_community_area").alias("pickup_area"),
        to_number("trip_seconds").alias("seconds"),
    ).filter(col("seconds") >= 0)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates = percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY)
    return durations.groupBy("pickup_area").agg(
        count("*").alias("timed_rows"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(_PERCENTILES)
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes between census tracts with at least `min_share` of trips that have both tracts.

    A frequent-items sketch finds these heavy hitters in one pass, without shuffling the long tail
    of routes. It never undercounts, and is sized to overestimate a route's share by at most a
    quarter of `min_share`, so routes just below the threshold may also be returned.
    """
    # The sketch's relative error is at most 3.5 / num_counters.
    num_counters = round(4 * 3.5 / min_share)
    tract_cols = ["pickup_census_tract", "dropoff_census_tract"]
    routes = trips.filter(is_filled(tract_cols[0]) & is_filled(tract_cols[1])).select(
        to_json(array(*tract_cols)).alias("route"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = routes.groupBy("merge_group").agg(
        count("*").alias("trips"),
        expr(f"approx_top_k_accumulate(route, {num_counters})").alias("sketch"),
    )
    # Without a grouping key, Spark 4.1 fails to combine sketches when a task has no input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("trips").alias("total_trips"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_routes = expr(f"approx_top_k_estimate(sketch, {num_counters})")
    route_counts = merged_sketch.select("total_trips", inline(top_routes))
    route = from_json("item", "array<string>")
    return route_counts.filter(col("count") >= min_share * col("total_trips")).select(
        route[0].alias("pickup_tract"),
        route[1].alias("dropoff_tract"),
        col("count").alias("approx_trips"),
        "total_trips",
    )


def trip_id_filter(bronze: DataFrame) -> DataFrame:
    """Build a Bloom filter of the trip ids in bronze, using about three bytes per row."""
    return build_bloom_filter(
        bronze.filter(is_filled("trip_id")).select("trip_id"), bronze.count()
    )


def screen_trip_ids(source: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Count source rows per trip id and probe the Bloom filter for each id.

    If `maybe_known` is false, the id is definitely not in bronze.
    """
    by_trip_id = source.filter(is_filled("trip_id")).groupBy("trip_id")
    id_counts = by_trip_id.agg(count("*").alias("source_rows"))
    return probe_bloom_filter(id_counts, ["trip_id"], id_filter, "maybe_known")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the bronze table and estimate distinct id counts from them."""
    sketch_table = create_work_table(spark, "id-sketches")
    sketch_table.overwrite(daily_id_sketches(load(spark, data_dir, "bronze_trips")))
    return distinct_id_estimates(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles per pickup area from the bronze table."""
    return duration_quantiles(load(spark, data_dir, "bronze_trips"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes in the typed trips, with approximate counts."""
    return heavy_routes(load(spark, data_dir, "trip_telemetry"))


def approx_known_trip_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of bronze trip ids and check the cleaned CSV's trip ids against it."""
    filter_table = create_work_table(spark, "trip-id-filter")
    filter_table.overwrite(trip_id_filter(load(spark, data_dir, "bronze_trips")))
    return screen_trip_ids(load(spark, data_dir, "cleaned_trips"), filter_table.read())
