"""PageRank and shortest paths on the directed graph of trips between census tracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from flagfall.functions.text import is_filled
from flagfall.operators.graphs import page_rank, shortest_paths
from flagfall.operators.quantiles import percentile_value, rank_values
from flagfall.schemas import SHORT_TRIP_SECONDS
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

_EDGE_COLUMNS = ["source", "target"]


def flow_ranks(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each tract's outbound and inbound trip counts and its trip-weighted PageRank."""
    edges = (
        _filter_inter_tract_trips(trips)
        .groupBy(*_EDGE_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(edges, damping).select("node", "weight_out", "weight_in", "score")
    return ranks.toDF("tract", "trips_out", "trips_in", "score")


def fastest_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest tract, weighting edges by median trip duration."""
    tract_trips = _filter_inter_tract_trips(
        trips.filter(col("trip_seconds") >= SHORT_TRIP_SECONDS)
    )
    counts = tract_trips.groupBy(*_EDGE_COLUMNS, "trip_seconds").agg(
        count("*").alias("value_rows")
    )
    ranked = rank_values(counts, _EDGE_COLUMNS, "trip_seconds")
    median = percentile_value("trip_seconds", 50).alias("weight")
    edges = materialize(
        ranked.groupBy(*_EDGE_COLUMNS).agg(median, F.sum("value_rows").alias("trips"))
    )

    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    origin = departures.orderBy(desc("trips"), "node").limit(1).select("node")
    return shortest_paths(edges, origin).select(
        col("node").alias("tract"),
        origin.scalar().alias("origin_tract"),
        col("distance").alias("travel_seconds"),
        col("hops").alias("legs"),
    )


def tract_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each census tract from the typed trips."""
    return flow_ranks(load(spark, data_dir, "trip_telemetry"))


def fastest_tract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times from the busiest tract using the typed trips."""
    return fastest_times(load(spark, data_dir, "trip_telemetry"))


def _filter_inter_tract_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose pickup and dropoff tracts are non-blank and different."""
    tract_trips = trips.select(
        col("pickup_census_tract").alias("source"),
        col("dropoff_census_tract").alias("target"),
        "trip_seconds",
    )
    is_inter_tract = col("source") != col("target")
    return tract_trips.filter(
        is_filled("source") & is_filled("target") & is_inter_tract
    )
