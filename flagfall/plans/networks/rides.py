"""Entity resolution for rides that were reissued or corrected under different trip ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flagfall.functions.columns import all_of
from flagfall.functions.text import hash_columns, is_filled
from flagfall.operators.graphs import connected_components
from flagfall.operators.joins import lookup_join
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

# The match key: rows with equal values in all of these columns describe the same ride.
RIDE_COLUMNS = (
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "trip_total",
)


def ride_groups(bronze: DataFrame) -> DataFrame:
    """Return each trip id that shares a ride with another, with its group's minimum id and size.

    Each id is linked to the minimum id for its match key rather than pairwise, so the edge count
    never exceeds the row count.
    """
    complete = bronze.filter(all_of(map(is_filled, ["trip_id", *RIDE_COLUMNS])))
    keyed_trips = materialize(
        complete.select(hash_columns(*RIDE_COLUMNS).alias("ride"), "trip_id")
    )
    rides = keyed_trips.groupBy("ride").agg(
        F.min("trip_id").alias("target"), F.max("trip_id").alias("greatest")
    )
    multi_id_rides = rides.filter(col("target") != col("greatest")).drop("greatest")
    edges = lookup_join(keyed_trips, multi_id_rides, ["ride"]).withColumnRenamed(
        "trip_id", "source"
    )

    members = connected_components(edges).toDF("trip_id", "ride_id")
    group_sizes = members.groupBy("ride_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["ride_id"]).select(
        "trip_id", "ride_id", "group_size"
    )


def ride_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the trip ids in the bronze table that refer to the same ride."""
    return ride_groups(load(spark, data_dir, "bronze_trips"))
