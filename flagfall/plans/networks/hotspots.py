"""Cluster adjacent grid cells with high pickup counts into hotspot regions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, struct

from flagfall.functions.geo import centroid, is_valid_location
from flagfall.operators.graphs import connected_components
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

# Offsets to four of a cell's eight neighbours. Edges are undirected, which covers the other four.
_NEIGHBOUR_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]


def hotspot_regions(
    trips: DataFrame, cells_per_degree: int = 100, busy_one_in: int = 500
) -> DataFrame:
    """Assign each busy cell to a region: its connected component by shared sides or corners.

    A cell is busy if it has at least 1 / `busy_one_in` of all pickups, so there are at most
    `busy_one_in` busy cells.
    """
    coordinates = centroid("pickup")
    y, x = (floor(degrees * cells_per_degree).cast("int") for degrees in coordinates)
    valid_trips = trips.filter(is_valid_location(coordinates))
    cells = materialize(valid_trips.groupBy(y.alias("y"), x.alias("x")).count())
    is_busy = col("count") * busy_one_in >= cells.agg(F.sum("count")).scalar()
    busy_cells = materialize(cells.filter(is_busy).withColumn("node", struct("y", "x")))

    offset = col("step")
    neighbour = struct(
        (col("y") + offset[0]).alias("y"), (col("x") + offset[1]).alias("x")
    )
    cell_offsets = busy_cells.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
    edges = cell_offsets.select(
        col("node").alias("source"), neighbour.alias("target")
    ).join(busy_cells.select(col("node").alias("target")), "target", "left_semi")
    labelled_cells = busy_cells.join(connected_components(edges), "node", "left")
    region_window = Window.partitionBy("region")
    return labelled_cells.withColumn("region", coalesce("component", "node")).select(
        col("y").alias("cell_y"),
        col("x").alias("cell_x"),
        col("count").alias("pickups"),
        col("region.y").alias("region_y"),
        col("region.x").alias("region_x"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("count").over(region_window).alias("region_pickups"),
    )


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup hotspots in the typed trips."""
    return hotspot_regions(load(spark, data_dir, "trip_telemetry"))
