"""Data cleaning: parse formatted values, canonicalize company names and impute missing areas."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    transform,
    when,
)

from flagfall.functions.geo import (
    Coordinates,
    centroid,
    haversine_distance_m,
    to_ecef_m,
    is_valid_location,
    repair_tract,
)
from flagfall.functions.numbers import to_displayed_number
from flagfall.functions.text import match_key
from flagfall.functions.times import to_displayed_time
from flagfall.operators.joins import lookup_join
from flagfall.schemas import RECORD_TIME, SIDES
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

_MEASURES = (
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
)
_GRID_CELL_COLUMNS = ("cube_x", "cube_y", "cube_z")


def repair_formatting(bronze: DataFrame) -> DataFrame:
    """Parse timestamps and measures, including display formats, and repair float-formatted tracts."""
    return bronze.select(
        "trip_id",
        RECORD_TIME,
        to_displayed_time("trip_start_timestamp").alias("started_at"),
        to_displayed_time("trip_end_timestamp").alias("ended_at"),
        *(to_displayed_number(name).alias(name) for name in _MEASURES),
        *(
            repair_tract(f"{side}_census_tract").alias(f"{side}_census_tract")
            for side in SIDES
        ),
    )


def company_spellings(bronze: DataFrame) -> DataFrame:
    """Map each company name variant to the most frequent variant with the same match key."""
    counts = bronze.groupBy("company").agg(count("*").alias("row_count"))
    # Materialize to block predicate pushdown, which would evaluate the filter on every input row.
    with_match_key = materialize(counts.withColumn("company_key", match_key("company")))
    variants = with_match_key.filter(col("company_key") != "")
    most_frequent_name = F.min(struct(-col("row_count"), "company"))["company"]
    canonical_names = variants.groupBy("company_key").agg(
        most_frequent_name.alias("canonical_name")
    )
    mapped = lookup_join(variants, canonical_names, ["company_key"])
    return mapped.select("company", "company_key", "canonical_name", "row_count")


def nearest_areas(
    trips: DataFrame, areas: DataFrame, within_m: float = 3000.0
) -> DataFrame:
    """Find the nearest area centroid for each trip endpoint with coordinates but no known area.

    Uses a 3D grid index with cell size `within_m`. Each area is indexed under its own cell and the
    26 adjacent cells, so a point is compared only with the few candidate areas for its cell.
    """
    point = col("latitude"), col("longitude")

    def build_endpoint(side: str) -> Column:
        latitude, longitude = centroid(side)
        return struct(
            lit(side).alias("side"),
            col(f"{side}_community_area").alias("given_area"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )

    def compute_area_distance(area: Column) -> Column:
        area_centroid = area["centroid_latitude"], area["centroid_longitude"]
        return struct(
            haversine_distance_m(point, area_centroid).alias("metres"),
            area["area_id"].alias("area_id"),
        )

    endpoints = trips.select(
        "trip_id", inline(array(*map(build_endpoint, SIDES)))
    ).filter(is_valid_location(point))
    unmatched = endpoints.join(areas, col("given_area") == col("area_id"), "left_anti")
    with_candidates = lookup_join(
        unmatched.withColumns(_grid_cell(point, within_m)),
        _index_areas_by_grid_cell(areas, within_m),
        _GRID_CELL_COLUMNS,
        "left",
    )
    is_within_radius = col("nearest.metres") <= within_m
    return with_candidates.withColumn(
        "nearest", array_min(transform("areas", compute_area_distance))
    ).select(
        "trip_id",
        "side",
        "given_area",
        when(is_within_radius, col("nearest.area_id")).alias("filled_area"),
        when(is_within_radius, F.round("nearest.metres").cast("bigint")).alias(
            "distance_m"
        ),
    )


def formatted_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze row, recovering formatted values that plain casts would lose."""
    return repair_formatting(load(spark, data_dir, "bronze_trips"))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name for each company name variant in the bronze table."""
    return company_spellings(load(spark, data_dir, "bronze_trips"))


def missing_area_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown areas in the typed trips using the nearest area centroid."""
    trips = load(spark, data_dir, "trip_telemetry")
    areas = load(spark, data_dir, "community_areas")
    return nearest_areas(trips, areas)


def _grid_cell(point: Coordinates, cell_size_m: float) -> dict[str, Column]:
    return {
        name: floor(coord / cell_size_m)
        for name, coord in zip(_GRID_CELL_COLUMNS, to_ecef_m(point))
    }


def _index_areas_by_grid_cell(areas: DataFrame, cell_size_m: float) -> DataFrame:
    area_centroid = col("centroid_latitude"), col("centroid_longitude")
    offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=len(_GRID_CELL_COLUMNS))]
    )
    with_offsets = areas.withColumns(_grid_cell(area_centroid, cell_size_m)).withColumn(
        "step", explode(offsets)
    )
    cell_cols = [
        (col(name) + col("step")[axis]).alias(name)
        for axis, name in enumerate(_GRID_CELL_COLUMNS)
    ]
    return with_offsets.groupBy(*cell_cols).agg(
        collect_list(struct("area_id", *area_centroid)).alias("areas")
    )
