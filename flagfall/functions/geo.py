"""Column functions for coordinates, distances and census tracts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    lpad,
    radians,
    sin,
    sqrt,
    substring_index,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.numbers import (
    DECIMAL_PATTERN,
    finite_or_null,
    safe_numeric_cast,
)

EARTH_RADIUS_M = 6_371_000.0

# (latitude, longitude) in degrees.
Coordinates = tuple[Column, Column]

_WKT_POINT_PATTERN = rf"\APOINT \({DECIMAL_PATTERN} {DECIMAL_PATTERN}\)\z"
_TRACT_DIGITS = 11


def centroid(prefix: str) -> Coordinates:
    """Return the coordinate columns of a trip's 'pickup' or 'dropoff' centroid."""
    return col(f"{prefix}_centroid_latitude"), col(f"{prefix}_centroid_longitude")


def is_valid_location(coordinates: Coordinates) -> Column:
    """Check that coordinates are in range and not (0, 0), which meters send without a GPS fix."""
    latitude, longitude = coordinates
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def haversine_distance_m(start: Coordinates, end: Coordinates) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(end[0] - start[0]) / 2)
    sin_half_dlon = sin(radians(end[1] - start[1]) / 2)
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_ecef_m(coordinates: Coordinates) -> tuple[Column, Column, Column]:
    """Convert coordinates to ECEF (x, y, z) in metres, assuming a spherical Earth.

    This avoids discontinuities at the poles and the antimeridian.
    """
    latitude = radians(coordinates[0])
    longitude = radians(coordinates[1])
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    )


def parse_wkt_point(text: ColumnOrName) -> Coordinates:
    """Parse a WKT point into (latitude, longitude).

    Return nulls unless the text has exactly the form 'POINT (longitude latitude)'.
    """
    is_point = as_column(text).rlike(_WKT_POINT_PATTERN)
    coordinate_text = substring_index(substring_index(text, "(", -1), ")", 1)
    longitude, latitude = (
        when(
            is_point,
            finite_or_null(
                safe_numeric_cast(substring_index(coordinate_text, " ", index))
            ),
        )
        for index in (1, -1)
    )
    return latitude, longitude


def repair_tract(text: ColumnOrName) -> Column:
    """A tract with its leading zeros back: '3917310100.0' gives '03917310100'. Else null."""
    padded_tract = lpad(substring_index(text, ".", 1), _TRACT_DIGITS, "0")
    return when(
        as_column(text).rlike(rf"\A\d{{1,{_TRACT_DIGITS}}}(?:\.0)?\z"), padded_tract
    )
