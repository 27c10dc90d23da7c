"""Geospatial expressions for grid cells and spherical distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    get,
    least,
    lit,
    pmod,
    radians,
    rint,
    sin,
    unix_seconds,
)

EARTH_RADIUS_M = 6_371_000.0
CELL_DIGITS = 2

# A GeoJSON position puts longitude first.
POSITION_PARTS = ("longitude", "latitude", "depth")


def point_coordinates(coordinates: Column) -> dict[str, Column]:
    """Split a GeoJSON position into longitude, latitude and depth. Missing elements are null."""
    return {name: get(coordinates, index) for index, name in enumerate(POSITION_PARTS)}


def snap_coordinate(degrees: Column | str, digits: int = CELL_DIGITS) -> Column:
    """Round a coordinate by its decimal representation, half away from zero, so 1.005 becomes 1.01."""
    return F.round(degrees, digits)


def to_hundredths(degrees: Column | str) -> Column:
    """Return the snapped coordinate as an integer number of hundredths of a degree."""
    return rint(snap_coordinate(degrees, 2) * 100).cast("long")


def grid_index(value: Column | str, size: Column | float) -> Column:
    """Return the signed index of the bin of width ``size`` that contains the value. Bin 0 starts at 0."""
    return floor((col(value) if isinstance(value, str) else value) / size).cast("int")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian(radius: float = 1.0) -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to x, y and z, avoiding edge cases at the antimeridian and the poles."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude) * radius,
        "y": cos(latitude) * sin(longitude) * radius,
        "z": sin(latitude) * radius,
    }


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in meters."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))


def arc_to_chord(arc_m: Column) -> Column:
    """Convert a great-circle distance of at most half the Earth's circumference to a chord length, in meters."""
    return 2 * EARTH_RADIUS_M * sin(arc_m / (2 * EARTH_RADIUS_M))


def solar_hour(time: Column | str, longitude: Column | str = "longitude") -> Column:
    """Return the local mean solar time in hours, in the range [0, 24)."""
    longitude_col = col(longitude) if isinstance(longitude, str) else longitude
    return pmod(unix_seconds(time) / 3600 + longitude_col / 15, lit(24.0))
