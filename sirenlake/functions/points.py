"""Geospatial helpers: coordinate validation, grid cells and distances."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    length,
    lit,
    radians,
    rlike,
    sin,
    sqrt,
    struct,
    substring,
    substring_index,
    when,
)

# Bounding box of the service area, in degrees (inclusive).
LATITUDE_RANGE = (30, 40)
LONGITUDE_RANGE = (-50, -30)

EARTH_RADIUS_METRES = 6_371_000


def parse_decimal_degrees(degrees: Column) -> Column:
    """Parse a valid coordinate string as a decimal, without rounding."""
    return degrees.try_cast("decimal(17, 15)")


def _degree_range_pattern(low: int, high: int) -> str:
    """Build a regex for decimals with up to 15 places between two integers of the same sign; cheaper than a cast."""
    outer_bound = max(low, high, key=abs)
    inner_degrees = "|".join(
        str(degree) for degree in range(low, high + 1) if degree != outer_bound
    )
    return (
        f"(?:(?:{inner_degrees})(?:[.][0-9]{{1,15}})?|{outer_bound}(?:[.]0{{1,15}})?)"
    )


_LATITUDE = _degree_range_pattern(*LATITUDE_RANGE)
_LONGITUDE = _degree_range_pattern(*LONGITUDE_RANGE)


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Return whether both strings are plain decimal degrees within the service area; never null."""
    is_valid = latitude.rlike(rf"\A{_LATITUDE}\z") & longitude.rlike(
        rf"\A{_LONGITUDE}\z"
    )
    return coalesce(is_valid, lit(False))


def as_point(latitude: Column, longitude: Column) -> Column:
    """Convert two coordinate strings to a ``struct<lat, lon>`` of doubles, without validation."""
    return struct(
        latitude.try_cast("double").alias("lat"),
        longitude.try_cast("double").alias("lon"),
    )


def has_point() -> Column:
    """Return whether the call's latitude and longitude columns form a valid point."""
    return is_valid_point(col("latitude"), col("longitude"))


def call_point() -> Column:
    """Return the call's coordinate columns as ``struct<lat, lon>``; only meaningful where :func:`has_point` is true."""
    return as_point(col("latitude"), col("longitude"))


def parse_location_point(location: Column | str = "location") -> Column:
    """Parse a location formatted exactly as ``(latitude, longitude)`` into a point, or null if invalid."""
    coordinates = substring(location, 2, length(location) - 2)
    point = as_point(
        substring_index(coordinates, ",", 1), substring_index(coordinates, " ", -1)
    )
    return when(rlike(location, lit(rf"\A\({_LATITUDE}, {_LONGITUDE}\)\z")), point)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for a call with a valid point.

    Uses decimal arithmetic because floating-point error assigns points on a cell boundary to the wrong cell.
    """
    return [
        floor(parse_decimal_degrees(col("latitude")) * cells_per_degree)
        .cast("int")
        .alias("cell_y"),
        floor(parse_decimal_degrees(col("longitude")) * cells_per_degree)
        .cast("int")
        .alias("cell_x"),
    ]


def to_cartesian(lat: Column, lon: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y and z in metres, so distances can be computed without trigonometry."""
    lat, lon = radians(lat), radians(lon)
    return [
        EARTH_RADIUS_METRES * axis
        for axis in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def chord_distance(a: Iterable[Column], b: Iterable[Column]) -> Column:
    """Return the Euclidean distance between two 3D points."""
    dx, dy, dz = (start - end for start, end in zip(a, b, strict=True))
    return sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance; the inverse of :func:`arc_to_chord`."""
    return 2 * EARTH_RADIUS_METRES * asin(chord / (2 * EARTH_RADIUS_METRES))
