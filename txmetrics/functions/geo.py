"""Geographic coordinate and distance functions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Placeholder for the country, which no payment feed provides.
UNKNOWN_COUNTRY = "N/A"


class Point(NamedTuple):
    """A latitude/longitude pair in degrees."""

    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the `<prefix>latitude` and `<prefix>longitude` columns."""
    return Point(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def is_valid_point(point: Point) -> Column:
    """Check that a point is in range and not (0, 0), which terminals send for missing locations."""
    in_range = point.latitude.between(-90, 90) & point.longitude.between(-180, 180)
    return in_range & ((point.latitude != 0) | (point.longitude != 0))


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian_km(point: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, avoiding antimeridian and pole edge cases."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(latitude)
    return (
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    )
