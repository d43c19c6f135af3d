"""Geospatial expressions for coordinates, distances, map pixels and bounding boxes.

Coordinates are in degrees and are read from the ``latitude`` and ``longitude`` columns by default.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0
MERCATOR_MAX_LATITUDE = 85.05
TILE_PIXELS = 256
CLUSTER_PIXELS = 50
INITIAL_ZOOM = 12
NEARBY_RADIUS_M = 1000.0


def is_valid_position(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Return true for valid coordinates, and false or null for missing or out-of-range ones."""
    return F.col(lat_col).between(-90, 90) & F.col(lon_col).between(-180, 180)


def is_within_mercator_bounds() -> Column:
    """Check whether the coordinates are within the Web Mercator bounds."""
    max_lat = MERCATOR_MAX_LATITUDE
    return F.col("latitude").between(-max_lat, max_lat) & F.col("longitude").between(
        -180, 180
    )


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(F.col(latitude_b) - F.col(latitude_a)) / 2)
    lon_term = F.sin(F.radians(F.col(longitude_b) - F.col(longitude_a)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(latitude_a))
        * F.cos(F.radians(latitude_b))
        * lon_term
        * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def ecef_coordinates() -> list[Column]:
    """Return spherical ECEF x, y and z in metres, which need no special handling at the poles or antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return [
        axis_distance * F.cos(longitude),
        axis_distance * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def pixel_x(zoom: int) -> Column:
    return float(TILE_PIXELS << zoom) * (F.col("longitude") + 180) / 360


def pixel_y(zoom: int) -> Column:
    mercator_y = F.log(F.tan(F.radians(45 + F.col("latitude") / 2)))
    return float(TILE_PIXELS << zoom) * (0.5 - mercator_y / (2 * math.pi))


def bounding_box() -> list[Column]:
    """Aggregate valid coordinates into south, north, west and east bounds, without wrapping at the antimeridian."""
    latitude = F.when(is_valid_position(), F.col("latitude"))
    longitude = F.when(is_valid_position(), F.col("longitude"))
    return [
        F.min(latitude).alias("south"),
        F.max(latitude).alias("north"),
        F.min(longitude).alias("west"),
        F.max(longitude).alias("east"),
    ]


def box_corners() -> Column:
    """Build a clockwise array of the four bounding box corners from the south, north, west and east columns."""
    corners = [
        ("NE", "north", "east"),
        ("SE", "south", "east"),
        ("SW", "south", "west"),
        ("NW", "north", "west"),
    ]
    return F.array(
        *[
            F.struct(
                F.lit(corner_no).alias("corner_no"),
                F.lit(corner).alias("corner"),
                F.col(lat_col).alias("latitude"),
                F.col(lon_col).alias("longitude"),
            )
            for corner_no, (corner, lat_col, lon_col) in enumerate(corners, 1)
        ]
    )
