"""Spatial joins that match points to nearby places."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.geo import (
    EARTH_RADIUS_M,
    NEARBY_RADIUS_M,
    distance_m,
    ecef_coordinates,
    is_valid_position,
)
from venuelens.operators.tiles import JoinSide, tiled_join

_AXES = ("x", "y", "z")
_CELL = [f"_cell_{axis}" for axis in _AXES]

# Prefilters add this margin to the radius so that rounding errors cannot drop a match.
_MARGIN_M = 0.001


def join_within_radius(
    points: DataFrame,
    point_id_col: str,
    places: DataFrame,
    place_id_col: str,
    radius_m: float = NEARBY_RADIUS_M,
    tile_rows: tuple[int, int] = (50_000, 2_000),
) -> DataFrame:
    """Return all point-place pairs strictly less than ``radius_m`` apart, with ``distance_m`` instead of coordinates.

    Uses a 3D grid with cells as wide as the search sphere, so a sphere overlaps at most eight cells. Each place is
    replicated to the cells its sphere may overlap, and each point is assigned to one cell, so an equi-join finds every
    pair exactly once, including at the poles and across the antimeridian. Dense cells are split into tiles of
    ``tile_rows`` points and places.
    """
    padded_radius = radius_m + _MARGIN_M
    cell_size = 2 * padded_radius

    def with_ecef_coordinates(df: DataFrame, side: str) -> DataFrame:
        coordinates = {
            f"_{side}_{axis}": value
            for axis, value in zip(_AXES, ecef_coordinates(), strict=True)
        }
        aliases = {name: f"_{side}_{name}" for name in ("latitude", "longitude")}
        return (
            df.filter(is_valid_position())
            .withColumns(coordinates)
            .withColumnsRenamed(aliases)
        )

    point_cells = with_ecef_coordinates(points, "point")
    place_cells = with_ecef_coordinates(places, "place")
    for axis, cell_col in zip(_AXES, _CELL, strict=True):
        point_cells = point_cells.withColumn(
            cell_col, F.floor(F.col(f"_point_{axis}") / cell_size)
        )
        low, high = (
            F.floor((F.col(f"_place_{axis}") + offset) / cell_size)
            for offset in (-padded_radius, padded_radius)
        )
        place_cells = place_cells.withColumn(cell_col, F.explode(F.sequence(low, high)))

    # Chord length is a lower bound on great-circle distance, and rules out most candidates without trigonometry.
    deltas = [F.col(f"_point_{axis}") - F.col(f"_place_{axis}") for axis in _AXES]
    distance = distance_m(
        "_point_latitude", "_point_longitude", "_place_latitude", "_place_longitude"
    )
    pairs = (
        tiled_join(
            JoinSide(point_cells, point_id_col, tile_rows[0]),
            JoinSide(place_cells, place_id_col, tile_rows[1]),
            _CELL,
        )
        .withColumn(
            "distance_m",
            F.when(
                sum(d * d for d in deltas) < padded_radius * padded_radius, distance
            ),
        )
        .filter(F.col("distance_m") < radius_m)
    )
    return pairs.drop(
        *_CELL,
        *[name for name in pairs.columns if name.startswith(("_point_", "_place_"))],
    )


def explode_favourites(users: DataFrame) -> DataFrame:
    """Explode each user's favourites into one row per entry; ``fav_idx`` is its 0-based index in the list."""
    return users.select(
        "user_id", F.posexplode("favourites").alias("fav_idx", "place")
    ).select(
        "user_id",
        "fav_idx",
        "place.name",
        "place.address",
        "place.latitude",
        "place.longitude",
    )


def match_pings_to_user_places(
    pings: DataFrame, places: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Join each ping to the same user's places strictly less than ``radius_m`` away, and add ``distance_m``.

    Each user has only a few places, so a plain join on ``user_id`` is enough; AQE handles skew from very active users.
    """
    user_places = places.filter(is_valid_position()).withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )
    # The latitude difference alone rules out most places without trigonometry.
    in_lat_band = F.abs(F.col("latitude") - F.col("_latitude")) < math.degrees(
        (radius_m + _MARGIN_M) / EARTH_RADIUS_M
    )
    distance = F.when(
        in_lat_band, distance_m("latitude", "longitude", "_latitude", "_longitude")
    )
    joined_df = (
        pings.filter(is_valid_position())
        .join(user_places, "user_id")
        .withColumn("distance_m", distance)
    )
    return joined_df.filter(F.col("distance_m") < radius_m).drop(
        "latitude", "longitude", "_latitude", "_longitude"
    )
