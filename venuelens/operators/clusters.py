"""Map marker clustering in Web Mercator pixel coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.geo import (
    CLUSTER_PIXELS,
    INITIAL_ZOOM,
    is_within_mercator_bounds,
    pixel_x,
    pixel_y,
)
from venuelens.operators.joins import join_skewed
from venuelens.session import checkpointed

_CELL = ["cell_x", "cell_y"]


def cluster_by_grid(
    markers: DataFrame,
    layer_columns: Sequence[str] = (),
    max_zoom: int = 20,
    cell_size: int = CLUSTER_PIXELS,
) -> DataFrame:
    """Return ``n_markers`` and the mean position for every non-empty grid cell, at each zoom from 0 to ``max_zoom``.

    Markers with different values in ``layer_columns`` are clustered separately.
    """
    projected = markers.filter(is_within_mercator_bounds()).withColumns(
        {"x": pixel_x(0), "y": pixel_y(0)}
    )
    zoomed = projected.withColumn(
        "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
    )
    # Doubling is exact in floating point, so the projection is computed once and scaled for each zoom level.
    scale = F.expr("shiftleft(1L, zoom)")
    cell_columns = [
        F.floor(F.col(axis) * scale / cell_size).alias(f"cell_{axis}") for axis in "xy"
    ]
    return zoomed.groupBy(*layer_columns, "zoom", *cell_columns).agg(
        F.count("*").alias("n_markers"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )


def cluster_by_leader(
    markers: DataFrame,
    id_column: str,
    zoom: int = INITIAL_ZOOM,
    radius: int = CLUSTER_PIXELS,
) -> DataFrame:
    """Assign each marker to its nearest leader in range, returning ``leader_id`` and that leader's ``cluster_size``.

    Markers are in range if they are at most ``radius`` pixels apart along both axes. No two leaders are in range of
    each other, and every marker is in range of a leader. A map picks leaders sequentially; this uses four parallel
    passes. A grid cell of width ``radius`` holds at most one leader, and cells two apart cannot conflict, so each pass
    takes one cell of every 2x2 square and promotes the marker with the smallest id that has no leader in range yet.
    """
    projected = markers.filter(is_within_mercator_bounds()).select(
        id_column, pixel_x(zoom).alias("x"), pixel_y(zoom).alias("y")
    )
    points = projected.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / radius) for axis in "xy"}
    )
    dx, dy = (F.col(axis) - F.col(f"leader.{axis}") for axis in "xy")
    in_range = [F.col(name) == F.col(f"near_{name}") for name in _CELL] + [
        F.abs(dx) <= radius,
        F.abs(dy) <= radius,
    ]

    leaders = None
    for pass_index in range(4):
        candidates = points.filter(
            F.pmod("cell_x", F.lit(2)) * 2 + F.pmod("cell_y", F.lit(2)) == pass_index
        )
        if leaders is not None:
            candidates = candidates.join(
                _explode_to_adjacent_cells(leaders), in_range, "left_anti"
            )
        new_leaders = checkpointed(
            candidates.groupBy(*_CELL).agg(
                F.min(F.struct(id_column, "x", "y")).alias("leader")
            )
        )
        leaders = new_leaders if leaders is None else leaders.union(new_leaders)

    nearest_leader = F.min(
        F.struct(dx * dx + dy * dy, F.col("leader")[id_column].alias("id"))
    )["id"]
    members = (
        points.join(_explode_to_adjacent_cells(leaders), in_range)
        .groupBy(id_column)
        .agg(nearest_leader.alias("leader_id"))
    )
    cluster_sizes = members.groupBy("leader_id").agg(F.count("*").alias("cluster_size"))
    return join_skewed(members, cluster_sizes, "leader_id").select(
        id_column, "leader_id", "cluster_size"
    )


def _explode_to_adjacent_cells(leaders: DataFrame) -> DataFrame:
    """Replicate each leader to its own cell and the eight adjacent ones, so a marker joins at most nine leaders."""

    def explode_adjacent(name: str) -> Column:
        return F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))

    return (
        leaders.withColumn("near_cell_x", explode_adjacent("cell_x"))
        .withColumn("near_cell_y", explode_adjacent("cell_y"))
        .drop(*_CELL)
    )
