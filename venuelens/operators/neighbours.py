"""K-nearest-neighbour search over business factor vectors.

The space is partitioned into Voronoi cells around a few pivot businesses. The first pass searches each business's own
cell and uses the distance to its k-th neighbour there as the search radius. The second pass probes only the cells whose
boundary lies within that radius. There may be dozens, so nearby cells are grouped into regions, and each business is
shuffled once per region with the list of cells to probe.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.operators.matrices import (
    to_list_array,
    rank_candidates,
    row_slices,
    select_top_k_candidates,
    to_matrix,
)
from venuelens.operators.ranking import top_k
from venuelens.operators.tiles import JoinSide, tiled_apply
from venuelens.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

# The pivots are broadcast, so their number is capped. Beyond the cap, cells grow and are searched in several tiles.
MAX_PIVOTS = 16_384

_MAX_REGION_CELLS = 64
_NEIGHBOURS_SCHEMA = "business_id string, rn int, neighbour_id string, distance double"
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    vectors: DataFrame, k: int, radius_fraction: float = 1.0, cell_rows: int = 2048
) -> DataFrame:
    """Return ``business_id, rn, neighbour_id, distance`` from ``business_id, factors``. Ties go to the smaller id.

    ``radius_fraction`` scales the radius used to choose which other cells to probe. At 1 the result is exact. Little of
    a high-dimensional ball's volume lies far along any one direction, so lower values are much faster and lose little
    recall.
    """
    n_pivots = min(MAX_PIVOTS, math.ceil(vectors.count() / cell_rows))
    sample = (
        vectors.select("factors")
        .distinct()
        .orderBy(F.xxhash64("factors"))
        .limit(n_pivots)
        .collect()
    )
    sc = vectors.sparkSession.sparkContext
    cells_per_region = min(
        _MAX_REGION_CELLS, max(1, len(sample) // sc.defaultParallelism)
    )
    pivots = sc.broadcast(
        _sort_pivots_by_region(
            np.array([row.factors for row in sample]), cells_per_region
        )
    )

    @F.arrow_udf("int")
    def assign_cell(factors: pa.Array) -> pa.Array:
        return _assign_nearest_cells(to_matrix(factors), pivots.value)

    @F.arrow_udf("array<int>")
    def get_probe_cells(
        factors: pa.Array, cell: pa.Array, radius: pa.Array
    ) -> pa.Array:
        return _find_probe_cells(
            to_matrix(factors),
            cell.to_numpy(),
            radius.to_numpy() * radius_fraction,
            pivots.value,
        )

    assigned_df = checkpointed(vectors.withColumn("cell", assign_cell("factors")))
    # Among businesses with identical vectors, only the smallest k + 1 ids can be selected as neighbours.
    candidates = checkpointed(
        top_k(assigned_df, ["factors"], ["business_id"], k + 1).drop("rn")
    )

    def search(queries: DataFrame, n_cells: int) -> DataFrame:
        def get_region(cell: Column) -> Column:
            return F.floor(cell / n_cells)

        probes = queries.withColumn(
            "region", F.explode(F.array_distinct(F.transform("cells", get_region)))
        )
        probes = probes.withColumn(
            "cells", F.filter("cells", lambda cell: get_region(cell) == F.col("region"))
        )
        region_candidates = candidates.withColumn("region", get_region(F.col("cell")))
        tile_rows = n_cells * cell_rows
        sides = JoinSide(probes.drop("cell"), "business_id", tile_rows), JoinSide(
            region_candidates, "business_id", 4 * tile_rows
        )
        return tiled_apply(
            *sides,
            ["region"],
            lambda left, right: _nearest_in_tile(left, right, k),
            _NEIGHBOURS_SCHEMA,
        )

    same_cell_df = checkpointed(
        search(
            assigned_df.withColumns(
                {"radius": F.lit(math.inf), "cells": F.array("cell")}
            ),
            1,
        )
    )
    radii = (
        same_cell_df.filter(F.col("rn") == k)
        .groupBy("business_id")
        .agg(F.min("distance").alias("radius"))
    )
    with_radius_df = assigned_df.join(radii, "business_id", "left").fillna(
        {"radius": math.inf}
    )
    cross_cell_df = search(
        checkpointed(
            with_radius_df.withColumn(
                "cells", get_probe_cells("factors", "cell", "radius")
            )
        ),
        cells_per_region,
    )
    return top_k(
        same_cell_df.union(cross_cell_df),
        ["business_id"],
        ["distance", "neighbour_id"],
        k,
    )


def _sort_pivots_by_region(pivots: np.ndarray, region_size: int) -> np.ndarray:
    """Order nearby pivots into runs of ``region_size`` by recursively splitting along the highest-variance axis."""
    if len(pivots) <= region_size:
        return pivots
    sorted_pivots = pivots[np.argsort(pivots[:, pivots.var(axis=0).argmax()])]
    split_index = math.ceil(len(pivots) / region_size / 2) * region_size
    return np.vstack(
        [
            _sort_pivots_by_region(half, region_size)
            for half in np.split(sorted_pivots, [split_index])
        ]
    )


def _make_proximity_scorer(targets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scores points against ``targets`` as ``-distance**2 / 2``, up to a constant per point."""
    augmented = np.vstack([targets.T, -(targets * targets).sum(axis=1) / 2])
    return lambda points: np.column_stack([points, np.ones(len(points))]) @ augmented


def _assign_nearest_cells(points: np.ndarray, pivots: np.ndarray) -> pa.Array:
    scorer = _make_proximity_scorer(pivots)
    cells = [
        scorer(points[batch]).argmax(axis=1)
        for batch in row_slices(len(points), len(pivots))
    ]
    return pa.array(np.concatenate(cells), pa.int32())


def _find_probe_cells(
    points: np.ndarray,
    assigned_cells: np.ndarray,
    radii: np.ndarray,
    pivots: np.ndarray,
) -> pa.Array:
    scorer = _make_proximity_scorer(pivots)
    sizes = []
    cells = []
    for batch in row_slices(len(points), len(pivots)):
        own_cell = (np.arange(batch.stop - batch.start), assigned_cells[batch])
        point_scores = scorer(points[batch])
        pivot_scores = scorer(pivots[assigned_cells[batch]])
        pivot_distances = np.sqrt(
            np.maximum(
                2 * (pivot_scores[own_cell][:, None] - pivot_scores),
                _ROUNDING_TOLERANCE,
            )
        )
        boundary_distances = (
            point_scores[own_cell][:, None] - point_scores
        ) / pivot_distances
        probe_mask = boundary_distances <= radii[batch, None] + _ROUNDING_TOLERANCE
        probe_mask[own_cell] = False
        sizes.append(probe_mask.sum(axis=1))
        cells.append(np.nonzero(probe_mask)[1])
    return to_list_array(np.concatenate(cells).astype(np.int32), np.concatenate(sizes))


def _nearest_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (queries.num_rows and candidates.num_rows):
        return pa.table({})
    probe_lists = queries["cells"].combine_chunks()
    candidate_cells = candidates["cell"].to_numpy()
    query_indices = pc.list_parent_indices(probe_lists).to_numpy()
    probe_cells = pc.list_flatten(probe_lists).to_numpy()
    queries = queries.drop_columns("cells").combine_chunks()
    results = [
        _nearest_in_cell(
            queries.take(query_indices[probe_cells == cell]),
            candidates.filter(candidate_cells == cell),
            k,
        )
        for cell in np.intersect1d(probe_cells, candidate_cells)
    ]
    return pa.concat_tables(results) if results else pa.table({})


def _nearest_in_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("business_id")
    points = to_matrix(queries["factors"])
    targets = to_matrix(candidates["factors"])
    radii = queries["radius"].to_numpy()
    self_indices = (
        pc.index_in(queries["business_id"], candidates["business_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    min_scores = ((points * points).sum(axis=1) - radii * radii) / 2
    scorer = _make_proximity_scorer(targets)

    results = []
    for batch in row_slices(len(points), len(targets)):
        rows, columns = select_top_k_candidates(
            scorer(points[batch]), k + 1, _ROUNDING_TOLERANCE, min_scores[batch]
        )
        distances = np.linalg.norm(points[batch][rows] - targets[columns], axis=1)
        not_self = columns != self_indices[batch][rows]
        rows = rows[not_self]
        columns = columns[not_self]
        distances = distances[not_self]
        top_indices, rn = rank_candidates(rows, distances, k)
        results.append(
            (
                rows[top_indices] + batch.start,
                rn,
                columns[top_indices],
                distances[top_indices],
            )
        )

    rows, rn, columns, distances = map(np.concatenate, zip(*results, strict=True))
    ids = queries["business_id"].take(rows)
    neighbour_ids = candidates["business_id"].take(columns)
    return pa.table(
        {
            "business_id": ids,
            "rn": rn,
            "neighbour_id": neighbour_ids,
            "distance": distances,
        }
    )
