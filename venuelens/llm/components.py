"""Distributed connected components for graphs too large for a single machine.

The algorithm alternates two steps, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
task contracts its partition's edges into stars, then each node reattaches its children to its smallest neighbour.
Neither step collects a node's children in one task, so a component may span any fraction of the graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.joins import join_skewed
from venuelens.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

EDGE_SCHEMA = "node long, parent long"

_EDGES_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node and its root, the smallest node in its component. Expects ``EDGE_SCHEMA`` with parent < node."""
    while True:
        stars = checkpointed(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edges, EDGE_SCHEMA)
        )
        neighbours = stars.union(stars.select("parent", "node")).groupBy("node")
        neighbours = neighbours.agg(
            F.min("parent").alias("smallest"), F.max("parent").alias("largest")
        )
        if not neighbours.filter("smallest < node and smallest < largest").count():
            return neighbours.select("node", F.least("node", "smallest").alias("root"))
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = join_skewed(stars, grandparents, "parent", "left").select(
            "node", F.least("parent", "grandparent").alias("parent")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``/``right`` pair and return the updated roots. A root is its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root. ``nodes`` must be sorted."""
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(np.column_stack([batch["node"], batch["parent"]]))
        if sum(map(len, chunk)) >= _EDGES_AT_ONCE:
            yield _contract_to_stars(np.concatenate(chunk))
            # Overlap chunks by one edge so that the parents of a node spanning both chunks stay connected.
            chunk = [chunk[-1][-1:]]
    if chunk:
        yield _contract_to_stars(np.concatenate(chunk))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, indexes = np.unique(edges.ravel(), return_inverse=True)
    return star_edges(
        nodes, union_sets(np.arange(len(nodes)), indexes[::2], indexes[1::2])
    )
