"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each unit vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. A table's bucket id concatenates several such hashes, the last of which may use fewer axes. A query
probes the buckets whose axes have the highest total inner product with the query vector.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from venuelens.session import register_module_by_value

register_module_by_value(__name__)

_ROTATION_STEPS = 3
_VALUES_PER_BATCH = 1 << 20
# A rotation makes dozens of passes over its vectors, so each batch should fit in the CPU cache.
_COMPONENTS_PER_BATCH = 1 << 15


class CrossPolytopeLSH(NamedTuple):
    """LSH with ``tables`` hash tables of 2 ** ``bits`` buckets. The vector dimension ``width`` must be a power of two."""

    width: int
    bits: int
    tables: int
    seed: int

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe), nearest bucket first. Ids are unique across tables."""
        batch_size = max(
            1,
            min(_COMPONENTS_PER_BATCH, _VALUES_PER_BATCH // (2 * probes)) // self.width,
        )
        bucket_batches = []
        for start in range(0, len(vectors), batch_size):
            unit_vectors = _l2_normalize(vectors[start : start + batch_size])
            bucket_batches.append(
                np.stack(
                    [
                        self._nearest(unit_vectors, table, probes)
                        for table in range(self.tables)
                    ],
                    axis=1,
                )
            )
        return np.concatenate(bucket_batches)

    def _nearest(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Find a table's nearest buckets by beam search, which is exact because the hash scores are additive."""
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for projections in self._signed_axes(unit_vectors, table):
            n_axes = projections.shape[1]
            candidate_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_indices = (
                candidate_scores.argmax(axis=1)[:, None]
                if probes == 1
                else _top_n_indices(candidate_scores, probes)
            )
            buckets = (
                np.take_along_axis(buckets, top_indices // n_axes, 1) * n_axes
                + top_indices % n_axes
            )
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
        return buckets

    def _signed_axes(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the inner products with the signed axes of each hash function in a table."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = self.width.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, self.width)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[
                :, : 1 << (min(bits_per_hash, self.bits - bit_offset) - 1)
            ]
            yield np.hstack([projections, -projections])


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row, using width * log2(width) additions per row."""
    n_rows, width = vectors.shape
    columns = np.array(vectors.T, order="C")
    buffer = np.empty_like(columns)
    for level in range(width.bit_length() - 1):
        input_pairs = columns.reshape(-1, 2, n_rows << level)
        output_pairs = buffer.reshape(-1, 2, n_rows << level)
        np.add(input_pairs[:, 0], input_pairs[:, 1], out=output_pairs[:, 0])
        np.subtract(input_pairs[:, 0], input_pairs[:, 1], out=output_pairs[:, 1])
        columns, buffer = buffer, columns
    return columns.T / width**0.5


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's top ``n`` values, highest first, without a full sort. Lower indices win ties."""
    n = min(n, values.shape[1])
    threshold = np.partition(values, -n)[:, [-n]]
    is_above = values > threshold
    is_tied = values == threshold
    is_selected = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= n - is_above.sum(axis=1, keepdims=True))
    )
    order = np.argsort(-values[is_selected].reshape(-1, n), kind="stable")
    return np.take_along_axis(np.nonzero(is_selected)[1].reshape(-1, n), order, 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
