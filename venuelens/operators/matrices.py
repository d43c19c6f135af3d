"""NumPy helpers for per-tile computations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuelens.session import register_module_by_value

register_module_by_value(__name__)

# Compute scores in batches small enough to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 19
_GROUPS_PER_RANK = 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    batch_size = max(1, _SCORES_PER_BATCH // n_columns)
    return (
        slice(start, min(start + batch_size, n_rows))
        for start in range(0, n_rows, batch_size)
    )


def select_top_k_candidates(
    scores: np.ndarray, k: int, tolerance: float, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores that reach ``min_scores``, within ``tolerance``.

    Some lower scores may be included: the threshold uses the k-th highest of the column groups' maxima, which is much
    cheaper to compute than the exact k-th highest score. Negative infinity is never selected.
    """
    n_rows, n_columns = scores.shape
    n_groups = n_columns // max(1, n_columns // (k * _GROUPS_PER_RANK))
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    kth_index = max(0, n_groups - k)
    thresholds = (
        np.maximum(np.partition(maxima, kth_index, axis=1)[:, kth_index], min_scores)
        - tolerance
    )
    return np.divmod(np.flatnonzero(scores > thresholds[:, None]), n_columns)


def rank_candidates(
    rows: np.ndarray, sort_key: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each row's ``k`` lowest sort keys. Ties keep their input order."""
    order = np.lexsort((sort_key, rows))
    counts = np.bincount(rows)
    ranks = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)
