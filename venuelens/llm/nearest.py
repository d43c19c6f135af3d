"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Each vector is indexed in one bucket per hash table. The vectors in a query's probed buckets are its candidates, and are
scored exactly. The number of probes is tuned to the data by measuring recall against brute force on a bounded sample
of queries.

Buckets are grouped into cells, and a query is shuffled to a cell only once, however many buckets it probes there. Large
cells are split into tiles, and each tile emits only the top k per query. Identical vectors tie for every query, so
duplicates that cannot win the tie-break are pruned before the shuffle and again within each tile.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.cross_polytope import CrossPolytopeLSH
from venuelens.operators.matrices import to_list_array, row_slices
from venuelens.operators.ranking import top_k
from venuelens.operators.tiles import JoinSide, tiled_apply
from venuelens.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

_ROWS_PER_BUCKET = 32
_MAX_PROBES = 256
_COMPONENTS_PER_TILE = 1 << 21
_LISTS_PER_MERGE = 1024
_RUNS_PER_PLACE = 4
_MOST_WAITING = 1 << 18
_NEIGHBOURS_TYPE = "array<struct<distance double, id long>>"

# Parallel arrays of query index, vector row index and score.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class SearchPlan(NamedTuple):
    """LSH configuration, probes per table, recall measured on the sample, and vector count."""

    hashing: CrossPolytopeLSH
    probes: int
    recall: float
    n_vectors: int


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    plan: SearchPlan | None = None,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's approximate top ``k`` by double-precision inner product.

    Ties go to the smaller id. A query never matches its own id, and falls back to brute force if its buckets contain
    fewer than ``k`` other vectors. If ``plan`` is omitted, ``plan_search`` builds one.

    Rows are skipped if the id or vector is null, or the vector is zero or has a null or non-finite component. Shorter
    vectors are zero-padded. Duplicate rows count once, and queries with the same id share one result list. Other
    columns are ignored. If either input is empty, so is the result.
    """
    plan = plan or plan_search(queries, vectors, k, id_column, vector)
    queries = _filter_valid_vectors(queries, id_column, vector)
    vectors = _filter_valid_vectors(vectors, id_column, vector)
    if vectors.groupBy("id").count().filter("count > 1").count():
        vectors = checkpointed(vectors.distinct())
    neighbours = _search(queries, vectors, k, plan)
    if plan.hashing.bits:
        neighbours = checkpointed(neighbours.filter(F.size("best") == k))
        fallback_queries = checkpointed(queries.join(neighbours, "id", "left_anti"))
        if fallback_queries.count():
            brute_force_plan = plan._replace(
                hashing=plan.hashing._replace(bits=0, tables=1), probes=1
            )
            neighbours = neighbours.union(
                _search(fallback_queries, vectors, k, brute_force_plan)
            )
    ranked = neighbours.select(F.col("id").alias("query_id"), F.posexplode("best"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "0 - col.distance AS score"
    )


def plan_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    target_recall: float = 0.97,
    tables: int = 4,
    sample_queries: int = 256,
    seed: int = 0,
) -> SearchPlan:
    """Choose the finest buckets and fewest probes that reach ``target_recall`` on up to ``sample_queries`` queries.

    Computing the sample's ground truth takes one scan of all vectors. Vectors with no close neighbours or with widely
    varying norms get coarse buckets, which preserves recall at a higher search cost.
    """
    queries = _filter_valid_vectors(queries, id_column, vector)
    vectors = _filter_valid_vectors(vectors, id_column, vector)
    lengths = vectors.selectExpr("1 AS n", "size(vector) AS length").union(
        queries.selectExpr("0", "size(vector)")
    )
    n_vectors, max_length = lengths.selectExpr(
        "zeroifnull(sum(n))", "nvl(max(length), 1)"
    ).first()
    max_bits = round(math.log2(max(1, n_vectors / _ROWS_PER_BUCKET)))
    hashing = CrossPolytopeLSH(
        1 << (max_length - 1).bit_length(), max_bits, tables, seed
    )
    sample = queries.orderBy(F.xxhash64("id", "vector")).limit(sample_queries).toArrow()
    ground_truth = (
        _find_exact_neighbours(sample, vectors, k, hashing.width)
        if max_bits and len(sample)
        else []
    )
    for bits in range(max_bits if len(ground_truth) else 0, 0, -1):
        hashing = hashing._replace(bits=bits)
        probed = hashing.buckets(
            _to_matrix(sample["vector"], hashing.width), _MAX_PROBES
        )[ground_truth["query"].to_numpy()]
        hits = (
            probed == hashing.buckets(_to_matrix(ground_truth["vector"], hashing.width))
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            probe_index = int(np.argmax(recalls >= target_recall))
            plan = SearchPlan(
                hashing, probe_index + 1, float(recalls[probe_index]), n_vectors
            )
            logging.getLogger("venuelens").info("%s", plan)
            return plan
    return SearchPlan(hashing._replace(bits=0, tables=1), 1, 1.0, n_vectors)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return df.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _find_exact_neighbours(
    sample: pa.Table, vectors: DataFrame, k: int, width: int
) -> pa.Table:
    """Return each sampled query's exact top ``k``, with columns query (row index in the sample) and vector."""
    query_matrix = _to_matrix(sample["vector"], width)
    query_ids = sample["id"].to_numpy()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TopKScorer(query_matrix, query_ids, k)
        for batch in batches:
            matrix = _to_matrix(batch["vector"], width)
            ids = batch["id"].to_numpy()
            query, row, score = scorer.best(
                [(np.arange(len(query_matrix)), slice(0, len(ids)))], matrix, ids
            )
            yield batch.take(row).append_column("query", pa.array(query)).append_column(
                "score", pa.array(score)
            )

    scored = vectors.mapInArrow(
        score_batches, f"{vectors.schema.toDDL()}, query long, score double"
    )
    return (
        top_k(scored, ["query"], [F.desc("score"), "id"], k)
        .select("query", "vector")
        .toArrow()
    )


def _search(
    queries: DataFrame, vectors: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    """Return id and best, a sorted list of (negated score, id), per query with a match. Expects distinct ``vectors`` rows."""
    hashing, probes, _, n_vectors = plan
    tile_rows = max(1, _COMPONENTS_PER_TILE // hashing.width)
    # A cell is a contiguous range of buckets that fills about half a tile.
    cell_bits = max(
        0, hashing.bits - math.ceil(math.log2(max(1, 2 * n_vectors / tile_rows)))
    )

    @F.arrow_udf("array<array<long>>")
    def get_probe_buckets(values: pa.Array) -> pa.Array:
        parts = row_slices(len(values), hashing.tables * probes)
        return pa.concat_arrays(
            [
                _split_buckets_by_cell(
                    _hash_to_buckets(values[part], hashing, probes), cell_bits
                )
                for part in parts
            ]
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _prune_duplicate_vectors(batch, k, hashing.width)
            yield batch.append_column(
                "buckets", _hash_to_buckets(batch["vector"], hashing, 1)
            )

    # Hashing twice, once to size the cells and once to fill them, is cheaper than materializing all vectors.
    row_hash = F.xxhash64("id", "vector").alias("row")
    index_df = vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )
    index_df = index_df.select(
        "id", "vector", row_hash, F.explode("buckets").alias("bucket")
    )
    index_df = index_df.withColumn("cell", F.shiftright("bucket", cell_bits))
    probe_df = checkpointed(
        queries.distinct().select(
            "*", row_hash, get_probe_buckets("vector").alias("buckets")
        )
    )
    probe_df = probe_df.withColumn("buckets", F.explode("buckets"))
    neighbours = tiled_apply(
        JoinSide(
            probe_df.withColumn("cell", F.shiftright(F.get("buckets", 0), cell_bits)),
            "row",
            tile_rows,
        ),
        JoinSide(index_df, "row", tile_rows),
        ["cell"],
        lambda left, right: _rerank(left, right, k, hashing.width),
        f"id long, best {_NEIGHBOURS_TYPE}",
    )
    # A query that probes a skewed bucket gets one list per tile, so merge them with a salted two-stage aggregation.
    if (
        n_salts := math.ceil(hashing.tables * n_vectors / tile_rows / _LISTS_PER_MERGE)
    ) > 1:
        neighbours = _merge_top_k(neighbours, k, F.pmod(F.hash("best"), F.lit(n_salts)))
    return _merge_top_k(neighbours, k)


def _merge_top_k(neighbours: DataFrame, k: int, *salt_columns: Column) -> DataFrame:
    """Merge neighbour lists into the top ``k`` distinct entries, grouped by query and any ``salt_columns``."""
    merged = neighbours.groupBy("id", *salt_columns).agg(
        F.sort_array(F.flatten(F.collect_list("best"))).alias("found")
    )
    # Duplicates are adjacent after sorting. array_distinct would compare each struct with all the others.
    distinct = F.filter(
        "found", lambda entry, index: ~entry.eqNullSafe(F.get("found", index - 1))
    )
    return merged.select("id", F.slice(distinct, 1, k).alias("best"))


def _hash_to_buckets(
    vectors: pa.Array, hashing: CrossPolytopeLSH, probes: int
) -> pa.Array:
    buckets = hashing.buckets(_to_matrix(vectors, hashing.width), probes)
    return to_list_array(buckets.ravel(), np.full(len(vectors), buckets[0].size))


def _split_buckets_by_cell(buckets: pa.Array, cell_bits: int) -> pa.Array:
    """Split each bucket list into one sublist per cell. All input lists must have the same length."""
    sorted_buckets = np.sort(
        pc.list_flatten(buckets).to_numpy().reshape(len(buckets), -1)
    )
    is_cell_start = np.diff(sorted_buckets >> cell_bits, prepend=-1) != 0
    sizes = np.diff(np.flatnonzero(is_cell_start), append=sorted_buckets.size)
    return to_list_array(
        to_list_array(sorted_buckets.ravel(), sizes), is_cell_start.sum(axis=1)
    )


def _prune_duplicate_vectors(
    rows: pa.RecordBatch | pa.Table, k: int, width: int
) -> pa.RecordBatch | pa.Table:
    """Keep the ``k + 1`` smallest ids among identical vectors: only ``k`` can rank, and one may be the query itself."""
    values = np.column_stack(
        [_to_matrix(rows["vector"], width), pc.list_value_length(rows["vector"])]
    )
    _, group_ids = np.unique(
        values.view(f"V{values.itemsize * (width + 1)}").ravel(), return_inverse=True
    )
    return rows.take(
        _top_k_indices(group_ids, rows["id"].to_numpy(), np.zeros(len(rows)), k + 1)
    )


def _rerank(queries: pa.Table, entries: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top ``k`` among the entries in its probed buckets within one tile."""
    entries = _prune_duplicate_vectors(entries, k, width).sort_by("bucket")
    matrix = _to_matrix(entries["vector"], width)
    ids = entries["id"].to_numpy()
    buckets, starts, sizes = np.unique(
        entries["bucket"].to_numpy(), return_index=True, return_counts=True
    )
    probed = pc.list_flatten(queries["buckets"]).to_numpy()
    order = np.argsort(probed)
    query_indices, probed = (
        pc.list_parent_indices(queries["buckets"].combine_chunks()).to_numpy()[order],
        probed[order],
    )

    query_ids = queries["id"].to_numpy()
    scorer = _TopKScorer(_to_matrix(queries["vector"], width), query_ids, k)
    blocks = (
        (
            query_indices[slice(*np.searchsorted(probed, [bucket, bucket + 1]))],
            slice(start, start + size),
        )
        for bucket, start, size in zip(buckets, starts, sizes, strict=True)
    )
    query, row, score = scorer.best(blocks, matrix, ids)
    matched_queries, lengths = np.unique(query, return_counts=True)
    pairs = pa.StructArray.from_arrays([0 - score, ids[row]], ["distance", "id"])
    return pa.table(
        {"id": query_ids[matched_queries], "best": to_list_array(pairs, lengths)}
    )


class _TopKScorer:
    """Scores queries against blocks of vectors while tracking lower bounds on each query's top k scores.

    A matrix product selects candidates, with a tolerance for rounding error. That error depends on the block's shape,
    so candidates are rescored pairwise to break ties consistently across tasks. Rescoring is deferred because later
    blocks eliminate most candidates.
    """

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self._queries = queries
        self._ids = ids
        self._k = k
        self._assured = np.full((len(ids), k), -np.inf)
        self._rounding = (
            2
            * queries.shape[1]
            * np.finfo(float).eps
            * np.abs(queries).sum(axis=1, keepdims=True)
        )

    def best(
        self,
        blocks: Iterable[tuple[np.ndarray, slice]],
        vectors: np.ndarray,
        ids: np.ndarray,
    ) -> _Entries:
        """Return up to k top entries per query, by query then descending score. A block is (query indices, vector slice)."""
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        pending = []
        n_pending = 0
        for query_indices, vector_slice in blocks:
            for query, row, upper_bound in self.entries(
                query_indices, vectors[vector_slice], ids[vector_slice]
            ):
                pending.append((query, vector_slice.start + row, upper_bound))
                n_pending += len(query)
                if n_pending > _MOST_WAITING:
                    best = self._admit(pending, best, vectors, ids)
                    n_pending = 0
        return self._admit(pending, best, vectors, ids) if pending else best

    def entries(
        self, query_indices: np.ndarray, vectors: np.ndarray, ids: np.ndarray
    ) -> Iterator[_Entries]:
        """Yield one block's candidates for the given queries, each with an upper bound on its score."""
        k, max_abs = self._k, np.abs(vectors).max()
        run_length = max(1, len(ids) // (k * _RUNS_PER_PLACE))
        for part in row_slices(len(query_indices), len(ids)):
            batch_indices = query_indices[part]
            approx_scores = self._queries[batch_indices] @ vectors.T
            tolerance = self._rounding[batch_indices] * max_abs
            is_self = self._ids[batch_indices, None] == ids
            approx_scores[is_self] = -np.inf
            maxima = (
                approx_scores
                if run_length == 1
                else np.maximum.reduceat(
                    approx_scores, np.arange(0, len(ids), run_length), axis=1
                )
            )
            merged_bounds = np.hstack(
                [self._assured[batch_indices], np.fmax(maxima - tolerance, -np.inf)]
            )
            self._assured[batch_indices] = lower_bounds = np.partition(
                merged_bounds, -k
            )[:, -k:]
            query, row = np.divmod(
                np.flatnonzero(
                    ~(is_self | (approx_scores < lower_bounds[:, :1] - tolerance))
                ),
                len(ids),
            )
            yield batch_indices[query], row, approx_scores[query, row] + tolerance[
                query, 0
            ]

    def _admit(
        self,
        pending: list[_Entries],
        best: _Entries,
        vectors: np.ndarray,
        ids: np.ndarray,
    ) -> _Entries:
        """Drain ``pending``, rescore the candidates that can still reach the top k, and merge them with ``best``."""
        query, row, upper_bound = map(np.concatenate, zip(*pending, strict=True))
        pending.clear()
        is_candidate = ~(upper_bound < self._assured[query, 0])
        query = query[is_candidate]
        row = row[is_candidate]
        scores = np.empty(is_candidate.sum())
        for pairs in row_slices(len(row), vectors.shape[1]):
            scores[pairs] = np.vecdot(self._queries[query[pairs]], vectors[row[pairs]])
        query, row, scores = map(
            np.concatenate, zip(best, (query, row, scores), strict=True)
        )
        top_indices = _top_k_indices(query, ids[row], scores, self._k)
        return query[top_indices], row[top_indices], scores[top_indices]


def _top_k_indices(
    query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` entries, ordered by query then descending score."""
    order = np.lexsort((ids, -score, query))
    return order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        np.asarray(pc.list_flatten(vectors))
    )
    return matrix
