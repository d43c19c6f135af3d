from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import table
from venuelens.llm import nearest, queries
from venuelens.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from venuelens.llm.nearest import SearchPlan, nearest_neighbours, plan_search

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, matrix):
    return table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def measure_recall(result, matrix, k=20):
    """Validate ranks, ordering and scores, then return mean recall@k with every 20th row as a query."""
    neighbours_by_query = defaultdict(list)
    recalls = []
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(matrix), 20))
    for query_id, rows in neighbours_by_query.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        neighbour_ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1)) and len(
            set(neighbour_ids)
        ) == k
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            scores[neighbour_ids], rel=1e-12
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:k], neighbour_ids).mean()
        )
    return np.mean(recalls)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    lsh = CrossPolytopeLSH(width=8, bits=6, tables=3, seed=1)
    probes = lsh.buckets(vectors, 100)
    assert (probes[:, :, :1] == lsh.buckets(1e200 * vectors)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(3 * 64)).all()
    assert (probes[:, :, -1:] == lsh.buckets(-vectors)).all()


@pytest.mark.parametrize("probes", [2, 5, 11])
def test_probe_order_is_deterministic_for_equidistant_buckets(probes):
    vectors = np.eye(16)
    lsh = CrossPolytopeLSH(width=16, bits=5, tables=3, seed=1)
    assert (
        lsh.buckets(vectors, probes) == lsh.buckets(vectors, 32)[:, :, :probes]
    ).all()


def count_reranked_pairs(matrix, k=20) -> int:
    """Rerank ten queries over 100 buckets, validate the top-k lists and count the individually scored pairs."""
    ids = np.arange(len(matrix))
    entries = pa.table({"id": ids, "vector": matrix.tolist(), "bucket": ids % 100})
    query_table = entries[:10].append_column(
        "buckets", pa.array([list(range(100))] * 10)
    )
    with mock.patch.object(np, "vecdot", wraps=np.vecdot) as vecdot_spy:
        reranked = nearest._rerank(query_table, entries, k, matrix.shape[1])
    for query_id, top_k in zip(range(10), reranked["best"].to_pylist(), strict=True):
        scores = np.vecdot(matrix[query_id], matrix)
        expected = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert top_k == [
            {"distance": -scores[vec_id], "id": vec_id} for vec_id in expected
        ]
    return sum(len(call.args[0]) for call in vecdot_spy.call_args_list)


def test_rerank_skips_candidates_outranked_in_later_buckets():
    assert (
        count_reranked_pairs(np.random.default_rng(4).normal(size=(3000, 16)))
        == 10 * 20
    )


def test_full_candidate_buffer_does_not_drop_near_duplicates(monkeypatch):
    monkeypatch.setattr(nearest, "_MOST_WAITING", 500)
    rng = np.random.default_rng(5)
    assert (
        count_reranked_pairs(
            rng.normal(size=16) * (1 + 3e-16 * rng.integers(-2, 3, size=(3000, 16)))
        )
        > 500
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 48))[
        rng.integers(100, size=4000)
    ] + 0.3 * rng.normal(size=(4000, 48))
    vectors = create_vectors_df(spark, matrix)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    plan = plan_search(query_vectors, vectors, sample_queries=50)
    assert plan.probes / 2**plan.hashing.bits < 0.05
    assert (
        measure_recall(nearest_neighbours(query_vectors, vectors, plan=plan), matrix)
        >= 0.93
    )


def test_handles_varying_norms_and_bucket_skew(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_COMPONENTS_PER_TILE", 200 * 32)
    monkeypatch.setattr(nearest, "_LISTS_PER_MERGE", 8)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 20)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = 20 * matrix[0]
    vectors = create_vectors_df(spark, matrix)
    result = nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)
    assert measure_recall(result, matrix) >= 0.95
    assert [
        row.vec_id for row in sorted(result.filter("query_id = 0").collect())
    ] == list(range(3, 63, 3))


def test_query_with_too_few_candidates_falls_back_to_brute_force(spark):
    matrix = np.random.default_rng(2).normal(size=(100, 8))
    vectors = create_vectors_df(spark, matrix)
    sparse_plan = SearchPlan(CrossPolytopeLSH(8, 12, 1, 0), 1, 0.0, 100)
    assert (
        measure_recall(
            nearest_neighbours(
                vectors.filter("vec_id % 20 = 0"), vectors, plan=sparse_plan
            ),
            matrix,
        )
        == 1
    )


def test_ranking_of_duplicates_and_near_ties_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=16) * (1 + 3e-16 * rng.integers(-2, 3, size=(600, 16)))
    matrix[::2] = matrix[0]
    matrix[300::2] *= 1 + 3e-16
    vectors = create_vectors_df(spark, matrix)
    single_bucket_plan = SearchPlan(CrossPolytopeLSH(16, 0, 1, 0), 1, 1.0, 600)
    actual = sorted(
        nearest_neighbours(
            vectors.filter("vec_id % 20 = 0"), vectors, plan=single_bucket_plan
        ).collect()
    )
    expected = []
    for query_id in range(0, 600, 20):
        scores = np.vecdot(matrix[query_id], matrix)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    assert actual == expected


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0] + [9.0] * 3000),
        (1, [-1.0, 0.0]),
    ]
    vectors = table(
        spark,
        [
            *rows,
            (None, [5.0, 5.0]),
            *((20 * i, embedding) for i, embedding in enumerate(invalid_embeddings, 1)),
        ],
        VECTORS_SCHEMA,
    )
    query_vectors = vectors.filter("vec_id % 20 = 0")
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert sorted(nearest_neighbours(query_vectors, vectors).collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert (
        nearest_neighbours(query_vectors, empty_df).collect()
        == nearest_neighbours(empty_df, empty_df).collect()
        == []
    )
    assert nearest_neighbours(empty_df, vectors).collect() == []


def test_handles_float32_edge_cases_and_duplicate_query_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf")],
        [9.0, float("-inf")],
    ]
    schema = "vec_id long, embedding array<float>"
    vectors = table(
        spark,
        [(1, [3.0]), (2, [0.0, 1.0]), (3, [-1.0]), *enumerate(invalid_embeddings, 4)],
        schema,
    )
    query_vectors = table(spark, [(0, [1.0, 0.0, float(i)]) for i in range(6)], schema)
    result = nearest_neighbours(
        query_vectors,
        vectors,
        k=4,
        plan=SearchPlan(CrossPolytopeLSH(4, 0, 1, 0), 1, 1.0, 3),
    )
    assert sorted(result.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]


def test_query_plan_avoids_quadratic_array_scans(spark):
    vectors = create_vectors_df(spark, np.eye(8)).checkpoint()
    result = nearest_neighbours(
        vectors, vectors, plan=SearchPlan(CrossPolytopeLSH(8, 0, 1, 0), 1, 1.0, 8)
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "FlatMapCoGroupsInArrow" in plan
        and "filter(buckets" not in plan
        and "array_distinct" not in plan
    )


def test_probes_are_grouped_by_cell():
    grouped = nearest._split_buckets_by_cell(
        pa.array([[9, 0, 3, 8], [8, 11, 10, 9], [12, 8, 4, 0]]), cell_bits=2
    )
    assert grouped.to_pylist() == [
        [[0, 3], [8, 9]],
        [[8, 9, 10, 11]],
        [[0], [4], [8], [12]],
    ]


def test_embedding_neighbours_query_meets_recall_target(spark, tables):
    embeddings = pq.read_table(tables / "sf0.1/embeddings.parquet").sort_by("vec_id")
    result = queries.embedding_neighbours(spark, str(tables / "sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert measure_recall(result, np.array(embeddings["embedding"].to_pylist())) >= 0.95
