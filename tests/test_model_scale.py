"""Tests for disk and memory usage during factor model training and prediction."""

import json
import re
import tracemalloc
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    factor_matrix,
    rows,
    settings,
    get_shuffle_file_sizes,
    write_table,
)
from venuelens.operators import alternation, factor_model
from venuelens.operators.factor_model import Settings, TrainingSet
from venuelens.operators.ratings import (
    extract_ratings,
    training_and_test,
    with_training_means,
)
from venuelens.plans import evaluation
from venuelens.session import checkpointed
from venuelens.streaming.monitors import predict_reviews_stream


def random_ratings(spark, n_rows: int, n_ids: int):
    id_exprs = [
        f"string(pmod(xxhash64(id, '{kind}'), {n_ids})) as {kind}_id"
        for kind in ("user", "business")
    ]
    return checkpointed(
        spark.range(n_rows).selectExpr(*id_exprs, "int(id % 5 + 1) as stars")
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and runtime Bloom filters so that joins shuffle as they would on large tables."""
    monkeypatch.setattr("venuelens.operators.joins.BROADCAST_ROWS", -1)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


def test_grid_search_cleans_up_shuffle_files(spark, no_broadcasts):
    training_set = TrainingSet(random_ratings(spark, 500, 40), side_by_side=2)
    held_out = checkpointed(
        training_set.indexed(training_set.ratings.withColumn("subset", F.lit("all")))
    )
    initial_files = get_shuffle_file_sizes(spark)
    for errors in training_set.errors([Settings(2, 1), Settings(3, 2)], held_out):
        assert errors and get_shuffle_file_sizes(spark).keys() <= initial_files.keys()


def test_block_chunking_does_not_change_model(spark, monkeypatch):
    ratings = random_ratings(spark, 2000, 100)
    expected_vectors = TrainingSet(ratings).fit(Settings(4, 2)).vectors
    monkeypatch.setattr(factor_model, "_MOST_BLOCK_RATINGS", 1000)
    monkeypatch.setattr(factor_model, "_PIECE_RATINGS", 200)
    training_set = TrainingSet(ratings, hot_ratings=24)
    assert (training_set.n_blocks, training_set.blocks.count()) == (2, 20)
    actual_vectors = training_set.fit(Settings(4, 2)).vectors
    for kind in ("user", "business"):
        pd.testing.assert_frame_equal(
            factor_matrix(actual_vectors, kind),
            factor_matrix(expected_vectors, kind),
            atol=1e-6,
        )


def shuffle_bytes_since(spark, initial_files: dict[str, int]) -> int:
    return sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in initial_files
    )


def test_fit_cleans_up_shuffle_files(spark, no_broadcasts):
    ratings = random_ratings(spark, 5000, 1000).distinct()
    initial_files = get_shuffle_file_sizes(spark)
    model = TrainingSet(ratings).fit(Settings(2, 1))
    assert shuffle_bytes_since(spark, initial_files) < 2000
    assert model.vectors.count() == model.size


def test_normal_equations_for_hot_key_use_bounded_memory():
    rng, n_ratings = np.random.default_rng(0), 300_000
    vectors = rng.normal(size=(1000, 12)).astype(np.float32)
    source_idx = rng.integers(1000, size=n_ratings)
    weights = np.ones(n_ratings, np.int64)
    stars = rng.uniform(1, 5, n_ratings)
    tracemalloc.start()
    try:
        [equations] = alternation._build_normal_equations(
            np.array([0, n_ratings]), vectors, source_idx, weights, stars
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    fixed_factors = vectors[source_idx].astype(float)
    np.testing.assert_allclose(
        equations, fixed_factors.T @ np.column_stack([fixed_factors, stars])
    )
    assert peak_bytes < 4 << 20


def test_duplicate_pairs_are_not_shuffled_by_string_ids(spark):
    with mock.patch.object(factor_model, "rating_blocks") as mock_rating_blocks:
        TrainingSet(random_ratings(spark, 500, 5))
    pairs = mock_rating_blocks.call_args.args[0]
    weights = [pair.weight for pair in pairs.collect()]
    assert (len(weights), sum(weights)) == (25, 500)
    assert not re.search(
        r"hashpartitioning\(user_id#\d+, business_id",
        pairs._jdf.queryExecution().toString(),
    )


def test_ids_with_hash_collisions_get_distinct_indexes(spark):
    ratings = random_ratings(spark, 500, 5)
    with mock.patch.object(
        F, "xxhash64", lambda column: F.length(column).cast("bigint")
    ):
        encoded = TrainingSet(ratings).encoded
    assert (
        encoded.count(),
        encoded.select("user_idx", "business_idx").distinct().count(),
    ) == (500, 25)


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_bulk_prediction_shuffles_pairs_once_without_vectors(spark, keep_unknown):
    model = TrainingSet(random_ratings(spark, 300, 20)).fit(Settings(3, 1))
    pairs = random_ratings(spark, 900, 25)
    predictions = model.predict(pairs, keep_unknown, many=True)
    columns = [*pairs.columns, "prediction"]
    assert rows(predictions, *columns) == rows(
        model.predict(pairs, keep_unknown), *columns
    )
    assert (
        predictions._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 3
    )


def test_long_tail_ids_are_split_into_small_chunks(spark):
    long_tail_ratings = spark.range(30_000).selectExpr(
        "string(id) user_id", "string(id) business_id", "3 stars"
    )
    chunk_sizes = [
        size
        for (size,) in rows(
            TrainingSet(long_tail_ratings, side_by_side=9).blocks.select(
                F.size("owner")
            )
        )
    ]
    assert chunk_sizes == [10_000] * 6


def test_rating_blocks_shuffles_few_bytes_per_pair(spark, monkeypatch):
    with mock.patch.object(factor_model, "rating_blocks") as mock_rating_blocks:
        TrainingSet(random_ratings(spark, 50_000, 5000))
    pairs, *layout_args = mock_rating_blocks.call_args.args
    pairs = checkpointed(pairs)
    initial_files = get_shuffle_file_sizes(spark)
    monkeypatch.setattr(alternation, "settled", checkpointed)
    monkeypatch.setattr(alternation, "_PAIRS_AT_ONCE", 15_000)
    blocks = alternation.rating_blocks(pairs, *layout_args)
    assert shuffle_bytes_since(spark, initial_files) < 12 * pairs.count()
    assert blocks.agg(F.sum(F.size("owner"))).first()[0] == 2 * pairs.count()


def random_reviews(spark, n_rows: int, n_ids: int):
    """Generate reviews with high-entropy ids that compress as poorly as real ones."""
    id_exprs = [
        f"md5(string(pmod(xxhash64(id, '{kind}'), {n_ids}))) as {kind}_id"
        for kind in ("user", "business")
    ]
    return checkpointed(
        spark.range(n_rows).selectExpr(
            "md5(string(id)) as review_id", *id_exprs, "int(id % 5 + 1) as stars"
        )
    )


def test_deduplication_does_not_shuffle_unique_reviews(spark):
    reviews = random_reviews(spark, 20_000, 5000)
    initial_files = get_shuffle_file_sizes(spark)
    ratings = extract_ratings(reviews.union(reviews.where("review_id like '00%'")))
    assert rows(ratings) == rows(reviews)
    assert shuffle_bytes_since(spark, initial_files) < 20 * 20_000


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_drops_only_exact_duplicates_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("venuelens.operators.joins._BITMAP_WORDS", words)
    reviews = random_reviews(spark, 300, 20)
    # Spark's hash functions skip nulls, so the rows of these two DataFrames have colliding hashes.
    null_user_reviews = reviews.selectExpr("review_id", "null", "user_id", "stars")
    null_business_reviews = reviews.selectExpr("review_id", "user_id", "null", "stars")
    distinct_reviews = reviews.union(null_user_reviews).union(null_business_reviews)
    assert rows(
        extract_ratings(distinct_reviews.union(distinct_reviews.where("stars = 1")))
    ) == rows(distinct_reviews)


def measure_shuffle_bytes(spark, action) -> tuple:
    """Run an action and return its result and shuffle write bytes, even if the shuffle files have been deleted."""
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    spark.range(1).count()
    previous_stage_id = list_stages().head().stageId()
    result = action()
    stages_newest_first = list_stages().iterator()
    total_bytes = 0
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > previous_stage_id
    ):
        total_bytes += stage.shuffleWriteBytes()
    return result, total_bytes


def test_duplicate_pairs_are_aggregated_without_extra_shuffle(spark, no_broadcasts):
    with mock.patch.object(factor_model, "rating_blocks") as mock_rating_blocks:
        TrainingSet(random_ratings(spark, 500, 5))
    pairs = mock_rating_blocks.call_args.args[0]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        str(pairs._jdf.queryExecution().executedPlan()),
    )
    assert shuffle_keys and not any("," in keys for keys in shuffle_keys)
    assert rows(pairs.agg(F.count("*"), F.sum("weight"), F.sum("stars"))) == [
        (25, 500, 1500)
    ]


def test_business_means_join_reuses_partitioning_of_scored_ratings(
    spark, no_broadcasts
):
    ratings = random_ratings(spark, 300, 20)
    scored = with_training_means(
        TrainingSet(ratings).fit(Settings(2, 1)).predict(ratings), ratings
    )
    plan = str(scored._jdf.queryExecution().executedPlan())
    # Expect one shuffle each for the ratings, the business vectors and the business means.
    assert plan.count("Exchange hashpartitioning(business_id") == 3
    assert scored.dropna().count() == 300


def test_holdout_split_shuffles_only_hashes_of_selected_folds(spark, tmp_path):
    reviews = random_reviews(spark, 20_000, 5000)
    reviews.union(reviews.where("review_id like '00%'")).write.parquet(
        str(tmp_path / "reviews.parquet")
    )
    splits, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: list(map(rows, evaluation._load_holdout_split(spark, tmp_path)))
    )
    assert splits == list(map(rows, training_and_test(reviews)))
    assert shuffle_bytes < 16 * 20_000
