"""Test item similarity against a matrix-based reference, with and without high-volume raters."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    pandas_ratings,
    rows,
    settings,
    get_shuffle_file_sizes,
    write_table,
)
from venuelens.operators.similarity import (
    compute_common_rater_cosines,
    approx_cosines_above_threshold,
)
from venuelens.plans.similarity import (
    approx_similar_businesses,
    item_based_recommendations,
)
from venuelens.session import checkpointed

RATINGS_SCHEMA = "user_id string, business_id string, rating double"


@pytest.fixture(scope="module")
def ratings() -> pd.DataFrame:
    """Generate ratings with a few high-volume users (some tied), many low-volume users and a business always rated 0."""
    rng = random.Random(3)
    rating_counts = [80, 60, 60, 30, 30, 30] + [rng.randint(1, 12) for _ in range(50)]
    records = [
        (
            f"u{user}",
            f"b{business}",
            rng.choice([1.0, 2.5, 4.0, 5.0]) if business else 0.0,
        )
        for user, n_ratings in enumerate(rating_counts)
        for business in rng.sample(range(80), n_ratings)
    ]
    return pd.DataFrame(records, columns=["user_id", "business_id", "rating"])


def exact_cosine_similarities(ratings: pd.DataFrame, min_raters: int) -> pd.Series:
    matrix = ratings.pivot(index="user_id", columns="business_id", values="rating")
    matrix = (
        matrix.loc[:, matrix.count() >= min_raters].fillna(0).rename_axis(columns=None)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=0)
    cosines = (unit_vectors.T @ unit_vectors).stack()
    return cosines[[a < b for a, b in cosines.index]]


def assert_high_recall(
    actual: list[tuple], exact_cosines: pd.Series, threshold: float
) -> None:
    assert (
        len({(a, b) for a, b, _ in actual})
        == len(actual)
        >= 0.97 * (exact_cosines >= threshold).sum()
        > 0
    )
    for a, b, similarity in actual:
        assert (
            similarity == pytest.approx(exact_cosines[a, b]) and similarity >= threshold
        )


@pytest.mark.parametrize(
    ("min_common", "busy_ratings"), [(3, 1000), (3, 8), (2, 40), (1, 20)]
)
def test_cosines_are_exact_regardless_of_high_volume_rater_threshold(
    spark, ratings, min_common, busy_ratings
):
    matrix = ratings.pivot(index="user_id", columns="business_id", values="rating")
    expected = []
    for a, b in itertools.combinations(matrix.columns, 2):
        x, y = matrix[a].to_numpy(), matrix[b].to_numpy()
        x, y = x[~np.isnan(x + y)], y[~np.isnan(x + y)]
        if len(x) >= min_common:
            norm_product = np.linalg.norm(x) * np.linalg.norm(y)
            expected.append(
                (a, b, len(x), float(x @ y / norm_product) if norm_product else None)
            )

    ratings_df = create_df(spark, RATINGS_SCHEMA, ratings.itertuples(index=False))
    assert_same_rows(
        rows(compute_common_rater_cosines(ratings_df, min_common, busy_ratings)),
        expected,
    )


def test_high_volume_raters_do_not_cause_pair_explosion(spark):
    """Generating every pair of businesses rated by these users would produce ten billion rows."""
    high_volume_df = spark.range(200_000).selectExpr(
        "string(id % 2) user_id", "string(id div 2) business_id", "3d rating"
    )
    ratings_df = checkpointed(
        high_volume_df.union(
            create_df(spark, RATINGS_SCHEMA, [("quiet", "7", 1.0), ("quiet", "9", 5.0)])
        )
    )
    assert rows(compute_common_rater_cosines(ratings_df)) == [
        ("7", "9", 3, pytest.approx(23 / np.sqrt(19 * 43)))
    ]


@pytest.mark.parametrize("busy_ratings", [1000, 8])
def test_approx_cosines_have_high_recall_and_no_false_positives(
    spark, ratings, busy_ratings
):
    cosines_df = approx_cosines_above_threshold(
        create_df(spark, RATINGS_SCHEMA, ratings.itertuples(index=False)),
        0.3,
        3,
        busy_ratings=busy_ratings,
    )
    assert_high_recall(rows(cosines_df), exact_cosine_similarities(ratings, 3), 0.3)


def test_approx_similar_businesses_has_high_recall(spark, medium):
    mean_ratings = (
        pandas_ratings(medium)
        .groupby(["user_id", "business_id"])
        .stars.mean()
        .rename("rating")
        .reset_index()
    )
    assert_high_recall(
        rows(approx_similar_businesses(spark, medium)),
        exact_cosine_similarities(mean_ratings, 5),
        0.3,
    )


@pytest.mark.parametrize("busy_ratings", [1000, 8])
def test_popular_business_threshold_does_not_change_cosines(
    spark, monkeypatch, ratings, busy_ratings
):
    ratings_df = checkpointed(
        create_df(spark, RATINGS_SCHEMA, ratings.itertuples(index=False))
    )
    expected = rows(compute_common_rater_cosines(ratings_df))
    monkeypatch.setattr("venuelens.operators.similarity.POPULAR_RATERS", 7)
    assert 10 < (ratings.business_id.value_counts() > 7).sum() < 70
    assert_same_rows(
        rows(compute_common_rater_cosines(ratings_df, busy_ratings=busy_ratings)),
        expected,
    )


def test_pairs_are_not_shuffled_individually(spark):
    id_exprs = (
        "string(id div 200) user_id",
        "string(pmod(xxhash64(id), 4000)) business_id",
    )
    ratings_df = checkpointed(
        spark.range(20_000)
        .selectExpr(*id_exprs)
        .distinct()
        .selectExpr("*", "4d rating")
    )
    existing_files = get_shuffle_file_sizes(spark)
    cosines_df = compute_common_rater_cosines(ratings_df)
    assert cosines_df.collect()
    n_pairs = 100 * 200 * 199 / 2
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        < 3 * n_pairs
    )


def test_recommendations_do_not_shuffle_string_ids_with_each_rating(spark, tmp_path):
    n_ratings, id_bytes = 20_000, 128
    id_exprs = (
        "sha2(string(id % 2000), 512) user_id",
        "sha2(string(pmod(xxhash64(id), 2000)), 512) business_id",
    )
    reviews_df = spark.range(n_ratings).selectExpr(
        "string(id) review_id", *id_exprs, "4 stars"
    )
    reviews_df.write.parquet(f"{tmp_path}/reviews.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recommendations_df = item_based_recommendations(spark, str(tmp_path))
        existing_files = get_shuffle_file_sizes(spark)
        assert recommendations_df.collect()
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        < id_bytes * n_ratings
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_recommendations_handle_nulls_and_duplicate_reviews(
    spark, tmp_path, monkeypatch, hashes_collide
):
    """Null and empty user IDs are valid raters; null business IDs, null stars and duplicate reviews are ignored."""
    if hashes_collide:
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda first_col, *other_cols: F.length(first_col).cast("long"),
        )
    businesses_by_user = {
        "u": ["a", "b", "c", None],
        "v": ["a", "b", "c", None],
        None: ["a", "b", None],
        "": ["b", "c"],
    }
    records = [
        (user, business, 4)
        for user, businesses in businesses_by_user.items()
        for business in businesses
    ]
    records += [("", "a", None), ("w", "a", 5), ("w", "a", 2)]
    reviews = [
        dict(review_id=str(i), user_id=u, business_id=b, stars=stars)
        for i, (u, b, stars) in enumerate(records)
    ]
    recommendations_df = item_based_recommendations(
        spark, write_table(tmp_path, "reviews", reviews + reviews[-1:])
    )
    assert rows(recommendations_df) == [
        (None, "c", 1, 1, 4.0),
        ("", "a", 1, 1, 4.0),
        ("w", "b", 1, 1, 3.5),
    ]


def test_empty_reviews_produce_no_recommendations(spark, tmp_path):
    assert (
        rows(item_based_recommendations(spark, write_table(tmp_path, "reviews", [])))
        == []
    )
