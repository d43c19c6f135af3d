"""Tests that the factor model jobs match the saved factors and are accurate on held-out ratings.

Ratings in the edge-case tables are random, so accuracy is checked only on the other datasets.
"""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    factor_matrix,
    pandas_ratings,
    root_mean_square,
    rows,
    run_sql,
    write_table,
)
from venuelens.operators import alternation, factor_model
from venuelens.operators.factor_model import Settings, TrainingSet
from venuelens.operators.ratings import extract_ratings, training_and_test
from venuelens.plans import evaluation
from venuelens.plans.common_sql import HOLDOUT
from venuelens.sources.tables import Database

PAIR_COLUMNS = ["user_id", "business_id"]


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(folder, medium) -> bool:
    return folder == medium


def dot_products(
    pairs: pd.DataFrame, user_factors: pd.DataFrame, business_factors: pd.DataFrame
) -> np.ndarray:
    return (
        user_factors.loc[pairs.user_id].to_numpy()
        * business_factors.loc[pairs.business_id].to_numpy()
    ).sum(axis=1)


def assert_user_factors_optimal(
    ratings: pd.DataFrame, user_factors: pd.DataFrame, business_factors: pd.DataFrame
) -> None:
    for user_id, user_ratings in ratings.groupby("user_id"):
        rated_factors = business_factors.loc[user_ratings.business_id].to_numpy()
        normal_matrix = rated_factors.T @ rated_factors + 0.1 * len(
            user_ratings
        ) * np.eye(rated_factors.shape[1])
        optimum = np.linalg.solve(normal_matrix, rated_factors.T @ user_ratings.stars)
        assert user_factors.loc[user_id].to_numpy() == pytest.approx(
            optimum, rel=1e-6, abs=1e-4
        )


def split_train_test(folder) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training ratings and the test ratings whose user and business both appear in the training set."""
    results = [
        run_sql(folder, f"WITH {HOLDOUT} FROM {name}") for name in ("training", "test")
    ]
    training, test = (
        pd.DataFrame(records, columns=columns) for columns, records in results
    )
    return (
        training,
        test[
            test.user_id.isin(training.user_id)
            & test.business_id.isin(training.business_id)
        ],
    )


def neighbour_recall(neighbours: pd.DataFrame, business_factors: pd.DataFrame) -> float:
    assert (
        len(neighbours)
        == len(neighbours.drop_duplicates(["business_id", "neighbour_id"]))
        == 10 * len(business_factors)
    )
    assert (neighbours.business_id != neighbours.neighbour_id).all()
    differences = (
        business_factors.loc[neighbours.business_id].to_numpy()
        - business_factors.loc[neighbours.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours.distance, np.linalg.norm(differences, axis=1), atol=1e-9
    )

    matrix = business_factors.to_numpy()
    kth_distances = [
        np.partition(np.linalg.norm(matrix - vector, axis=1), 10)[10]
        for vector in matrix
    ]
    return (
        neighbours.distance
        <= neighbours.business_id.map(pd.Series(kth_distances, business_factors.index))
        + 1e-9
    ).mean()


def test_hot_keys_and_block_count_do_not_change_model(spark, medium, monkeypatch):
    training, test = split_train_test(medium)
    ratings = training_and_test(
        extract_ratings(Database(spark, medium).read("reviews"))
    )[0]
    expected_vectors = TrainingSet(ratings).fit().vectors
    monkeypatch.setattr(factor_model, "_MOST_BLOCK_RATINGS", 1000)
    monkeypatch.setattr(alternation, "_SYSTEMS_AT_ONCE", 50)
    training_set = TrainingSet(ratings, hot_ratings=30)
    actual_vectors = training_set.fit().vectors
    user_factors = factor_matrix(actual_vectors, "user")
    business_factors = factor_matrix(actual_vectors, "business")

    # Within its block, a hot key has entries only for the hot keys it shares a rating with, one per key.
    n_hot = max((training[key].value_counts() > 30).sum() for key in PAIR_COLUMNS)
    assert (
        training.business_id.value_counts().max() > 500
        and 30 < n_hot < 50
        and training_set.n_blocks > 4
    )
    assert (
        max(np.bincount(block.owner).max() for block in training_set.blocks.collect())
        <= n_hot
    )
    pd.testing.assert_frame_equal(
        user_factors, factor_matrix(expected_vectors, "user"), atol=1e-5
    )
    pd.testing.assert_frame_equal(
        business_factors, factor_matrix(expected_vectors, "business"), atol=1e-5
    )
    assert_user_factors_optimal(training, user_factors, business_factors)
    model_rmse = root_mean_square(
        dot_products(test, user_factors, business_factors) - test.stars
    )
    assert model_rmse < 0.85 * root_mean_square(training.stars.mean() - test.stars)


@pytest.mark.parametrize("rank", [1, 200])
def test_user_factors_are_optimal_for_overdetermined_and_underdetermined_systems(
    spark, small, rank
):
    ratings = pandas_ratings(small)
    assert ratings.groupby("user_id").business_id.nunique().between(1, 199).all()
    vectors = (
        TrainingSet(extract_ratings(Database(spark, small).read("reviews")))
        .fit(Settings(rank, 1))
        .vectors
    )
    assert_user_factors_optimal(
        ratings, factor_matrix(vectors, "user"), factor_matrix(vectors, "business")
    )


def test_batched_fits_match_individual_fits(spark, small):
    training_set = TrainingSet(extract_ratings(Database(spark, small).read("reviews")))
    grid = [Settings(2, 1, 1.0), Settings(5, 2, 0.0), Settings(3, 2, 0.1)]
    first_errors, second_errors = training_set.errors(
        grid,
        training_set.indexed(training_set.ratings.selectExpr("*", "'all' as subset")),
    )
    assert list(first_errors) == grid[:1]
    for settings, errors in (first_errors | second_errors).items():
        predictions = (
            training_set.fit(settings).predict(training_set.ratings).toPandas()
        )
        assert errors == {
            "all": pytest.approx(
                root_mean_square(predictions.prediction - predictions.stars)
            )
        }


def test_holdout_predictions_outperform_mean_baseline(spark, folder, learnable):
    training, test = split_train_test(folder)
    predictions = evaluation.predict_holdout(spark, folder).toPandas()
    assert sorted(predictions.review_id) == sorted(test.review_id)

    global_mean = training.stars.mean()
    user_means, business_means = (
        test[key].map(training.groupby(key).stars.mean()) for key in PAIR_COLUMNS
    )
    baseline_rmses = [
        root_mean_square(baseline - test.stars)
        for baseline in (
            global_mean,
            business_means,
            user_means + business_means - global_mean,
        )
    ]
    model_rmse = root_mean_square(predictions.prediction - predictions.stars)
    assert rows(evaluation.compare_recommenders(spark, folder)) == [
        pytest.approx((len(test), *baseline_rmses, model_rmse), 1e-4)
    ]
    if learnable:
        assert 0.45 < model_rmse / baseline_rmses[0] < 0.85


def test_backtest_reports_each_month_after_cutoff(spark, folder, learnable):
    ratings = pandas_ratings(folder)
    dates = pd.to_datetime(ratings.review_date, format="%Y-%m-%d", errors="coerce")
    ratings = ratings[dates.dt.strftime("%Y-%m-%d") == ratings.review_date]
    training = ratings[ratings.review_date < "2024"]
    test = ratings[ratings.review_date >= "2024"]

    report = rows(evaluation.temporal_backtest(spark, folder))
    for row, (month, month_ratings) in zip(
        report, test.groupby(test.review_date.str[:7]), strict=True
    ):
        scored = month_ratings[
            month_ratings.user_id.isin(training.user_id)
            & month_ratings.business_id.isin(training.business_id)
        ]
        baseline_rmse = root_mean_square(scored.stars - training.stars.mean())
        assert row[:4] == (
            month,
            len(month_ratings),
            len(scored),
            pytest.approx(baseline_rmse),
        )
        if learnable and len(scored) >= 200:
            assert row[4] < 0.85 * baseline_rmse


def test_more_iterations_lower_the_objective(spark, folder, learnable):
    curve = evaluation.training_curve(spark, folder).toPandas()
    ratings = pandas_ratings(folder)
    assert list(curve.iterations) == [1, 2, 5, 10, 15, 20] and set(curve.n_ratings) == {
        len(ratings)
    }
    assert curve.objective.is_monotonic_decreasing
    assert (curve.objective > curve.n_ratings * curve.train_rmse**2).all()
    if learnable:
        assert curve.train_rmse.iloc[-1] < min(
            curve.train_rmse.iloc[0], 0.5 * ratings.stars.std()
        )
