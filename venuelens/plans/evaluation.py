"""Evaluate the rating predictions of the factor model against simple baselines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.numbers import rmse
from venuelens.functions.time import parse_strict_date
from venuelens.operators.factor_model import DEFAULT_SETTINGS, FactorModel, TrainingSet
from venuelens.operators.ratings import (
    bias_prediction,
    extract_ratings,
    training_and_test,
    with_training_means,
)
from venuelens.session import run_concurrently
from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import Database

_RATING_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and predict the held-out ratings whose user and business both appear in it."""
    training, test = _load_holdout_split(spark, data_dir)
    return (
        TrainingSet(training).fit().predict(test).select(*_RATING_COLUMNS, "prediction")
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all held-out ratings from user and business means; ``cold_start`` flags rows missing either mean."""
    training, test = _load_holdout_split(spark, data_dir)
    cold_start = (F.col("user_mean").isNull() | F.col("business_mean").isNull()).alias(
        "cold_start"
    )
    return with_training_means(test, training).select(
        *_RATING_COLUMNS, bias_prediction().alias("prediction"), cold_start
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the factor model and three baselines on the held-out ratings the model can score."""
    training, test = _load_holdout_split(spark, data_dir)
    training_set = TrainingSet(training)
    predictors = {
        "mean_rmse": F.col("overall_mean"),
        "business_rmse": F.col("business_mean"),
        "bias_rmse": bias_prediction(),
        "factor_rmse": F.col("prediction"),
    }
    return with_training_means(
        training_set.fit().predict(test), training_set.ratings
    ).agg(
        F.count("*").alias("n_test"),
        *[rmse(F.col("stars"), pred).alias(name) for name, pred in predictors.items()],
    )


def temporal_backtest(
    spark: SparkSession, data_dir: str, test_from: str = "2024-01-01"
) -> DataFrame:
    """Train on reviews before ``test_from`` and report monthly RMSE on the rest, against a training-mean baseline.

    Reviews without a valid yyyy-MM-dd date are excluded.
    """
    ratings = extract_ratings(Database(spark, data_dir).read("reviews"), "review_date")
    is_training = parse_strict_date(F.col("review_date")) < F.lit(test_from).cast(
        "date"
    )
    training_set = TrainingSet(ratings.filter(is_training))
    predictions = training_set.fit().predict(
        ratings.filter(~is_training), keep_unknown=True
    )
    training_mean = F.when(
        F.col("prediction").isNotNull(),
        training_set.ratings.agg(F.avg("stars")).scalar(),
    )
    return (
        predictions.withColumn("past_mean", training_mean)
        .groupBy(F.substring("review_date", 1, 7).alias("review_month"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.count("prediction").alias("n_scored"),
            rmse(F.col("stars"), F.col("past_mean")).alias("mean_rmse"),
            rmse(F.col("stars"), F.col("prediction")).alias("model_rmse"),
        )
    )


def training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    iteration_counts: Sequence[int] = (1, 2, 5, 10, 15, 20),
) -> DataFrame:
    """Return the training RMSE and regularised objective at each iteration count, from the same initialisation."""
    training_set = TrainingSet(
        extract_ratings(Database(spark, data_dir).read("reviews"))
    )
    ratings = training_set.encoded.selectExpr(
        "user_idx as user_id", "business_idx as business_id", "stars"
    )

    def evaluate_model(model: FactorModel) -> tuple:
        train_rmse = rmse(F.col("stars"), F.col("prediction"))
        objective = F.count("*") * train_rmse * train_rmse + model.penalty().scalar()
        metrics = model.predict(ratings, many=True).agg(
            F.count("*"), train_rmse, objective
        )
        return model.settings.iterations, *metrics.first()

    models = training_set.snapshots(DEFAULT_SETTINGS, iteration_counts, indexed=True)
    points = run_concurrently(
        spark, *[partial(evaluate_model, model) for model in models]
    )
    return create_literal_df(
        spark,
        points,
        "iterations int, n_ratings bigint, train_rmse double, objective double",
    )


def _load_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load training and test ratings. Duplicate reviews share a fold, so each split is deduplicated separately."""
    training, test = training_and_test(Database(spark, data_dir).read("reviews"))
    return extract_ratings(training), extract_ratings(test)
