"""Rating extraction from reviews, hold-out splits, integer id encoding and baseline predictors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.numbers import deterministic_uniform
from venuelens.operators.joins import deduplicate_rows
from venuelens.operators.running import hash_chunk, with_running_sum
from venuelens.session import checkpointed

KINDS = ("user", "business")
N_SAMPLE_USERS = 10
SPLIT_WEIGHTS = {"train": 6, "validation": 2, "test": 2}


def extract_ratings(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated ``review_id, user_id, business_id, stars`` rows for reviews with non-null stars."""
    rated = reviews.filter(F.col("stars").isNotNull())
    return deduplicate_rows(
        rated.select("review_id", "user_id", "business_id", "stars", *extra_columns)
    )


def average_pair_ratings(ratings: DataFrame) -> DataFrame:
    """Average the stars into one ``rating`` per user and business."""
    return ratings.groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating"))


def assign_random_split(
    seed: int = 0, weights: Mapping[str, float] = SPLIT_WEIGHTS
) -> Column:
    """Assign each rating to a split by hashing its review id, so the result is stable across clusters and reruns."""
    random_value = deterministic_uniform(seed, "review_id") * sum(weights.values())
    split, cumulative_weight = F.lit(None), 0
    for name, weight in weights.items():
        split = F.when(random_value >= cumulative_weight, name).otherwise(split)
        cumulative_weight += weight
    return split


def training_and_test(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fixed hold-out split used to compare predictors: folds 0-5 for training and 8-9 for testing.

    A rating's fold is derived from the MD5 of its review id, so other tools can reproduce the split.
    """
    fold = F.conv(F.substring(F.md5("review_id"), 1, 8), 16, 10).cast("bigint") % 10
    return ratings.filter(fold <= 5), ratings.filter(fold >= 8)


def select_sample_users(reviews: DataFrame, n_users: int = N_SAMPLE_USERS) -> DataFrame:
    """Return the ``n_users`` smallest ids among users with at least one rating."""
    return (
        reviews.filter(F.col("stars").isNotNull())
        .select("user_id")
        .distinct()
        .orderBy("user_id")
        .limit(n_users)
    )


def explode_by_kind(df: DataFrame) -> DataFrame:
    """Explode each row into a user row and a business row, adding ``kind, id`` columns."""
    return df.selectExpr(
        "*", "stack(2, 'user', user_id, 'business', business_id) as (kind, id)"
    )


def select_kind(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Filter a ``kind, id`` table to one kind, and select ``id`` and the given columns prefixed with that kind."""
    prefixed_columns = [
        F.col(name).alias(f"{kind}_{name}") for name in ("id", *columns)
    ]
    return df.filter(F.col("kind") == kind).select(*prefixed_columns)


def index_ids(ids: DataFrame) -> DataFrame:
    """Add ``idx``, a contiguous zero-based index over the distinct ids of each kind.

    The index depends only on the set of ids, and each task processes only a small fraction of them.
    """
    indexed = with_running_sum(ids, "idx", F.lit(1), ["kind"], hash_chunk("id"), ["id"])
    return indexed.withColumn("idx", _cast_index(F.col("idx")))


def index_new_ids(id_mapping: DataFrame, ids: DataFrame) -> DataFrame:
    """Index the distinct ``kind, id`` rows missing from ``id_mapping``, continuing after each kind's max ``idx``."""
    new_ids = checkpointed(ids.join(id_mapping, ["kind", "id"], "left_anti"))
    offsets_by_kind = F.broadcast(
        id_mapping.groupBy("kind").agg((F.max("idx").cast("bigint") + 1).alias("first"))
    )
    indexed = index_ids(new_ids).join(offsets_by_kind, "kind", "left")
    return indexed.withColumn(
        "idx", _cast_index(F.col("idx") + F.zeroifnull("first"))
    ).drop("first")


def encode_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``business_id`` with ``user_idx`` and ``business_idx``."""
    for kind in KINDS:
        df = df.join(select_kind(id_mapping, kind, "idx"), f"{kind}_id").drop(
            f"{kind}_id"
        )
    return df


def decode_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``business_id`` to encoded rows."""
    for kind in KINDS:
        df = df.join(select_kind(id_mapping, kind, "idx"), f"{kind}_idx")
    return df


def with_training_means(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``user_mean``, ``business_mean`` and ``overall_mean`` of the training stars; null where there are none."""
    sums = (
        explode_by_kind(training)
        .groupBy("kind", "id")
        .agg(F.sum("stars").alias("stars"), F.count("*").alias("n"))
    )
    means = checkpointed(sums.withColumn("mean", F.col("stars") / F.col("n")))
    # Join on business first: rows just scored by a model are still partitioned by business.
    for kind in reversed(KINDS):
        df = df.join(select_kind(means, kind, "mean"), f"{kind}_id", "left")
    return df.withColumn(
        "overall_mean", means.agg(F.sum("stars") / F.sum("n")).scalar()
    )


def bias_prediction() -> Column:
    """Predict user mean + business mean - overall mean. A missing mean falls back to the overall mean."""
    return (
        F.coalesce("user_mean", "overall_mean")
        + F.coalesce("business_mean", "overall_mean")
        - F.col("overall_mean")
    )


def _cast_index(index: Column) -> Column:
    return F.coalesce(
        index.try_cast("int"), F.raise_error("more ids than a 32-bit index can number")
    )
