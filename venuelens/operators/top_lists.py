"""Top-scoring businesses per user and state, and the published tables derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import row_id
from venuelens.operators.checkins import repartition_weeks, explode_to_hours
from venuelens.operators.joins import join_skewed
from venuelens.operators.ranking import top_k
from venuelens.operators.tiles import JoinSide, tiled_join

LIST_LENGTH = 20

# The state that a page shows when the request does not specify one.
DEFAULT_STATE = "ON"


def build_top_lists(
    scores: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top scores per user and business state as ``user_id, user_name, state, rn, business_id, score``.

    Scores for unknown users or businesses are dropped, null states form their own group, and ties are broken by
    ascending business id. Only ids and scores are ranked. Users are joined afterwards, when even the heaviest user has
    only a few rows left.
    """
    scores_with_state = scores.select("user_id", "business_id", "score").join(
        businesses.select("business_id", "state"), "business_id"
    )
    ranked = top_k(
        scores_with_state,
        ["user_id", "state"],
        [F.desc("score"), "business_id"],
        length,
    )
    return ranked.join(
        users.select("user_id", F.col("name").alias("user_name")), "user_id"
    )


def with_business_details(top_lists: DataFrame, businesses: DataFrame) -> DataFrame:
    """Enrich top list entries with business attributes."""
    return top_lists.join(businesses.drop("state"), "business_id")


def to_recommendation_rows(top_lists: DataFrame, businesses: DataFrame) -> DataFrame:
    """Convert top list entries to the schema of the published ``recommendations`` table."""
    return with_business_details(top_lists, businesses).select(
        row_id("user_id", "business_id").alias("uid"),
        "user_id",
        F.col("city").alias("business_city"),
        "business_id",
        F.col("full_address").alias("business_full_address"),
        F.col("latitude").alias("business_latitude"),
        F.col("longitude").alias("business_longitude"),
        F.col("name").alias("business_name"),
        F.col("is_open").alias("business_open"),
        F.col("review_count").alias("business_review_count"),
        F.col("stars").alias("business_stars"),
        F.col("state").alias("business_state"),
        "user_name",
        F.col("score").alias("user_pred_rating"),
    )


def with_ranks(recommendations: DataFrame) -> DataFrame:
    """Add ``rn``, the one-based rank of each published row within its user and state."""
    order_by = [F.desc("user_pred_rating"), "business_id"]
    return top_k(recommendations, ["user_id", "business_state"], order_by, LIST_LENGTH)


def from_recommendation_rows(recommendations: DataFrame) -> DataFrame:
    """Invert ``to_recommendation_rows``, returning top list entries with their business attributes."""
    business_columns = [
        name
        for name in recommendations.columns
        if name.startswith("business_") and name != "business_id"
    ]
    renames = {name: name.removeprefix("business_") for name in business_columns} | {
        "business_open": "is_open"
    }
    return (
        with_ranks(recommendations)
        .drop("uid")
        .withColumnsRenamed(renames | {"user_pred_rating": "score"})
    )


def join_delivered_checkins(
    recommendations: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Join stored recommendations to loaded check-in records on ``business_id``, which may be skewed on both sides."""
    records = checkins.select("business_id", "line_id", "day", "hour", "checkin")
    joined = tiled_join(
        JoinSide(recommendations, "user_id", 2048),
        JoinSide(records, "line_id", 2048),
        ["business_id"],
    )
    hourly = joined.select(*recommendations.columns, *records.columns[1:])
    return hourly.withColumn("uid", F.concat_ws("-", "uid", "line_id"))


def join_hourly_checkins(
    recommendations: DataFrame, weekly_checkins: DataFrame
) -> DataFrame:
    """Return 168 hourly rows for each recommendation whose business has weekly check-ins, clustered by user.

    The shuffle and sort run on one row per recommendation; rows are exploded to hours only afterwards.
    """
    joined = join_skewed(
        recommendations, weekly_checkins.select("business_id", "week"), "business_id"
    )
    by_user = repartition_weeks(joined, "user_id").sortWithinPartitions("user_id")
    hourly = explode_to_hours(by_user.select(*recommendations.columns, "week"))
    return hourly.withColumn("uid", F.concat_ws("-", "uid", "day", "hour"))


def diff_top_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return entries whose state or rank differs between two sets of top lists, as 'added', 'removed' or 'moved'."""

    def prefix_columns(top_lists: DataFrame, prefix: str) -> DataFrame:
        return top_lists.selectExpr(
            "user_id", "business_id", f"state as {prefix}_state", f"rn as {prefix}_rn"
        )

    is_unchanged = F.col("old_state").eqNullSafe(F.col("new_state")) & F.col(
        "old_rn"
    ).eqNullSafe(F.col("new_rn"))
    kind = (
        F.when(F.col("old_rn").isNull(), "added")
        .when(F.col("new_rn").isNull(), "removed")
        .otherwise("moved")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), ["user_id", "business_id"], "full")
        .filter(~is_unchanged)
        .select(
            "user_id",
            "business_id",
            kind.alias("change_kind"),
            "old_state",
            "old_rn",
            "new_state",
            "new_rn",
        )
    )
