"""Build and publish recommendations from stored scores.

A *top list* is a user's 20 highest-scoring businesses in one state. Closed and already reviewed businesses are not
filtered out.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.json import string_at
from venuelens.operators.checkins import get_large_states
from venuelens.operators.joins import join_null_safe, prefilter_by_keys
from venuelens.operators.json_records import (
    BUSINESSES,
    Export,
    check_lines,
    latest_versions,
)
from venuelens.operators.merge import upsert
from venuelens.operators.top_lists import (
    join_delivered_checkins,
    diff_top_lists,
    join_hourly_checkins,
    to_recommendation_rows,
    build_top_lists,
)
from venuelens.plans.checkins import published_weeks
from venuelens.plans.loads import load_checkins
from venuelens.session import checkpointed, run_concurrently
from venuelens.sources.exports import read_exports
from venuelens.sources.tables import Database

_BUSINESS_UPDATES = Export(
    BUSINESSES.dataset,
    BUSINESSES.ids,
    lambda record: BUSINESSES.columns(record) | {"state": string_at(record, "state")},
)

# Column statistics cost a comparison per value, and lookups use only the user_id statistics, so disable the rest.
# uid is unique, so skip the dictionary encoding that Parquet would attempt for it in every row group.
_HOURLY_PARQUET_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#user_id": True,
    "parquet.size.statistics.enabled": False,
    "parquet.enable.dictionary#uid": False,
}

_SCORE_DETAILS_SQL = """
SELECT s.user_id, s.business_id, b.city, b.full_address, b.latitude, b.longitude, b.name AS business_name, b.is_open,
       b.review_count, b.stars, b.state, u.name AS user_name, s.score AS user_pred_rating
FROM {stored_scores} s
JOIN {users} u ON u.user_id = s.user_id
JOIN {businesses} b ON b.business_id = s.business_id
"""


def read_scores(data: Database) -> DataFrame:
    """Read ``stored_scores``, falling back to the scoring job's predictions if only those exist."""
    if data.has("stored_scores") or not data.has("user_pred_ratings"):
        return data.read("stored_scores")
    return read_predicted_scores(data)


def read_predicted_scores(out: Database) -> DataFrame:
    return out.read("user_pred_ratings").withColumnRenamed("user_pred_rating", "score")


def build_stored_top_lists(data: Database) -> DataFrame:
    return build_top_lists(
        read_scores(data), data.read("businesses"), data.read("users")
    )


def publish_recommendations(
    top_lists: DataFrame, businesses: DataFrame, out: Database
) -> DataFrame:
    return out.write_for_lookup(
        "recommendations", to_recommendation_rows(top_lists, businesses), "user_id"
    )


def publish_checkins(
    recommendations: DataFrame, weekly_checkins: DataFrame, out: Database
) -> DataFrame:
    rows = join_hourly_checkins(recommendations, weekly_checkins)
    return out.write_for_lookup(
        "recommendations_checkin",
        rows,
        "user_id",
        arranged=True,
        **_HOURLY_PARQUET_OPTIONS
    )


def top_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``recommendations``: each user's top 20 businesses per state, with business and user details."""
    data = Database(spark, data_dir)
    return publish_recommendations(
        build_stored_top_lists(data), data.read("businesses"), Database(spark, out_dir)
    )


def publish_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``recommendations`` from the ``user_pred_ratings`` that the scoring job has written to ``out_dir``."""
    data = Database(spark, data_dir)
    out = Database(spark, out_dir)
    businesses = data.read("businesses")
    return publish_recommendations(
        build_top_lists(read_predicted_scores(out), businesses, data.read("users")),
        businesses,
        out,
    )


def recommendations_checkin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``recommendations``, then ``recommendations_checkin`` with 168 local hourly check-in counts for each one.

    The second table is derived from the first as written, so the two are always consistent. Recommendations whose
    business has no check-ins are dropped from it and are not replaced.
    """
    out = Database(spark, out_dir)
    recommendations, weekly_checkins = run_concurrently(
        spark,
        partial(top_recommendations, spark, data_dir, out.path),
        lambda: checkpointed(published_weeks(Database(spark, data_dir))),
    )
    # Both sides have wide rows, so filter out unmatched join keys before the shuffle.
    recommended_ids = recommendations.select("business_id")
    checkin_business_ids = weekly_checkins.select("business_id")
    return publish_checkins(
        prefilter_by_keys(recommendations, checkin_business_ids),
        prefilter_by_keys(weekly_checkins, recommended_ids),
        out,
    )


def publish_delivered_checkins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the hourly check-in deliveries and join them to the recommendations, without using check-in grids.

    Writes ``checkins`` and ``recommendations``, and their join as ``recommendations_checkin``. Records are not
    deduplicated, days and hours are used as delivered, and the join drops recommendations with no check-in records.
    """
    out = Database(spark, out_dir)
    jobs = top_recommendations, load_checkins
    outputs = run_concurrently(
        spark, *[partial(job, spark, data_dir, out.path) for job in jobs]
    )
    joined = out.write_for_lookup(
        "recommendations_checkin", join_delivered_checkins(*outputs), "user_id"
    )
    recommendation_columns = (
        "business_id",
        "business_name",
        "business_state",
        "user_name",
        "user_pred_rating",
    )
    return joined.select(
        "user_id", "line_id", *recommendation_columns, "day", "hour", "checkin"
    )


def denormalise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored scores to businesses and users, and register ``score_details`` and its three inputs as temp views."""
    data = Database(spark, data_dir)
    inputs = {
        name: data.read(name) for name in ("stored_scores", "businesses", "users")
    }
    details = spark.sql(_SCORE_DETAILS_SQL, **inputs)
    for name, df in {**inputs, "score_details": details}.items():
        df.createOrReplaceTempView(name)
    return details


def refresh_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``recommendations`` for businesses that JSON exports add or move to another state, and return the diff.

    Only users with a score for one of those businesses are re-ranked, and only their rows are written. If ``out_dir``
    has no ``recommendations`` yet, the pre-update lists are published first. An existing ``recommendations_checkin`` is
    kept in sync. The diff is written to ``top_list_changes``. The job is idempotent. Changes are detected by comparing
    against the stored businesses, so run it before ``upsert_businesses`` merges the same exports.
    """
    data = Database(spark, data_dir)
    out = Database(spark, out_dir)
    scores = read_scores(data)
    users = data.read("users")
    old_businesses = data.read("businesses")

    def find_business_updates() -> DataFrame:
        exported = latest_versions(
            check_lines(read_exports(spark, data_dir), _BUSINESS_UPDATES),
            _BUSINESS_UPDATES,
        )
        updates = join_null_safe(
            exported,
            old_businesses.select("business_id", "state"),
            ["business_id", "state"],
            "left_anti",
        )
        return checkpointed(updates)

    def publish_if_missing() -> None:
        if not out.table("recommendations").exists():
            top_recommendations(spark, data_dir, out.path)

    updates, _ = run_concurrently(spark, find_business_updates, publish_if_missing)
    merged_businesses = upsert(old_businesses, updates, "business_id").drop("origin")
    affected_users = checkpointed(
        scores.join(updates, "business_id", "left_semi").select("user_id").distinct()
    )
    affected_scores = scores.join(affected_users, "user_id", "left_semi")
    new_top_lists = checkpointed(
        build_top_lists(affected_scores, merged_businesses, users)
    )

    def apply_changes() -> None:
        recommendations = checkpointed(
            to_recommendation_rows(new_top_lists, merged_businesses)
        )
        out.replace_keys("recommendations", affected_users, recommendations)
        if out.table("recommendations_checkin").exists():
            _refresh_checkins(
                data, out, merged_businesses, affected_users, recommendations
            )

    changes = diff_top_lists(
        build_top_lists(affected_scores, old_businesses, users), new_top_lists
    )
    return run_concurrently(
        spark, partial(out.write, "top_list_changes", changes), apply_changes
    )[0]


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each business is scored, recommended and ranked first, including businesses with zero counts."""
    data = Database(spark, data_dir)
    known_user_scores = data.read("stored_scores").join(
        data.read("users"), "user_id", "left_semi"
    )
    score_counts = known_user_scores.groupBy("business_id").agg(
        F.count("*").alias("n_scored")
    )
    rank_stats = (
        build_stored_top_lists(data)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("rn") == 1).alias("n_first"),
            F.avg("rn").alias("mean_rank"),
        )
    )
    count_columns = [
        F.zeroifnull(name).alias(name) for name in ("n_scored", "n_listed", "n_first")
    ]
    reach = (
        data.read("businesses")
        .join(score_counts, "business_id", "left")
        .join(rank_stats, "business_id", "left")
    )
    return reach.select("business_id", "state", *count_columns, "mean_rank")


def _refresh_checkins(
    data: Database,
    out: Database,
    businesses: DataFrame,
    users: DataFrame,
    recommendations: DataFrame,
) -> None:
    """Refresh check-ins for these users' new ``recommendations``, using the same source as the rest of the table."""
    table_name = "recommendations_checkin"
    if "line_id" in out.read(table_name).columns:
        out.replace_keys(
            table_name,
            users,
            join_delivered_checkins(recommendations, out.read("checkins")),
        )
        return
    weekly_checkins = published_weeks(data, businesses)
    large_states = (
        get_large_states(data.read("businesses"))
        .union(get_large_states(businesses))
        .groupBy("state")
        .count()
    )
    if large_states.filter("count = 1").isEmpty():
        out.replace_keys(
            table_name, users, join_hourly_checkins(recommendations, weekly_checkins)
        )
    else:
        # A state crossing the size threshold also affects users whose lists are unchanged, so rebuild the whole table.
        publish_checkins(out.read("recommendations"), weekly_checkins, out)
