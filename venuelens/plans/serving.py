"""Serve page requests from the published tables without re-ranking."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.week import week_from_cells
from venuelens.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    join_skewed,
    bitmap_semi_join,
)
from venuelens.operators.top_lists import DEFAULT_STATE
from venuelens.plans.recommendations import recommendations_checkin
from venuelens.session import checkpointed, run_concurrently, get_task_count
from venuelens.sources.tables import Database

_PUBLISHED_TABLES = ("recommendations", "recommendations_checkin")
_CLICK_KEYS = ["user_id", "business_id"]
_WEEKS_PER_TASK = 4096


def serve_published_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both recommendation tables, then serve every page request from them with ``serve_pages``."""
    site = Database(spark, out_dir)
    recommendations_checkin(spark, data_dir, site.path)
    return serve_pages(spark, data_dir, site.path)


def serve_pages(spark: SparkSession, data_dir: str, site_dir: str) -> DataFrame:
    """Serve page requests from the two tables published in ``site_dir``, reading only the requesting users' buckets.

    ``outcome`` is the first match among 'invalid_id', 'unknown_user', 'no_recommendations', 'no_checkins' and 'ok'.
    The page columns are populated only for 'ok': the user's name, the top list for the requested or default state in
    rank order, and, if the clicked business is on any of the user's lists and has check-ins, its 168 local hourly
    counts starting on Sunday at 0:00.
    """
    data = Database(spark, data_dir)
    site = Database(spark, site_dir)
    requests = (
        data.read("page_requests").drop("requested_at").fillna({"state": DEFAULT_STATE})
    )
    accounts = data.read("users").select("user_id", "name", F.lit(True).alias("known"))
    request_users = checkpointed(
        requests.select("user_id").distinct().join(accounts, "user_id")
    )
    user_ids = broadcast_if_small(
        request_users.select("user_id"), request_users.count()
    )
    recommendations, hours = run_concurrently(
        spark, *[partial(site.look_up, name, user_ids) for name in _PUBLISHED_TABLES]
    )

    # Users have one top list per state, so aggregate only the requested (user, state) pairs.
    requested = prefilter_by_keys(
        recommendations.withColumnRenamed("business_state", "state"),
        requests.select("user_id", "state"),
    )
    ranked_ids = F.sort_array(
        F.collect_list(F.struct(-F.col("user_pred_rating"), "business_id"))
    )["business_id"]
    top_lists = (
        requested.join(user_ids, "user_id", "left_semi")
        .groupBy("user_id", "state")
        .agg(ranked_ids.alias("business_ids"))
    )
    for flag, df in {"listed": recommendations, "charted": hours}.items():
        request_users = request_users.join(
            df.select("user_id", F.lit(True).alias(flag)).distinct(), "user_id", "left"
        )
    responses = join_skewed(requests.distinct(), request_users, "user_id", "left")
    responses = join_skewed(
        responses, _get_clicked_weeks(hours, requests), _CLICK_KEYS, "left"
    )
    # Top lists make up most of the response size, so join them last to avoid shuffling a copy per request.
    responses = join_skewed(responses, top_lists, ["user_id", "state"], "left")

    outcome = (
        F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), "invalid_id")
        .when(F.isnull("known"), "unknown_user")
        .when(F.isnull("listed"), "no_recommendations")
        .when(F.isnull("charted"), "no_checkins")
        .otherwise("ok")
    )
    business_ids = F.coalesce("business_ids", F.array())
    page_fields = {
        "user_name": F.col("name"),
        "business_ids": business_ids,
        "checkins": F.col("week"),
    }
    page_columns = [
        F.when(outcome == "ok", value).alias(name)
        for name, value in page_fields.items()
    ]
    return responses.select("request_id", outcome.alias("outcome"), *page_columns)


def _get_clicked_weeks(hours: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a weekly check-in array per clicked (user, business), summing duplicate hours and zero-filling gaps."""
    clicks = checkpointed(requests.select(*_CLICK_KEYS).dropna().distinct())
    # Hourly rows compress so well that adaptive query execution would coalesce far too many into one partition.
    n_tasks = max(get_task_count(hours.sparkSession), clicks.count() // _WEEKS_PER_TASK)
    cells = bitmap_semi_join(hours, clicks, n_tasks).withColumn(
        "cell", F.concat_ws("-", "hour", "day")
    )
    cells = cells.groupBy(*_CLICK_KEYS, "cell").agg(F.sum("checkin").alias("n"))
    counts = F.map_from_entries(
        F.collect_list(F.struct("cell", F.col("n").try_cast("int")))
    )
    return cells.groupBy(*_CLICK_KEYS).agg(week_from_cells(counts).alias("week"))
