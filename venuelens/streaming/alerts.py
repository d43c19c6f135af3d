"""Proximity alerts for users who come within a kilometre of a favourite or recommended place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import alert_message
from venuelens.operators.proximity import explode_favourites, match_pings_to_user_places
from venuelens.operators.top_lists import with_business_details
from venuelens.plans.recommendations import build_stored_top_lists
from venuelens.session import checkpointed
from venuelens.sources.tables import Database
from venuelens.streaming.feeds import (
    DEFAULT_TRIGGER,
    Pace,
    run_stream,
    read_table_stream,
)
from venuelens.streaming.sinks import Sink

PING_ORDER = ("ts", "ping_id")


def favourite_alerts(pings: DataFrame, users: DataFrame) -> DataFrame:
    """Join each ping to its user's nearby favourites and add the alert message. ``pings`` may be a stream."""
    return match_pings_to_user_places(pings, explode_favourites(users)).withColumn(
        "message", alert_message("name", "address")
    )


def proximity_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append to ``proximity_alerts`` whenever a user is near a favourite.

    Late pings are processed and duplicate pings are dropped.
    """
    input_db = Database(spark, data_dir)
    output_db = Database(spark, out_dir)
    schema = "ping_id bigint, fav_idx int, user_id string, ts timestamp_ntz, distance_m double, message string"
    sink = Sink(output_db, "proximity_alerts", schema, pace, dated_by="ts")
    users = input_db.read("users")

    def process_batch(pings: DataFrame, batch_id: int) -> None:
        sink.append(
            sink.unseen(
                favourite_alerts(pings, users).select(*sink.columns), ["ping_id"]
            ),
            batch_id,
        )

    run_stream(
        read_table_stream(input_db, "pings", pace).drop("received_at"),
        process_batch,
        output_db,
        "proximity_alerts",
        pace,
    )
    return sink.read()


def latest_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each user's current notification, for the favourite they passed most recently, into ``latest_alerts``.

    If a ping matches several favourites, the last in the user's list is used. A late ping never overwrites a newer one.
    """
    input_db = Database(spark, data_dir)
    output_db = Database(spark, out_dir)
    schema = (
        "user_id string, ping_id bigint, ts timestamp_ntz, fav_idx int, message string"
    )
    sink = Sink(output_db, "latest_alerts", schema, pace)
    users = input_db.read("users")

    def process_batch(pings: DataFrame, batch_id: int) -> None:
        latest_alerts = latest_per_user(
            favourite_alerts(pings, users), "fav_idx", "message"
        )
        sink.offer(latest_alerts, batch_id, ["user_id"], PING_ORDER)

    run_stream(
        read_table_stream(input_db, "pings", pace).drop("received_at"),
        process_batch,
        output_db,
        "latest_alerts",
        pace,
    )
    return sink.read()


def recommendation_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """For each ping, append the top-scoring nearby business in its user's top lists to ``recommendation_alerts``."""
    input_db = Database(spark, data_dir)
    output_db = Database(spark, out_dir)
    schema = (
        "ping_id bigint, user_id string, business_id string, user_pred_rating decimal(10,2), "
        "distance_m double, n_nearby int"
    )
    sink = Sink(output_db, "recommendation_alerts", schema, pace, dated_by="ts")
    recommendations = with_business_details(
        build_stored_top_lists(input_db), input_db.read("businesses")
    )
    places = checkpointed(
        recommendations.select(
            "user_id", "business_id", "score", "latitude", "longitude"
        )
    )
    best_match = F.min(
        F.struct(
            -F.col("score"),
            "business_id",
            F.col("score").alias("user_pred_rating"),
            "distance_m",
        )
    )

    def process_batch(pings: DataFrame, batch_id: int) -> None:
        matches_by_ping = (
            match_pings_to_user_places(pings, places)
            .distinct()
            .groupBy("ping_id", "user_id", "ts")
        )
        alerts = matches_by_ping.agg(
            best_match.alias("best"), F.count("*").cast("int").alias("n_nearby")
        )
        sink.append(sink.unseen(alerts.select("*", "best.*"), ["ping_id"]), batch_id)

    run_stream(
        read_table_stream(input_db, "pings", pace).drop("received_at"),
        process_batch,
        output_db,
        "recommendation_alerts",
        pace,
    )
    return sink.read()


def latest_per_user(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return each user's latest ping in event-time order, breaking ties by the highest values in ``columns``."""
    # Unlike a window, an aggregate still combines on the map side when it directly follows a join on the same key.
    latest = F.max(F.struct(*PING_ORDER, *columns)).alias("latest")
    return alerts.groupBy("user_id").agg(latest).select("user_id", "latest.*")
