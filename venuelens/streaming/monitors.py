"""Streaming monitors for traffic and model accuracy."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.geo import (
    CLUSTER_PIXELS,
    INITIAL_ZOOM,
    is_within_mercator_bounds,
    pixel_x,
    pixel_y,
)
from venuelens.functions.json import int_at
from venuelens.functions.time import is_late_arrival, truncate_to_hour
from venuelens.operators.json_records import REVIEWS, Export, check_lines, usable_lines
from venuelens.operators.top_lists import DEFAULT_STATE
from venuelens.plans.scoring import standing_model
from venuelens.session import cached, checkpointed
from venuelens.sources.tables import Database
from venuelens.streaming.feeds import (
    DEFAULT_TRIGGER,
    Pace,
    run_export_stream,
    run_stream,
    read_table_stream,
)
from venuelens.streaming.sinks import Sink

_SCORABLE_REVIEWS = Export(
    REVIEWS.dataset,
    ("user_id", "business_id"),
    lambda record: {"stars": int_at(record, "stars")},
)


def ping_density_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count pings and distinct users per hour and map cell in ``ping_density``, excluding pings over an hour late.

    Each ping expands to two marker rows in its cell, one for the ping ID and one for the user ID. Markers are
    deduplicated against ``density_marks``, however late a duplicate arrives, and both counts are sums of the new
    markers. This avoids skew by spreading a hot cell across all tasks.
    """
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    cell_keys = ["hour_start", "cell_x", "cell_y"]
    schema = "hour_start timestamp_ntz, cell_x bigint, cell_y bigint, n_pings bigint, n_users bigint"
    sum_counts = partial(_sum_by_keys, keys=cell_keys, columns=["n_pings", "n_users"])
    density_sink = Sink(out, "ping_density", schema, pace, dated_by="hour_start")
    marker_sink = Sink(
        out, "density_marks", f"{schema}, mark string", pace, dated_by="hour_start"
    )
    markers = (
        read_table_stream(source, "pings", pace)
        .filter(is_within_mercator_bounds() & ~is_late_arrival())
        .select(
            truncate_to_hour("ts").alias("hour_start"),
            F.floor(pixel_x(INITIAL_ZOOM) / CLUSTER_PIXELS).alias("cell_x"),
            F.floor(pixel_y(INITIAL_ZOOM) / CLUSTER_PIXELS).alias("cell_y"),
            F.expr(
                "stack(2, string(ping_id), 1L, 0L, user_id, 0L, 1L) as (mark, n_pings, n_users)"
            ),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        density_sink.merge(
            marker_sink.append(
                marker_sink.unseen(batch, marker_sink.columns), batch_id
            ),
            batch_id,
            cell_keys,
            sum_counts,
        )

    run_stream(markers, process_batch, out, "ping_density", pace)
    return density_sink.read()


def score_error_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track the RMSE of the stored scores against incoming ratings, grouped by the ratings' load date.

    Each rating is logged once in ``rating_errors``; ``daily_score_errors`` holds one row of running totals per day.
    """
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    scores = source.read("stored_scores")
    error_sink = Sink(
        out,
        "rating_errors",
        "load_date date, review_id string, error double",
        pace,
        dated_by="load_date",
    )
    schema = "load_date date, n_ratings bigint, n_matched bigint, squared_error double"
    sum_metrics = partial(
        _sum_by_keys,
        keys=["load_date"],
        columns=["n_ratings", "n_matched", "squared_error"],
    )
    daily_sink = Sink(out, "daily_score_errors", schema, pace)
    ratings = (
        read_table_stream(source, "reviews", pace)
        .filter(F.col("stars").isNotNull())
        .select(
            F.col("loaded_at").cast("date").alias("load_date"),
            "review_id",
            "user_id",
            "business_id",
            "stars",
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        joined = error_sink.unseen(batch, ["load_date", "review_id"]).join(
            scores, ["user_id", "business_id"], "left"
        )
        errors = error_sink.append(
            joined.withColumn(
                "error", (F.col("score") - F.col("stars")).cast("double")
            ),
            batch_id,
        )
        totals = errors.groupBy("load_date").agg(
            F.count("*"), F.count("error"), F.sum(F.col("error") * F.col("error"))
        )
        daily_sink.merge(
            totals.toDF(*daily_sink.columns), batch_id, ["load_date"], sum_metrics
        )

    run_stream(ratings, process_batch, out, "daily_score_errors", pace)
    return (
        daily_sink.read()
        .withColumn("rmse", F.sqrt(F.try_divide("squared_error", "n_matched")))
        .drop("squared_error")
    )


def request_outcomes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each page request's outcome to ``request_outcomes``: 'ok' if servable, else the first failure reason."""
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    schema = "request_id bigint, outcome string, user_name string"
    sink = Sink(out, "request_outcomes", schema, pace, dated_by="requested_at")
    scores_with_state = source.read("stored_scores").join(
        source.read("businesses"), "business_id"
    )
    pages = checkpointed(
        scores_with_state.select(
            "user_id", "state", F.lit(True).alias("has_page")
        ).distinct()
    )
    accounts = checkpointed(
        source.read("users")
        .filter(F.col("user_id") != "")
        .join(pages.drop("state").distinct(), "user_id", "left")
        .select(
            "user_id",
            F.col("name").alias("user_name"),
            F.col("has_page").isNotNull().alias("has_any_page"),
        )
    )
    outcome = (
        F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), "invalid_id")
        .when(F.col("has_any_page").isNull(), "unknown_user")
        .when(~F.col("has_any_page"), "no_recommendations")
        .when(F.col("has_page").isNull(), "empty_state")
        .otherwise("ok")
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        enriched = sink.unseen(requests, ["request_id"]).join(
            accounts, "user_id", "left"
        )
        sink.append(
            enriched.join(pages, ["user_id", "state"], "left").withColumn(
                "outcome", outcome
            ),
            batch_id,
        )

    stream = read_table_stream(source, "page_requests", pace).drop("business_id")
    run_stream(
        stream.fillna({"state": DEFAULT_STATE}),
        process_batch,
        out,
        "request_outcomes",
        pace,
    )
    return sink.read()


def predict_reviews_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each incoming review's predicted rating to ``review_predictions`` to monitor the model on new data.

    Uses the ``model`` saved in ``out_dir``, so a resumed stream scores with the same model. If none exists, one is
    fitted and saved first.
    """
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    model = standing_model(source, out)
    schema = "line_id bigint, user_id string, business_id string, stars int, known boolean, prediction double"
    sink = Sink(out, "review_predictions", schema, pace)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(
            usable_lines(check_lines(lines, _SCORABLE_REVIEWS)).select(
                "line_id", *_SCORABLE_REVIEWS.ids, "stars"
            )
        ) as pairs:
            scored = model.narrowed_to(pairs).predict(pairs, keep_unknown=True)
            sink.append(
                scored.withColumn("known", F.col("prediction").isNotNull()), batch_id
            )

    run_export_stream(source, process_batch, out, "review_predictions", pace)
    return sink.read()


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns])
