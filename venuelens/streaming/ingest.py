"""Streaming ingestion of JSON exports. Results are independent of arrival order and micro-batch boundaries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.checkins import (
    repartition_weeks,
    explode_to_hours,
    get_large_states,
    to_local_weeks,
)
from venuelens.operators.json_leaves import with_leaves
from venuelens.operators.json_records import (
    CHECKINS,
    REVIEWS,
    VERSION,
    Export,
    check_lines,
    latest_versions,
    problem_lines,
)
from venuelens.session import cached, checkpointed, run_concurrently
from venuelens.sources.tables import Database
from venuelens.sources.zones import read_zones
from venuelens.streaming.feeds import DEFAULT_TRIGGER, Pace, run_export_stream
from venuelens.streaming.sinks import Sink

_VERSION_SCHEMA = "exported_at timestamp_ntz, line_id bigint"


def ingest_reviews_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each review's latest version into ``ingested_reviews``; invalid lines go to its ``_quarantine`` table."""
    schema = (
        "review_id string, user_id string, business_id string, stars int, review_date string, "
        "votes_cool int, votes_funny int, votes_useful int"
    )
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    reviews = _ingest(
        source, out, "ingested_reviews", schema, REVIEWS, lambda df: df, pace
    )
    return reviews.drop("exported_at")


def ingest_checkins_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each business's latest week into ``ingested_checkins``, as 168 hourly rows in local time.

    Only states with a time zone offset and more than 100 businesses are included. All rows of a week share the version
    of their source line, so they are replaced together. Invalid lines go to ``ingested_checkins_quarantine``.
    """
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    businesses = source.read("businesses")
    zones = checkpointed(
        read_zones(source).join(get_large_states(businesses), "state", "left_semi")
    )

    def to_hourly_rows(updates: DataFrame) -> DataFrame:
        return explode_to_hours(
            repartition_weeks(to_local_weeks(updates, businesses, zones))
        )

    schema = "business_id string, day int, hour int, checkin int"
    hourly_checkins = _ingest(
        source, out, "ingested_checkins", schema, CHECKINS, to_hourly_rows, pace
    )
    return hourly_checkins.drop(*VERSION)


def json_columns_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track every JSON path seen in each dataset, and where it first appeared, in ``known_columns``."""
    source = Database(spark, data_dir)
    out = Database(spark, out_dir)
    agg_funcs = {
        "n_lines": F.sum,
        "first_line_id": F.min,
        "first_exported_at": F.min,
        "last_exported_at": F.max,
    }
    schema = (
        "dataset string, path string, n_lines bigint, first_line_id bigint, "
        "first_exported_at timestamp_ntz, last_exported_at timestamp_ntz"
    )

    def aggregate_path_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("dataset", "path").agg(
            *[func(name).alias(name) for name, func in agg_funcs.items()]
        )

    sink = Sink(out, "known_columns", schema, pace)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        paths = with_leaves(lines, with_text=False).withColumn(
            "path", F.explode("leaves.path")
        )
        occurrences = paths.select(
            "dataset", "path", F.lit(1), "line_id", "exported_at", "exported_at"
        )
        sink.merge(
            occurrences.toDF(*sink.columns),
            batch_id,
            ["dataset", "path"],
            aggregate_path_stats,
        )

    run_export_stream(source, process_batch, out, "known_columns", pace)
    return sink.read()


def _ingest(
    source: Database,
    out: Database,
    name: str,
    schema: str,
    export: Export,
    transform: Callable[[DataFrame], DataFrame],
    pace: Pace,
) -> DataFrame:
    """Transform and upsert the latest record per key from each micro-batch, and quarantine invalid lines."""
    sink = Sink(out, name, f"{schema}, {_VERSION_SCHEMA}", pace)
    quarantine_sink = Sink(
        out,
        f"{name}_quarantine",
        f"{_VERSION_SCHEMA}, problem string, line string",
        pace,
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(check_lines(lines, export)) as checked_lines:
            run_concurrently(
                source.spark,
                partial(
                    sink.offer,
                    transform(latest_versions(checked_lines, export)),
                    batch_id,
                    [export.key],
                    VERSION,
                ),
                partial(quarantine_sink.append, problem_lines(checked_lines), batch_id),
            )

    run_export_stream(source, process_batch, out, name, pace)
    return sink.read()
