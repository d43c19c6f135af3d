"""Emit notifications when a user's displayed favourite changes.

A new match can only affect later events. Each micro-batch therefore recomputes its users' changes from the day of its
earliest match, starting from the display state at that point, and writes only the differences. Files may arrive in any
order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.time import MINUTE_MICROS, is_late_arrival, epoch_micros
from venuelens.operators.joins import materialise_for_join, join_skewed
from venuelens.operators.proximity import explode_favourites, match_pings_to_user_places
from venuelens.operators.running import with_running_max
from venuelens.schemas import SCHEMAS
from venuelens.session import checkpointed, run_concurrently
from venuelens.sources.tables import Database
from venuelens.streaming.alerts import PING_ORDER, latest_per_user
from venuelens.streaming.feeds import (
    DEFAULT_TRIGGER,
    Pace,
    run_stream,
    read_table_stream,
)
from venuelens.streaming.sinks import Sink

_DISPLAY_SCHEMA = "ping_id bigint, user_id string, ts timestamp_ntz, fav_idx int"


def alert_changes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Notify a user only when the displayed favourite changes, in event-time order regardless of arrival order.

    Each micro-batch writes its changes to ``alert_changes`` immediately. An out-of-order ping may update or retract
    the change that follows it. Pings that arrive more than an hour late are routed to ``late_pings``.
    """
    input_db = Database(spark, data_dir)
    output_db = Database(spark, out_dir)
    favourites = explode_favourites(input_db.read("users"))
    changes_sink = Sink(
        output_db,
        "alert_changes",
        f"{_DISPLAY_SCHEMA}, previous_idx int",
        pace,
        dated_by="ts",
    )
    history_sink = Sink(
        output_db, "shown_favourites", _DISPLAY_SCHEMA, pace, dated_by="ts"
    )
    state_sink = Sink(output_db, "favourites_on_display", _DISPLAY_SCHEMA, pace)
    late_sink = Sink(
        output_db, "late_pings", SCHEMAS["pings"], pace, dated_by="received_at"
    )

    def recompute_changes(new_matches: DataFrame, batch_id: int) -> None:
        first_day = min(map(int, history_sink.days_of(new_matches)), default=None)
        affected_days = {
            day
            for day in history_sink.table.folders()
            if first_day is not None and int(day) >= first_day
        }
        affected_users = materialise_for_join(new_matches.select("user_id").distinct())
        matches, published_df, display_state = (
            df.join(affected_users, "user_id", "left_semi")
            for df in (
                history_sink.read(affected_days),
                changes_sink.read(affected_days),
                state_sink.read(),
            )
        )
        recomputed_df = checkpointed(
            _detect_display_changes(
                matches, _get_initial_displays(published_df, display_state)
            )
        )
        upserts_df = recomputed_df.select(*published_df.columns).subtract(published_df)
        changes_sink.replace(
            upserts_df,
            batch_id,
            ["ping_id"],
            published_df.join(recomputed_df, "ping_id", "left_anti"),
        )

    def process_on_time_pings(pings: DataFrame, batch_id: int) -> None:
        matches_by_ping = match_pings_to_user_places(pings, favourites).groupBy(
            "ping_id", "user_id", "ts"
        )
        new_matches = history_sink.append(
            history_sink.unseen(
                matches_by_ping.agg(F.max("fav_idx").alias("fav_idx")), ["ping_id"]
            ),
            batch_id,
        )
        recompute_changes(new_matches, batch_id)
        state_sink.offer(
            latest_per_user(new_matches, "fav_idx"), batch_id, ["user_id"], PING_ORDER
        )

    def process_batch(pings: DataFrame, batch_id: int) -> None:
        write_late_pings = partial(
            late_sink.append,
            late_sink.unseen(pings.filter(is_late_arrival()), ["ping_id"]),
            batch_id,
        )
        run_concurrently(
            spark,
            partial(process_on_time_pings, pings.filter(~is_late_arrival()), batch_id),
            write_late_pings,
        )

    run_stream(
        read_table_stream(input_db, "pings", pace),
        process_batch,
        output_db,
        "alert_changes",
        pace,
    )
    return changes_sink.read()


def _get_initial_displays(changes: DataFrame, display_state: DataFrame) -> DataFrame:
    """Return the favourite displayed before each user's first change, as ``opening_idx``.

    Falls back to the currently displayed favourite for users with no changes.
    """
    candidates = changes.selectExpr(
        "user_id", "0 as unchanged", *PING_ORDER, "previous_idx"
    )
    candidates = candidates.union(
        display_state.selectExpr("user_id", "1", *PING_ORDER, "fav_idx")
    )
    earliest = F.min(F.struct("unchanged", *PING_ORDER, "previous_idx"))
    return candidates.groupBy("user_id").agg(
        earliest["previous_idx"].alias("opening_idx")
    )


def _detect_display_changes(
    matches: DataFrame, initial_displays: DataFrame
) -> DataFrame:
    """Return the pings that change a user's displayed favourite, with the previous one as ``previous_idx``."""
    # Sort each user's pings in one-minute buckets so that a hot key, such as a shared account, is spread across tasks.
    minute_bucket = F.floor(epoch_micros("ts") / MINUTE_MICROS)
    with_previous_df = with_running_max(
        matches,
        "before",
        F.struct(*PING_ORDER, "fav_idx"),
        ["user_id"],
        minute_bucket,
        PING_ORDER,
    )
    previous_idx = F.coalesce("before.fav_idx", "opening_idx").alias("previous_idx")
    joined_df = join_skewed(
        with_previous_df, initial_displays, "user_id", "left"
    ).select(*matches.columns, previous_idx)
    return joined_df.filter(~F.col("fav_idx").eqNullSafe(F.col("previous_idx")))
