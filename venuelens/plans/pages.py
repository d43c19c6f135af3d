"""Build the data for a user's recommendation page: top lists, markers, chart axes and map views.

Ids and states are matched exactly as literal values, so padded, wrongly cased or malicious input matches nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.geo import bounding_box, is_valid_position
from venuelens.functions.numbers import finite_or_null
from venuelens.functions.text import marker_info, marker_title, format_compact_number
from venuelens.operators.checkins import explode_to_hours, count_businesses_by_state
from venuelens.operators.joins import join_skewed
from venuelens.operators.top_lists import (
    DEFAULT_STATE,
    from_recommendation_rows,
    build_top_lists,
    with_business_details,
)
from venuelens.plans.checkins import published_weeks
from venuelens.plans.recommendations import read_scores, build_stored_top_lists
from venuelens.sources.tables import Database
from venuelens.sources.zones import built_in_zones, read_zones

_DISPLAY_COLUMNS = (
    "name",
    "review_count",
    "state",
    "full_address",
    "is_open",
    "city",
    "stars",
    "latitude",
    "longitude",
)


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's top list for each page request, using the default state if none was requested."""
    db = Database(spark, data_dir)
    state = F.coalesce("state", F.lit(DEFAULT_STATE)).alias("state")
    requests = db.read("page_requests").select("request_id", "user_id", state)
    top_lists = with_business_details(
        _load_requested_lists(db, requests), db.read("businesses")
    )
    return join_skewed(requests.distinct(), top_lists, ["user_id", "state"]).select(
        "request_id", "business_id", "rn", *_DISPLAY_COLUMNS
    )


def serve_checkin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 168 hourly check-in counts, in local time, for each click on a business in the user's top lists."""
    db = Database(spark, data_dir)
    clicks = (
        db.read("page_requests").select("request_id", "user_id", "business_id").dropna()
    )
    matched_clicks = join_skewed(
        clicks.distinct(),
        _load_requested_lists(db, clicks),
        ["user_id", "business_id"],
        "left_semi",
    )
    weekly_checkins = join_skewed(matched_clicks, published_weeks(db), "business_id")
    return explode_to_hours(weekly_checkins.select("request_id", "business_id", "week"))


def export_user_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``user_pages`` as JSON lines: one JSON array of top-list entries per user, sorted by state and rank."""
    fields = {
        name: F.col(name)
        for name in ("business_id", *_DISPLAY_COLUMNS)
        if name != "is_open"
    } | {"open": F.col("is_open")}
    fields |= {
        name: finite_or_null(F.col(name)) for name in ("stars", "latitude", "longitude")
    }
    entry = F.to_json(
        F.struct(*[value.alias(key) for key, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("state", "rn", entry.alias("entry")))
    )["entry"]
    pages = (
        _load_detailed_lists(Database(spark, data_dir))
        .groupBy("user_id", "user_name")
        .agg(
            F.count("*").cast("int").alias("n_businesses"),
            F.concat(F.lit("["), F.array_join(sorted_entries, ","), F.lit("]")).alias(
                "payload"
            ),
        )
    )
    return Database(spark, out_dir).table("user_pages", "json").write(pages)


def export_user_checkins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``user_checkins`` as JSON lines: the available check-in series for each user's recommended businesses.

    ``payload`` is a JSON object mapping each business id to 168 hourly counts in local time, from Sunday at 0:00.
    """
    db = Database(spark, data_dir)
    counts = F.transform("week", lambda count: F.coalesce(count, F.lit(0)))
    # Serialise each series before the join, so it is done once per business rather than once per user.
    json_member = F.btrim(F.to_json(F.create_map("business_id", counts)), F.lit("{}"))
    series = published_weeks(db).select("business_id", json_member.alias("member"))
    sorted_members = F.sort_array(F.collect_list(F.struct("business_id", "member")))[
        "member"
    ]
    pages = (
        join_skewed(build_stored_top_lists(db), series, "business_id")
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("n_businesses"),
            F.concat(F.lit("{"), F.array_join(sorted_members, ","), F.lit("}")).alias(
                "payload"
            ),
        )
    )
    return Database(spark, out_dir).table("user_checkins", "json").write(pages)


def recommendation_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker, with title and info text, for each top-list entry that has valid coordinates."""
    stars = format_compact_number("stars")
    title = marker_title("name", stars).alias("title")
    info = marker_info("name", stars, "full_address").alias("info")
    valid_entries = _load_detailed_lists(Database(spark, data_dir)).filter(
        is_valid_position()
    )
    return valid_entries.select(
        "user_id", "business_id", "state", "latitude", "longitude", title, info
    )


def rating_chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top list's bar chart axes: distinct business names in rank order, and the maximum star rating."""
    names = F.array_distinct(
        F.array_compact(F.sort_array(F.collect_list(F.struct("rn", "name")))["name"])
    )
    return (
        _load_detailed_lists(Database(spark, data_dir))
        .groupBy("user_id", "state")
        .agg(
            F.count("*").cast("int").alias("n_bars"),
            names.alias("names"),
            F.max("stars").alias("max_stars"),
        )
    )


def state_map_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top list's map view: the centre of its state, if known, and the bounding box of its markers."""
    db = Database(spark, data_dir)
    centre_columns = ["centre_latitude", "centre_longitude"]
    return (
        _load_detailed_lists(db)
        .groupBy("user_id", "state")
        .agg(
            F.count_if(is_valid_position()).cast("int").alias("n_markers"),
            *bounding_box()
        )
        .join(read_zones(db), "state", "left")
        .select(
            "user_id",
            "state",
            *centre_columns,
            "n_markers",
            "south",
            "north",
            "west",
            "east"
        )
    )


def default_map_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's business count and the map centre used when ``state_zones`` is absent (null if none)."""
    centre_columns = ["centre_latitude", "centre_longitude"]
    default_centres = built_in_zones(spark).select("state", *centre_columns).dropna()
    combined = count_businesses_by_state(
        Database(spark, data_dir).read("businesses")
    ).unionByName(default_centres, allowMissingColumns=True)
    n_businesses = F.zeroifnull(F.max("n_businesses")).alias("n_businesses")
    return combined.groupBy("state").agg(
        n_businesses, *[F.max(name).alias(name) for name in centre_columns]
    )


def page_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's page status: 'ok', 'no_recommendations' or 'no_checkins'.

    ``n_listed`` counts the user's top-list entries, and ``n_charted`` counts those whose business has check-in data.
    """
    db = Database(spark, data_dir)
    checkin_flags = published_weeks(db).select(
        "business_id", F.lit(True).alias("charted")
    )
    entry_counts = (
        join_skewed(build_stored_top_lists(db), checkin_flags, "business_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_listed"), F.count("charted").alias("n_charted"))
    )
    outcome = F.when(F.col("n_listed") == 0, "no_recommendations").when(
        F.col("n_charted") == 0, "no_checkins"
    )
    all_users = (
        db.read("users")
        .select("user_id")
        .join(entry_counts, "user_id", "left")
        .fillna(0)
    )
    return all_users.withColumn("outcome", outcome.otherwise("ok"))


def _load_detailed_lists(db: Database) -> DataFrame:
    """Load top lists with business details from stored scores, falling back to the published recommendations."""
    if not db.has("stored_scores") and db.has("recommendations"):
        return from_recommendation_rows(db.read("recommendations"))
    return with_business_details(build_stored_top_lists(db), db.read("businesses"))


def _load_requested_lists(db: Database, requests: DataFrame) -> DataFrame:
    """Build top lists for only the users in ``requests``."""
    scores = join_skewed(
        read_scores(db), requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    return build_top_lists(scores, db.read("businesses"), db.read("users"))
