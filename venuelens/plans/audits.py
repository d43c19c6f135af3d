"""Data quality audits of the tables and stored scores. States are matched exactly, and null is its own group."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.checkins import count_businesses_by_state
from venuelens.operators.joins import join_null_safe
from venuelens.operators.links import count_id_usage, summarise_links
from venuelens.operators.ratings import average_pair_ratings, extract_ratings
from venuelens.plans.recommendations import build_stored_top_lists
from venuelens.session import checkpointed
from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import Database

# The table referenced by each foreign key, and the columns that identify a row in each referencing table.
_REFERENCED_TABLES = {"user_id": "users", "business_id": "businesses"}
_SOURCE_COLUMNS = {
    "reviews": ("review_id", "user_id", "business_id"),
    "stored_scores": ("user_id", "business_id"),
    "checkin_grids": ("business_id",),
}

LIKED_STARS = 4


def check_table_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the orphan rows per foreign key, which an inner join would silently drop, and write their ``orphan_ids``.

    ``n_unused`` counts the reverse: users or businesses that no row references.
    """
    db = Database(spark, data_dir)
    usage_by_link = {}
    for source, columns in _SOURCE_COLUMNS.items():
        row_counts = db.read(source).groupBy(*columns).count()
        for key in filter(_REFERENCED_TABLES.get, columns):
            usage_by_link[f"{source}.{key}"] = count_id_usage(
                row_counts, db.read(_REFERENCED_TABLES[key]), key
            )
    labelled = [
        usage.withColumn("link", F.lit(link)) for link, usage in usage_by_link.items()
    ]
    usage = checkpointed(reduce(DataFrame.union, labelled))

    Database(spark, out_dir).write(
        "orphan_ids", usage.filter(~F.col("known")).select("link", "id", "n_rows")
    )
    all_links = create_literal_df(
        spark, [(link,) for link in usage_by_link], "link string"
    )
    return all_links.join(summarise_links(usage), "link", "left").fillna(0)


def stored_score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and MAE of the stored scores against actual ratings, overall and per state."""
    db = Database(spark, data_dir)
    matched = extract_ratings(db.read("reviews")).join(
        db.read("stored_scores"), ["user_id", "business_id"]
    )
    error = (F.col("score") - F.col("stars")).cast("double")
    aggregates = {
        "n": F.count("*"),
        "squared": F.sum(error * error),
        "absolute": F.sum(F.abs(error)),
    }
    by_state = checkpointed(
        matched.join(
            db.read("businesses").select("business_id", "state"), "business_id", "left"
        )
        .groupBy(F.lit("state").alias("level"), "state")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    overall = by_state.agg(
        F.lit("all"), F.lit(None), *[F.sum(name) for name in aggregates]
    )
    return by_state.union(overall).select(
        "level",
        "state",
        F.zeroifnull("n").alias("n_matched"),
        F.sqrt(F.col("squared") / F.col("n")).alias("rmse"),
        (F.col("absolute") / F.col("n")).alias("mean_abs_error"),
    )


def top_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each state's top lists by business coverage and by the share of rated entries that users liked."""
    db = Database(spark, data_dir)
    top_lists = checkpointed(
        build_stored_top_lists(db).select("user_id", "business_id", "state", "rn")
    )
    matched_ratings = extract_ratings(db.read("reviews")).join(
        top_lists, ["user_id", "business_id"], "left_semi"
    )
    metrics = (
        top_lists.join(
            average_pair_ratings(matched_ratings), ["user_id", "business_id"], "left"
        )
        .groupBy("state")
        .agg(
            F.count_if(F.col("rn") == 1).alias("n_lists"),
            F.count("*").alias("n_entries"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("mean_rating"),
            F.avg((F.col("rating") >= LIKED_STARS).cast("int")).alias("liked_share"),
        )
    )
    business_counts = count_businesses_by_state(db.read("businesses")).toDF(
        "state", "state_size"
    )
    coverage = (F.col("n_businesses") / F.col("state_size")).alias("coverage")
    return join_null_safe(metrics, business_counts, ["state"]).select(
        "state",
        "n_lists",
        "n_entries",
        "n_businesses",
        coverage,
        "n_rated",
        "mean_rating",
        "liked_share",
    )


def approx_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's distinct users, businesses and rated pairs with mergeable sketches (about 1% error)."""

    def estimate_distinct(*columns: str) -> Column:
        # A theta sketch keeps the smallest hashes, so its estimate depends only on the set of values.
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 14))

    db = Database(spark, data_dir)
    rated = db.read("reviews").filter(F.col("stars").isNotNull())
    return (
        rated.join(db.read("businesses").select("business_id", "state"), "business_id")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("user_id").alias("n_users"),
            estimate_distinct("business_id").alias("n_businesses"),
            estimate_distinct("user_id", "business_id").alias("n_pairs"),
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each state's stored scores: exact counts outside 1-5 stars, and three quantiles (0.1% rank error)."""
    db = Database(spark, data_dir)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx("score", list(quantiles.values()), 1000)
    return (
        db.read("stored_scores")
        .join(db.read("businesses").select("business_id", "state"), "business_id")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_scores"),
            F.count_if(F.col("score") < 1).alias("n_below"),
            F.count_if(F.col("score") > 5).alias("n_above"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
