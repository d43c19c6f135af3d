"""Prepare ratings for model training: integer id encoding, train/validation/test splits and user sampling.

A *rating* is a deduplicated review with non-null stars. A user may have several ratings for the same business.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.ratings import (
    N_SAMPLE_USERS,
    explode_by_kind,
    decode_ids,
    encode_ids,
    index_ids,
    index_new_ids,
    assign_random_split,
    extract_ratings,
    select_sample_users,
)
from venuelens.session import checkpointed
from venuelens.sources.tables import APPENDED, Database

ID_MAPS = "id_maps"


def build_id_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``id_maps``: a dense integer ``idx`` for every user and business that appears in the reviews."""
    reviews = (
        Database(spark, data_dir)
        .read("reviews")
        .select("review_id", "user_id", "business_id")
        .distinct()
    )
    ids = (
        explode_by_kind(reviews)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_reviews"))
    )
    return Database(spark, out_dir).write(ID_MAPS, index_ids(checkpointed(ids)))


def extend_id_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: str = "2024-01-01",
) -> DataFrame:
    """Build ``growing_id_maps`` incrementally from two successive review loads, keeping existing indexes stable.

    Reviews with a null ``loaded_at`` belong to the second load.
    """
    reviews = Database(spark, data_dir).read("reviews")
    in_first_load = (
        F.col("loaded_at") < F.lit(second_load_from).cast("timestamp_ntz")
    ).eqNullSafe(True)
    append_load = partial(add_load, Database(spark, out_dir), "growing_id_maps")
    append_load(reviews.filter(in_first_load), 1)
    return append_load(reviews.filter(~in_first_load), 2)


def add_load(
    database: Database, name: str, reviews: DataFrame, load_no: int
) -> DataFrame:
    """Append the new ids in ``reviews`` to the id mapping table ``name`` and return the full table."""
    table = database.table(name)
    ids = explode_by_kind(reviews).select("kind", "id").distinct()
    schema = "kind string, id string, load_no int, idx int"
    indexed_ids = (
        index_new_ids(table.read(schema), ids) if table.exists() else index_ids(ids)
    )
    table.write(
        indexed_ids.select("kind", "id", F.lit(load_no).alias("load_no"), "idx"),
        APPENDED,
    )
    return table.read(schema)


def encode_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode string ids as integers, write ``rating_id_maps`` and ``encoded_ratings``, and return decoded ratings."""
    reviews = Database(spark, data_dir).read("reviews")
    out = Database(spark, out_dir)
    ids = (
        explode_by_kind(reviews.filter(F.col("stars").isNotNull()))
        .select("kind", "id")
        .distinct()
    )
    id_maps = out.write("rating_id_maps", index_ids(ids))
    encoded = out.write(
        "encoded_ratings", encode_ids(extract_ratings(reviews), id_maps)
    )
    decoded = decode_ids(encoded, id_maps)
    return decoded.select(
        "review_id", "user_idx", "business_idx", "stars", "user_id", "business_id"
    )


def split_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write ``rating_subsets``: a reproducible 60/20/20 split into 'train', 'validation' and 'test' partitions."""
    subsets = extract_ratings(Database(spark, data_dir).read("reviews")).withColumn(
        "subset", assign_random_split(seed)
    )
    return Database(spark, out_dir).write(
        "rating_subsets", subsets, partition_by=["subset"]
    )


def sample_scoring_users(
    spark: SparkSession, data_dir: str, n_users: int = N_SAMPLE_USERS
) -> DataFrame:
    """Select the ``n_users`` raters with the lowest ids for a trial scoring run, with account details if available."""
    data = Database(spark, data_dir)
    rated_reviews = data.read("reviews").filter(F.col("stars").isNotNull())
    sampled_users = select_sample_users(rated_reviews, n_users)
    activity = (
        rated_reviews.join(sampled_users, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            F.count_distinct("review_id").alias("n_ratings"),
            F.count_distinct("business_id").alias("n_businesses"),
        )
    )
    accounts = data.read("users").join(sampled_users, "user_id", "left_semi")
    return activity.join(accounts, "user_id", "left").select(
        "user_id", "name", "member_since", "n_ratings", "n_businesses"
    )
