"""Item-based collaborative filtering: businesses are similar if the same users give them similar ratings.

A user's rating of a business is the mean stars of their deduplicated reviews of it. Unless stated otherwise, similarity
is the cosine similarity of two businesses' ratings over their common raters, with a minimum of three common raters.
All users are included, regardless of how many businesses they rated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.joins import join_skewed, compact_join_key
from venuelens.operators.ranking import top_k
from venuelens.operators.ratings import (
    average_pair_ratings,
    extract_ratings,
    training_and_test,
)
from venuelens.operators.running import with_row_numbers
from venuelens.operators.similarity import (
    top_k_neighbours,
    compute_common_rater_cosines,
    pairs_to_neighbours,
    find_rated_neighbours,
    approx_cosines_above_threshold,
)
from venuelens.operators.top_lists import LIST_LENGTH
from venuelens.session import checkpointed, get_task_count
from venuelens.sources.tables import Database

N_NEIGHBOURS = 20

_VOTING_RATINGS_PER_TASK = 100_000


def item_similarity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``item_similarity``: the cosine similarity of every pair of businesses with enough common raters."""
    similarities = compute_common_rater_cosines(
        checkpointed(_read_user_ratings(Database(spark, data_dir)))
    )
    return Database(spark, out_dir).write("item_similarity", similarities)


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 20 nearest neighbours in the same state, breaking ties by most common raters."""
    data = Database(spark, data_dir)
    businesses = data.read("businesses")
    ratings = _read_user_ratings(data).join(
        businesses.filter(F.col("state").isNotNull()), "business_id"
    )
    # Use (user_id, state) as the rater key so that cross-state pairs are never generated.
    state_ratings = checkpointed(
        ratings.select(
            F.struct("user_id", "state").alias("user_id"), "business_id", "rating"
        )
    )
    neighbours = top_k_neighbours(
        pairs_to_neighbours(compute_common_rater_cosines(state_ratings)), N_NEIGHBOURS
    )
    enriched = neighbours.join(
        businesses.selectExpr("business_id as neighbour_id", "name as neighbour_name"),
        "neighbour_id",
    )
    return enriched.select(
        "business_id", "neighbour_id", "rn", "neighbour_name", "n_common", "similarity"
    )


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from each user's ratings of similar businesses.

    The prediction is the business's mean rating plus the similarity-weighted average of the user's mean-centred ratings
    of its neighbours. Test ratings for businesses absent from the training set are dropped.
    """
    training, test = training_and_test(
        extract_ratings(Database(spark, data_dir).read("reviews"))
    )
    train_ratings = checkpointed(average_pair_ratings(training))
    test = checkpointed(test)
    means = checkpointed(
        train_ratings.groupBy("business_id").agg(F.avg("rating").alias("mean"))
    )
    centred = train_ratings.join(means, "business_id").selectExpr(
        "user_id", "business_id", "rating - mean as rating"
    )
    neighbours = checkpointed(
        pairs_to_neighbours(compute_common_rater_cosines(train_ratings)).filter(
            F.col("similarity") > 0
        )
    )
    offsets = (
        find_rated_neighbours(
            test.select("user_id", "business_id").distinct(), centred, neighbours
        )
        .groupBy("user_id", "business_id")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias(
                "shift"
            ),
        )
    )
    prediction = (F.col("mean") + F.zeroifnull("shift")).alias("prediction")
    joined = test.join(means, "business_id").join(
        offsets, ["user_id", "business_id"], "left"
    )
    return joined.select(
        "review_id",
        "stars",
        F.zeroifnull("n_neighbours").alias("n_neighbours"),
        prediction,
    )


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 20 unrated businesses per user from the 20 nearest neighbours of each business they rated.

    A candidate's score is similarity times rating, summed over the ``n_sources`` rated businesses it is a neighbour of.
    """
    ratings = checkpointed(_read_user_ratings(Database(spark, data_dir)))
    # Until after the top-k step, encode users as compact join keys and businesses as order-preserving integer indexes.
    users, businesses = (
        checkpointed(ratings.select(name).distinct())
        for name in ("user_id", "business_id")
    )
    user_key = compact_join_key(users)
    business_key = compact_join_key(businesses).alias("key")
    business_index = with_row_numbers(businesses.orderBy("business_id"), "number")
    keyed_ratings = ratings.select(user_key.alias("user_id"), business_key, "rating")
    indexed_ratings = keyed_ratings.join(
        business_index.select(business_key, "number"), "key"
    )
    ratings = checkpointed(
        indexed_ratings.selectExpr("user_id", "number as business_id", "rating")
    )
    neighbours = top_k_neighbours(
        pairs_to_neighbours(compute_common_rater_cosines(ratings)), N_NEIGHBOURS
    )
    # Similarities have six decimal places, so a scaled int stores them exactly in half the size of a double.
    neighbour = F.struct(
        "neighbour_id",
        F.rint(F.col("similarity") * 1e6).cast("int").alias("millionths"),
    )
    neighbour_lists = neighbours.groupBy("business_id").agg(
        F.collect_list(neighbour).alias("near")
    )
    neighbour_lists = neighbour_lists.select(
        "business_id", "near.neighbour_id", "near.millionths"
    )

    # Repartition by user before exploding into one vote per neighbour, so each rating is shuffled as a single row.
    n_tasks = max(get_task_count(spark), ratings.count() // _VOTING_RATINGS_PER_TASK)
    source_ratings = join_skewed(
        ratings, neighbour_lists, "business_id", "left"
    ).repartition(n_tasks, "user_id")
    # Append the rated business itself with a null vote, so it can be filtered out without an anti join.
    candidate_ids = F.concat(
        F.coalesce("neighbour_id", F.array()), F.array("business_id")
    )
    votes = F.inline(
        F.arrays_zip(candidate_ids, F.coalesce("millionths", F.array()))
    ).alias("business_id", "millionths")
    candidates = (
        source_ratings.select("user_id", "rating", votes)
        .withColumn("vote", F.col("millionths") / 1e6 * F.col("rating"))
        .groupBy("user_id", "business_id")
        .agg(
            F.count("*").cast("int").alias("n_sources"),
            F.sum("vote").alias("score"),
            F.bool_or(F.col("vote").isNull()).alias("rated"),
        )
        .filter(~F.col("rated"))
        .withColumn("score", F.round("score", 9))
    )
    top_lists = top_k(
        candidates, ["user_id"], [F.desc("score"), "business_id"], LIST_LENGTH
    )
    top_lists = top_lists.withColumnsRenamed(
        {"user_id": "key", "business_id": "number"}
    )
    # Decode user ids first, while the lists are still partitioned by user. A partition has no more users than ratings.
    decoded = top_lists.join(
        users.withColumn("key", user_key).hint("shuffle_hash"), "key", "left"
    ).join(business_index, "number")
    return decoded.select("user_id", "business_id", "rn", "n_sources", "score")


def approx_similar_businesses(
    spark: SparkSession, data_dir: str, threshold: float = 0.3, min_raters: int = 5
) -> DataFrame:
    """Use sampling to find nearly all business pairs whose full rating vectors have a cosine >= ``threshold``."""
    return approx_cosines_above_threshold(
        checkpointed(_read_user_ratings(Database(spark, data_dir))),
        threshold,
        min_raters,
    )


def _read_user_ratings(data: Database) -> DataFrame:
    return average_pair_ratings(extract_ratings(data.read("reviews")))
