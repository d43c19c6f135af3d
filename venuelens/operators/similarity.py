"""Item-item cosine similarity between businesses, and neighbour lookups for rating prediction.

Input ratings must have one ``rating`` per ``user_id`` and ``business_id``. They are read several times, so they should
be a table scan or a checkpoint.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.numbers import deterministic_uniform
from venuelens.operators.joins import join_skewed
from venuelens.operators.ranking import top_k
from venuelens.operators.tiles import JoinSide, tiled_join
from venuelens.session import checkpointed, run_concurrently, get_task_count

MIN_COMMON_RATERS = 3

# A user with more ratings than this is *heavy*: the self-join of their ratings is too large for one task.
HEAVY_USER_THRESHOLD = 512

# Rows per tile side when many rows join to the same long list.
_JOIN_TILE_ROWS = 2048

# An item with more raters than this is *popular*: its pairs are spread across tasks. Popular items get the highest ids.
POPULAR_RATERS = 20_000
_POPULAR_ITEM_OFFSET = 1 << 62
_PAIRS_PER_TASK = 1_000_000


def compute_common_rater_cosines(
    ratings: DataFrame,
    min_common: int = MIN_COMMON_RATERS,
    busy_ratings: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Compute the exact cosine similarity of all business pairs with at least ``min_common`` common raters.

    Returns ``business_a`` < ``business_b``, ``n_common`` and ``similarity``. The cosine is computed over the common
    raters only, and is null if either norm is zero.
    """
    (heavy_users, n_tasks), catalogue = run_concurrently(
        ratings.sparkSession,
        partial(_estimate_workload, ratings, busy_ratings),
        partial(_build_item_catalogue, ratings, min_common),
    )
    item_ratings = ratings.join(catalogue, "business_id").select(
        "user_id", "item", "rating"
    )
    if heavy_users is None:
        sums = _compute_pair_sums(item_ratings, n_tasks)
    else:
        sums = _compute_skewed_pair_sums(
            heavy_users, item_ratings, min_common, busy_ratings, n_tasks
        )
    similarity = F.try_divide(
        "product", F.sqrt("squares_x") * F.sqrt("squares_y")
    ).alias("similarity")
    return _decode_pairs(
        sums.filter(F.col("n_common") >= min_common).select(
            "x", "y", "n_common", similarity
        ),
        catalogue,
    )


def approx_cosines_above_threshold(
    ratings: DataFrame,
    threshold: float,
    min_raters: int,
    oversampling: float = 64.0,
    busy_ratings: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return ``business_a, business_b, similarity`` for nearly all pairs whose full-vector cosine meets ``threshold``.

    Popular businesses are downsampled: each entry of a unit vector is sampled with probability proportional to its
    magnitude and rescaled, which keeps dot products unbiased (Zadeh and Goel, "Dimension Independent Similarity
    Computation", 2013). Pairs whose estimate comes near the threshold are then verified exactly, so false negatives
    are possible but reported similarities are exact. Higher ``oversampling`` improves recall at a higher cost.
    """
    catalogue = _build_item_catalogue(ratings, min_raters).filter(F.col("length") > 0)
    weight = F.col("rating") / F.col("length")
    probability = F.least(F.lit(1.0), math.sqrt(oversampling) * F.abs(weight))
    scaled = F.when(
        deterministic_uniform(0, "user_id", "business_id") < probability,
        weight / probability,
    )
    normalised = checkpointed(
        ratings.join(catalogue, "business_id").select(
            "user_id", "item", weight.alias("weight"), scaled.alias("rating")
        )
    )
    sampled = normalised.filter(F.col("rating").isNotNull()).drop("weight")

    heavy_users, n_tasks = _estimate_workload(sampled, busy_ratings)
    sums = (
        _compute_pair_sums(sampled, n_tasks)
        if heavy_users is None
        else _compute_skewed_pair_sums(heavy_users, sampled, 2, busy_ratings, n_tasks)
    )
    candidates = sums.filter(F.col("product") >= threshold / 2).select("x", "y")
    if heavy_users is not None:
        combined = candidates.union(
            _find_single_rater_pairs(sampled, threshold, busy_ratings)
        )
        candidates = combined.select(
            F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")
        ).distinct()
    exact_cosines = _compute_dot_products(
        candidates, normalised.drop("rating"), catalogue
    )
    return _decode_pairs(
        exact_cosines.filter(F.col("similarity") >= threshold), catalogue
    )


def pairs_to_neighbours(cosines: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``business_id, neighbour_id, n_common, similarity``.

    Similarities are rounded to six decimal places so that floating-point summation order cannot change a ranking.
    """
    return cosines.filter(F.col("similarity").isNotNull()).selectExpr(
        "stack(2, business_a, business_b, business_b, business_a) as (business_id, neighbour_id)",
        "n_common",
        "round(similarity, 6) as similarity",
    )


def top_k_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    return top_k(
        neighbours,
        ["business_id"],
        [F.desc("similarity"), F.desc("n_common"), "neighbour_id"],
        k,
    )


def find_rated_neighbours(
    targets: DataFrame, ratings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """For each target ``user_id, business_id``, return the neighbours that the user rated, with their ``rating``.

    Each target is joined first to the smaller of its user's ratings and its business's neighbours, then to the other.
    This avoids a row explosion for heavy users and popular businesses, which have both many targets and many matches.
    """
    user_ratings = ratings.withColumnRenamed("business_id", "neighbour_id")
    routed = join_skewed(
        targets,
        user_ratings.groupBy("user_id").agg(F.count("*").alias("n_rated")),
        "user_id",
    )
    routed = join_skewed(
        routed,
        neighbours.groupBy("business_id").agg(F.count("*").alias("n_similar")),
        "business_id",
    )
    routed = checkpointed(
        routed.select(
            *targets.columns, (F.col("n_rated") <= F.col("n_similar")).alias("by_user")
        )
    )
    by_user, by_business = run_concurrently(
        targets.sparkSession,
        partial(
            _join_candidates,
            JoinSide(routed.filter("by_user"), "business_id", _JOIN_TILE_ROWS),
            user_ratings,
            "user_id",
        ),
        partial(
            _join_candidates,
            JoinSide(routed.filter("not by_user"), "user_id", _JOIN_TILE_ROWS),
            neighbours,
            "business_id",
        ),
    )
    by_user = by_user.join(neighbours, ["business_id", "neighbour_id"])
    return by_user.unionByName(
        by_business.join(user_ratings, ["user_id", "neighbour_id"])
    ).drop("by_user")


def _join_candidates(targets: JoinSide, lists: DataFrame, key: str) -> DataFrame:
    return tiled_join(targets, JoinSide(lists, "neighbour_id", _JOIN_TILE_ROWS), [key])


def _build_item_catalogue(ratings: DataFrame, min_raters: int) -> DataFrame:
    """Return businesses with at least ``min_raters`` raters. ``item`` is a numeric surrogate key for pair shuffles."""
    norm = F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length")
    item_stats = ratings.groupBy("business_id").agg(
        F.count("*").alias("n_raters"), norm
    )
    eligible_items = item_stats.filter(F.col("n_raters") >= min_raters)
    id_offset = F.when(
        F.col("n_raters") > POPULAR_RATERS, _POPULAR_ITEM_OFFSET
    ).otherwise(0)
    return checkpointed(
        eligible_items.withColumn("item", id_offset + F.monotonically_increasing_id())
    )


def _decode_pairs(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Replace the item ids ``x`` and ``y`` with ``business_a`` < ``business_b``."""
    value_columns = pairs.drop("x", "y").columns
    for side in "xy":
        pairs = pairs.join(
            catalogue.selectExpr(f"item as {side}", f"business_id as id_{side}"), side
        )
    id_columns = F.least("id_x", "id_y").alias("business_a"), F.greatest(
        "id_x", "id_y"
    ).alias("business_b")
    return pairs.select(*id_columns, *value_columns)


def _estimate_workload(
    ratings: DataFrame, busy_ratings: int
) -> tuple[DataFrame | None, int]:
    """Return the heavy users with their rating count ``load`` (None if there are none), and the pairing task count."""
    rating_counts = checkpointed(
        ratings.groupBy("user_id").agg(F.count("*").alias("load"))
    )
    pairs_per_user = F.col("load") * F.least("load", F.lit(busy_ratings)) / 2
    max_count, n_pairs = (
        rating_counts.agg(F.max("load"), F.sum(pairs_per_user)).fillna(0).first()
    )
    n_tasks = max(
        get_task_count(ratings.sparkSession), math.ceil(n_pairs / _PAIRS_PER_TASK)
    )
    return (
        checkpointed(rating_counts.filter(F.col("load") > busy_ratings))
        if max_count > busy_ratings
        else None
    ), n_tasks


def _compute_pair_sums(item_ratings: DataFrame, n_tasks: int) -> DataFrame:
    """Sum over the common raters of items ``x`` and ``y`` as a sparse matrix product. Assumes no heavy users."""
    by_user = item_ratings.repartition(
        get_task_count(item_ratings.sparkSession), "user_id"
    ).groupBy("user_id")
    user_ratings = by_user.agg(
        F.sort_array(F.collect_list(F.struct("item", "rating"))).alias("rated")
    )
    user_vectors = checkpointed(
        user_ratings.selectExpr("rated.item as items", "rated.rating as ratings")
    )
    co_rated = user_vectors.selectExpr(
        "*", "posexplode(items) as (place, x)"
    ).selectExpr(
        "x",
        "ratings[place] as rating_x",
        "slice(items, place + 2, size(items)) as items",
        "slice(ratings, place + 2, size(items)) as ratings",
    )
    return _aggregate_pairs(co_rated, n_tasks)


def _aggregate_pairs(
    co_rated: DataFrame, n_tasks: int, *extra_columns: str
) -> DataFrame:
    """Compute per-pair sums from rows of ``x, rating_x`` with arrays of the same user's subsequent ``items, ratings``.

    Most pairs have a single rater, so map-side aggregation would save nothing. Instead the arrays are shuffled by ``x``
    and exploded only in the task that aggregates them. Pairs of a popular ``x`` do repeat, so they are pre-aggregated.
    """

    def explode_and_sum(df: DataFrame) -> DataFrame:
        pairs = df.selectExpr(
            "x",
            "rating_x",
            *extra_columns,
            "inline(arrays_zip(items, ratings)) as (y, rating_y)",
        )
        return pairs.groupBy("x", "y", *extra_columns).agg(*_cosine_aggregates())

    is_popular = F.col("x") >= _POPULAR_ITEM_OFFSET
    return explode_and_sum(
        co_rated.filter(~is_popular).repartition(n_tasks, "x")
    ).union(explode_and_sum(co_rated.filter(is_popular)))


def _compute_skewed_pair_sums(
    heavy_users: DataFrame,
    item_ratings: DataFrame,
    min_common: int,
    tile_rows: int,
    n_tasks: int,
) -> DataFrame:
    """Compute exact sums for pairs with at least ``min_common`` common raters when heavy users skew the data.

    Pairing all of a heavy user's ratings is quadratic, and nearly all of those pairs are discarded. Each item therefore
    defers up to ``min_common - 1`` of its heaviest raters: a qualifying pair is still found through a lighter one
    (the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). The
    deferred raters are then looked up for the candidate pairs. A heavy user's remaining ratings are split into tiles.
    """
    item_ratings = checkpointed(
        item_ratings.join(heavy_users, "user_id", "left").fillna({"load": 0})
    )
    heaviest_raters = top_k(
        item_ratings.filter("load > 0"),
        ["item"],
        [F.desc("load"), "user_id"],
        min_common,
    )
    deferred_raters = checkpointed(
        heaviest_raters.groupBy("item")
        .agg(
            F.collect_list(F.struct("load", "user_id", "rating")).alias("held"),
            F.max(F.when(F.col("rn") == min_common, F.col("load")).otherwise(0)).alias(
                "cut"
            ),
        )
        .withColumn(
            "held", F.filter("held", lambda rater: rater["load"] > F.col("cut"))
        )
    )
    prefix_ratings = checkpointed(
        item_ratings.join(
            deferred_raters.select("item", "cut", F.size("held").alias("n_held")),
            "item",
            "left",
        )
        .fillna({"cut": 0, "n_held": 0})
        .filter(F.col("load") <= F.col("cut"))
        .select("user_id", "item", "rating", "cut", "n_held", "load")
    )

    salt = F.pmod(F.xxhash64("item"), F.floor(F.col("load") / tile_rows) + 1).alias(
        "share"
    )
    buckets = prefix_ratings.groupBy("user_id", salt).agg(
        F.collect_list(F.struct("cut", "item", "rating")).alias("rated")
    )
    sides = JoinSide(prefix_ratings.drop("load"), "item", tile_rows), JoinSide(
        checkpointed(buckets), "share", 1
    )

    # In each pair, x is the item with the lower cutoff, so any common rater the join misses was deferred by x.
    subsequent_items = F.expr(
        "filter(rated, y -> cut < y.cut or (cut = y.cut and item < y.item))"
    )
    co_rated = (
        tiled_join(*sides, ["user_id"])
        .withColumn("later", subsequent_items)
        .select("item", "rating", "n_held", "later.item", "later.rating")
        .toDF("x", "rating_x", "n_held_x", "items", "ratings")
    )
    pairs = (
        _aggregate_pairs(co_rated, n_tasks, "n_held_x")
        .filter(F.col("n_common") + F.col("n_held_x") >= min_common)
        .join(deferred_raters.selectExpr("item as x", "held"), "x", "left")
    )
    for i in range(min_common - 1):
        rater = F.get("held", i)
        y_ratings = item_ratings.filter("load > 0").selectExpr(
            "user_id", "item as y", "rating"
        )
        pairs = pairs.withColumn("user_id", rater["user_id"]).join(
            y_ratings, ["user_id", "y"], "left"
        )
        terms = _cosine_terms(
            F.when(F.col("rating").isNotNull(), rater["rating"]), F.col("rating")
        )
        updated_sums = {
            name: F.col(name) + F.zeroifnull(term) for name, term in terms.items()
        }
        pairs = pairs.withColumns(updated_sums).drop("user_id", "rating")
    return pairs.filter(F.col("n_common") >= min_common)


def _cosine_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one common rater's contribution to each sum."""
    return {
        "n_common": y.isNotNull().cast("bigint"),
        "product": x * y,
        "squares_x": x * x,
        "squares_y": y * y,
    }


def _cosine_aggregates() -> list[Column]:
    return [
        F.sum(term).alias(name)
        for name, term in _cosine_terms(F.col("rating_x"), F.col("rating_y")).items()
    ]


def _find_single_rater_pairs(
    normalised: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Find pairs where one rater's product alone meets the threshold. One entry must reach ``sqrt(threshold)``."""
    lower_bound = threshold * (1 - 1e-9)
    sides = [
        JoinSide(
            normalised.filter(F.abs("rating") >= min_abs).toDF(
                "user_id", side, f"rating_{side}"
            ),
            side,
            tile_rows,
        )
        for side, min_abs in (("x", math.sqrt(lower_bound)), ("y", lower_bound))
    ]
    joined = tiled_join(*sides, ["user_id"])
    return joined.filter(
        (F.col("x") != F.col("y"))
        & (F.col("rating_x") * F.col("rating_y") >= lower_bound)
    ).select("x", "y")


def _compute_dot_products(
    pairs: DataFrame, normalised: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute ``x, y, similarity`` by joining each pair to its less-rated item's raters, then to the other item's."""
    for side in "xy":
        pairs = pairs.join(
            catalogue.selectExpr(f"item as {side}", f"n_raters as n_{side}"), side
        )
    pairs = checkpointed(
        pairs.selectExpr("if(n_x <= n_y, x, y) as x", "if(n_x <= n_y, y, x) as y")
    )
    raters = JoinSide(
        normalised.toDF("user_id", "x", "weight_x"), "user_id", _JOIN_TILE_ROWS
    )
    return (
        tiled_join(JoinSide(pairs, "y", _JOIN_TILE_ROWS), raters, ["x"])
        .join(normalised.toDF("user_id", "y", "weight_y"), ["user_id", "y"])
        .groupBy("x", "y")
        .agg(
            F.round(F.sum(F.col("weight_x") * F.col("weight_y")), 9).alias("similarity")
        )
    )
