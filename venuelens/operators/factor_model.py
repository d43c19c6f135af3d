"""Matrix factorisation of ratings with string ids, using alternating least squares (ALS).

The model has no bias terms, and each vector's penalty is weighted by its number of ratings (Zhou et al., "Large-scale
Parallel Collaborative Filtering for the Netflix Prize", 2008). The training loop is implemented in ``alternation``.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.numbers import dot, rmse
from venuelens.operators.alternation import Run, run_als_iterations, rating_blocks
from venuelens.operators.joins import broadcast_if_small, prefilter_by_keys
from venuelens.operators.matrices import to_list_array, to_matrix
from venuelens.operators.ratings import (
    KINDS,
    explode_by_kind,
    encode_ids,
    index_ids,
    select_kind,
)
from venuelens.session import settled, register_module_by_value

register_module_by_value(__name__)

# An id with more ratings than this is a hot key, and its ratings are split across tasks.
HOT_RATINGS_THRESHOLD = 1_000_000

# Ratings per block: the minimum that justifies a task and the maximum that fits in one.
_LEAST_BLOCK_RATINGS = 30_000
_MOST_BLOCK_RATINGS = 12_000_000
# Each extra block increases vector replication, so cap the number of blocks created just to use idle cores.
_FEW_BLOCKS = 4
_PIECE_RATINGS, _PIECE_IDS = 250_000, 20_000
_FACTORS_PER_NARROW_ROW = 20
_VECTORS_PER_TILE, _MOST_STRIPES = 4_000_000, 6
_SIDES = ("user_factors", "business_factors")
_KEYS = ("user_key", "business_key")


class Settings(NamedTuple):
    rank: int = 12
    iterations: int = 20
    regulariser: float = 0.1

    def checked(self) -> "Settings":
        if self.rank < 1 or self.iterations < 1 or not 0 <= self.regulariser < math.inf:
            raise ValueError(f"{self} is out of range")
        return self._replace(regulariser=float(self.regulariser))


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. ``vectors`` has ``kind, id, idx, n_ratings, factors`` per user and business with a rating.

    ``size`` is the number of vectors, if known, so that a small model can be broadcast.
    """

    vectors: DataFrame
    settings: Settings
    size: float = math.inf

    def factors(self, kind: str) -> DataFrame:
        """Return ``user_id, factors`` or ``business_id, factors``, depending on ``kind``."""
        return select_kind(self.vectors, kind, "factors").withColumnRenamed(
            f"{kind}_factors", "factors"
        )

    def narrowed_to(self, pairs: DataFrame) -> "FactorModel":
        """Return a copy without most of the vectors that ``pairs`` does not use, so later joins shuffle less data."""
        return replace(
            self,
            vectors=prefilter_by_keys(
                self.vectors, explode_by_kind(pairs).select("kind", "id")
            ),
        )

    def predict(
        self, pairs: DataFrame, keep_unknown: bool = False, many: bool = False
    ) -> DataFrame:
        """Add ``prediction``. Rows whose user or business has no factors are dropped, or get null if ``keep_unknown``.

        Set ``many`` when each id occurs in many pairs: replicating the vectors to a few tiles of pairs is then cheaper
        than shuffling a vector with every pair.
        """
        use_tiles = many and self.size <= _MOST_STRIPES * _VECTORS_PER_TILE
        joined_df = (self._with_factors_by_tile if use_tiles else self.with_factors)(
            pairs, keep_unknown
        )
        return joined_df.withColumn(
            "prediction", dot(*_SIDES, self.settings.rank)
        ).drop(*_SIDES)

    def with_factors(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``user_factors`` and ``business_factors``."""
        vectors = broadcast_if_small(
            self.vectors,
            self.size * max(1, self.settings.rank / _FACTORS_PER_NARROW_ROW),
        )
        for kind in KINDS:
            pairs = pairs.join(
                select_kind(vectors, kind, "factors"),
                f"{kind}_id",
                "left" if keep_unknown else "inner",
            )
        return pairs

    def _with_factors_by_tile(self, pairs: DataFrame, keep_unknown: bool) -> DataFrame:
        n_stripes = max(2, math.ceil(self.size / _VECTORS_PER_TILE))

        def partition_by_tile(df: DataFrame) -> DataFrame:
            """Hash each id column to a stripe, replicating rows across all stripes if that column is absent."""
            df = df.withColumn("_tile", F.lit(0))
            for id_col in (f"{kind}_id" for kind in KINDS):
                stripe = F.pmod(F.hash(id_col), F.lit(n_stripes))
                all_stripes = F.explode(F.lit(list(range(n_stripes))))
                df = df.withColumn(
                    "_stripe", stripe if id_col in df.columns else all_stripes
                )
                df = df.withColumn(
                    "_tile", F.col("_tile") * n_stripes + F.col("_stripe")
                ).drop("_stripe")
            return df.repartitionById(n_stripes * n_stripes, "_tile")

        pairs = partition_by_tile(pairs)
        for kind in KINDS:
            vectors = partition_by_tile(
                select_kind(self.vectors, kind, "factors")
            ).hint("shuffle_hash")
            pairs = pairs.join(
                vectors, ["_tile", f"{kind}_id"], "left" if keep_unknown else "inner"
            )
        return pairs.drop("_tile")

    def penalty(self) -> DataFrame:
        """Return a single row with the regularisation term of the objective."""
        weighted_sq_norm = F.col("n_ratings") * dot(
            "factors", "factors", self.settings.rank
        )
        return self.vectors.agg(
            (self.settings.regulariser * F.sum(weighted_sq_norm)).alias("penalty")
        )


class TrainingSet:
    """Ratings with integer-encoded ids, partitioned into blocks once and reused across fits.

    ``side_by_side`` is the number of concurrent fits. More concurrent fits need fewer blocks to keep the cores busy.
    """

    def __init__(
        self,
        ratings: DataFrame,
        hot_ratings: int = HOT_RATINGS_THRESHOLD,
        side_by_side: int = 1,
    ):
        self.ratings = settled(ratings.select("user_id", "business_id", "stars"))
        counts = settled(
            explode_by_kind(self.ratings)
            .groupBy("kind", "id")
            .agg(F.count("*").alias("n_ratings"))
        )
        ids = settled(index_ids(counts))
        count_exprs = (
            F.count("*"),
            F.count_distinct("kind", F.xxhash64("id")),
            F.zeroifnull(F.sum("n_ratings")),
        )
        self.n_ids, n_hashes, n_exploded_ratings = settled(
            ids.agg(*count_exprs)
        ).first()
        self.n_ratings = n_exploded_ratings // 2
        self.ids = broadcast_if_small(ids, self.n_ids)

        # A hash is cheaper to shuffle than a string id, and is a safe join key if there are no collisions.
        self._key = F.xxhash64 if n_hashes == self.n_ids else F.col
        # The user join co-locates each pair's ratings, so aggregating them here needs no extra shuffle.
        by_user = self._numbered(self._keyed_ratings(), "user")
        pairs = by_user.groupBy(*by_user.drop("stars").columns)
        pairs = pairs.agg(F.count("*").alias("weight"), F.sum("stars").alias("stars"))
        pairs = self._numbered(pairs, "business").drop(*_KEYS)
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        parallelism = min(
            _FEW_BLOCKS,
            max(2, cores / side_by_side),
            self.n_ratings / side_by_side / _LEAST_BLOCK_RATINGS,
        )
        self.n_blocks = math.ceil(
            max(1, parallelism, self.n_ratings / _MOST_BLOCK_RATINGS)
        )
        chunks_per_block = math.ceil(
            max(1, self.n_ratings / _PIECE_RATINGS, self.n_ids / _PIECE_IDS)
            / self.n_blocks
        )
        self.blocks = rating_blocks(
            pairs, ids, self.n_blocks, chunks_per_block, hot_ratings
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """``user_idx, business_idx, stars`` for every rating, materialised on first access."""
        encoded_df = self._numbered(
            self._numbered(self._keyed_ratings(), "user"), "business"
        )
        return settled(encoded_df.select("user_idx", "business_idx", "stars"))

    def fit(self, settings: Settings = DEFAULT_SETTINGS) -> FactorModel:
        """Fit a model and persist its vectors to shared storage."""
        [model] = self.snapshots(settings, [settings.iterations])
        return model

    def indexed(self, pairs: DataFrame) -> DataFrame:
        """Replace ids with their indexes, dropping rows whose user or business is not in the training set."""
        return encode_ids(pairs, self.ids).withColumnsRenamed(
            {f"{kind}_idx": f"{kind}_id" for kind in KINDS}
        )

    def snapshots(
        self,
        settings: Settings,
        iteration_counts: Collection[int],
        indexed: bool = False,
    ) -> Iterator[FactorModel]:
        """Fit once and yield the model at each of ``iteration_counts``. If ``indexed``, indexes replace the ids."""
        run = Run(settings.rank, settings.regulariser)
        ids = self.ids.withColumn("id", F.col("idx")) if indexed else self.ids
        for iteration, vectors in run_als_iterations(
            self.blocks, self.n_blocks, [run], list(iteration_counts)
        ):
            vectors_with_ids = settled(vectors.join(ids, ["kind", "idx"]))
            yield FactorModel(
                vectors_with_ids, settings._replace(iterations=iteration), self.n_ids
            )

    def errors(
        self, grid: Collection[Settings], holdout_df: DataFrame
    ) -> Iterator[dict[Settings, dict[str, float]]]:
        """Yield each grid point's RMSE per ``subset`` of the ``indexed`` holdout ratings, by ascending iteration count.

        All ranks and regularisers are trained together, and settings that differ only in iterations share one fit.
        """
        runs = sorted({Run(settings.rank, settings.regulariser) for settings in grid})
        *offsets, total_rank = accumulate((run.rank for run in runs), initial=0)
        rmse_exprs = [
            rmse(F.col("stars"), dot(*_SIDES, run.rank, offset))
            for run, offset in zip(runs, offsets, strict=True)
        ]
        for iteration, vectors in run_als_iterations(
            self.blocks, self.n_blocks, runs, [settings.iterations for settings in grid]
        ):
            combined_model = FactorModel(
                vectors.withColumnRenamed("idx", "id"), Settings(total_rank), self.n_ids
            )
            joined_df = combined_model.with_factors(holdout_df)
            metrics = settled(joined_df.groupBy("subset").agg(*rmse_exprs)).collect()
            evaluated = enumerate(
                (Settings(rank, iteration, regulariser) for rank, regulariser in runs),
                1,
            )
            yield {
                settings: {row.subset: row[i] for row in metrics}
                for i, settings in evaluated
                if settings in grid
            }

    def _keyed_ratings(self) -> DataFrame:
        return self.ratings.select(
            *[self._key(f"{kind}_id") for kind in KINDS], "stars"
        ).toDF(*_KEYS, "stars")

    def _numbered(self, keyed_df: DataFrame, kind: str) -> DataFrame:
        index_lookup = select_kind(
            self.ids.withColumn("key", self._key("id")), kind, "key", "idx", "n_ratings"
        )
        return keyed_df.join(index_lookup.drop(f"{kind}_id"), f"{kind}_key")


def solve_vectors(ratings: DataFrame, model: FactorModel, kind: str) -> DataFrame:
    """Solve the least-squares vector for each id of ``kind``, holding the model's other kind fixed.

    Returns ``kind, id, n_ratings, factors``. The normal equations are plain sums, which Spark pre-aggregates, so an id
    may have any number of ratings. Only the small linear system for each id is solved in Python.
    """
    fixed_kind = next(name for name in KINDS if name != kind)
    rank = model.settings.rank
    regulariser = model.settings.regulariser
    rows, columns = np.triu_indices(rank)
    products = ", ".join(
        f"sum(double(factors[{i}]) * factors[{j}])"
        for i, j in zip(rows, columns, strict=True)
    )
    moments = ", ".join(f"sum(double(factors[{i}]) * stars)" for i in range(rank))
    normal_equations = (
        ratings.join(model.factors(fixed_kind), f"{fixed_kind}_id")
        .groupBy(F.col(f"{kind}_id").alias("id"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.expr(f"array({products})").alias("products"),
            F.expr(f"array({moments})").alias("moments"),
        )
    )

    @F.arrow_udf("array<float>")
    def solve(counts: pa.Array, upper_triangle: pa.Array, rhs: pa.Array) -> pa.Array:
        systems = np.zeros((len(counts), rank, rank))
        systems[:, rows, columns] = systems[:, columns, rows] = to_matrix(
            upper_triangle
        )
        systems += regulariser * counts.to_numpy()[:, None, None] * np.eye(rank)
        solutions = np.linalg.solve(systems, to_matrix(rhs)[:, :, None])
        return to_list_array(
            solutions.astype(np.float32).ravel(), np.full(len(counts), rank)
        )

    factors = solve("n_ratings", "products", "moments").alias("factors")
    return normal_equations.select(
        F.lit(kind).alias("kind"), "id", "n_ratings", factors
    )
