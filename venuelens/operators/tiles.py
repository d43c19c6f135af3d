"""Many-to-many joins and cogroups, partitioned into tiles of bounded size.

Joining ``m`` left rows to ``n`` right rows costs ``m * n``, which input size in bytes does not reflect. For each key,
left rows are salted into stripes and right rows into blocks, and every (stripe, block) tile is an independent unit of
work. Each pair of left and right rows with the same key appears in exactly one tile.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.operators.joins import broadcast_if_small, join_null_safe
from venuelens.session import checkpointed, run_concurrently, get_task_count

_STRIPE = "_stripe"
_BLOCK = "_block"
_TILE = "_tile"


class JoinSide(NamedTuple):
    """One join input, the column hashed to salt its rows, and the approximate number of its rows per tile.

    The input is read twice, so it should be a table scan or a checkpoint.
    """

    rows: DataFrame
    id_column: str
    tile_rows: int


def tiled_join(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join on keys that may be skewed on both sides."""
    left_df, right_df, tile_keys = _partition_keyed_tiles(left, right, keys)
    return left_df.join(right_df, tile_keys).drop(_STRIPE, _BLOCK)


def tiled_apply(
    left: JoinSide, right: JoinSide, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to the left and right Arrow tables of each tile. Key matching is null-safe."""
    return _apply_cogrouped(*_partition_keyed_tiles(left, right, keys), func, schema)


def tiled_cross_join(left: JoinSide, right: JoinSide) -> DataFrame:
    """Cross join without broadcasting either side, for results that are inherently dense."""
    left_df, right_df = _partition_dense_tiles(left, right)
    return left_df.join(right_df.hint("merge"), _TILE).drop(_TILE)


def tiled_cross_apply(
    left: JoinSide, right: JoinSide, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to the two Arrow tables of each cross product tile, without materialising the pairs as rows."""
    return _apply_cogrouped(*_partition_dense_tiles(left, right), [_TILE], func, schema)


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    tile_keys: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left_tiles, right_tiles = (
        df.toDF(*df.columns).groupBy(*tile_keys) for df in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(func, schema)


def _partition_dense_tiles(
    left: JoinSide, right: JoinSide
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by tile id, using enough tiles to occupy every task."""
    spark = left.rows.sparkSession
    n_tasks = get_task_count(spark)
    n_left, n_right = run_concurrently(spark, left.rows.count, right.rows.count)
    n_blocks = max(1, math.ceil(n_right / right.tile_rows))
    n_stripes = max(
        1,
        math.ceil(n_left / left.tile_rows),
        min(n_left, math.ceil(n_tasks / n_blocks)),
    )

    def repartition_by_tile(salted: DataFrame) -> DataFrame:
        tiled = salted.withColumn(
            _TILE, F.col(_BLOCK) * n_stripes + F.col(_STRIPE)
        ).drop(_STRIPE, _BLOCK)
        return tiled.repartitionById(n_tasks, _TILE)

    return (
        repartition_by_tile(
            _salt_and_replicate(
                left.rows,
                left.id_column,
                _STRIPE,
                F.lit(n_stripes),
                _BLOCK,
                F.lit(n_blocks),
            )
        ),
        repartition_by_tile(
            _salt_and_replicate(
                right.rows,
                right.id_column,
                _BLOCK,
                F.lit(n_blocks),
                _STRIPE,
                F.lit(n_stripes),
            )
        ),
    )


def _partition_keyed_tiles(
    left: JoinSide, right: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides repartitioned by tile, and the tile key columns. Only hot keys are split."""
    hot_keys = checkpointed(_find_hot_keys(left, right, keys))
    n_hot_keys = hot_keys.count()
    left_df, right_df, tile_keys = left.rows, right.rows, list(keys)
    if n_hot_keys:
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        n_stripes = F.greatest("_stripes", F.lit(1))
        n_blocks = F.greatest("_blocks", F.lit(1))
        left_df, right_df = (
            join_null_safe(df, hot_keys, keys, "left") for df in (left_df, right_df)
        )
        left_df = _salt_and_replicate(
            left_df, left.id_column, _STRIPE, n_stripes, _BLOCK, n_blocks
        ).drop("_stripes", "_blocks")
        right_df = _salt_and_replicate(
            right_df, right.id_column, _BLOCK, n_blocks, _STRIPE, n_stripes
        ).drop("_stripes", "_blocks")
        tile_keys += [_STRIPE, _BLOCK]
    n_tasks = get_task_count(left_df.sparkSession)
    return (
        left_df.repartition(n_tasks, *tile_keys),
        right_df.repartition(n_tasks, *tile_keys),
        tile_keys,
    )


def _find_hot_keys(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    all_keys = left.rows.select(*keys, F.lit(True).alias("_left")).union(
        right.rows.select(*keys, F.lit(False))
    )
    salt_counts = all_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / left.tile_rows).cast("int").alias("_stripes"),
        F.ceil(F.count_if(~F.col("_left")) / right.tile_rows)
        .cast("int")
        .alias("_blocks"),
    )
    return salt_counts.filter(F.greatest("_stripes", "_blocks") > 1)


def _salt_and_replicate(
    df: DataFrame,
    id_column: str,
    salt_column: str,
    n_salts: Column,
    replica_column: str,
    n_replicas: Column,
) -> DataFrame:
    """Salt each row by hashing its id, then replicate it once per salt value of the other side."""
    salted = df.withColumn(
        salt_column, F.pmod(F.xxhash64(id_column), n_salts).cast("int")
    )
    return salted.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
