"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.session import checkpointed

BROADCAST_ROWS = 200_000

_BITMAP_WORDS = 1 << 18


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table that was just grouped or ranked by those keys.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides come directly from a shuffle.
    A lookup table still partitioned by the join key would disable that optimisation, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal."""
    aliases = {key: f"_other_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(narrow_df: DataFrame, n_rows: float) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count is within the threshold; otherwise leave it to a shuffle join."""
    return F.broadcast(narrow_df) if n_rows <= BROADCAST_ROWS else narrow_df


def materialise_for_join(narrow_df: DataFrame) -> DataFrame:
    """Checkpoint and count an aggregate expected to be small, such as one row per state, and broadcast it if it is."""
    checkpointed_df = checkpointed(narrow_df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def compact_join_key(ids: DataFrame) -> Column:
    """Return a compact join key for a string id, given a materialised single-column DataFrame of all distinct ids.

    The key is the id's 64-bit hash, falling back to the id itself if any hashes collide. Nulls are preserved.
    """
    (id_col,) = ids.columns
    id_hash = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
    return (
        F.col(id_col)
        if ids.groupBy(id_hash).count().filter("count > 1").count()
        else id_hash
    )


def bitmap_semi_join(
    df: DataFrame, keys: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Semi join ``df`` to a much smaller set of distinct ``keys`` without sorting ``df``. ``keys`` is read twice.

    A bounded-size bitmap of key hashes drops most non-matching rows before the exact join shuffles them. If
    ``n_partitions`` is given, the rows are repartitioned by key, so a later aggregation can reuse that partitioning.
    """
    filtered_df = prefilter_by_keys(df, keys)
    if n_partitions:
        filtered_df = filtered_df.repartition(n_partitions, *keys.columns)
    return filtered_df.join(keys.hint("shuffle_hash"), keys.columns).select(*df.columns)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, possibly with some false positives, without shuffling ``df``."""
    key_hash = F.xxhash64(*keys.columns)
    return df.join(_build_bitmap(keys, key_hash), _is_bit_set(key_hash)).select(
        *df.columns
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows of strings and integers. ``df`` is read three times, so it should be a scan or a checkpoint.

    A row with a unique hash cannot be a duplicate and needs no shuffle. Only rows that match a bitmap of the repeated
    hashes are shuffled and compared in full.
    """
    row_hash = F.xxhash64(*df.columns)
    duplicate_bitmap = _build_bitmap(
        df.groupBy(row_hash.alias("_code")).count().filter("count > 1"), F.col("_code")
    )
    unique_df, candidates_df = (
        df.join(duplicate_bitmap, _is_bit_set(row_hash), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(candidates_df.distinct())


def _build_bitmap(df: DataFrame, key_hash: Column) -> DataFrame:
    word_index, bit_mask = _word_and_bit(key_hash)
    return F.broadcast(
        df.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )


def _is_bit_set(key_hash: Column) -> Column:
    word_index, bit_mask = _word_and_bit(key_hash)
    return (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    return word_index, F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
