"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. When shards are added, a
row either stays or moves to a new shard, and only enough rows move to give the new shards an equal share.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.rows import replicate_rows
from venuelens.operators.running import hash_chunk, with_running_sum
from venuelens.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

# Multiplier of the algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = 2862933555777941757


def assign_shard(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a key of any type, including null. Keys hash as strings, so 7 and '7' match."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the jump consistent hash of each unsigned key, iterating until its next shard is out of range."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(_JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shards = (shards[active_indices] + 1) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def build_shard_manifest(
    docs: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    text: str = "text",
    added_shards: int = 1,
) -> DataFrame:
    """Return each document's doc_id, size, text_crc32, shard, slot and grown_shard (after adding ``added_shards``).

    size is the text's UTF-8 byte length plus one for a separator; null text is treated as empty. slot is a
    deterministic, contiguous, zero-based index within the shard, computed without any task processing a whole shard.
    Rows with the same id, including null, share a shard but get separate slots. Other columns are ignored, and empty
    input gives an empty result.
    """
    content = F.coalesce(text, F.lit("")).cast("binary")
    columns = ["doc_id", "size", "text_crc32"]
    metadata = docs.select(
        id_column, F.length(content).cast("long") + 1, F.crc32(content)
    ).toDF(*columns)
    shards = {
        "shard": assign_shard("doc_id", n_shards),
        "grown_shard": assign_shard("doc_id", n_shards + added_shards),
    }
    sharded = checkpointed(
        metadata.groupBy(*columns).agg(F.count("*").alias("copies")).withColumns(shards)
    )
    numbered = with_running_sum(
        sharded, "first_slot", F.col("copies"), ["shard"], hash_chunk(*columns), columns
    )
    slot = (F.col("first_slot") + F.col("copy")).alias("slot")
    return replicate_rows(numbered, "copies").select(
        *columns, "shard", slot, "grown_shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    shard_column: str = "shard",
) -> None:
    """Write ``df`` as Parquet to a new ``path``, partitioned by ``shard_column``. Multiple tasks can write one shard.

    Any existing ``shard_column`` is replaced, so previously written shards can be resharded.
    """
    df.withColumn(shard_column, assign_shard(key, n_shards)).hint(
        "rebalance", shard_column
    ).write.partitionBy(shard_column).parquet(path)


def find_rows_to_reshard(
    df: DataFrame, n_shards: int, added_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return, unchanged, the rows that move when shards are added. All other rows keep their shard."""
    return df.filter(assign_shard(key, n_shards + added_shards) >= n_shards)
