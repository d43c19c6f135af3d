"""Helpers for filtering and replicating whole rows, regardless of schema or duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.joins import BROADCAST_ROWS

_COPIES_PER_BATCH = 1 << 18
_BLOOM_FILTER_WORDS = 1 << 22


def to_keyed_rows(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return key, text and row (a struct of all columns). Keys sort by id, nulls last, and match if id and text do."""
    key = F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    return docs.select(
        key.alias("key"), F.col(text).alias("text"), F.struct("*").alias("row")
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti-join the output of ``to_keyed_rows`` against ``keys``, a materialized DataFrame of ``n_keys`` rows.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast instead and only possible matches are
    shuffled for an exact join. This reads the input twice, which is cheaper than shuffling every text.
    """
    if n_keys <= BROADCAST_ROWS:
        return df.join(F.broadcast(keys), "key", "left_anti")
    flagged = flag_bloom_matches(df, keys, "key")
    false_positives = flagged.filter("suspect").join(keys, "key", "left_anti")
    return flagged.filter("NOT suspect").unionByName(false_positives).drop("suspect")


def flag_bloom_matches(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Add a suspect flag that is true if the value of ``column`` occurs in ``members``, with rare false positives.

    ``df`` is not shuffled. It is joined to a broadcast Bloom filter of at most ``_BLOOM_FILTER_WORDS`` longs, where
    each member sets three bits in one long. The false positive rate is about 1% at twenty million members.
    """
    word_index = F.expr(
        f"pmod(shiftright(xxhash64({column}), 18), {_BLOOM_FILTER_WORDS})"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({column}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = members.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    joined = df.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    return joined.withColumn(
        "suspect", F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("word", "bits")


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times with a zero-based copy index. Batching keeps memory low even for billions."""
    last_index = F.col(count_column) - 1
    batches = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BATCH)))
    )
    copy_indices = F.sequence(
        "copy", F.least(last_index, F.col("copy") + _COPIES_PER_BATCH - 1)
    )
    return batches.withColumn("copy", F.explode(copy_indices)).drop(count_column)
