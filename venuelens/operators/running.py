"""Running aggregates over groups that are too large for one task.

An expression splits each group into chunks. Rows are ordered by chunk, then by ``order_by`` within the chunk. One
window aggregates within each chunk, and a second window over one summary row per chunk aggregates the preceding
chunks. The input is read twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.operators.joins import join_null_safe
from venuelens.session import checkpointed

HASH_CHUNKS = 4096

_LARGEST_INT = 2**31 - 1


def hash_chunk(*keys: str) -> Column:
    """Hash the keys to a chunk id, for numbering rows in an arbitrary order that depends only on their keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_CHUNKS))


def with_running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows. A value of 1 gives zero-based row numbers."""
    scanned = _prefix_scan(df, F.sum, value, group_by, chunk, order_by)
    return scanned.withColumn(
        name, F.zeroifnull("_carried") + F.zeroifnull("_within")
    ).drop("_carried", "_within")


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the maximum non-null ``value`` over the group's preceding rows.

    For a struct whose leading fields are the ``order_by`` columns, this is equivalent to ``lag``.
    """
    scanned = _prefix_scan(df, F.max, value, group_by, chunk, order_by)
    return scanned.withColumn(name, F.greatest("_carried", "_within")).drop(
        "_carried", "_within"
    )


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint the rows and number them from 0 in their current order, as ints, or longs if ints would overflow.

    The existing partitions serve as chunks, so only one summary row per partition is shuffled.
    """
    indexed = checkpointed(
        df.withColumns(
            {"_chunk": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    offsets, n_rows = {}, 0
    for chunk, min_id, size in sorted(
        indexed.groupBy("_chunk").agg(F.min(name), F.count("*")).collect()
    ):
        offsets[chunk] = min_id - n_rows
        n_rows += size
    offset = F.get(
        F.lit([offsets.get(chunk, 0) for chunk in range(max(offsets, default=0) + 1)]),
        "_chunk",
    )
    return indexed.withColumn(
        name, (F.col(name) - offset).cast("int" if n_rows <= _LARGEST_INT else "long")
    ).drop("_chunk")


def _prefix_scan(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    group_by: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    chunked = df.withColumns({"_chunk": chunk, "_value": value})
    row_window = (
        Window.partitionBy(*group_by, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy(*group_by)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_prefixes = (
        chunked.groupBy(*group_by, "_chunk")
        .agg(agg_func("_value").alias("_value"))
        .select(
            *group_by, "_chunk", agg_func("_value").over(chunk_window).alias("_carried")
        )
    )
    row_prefixes = chunked.withColumn("_within", agg_func("_value").over(row_window))
    return join_null_safe(row_prefixes, chunk_prefixes, [*group_by, "_chunk"]).drop(
        "_chunk", "_value"
    )
