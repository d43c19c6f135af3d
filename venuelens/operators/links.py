"""Referential integrity metrics for foreign keys between tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_id_usage(
    source_counts: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return ``id, n_rows, n_repeats, known`` for every id on either side of a foreign key relationship.

    ``source_counts`` holds the distinct referencing rows with their occurrence ``count``. An id is ``known`` if it is
    in ``target_df``. A union and aggregation is used instead of a join, so hot keys are pre-aggregated on the map side.
    """
    source_ids = source_counts.selectExpr(
        f"{key} as id", "1 as n_rows", "count - 1 as n_repeats", "false as known"
    )
    target_ids = target_df.selectExpr(
        f"{key} as id", "0 as n_rows", "0 as n_repeats", "true as known"
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_repeats")]
    return (
        source_ids.union(target_ids)
        .groupBy("id")
        .agg(*sums, F.bool_or("known").alias("known"))
    )


def summarise_links(usage_df: DataFrame) -> DataFrame:
    """Aggregate a union of ``count_id_usage`` results into totals per ``link``."""
    is_orphan = ~F.col("known")
    return usage_df.groupBy("link").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_repeats").alias("n_repeats"),
        F.sum(F.when(is_orphan, F.col("n_rows")).otherwise(0)).alias("n_orphan_rows"),
        F.count_if(is_orphan).alias("n_orphan_ids"),
        F.count_if(F.col("n_rows") == 0).alias("n_unused"),
    )
