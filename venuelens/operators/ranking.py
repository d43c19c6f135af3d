"""Select the top-k or latest rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rn``.

    Spark optimises this pattern into a window group limit on both sides of the shuffle, so even a huge group sends only
    ``k`` rows per map task. ``order_by`` must define a total ordering, or the result is non-deterministic.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("rn", row_number).filter(F.col("rn") <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key: the row with the highest ``version_cols`` values."""
    return top_k(df, keys, [F.desc(column) for column in version_cols], 1).drop("rn")
