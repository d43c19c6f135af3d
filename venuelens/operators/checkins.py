"""Weekly check-in grids and their conversion from the exporter's time zone to local time."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.week import GRID_KEYS, day_of, hour_of, shift_week
from venuelens.operators.columns import drop_matching_columns
from venuelens.session import get_task_count

# A state needs more businesses than this to get hourly check-ins.
SMALL_STATE_SIZE = 100


def grids_to_weeks(grids: DataFrame) -> DataFrame:
    """Convert a table with one column per grid cell to ``business_id, week``, deduplicated by business.

    Cell columns are named checkin_info_H_D or, in flattened JSON, checkin_info_H-D or checkin_info.H-D, and may be
    strings. Null cells stay null.
    """
    count_exprs = {}
    for name, data_type in drop_matching_columns(grids, "type").dtypes:
        if cell_match := re.fullmatch(r"checkin_info[._](\d+)[-_](\d)", name):
            count_expr = (
                f"`{name}`"
                if data_type == "int"
                else f"try_cast(try_cast(`{name}` as double) as int)"
            )
            count_exprs.setdefault(cell_match.expand(r"\1-\2"), count_expr)
    cells_sql = ", ".join(count_exprs.get(key, "int(null)") for key in GRID_KEYS)
    return grids.selectExpr(
        "business_id", f"array({cells_sql}) as week"
    ).dropDuplicates(["business_id"])


def count_businesses_by_state(businesses: DataFrame) -> DataFrame:
    return businesses.groupBy("state").agg(F.count("*").alias("n_businesses"))


def get_large_states(
    businesses: DataFrame, small_state_size: int = SMALL_STATE_SIZE
) -> DataFrame:
    return count_businesses_by_state(businesses).filter(
        F.col("state").isNotNull() & (F.col("n_businesses") > small_state_size)
    )


def to_local_weeks(
    weeks: DataFrame, businesses: DataFrame, time_zones: DataFrame
) -> DataFrame:
    """Shift weeks to local time and add ``state``, keeping only businesses whose state is in ``time_zones``."""
    offsets = businesses.select("business_id", "state").join(
        time_zones.select("state", "hour_offset"), "state"
    )
    return (
        weeks.join(offsets, "business_id")
        .withColumn("week", shift_week("week", "hour_offset"))
        .drop("hour_offset")
    )


def get_large_state_weeks(
    weeks: DataFrame,
    businesses: DataFrame,
    time_zones: DataFrame,
    small_state_size: int = SMALL_STATE_SIZE,
) -> DataFrame:
    """Return the weeks to publish: ``to_local_weeks`` restricted to large states."""
    # A semi join tells Spark the result is no larger than time_zones, which avoids shuffling businesses by state.
    return to_local_weeks(
        weeks,
        businesses,
        time_zones.join(
            get_large_states(businesses, small_state_size), "state", "left_semi"
        ),
    )


def explode_to_hours(weeks: DataFrame) -> DataFrame:
    """Explode ``week`` into 168 rows of ``day, hour, checkin``, filling null cells with 0."""
    other_columns = [name for name in weeks.columns if name != "week"]
    return weeks.select(
        *other_columns, F.posexplode_outer("week").alias("slot", "cell")
    ).select(
        *other_columns,
        day_of(F.col("slot")).alias("day"),
        hour_of(F.col("slot")).alias("hour"),
        F.zeroifnull("cell").alias("checkin"),
    )


def repartition_weeks(weeks: DataFrame, key: str = "business_id") -> DataFrame:
    """Repartition weeks across all tasks before exploding them, as AQE would size tasks by the unexploded data."""
    return weeks.repartition(get_task_count(weeks.sparkSession), key)


def weeks_from_hours(hours: DataFrame) -> DataFrame:
    """Collect hourly rows into weeks, reversing ``explode_to_hours``. Requires all 168 rows for each business."""
    cells = F.sort_array(F.collect_list(F.struct("day", "hour", "checkin")))
    return hours.groupBy("business_id").agg(cells["checkin"].alias("week"))
