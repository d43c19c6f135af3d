"""Weekly check-ins stored as an array of 168 hourly counts. Hour H of day D (0 is Sunday) is at index 24 * D + H.

The counts stay in arrays through joins and shuffles, and are exploded into hourly rows only in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.maps import values_at

WEEK_HOURS = 168
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
GRID_COLUMNS = [f"checkin_info_{hour}_{day}" for day in range(7) for hour in range(24)]
GRID_KEYS = [f"{hour}-{day}" for day in range(7) for hour in range(24)]


def week_from_cells(sparse_counts: Column) -> Column:
    """Build a weekly array from a sparse map keyed by 'H-D'. Missing counts default to 0 and other keys are ignored."""
    return F.transform(
        values_at(sparse_counts, GRID_KEYS), lambda count: F.coalesce(count, F.lit(0))
    )


def shift_week(week: Column | str, hours: Column | str) -> Column:
    """Shift every count ``hours`` later (or earlier, if negative); Saturday night wraps to Sunday morning."""
    return F.slice(
        F.concat(week, week),
        WEEK_HOURS + 1 - F.pmod(hours, F.lit(WEEK_HOURS)),
        WEEK_HOURS,
    )


def week_total(week: Column | str) -> Column:
    """Sum a week's counts as a bigint, treating null counts as 0."""
    return F.aggregate(
        week,
        F.lit(0).cast("bigint"),
        lambda total, count: total + F.coalesce(count, F.lit(0)),
    )


def day_of(hour_of_week: Column) -> Column:
    return (hour_of_week / 24).cast("int")


def hour_of(hour_of_week: Column) -> Column:
    return (hour_of_week % 24).cast("int")


def day_name(day: Column) -> Column:
    return F.get(F.array(*map(F.lit, DAY_NAMES)), day)
