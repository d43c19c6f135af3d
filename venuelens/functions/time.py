"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
ALLOWED_DELAY_MICROS = 60 * MINUTE_MICROS

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def to_utc_ntz(ts: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))


def utc_now() -> Column:
    return to_utc_ntz(F.current_timestamp())


def truncate_to_hour(ts: Column | str) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def epoch_micros(ts: Column | str) -> Column:
    since_epoch = F.to_timestamp_ntz(ts) - F.expr(_EPOCH)
    return F.call_function("div", since_epoch, F.expr("interval '0.000001' second"))


def is_late_arrival() -> Column:
    """Check whether a ping was received more than an hour after its device-reported event time."""
    return epoch_micros("received_at") - epoch_micros("ts") > ALLOWED_DELAY_MICROS


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exactly yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
