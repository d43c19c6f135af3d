"""Text cleaning, labels and row ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and each LF with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def path_to_column_name(path: Column | str) -> Column:
    """Convert a dotted path to a CSV column name by replacing dots with underscores and removing spaces."""
    return F.replace(F.replace(path, F.lit("."), F.lit("_")), F.lit(" "))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def format_compact_number(number: Column | str) -> Column:
    """Format a number as a plain decimal without trailing zeros: '4' for 4.0 and '3.5' for 3.5."""
    return F.call_function("format_number", number, F.lit("0." + "#" * 30))


def row_id(*keys: str) -> Column:
    """Hash the non-null key columns into a string surrogate key that is stable across reruns and task retries."""
    key_strings = [F.col(key).cast("string") for key in keys]
    return F.md5(
        F.concat_ws(
            ":", *[F.length(key_string) for key_string in key_strings], *key_strings
        )
    )


def marker_title(name: Column | str, stars_text: Column | str) -> Column:
    return F.concat(null_to_empty(name), F.lit(" - "), null_to_empty(stars_text))


def marker_info(
    name: Column | str, stars_text: Column | str, address: Column | str
) -> Column:
    return F.concat(
        null_to_empty(name),
        F.lit("\nRating:"),
        null_to_empty(stars_text),
        F.lit("\nAddress:"),
        null_to_empty(address),
    )


def alert_message(name: Column | str, address: Column | str) -> Column:
    return F.format_string(
        "Hey! Check out %s! It is just near by at %s.",
        null_to_empty(name),
        null_to_empty(address),
    )
