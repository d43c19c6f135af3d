"""Strict numeric parsing, rounding and error metrics. Parsers return null on invalid input instead of raising."""

from decimal import Decimal
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DECIMAL_PARTS_PATTERN = r"\A *([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces. Decimals such as '3.0' are invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_part(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero, returning null if the result overflows 32 bits.

    Truncation is done on the string to avoid floating-point rounding.
    """
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    int_len = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    truncated = F.concat(
        sign, F.rpad(digits, int_len.cast("int"), F.lit("0"))
    ).try_cast("int")
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.when((digits == "") | (int_len < 1), 0).when(int_len <= 10, truncated),
    )


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


def round_rating(rating: Column) -> Column:
    """Round a predicted rating half-even to two decimal places for storage, without clipping to the star scale.

    Values that overflow decimal(10,2) are clamped to its range. This only happens if a review has an extreme rating.
    """
    rounded = F.rint(rating * 100)
    hundredths = (
        F.when(F.abs(rounded) < 1e10, rounded)
        .otherwise(F.sign(rating) * (1e10 - 1))
        .cast("bigint")
    )
    return (hundredths * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def rmse(observed: Column, predicted: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    error = observed.cast("double") - predicted.cast("double")
    return F.sqrt(F.avg(error * error))


def dot(left: str, right: str, length: int, start: int = 0) -> Column:
    """Compute the double-precision dot product of ``length`` elements of two float array columns.

    The sum is unrolled because Spark supports codegen for arithmetic but interprets higher-order array functions.
    Terms are grouped in parentheses to keep the expression tree shallow.
    """
    terms = (
        f"double({left}[{i}]) * {right}[{i}]" for i in range(start, start + length)
    )
    return F.expr(" + ".join(f"({' + '.join(group)})" for group in batched(terms, 10)))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudo-random number in [0, 1), independent of partitioning and row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
