"""Ratios, means and number formatting with exact rounding, including ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fits any 64-bit integer. Dividing two values of this type gives 19 decimal places.
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integer columns, rounding half away from zero. Return null if the denominator is zero.

    Uses decimal division so that a quotient just below a rounding midpoint is never treated as a tie.
    """
    quotient = F.try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return F.round(quotient, scale).cast("double")


def exact_mean(value: Column, scale: int = 2) -> Column:
    """Aggregate values with `scale` decimal places into the double nearest to their exact mean.

    Values are summed as scaled integers, so the result is independent of row order.
    """
    scaled_value = F.round(value * 10**scale).cast("bigint")
    return F.try_divide(F.sum(scaled_value), F.count(scaled_value) * 10**scale)


def format_if_positive(value: Column) -> Column:
    """Format a positive `value` with one decimal place and no thousands separator; otherwise return null.

    Like Python's `f"{value:.1f}"`, this rounds the double's exact binary value, with ties to even.
    """
    return F.when(value > 0, F.call_function("format_number", value, F.lit("0.0")))
