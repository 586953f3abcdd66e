"""Exact arithmetic on counts and sizes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewatch.functions.columns import ColumnOrName, as_column


def widen_integer(column: ColumnOrName) -> Column:
    """Cast an integer to decimal(38,0) so that sums, differences and small multiples cannot overflow."""
    return as_column(column).cast("decimal(38,0)")


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.zeroifnull(F.sum(column))


def bytes_to_mib(byte_count: ColumnOrName) -> Column:
    """Convert bytes to MiB, rounding up."""
    return -F.shiftright(-as_column(byte_count), 20)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, dtype: DecimalType
) -> Column:
    """Divide two integers, rounding half away from zero; null for a zero denominator.

    Integer division avoids the double rounding of floating-point and decimal division, which can round up a
    value just below the halfway point.
    """
    digits = dtype.scale + 1
    truncated = F.call_function(
        "div",
        widen_integer(numerator) * 10**digits,
        F.nullifzero(widen_integer(denominator)),
    )
    return (truncated * F.lit(Decimal(1).scaleb(-digits))).cast(dtype.simpleString())


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, dtype: DecimalType
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``, or null if ``total`` is zero."""
    return rounded_ratio(widen_integer(part) * 100, total, dtype)
