"""Casts with warehouse semantics: strings are truncated, numbers round half away from zero and overflow is an error.

The behavior is the same whether or not the session runs in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    VarcharType,
)

from tablewatch.functions.columns import ColumnOrName, as_column


def cast_varchar(column: ColumnOrName, length: int) -> Column:
    """Cast to string and truncate to ``length`` code points, matching a VARCHAR column of that length."""
    text = as_column(column).cast("string")
    # Check the already known byte length first, because substring scans and copies the string even if it fits.
    return F.when(
        F.octet_length(text) > length, F.substring(text, 1, length)
    ).otherwise(text)


def try_cast_number(column: ColumnOrName, dtype: DataType) -> Column:
    """Round and cast to an integer or decimal type, returning null on overflow."""
    value = as_column(column)
    if isinstance(dtype, IntegralType):
        value = value.try_cast("decimal(38,0)")
    return value.try_cast(dtype.simpleString())


def cast_decimal(column: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast to a decimal; the job fails if the rounded value overflows."""
    return _cast_number(as_column(column), DecimalType(precision, scale))


def cast_integer(column: ColumnOrName, dtype: IntegralType) -> Column:
    """Cast to an integer type, rounding rather than truncating; the job fails on overflow."""
    return _cast_number(as_column(column), dtype)


def cast_timestamp(column: ColumnOrName) -> Column:
    """Cast to a timestamp without time zone."""
    return as_column(column).cast("timestamp_ntz")


def cast_to(column: ColumnOrName, dtype: DataType) -> Column:
    """Cast to ``dtype`` using the warehouse semantics for that type."""
    match dtype:
        case VarcharType():
            return cast_varchar(column, dtype.length)
        case DecimalType():
            return cast_decimal(column, dtype.precision, dtype.scale)
        case IntegralType():
            return cast_integer(column, dtype)
        case TimestampNTZType():
            return cast_timestamp(column)
    return as_column(column).cast(dtype)


def _cast_number(value: Column, dtype: DataType) -> Column:
    message = F.format_string(
        f"numeric overflow: %s does not fit {dtype.simpleString()}",
        value.cast("string"),
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(try_cast_number(value, dtype), F.raise_error(message)),
    )
