"""Times are zone-less UTC throughout; nothing here depends on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablewatch.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def resolve_run_time(now: datetime | None = None) -> datetime:
    """``now``, or the present time, as zone-less UTC. A job takes it once and hands it to all its steps."""
    moment = now or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    """A zone-less literal. ``lit`` would read the value in the machine's zone."""
    return F.lit(resolve_run_time(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now(now: datetime | None = None) -> Column:
    """The run time as a constant, the same in every action that uses the column."""
    return time_literal(resolve_run_time(now))


def epoch_second(time: ColumnOrName) -> Column:
    """Whole seconds since 1970, rounded down."""
    return F.floor(_seconds_since_epoch(time)).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Microseconds since 1970."""
    return (_seconds_since_epoch(time) * 1_000_000).cast("long")


def time_to_epoch(value: ColumnOrName, dtype: DataType) -> Column:
    """A date as days and a timestamp as microseconds since 1970; a value of any other type as it is."""
    match dtype:
        case TimestampNTZType():
            return epoch_micros(value)
        case TimestampType():
            return F.unix_micros(value)
        case DateType():
            return F.unix_date(value)
    return as_column(value)


def instant_to_utc(instant: ColumnOrName) -> Column:
    """The zone-less UTC reading of a zoned timestamp."""
    return time_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def to_day(time: ColumnOrName) -> Column:
    """The calendar day."""
    return as_column(time).cast("date")


def week_start(time: ColumnOrName) -> Column:
    """The Monday that starts the week."""
    return F.trunc(to_day(time), "week")


def parse_time(text: ColumnOrName, allow_fraction: bool = True) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS'. Any other layout and any impossible time give null."""
    fraction = r"(\.\d+)?" if allow_fraction else ""
    value = as_column(text)
    return F.when(
        value.rlike(rf"\A{_TIMESTAMP_PATTERN}{fraction}\z"),
        value.try_cast("timestamp_ntz"),
    )


def format_time(time: ColumnOrName) -> Column:
    """Write 'YYYY-MM-DD HH:MM:SS.ffffff'. ``date_format`` would shift times that daylight saving skips."""
    text = as_column(time).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def _seconds_since_epoch(time: ColumnOrName) -> Column:
    return (as_column(time) - time_literal(_EPOCH)).cast("decimal(18,6)")
