"""Parse collector lines, one JSON object per observation, and validate them against the log schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, VarcharType

from tablewatch.functions.casts import try_cast_number
from tablewatch.functions.columns import all_non_empty
from tablewatch.functions.documents import (
    is_present,
    json_number,
    json_string,
    parse_object,
)
from tablewatch.functions.identity import batch_id_from_time
from tablewatch.functions.times import parse_time
from tablewatch.schemas import (
    BATCH_ID,
    LOG_COLUMNS,
    NAME_COLUMNS,
    OBSERVED_AT,
    REJECT_COLUMNS,
)

_PAYLOAD_COLUMNS = {
    name: dtype for name, dtype in LOG_COLUMNS.items() if name != BATCH_ID
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``payload`` into the log columns and add a rejection ``reason``, which is null for valid lines.

    The reason is the first match among 'not_a_json_object', 'bad_value: <columns>' (wrong JSON type, out of
    range, invalid timestamp or too long), 'incomplete_name' and 'no_time'. Missing fields are null, unknown fields
    are ignored and numbers round half away from zero.
    """
    parsed = lines.withColumn("_json", parse_object("payload", _PAYLOAD_COLUMNS))
    raw_values = {name: F.col(f"_json.{name}") for name in _PAYLOAD_COLUMNS}
    typed = parsed.withColumns(
        {
            name: _cast_json_value(raw_values[name], dtype)
            for name, dtype in _PAYLOAD_COLUMNS.items()
        }
    )
    invalid_columns = F.concat_ws(
        ", ",
        *(
            F.when(F.isnull(name) & is_present(value), name)
            for name, value in raw_values.items()
        ),
    )
    reason = (
        F.when(F.isnull("_json"), "not_a_json_object")
        .when(invalid_columns != "", F.concat(F.lit("bad_value: "), invalid_columns))
        .when(~all_non_empty(NAME_COLUMNS), "incomplete_name")
        .when(F.isnull(OBSERVED_AT), "no_time")
    )
    return typed.withColumns(
        {BATCH_ID: batch_id_from_time(OBSERVED_AT), "reason": reason}
    ).drop("_json")


def get_accepted_lines(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid lines as log rows, passing through the ``keep`` columns."""
    return validated.filter(F.isnull("reason")).select(*LOG_COLUMNS, *keep)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines in raw form, with the rejection reason."""
    return validated.filter(F.isnotnull("reason")).select(*REJECT_COLUMNS)


def _cast_json_value(value: Column, dtype: DataType) -> Column:
    """Cast a JSON value to ``dtype``, returning null if it is invalid for that type."""
    if isinstance(dtype, NumericType):
        return try_cast_number(json_number(value), dtype)
    text = json_string(value)
    if isinstance(dtype, TimestampNTZType):
        return parse_time(text)
    if isinstance(dtype, VarcharType):
        return F.when(F.length(text) <= dtype.length, text)
    return text
