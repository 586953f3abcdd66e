"""Helpers for referencing and comparing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(column) if isinstance(column, str) else column


def quoted(identifier: str) -> str:
    """Quote an identifier so that Spark reads it literally, even if it contains dots, spaces or backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def row_changed(
    old: Column | DataFrame, new: Column | DataFrame, check_cols: Sequence[str]
) -> Column:
    """Return true if two structs, or the two sides of a join, differ in any check column (null-safe)."""
    return F.struct(*(old[name] for name in check_cols)) != F.struct(
        *(new[name] for name in check_cols)
    )


def changed_columns(
    old: Column | DataFrame, new: Column | DataFrame, check_cols: Sequence[str]
) -> Column:
    """Return the names of the check columns that differ between two rows (null-safe)."""
    return matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in check_cols}
    )


def all_non_empty(col_names: Sequence[str]) -> Column:
    """Return true if none of the string columns is null or empty. Whitespace counts as non-empty."""
    return (
        F.array_min(
            F.array(*(F.zeroifnull(F.octet_length(name)) for name in col_names))
        )
        > 0
    )
