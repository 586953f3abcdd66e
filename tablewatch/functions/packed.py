"""Parsers for statistics that the warehouse encodes as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName, as_column
from tablewatch.functions.times import parse_time


def parse_risk_event(text: ColumnOrName) -> Column:
    """Parse 'kind|number|time' into a struct of risk_type, risk_number and occurred_at; null if malformed."""
    fields = F.split(text, r"\|", 3)
    occurred_at = parse_time(F.get(fields, 2), allow_fraction=False)
    return F.when(
        as_column(text).rlike(r"\A[^|]++\|\d{1,9}\|") & occurred_at.isNotNull(),
        F.struct(
            F.get(fields, 0).alias("risk_type"),
            F.get(fields, 1).try_cast("int").alias("risk_number"),
            occurred_at.alias("occurred_at"),
        ),
    )


def is_auto_diststyle(diststyle: ColumnOrName) -> Column:
    """Return true if the warehouse chose the distribution style automatically, reported as 'AUTO(...)'."""
    return _is_wrapped_in("AUTO", as_column(diststyle))


def unwrap_diststyle(diststyle: ColumnOrName) -> Column:
    """Strip the 'AUTO(...)' wrapper from a distribution style."""
    return F.regexp_replace(diststyle, r"(?s)\AAUTO\((.*)\)\z", "$1")


def dist_kind(diststyle: ColumnOrName) -> Column:
    """Classify a distribution style as 'EVEN', 'ALL', 'KEY' or 'UNKNOWN'."""
    style = unwrap_diststyle(diststyle)
    return (
        F.when(style.isin("EVEN", "ALL"), style)
        .when(_is_wrapped_in("KEY", style), "KEY")
        .otherwise("UNKNOWN")
    )


def sort_kind(sortkey: ColumnOrName) -> Column:
    """Classify a sort key as 'none' if null, 'auto' if chosen by the warehouse, or 'manual' otherwise."""
    key = as_column(sortkey)
    return (
        F.when(key.isNull(), "none")
        .when(key.startswith("AUTO("), "auto")
        .otherwise("manual")
    )


def sort_column(sortkey: ColumnOrName) -> Column:
    """Extract the column name from 'col' or 'AUTO(SORTKEY(col))'; null for 'AUTO(SORTKEY)' (no column chosen yet)."""
    auto_column = F.regexp_extract(sortkey, r"(?s)\AAUTO\(SORTKEY\((.+)\)\)\z", 1)
    return F.when(
        sort_kind(sortkey) == "auto", F.nullif(auto_column, F.lit(""))
    ).otherwise(as_column(sortkey))


def _is_wrapped_in(keyword: str, text: Column) -> Column:
    return text.isNotNull() & text.startswith(f"{keyword}(") & text.endswith(")")
