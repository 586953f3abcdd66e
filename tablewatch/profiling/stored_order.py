"""Statistics on the physical order of rows in a table's files.

The profiling functions require either a DataFrame read directly from Parquet or an explicit ``position``: a pair of
expressions giving each row's file and its zero-based, contiguous row index within that file.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tablewatch.functions.columns import ColumnOrName, as_column, quoted
from tablewatch.functions.numbers import rounded_percent, sum_or_zero, widen_integer
from tablewatch.functions.times import time_to_epoch
from tablewatch.kernels.descents import summarize_stretches
from tablewatch.operators.running import with_row_number
from tablewatch.operators.skew import lookup_join_narrow
from tablewatch.schemas import LOG_COLUMNS
from tablewatch.workspace import materialize

Position = tuple[ColumnOrName, ColumnOrName]

_STORED_POSITION: Position = ("_metadata.file_path", "_metadata.row_index")


def profile_unsorted(
    df: DataFrame, sort_key: str, position: Position | None = None
) -> DataFrame:
    """Return the count (``unsorted_rows``) and percentage (``unsorted``) of out-of-order rows.

    A row is out of order if its key is less than the previous row's in the same file. Comparisons with null never
    count. Rows are compared map-side; only the endpoints of each scanned segment are shuffled, for comparison with
    adjacent segments.
    """
    return _get_segment_boundaries(df, sort_key, position).agg(
        *_build_unsorted_aggregates()
    )


def profile_stored_order(
    df: DataFrame,
    sort_key: str,
    zone_rows: int = 1000,
    position: Position | None = None,
) -> DataFrame:
    """Compute the ``profile_unsorted`` columns and ``vacuum_sort_benefit`` in a single scan."""
    key_type = df.schema[sort_key].dataType
    zones = _get_segment_boundaries(df, sort_key, position, zone_rows).groupBy(
        "file", F.expr(f"border div {zone_rows}")
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "descents")]
    bounds = [
        _to_numeric_key(F.min("low"), key_type).alias("low"),
        _to_numeric_key(F.max("high"), key_type).alias("high"),
    ]
    sort_benefit = estimate_sort_benefit("low", "high").alias("vacuum_sort_benefit")
    return zones.agg(*totals, *bounds).agg(*_build_unsorted_aggregates(), sort_benefit)


def profile_sort_benefit(
    df: DataFrame,
    sort_key: str,
    zone_rows: int = 1000,
    position: Position | None = None,
) -> DataFrame:
    """Compute ``zone_count`` and ``vacuum_sort_benefit`` for zones of ``zone_rows`` rows.

    The benefit is 0 unless the sort key is numeric or temporal.
    """
    key_type = df.schema[sort_key].dataType
    zones = (
        _select_keys_with_position(df, sort_key, position)
        .groupBy("file", F.call_function("div", F.col("row"), F.lit(zone_rows)))
        .agg(
            _to_numeric_key(F.min("key"), key_type).alias("low"),
            _to_numeric_key(F.max("key"), key_type).alias("high"),
        )
    )
    return zones.agg(
        F.count("*").alias("zone_count"),
        estimate_sort_benefit("low", "high").alias("vacuum_sort_benefit"),
    )


def estimate_sort_benefit(
    min_key: ColumnOrName, max_key: ColumnOrName, range_width: Column | None = None
) -> Column:
    """Return an aggregate over zone key ranges that estimates the percentage of zone reads sorting would save.

    A lookup reads every zone whose range contains its key. Sorted zones would cover the overall range exactly once.
    An input row can represent multiple zones if ``range_width`` gives the sum of their range widths.
    """
    total_width = F.sum(
        widen_integer(max_key) - widen_integer(min_key)
        if range_width is None
        else range_width
    )
    key_span = widen_integer(F.max(max_key)) - widen_integer(F.min(min_key))
    dtype = LOG_COLUMNS["vacuum_sort_benefit"]
    return F.zeroifnull(
        rounded_percent(
            F.greatest(total_width - key_span, F.lit(0)), total_width, dtype
        )
    ).cast(dtype)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add one-based ``file_no`` and ``row_no`` to rows from a single Spark write, numbering files in write order."""
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "row_no": F.col("_metadata.row_index") + 1,
        }
    )
    # Spark file names contain the task number and a counter per task and directory. Both vary in width, so
    # lexicographic order is not enough.
    directory, task_id = (
        F.regexp_extract("_file", r"^(.*)/part-(\d+)", group) for group in (1, 2)
    )
    write_order = [task_id.cast("long"), directory, F.length("_file"), "_file"]
    files = with_row_number(
        materialize(indexed_df.select("_file").distinct()), [], write_order, "file_no"
    )
    numbered_df = lookup_join_narrow(indexed_df, files, ["_file"], "inner")
    return numbered_df.select(*df.columns, F.col("file_no").cast("int"), "row_no")


def _get_segment_boundaries(
    df: DataFrame,
    sort_key: str,
    position: Position | None,
    zone_rows: int | None = None,
) -> DataFrame:
    """Return one row per ``file`` and segment boundary (``border``), summarizing the segment that starts there.

    ``descents`` includes any decrease in the key across the boundary.
    """
    bound_cols = ["low", "high"] if zone_rows else []
    key_fields = (
        f"{name} {df.schema[sort_key].dataType.simpleString()}"
        for name in ["first_key", "last_key", *bound_cols]
    )
    segments = _select_keys_with_position(df, sort_key, position).mapInArrow(
        partial(summarize_stretches, zone_rows=zone_rows),
        f"file long, first_row long, row_count long, descents long, {', '.join(key_fields)}",
    )
    is_start = F.col("border") == F.col("first_row")
    is_descent = F.max(F.when(is_start, F.col("first_key"))) < F.max(
        F.when(~is_start, F.col("last_key"))
    )
    return (
        segments.withColumn(
            "border",
            F.explode(F.array("first_row", F.col("first_row") + F.col("row_count"))),
        )
        .groupBy("file", "border")
        .agg(
            F.sum(F.when(is_start, F.col("row_count"))).alias("row_count"),
            (
                F.sum(F.when(is_start, F.col("descents")))
                + F.zeroifnull(is_descent.cast("int"))
            ).alias("descents"),
            *(F.max(F.when(is_start, F.col(name))).alias(name) for name in bound_cols),
        )
    )


def _build_unsorted_aggregates() -> list[Column]:
    total_rows = sum_or_zero("row_count")
    unsorted_rows = sum_or_zero("descents")
    unsorted_pct = rounded_percent(unsorted_rows, total_rows, LOG_COLUMNS["unsorted"])
    return [
        total_rows.alias("tbl_rows"),
        unsorted_rows.alias("unsorted_rows"),
        unsorted_pct.alias("unsorted"),
    ]


def _select_keys_with_position(
    df: DataFrame, sort_key: str, position: Position | None
) -> DataFrame:
    file_col, row_index = map(as_column, position or _STORED_POSITION)
    key = F.col(quoted(sort_key))
    return df.select(
        F.xxhash64(file_col).alias("file"),
        row_index.cast("long").alias("row"),
        key.alias("key"),
    )


def _to_numeric_key(key: Column, key_type: DataType) -> Column:
    """Map the key to an integer on a linear scale, or to null for types with no numeric distance, such as strings."""
    if isinstance(key_type, IntegralType | DateType | TimestampType | TimestampNTZType):
        return time_to_epoch(key, key_type)
    if isinstance(key_type, FractionalType):
        return (key.cast("double") * 1e6).try_cast("decimal(24,0)")
    return F.lit(None).cast("long")
