"""Statistics computed from a table's rows. Each is an aggregation that reads only the columns it needs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablewatch.functions.columns import quoted
from tablewatch.functions.numbers import rounded_ratio, sum_or_zero
from tablewatch.functions.sketches import distinct_estimate, distinct_sketch
from tablewatch.operators.keyed import union_all
from tablewatch.schemas import LOG_COLUMNS

# A frequent-items sketch of this size has a count error below 0.1 percent of the total rows.
_MAX_SKETCH_ITEMS = 4096
_PARTITIONS_PER_BLOCK = 256


def profile_rows(
    df: DataFrame, delete_condition: Column | str | None = None
) -> DataFrame:
    """Count all rows (``tbl_rows``) and those that are not soft-deleted (``estimated_visible_rows``)."""
    return df.agg(
        F.count("*").alias("tbl_rows"),
        _count_visible_rows(delete_condition).alias("estimated_visible_rows"),
    )


def profile_string_width(df: DataFrame) -> DataFrame:
    """Return the longest top-level string's byte length (``max_varchar``) and ``widest_column``; 0 and null if none."""
    names, widths = _max_string_widths(df)
    max_width = F.array_max("widths")
    return df.agg(widths.alias("widths")).select(
        F.zeroifnull(max_width).alias("max_varchar"),
        F.get(
            F.lit(names).cast("array<string>"),
            F.array_position("widths", max_width) - 1,
        ).alias("widest_column"),
    )


def profile_row_skew(
    df: DataFrame,
    dist_key: str,
    num_buckets: int = 8,
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Compute ``skew_rows`` for a distribution key: the row ratio of the largest to the smallest non-empty bucket.

    Integer keys are bucketed by value modulo ``num_buckets``, with nulls in bucket 0; other keys are hashed first.
    ``bucket_expr`` overrides this bucketing.
    """
    bucket_id = (
        _compute_bucket_id(df, dist_key, num_buckets)
        if bucket_expr is None
        else bucket_expr
    )
    bucket_counts = df.groupBy(bucket_id.alias("bucket")).count()
    return bucket_counts.agg(
        F.count("*").cast("int").alias("used_buckets"),
        F.max("count").alias("max_rows"),
        F.min("count").alias("min_rows"),
    ).withColumn(
        "skew_rows", rounded_ratio("max_rows", "min_rows", LOG_COLUMNS["skew_rows"])
    )


def profile_contents(
    df: DataFrame,
    delete_condition: Column | str | None = None,
    dist_key: str | None = None,
    num_buckets: int = 8,
) -> DataFrame:
    """Compute row counts, ``max_varchar`` and ``skew_rows`` (null without a distribution key) in a single scan."""
    bucket_stats = df.groupBy(
        *([] if dist_key is None else [_compute_bucket_id(df, dist_key, num_buckets)])
    ).agg(
        F.count("*").alias("rows"),
        _count_visible_rows(delete_condition).alias("visible"),
        F.array_max(_max_string_widths(df)[1]).alias("width"),
    )
    skew = rounded_ratio(F.max("rows"), F.min("rows"), LOG_COLUMNS["skew_rows"])
    return bucket_stats.agg(
        sum_or_zero("rows").alias("tbl_rows"),
        sum_or_zero("visible").alias("estimated_visible_rows"),
        F.zeroifnull(F.max("width")).alias("max_varchar"),
        F.when(F.lit(dist_key is not None), skew).alias("skew_rows"),
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""

    def summarize_column(column: Column) -> Column:
        return F.struct(
            F.count_if(column.isNull()).alias("nulls"),
            distinct_sketch(column).alias("sketch"),
        )

    # An empty table produces no partial aggregates, so add a row per column to keep every column in the result.
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        union_all(
            [
                _aggregate_partition_blocks(df, df.columns, summarize_column),
                column_names,
            ]
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("summary.nulls").alias("null_count"),
            distinct_estimate(F.hll_union_agg("summary.sketch")).alias(
                "approx_distinct"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.015
) -> DataFrame:
    """Find each column's values, including null, that account for approximately ``min_share`` of the rows or more.

    A single scan builds fixed-size sketches, so the shuffle size does not grow with cardinality.
    """
    max_items_tracked = F.lit(_MAX_SKETCH_ITEMS)
    top_k = F.lit(min(int(2 / min_share), _MAX_SKETCH_ITEMS))

    def build_sketch(column: Column) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", column.cast("string"), max_items_tracked
        )

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_items_tracked
    )
    frequent_items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        _aggregate_partition_blocks(df, columns, build_sketch)
        .groupBy("column_name")
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )


def _count_visible_rows(delete_condition: Column | str | None) -> Column:
    is_deleted = (
        F.expr(delete_condition)
        if isinstance(delete_condition, str)
        else delete_condition
    )
    return F.count("*") if is_deleted is None else F.count("*") - F.count_if(is_deleted)


def _max_string_widths(df: DataFrame) -> tuple[list[str], Column]:
    names = sorted(
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return names, F.array(
        *(F.max(F.octet_length(quoted(name))) for name in names)
    ).cast("array<int>")


def _compute_bucket_id(df: DataFrame, dist_key: str, num_buckets: int) -> Column:
    key = F.col(quoted(dist_key))
    numeric_key = (
        F.zeroifnull(key)
        if isinstance(df.schema[dist_key].dataType, IntegralType)
        else F.xxhash64(key)
    )
    return F.pmod(numeric_key, F.lit(num_buckets))


def _aggregate_partition_blocks(
    df: DataFrame, columns: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return partial aggregates (``column_name``, ``summary``, ``rows``) per column and block of input partitions.

    A plain global aggregation would send the sketches from every partition of a large table to a single task.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            agg_func(F.col(quoted(name))).alias("summary"),
        )
        for name in columns
    ]
    blocks = df.groupBy(F.floor(F.spark_partition_id() / _PARTITIONS_PER_BLOCK))
    return blocks.agg(
        F.array(*summaries).alias("all"), F.count("*").alias("rows")
    ).select(F.inline("all"), "rows")
