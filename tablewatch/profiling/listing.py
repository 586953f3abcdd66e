"""Compute statistics for any number of registered tables from their file listing.

``specs`` has one row per ``spec_id`` and ``files`` has one row per file. Files are always aggregated before being
joined to the specs, so tables with many files do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName
from tablewatch.functions.numbers import (
    bytes_to_mib,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
    widen_integer,
)
from tablewatch.operators.running import with_preceding_aggregates
from tablewatch.operators.skew import Measure, find_hot_keys, lookup_join
from tablewatch.profiling.stored_order import estimate_sort_benefit
from tablewatch.schemas import LOG_COLUMNS
from tablewatch.workspace import materialize

SMALL_TABLE_MB = 10


def with_size(specs: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``file_count`` and ``size_mb`` (both 0 for tables with no files) and the ``oldest_file`` timestamp."""
    totals = files.groupBy("spec_id").agg(
        F.count("*").alias("file_count"),
        bytes_to_mib(F.sum("file_bytes")).alias("size_mb"),
        F.min("modified_at").alias("oldest_file"),
    )
    return specs.join(totals, "spec_id", "left").fillna(0, ["file_count", "size_mb"])


def profile_size(
    specs: DataFrame, files: DataFrame, capacity_mb: int | None = None
) -> DataFrame:
    """Add the ``with_size`` columns and ``pct_used``, relative to ``capacity_mb`` (default: total database size)."""
    return with_pct_used(with_size(specs, files), capacity_mb)


def with_pct_used(specs: DataFrame, capacity_mb: int | None = None) -> DataFrame:
    """Add ``pct_used`` to specs that have a ``size_mb`` column."""
    if capacity_mb is None:
        specs = materialize(specs)
        database_sizes = specs.groupBy("database_name").agg(
            F.sum("size_mb").alias("_capacity")
        )
        specs = lookup_join(specs, database_sizes, ["database_name"])
    else:
        specs = specs.withColumn("_capacity", F.lit(capacity_mb))
    pct_used = rounded_percent("size_mb", "_capacity", LOG_COLUMNS["pct_used"])
    return specs.withColumn("pct_used", pct_used).drop("_capacity")


def profile_layout(specs: DataFrame, small_table_mb: int = SMALL_TABLE_MB) -> DataFrame:
    """Add ``diststyle``, ``sortkey1`` and ``sortkey_num`` to specs that have a ``size_mb`` column.

    Tables without a distribution key are reported as ALL (replicated to every slice) if small, and EVEN otherwise.
    """
    default_diststyle = F.when(F.col("size_mb") <= small_table_mb, "ALL").otherwise(
        "EVEN"
    )
    return specs.withColumns(
        {
            "diststyle": F.coalesce(
                F.concat(F.lit("KEY("), "dist_key", F.lit(")")), default_diststyle
            ),
            "sortkey1": F.get("sort_keys", 0),
            "sortkey_num": F.zeroifnull(F.array_size("sort_keys")),
        }
    )


def profile_listed_files(specs: DataFrame, files: DataFrame) -> DataFrame:
    """Add all file-derived statistics except encoding, using a single aggregation by spec and bucket.

    ``size_mb``, ``tbl_rows``, ``estimated_visible_rows``, ``max_varchar`` and ``vacuum_sort_benefit`` are 0 for tables
    with no files. Each file counts as one zone; files with a null or inverted key range are excluded from the sort
    benefit. ``skew_rows`` is the row count ratio of the largest to the smallest non-empty bucket, or null if the table
    has no distribution key.
    """
    min_key, max_key = (
        F.when(F.col("key_min") <= F.col("key_max"), F.col(bound))
        for bound in ("key_min", "key_max")
    )
    bucket_stats = files.groupBy("spec_id", "bucket_no").agg(
        F.sum("file_bytes").alias("bytes"),
        F.min("modified_at").alias("oldest_file"),
        F.sum("file_rows").alias("rows"),
        sum_visible_rows().alias("visible"),
        F.max(F.array_max("chunks.max_length")).alias("longest"),
        F.min(min_key).alias("low"),
        F.max(max_key).alias("high"),
        F.sum(widen_integer(max_key) - widen_integer(min_key)).alias("width"),
    )
    measures = {
        "size_mb": bytes_to_mib(F.sum("bytes")),
        "tbl_rows": F.sum("rows"),
        "estimated_visible_rows": F.sum("visible"),
        "max_varchar": F.max("longest"),
        "vacuum_sort_benefit": estimate_sort_benefit("low", "high", F.col("width")),
    }
    bucket_rows = F.when(F.isnotnull("bucket_no") & (F.col("rows") > 0), F.col("rows"))
    totals = bucket_stats.groupBy("spec_id").agg(
        *(measure.alias(name) for name, measure in measures.items()),
        F.min("oldest_file").alias("oldest_file"),
        rounded_ratio(
            F.max(bucket_rows), F.min(bucket_rows), LOG_COLUMNS["skew_rows"]
        ).alias("skew_rows"),
    )
    dist_key_skew = F.when(F.isnotnull("dist_key"), F.col("skew_rows"))
    return (
        specs.join(totals, "spec_id", "left")
        .fillna(0, list(measures))
        .withColumn("skew_rows", dist_key_skew)
    )


def sum_visible_rows() -> Column:
    """Return an aggregate that sums non-deleted rows across files, treating null counts as 0."""
    return sum_or_zero("file_rows") - sum_or_zero("deleted_rows")


def profile_staleness(specs: DataFrame) -> DataFrame:
    """Add ``stats_off``, the drift of ``tbl_rows`` from ``analyzed_rows``: 0 (fresh) to 100 (stale or unanalyzed)."""
    baseline = widen_integer(F.greatest("analyzed_rows", F.lit(1)))
    drift = F.least(
        F.abs(widen_integer("tbl_rows") - widen_integer("analyzed_rows")), baseline
    )
    return specs.withColumn(
        "stats_off", rounded_percent(drift, baseline, LOG_COLUMNS["stats_off"])
    )


def explode_column_chunks(files: DataFrame) -> DataFrame:
    """Explode the file listing into one row per column chunk, keeping ``spec_id``."""
    return files.select("spec_id", F.inline("chunks"))


def normalize_codec(codec: ColumnOrName) -> Column:
    """Lowercase a codec name, mapping 'uncompressed' and null to 'none'."""
    return F.coalesce(F.nullif(F.lower(codec), F.lit("uncompressed")), F.lit("none"))


def profile_encoding(specs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``encoded``, ``sortkey1_enc`` (the first sort column's dominant codec) and ``skew_sortkey1``.

    ``skew_sortkey1`` is the compressed size ratio of the largest column to the sort column, i.e. how many blocks of
    the largest column a scan reads per block of the sort column.
    """
    per_codec = (
        chunks.filter(F.isnotnull("column_name"))
        .groupBy("spec_id", "column_name", normalize_codec("codec").alias("codec"))
        .agg(sum_or_zero("compressed_bytes").alias("bytes"))
    )
    per_column = per_codec.groupBy("spec_id", "column_name").agg(
        F.sum("bytes").alias("bytes"),
        F.bool_or(F.col("codec") != "none").alias("is_encoded"),
        F.min(F.struct(-F.col("bytes"), "codec"))["codec"].alias("codec"),
    )
    is_sort_column = F.col("column_name") == F.get("sort_keys", 0)
    sort_column_bytes = F.max(F.when(is_sort_column, F.col("bytes")))
    per_spec = (
        per_column.join(specs.select("spec_id", "sort_keys"), "spec_id")
        .groupBy("spec_id")
        .agg(
            F.when(F.bool_or("is_encoded"), "Y").alias("encoded"),
            F.max(F.when(is_sort_column, F.col("codec"))).alias("sortkey1_enc"),
            rounded_ratio(
                F.max("bytes"), sort_column_bytes, LOG_COLUMNS["skew_sortkey1"]
            ).alias("skew_sortkey1"),
        )
    )
    return specs.join(per_spec, "spec_id", "left").fillna("N", "encoded")


def summarize_column_storage(footers: DataFrame, table_col: str) -> DataFrame:
    """Aggregate ``read_footers`` rows by table, column and codec, adding each group's ``byte_share`` of its table."""
    totals = footers.groupBy(
        table_col, "column_name", normalize_codec("codec").alias("codec")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("chunk_count", "compressed_bytes", "uncompressed_bytes")
        )
    )
    table_bytes = F.sum("compressed_bytes").over(Window.partitionBy(table_col))
    return totals.withColumn(
        "byte_share", F.try_divide("compressed_bytes", table_bytes)
    )


def profile_file_overlap(files: DataFrame) -> DataFrame:
    """Return the count and size of files with overlapping sort key ranges, and the maximum overlap depth, per spec.

    A sweep line over the range endpoints computes the depth at each one, avoiding a self-join. A file has no overlap
    if the depth at its upper bound is 1 and no other file's range ends within its own.
    """
    valid_files = files.filter(
        F.isnotnull("spec_id") & (F.col("key_min") <= F.col("key_max"))
    )
    endpoints = valid_files.select(
        "*", F.posexplode(F.array("key_min", "key_max")).alias("end", "key")
    )
    is_range_end = F.col("end") == 1
    events = endpoints.groupBy("spec_id", "key").agg(
        F.count_if(~is_range_end).alias("opened"),
        F.count_if(is_range_end).alias("closed"),
        F.sum(F.when(is_range_end, F.col("file_bytes"))).alias("closed_bytes"),
        F.min(F.when(is_range_end, F.col("key_min"))).alias("closed_from"),
    )
    measures = {
        "still_open": Measure(F.sum, F.col("opened") - F.col("closed")),
        "last_close": Measure(F.max, F.when(F.col("closed") > 0, F.col("key"))),
    }
    sweep = with_preceding_aggregates(
        events, ["spec_id"], ["key"], measures, find_hot_keys(valid_files, ["spec_id"])
    )
    depth = F.zeroifnull("still_open") + F.col("opened")
    has_overlap = (depth > 1) | (F.col("last_close") >= F.col("closed_from"))
    return sweep.groupBy("spec_id").agg(
        F.sum("closed").alias("file_count"),
        sum_or_zero(F.when(has_overlap, F.col("closed"))).alias("overlapping_files"),
        sum_or_zero(F.when(has_overlap, F.col("closed_bytes"))).alias(
            "overlapping_bytes"
        ),
        F.max(depth).alias("max_depth"),
    )
