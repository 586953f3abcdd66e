"""Recommend a physical design from a table's profile and the performance of its past designs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.packed import dist_kind, unwrap_diststyle, sort_column
from tablewatch.operators.keyed import join_on_keys
from tablewatch.operators.skew import lookup_join
from tablewatch.profiling.listing import SMALL_TABLE_MB
from tablewatch.reports.growth import compute_daily_max
from tablewatch.reports.storage import SKEW_THRESHOLD
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT

_HORIZON_DAYS = 30
# A table whose size changes on this fraction of days is rewritten often, so codec speed outweighs compression ratio.
_BUSY_SHARE = 0.5
# At or above this ratio, one sort column block spans so many blocks of other columns that range scans read too much.
_SORT_COLUMN_RATIO = 5


def recommend_designs(profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Recommend a distribution style, sort key and codec, with reasons, for each ``profile_registered_tables`` row.

    - A table that will still be small in a month is replicated to all slices and needs no sorting or compression.
      Without listed files, its size falls back to the last logged value; an unknown size is not treated as small.
    - A distribution key is retained unless it is heavily skewed. In that case, a past key that the log shows was
      balanced is preferred to even distribution, because it keeps joins co-located.
    - A table without a sort key gets its most recent one, or else an automatic sort key.
    - The codec depends on how often the table changes; a sort column far smaller than the rest stays uncompressed.
    """
    table_stats = lookup_join(
        profiles,
        join_on_keys(
            _summarize_past_designs(log), _summarize_activity(log), NAME_COLUMNS, "left"
        ),
        NAME_COLUMNS,
    )
    growth = F.greatest(F.col("slope") * _HORIZON_DAYS, F.lit(0.0))
    is_listed = F.col("size_mb") > 0
    size_source = (
        F.when(is_listed, "files")
        .when(F.isnotnull("logged_mb"), "log")
        .otherwise("unknown")
    )
    size = F.when(is_listed, F.col("size_mb")).otherwise(F.col("logged_mb"))
    table_stats = table_stats.withColumns({"size_mb": size, "size_source": size_source})
    table_stats = table_stats.withColumn(
        "expected_size_mb", F.col("size_mb") + F.round(growth).cast("long")
    )
    is_small = F.col("expected_size_mb") <= SMALL_TABLE_MB
    has_dist_key = dist_kind("diststyle") == "KEY"
    is_skewed = F.zeroifnull("skew_rows") >= SKEW_THRESHOLD
    distribution = _first_matching_rule(
        (is_small, "ALL", "small"),
        (has_dist_key & ~is_skewed, F.col("diststyle"), "balanced_key"),
        (
            F.col("balanced_style") != F.col("diststyle"),
            F.col("balanced_style"),
            "earlier_key_was_balanced",
        ),
        (has_dist_key, "EVEN", "skewed_key"),
        (F.lit(True), "EVEN", "no_key_known"),
    )
    sorting = _first_matching_rule(
        (is_small, None, "small"),
        (F.isnotnull("sortkey1"), F.col("sortkey1"), "declared_key"),
        (F.isnotnull("last_sort_column"), F.col("last_sort_column"), "earlier_key"),
        (F.lit(True), "AUTO(SORTKEY)", "no_key_known"),
    )
    compression = _first_matching_rule(
        (is_small, "none", "small"),
        (F.col("change_share") >= _BUSY_SHARE, "snappy", "changes_often"),
        (F.isnotnull("change_share"), "zstd", "changes_rarely"),
        (F.lit(True), "zstd", "changes_unknown"),
    )
    return table_stats.withColumns(
        {"distribution": distribution, "sorting": sorting, "compression": compression}
    ).select(
        "spec_id",
        *NAME_COLUMNS,
        "size_mb",
        "size_source",
        "expected_size_mb",
        F.col("diststyle").alias("current_diststyle"),
        F.col("distribution.advice").alias("recommended_diststyle"),
        F.col("distribution.reason").alias("diststyle_reason"),
        F.col("sortkey1").alias("current_sortkey"),
        F.col("sorting.advice").alias("recommended_sortkey"),
        F.col("sorting.reason").alias("sortkey_reason"),
        F.col("compression.advice").alias("recommended_codec"),
        F.col("compression.reason").alias("codec_reason"),
        (~is_small & (F.zeroifnull("skew_sortkey1") >= _SORT_COLUMN_RATIO)).alias(
            "keep_sort_column_raw"
        ),
    )


def _first_matching_rule(*rules: tuple[Column, Column | str | None, str]) -> Column:
    """Return the recommendation and reason of the first rule whose condition is true."""
    return F.coalesce(
        *(
            F.when(
                condition,
                F.struct(
                    F.lit(recommendation).cast("string").alias("advice"),
                    F.lit(reason).alias("reason"),
                ),
            )
            for condition, recommendation, reason in rules
        )
    )


def _summarize_activity(log: DataFrame) -> DataFrame:
    """Compute each table's latest size, daily growth and fraction of days on which its size changed."""
    size_changed = F.col("size_mb") != F.lag("size_mb").over(
        Window.partitionBy(*NAME_COLUMNS).orderBy("day")
    )
    return (
        compute_daily_max(log, "size_mb")
        .withColumn("differs", size_changed.cast("int"))
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.max_by("size_mb", "day").alias("logged_mb"),
            F.regr_slope("size_mb", F.unix_date("day")).alias("slope"),
            F.avg("differs").alias("change_share"),
        )
    )


def _summarize_past_designs(log: DataFrame) -> DataFrame:
    """Return each table's key distribution with the lowest mean skew, if acceptable, and its latest sort column."""
    designs = log.groupBy(*NAME_COLUMNS, "diststyle", "sortkey1").agg(
        F.sum("skew_rows").alias("skew_sum"),
        F.count("skew_rows").alias("skew_count"),
        F.max(OBSERVED_AT).alias("last_at"),
    )
    sort_col = sort_column("sortkey1")
    styles = designs.groupBy(
        *NAME_COLUMNS, unwrap_diststyle("diststyle").alias("style")
    ).agg(
        F.try_divide(F.sum("skew_sum"), F.sum("skew_count")).alias("skew"),
        F.max(
            F.when(sort_col.isNotNull(), F.struct("last_at", sort_col.alias("column")))
        ).alias("last_sort"),
    )
    is_balanced = (dist_kind("style") == "KEY") & (F.col("skew") < SKEW_THRESHOLD)
    return styles.groupBy(*NAME_COLUMNS).agg(
        F.min(F.when(is_balanced, F.struct("skew", "style")))["style"].alias(
            "balanced_style"
        ),
        F.max("last_sort")["column"].alias("last_sort_column"),
    )
