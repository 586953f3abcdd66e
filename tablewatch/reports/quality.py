"""Input data quality checks, run before the pipeline or on their own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, VarcharType

from tablewatch.functions.casts import try_cast_number
from tablewatch.functions.columns import all_non_empty, matching_labels
from tablewatch.functions.identity import key_hash
from tablewatch.functions.numbers import sum_or_zero
from tablewatch.functions.times import to_day
from tablewatch.operators.batches import compute_batch_watermarks
from tablewatch.operators.current import WATERMARK_COL, require_unique
from tablewatch.operators.keyed import union_all
from tablewatch.operators.skew import lookup_join_narrow, apply_bloom_filter
from tablewatch.operators.staging import (
    MONITORED,
    AllowList,
    filter_monitored,
    flag_monitored,
    stage_log_rows,
)
from tablewatch.reports.storage import get_table_sizes
from tablewatch.schemas import (
    ANALYZED_AT,
    BATCH_ID,
    CURRENT_COLUMNS,
    NAME_COLUMNS,
    OBSERVED_AT,
    STAGING_RULES,
    ColumnRule,
)


def find_dropped_rows(log: DataFrame, allow_list: AllowList) -> DataFrame:
    """Return the monitored rows that a full replay of the log silently drops.

    ``reason`` is 'no_batch', 'no_time' or 'late'. Late rows include the watermark they failed to exceed.
    """
    with_watermarks = lookup_join_narrow(
        filter_monitored(log, allow_list),
        compute_batch_watermarks(log, allow_list),
        [BATCH_ID],
    )
    is_late = F.col(OBSERVED_AT) <= F.col(WATERMARK_COL)
    reason = (
        F.when(F.isnull(BATCH_ID), "no_batch")
        .when(F.isnull(OBSERVED_AT), "no_time")
        .when(is_late, "late")
    )
    with_reasons = with_watermarks.withColumns(
        {"reason": reason, WATERMARK_COL: F.when(is_late, F.col(WATERMARK_COL))}
    )
    return with_reasons.filter(F.isnotnull("reason")).select(
        *NAME_COLUMNS, BATCH_ID, OBSERVED_AT, "reason", WATERMARK_COL
    )


def find_duplicate_observations(log: DataFrame, strict: bool = False) -> DataFrame:
    """Find tables duplicated within a batch, with total and distinct row counts and the row kept by deduplication.

    If ``strict`` is set, any duplicate raises ``DuplicateKeyError`` instead.
    """
    keys = [*NAME_COLUMNS, BATCH_ID]
    staged = stage_log_rows(log.filter(F.isnotnull(BATCH_ID)), keep=[BATCH_ID])
    if strict:
        require_unique(staged, keys)
    # Duplicates are rare, so prefilter on key hashes to avoid aggregating the wide rows of unique keys.
    duplicate_hashes = (
        staged.groupBy(key_hash(keys).alias("hash")).count().filter(F.col("count") > 1)
    )
    order_columns = [
        ANALYZED_AT,
        *(name for name in CURRENT_COLUMNS if name not in (*NAME_COLUMNS, ANALYZED_AT)),
    ]
    variant_counts = (
        apply_bloom_filter(staged, keys, duplicate_hashes)
        .groupBy(*keys, *order_columns)
        .count()
    )
    key_stats = variant_counts.groupBy(*keys).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.max(F.struct(*order_columns)).alias("kept"),
    )
    return key_stats.filter(F.col("copies") > 1).select(
        *keys,
        "copies",
        "variants",
        F.col("kept")[ANALYZED_AT].alias("kept_observed_at"),
        F.col("kept.table_size_mb").alias("kept_size_mb"),
        F.col("kept.table_statistics_freshness").alias("kept_freshness"),
    )


def find_out_of_range_values(
    source: DataFrame, rules: Sequence[ColumnRule] = STAGING_RULES
) -> DataFrame:
    """Return one row per value that staging would truncate ('cut') or fail to cast ('overflow'), without raising."""
    length_checks = {
        name: F.length(name) > dtype.length
        for name, _, dtype in rules
        if isinstance(dtype, VarcharType)
    }
    overflow_checks = {
        name: F.isnotnull(name) & try_cast_number(name, dtype).isNull()
        for name, _, dtype in rules
        if isinstance(dtype, NumericType) and source.schema[name].dataType != dtype
    }
    violations = source.select(
        *NAME_COLUMNS,
        "table_id",
        F.explode(matching_labels(length_checks | overflow_checks)).alias(
            "column_name"
        ),
    )
    is_varchar = F.col("column_name").isin(list(length_checks))
    return violations.withColumn(
        "problem", F.when(is_varchar, "cut").otherwise("overflow")
    )


def compute_batch_quality(log: DataFrame, allow_list: AllowList) -> DataFrame:
    """Return row, distinct table and incomplete row counts and the time range for each batch ID, including null."""
    count_conditions = {
        "monitored_rows": F.col(MONITORED),
        "unnamed_rows": ~all_non_empty(NAME_COLUMNS),
        "untimed_rows": F.isnull(OBSERVED_AT),
        "unsized_rows": F.isnull("size_mb"),
    }
    return (
        flag_monitored(log, allow_list)
        .groupBy(BATCH_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*NAME_COLUMNS)).alias("table_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(OBSERVED_AT).alias("first_observed_at"),
            F.max(OBSERVED_AT).alias("last_observed_at"),
        )
    )


def compute_manifest_coverage(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each table in the manifest or log as 'covered', 'never_observed' or 'unlisted'."""
    daily_observations = log.groupBy(
        *NAME_COLUMNS, to_day(OBSERVED_AT).alias("day")
    ).agg(F.max(OBSERVED_AT).alias("last_observed_at"))
    combined = union_all(
        [
            daily_observations,
            manifest.select(*NAME_COLUMNS, F.lit(True).alias("listed")),
        ]
    )
    entry_count = F.count("listed")
    coverage = (
        F.when(entry_count == 0, "unlisted")
        .when(entry_count == F.count("*"), "never_observed")
        .otherwise("covered")
    )
    return combined.groupBy(*NAME_COLUMNS).agg(
        coverage.alias("coverage"),
        entry_count.alias("listings"),
        F.count("day").alias("observed_days"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def compute_allow_list_coverage(live: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Classify each live or allow-listed schema as 'monitored', 'unmonitored' or 'unused', with table count and storage.

    ``near_match`` is an allow-listed name that differs from an unmonitored schema only in case or surrounding spaces.
    """
    combined = union_all(
        [
            get_table_sizes(live),
            allow_list.select("schema_name", F.lit(True).alias("listed")),
        ]
    )
    table_count = F.count_if(F.isnull("listed"))
    coverage = (
        F.when(table_count == 0, "unused")
        .when(F.count("listed") == 0, "unmonitored")
        .otherwise("monitored")
    )
    schema_coverage = combined.groupBy("schema_name").agg(
        coverage.alias("coverage"),
        table_count.alias("table_count"),
        sum_or_zero("size_mb").alias("total_size_mb"),
    )
    normalized_name = F.lower(F.trim("schema_name"))
    near_match_lookup = allow_list.groupBy(normalized_name.alias("spelling")).agg(
        F.min("schema_name").alias("near_match")
    )
    with_join_key = schema_coverage.withColumn(
        "spelling", F.when(F.col("coverage") == "unmonitored", normalized_name)
    )
    return with_join_key.join(near_match_lookup, "spelling", "left").drop("spelling")
