"""Data quality checks for the log, live view, manifests and allow-list."""

from pyspark.sql import DataFrame, SparkSession

from tablewatch.operators.staging import filter_complete_names
from tablewatch.queries.inputs import allow_list, load
from tablewatch.reports import quality
from tablewatch.sources.inbox import validate_lines, get_rejected_lines
from tablewatch.sources.manifest import parse_manifest_entries


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored rows dropped during log replay, with the reason for each."""
    return quality.find_dropped_rows(
        load(spark, data_dir, "stats_log"), allow_list(spark, data_dir)
    )


def duplicate_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report tables duplicated within a batch and the row retained for each. If ``strict``, raise on any duplicate."""
    return quality.find_duplicate_observations(
        load(spark, data_dir, "stats_log"), strict
    )


def cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live values, monitored or not, that would be truncated or overflow when cast to the staging types."""
    return quality.find_out_of_range_values(load(spark, data_dir, "stats_live"))


def rejected_inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector lines that ingestion would reject, with the reason for each."""
    return get_rejected_lines(validate_lines(load(spark, data_dir, "stats_inbox")))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's size, time range and incomplete row counts."""
    return quality.compute_batch_quality(
        load(spark, data_dir, "stats_log"), allow_list(spark, data_dir)
    )


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifests with the log, flagging tables that are never observed or not listed."""
    entries_df = filter_complete_names(
        parse_manifest_entries(load(spark, data_dir, "manifest_files"))
    )
    return quality.compute_manifest_coverage(
        entries_df, load(spark, data_dir, "stats_log")
    )


def allow_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the allow-list with the live schemas, flagging missing, misspelled and unused entries."""
    return quality.compute_allow_list_coverage(
        load(spark, data_dir, "stats_live"), load(spark, data_dir, "monitored_schemas")
    )
