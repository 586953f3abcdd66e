"""Profile Parquet tables in the data directory directly, and registered tables from their file listings."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.times import time_literal
from tablewatch.plans.ingest import load_manifests
from tablewatch.plans.profile import (
    log_registered_table_stats,
    log_scanned_table_stats,
    track_growth,
    track_listed_tables,
)
from tablewatch.plans.vacuum import vacuum_and_measure
from tablewatch.profiling import contents, listing, stored_order
from tablewatch.profiling.batch import TableSpec
from tablewatch.queries.inputs import (
    allow_list,
    create_empty_store,
    load,
    union_table_results,
    create_seeded_store,
    table_path,
)
from tablewatch.schemas import BATCH_ID, NAME_COLUMNS, OBSERVED_AT
from tablewatch.sources.files import list_files, read_footers
from tablewatch.workspace import new_scratch_dir

PROFILED_AT = datetime(2025, 5, 1)
GROWTH_FROM = date(2025, 4, 1)
GROWTH_TO = date(2025, 4, 30)

SORT_KEYS = {
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "events": "event_id",
    "stats_log": OBSERVED_AT,
}
DIST_KEYS = {"orders": "o_custkey", "lineitem": "l_partkey", "events": "user_id"}
CANDIDATE_DIST_KEYS = {
    "orders": ["o_custkey"],
    "lineitem": ["l_orderkey", "l_partkey", "l_linenumber"],
    "events": ["user_id"],
    "stats_log": ["table_id"],
}
SOFT_DELETES = {
    "lineitem": "l_returnflag = 'R'",
    "orders": "o_orderstatus = 'F'",
    "events": "event_type = 'error'",
    "customer": None,
}
WIDTH_TABLES = (
    "documents",
    "pages",
    "conversations",
    "customer",
    "part",
    "orders",
    "lineitem",
    "events",
    "embeddings",
)
FOOTER_TABLES = ("orders", "lineitem", "events", "documents")


def collect_table_stats(
    spark: SparkSession, data_dir: str, now: datetime | None = PROFILED_AT
) -> DataFrame:
    """Profile the fact tables, log their statistics as one batch and return the main columns from the log."""
    store = create_empty_store(spark)
    log_scanned_table_stats(spark, _build_fact_table_specs(data_dir), store, now)
    metric_cols = [
        "tbl_rows",
        "size_mb",
        "pct_used",
        "max_varchar",
        "diststyle",
        "sortkey1",
        "skew_rows",
        "unsorted",
    ]
    return spark.table(store.log.qualified_name).select(
        *NAME_COLUMNS, OBSERVED_AT, BATCH_ID, *metric_cols
    )


def vacuum_and_remeasure(
    spark: SparkSession, data_dir: str, now: datetime = PROFILED_AT
) -> DataFrame:
    """Return row counts and unsorted percentages for the fact tables and their vacuumed copies, logged an hour apart."""
    store = create_empty_store(spark)
    vacuum_and_measure(
        spark,
        _build_fact_table_specs(data_dir),
        new_scratch_dir(spark),
        store,
        now,
        now + timedelta(hours=1),
    )
    phase = (
        F.when(F.col(OBSERVED_AT) == time_literal(now), "before")
        .otherwise("after")
        .alias("phase")
    )
    log_df = spark.table(store.log.qualified_name)
    return log_df.select(
        "table_name",
        phase,
        OBSERVED_AT,
        "tbl_rows",
        "estimated_visible_rows",
        "unsorted",
    )


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows, including and excluding soft deletes."""
    return union_table_results(
        (name, contents.profile_rows(load(spark, data_dir, name), delete_predicate))
        for name, delete_predicate in SOFT_DELETES.items()
    )


def profile_string_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's maximum string length in bytes and the column it occurs in."""
    return union_table_results(
        (name, contents.profile_string_width(load(spark, data_dir, name)))
        for name in WIDTH_TABLES
    )


def profile_row_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row skew across eight slices for each candidate distribution key."""
    table_dfs = {name: load(spark, data_dir, name) for name in CANDIDATE_DIST_KEYS}
    return union_table_results(
        (
            name,
            contents.profile_row_skew(df, dist_key).select(
                F.lit(dist_key).alias("dist_key"), "*"
            ),
        )
        for name, df in table_dfs.items()
        for dist_key in CANDIDATE_DIST_KEYS[name]
    )


def profile_unsorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each table's rows stored out of sort-key order."""
    return union_table_results(
        (name, stored_order.profile_unsorted(load(spark, data_dir, name), sort_key))
        for name, sort_key in SORT_KEYS.items()
    )


def profile_sort_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of zone reads saved by sorting each table on its sort key."""
    return union_table_results(
        (name, stored_order.profile_sort_benefit(load(spark, data_dir, name), sort_key))
        for name, sort_key in SORT_KEYS.items()
    )


def profile_file_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored bytes per table, column and codec from the Parquet footers."""
    files_df = union_table_results(
        (name, list_files(spark, table_path(data_dir, name))) for name in FOOTER_TABLES
    )
    return listing.summarize_column_storage(
        read_footers(files_df, keep=["table_name"]), "table_name"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every fact table column, to guide key selection."""
    return union_table_results(
        (name, contents.estimate_column_cardinality(load(spark, data_dir, name)))
        for name in DIST_KEYS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter names and IDs that would cause skew if their column were the log's distribution key."""
    return contents.find_heavy_hitters(
        load(spark, data_dir, "stats_log"), [*NAME_COLUMNS, "table_id"]
    )


def profile_fleet_batch(
    spark: SparkSession, data_dir: str, now: datetime | None = PROFILED_AT
) -> DataFrame:
    """Profile every registered table from its file listing, log the batch and return its main metrics."""
    metric_cols = [
        "size_mb",
        "tbl_rows",
        "estimated_visible_rows",
        "max_varchar",
        "skew_rows",
        "vacuum_sort_benefit",
    ]
    batch_df = log_registered_table_stats(
        *_load_specs_and_files(spark, data_dir), create_empty_store(spark), now
    )
    return batch_df.select("spec_id", *NAME_COLUMNS, *metric_cols, "create_time")


def profile_and_track_growth(
    spark: SparkSession,
    data_dir: str,
    first_day: date = GROWTH_FROM,
    last_day: date = GROWTH_TO,
) -> DataFrame:
    """Build an SCD Type 2 history of each registered table's size and visible rows from daily midnight snapshots."""
    history_df = track_growth(
        *_load_specs_and_files(spark, data_dir),
        create_empty_store(spark),
        first_day,
        last_day
    )
    return history_df.select(
        "spec_id", "valid_from", "valid_to", "size_mb", "estimated_visible_rows"
    )


def profile_manifest_into_history(
    spark: SparkSession, data_dir: str, now: datetime | None = PROFILED_AT
) -> DataFrame:
    """Profile the tables listed in the manifests, log and replay their statistics, and return the stored history."""
    store = create_seeded_store(spark, data_dir)
    manifest_df = load_manifests(load(spark, data_dir, "manifest_files"), store)
    return track_listed_tables(
        manifest_df,
        *_load_specs_and_files(spark, data_dir),
        store,
        allow_list(spark, data_dir),
        now
    ).history


def profile_storage_size(
    spark: SparkSession, data_dir: str, capacity_mb: int | None = None
) -> DataFrame:
    """Return each registered table's size and its percentage of the database total, or of ``capacity_mb`` if given."""
    sizes_df = listing.profile_size(
        *_load_specs_and_files(spark, data_dir), capacity_mb
    )
    return sizes_df.select(
        "spec_id", "database_name", "file_count", "size_mb", "pct_used"
    )


def profile_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered table's distribution style and sort key."""
    sizes_df = listing.with_size(*_load_specs_and_files(spark, data_dir))
    return listing.profile_layout(sizes_df).select(
        "spec_id", "diststyle", "sortkey1", "sortkey_num"
    )


def profile_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered table's row count drift since it was last analyzed."""
    file_stats_df = listing.profile_listed_files(
        *_load_specs_and_files(spark, data_dir)
    )
    return listing.profile_staleness(file_stats_df).select(
        "spec_id", "tbl_rows", "analyzed_rows", "stats_off"
    )


def profile_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered table's compression encoding and the relative size of its sort column."""
    specs_df, files_df = _load_specs_and_files(spark, data_dir)
    encodings_df = listing.profile_encoding(
        specs_df, listing.explode_column_chunks(files_df)
    )
    return encodings_df.select("spec_id", "encoded", "sortkey1_enc", "skew_sortkey1")


def file_overlap_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sort-key range overlap between each registered table's files to identify candidates for re-sorting."""
    return listing.profile_file_overlap(load(spark, data_dir, "data_files"))


def _build_fact_table_specs(data_dir: str) -> list[TableSpec]:
    return [
        TableSpec(
            "lake",
            "shared",
            name,
            table_path(data_dir, name),
            [SORT_KEYS[name]],
            dist_key,
            SOFT_DELETES[name],
        )
        for name, dist_key in DIST_KEYS.items()
    ]


def _load_specs_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "table_specs"), load(spark, data_dir, "data_files")
