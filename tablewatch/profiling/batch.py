"""Combine individual table statistics into one batch of the observation log."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewatch.functions.identity import batch_id_from_time, table_fingerprint
from tablewatch.functions.numbers import bytes_to_mib
from tablewatch.functions.times import to_day, time_literal, utc_now
from tablewatch.operators.current import get_latest_records
from tablewatch.operators.keyed import union_all
from tablewatch.operators.skew import lookup_join
from tablewatch.operators.staging import truncate_names
from tablewatch.profiling import listing
from tablewatch.profiling.contents import profile_contents
from tablewatch.profiling.stored_order import profile_stored_order
from tablewatch.schemas import (
    ANALYZED_AT,
    BATCH_ID,
    LOG_COLUMNS,
    NAME_COLUMNS,
    OBSERVED_AT,
    SPEC_COLUMNS,
    to_struct_type,
)
from tablewatch.sources.files import list_files, read_footers
from tablewatch.workspace import materialize

# Each scanned table adds branches to the query plan, so limit the number of tables profiled per job.
_TABLES_PER_JOB = 16
_MAX_CONCURRENT_JOBS = 4
_SCANNED_COLUMNS = (
    "tbl_rows",
    "estimated_visible_rows",
    "max_varchar",
    "skew_rows",
    "unsorted",
    "vacuum_sort_benefit",
)


@dataclass(frozen=True)
class TableSpec:
    """A Parquet table to profile. ``deleted`` is a SQL predicate that is true for soft-deleted rows."""

    database_name: str
    schema_name: str
    table_name: str
    folder: str
    sort_keys: Sequence[str] = ()
    dist_key: str | None = None
    deleted: str | None = None
    analyzed_rows: int | None = None
    create_time: datetime | None = None


def collect_table_stats(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    observed_at: datetime | None = None,
    capacity_mb: int | None = None,
) -> DataFrame:
    """Return one log row per table, using its index in ``specs`` as ``spec_id``.

    Each table is scanned once for its contents and, if it has a sort key, once more for that column only.
    """
    if not specs:
        raise ValueError("there is no table to measure")
    indexed_specs = list(enumerate(specs))
    groups = [
        indexed_specs[start : start + _TABLES_PER_JOB]
        for start in range(0, len(indexed_specs), _TABLES_PER_JOB)
    ]
    files = union_all(materialize(_list_table_files(spark, group)) for group in groups)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(materialize), _scan_tables(spark, g)
            )
            for g in groups
        ]
        scan_stats = union_all(future.result() for future in futures)
    stats = listing.with_size(
        _build_specs_df(spark, specs).join(scan_stats, "spec_id"), files
    )
    return _enrich_batch(
        stats, read_footers(files, keep=["spec_id"]), observed_at, capacity_mb
    )


def profile_registered_tables(
    specs: DataFrame,
    files: DataFrame,
    observed_at: datetime | None = None,
    capacity_mb: int | None = None,
) -> DataFrame:
    """Return one log row per registered table, with its ``spec_id``, using only the file listing.

    No table data is read, so ``unsorted``, which requires a row scan, is null.
    """
    stats = listing.profile_listed_files(specs, files)
    stats = stats.withColumn("unsorted", F.lit(None).cast(LOG_COLUMNS["unsorted"]))
    return _enrich_batch(
        stats, listing.explode_column_chunks(files), observed_at, capacity_mb
    )


def reconcile_with_current(
    batch: DataFrame, specs: DataFrame, current: DataFrame
) -> DataFrame:
    """Reconcile a ``profile_registered_tables`` batch with the current table to avoid spurious changes.

    Unless its spec declares a different creation time, an existing table keeps its id, which may come from another
    source, and carries forward the last value of each applicable metric that was not collected. If such a table has
    no bytes in the file listing, it is treated as not profiled and dropped from the batch.
    """
    latest = get_latest_records(current, NAME_COLUMNS, ANALYZED_AT).select(
        *NAME_COLUMNS, F.struct("*").alias("known")
    )
    spec_states = lookup_join(truncate_names(specs), latest, NAME_COLUMNS).select(
        "spec_id", "known", F.col("create_time").alias("stated")
    )
    existing = F.col("known")
    is_same_table = existing.isNotNull() & F.coalesce(
        F.col("stated") == existing["table_created_at"], F.lit(True)
    )
    has_sort_key = F.isnotnull("sortkey1")
    has_dist_key = F.col("diststyle").startswith("KEY(")

    def forward_fill(batch_col: str, current_col: str, is_applicable: Column) -> Column:
        return F.coalesce(
            batch_col, F.when(is_same_table & is_applicable, existing[current_col])
        )

    reconciled_columns = {
        "table_id": F.when(is_same_table, existing["table_id"]).otherwise(
            F.col("table_id")
        ),
        "create_time": F.when(is_same_table, existing["table_created_at"]).otherwise(
            F.col("create_time")
        ),
        "unsorted": forward_fill("unsorted", "table_unsorted_percent", has_sort_key),
        "sortkey1_enc": forward_fill("sortkey1_enc", "sortkey1_enc", has_sort_key),
        "skew_sortkey1": forward_fill(
            "skew_sortkey1", "sortkey1_skew_ratio", has_sort_key
        ),
        "skew_rows": forward_fill("skew_rows", "table_skew_rows", has_dist_key),
    }
    stats = batch.join(spec_states, "spec_id").filter(
        ~is_same_table | (F.col("size_mb") > 0)
    )
    return stats.withColumns(reconciled_columns).select(*batch.columns)


def compute_daily_stats(
    specs: DataFrame, files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each spec's cumulative ``size_mb`` and ``estimated_visible_rows`` by day over a date range.

    Each day includes the files modified before that day starts. Only the start date, the end date and days that
    follow new files are returned; on all other days the values are unchanged from the day before.
    """
    if start_date > end_date:
        raise ValueError("the period ends before it starts")
    effective_date = F.greatest(F.date_add(to_day("modified_at"), 1), F.lit(start_date))
    daily_increments = (
        files.filter(effective_date <= F.lit(end_date))
        .groupBy("spec_id", effective_date.alias("day"))
        .agg(
            F.sum("file_bytes").alias("bytes"), listing.sum_visible_rows().alias("rows")
        )
        .join(specs, "spec_id", "left_semi")
    )
    boundary_dates = specs.select(
        "spec_id", F.explode(F.lit([start_date, end_date])).alias("day")
    )
    cumulative_window = Window.partitionBy("spec_id").orderBy("day")
    return (
        union_all([daily_increments, boundary_dates])
        .select(
            "spec_id",
            F.col("day").cast("timestamp_ntz").alias(OBSERVED_AT),
            bytes_to_mib(F.zeroifnull(F.sum("bytes").over(cumulative_window))).alias(
                "size_mb"
            ),
            F.zeroifnull(F.sum("rows").over(cumulative_window)).alias(
                "estimated_visible_rows"
            ),
        )
        .distinct()
    )


def _enrich_batch(
    stats: DataFrame,
    column_chunks: DataFrame,
    observed_at: datetime | None,
    capacity_mb: int | None,
) -> DataFrame:
    """Add the log columns derived from Parquet footers and specs to the row count and size statistics."""
    with_usage = listing.with_pct_used(stats, capacity_mb)
    return (
        listing.profile_staleness(
            listing.profile_layout(listing.profile_encoding(with_usage, column_chunks))
        )
        .withColumns(
            {
                "create_time": F.coalesce("create_time", "oldest_file"),
                OBSERVED_AT: utc_now(observed_at),
            }
        )
        .withColumns(
            {
                "table_id": table_fingerprint(NAME_COLUMNS, "create_time"),
                BATCH_ID: batch_id_from_time(OBSERVED_AT),
                "empty_blocks": F.lit(0).cast("long"),
                "risk_event": F.lit(None).cast("string"),
            }
        )
        .select("spec_id", *LOG_COLUMNS)
    )


def _build_specs_df(spark: SparkSession, specs: Sequence[TableSpec]) -> DataFrame:
    rows = [
        F.struct(
            *map(
                F.lit,
                (
                    spec_id,
                    spec.database_name,
                    spec.schema_name,
                    spec.table_name,
                    spec.folder,
                ),
            ),
            *map(F.lit, (list(spec.sort_keys), spec.dist_key, spec.analyzed_rows)),
            F.lit(None) if spec.create_time is None else time_literal(spec.create_time),
        ).cast(to_struct_type(SPEC_COLUMNS))
        for spec_id, spec in enumerate(specs)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _list_table_files(
    spark: SparkSession, specs: Sequence[tuple[int, TableSpec]]
) -> DataFrame:
    return union_all(
        list_files(spark, spec.folder).withColumn("spec_id", F.lit(spec_id))
        for spec_id, spec in specs
    )


def _scan_tables(
    spark: SparkSession, specs: Sequence[tuple[int, TableSpec]]
) -> DataFrame:
    """Union the tables' single-row profiles, then aggregate them into one row per table."""
    profiles = union_all(
        profile.withColumn("spec_id", F.lit(spec_id))
        for spec_id, spec in specs
        for profile in _profile_table(spark, spec)
    )
    missing_columns = {
        name: F.lit(None).cast(LOG_COLUMNS[name])
        for name in _SCANNED_COLUMNS
        if name not in profiles.columns
    }
    merged = (
        profiles.withColumns(missing_columns)
        .groupBy("spec_id")
        .agg(*(F.max(name).alias(name) for name in _SCANNED_COLUMNS))
    )
    return merged.fillna(0, "vacuum_sort_benefit")


def _profile_table(spark: SparkSession, spec: TableSpec) -> list[DataFrame]:
    df = spark.read.parquet(spec.folder)
    content_stats = profile_contents(df, spec.deleted, spec.dist_key)
    return (
        [content_stats, profile_stored_order(df, spec.sort_keys[0])]
        if spec.sort_keys
        else [content_stats]
    )
