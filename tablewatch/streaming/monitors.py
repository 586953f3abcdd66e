"""Health metrics, size alerts and observation sessions maintained from a stream of log rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from tablewatch.functions.numbers import widen_integer
from tablewatch.functions.times import to_day
from tablewatch.operators.keyed import union_all
from tablewatch.operators.sessions import extend_sessions
from tablewatch.operators.skew import lookup_join
from tablewatch.operators.staging import truncate_names
from tablewatch.plans.store import Store
from tablewatch.schemas import (
    LOG_COLUMNS,
    NAME_COLUMNS,
    OBSERVED_AT,
    OBSERVED_DAY,
    Columns,
)
from tablewatch.sources.catalog import ensure_view, invalidate_file_listing
from tablewatch.sources.tables import (
    Table,
    append_rows,
    get_version_label,
    ensure_table,
    get_latest_table_version,
    read_table,
    replace_table,
)
from tablewatch.streaming.deliveries import start_micro_batches

# Output tables that the streams write to the store.
HEALTH_TABLE = "schema_health_by_delivery"
HEALTH_VIEW = "schema_health"
ALERTS_TABLE = "size_alerts"
SESSIONS_TABLE = "observation_sessions"

_HEALTH_KEYS: Columns = {
    "database_name": StringType(),
    "schema_name": StringType(),
    OBSERVED_DAY: DateType(),
}
_HEALTH_COUNTS: Columns = {"observations": LongType(), "risk_reports": LongType()}
_HEALTH_MAX_COLUMNS: Columns = {
    f"max_{name}": LOG_COLUMNS[name] for name in ("size_mb", "unsorted", "stats_off")
}
_HEALTH_AGGREGATES = [f"sum({name}) {name}" for name in _HEALTH_COUNTS] + [
    f"max({name}) {name}" for name in _HEALTH_MAX_COLUMNS
]


def stream_schema_health(
    log_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain counts and maximums per database, schema and day, exposed as the view ``schema_health``.

    Late data can affect any day, so a streaming aggregation would need unbounded state.
    Instead, each micro-batch appends its partial aggregates, and the view combines them.
    """
    _publish_health(log_df.sparkSession, store)

    def append_aggregates(batch_df: DataFrame, micro_batch_id: str) -> None:
        append_rows(
            _aggregate_health(batch_df), _get_health_table(store), micro_batch_id
        )

    metrics_df = log_df.filter(F.isnotnull(OBSERVED_AT)).select(
        "database_name",
        "schema_name",
        to_day(OBSERVED_AT).alias(OBSERVED_DAY),
        F.lit(1).alias("observations"),
        F.isnotnull("risk_event").cast("int").alias("risk_reports"),
        *(F.col(name.removeprefix("max_")).alias(name) for name in _HEALTH_MAX_COLUMNS),
    )
    return start_micro_batches(
        metrics_df, append_aggregates, store.checkpoint(HEALTH_TABLE), every
    )


def read_schema_health(spark: SparkSession, store: Store) -> DataFrame:
    """Return the daily health metrics across all micro-batches processed so far."""
    return spark.table(_publish_health(spark, store))


def stream_size_alerts(
    log_df: DataFrame, current_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per table and type ('doubled' or 'halved'), relative to its baseline size in ``current_df``.

    Subsequent or replayed breaches only extend the alert's time range and update its extreme size.
    """
    target = store.table(ALERTS_TABLE)
    max_sizes_df = (
        truncate_names(current_df)
        .groupBy(*NAME_COLUMNS)
        .agg(F.max("table_size_mb").alias("baseline_mb"))
    )
    baselines_df = max_sizes_df.filter(F.col("baseline_mb") > 0)

    def upsert_alerts(batch_df: DataFrame, _: str) -> None:
        existing_df = read_table(batch_df.sparkSession, target)
        replace_table(
            _merge_alerts(
                union_all([existing_df, _detect_breaches(batch_df, baselines_df)])
            ),
            target,
        )

    sizes_df = (
        truncate_names(log_df)
        .select(*NAME_COLUMNS, OBSERVED_AT, "size_mb")
        .filter(F.isnotnull(OBSERVED_AT))
    )
    return start_micro_batches(
        sizes_df, upsert_alerts, store.checkpoint(ALERTS_TABLE), every
    )


def stream_sessions(
    log_df: DataFrame,
    store: Store,
    gap: timedelta = timedelta(hours=36),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each table's observations, starting a new session after inactivity longer than ``gap``."""
    target = store.table(SESSIONS_TABLE)

    def update_sessions(batch_df: DataFrame, micro_batch_id: str) -> None:
        spark = batch_df.sparkSession
        version_path = get_latest_table_version(spark, target)
        # A retry would double-count rows, so each version is labelled with the last micro-batch that it includes.
        if version_path is None or get_version_label(version_path) != micro_batch_id:
            sessions_df = extend_sessions(
                read_table(spark, target), batch_df, NAME_COLUMNS, OBSERVED_AT, gap
            )
            replace_table(sessions_df, target, micro_batch_id)

    return start_micro_batches(
        log_df.select(*NAME_COLUMNS, OBSERVED_AT),
        update_sessions,
        store.checkpoint(SESSIONS_TABLE),
        every,
    )


def _get_health_table(store: Store) -> Table:
    return store.table(
        HEALTH_TABLE, {**_HEALTH_KEYS, **_HEALTH_COUNTS, **_HEALTH_MAX_COLUMNS}
    )


def _aggregate_health(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy(*_HEALTH_KEYS).agg(*map(F.expr, _HEALTH_AGGREGATES))


def _publish_health(spark: SparkSession, store: Store) -> str:
    health_table = _get_health_table(store)
    view_name = store.table(HEALTH_VIEW).qualified_name
    ensure_table(spark, health_table)
    columns = ", ".join([*_HEALTH_KEYS, *_HEALTH_AGGREGATES])
    ensure_view(
        spark,
        view_name,
        f"SELECT {columns} FROM {health_table.qualified_name} GROUP BY ALL",
    )
    invalidate_file_listing(spark, health_table.qualified_name)
    return view_name


def _detect_breaches(sizes_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Return one alert row for each observation whose size is at least double or at most half its baseline."""
    size = widen_integer("size_mb")
    baseline = widen_integer("baseline_mb")
    alert_type = F.when(size >= baseline * 2, "doubled").when(
        size * 2 <= baseline, "halved"
    )
    return (
        lookup_join(sizes_df, baselines_df, NAME_COLUMNS, "inner")
        .select(
            *NAME_COLUMNS,
            alert_type.alias("alert_type"),
            "baseline_mb",
            F.col(OBSERVED_AT).alias("first_breach_at"),
            F.col(OBSERVED_AT).alias("last_breach_at"),
            F.col("size_mb").alias("extreme_size_mb"),
        )
        .filter(F.isnotnull("alert_type"))
    )


def _merge_alerts(alerts_df: DataFrame) -> DataFrame:
    extreme = F.when(
        F.col("alert_type") == "doubled", F.max("extreme_size_mb")
    ).otherwise(F.min("extreme_size_mb"))
    return alerts_df.groupBy(*NAME_COLUMNS, "alert_type").agg(
        F.max("baseline_mb").alias("baseline_mb"),
        F.min("first_breach_at").alias("first_breach_at"),
        F.max("last_breach_at").alias("last_breach_at"),
        extreme.alias("extreme_size_mb"),
    )
