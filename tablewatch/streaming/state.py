"""Incremental updates to the current and history tables from a stream of log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewatch.operators.current import drop_superseded, get_latest_records
from tablewatch.operators.keyed import union_all
from tablewatch.operators.staging import AllowList, filter_monitored, stage_log_rows
from tablewatch.plans.replay import apply_batches
from tablewatch.plans.store import Store
from tablewatch.schemas import (
    ANALYZED_AT,
    BATCH_ID,
    NAME_COLUMNS,
    OBSERVED_AT,
    STAGING_RULES,
)
from tablewatch.sources.tables import read_table, replace_table
from tablewatch.streaming.deliveries import start_micro_batches


def stream_history(
    log_df: DataFrame, store: Store, allow_list: AllowList, every: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to the history and current tables.

    The result matches a full backfill if log batches arrive complete and in order. The high-water mark would
    reject the second part of a split batch, so append with ``append_observations``, which commits each load
    atomically, and do not limit the number of files per micro-batch.
    """
    projected_df = log_df.select(
        *(rule.source for rule in STAGING_RULES), BATCH_ID, OBSERVED_AT
    )
    checkpoint = store.checkpoint("history")
    return start_micro_batches(
        projected_df,
        lambda df, _: apply_batches(df, store, allow_list),
        checkpoint,
        every,
    )


def stream_current(
    log_df: DataFrame, store: Store, allow_list: AllowList, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the current table, regardless of arrival order.

    There is no global high-water mark: a row is superseded only by a later row for the same table. Use a dedicated
    store for this stream, as it does not maintain the history table.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        existing_df = read_table(batch_df.sparkSession, store.current)
        candidates_df = drop_superseded(
            union_all([existing_df, batch_df]), NAME_COLUMNS, ANALYZED_AT
        )
        replace_table(
            get_latest_records(candidates_df, NAME_COLUMNS, ANALYZED_AT), store.current
        )

    staged_df = stage_log_rows(
        filter_monitored(log_df, allow_list).filter(F.isnotnull(OBSERVED_AT))
    )
    return start_micro_batches(
        staged_df, upsert_batch, store.checkpoint("current"), every
    )
