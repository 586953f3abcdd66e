"""Determine the replay order of logged batches and filter out late rows.

Each replayed batch advances the watermark. The watermark that applies to a batch is therefore a
running maximum over the preceding batches, which is computed for all batches at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.times import to_day
from tablewatch.operators.current import (
    WATERMARK_COL,
    get_watermark_literal,
    filter_newer_than,
)
from tablewatch.operators.running import with_preceding_aggregates, with_row_number
from tablewatch.operators.skew import Measure, lookup_join_narrow
from tablewatch.operators.staging import MONITORED, AllowList, flag_monitored
from tablewatch.schemas import ANALYZED_AT, BATCH_ID, OBSERVED_AT, OBSERVED_DAY
from tablewatch.workspace import materialize

BATCH_NO = "batch_no"
FIRST_OBSERVED_AT = "first_observed_at"
BATCH_END = "batch_end"

_REPLAY_ORDER = (FIRST_OBSERVED_AT, BATCH_ID)


def filter_pending_rows(log: DataFrame, watermark: Column | None) -> DataFrame:
    """Return the log rows newer than the watermark, pruning earlier partitions if the log has an ``observed_day``."""
    if watermark is not None and OBSERVED_DAY in log.columns:
        log = log.filter(
            F.isnull(OBSERVED_DAY) | (F.col(OBSERVED_DAY) >= to_day(watermark))
        )
    return filter_newer_than(log, OBSERVED_AT, watermark)


def build_batch_index(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each batch's earliest timestamp and any extra aggregates, ignoring rows with a null ID or timestamp."""
    valid_rows = log.filter(F.isnotnull(BATCH_ID) & F.isnotnull(OBSERVED_AT))
    return valid_rows.groupBy(BATCH_ID).agg(
        F.min(OBSERVED_AT).alias(FIRST_OBSERVED_AT), *aggregates
    )


def order_batches(batch_index: DataFrame) -> DataFrame:
    """Add a 1-based ``batch_no`` ordered by earliest timestamp. The batch ID is only a tiebreaker."""
    return with_row_number(materialize(batch_index), [], _REPLAY_ORDER, BATCH_NO)


def find_pending_batches(log: DataFrame, target: DataFrame | None) -> DataFrame:
    """Return the batches with rows newer than the target's watermark, numbered in replay order, with that watermark.

    Rows are filtered before grouping, so a batch that straddles the watermark is ordered by its first row after it.
    """
    watermark = get_watermark_literal(target, ANALYZED_AT)
    ordered_batches = order_batches(
        build_batch_index(filter_pending_rows(log, watermark))
    )
    return ordered_batches.withColumn(
        WATERMARK_COL, F.lit(watermark).cast("timestamp_ntz")
    )


def compute_batch_watermarks(log: DataFrame, allow_list: AllowList) -> DataFrame:
    """Return each irregular batch with its watermark and ``batch_end``, its latest monitored timestamp.

    A batch is irregular if it spans multiple timestamps or starts at or before its watermark. Other batches need no
    lookup: their rows are on time and their timestamp is the batch end. Omitting them keeps this lookup table small
    even for a log of many tiny batches. Unmonitored rows affect batch order but never advance the watermark.
    """
    batch_end = F.max(F.when(F.col(MONITORED), F.col(OBSERVED_AT))).alias(BATCH_END)
    batch_index = materialize(
        build_batch_index(flag_monitored(log, allow_list), batch_end).filter(
            F.isnotnull(BATCH_END)
        )
    )
    with_watermark = with_preceding_aggregates(
        batch_index,
        [],
        _REPLAY_ORDER,
        {WATERMARK_COL: Measure(F.max, F.col(BATCH_END))},
    )
    is_irregular = (F.col(FIRST_OBSERVED_AT) < F.col(BATCH_END)) | (
        F.col(FIRST_OBSERVED_AT) <= F.col(WATERMARK_COL)
    )
    return materialize(
        with_watermark.filter(is_irregular).select(BATCH_ID, WATERMARK_COL, BATCH_END)
    )


def drop_late_rows(
    df: DataFrame, batch_watermarks: DataFrame, watermark: Column | None = None
) -> DataFrame:
    """Keep exactly the monitored rows that a batch-by-batch replay starting from ``watermark`` would accept.

    ``batch_watermarks`` comes from ``compute_batch_watermarks``. Each accepted row gets its ``batch_end``, which among
    accepted rows is constant within a batch and strictly increasing across batches.
    """
    with_watermark = lookup_join_narrow(
        filter_pending_rows(df, watermark).filter(F.isnotnull(BATCH_ID)),
        batch_watermarks,
        [BATCH_ID],
    )
    on_time_rows = with_watermark.filter(
        F.isnull(WATERMARK_COL) | (F.col(OBSERVED_AT) > F.col(WATERMARK_COL))
    )
    return on_time_rows.withColumn(BATCH_END, F.coalesce(BATCH_END, OBSERVED_AT)).drop(
        WATERMARK_COL
    )
