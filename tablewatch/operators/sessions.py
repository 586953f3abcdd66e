"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.times import epoch_micros
from tablewatch.operators.keyed import union_all


def extend_sessions(
    sessions: DataFrame | None,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge events, in any order, into existing sessions. A late event can merge two sessions into one.

    Events are pre-aggregated to one interval per key and ``max_gap``-sized time bucket, since events that close always
    share a session. The window therefore processes at most two rows per key and bucket, regardless of event volume.
    """
    if max_gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    micros = epoch_micros(time_col)
    bucket_start = micros - F.pmod(micros, F.lit(max_gap // timedelta(microseconds=1)))
    intervals = (
        events.filter(F.isnotnull(time_col))
        .groupBy(*keys, bucket_start.alias("_stretch"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("observations"),
        )
        .drop("_stretch")
    )
    return _merge_spans(union_all([sessions, intervals]), keys, max_gap)


def _merge_spans(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_after_pause", F.col("session_start") - max_previous_end > F.lit(max_gap)
        )
        .withColumn("_session_no", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("observations").alias("observations"),
        )
        .drop("_session_no")
    )
