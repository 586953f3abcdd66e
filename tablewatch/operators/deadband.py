"""Build a history that opens a new version only when a value leaves the deadband around the last retained value."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.kernels.deadband import entering_anchors, stretch_exits, version_pieces
from tablewatch.operators.series import (
    SLICE_ID,
    deduplicate_by_position,
    filter_valid_positions,
    slice_series,
    assign_single_slice,
)
from tablewatch.operators.skew import find_hot_keys


def build_deadband_history(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, percent: int
) -> DataFrame:
    """Return one row per version of an integer value: keys, valid_from, valid_to, the value and its observation count.

    A value opens a new version if it differs from the anchor (the current version's value) by more than ``percent``
    of the anchor. For duplicate timestamps the largest value is used; rows with a null timestamp or value are ignored.

    Each step depends on the previous result, which window functions cannot express, so sorted rows are streamed
    through Arrow batches. Hot keys are still split into slices: each slice is summarized for every possible initial
    anchor, the summaries are scanned in order to resolve the actual anchors, and then all slices run in parallel.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be from 0 to 99")
    series = df.select(
        *keys,
        F.col(time_col).alias("_at"),
        F.col(value_col).cast("long").alias("_value")
    )
    series = filter_valid_positions(series.filter(F.isnotnull("_value")), "_at")
    hot_keys = find_hot_keys(series, keys)

    def process_hot_rows(hot_rows: DataFrame) -> DataFrame:
        slices = slice_series(hot_rows, keys, "_at", hot_keys)
        anchors = _resolve_initial_anchors(
            slices.repartitionById(hot_keys.slices, SLICE_ID), keys, percent
        )
        # Prepend each slice's anchor as a zero-weight row, so it opens the version without counting as an observation.
        seeded = _with_weight(slices, 1).unionByName(_with_weight(anchors, 0))
        return _compute_version_pieces(
            seeded.repartitionById(hot_keys.slices, SLICE_ID), keys, percent
        )

    return (
        hot_keys.route(
            series,
            lambda cold_rows: _compute_version_pieces(
                _with_weight(assign_single_slice(cold_rows, keys), 1), keys, percent
            ),
            process_hot_rows,
        )
        .groupBy(*keys, F.col("_at").alias("valid_from"))
        .agg(
            F.max("_until").alias("valid_to"),
            F.max("_value").alias(value_col),
            F.sum("_weight").alias("observations"),
        )
    )


def _with_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.withColumn("_weight", F.lit(weight).cast("long"))


def _sort_within_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("_at")) == 1
    )
    return df.withColumn("_starts", is_group_start).sortWithinPartitions(
        *group_cols, "_at"
    )


def _compute_version_pieces(
    slices: DataFrame, keys: Sequence[str], percent: int
) -> DataFrame:
    sorted_rows = _sort_within_groups(
        deduplicate_by_position(slices, keys, "_at"), [SLICE_ID, *keys]
    ).drop(SLICE_ID)
    schema = sorted_rows.withColumn("_until", F.col("_at")).schema.toNullable()
    return sorted_rows.mapInArrow(partial(version_pieces, percent=percent), schema)


def _resolve_initial_anchors(
    slices: DataFrame, keys: Sequence[str], percent: int
) -> DataFrame:
    sorted_rows = _sort_within_groups(
        deduplicate_by_position(slices, keys, "_at"), [SLICE_ID, *keys]
    )
    summary_cols = {
        "_opens": F.lit(True),
        "_exit_at": F.col("_at"),
        "_exit_value": F.col("_value"),
    }
    schema = sorted_rows.withColumns(summary_cols).schema.toNullable()
    summaries = _sort_within_groups(
        sorted_rows.mapInArrow(partial(stretch_exits, percent=percent), schema), keys
    )
    resolve_anchors = partial(entering_anchors, slice_col=SLICE_ID, percent=percent)
    return summaries.mapInArrow(resolve_anchors, summaries.schema).select(
        *slices.columns
    )
