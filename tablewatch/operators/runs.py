"""Collapse each key's consecutive rows into runs of equal state (gaps and islands).

SCD2 histories, episodes and rebuilds are all based on runs. Rows are shuffled and sorted once. Hot keys are collapsed
per slice, and only the first and last run of each slice are sent to a single task to be merged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.operators.series import (
    SLICE_ID,
    deduplicate_by_position,
    filter_valid_positions,
    slice_series,
    assign_single_slice,
)
from tablewatch.operators.skew import HotKeys, Measure, find_hot_keys
from tablewatch.workspace import materialize

IS_FIRST_RUN = "is_first_run"
LAST_ROW = "last_row"
NEXT_RUN = "next_run"


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    state_cols: Sequence[str],
    *,
    prefer: Sequence[str] = (),
    measures: Mapping[str, Measure] | None = None,
    peek: Sequence[str] = (),
    max_gap: timedelta | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``state_cols``, ordered by ``position_col``.

    The position must be temporal or numeric, and rows with a null position are ignored. Ties on key and position
    keep the greatest row, comparing ``prefer`` and then the other columns in order, nulls lowest. A gap longer than
    ``max_gap`` also ends a run.

    Each output row is the first row of its run, with:

    - each of ``measures`` aggregated over the run;
    - ``is_first_run``, true for the key's first run;
    - ``last_row``, the position and the ``peek`` columns of the run's last row;
    - ``next_run``, the same fields from the first row of the next run, or null.
    """
    series = filter_valid_positions(df, position_col)
    hot = hot or find_hot_keys(series, keys)
    merger = _RunMerger(position_col, state_cols, measures or {}, peek, max_gap)

    def collapse_slices(sliced: DataFrame) -> DataFrame:
        return merger.collapse(
            deduplicate_by_position(sliced, keys, position_col, prefer),
            [SLICE_ID, *keys],
        ).drop(SLICE_ID)

    def collapse_hot_keys(hot_df: DataFrame) -> DataFrame:
        sliced = slice_series(hot_df, keys, position_col, hot, prefer)
        slice_runs = materialize(
            collapse_slices(sliced.repartitionById(hot.slices, SLICE_ID))
        )
        is_boundary_run = F.col(IS_FIRST_RUN) | F.isnull(NEXT_RUN)
        return slice_runs.filter(~is_boundary_run).unionByName(
            merger.join_edges(slice_runs.filter(is_boundary_run), keys)
        )

    return hot.route(
        series,
        lambda regular_df: collapse_slices(assign_single_slice(regular_df, keys)),
        collapse_hot_keys,
    )


@dataclass(frozen=True)
class _RunMerger:
    position: str
    state: Sequence[str]
    measures: Mapping[str, Measure]
    peek: Sequence[str]
    max_gap: timedelta | None

    def collapse(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Treat each row as a single-row run and merge them. Positions must be unique within a group."""
        measure_values = {
            name: measure.value for name, measure in self.measures.items()
        }
        single_row_runs = df.withColumns(
            {**measure_values, LAST_ROW: F.struct(self.position, *self.peek)}
        )
        return self._merge(
            single_row_runs, partition_cols, self.measures, always_opens=F.lit(False)
        )

    def join_edges(self, boundary_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge runs across slice boundaries. Only a slice's first run can extend the previous run."""
        measures = {**self.measures, "_next_in_slice": Measure(F.max, F.col(NEXT_RUN))}
        runs = self._merge(
            boundary_runs.withColumnRenamed(NEXT_RUN, "_next_in_slice"),
            keys,
            measures,
            ~F.col(IS_FIRST_RUN),
        )
        return runs.withColumn(NEXT_RUN, F.coalesce("_next_in_slice", NEXT_RUN)).drop(
            "_next_in_slice"
        )

    def _merge(
        self,
        partial_runs: DataFrame,
        partition_cols: Sequence[str],
        measures: Mapping[str, Measure],
        always_opens: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self.position)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state = F.struct(*self.state)
        previous_row = F.lag(LAST_ROW).over(window)
        is_run_start = always_opens | ~F.equal_null(state, F.lag(state).over(window))
        if self.max_gap is not None:
            is_run_start |= F.col(self.position) - previous_row[self.position] > F.lit(
                self.max_gap
            )
        flagged = partial_runs.withColumns(
            {
                "_opens": is_run_start,
                "_before": previous_row,
                "_final": F.last(LAST_ROW).over(full_window),
            }
        )
        if measures:
            per_run_window = Window.partitionBy(*partition_cols, "_run_no")
            numbered = flagged.withColumn(
                "_run_no", F.count_if("_opens").over(running_window)
            )
            flagged = numbered.withColumns(
                {
                    name: measure.fold(name).over(per_run_window)
                    for name, measure in measures.items()
                }
            )
        run_metadata = {
            IS_FIRST_RUN: F.isnull("_before"),
            LAST_ROW: F.coalesce(F.lead("_before").over(window), "_final"),
            NEXT_RUN: F.lead(F.struct(self.position, *self.peek)).over(window),
        }
        return (
            flagged.filter("_opens")
            .withColumns(run_metadata)
            .drop("_opens", "_before", "_final", "_run_no")
        )
