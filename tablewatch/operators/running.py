"""Running aggregates, row numbers and medians that are computed in parallel even within a hot key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName
from tablewatch.operators.keyed import join_on_keys, union_all
from tablewatch.operators.skew import HotKeys, Measure, find_hot_keys
from tablewatch.workspace import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Measure],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each measure aggregated over the preceding rows in the group. A group's first row gets null.

    ``hot`` may be computed from a cheaper DataFrame than ``df``, such as the input to an aggregation, and from a
    subset of the keys.
    """
    hot = hot or find_hot_keys(df, keys)
    return hot.route(
        df.withColumns({name: measure.value for name, measure in measures.items()}),
        plain=lambda regular_df: _with_running_aggregates(
            regular_df, keys, order_by, measures
        ),
        spread=lambda hot_df: _with_sliced_running_aggregates(
            hot_df, keys, order_by, measures, hot.slices
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, as a 64-bit integer."""
    counted = with_preceding_aggregates(
        df, keys, order_by, {output_col: Measure(F.sum, F.lit(1))}, hot
    )
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, averaging the middle two for an even count."""
    hot = hot or find_hot_keys(df, keys)

    def compute_median_by_rank(hot_df: DataFrame) -> DataFrame:
        value_counts = (
            hot_df.groupBy(*keys, value_col).count().withColumn("below", F.col("count"))
        )
        ranked = _with_sliced_running_aggregates(
            value_counts,
            keys,
            [value_col],
            {"below": Measure(F.sum, F.col("count"))},
            hot.slices,
        )
        # Safe to broadcast: one row for each of the few hot keys.
        midpoints = hot_df.groupBy(*keys).agg((F.count("*") / 2).alias("half"))
        preceding_count = F.zeroifnull("below")
        contains_midpoint = F.col("half").between(
            preceding_count, preceding_count + F.col("count")
        )
        middle_values = join_on_keys(ranked, F.broadcast(midpoints), keys).filter(
            contains_midpoint
        )
        return middle_values.groupBy(*keys).agg(
            F.avg(F.col(value_col).cast("double")).alias("median")
        )

    return hot.route(
        df.filter(F.isnotnull(value_col)),
        plain=lambda regular_df: regular_df.groupBy(*keys).agg(
            F.median(value_col).alias("median")
        ),
        spread=compute_median_by_rank,
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Measure],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: measure.fold(name).over(preceding_window)
            for name, measure in measures.items()
        }
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Measure],
    num_slices: int,
) -> DataFrame:
    """Compute running aggregates over range partitions, seeding each slice with the aggregate of the preceding ones."""
    # Spark resamples range boundaries on every evaluation, so materialize to keep slice ids stable.
    sliced = materialize(
        df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    agg_exprs = [measure.fold(name).alias(name) for name, measure in measures.items()]
    prefix_aggregates = _with_running_aggregates(
        sliced.groupBy(*keys, "_slice").agg(*agg_exprs), keys, ["_slice"], measures
    )
    seeded = union_all(
        [
            sliced,
            prefix_aggregates.dropna("all", subset=list(measures)).withColumn(
                "_carried", F.lit(True)
            ),
        ]
    )
    repartitioned = seeded.repartitionById(num_slices, "_slice")
    aggregated = _with_running_aggregates(
        repartitioned, [*keys, "_slice"], [F.desc("_carried"), *order_by], measures
    )
    return aggregated.filter(F.isnull("_carried")).drop("_carried", "_slice")
