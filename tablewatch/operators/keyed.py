"""Null-safe joins and aggregations by key. Null key values always compare equal."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.identity import key_hash


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns.

    If the left side may be skewed, use ``skew.lookup_join`` or ``skew.salted_join`` instead.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row per key, comparing ``prefer`` and then the other columns in order, nulls lowest.

    This uses an aggregation, so each input partition shuffles at most one row per key.
    """
    order_cols = [
        name for name in dict.fromkeys([*prefer, *df.columns]) if name not in keys
    ]
    if not order_cols:
        return df.distinct()
    # The aggregation sorts by its grouping columns; a leading hash avoids most string comparisons.
    max_rows = df.groupBy(key_hash(keys), *keys).agg(
        F.max(F.struct(*order_cols)).alias("_best")
    )
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` entries and filling missing columns with null."""
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        non_null_dfs,
    )


def sort_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, so that output files cover consecutive ranges.

    Ties are broken by source partition id, so rows with the same sort key can be spread across tasks.
    """
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *map(F.asc_nulls_last, columns), "_source"
    )
    return sorted_df.drop("_source")
