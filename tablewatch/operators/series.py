"""Prepare keyed series for ordered window operations.

A series is processed in *slices*, identified by the ``_part`` column: a regular key has a single slice, and a hot
key is range-partitioned into consecutive slices.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewatch.functions.casts import cast_timestamp
from tablewatch.functions.identity import key_hash
from tablewatch.functions.times import time_to_epoch
from tablewatch.operators.keyed import get_max_row_per_key
from tablewatch.operators.skew import HotKeys
from tablewatch.workspace import materialize

SLICE_ID = "_part"

_SAMPLES_PER_SLICE = 100


def filter_valid_positions(df: DataFrame, position_col: str) -> DataFrame:
    """Drop rows with a null position. Strings are cast to timestamps; other types must be temporal or numeric.

    This runs before hot-key routing, so the result does not depend on the size of a series.
    """
    dtype = df.schema[position_col].dataType
    if isinstance(dtype, StringType):
        df = df.withColumn(position_col, cast_timestamp(position_col))
    elif not isinstance(
        dtype, NumericType | DateType | TimestampType | TimestampNTZType
    ):
        raise TypeError(
            f"{position_col} must be a time or a number, not {dtype.simpleString()}"
        )
    return df.filter(F.isnotnull(position_col))


def assign_single_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each series to one slice. Using the key hash as the slice id lets sorts skip most string comparisons."""
    return df.withColumn(SLICE_ID, key_hash(keys))


def slice_series(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    hot: HotKeys,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Split hot-key series into at most ``hot.slices`` slices, numbered from 0 by temporal or numeric position.

    Boundaries are quantiles, so slices stay balanced on bursty data. Duplicate quantiles indicate many rows at one
    position, which cannot be split; the input is then first deduplicated to the greatest row per key and position.
    """
    df = materialize(df)
    # Clamp infinities and NaN, which sorts above all numbers, into the first and last slices.
    numeric_position = time_to_epoch(
        position_col, df.schema[position_col].dataType
    ).cast("double")
    clamped_position = F.greatest(
        F.least(numeric_position, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max)
    )
    quantiles = _estimate_quantiles(df.select(clamped_position.alias("_place")), hot)
    if len(set(quantiles)) < len(quantiles):
        df = get_max_row_per_key(df, [*keys, position_col], prefer)
    boundaries = sorted(set(quantiles[1:-1]))
    if not boundaries:
        return df.withColumn(SLICE_ID, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_place",
        outputCol="_bucket",
    )
    bucketed = bucketizer.transform(df.withColumn("_place", clamped_position))
    return bucketed.select(*df.columns, F.col("_bucket").cast("int").alias(SLICE_ID))


def deduplicate_by_position(
    df: DataFrame, keys: Sequence[str], position_col: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key and position, comparing ``prefer`` and then the other columns, nulls lowest.

    Downstream windows over the slice id, keys and position reuse this shuffle and sort.
    """
    tiebreak_cols = [
        name
        for name in dict.fromkeys([*prefer, *df.columns])
        if name not in (SLICE_ID, *keys, position_col)
    ]
    window = Window.partitionBy(SLICE_ID, *keys).orderBy(
        position_col, *map(F.desc, tiebreak_cols)
    )
    is_duplicate = F.equal_null(position_col, F.lag(position_col).over(window))
    return df.withColumn("_tie", is_duplicate).filter(~F.col("_tie")).drop("_tie")


def _estimate_quantiles(positions: DataFrame, hot: HotKeys) -> list[float]:
    """Estimate quantiles from a bounded sample, like Spark's range partitioner. Boundaries don't affect correctness."""
    sample = positions.sample(
        min(1.0, _SAMPLES_PER_SLICE * hot.slices / hot.row_count), seed=0
    )
    probabilities = [index / hot.slices for index in range(hot.slices + 1)]
    return sample.approxQuantile("_place", probabilities, 0.1 / hot.slices)
