"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName

# HyperLogLog with 2^14 registers has a standard error of 0.8 percent and is nearly exact at low cardinality.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values, of any hashable type, into a sketch that ``hll_union_agg`` can merge."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch, returning 0 for a null sketch."""
    return F.zeroifnull(F.hll_sketch_estimate(sketch))
