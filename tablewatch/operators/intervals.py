"""Point-in-time lookups on SCD2 histories, including those with overlapping versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName
from tablewatch.functions.times import epoch_micros, time_literal
from tablewatch.operators.keyed import get_max_row_per_key, union_all
from tablewatch.operators.running import with_preceding_aggregates
from tablewatch.operators.skew import Measure, find_hot_keys, lookup_join
from tablewatch.workspace import materialize

# Ticks are epoch microseconds, offset so that every timestamp is positive and less than an open version's end.
_EPOCH_TICK = 1 << 60
_MAX_TICK = (1 << 62) - 1


def is_valid_at(as_of: datetime) -> Column:
    """Return a predicate matching the versions valid at ``as_of``."""
    timestamp = time_literal(as_of)
    return _overlaps_range(timestamp, timestamp)


def versions_as_of(
    history: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each key's version at ``as_of``. Overlaps resolve to the latest start, then the greatest row."""
    return get_max_row_per_key(
        history.filter(is_valid_at(as_of)), keys, prefer=["valid_from"]
    )


def join_versions_as_of(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each distinct point to the ``valid_from`` and ``columns`` of its key's version as of ``time_col``.

    Overlaps resolve to the latest start, then the greatest ``columns``. Unmatched points get nulls.

    A range join would compare every point with every version of the same key. Instead, time is divided into bins
    about as long as the version, splitting it into two segments: the end of one bin and the start of the next.
    Among the segments that touch the same bin boundary, those covering a point are exactly those that precede it in
    a sweep towards that boundary, so a running maximum finds the best match. Each version produces two rows, and
    each point produces two per bin size used by its key.
    """
    points = materialize(points)
    hot = find_hot_keys(points.select(*keys).union(history.select(*keys)), keys)
    time_ranges = points.groupBy(*keys).agg(
        F.min(time_col).alias("_earliest"), F.max(time_col).alias("_latest")
    )
    candidates = lookup_join(history, time_ranges, keys, "inner", hot).filter(
        _overlaps_range(F.col("_earliest"), F.col("_latest"))
    )
    segments = materialize(_version_pieces(candidates, keys, columns))
    sweeps = segments.groupBy(*keys).agg(
        F.collect_set(F.struct("_bits", "_direction")).alias("_sweeps")
    )
    probes = points.select(
        *keys,
        F.struct(*points.columns).alias("_point"),
        _to_tick(time_col).alias("_tick"),
    )
    probes = lookup_join(probes, sweeps, keys, hot=hot).select(
        *probes.columns, F.inline_outer("_sweeps")
    )
    bin_id = F.call_function("shiftright", F.col("_tick"), F.col("_bits"))
    with_running_max = with_preceding_aggregates(
        union_all([segments, probes]).withColumns(
            {"_cell": bin_id, "_tick": F.col("_tick") * F.col("_direction")}
        ),
        [*keys, "_bits", "_direction", "_cell"],
        ["_tick", F.asc_nulls_first("_point")],
        {"_version": Measure(F.max, F.col("_version"))},
        hot,
    )
    matches_by_point = with_running_max.filter(F.isnotnull("_point")).groupBy(
        F.xxhash64("_point"), "_point"
    )
    return matches_by_point.agg(F.max("_version").alias("_version")).select(
        "_point.*", "_version.*"
    )


def _overlaps_range(earliest: Column, latest: Column) -> Column:
    """Return a predicate matching the versions valid at any time from ``earliest`` to ``latest``, inclusive."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return (start <= latest) & (end.isNull() | ((end > earliest) & (end > start)))


def _version_pieces(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the greatest version per key, bin size (``2 ** _bits``), sweep direction and first tick in that sweep."""
    first_tick = F.col("_first")
    last_tick = F.col("_last")
    # Use bins longer than the version, capped so that a bin boundary still falls inside it.
    bin_bits = F.least(
        F.length(F.bin(last_tick - first_tick)),
        F.length(F.bin(first_tick.bitwiseXOR(last_tick))) - 1,
    )
    endpoints = history.withColumns(
        {
            "_first": _to_tick("valid_from"),
            "_last": F.coalesce(_to_tick("valid_to") - 1, F.lit(_MAX_TICK)),
        }
    ).select(
        *keys,
        bin_bits.alias("_bits"),
        F.stack(F.lit(2), F.lit(1), first_tick, F.lit(-1), last_tick).alias(
            "_direction", "_tick"
        ),
        F.struct("valid_from", *columns).alias("_version"),
    )
    return get_max_row_per_key(endpoints, [*keys, "_bits", "_direction", "_tick"])


def _to_tick(timestamp: ColumnOrName) -> Column:
    return epoch_micros(timestamp) + _EPOCH_TICK
