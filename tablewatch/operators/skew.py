"""Hot-key detection and skew-aware joins.

A window or shuffle join sends all rows of a key to one task, and a single table, batch or database can account for a
third of all rows. Operators therefore count rows per key first. Regular keys use the standard plan, and the few hot
keys use one that distributes them across tasks. Both plans give the same result; the counts only select the plan.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName
from tablewatch.functions.identity import key_hash
from tablewatch.operators.keyed import join_on_keys
from tablewatch.workspace import materialize

MIN_HOT_ROWS_CONF = "spark.tablewatch.minHotGroupRows"
MAX_BROADCAST_ROWS_CONF = "spark.tablewatch.maxBroadcastRows"

_DEFAULT_HOT_ROWS = 50_000
_DEFAULT_BROADCAST_ROWS = 500_000
_SLICES_PER_TASK = 4
_WORDS_PER_BLOCK = 4

Transform = Callable[[DataFrame], DataFrame]


class Measure(NamedTuple):
    """A value and its aggregate function, which must also be able to merge partial results: sum, min or max."""

    fold: Callable[[ColumnOrName], Column]
    value: Column


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys, their total row count and the number of slices they need."""

    keys: Sequence[str] = ()
    hashes: Sequence[int] = ()
    row_count: int = 0
    slices: int = 0

    @property
    def is_hot(self) -> Column:
        """A predicate matching the rows with a hot key."""
        return key_hash(self.keys).isin(*self.hashes)

    def route(self, df: DataFrame, plain: Transform, spread: Transform) -> DataFrame:
        """Apply ``spread`` to hot-key rows and ``plain`` to all other rows."""
        if not self.hashes:
            return plain(df)
        if not self.keys:
            return spread(df)
        return plain(df.filter(~self.is_hot)).unionByName(
            spread(df.filter(self.is_hot))
        )


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than both ``spark.tablewatch.minHotGroupRows`` and a quarter of the average per task.

    Only the key columns are read and only hashes and counts are shuffled. Fewer than four keys per shuffle
    partition can be that large, which bounds the data collected to the driver.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_HOT_ROWS)))
    max_slices = _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.select(key_hash(keys).alias("hash")).rollup("hash").count()
    candidates = (
        key_counts.filter(F.col("count") > min_rows)
        .orderBy(F.desc("count"))
        .limit(max_slices + 1)
    )
    # Collect through an aggregation so that per-partition candidates are merged on an executor.
    top_counts = dict(
        candidates.agg(F.collect_list(F.struct("hash", "count"))).first()[0]
    )
    total_rows = top_counts.pop(None, 0)
    hot_counts = {
        hash_value: count
        for hash_value, count in top_counts.items()
        if count * max_slices > total_rows
    }
    hot_row_count = sum(hot_counts.values())
    num_slices = min(
        math.ceil(_SLICES_PER_TASK * hot_row_count / max(min_rows, 1)), max_slices
    )
    return HotKeys(tuple(keys), tuple(hot_counts), hot_row_count, num_slices)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``join_on_keys`` to a possibly skewed DataFrame and a lookup table with at most one row per key.

    Hot-key rows are not shuffled. Their matching lookup rows, one for each of the few hot keys, are broadcast.
    ``hot`` may be computed from a cheaper DataFrame than ``df``, but must use the same keys.
    """
    hot = hot or find_hot_keys(df, keys)
    right = materialize(lookup_df) if hot.hashes else lookup_df
    return hot.route(
        df,
        plain=lambda regular_df: join_on_keys(regular_df, right, keys, how),
        spread=lambda hot_df: join_on_keys(
            hot_df, F.broadcast(right.filter(hot.is_hot)), keys, how
        ),
    )


def lookup_join_narrow(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that is cheap to count and so narrow that row count bounds its size.

    Tables of up to ``spark.tablewatch.maxBroadcastRows`` rows are broadcast in full to avoid a shuffle.
    """
    if lookup_df.count() <= _get_broadcast_limit(df):
        return join_on_keys(df, F.broadcast(lookup_df), keys, how)
    return lookup_join(df, lookup_df, keys, how)


def apply_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` is a ``hash`` in ``hashes_df``, plus false positives; an exact check must follow.

    The hashes are aggregated into a Bloom filter of at most ``spark.tablewatch.maxBroadcastRows`` blocks, which is
    broadcast, so ``df`` is never shuffled. At 20 hashes per block, the false positive rate is below 1%.
    """
    num_blocks = max(_get_broadcast_limit(df), 1)
    word_cols = [f"_word_{index}" for index in range(_WORDS_PER_BLOCK)]

    def build_bit_masks(hash_value: Column) -> dict[str, Column]:
        """Return a single-bit mask for each word in the block, each selected by six bits of the hash."""
        offsets = (
            F.shiftright(hash_value, 58 - 6 * index).bitwiseAND(63).cast("int")
            for index in range(len(word_cols))
        )
        return {
            word: F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for word, offset in zip(word_cols, offsets)
        }

    agg_exprs = [
        F.bit_or(mask).alias(word)
        for word, mask in build_bit_masks(F.col("hash")).items()
    ]
    bloom_filter = materialize(
        hashes_df.groupBy(F.pmod("hash", F.lit(num_blocks)).alias("_block")).agg(
            *agg_exprs
        )
    )
    bit_conditions = [
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in build_bit_masks(F.col("_hash")).items()
    ]
    block_condition = F.pmod("_hash", F.lit(num_blocks)) == F.col("_block")
    # Blocks are unique, so an inner join is safe. A semi join would be pushed below the hash and recompute it per word.
    filtered = df.withColumn("_hash", key_hash(keys)).join(
        F.broadcast(bloom_filter), [block_condition, *bit_conditions]
    )
    return filtered.drop("_hash", "_block", *word_cols)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner ``join_on_keys``, salting hot keys to handle skew on either or both sides.

    The salts form a square grid: each left row is replicated across one grid row and each right row across one grid
    column, so every pair matches in exactly one cell. The grid has roughly one cell per slice the hot keys need.
    Identical rows get the same salt, so pre-aggregate them into counts if there may be many duplicates.
    """
    hot = find_hot_keys(left.select(*keys).union(right.select(*keys)), keys)
    if not hot.hashes:
        return join_on_keys(left, right, keys)
    num_salts = F.when(hot.is_hot, math.ceil(math.sqrt(hot.slices))).otherwise(1)
    salt_cols = ["_grid_row", "_grid_column"]

    def add_salt(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = df.withColumn(hashed_col, F.pmod(F.hash(*df.columns), num_salts))
        return salted.withColumn(
            exploded_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    return join_on_keys(
        add_salt(left, *salt_cols),
        add_salt(right, *reversed(salt_cols)),
        [*keys, *salt_cols],
    ).drop(*salt_cols)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )
