"""Maintain the latest record per key with watermark-based incremental upserts."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.identity import key_hash
from tablewatch.operators.keyed import get_max_row_per_key
from tablewatch.operators.skew import lookup_join, apply_bloom_filter

WATERMARK_COL = "high_water_mark"

OnDuplicate = Literal["latest", "error"]


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def high_water_mark(df: DataFrame, time_col: str) -> DataFrame:
    """Return a single row with the latest timestamp in ``df``, which is null if there is none."""
    return df.agg(F.max(time_col).alias(WATERMARK_COL))


def get_watermark_literal(target: DataFrame | None, time_col: str) -> Column | None:
    """Return the target's watermark as a literal, or None if the target is missing or empty."""
    if target is None:
        return None
    watermark_str = (
        high_water_mark(target, time_col)
        .select(F.col(WATERMARK_COL).cast("string"))
        .first()[0]
    )
    return (
        None
        if watermark_str is None
        else F.lit(watermark_str).cast(target.schema[time_col].dataType)
    )


def filter_newer_than(
    df: DataFrame, time_col: str, watermark: Column | None
) -> DataFrame:
    """Return the rows strictly newer than ``watermark`` or, if it is None, all rows with a non-null timestamp."""
    return df.filter(
        F.isnotnull(time_col) if watermark is None else F.col(time_col) > watermark
    )


def filter_incremental(
    df: DataFrame, target: DataFrame | None, time_col: str
) -> DataFrame:
    """Return the rows newer than the watermark of ``target``.

    The watermark is global, so a late row is dropped even if its key is new.
    """
    return filter_newer_than(df, time_col, get_watermark_literal(target, time_col))


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``DuplicateKeyError`` with an example if any key is duplicated."""
    duplicate = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"key {dict(zip(keys, duplicate))} occurs {duplicate['_copies']} times"
        )
    return df


def get_latest_records(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest full row per key. Ties go to the greatest row by the other columns in order, nulls lowest."""
    return get_max_row_per_key(df, keys, prefer=[time_col])


def drop_superseded(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Drop nearly all superseded rows with a Bloom filter, without changing the result of ``get_latest_records``.

    That function sorts full rows, so a log with many rows per key should be prefiltered. Only keys and timestamps are
    shuffled here. The input is read twice and must be deterministic.
    """
    latest_times = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return apply_bloom_filter(
        df,
        [*keys, time_col],
        latest_times.select(key_hash([*keys, time_col]).alias("hash")),
    )


def dedupe_keys(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    on_duplicate: OnDuplicate = "latest",
) -> DataFrame:
    """Deduplicate by key, keeping the latest row, or raise on duplicates if ``on_duplicate="error"``."""
    if on_duplicate == "latest":
        return get_latest_records(df, keys, time_col)
    if on_duplicate == "error":
        return require_unique(df, keys)
    raise ValueError(f"on_duplicate must be 'latest' or 'error', not {on_duplicate!r}")


def upsert_by_key(
    target: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all target rows whose key is in ``updates``, insert new keys and leave other rows unchanged."""
    if target is None:
        return updates
    return lookup_join(
        target, updates.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(updates)


def update_current(
    target: DataFrame | None,
    staged: DataFrame,
    keys: Sequence[str],
    time_col: str,
    on_duplicate: OnDuplicate = "latest",
) -> DataFrame:
    """Upsert the staged rows newer than the target's watermark. The first run is a full load; reruns are idempotent."""
    updates = dedupe_keys(
        filter_incremental(staged, target, time_col), keys, time_col, on_duplicate
    )
    return upsert_by_key(target, updates, keys)
