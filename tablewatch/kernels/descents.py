"""Count sort order violations (descents) by comparing each stored row with the previous one during the scan.

A window function would shuffle and sort every row only to restore the order in which it was just scanned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def summarize_stretches(
    batches: Iterator[pa.RecordBatch], zone_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Aggregate (file, row number, key) rows into one row per contiguous segment of a file.

    The output columns are file, first_row, row_count, descents, first_key and last_key. Segments are derived from row
    numbers, so the result is correct for any partitioning or ordering. With ``zone_rows``, segments are also split
    at each zone of that many rows, and their minimum and maximum keys are added as low and high.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        files, row_numbers, keys = batch.columns
        is_contiguous = _to_bool_mask(pc.equal(files[1:], files[:-1])) & (
            np.diff(row_numbers.to_numpy()) == 1
        )
        if zone_rows:
            is_contiguous &= row_numbers.to_numpy()[1:] % zone_rows > 0
        is_descent = np.append(
            False, is_contiguous & _to_bool_mask(_is_below(keys[1:], keys[:-1]))
        )
        starts = np.flatnonzero(np.append(True, ~is_contiguous))
        ends = np.append(starts[1:], batch.num_rows)
        columns = {
            "file": files.take(starts),
            "first_row": row_numbers.take(starts),
            "row_count": ends - starts,
            "descents": np.add.reduceat(is_descent.astype(np.int64), starts),
            "first_key": keys.take(starts),
            "last_key": keys.take(ends - 1),
        }
        yield pa.record_batch(
            columns | (_group_min_max(keys, ends - starts) if zone_rows else {})
        )


def _group_min_max(keys: pa.Array, sizes: np.ndarray) -> dict[str, pa.Array]:
    segment_keys = pa.table(
        {"stretch": np.repeat(np.arange(len(sizes)), sizes), "key": keys}
    )
    min_max = (
        segment_keys.group_by("stretch", use_threads=False)
        .aggregate([("key", "min_max")])
        .sort_by("stretch")
    )
    return dict(zip(("low", "high"), min_max["key_min_max"].combine_chunks().flatten()))


def _is_below(current: pa.Array, previous: pa.Array) -> pa.Array:
    is_less = pc.less(current, previous)
    if pa.types.is_floating(current.type):
        # Spark orders NaN above every number.
        return pc.or_(is_less, pc.and_not(pc.is_nan(previous), pc.is_nan(current)))
    return is_less


def _to_bool_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)
