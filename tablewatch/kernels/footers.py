"""Read Parquet footer metadata, for which Spark has no data source."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

COLUMNS = "column_name string, codec string, chunk_count bigint, compressed_bytes bigint, uncompressed_bytes bigint"

_TOTALS_SCHEMA = pa.schema(
    [
        ("column_name", pa.string()),
        ("codec", pa.string()),
        ("chunk_count", pa.int64()),
        ("compressed_bytes", pa.int64()),
        ("uncompressed_bytes", pa.int64()),
    ]
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Footer reads are small and dominated by storage latency.
_CONCURRENT_READS = 8


def column_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``file_path`` with the file's totals, emitting one row per top-level column and codec."""
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        for batch in batches:
            file_totals = list(pool.map(_read_totals, batch["file_path"].to_pylist()))
            row_indices = pa.array(
                [index for index, totals in enumerate(file_totals) for _ in totals],
                pa.int64(),
            )
            passthrough = batch.take(row_indices).drop_columns("file_path")
            stats = pa.RecordBatch.from_pylist(
                [row for totals in file_totals for row in totals], _TOTALS_SCHEMA
            )
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + stats.columns,
                passthrough.column_names + stats.column_names,
            )


def _read_totals(path: str) -> list[dict]:
    scheme, _, rest = path.partition(":")
    file_system, fs_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    footer = pq.read_metadata(fs_path, filesystem=file_system)
    top_level_cols = set(footer.schema.to_arrow_schema().names)
    totals = defaultdict(Counter)
    for row_group_index in range(footer.num_row_groups):
        row_group = footer.row_group(row_group_index)
        for chunk in map(row_group.column, range(row_group.num_columns)):
            key = (
                _top_level_name(chunk.path_in_schema, top_level_cols),
                chunk.compression,
            )
            sums = totals[key]
            sums["chunk_count"] += 1
            sums["compressed_bytes"] += chunk.total_compressed_size
            sums["uncompressed_bytes"] += chunk.total_uncompressed_size
    return [
        {"column_name": name, "codec": codec, **sums}
        for (name, codec), sums in totals.items()
    ]


def _top_level_name(leaf_path: str, top_level_cols: set[str]) -> str:
    """Resolve a dotted leaf path to its top-level column, whose name may itself contain dots."""
    while leaf_path not in top_level_cols and "." in leaf_path:
        leaf_path = leaf_path.rpartition(".")[0]
    return leaf_path
