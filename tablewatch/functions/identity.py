"""Keys and ids derived from the parts of a table's name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewatch.functions.columns import ColumnOrName, as_column
from tablewatch.functions.times import epoch_micros, epoch_second


def table_key(*parts: ColumnOrName) -> Column:
    """Concatenate the name parts, returning null if any part is null.

    This key can collide across tables. It exists for consumers that expect it; the library joins on the
    individual name columns.
    """
    return F.concat(*parts)


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Return a 64-bit hash of a composite key that is sensitive to the position of nulls."""
    return F.xxhash64(F.lit(len(keys)), *keys, *(F.isnull(key) for key in keys))


def version_id(keys: Sequence[ColumnOrName], valid_from: ColumnOrName) -> Column:
    """Return a deterministic MD5 version id. Key parts are length-prefixed so that their encoding is unambiguous."""
    key_strings = [as_column(key).cast("string") for key in keys]
    parts = [
        F.concat_ws(":", F.length(key_string), key_string) for key_string in key_strings
    ]
    return F.md5(F.concat_ws("|", *parts, epoch_micros(valid_from)))


def batch_id_from_time(timestamp: ColumnOrName) -> Column:
    """Return the batch id for a measurement timestamp, which is its UTC epoch second."""
    return epoch_second(timestamp)


def table_fingerprint(
    keys: Sequence[ColumnOrName], create_time: ColumnOrName
) -> Column:
    """Return an unsigned 32-bit table id that changes when the table is recreated."""
    return F.crc32(F.concat_ws("|", *keys, epoch_second(create_time)))
