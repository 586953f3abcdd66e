"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

Columns = Mapping[str, DataType]


class ColumnRule(NamedTuple):
    """Rule for renaming and casting one source column."""

    source: str
    name: str
    dtype: DataType


def to_struct_type(columns: Columns) -> StructType:
    """Build the storage schema for the declared columns. Varchar lengths are enforced at ingestion, not in storage."""
    storage_types = {
        name: StringType() if isinstance(dtype, VarcharType) else dtype
        for name, dtype in columns.items()
    }
    return StructType(
        [StructField(name, dtype) for name, dtype in storage_types.items()]
    )


# The natural key of a table. Its physical id changes on a rebuild and stays the same on a rename.
NAME_COLUMNS = ("database_name", "schema_name", "table_name")
MAX_NAME_LENGTH = 255

BATCH_ID = "batch_id"
OBSERVED_AT = "observed_at"
OBSERVED_DAY = "observed_day"
ANALYZED_AT = "last_analyzed_at"

# Maps column names in the warehouse's statistics view to this library's names, where they differ.
WAREHOUSE_COLUMN_MAPPING = {
    "database": "database_name",
    "schema": "schema_name",
    "table": "table_name",
    "size": "size_mb",
    "empty": "empty_blocks",
}

# Observation log schema: the columns of the warehouse's statistics view, plus the batch id and observation timestamp.
LOG_COLUMNS: Columns = {
    "database_name": VarcharType(MAX_NAME_LENGTH),
    "schema_name": VarcharType(MAX_NAME_LENGTH),
    "table_id": LongType(),
    "table_name": VarcharType(MAX_NAME_LENGTH),
    "encoded": VarcharType(15),
    "diststyle": VarcharType(50),
    "sortkey1": VarcharType(255),
    "max_varchar": IntegerType(),
    "sortkey1_enc": VarcharType(32),
    "sortkey_num": IntegerType(),
    "size_mb": LongType(),
    "pct_used": DecimalType(10, 4),
    "empty_blocks": LongType(),
    "unsorted": DecimalType(5, 2),
    "stats_off": DecimalType(5, 2),
    "tbl_rows": LongType(),
    "skew_sortkey1": DecimalType(19, 2),
    "skew_rows": DecimalType(19, 2),
    "estimated_visible_rows": LongType(),
    "risk_event": StringType(),
    "vacuum_sort_benefit": DecimalType(12, 2),
    "create_time": TimestampNTZType(),
    BATCH_ID: LongType(),
    OBSERVED_AT: TimestampNTZType(),
}

# A log may also contain, or be partitioned by, the observation date, which lets incremental reads skip older data.
LOG_DAY_COLUMN: Columns = {OBSERVED_DAY: DateType()}

# Source columns to stage, in output order, mapped to the names that consumers of the current table expect.
_STAGING_COLUMN_MAPPING = {
    "database_name": "database_name",
    "schema_name": "schema_name",
    "table_name": "table_name",
    "table_id": "table_id",
    "stats_off": "table_statistics_freshness",
    "vacuum_sort_benefit": "table_vacuum_sort_benefit_percent",
    "create_time": "table_created_at",
    "size_mb": "table_size_mb",
    "pct_used": "table_size_percent",
    "estimated_visible_rows": "table_rows_estimate",
    "unsorted": "table_unsorted_percent",
    "skew_rows": "table_skew_rows",
    "max_varchar": "table_max_varchar",
    "diststyle": "table_dist_style",
    "sortkey_num": "sortkey_num",
    "sortkey1": "sortkey1",
    "sortkey1_enc": "sortkey1_enc",
    "skew_sortkey1": "sortkey1_skew_ratio",
}
STAGING_RULES = tuple(
    ColumnRule(source, name, LOG_COLUMNS[source])
    for source, name in _STAGING_COLUMN_MAPPING.items()
)

# The live statistics view has no batch columns and uses wider numeric types than the log.
LIVE_COLUMNS: Columns = {
    name: dtype
    for name, dtype in LOG_COLUMNS.items()
    if name not in (BATCH_ID, OBSERVED_AT)
} | {
    "pct_used": DecimalType(18, 6),
    "unsorted": DecimalType(18, 4),
    "stats_off": DecimalType(18, 4),
    "tbl_rows": DecimalType(38, 0),
    "skew_sortkey1": DecimalType(18, 4),
    "skew_rows": DecimalType(18, 4),
    "estimated_visible_rows": DecimalType(24, 2),
    "vacuum_sort_benefit": DecimalType(18, 4),
}
LIVE_STAGED_COLUMNS: Columns = {
    name: dtype
    for name, dtype in LIVE_COLUMNS.items()
    if name in _STAGING_COLUMN_MAPPING
}

CURRENT_COLUMNS: Columns = {rule.name: rule.dtype for rule in STAGING_RULES} | {
    ANALYZED_AT: TimestampNTZType()
}

# Excluded from the history because they change on nearly every observation.
VOLATILE_COLUMNS = ("table_statistics_freshness", "table_vacuum_sort_benefit_percent")

# A change in any of these opens a new version.
TRACKED_COLUMNS = tuple(
    name
    for name in CURRENT_COLUMNS
    if name not in (*NAME_COLUMNS, *VOLATILE_COLUMNS, ANALYZED_AT)
)

# A version is valid over the half-open interval [valid_from, valid_to); it is open while valid_to is null.
VERSION_COLUMNS: Columns = {
    "scd_id": StringType(),
    "updated_at": TimestampNTZType(),
    "valid_from": TimestampNTZType(),
    "valid_to": TimestampNTZType(),
}
HISTORY_COLUMNS: Columns = {
    name: CURRENT_COLUMNS[name]
    for name in (*NAME_COLUMNS, *TRACKED_COLUMNS, ANALYZED_AT)
} | VERSION_COLUMNS

ALLOW_LIST_COLUMNS: Columns = {"group_name": StringType(), "schema_name": StringType()}

INBOX_COLUMNS: Columns = {
    "line_id": LongType(),
    "received_at": TimestampNTZType(),
    "payload": StringType(),
}
REJECT_COLUMNS: Columns = {**INBOX_COLUMNS, "reason": StringType()}

MANIFEST_FILE_COLUMNS: Columns = {
    "manifest_id": LongType(),
    "file_name": StringType(),
    "json_text": StringType(),
}

# Schemas for registered file-backed tables and their file listings, including Parquet footer metadata.
SPEC_COLUMNS: Columns = {
    "spec_id": LongType(),
    **{name: StringType() for name in NAME_COLUMNS},
    "folder": StringType(),
    "sort_keys": ArrayType(StringType()),
    "dist_key": StringType(),
    "analyzed_rows": LongType(),
    "create_time": TimestampNTZType(),
}
_CHUNK_COLUMNS: Columns = {
    "column_name": StringType(),
    "codec": StringType(),
    "compressed_bytes": LongType(),
    "max_length": IntegerType(),
}
FILE_COLUMNS: Columns = {
    "file_id": LongType(),
    "spec_id": LongType(),
    "file_path": StringType(),
    "file_bytes": LongType(),
    "modified_at": TimestampNTZType(),
    "bucket_no": IntegerType(),
    "file_rows": LongType(),
    "deleted_rows": LongType(),
    "key_min": LongType(),
    "key_max": LongType(),
    "chunks": ArrayType(to_struct_type(_CHUNK_COLUMNS)),
}
