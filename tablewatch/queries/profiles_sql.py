"""DuckDB reference SQL for the profiles that do not depend on physical file layout."""

from tablewatch.queries.shared_sql import (
    NAME_COLUMNS,
    differs_from_previous,
    format_columns,
    split_names,
    divide_rounded,
)

_SIZE_MB = "((coalesce(sum(file_bytes), 0) + 1048575) // 1048576)::BIGINT"
_ROWS = "coalesce(sum(file_rows), 0)::BIGINT"
_VISIBLE_ROWS = "(coalesce(sum(file_rows), 0) - coalesce(sum(deleted_rows), 0))::BIGINT"

_MEASURED_SPECS = f"""
SELECT table_specs.*, count(file_id) AS file_count, {_SIZE_MB} AS size_mb, {_ROWS} AS tbl_rows,
    {_VISIBLE_ROWS} AS estimated_visible_rows, min(modified_at) AS oldest_file_at,
    coalesce(max(list_max([chunk.max_length FOR chunk IN chunks])), 0) AS max_varchar
FROM table_specs LEFT JOIN data_files USING (spec_id)
GROUP BY ALL
"""


def _row_counts_sql(table: str, delete_predicate: str) -> str:
    visible_rows_expr = f"count(*) FILTER (({delete_predicate}) IS NOT TRUE)"
    return f"SELECT '{table}' AS table_name, count(*) AS tbl_rows, {visible_rows_expr} AS estimated_visible_rows FROM {table}"


def _string_width_sql(table: str) -> str:
    return f"""(
SELECT '{table}' AS table_name, coalesce(max(width), 0)::INTEGER AS max_varchar,
    first(name ORDER BY width DESC, name) AS widest_column
FROM (SELECT max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN strlen(COLUMNS(*)::VARCHAR) END) FROM {table})
UNPIVOT (width FOR name IN (COLUMNS(*)))
)"""


def _row_skew_sql(table: str, dist_key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{dist_key}' AS dist_key, count(*)::INTEGER AS used_buckets, max(n) AS max_rows,
    min(n) AS min_rows, {divide_rounded("max(n)", "min(n)", 19, 2)} AS skew_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY coalesce({dist_key}, 0) & 7)
"""


ROW_COUNTS = " UNION ALL ".join(
    [
        _row_counts_sql("lineitem", "l_returnflag = 'R'"),
        _row_counts_sql("orders", "o_orderstatus = 'F'"),
        _row_counts_sql("events", "event_type = 'error'"),
        _row_counts_sql("customer", "false"),
    ]
)

STRING_WIDTHS = " UNION ALL ".join(
    _string_width_sql(table)
    for table in split_names(
        "documents, pages, conversations, customer, part, orders, lineitem, events, embeddings"
    )
)

ROW_SKEWS = " UNION ALL ".join(
    [
        _row_skew_sql("orders", "o_custkey"),
        _row_skew_sql("lineitem", "l_orderkey"),
        _row_skew_sql("lineitem", "l_partkey"),
        _row_skew_sql("lineitem", "l_linenumber"),
        _row_skew_sql("events", "user_id"),
        _row_skew_sql("stats_log", "table_id"),
    ]
)

REGISTERED_TABLE_PROFILES = f"""
WITH skews AS (
    SELECT spec_id, {divide_rounded("max(n)", "min(n)", 19, 2)} AS skew
    FROM (SELECT spec_id, sum(file_rows) AS n FROM data_files WHERE bucket_no IS NOT NULL GROUP BY spec_id, bucket_no)
    WHERE n > 0
    GROUP BY spec_id
),
ranges AS (
    SELECT spec_id, sum(key_max::HUGEINT - key_min) AS covered, max(key_max)::HUGEINT - min(key_min) AS overall
    FROM data_files
    WHERE key_min <= key_max
    GROUP BY spec_id
)
SELECT spec_id, {NAME_COLUMNS}, size_mb, tbl_rows, estimated_visible_rows, max_varchar,
    CASE WHEN dist_key IS NOT NULL THEN skew END AS skew_rows,
    coalesce({divide_rounded("100 * greatest(covered - overall, 0)", "covered", 12, 2)}, 0) AS vacuum_sort_benefit,
    coalesce(create_time, oldest_file_at) AS create_time
FROM ({_MEASURED_SPECS}) LEFT JOIN skews USING (spec_id) LEFT JOIN ranges USING (spec_id)
"""

_DAILY_WINDOW = "PARTITION BY spec_id ORDER BY midnight"

GROWTH_HISTORY = f"""
WITH visits AS (
    SELECT spec_id, unnest(range(TIMESTAMP '2025-04-01', TIMESTAMP '2025-05-01', INTERVAL 1 DAY)) AS midnight
    FROM table_specs
),
observations AS (
    SELECT visits.*, {_SIZE_MB} AS size_mb, {_VISIBLE_ROWS} AS estimated_visible_rows
    FROM visits LEFT JOIN data_files ON visits.spec_id = data_files.spec_id AND modified_at < midnight
    GROUP BY ALL
),
changes AS (SELECT * FROM observations QUALIFY {differs_from_previous("size_mb, estimated_visible_rows", _DAILY_WINDOW)})
SELECT spec_id, midnight AS valid_from, lead(midnight) OVER ({_DAILY_WINDOW}) AS valid_to,
    size_mb, estimated_visible_rows
FROM changes
"""

STORAGE_SIZES = f"""
SELECT spec_id, database_name, file_count, size_mb,
    {divide_rounded("100 * size_mb", "sum(size_mb) OVER (PARTITION BY database_name)", 10, 4)} AS pct_used
FROM ({_MEASURED_SPECS})
"""

LAYOUTS = f"""
SELECT spec_id,
    CASE WHEN dist_key IS NOT NULL THEN 'KEY(' || dist_key || ')' WHEN size_mb <= 10 THEN 'ALL' ELSE 'EVEN'
    END AS diststyle,
    sort_keys[1] AS sortkey1, coalesce(len(sort_keys), 0)::INTEGER AS sortkey_num
FROM ({_MEASURED_SPECS})
"""

STALENESS = f"""
SELECT spec_id, tbl_rows, analyzed_rows,
    (CASE WHEN drift < base THEN {divide_rounded("100 * drift", "base", 5, 2)} ELSE 100 END)::DECIMAL(5, 2) AS stats_off
FROM (
    SELECT *, abs(tbl_rows::HUGEINT - analyzed_rows) AS drift, greatest(analyzed_rows, 1) AS base
    FROM ({_MEASURED_SPECS})
)
"""

ENCODINGS = f"""
WITH codecs AS (
    SELECT spec_id, column_name, coalesce(nullif(lower(codec), 'uncompressed'), 'none') AS codec_name,
        coalesce(sum(compressed_bytes), 0) AS bytes
    FROM (SELECT spec_id, unnest(chunks, recursive := true) FROM data_files)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
),
facts AS (
    SELECT spec_id, codec_name, bytes, column_name = sort_keys[1] AS is_sort_column,
        sum(bytes) OVER (PARTITION BY spec_id, column_name) AS column_bytes
    FROM table_specs LEFT JOIN codecs USING (spec_id)
)
SELECT spec_id, CASE WHEN bool_or(codec_name <> 'none') THEN 'Y' ELSE 'N' END AS encoded,
    first(codec_name ORDER BY bytes DESC, codec_name) FILTER (is_sort_column) AS sortkey1_enc,
    {divide_rounded("max(column_bytes)", "sum(bytes) FILTER (is_sort_column)", 19, 2)} AS skew_sortkey1
FROM facts
GROUP BY spec_id
"""

FILE_OVERLAP = """
WITH files AS (SELECT * FROM data_files WHERE key_min <= key_max),
met AS (
    SELECT one.spec_id, one.file_id, one.file_bytes, count(*) > 1 AS is_shared,
        count(*) FILTER (other.key_min <= one.key_min) AS depth
    FROM files one JOIN files other
        ON one.spec_id = other.spec_id AND other.key_min <= one.key_max AND one.key_min <= other.key_max
    GROUP BY ALL
)
SELECT spec_id, count(*) AS file_count, count(*) FILTER (is_shared) AS overlapping_files,
    coalesce(sum(file_bytes) FILTER (is_shared), 0)::BIGINT AS overlapping_bytes, max(depth) AS max_depth
FROM met
GROUP BY spec_id
"""

EXACT_CARDINALITIES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_values
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
""" for table in split_names("orders, lineitem, events"))

VALUE_COUNTS = format_columns(
    "SELECT '{0}' AS column_name, {0}::VARCHAR AS key_value, count(*) AS row_count FROM stats_log GROUP BY {0}",
    f"{NAME_COLUMNS}, table_id",
    " UNION ALL ",
)
