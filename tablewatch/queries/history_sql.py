"""DuckDB reference SQL for the history queries."""

from tablewatch.queries.shared_sql import (
    TRUNCATED_NAMES,
    HISTORY_COLUMNS,
    NAME_COLUMNS,
    TRACKED_COLUMNS,
    differs_from_previous,
    format_columns,
    qualify_max_row,
    split_names,
    null_safe_equals,
)

_VERSION_WINDOW = f"PARTITION BY {NAME_COLUMNS} ORDER BY valid_from"


def _valid_at(timestamp_expr: str) -> str:
    return f"valid_from <= {timestamp_expr} AND (valid_to IS NULL OR valid_to > {timestamp_expr})"


def _state_as_of(as_of: str) -> str:
    predicate = _valid_at(f"TIMESTAMP '{as_of}'")
    return f"SELECT * FROM stored_history WHERE {predicate} {qualify_max_row(NAME_COLUMNS, f'valid_from, {HISTORY_COLUMNS}')}"


def _cast_to_string(table_alias: str, col_name: str) -> str:
    col_ref = f"{table_alias}.{col_name}"
    return (
        f"strftime({col_ref}, '%Y-%m-%d %H:%M:%S.%f')"
        if col_name == "table_created_at"
        else f"{col_ref}::VARCHAR"
    )


_DIFFERING_COLUMNS = format_columns(
    "CASE WHEN old.{0} IS DISTINCT FROM fresh.{0} THEN '{0}' END", TRACKED_COLUMNS
)
_VALUE_PAIRS = ", ".join(
    f"{{column_name: '{name}', old_value: {_cast_to_string('old', name)}, new_value: {_cast_to_string('fresh', name)}}}"
    for name in split_names(TRACKED_COLUMNS)
)

STATE_AS_OF = _state_as_of("2025-02-15 12:00:00")

STATE_DIFFERENCES = f"""
SELECT {format_columns("coalesce(old.{0}, fresh.{0}) AS {0}", NAME_COLUMNS)},
    CASE WHEN old.valid_from IS NULL THEN 'added' WHEN fresh.valid_from IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    CASE WHEN change_type = 'changed' THEN [name FOR name IN [{_DIFFERING_COLUMNS}] IF name IS NOT NULL] ELSE []
    END AS changed_columns,
    old.table_size_mb AS old_size_mb, fresh.table_size_mb AS new_size_mb
FROM ({_state_as_of("2025-02-01")}) old FULL JOIN ({_state_as_of("2025-03-01")}) fresh ON {null_safe_equals("old", "fresh")}
WHERE old.valid_from IS NULL OR fresh.valid_from IS NULL OR NOT {null_safe_equals("old", "fresh", TRACKED_COLUMNS)}
"""

COLUMN_CHANGES = f"""
WITH versions AS (SELECT DISTINCT * FROM stored_history)
SELECT * FROM (
    SELECT {format_columns("old.{0}", NAME_COLUMNS)}, old.valid_to AS changed_at, unnest([{_VALUE_PAIRS}], recursive := true)
    FROM versions old JOIN versions fresh ON {null_safe_equals("old", "fresh")} AND fresh.valid_from = old.valid_to
    WHERE old.valid_to > old.valid_from
)
WHERE old_value IS DISTINCT FROM new_value
"""

DAILY_STORAGE = f"""
WITH days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS report_day
    FROM stored_history
),
sizes AS (
    SELECT {NAME_COLUMNS}, report_day, max(table_size_mb) AS size_mb
    FROM stored_history JOIN days ON {_valid_at("report_day + INTERVAL 1 DAY")}
    GROUP BY ALL
)
SELECT database_name, report_day, count(*) AS table_count, sum(size_mb)::BIGINT AS total_size_mb FROM sizes GROUP BY ALL
"""

CHANGE_RATES = f"""
SELECT {NAME_COLUMNS}, count(*) AS version_count, min(valid_from) AS first_seen_at, max(valid_from) AS last_changed_at,
    count(*) / sum(count(*)) OVER () AS history_share,
    median((epoch_us(valid_to) - epoch_us(valid_from)) / 3.6e9) FILTER (valid_to > valid_from) AS median_hours
FROM (SELECT DISTINCT * FROM stored_history)
GROUP BY {NAME_COLUMNS}
"""

RISK_EVENTS = rf"""
WITH reports AS (
    SELECT {TRUNCATED_NAMES}, split_part(risk_event, '|', 1) AS risk_type,
        TRY_CAST(split_part(risk_event, '|', 2) AS INTEGER) AS risk_number,
        TRY_CAST(split_part(risk_event, '|', 3) AS TIMESTAMP) AS occurred_at
    FROM stats_log
    WHERE regexp_full_match(risk_event, '[^|]+\|[0-9]{{1,9}}\|\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
),
risks AS (
    SELECT *, row_number() OVER () AS risk_no
    FROM (SELECT *, count(*) AS reports FROM reports WHERE year(occurred_at) > 0 GROUP BY ALL)
)
SELECT risks.* EXCLUDE (risk_no), valid_from, table_size_mb, table_dist_style
FROM risks LEFT JOIN stored_history ON {null_safe_equals("risks", "stored_history")} AND {_valid_at("occurred_at")}
{qualify_max_row("risk_no", "valid_from, table_size_mb, table_dist_style")}
"""

INTEGRITY_VIOLATIONS = f"""
SELECT {NAME_COLUMNS}, count(*) FILTER (valid_to < next_from) AS gap_count,
    count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count,
    count(*) FILTER (valid_to <= valid_from) AS bad_intervals,
    count(*) - count(DISTINCT scd_id) AS repeated_ids, count(*) - count(valid_to) AS open_versions
FROM (SELECT *, lead(valid_from) OVER ({_VERSION_WINDOW}, valid_to NULLS LAST) AS next_from FROM stored_history)
GROUP BY {NAME_COLUMNS}
HAVING open_versions <> 1 OR gap_count + overlap_count + bad_intervals + repeated_ids > 0
"""

CURRENT_HISTORY_MISMATCHES = f"""
WITH sides AS (
    SELECT {NAME_COLUMNS}, {TRACKED_COLUMNS}, true AS is_current FROM stored_current
    UNION ALL
    SELECT {NAME_COLUMNS}, {TRACKED_COLUMNS}, false FROM stored_history WHERE valid_to IS NULL
),
counts AS (
    SELECT {NAME_COLUMNS}, count(*) FILTER (is_current) AS current_rows, count(*) FILTER (NOT is_current) AS open_versions,
        count(DISTINCT [{format_columns("{0}::VARCHAR", TRACKED_COLUMNS)}]) AS states
    FROM sides
    GROUP BY ALL
)
SELECT {NAME_COLUMNS},
    CASE
        WHEN current_rows = 0 THEN 'missing_in_current'
        WHEN open_versions = 0 THEN 'missing_in_history'
        WHEN current_rows + open_versions > 2 THEN 'repeated'
        WHEN states > 1 THEN 'different'
    END AS issue,
    current_rows, open_versions
FROM counts
WHERE issue IS NOT NULL
"""

REPAIRED_HISTORY = f"""
WITH kept AS (SELECT * FROM stored_history {qualify_max_row(f"{NAME_COLUMNS}, valid_from", HISTORY_COLUMNS)}),
changes AS (SELECT * FROM kept QUALIFY {differs_from_previous(TRACKED_COLUMNS, _VERSION_WINDOW)})
SELECT * REPLACE (lead(valid_from) OVER ({_VERSION_WINDOW}) AS valid_to) FROM changes
"""

ARCHIVED_AND_ACTIVE = """
SELECT *, CASE WHEN valid_to <= TIMESTAMP '2025-02-10' THEN 'archive' ELSE 'active' END AS store_name
FROM stored_history
"""
