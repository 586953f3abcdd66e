"""DuckDB reference SQL for the refresh pipeline."""

from tablewatch.queries.shared_sql import (
    CURRENT_COLUMNS,
    IS_MONITORED,
    NAME_COLUMNS,
    STATE_COLUMNS,
    TRACKED_COLUMNS,
    qualify_max_row,
    version_select_list,
    null_safe_equals,
    staging_select_list,
    build_upsert_sql,
)

_REFRESH_AT = "TIMESTAMP '2025-04-30 06:00:00'"

STAGED_LARGEST_BATCH = f"""
SELECT {staging_select_list()}
FROM stats_log
WHERE {IS_MONITORED} AND batch_id = (
    SELECT batch_id FROM stats_log WHERE batch_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1
)
"""

STAGED_LIVE_VIEW = (
    f"SELECT {staging_select_list(_REFRESH_AT)} FROM stats_live WHERE {IS_MONITORED}"
)


def _current_after_upsert(staging_sql: str) -> str:
    return f"""
WITH accepted AS (
    SELECT * FROM ({staging_sql})
    WHERE last_analyzed_at > (SELECT coalesce(max(last_analyzed_at), '-infinity') FROM stored_current)
)
{build_upsert_sql("accepted")}
"""


def _history_after_snapshot(current_sql: str, run_time: str) -> str:
    return f"""
WITH latest AS (SELECT * FROM ({current_sql}) {qualify_max_row(NAME_COLUMNS, f"last_analyzed_at, {CURRENT_COLUMNS}")}),
due AS (
    SELECT * FROM latest
    WHERE NOT EXISTS (SELECT 1 FROM stored_history old WHERE {null_safe_equals("old", "latest")} AND valid_from >= {run_time})
)
SELECT * REPLACE (
    CASE WHEN valid_to IS NULL
        AND EXISTS (SELECT 1 FROM due WHERE {null_safe_equals("old", "due")} AND NOT {null_safe_equals("old", "due", TRACKED_COLUMNS)})
    THEN {run_time} ELSE valid_to END AS valid_to
)
FROM stored_history old
UNION ALL
SELECT {version_select_list(run_time)}
FROM due
WHERE NOT EXISTS (SELECT 1 FROM stored_history old WHERE valid_to IS NULL AND {null_safe_equals("old", "due", STATE_COLUMNS)})
"""


CURRENT_AFTER_LARGEST_BATCH = _current_after_upsert(STAGED_LARGEST_BATCH)

CURRENT_AFTER_LIVE_VIEW = _current_after_upsert(STAGED_LIVE_VIEW)

HISTORY_AFTER_SNAPSHOT = _history_after_snapshot(
    "SELECT * FROM stored_current", "TIMESTAMP '2025-03-03 03:00:00'"
)

HISTORY_AFTER_LIVE_RUN = _history_after_snapshot(CURRENT_AFTER_LIVE_VIEW, _REFRESH_AT)

HISTORY_AFTER_BATCH_RUN = _history_after_snapshot(
    CURRENT_AFTER_LARGEST_BATCH, _REFRESH_AT
)

CHANGE_TYPES = f"""
WITH open_versions AS (SELECT * FROM stored_history WHERE valid_to IS NULL)
SELECT {NAME_COLUMNS}, table_id, table_size_mb,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM open_versions old WHERE {null_safe_equals("old", "live")}) THEN 'insert'
        WHEN EXISTS (SELECT 1 FROM open_versions old WHERE {null_safe_equals("old", "live", STATE_COLUMNS)}) THEN 'unchanged'
        ELSE 'update'
    END AS change_type
FROM ({STAGED_LIVE_VIEW}) live
"""
