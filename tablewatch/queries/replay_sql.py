"""DuckDB reference SQL for log replay."""

from tablewatch.queries.shared_sql import (
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    IS_MONITORED,
    NAME_COLUMNS,
    STATE_COLUMNS,
    TRACKED_COLUMNS,
    differs_from_previous,
    qualify_max_row,
    version_select_list,
    null_safe_equals,
    staging_select_list,
    build_upsert_sql,
)

_NO_WATERMARK = "NULL::TIMESTAMP"
_STORED_WATERMARK = "(SELECT max(last_analyzed_at) FROM stored_current)"
_ANALYZED_AT_WINDOW = f"PARTITION BY {NAME_COLUMNS} ORDER BY last_analyzed_at"
_BATCH_KEYS = f"{NAME_COLUMNS}, batch_id"
_LATEST_ROW_ORDER = f"last_analyzed_at, {CURRENT_COLUMNS}"


def build_replay_ctes(watermark: str = _NO_WATERMARK) -> str:
    """Build the replay CTEs, including ``batches`` (per-batch watermarks) and ``accepted`` (staged rows newer than them)."""
    return f"""
pending AS (SELECT * FROM stats_log WHERE batch_id IS NOT NULL AND observed_at > coalesce({watermark}, '-infinity')),
batches AS (
    SELECT batch_id, min(observed_at) AS first_observed_at, row_number() OVER in_turn AS batch_no,
        max(max(observed_at) FILTER ({IS_MONITORED}))
            OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM pending
    GROUP BY batch_id
    WINDOW in_turn AS (ORDER BY min(observed_at), batch_id)
),
accepted AS (
    SELECT {staging_select_list()}, batch_id
    FROM pending JOIN batches USING (batch_id)
    WHERE {IS_MONITORED} AND observed_at > coalesce(mark, '-infinity')
)"""


def _build_versions_sql(source_sql: str) -> str:
    return f"""
SELECT {version_select_list("last_analyzed_at", f"lead(last_analyzed_at) OVER ({_ANALYZED_AT_WINDOW})")}
FROM (SELECT * FROM ({source_sql}) QUALIFY {differs_from_previous(TRACKED_COLUMNS, _ANALYZED_AT_WINDOW)})
"""


ALL_BATCHES = f"WITH {build_replay_ctes()} SELECT batch_id, first_observed_at, batch_no FROM batches"

PENDING_BATCHES = f"""
WITH {build_replay_ctes(_STORED_WATERMARK)}
SELECT batch_id, first_observed_at, batch_no, {_STORED_WATERMARK} AS high_water_mark FROM batches
"""

PENDING_OBSERVATIONS = f"WITH {build_replay_ctes(_STORED_WATERMARK)} FROM accepted {qualify_max_row(_BATCH_KEYS, _LATEST_ROW_ORDER)}"

BACKFILLED_CURRENT = f"WITH {build_replay_ctes()} SELECT {CURRENT_COLUMNS} FROM accepted {qualify_max_row(NAME_COLUMNS, _LATEST_ROW_ORDER)}"

BACKFILLED_HISTORY = f"""
WITH {build_replay_ctes()}
{_build_versions_sql(f"SELECT * FROM accepted {qualify_max_row(_BATCH_KEYS, _LATEST_ROW_ORDER)}")}
"""

CAUGHT_UP_CURRENT = (
    f"WITH {build_replay_ctes(_STORED_WATERMARK)} {build_upsert_sql('accepted')}"
)

CAUGHT_UP_HISTORY = f"""
WITH {build_replay_ctes(_STORED_WATERMARK)},
kept AS (
    SELECT * FROM (FROM accepted UNION ALL SELECT *, NULL FROM stored_current WHERE last_analyzed_at IS NOT NULL)
    {qualify_max_row(_BATCH_KEYS, _LATEST_ROW_ORDER)}
),
due AS (
    SELECT * FROM kept
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_history old WHERE {null_safe_equals("old", "kept")} AND valid_from >= kept.last_analyzed_at
    )
),
fresh AS (SELECT *, row_number() OVER ({_ANALYZED_AT_WINDOW}) AS version_no FROM ({_build_versions_sql("SELECT * FROM due")}))
SELECT * REPLACE (
    CASE WHEN valid_to IS NULL THEN (
        SELECT min(fresh.valid_from) FROM fresh WHERE {null_safe_equals("old", "fresh")} AND NOT {null_safe_equals("old", "fresh", TRACKED_COLUMNS)}
    ) ELSE valid_to END AS valid_to
)
FROM stored_history old
UNION ALL
SELECT * EXCLUDE (version_no)
FROM fresh
WHERE version_no > 1 OR NOT EXISTS (
    SELECT 1 FROM stored_history old WHERE old.valid_to IS NULL AND {null_safe_equals("old", "fresh", STATE_COLUMNS)}
)
"""

TIMED_MONITORED_ROWS = f"SELECT {staging_select_list()} FROM stats_log WHERE {IS_MONITORED} AND observed_at IS NOT NULL"

HISTORY_BY_EVENT_TIME = _build_versions_sql(
    f"FROM ({TIMED_MONITORED_ROWS}) {qualify_max_row(f'{NAME_COLUMNS}, last_analyzed_at', CURRENT_COLUMNS)}"
)

BACKFILL_SUMMARY = f"""
SELECT versions.*, last_analyzed_at, table_size_mb
FROM (
    SELECT {NAME_COLUMNS}, count(*) AS version_count, count(*) - count(valid_to) AS open_versions,
        max(valid_from) AS open_since
    FROM ({BACKFILLED_HISTORY})
    GROUP BY ALL
) versions
JOIN ({BACKFILLED_CURRENT}) latest ON {null_safe_equals("versions", "latest")}
"""

_RESTORE_POINT = "TIMESTAMP '2025-02-20 12:00:00'"

ROLLED_BACK_TABLES = f"""
WITH versions AS (
    SELECT * REPLACE (if(valid_to > {_RESTORE_POINT}, NULL, valid_to) AS valid_to)
    FROM stored_history WHERE valid_from > {_RESTORE_POINT} IS NOT TRUE
),
staying AS (FROM stored_current WHERE last_analyzed_at > {_RESTORE_POINT} IS NOT TRUE),
regained AS (
    SELECT {STATE_COLUMNS}, last_analyzed_at FROM versions
    WHERE valid_to IS NULL AND last_analyzed_at <= {_RESTORE_POINT}
        AND NOT EXISTS (SELECT 1 FROM staying WHERE {null_safe_equals("staying", "versions")})
    {qualify_max_row(NAME_COLUMNS, f"valid_from, {HISTORY_COLUMNS}")}
)
SELECT {HISTORY_COLUMNS}, table_statistics_freshness, table_vacuum_sort_benefit_percent, store_name
FROM (
    SELECT *, 'history' AS store_name FROM versions
    UNION ALL BY NAME SELECT *, 'current' AS store_name FROM (FROM staying UNION ALL BY NAME FROM regained)
)
"""

_ALLOW_LIST_CHANGED_AT = "TIMESTAMP '2025-04-30 06:00:00'"

HISTORY_UNDER_NEW_ALLOW_LIST = f"""
WITH added AS MATERIALIZED (
    SELECT unnest(['scratch', 'sandbox']) AS schema_name EXCEPT SELECT schema_name FROM monitored_schemas
),
no_rows AS MATERIALIZED (FROM stored_current LIMIT 0)
FROM ({CAUGHT_UP_HISTORY}) WHERE {IS_MONITORED}
UNION ALL
FROM (WITH monitored_schemas AS (FROM added), stored_current AS (FROM no_rows) FROM ({CAUGHT_UP_HISTORY}))
WHERE schema_name IN (FROM added)
UNION ALL
SELECT * REPLACE (coalesce(valid_to, if(valid_from < {_ALLOW_LIST_CHANGED_AT}, {_ALLOW_LIST_CHANGED_AT}, NULL)) AS valid_to)
FROM stored_history WHERE ({IS_MONITORED} OR schema_name IN (FROM added)) IS NOT TRUE
"""
