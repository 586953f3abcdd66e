"""DuckDB SQL equivalents of the streaming outputs. The history and inbox streams match their batch counterparts."""

from tablewatch.queries.replay_sql import TIMED_MONITORED_ROWS
from tablewatch.queries.shared_sql import (
    CURRENT_COLUMNS,
    TRUNCATED_NAMES,
    NAME_COLUMNS,
    format_columns,
    qualify_max_row,
    null_safe_equals,
)

LATEST_STATES = f"SELECT * FROM ({TIMED_MONITORED_ROWS}) {qualify_max_row(NAME_COLUMNS, f'last_analyzed_at, {CURRENT_COLUMNS}')}"

SCHEMA_HEALTH = """
SELECT database_name, schema_name, observed_at::DATE AS observed_day, count(*) AS observations,
    count(risk_event) AS risk_reports, max(size_mb) AS max_size_mb, max(unsorted) AS max_unsorted,
    max(stats_off) AS max_stats_off
FROM stats_log
WHERE observed_at IS NOT NULL
GROUP BY ALL
"""

SIZE_ALERTS = f"""
WITH baselines AS (SELECT {NAME_COLUMNS}, max(table_size_mb) AS baseline_mb FROM stored_current GROUP BY ALL),
breaches AS (
    SELECT {format_columns("sizes.{0}", NAME_COLUMNS)}, baseline_mb, size_mb, observed_at,
        CASE
            WHEN size_mb >= 2::HUGEINT * baseline_mb THEN 'doubled'
            WHEN 2::HUGEINT * size_mb <= baseline_mb THEN 'halved'
        END AS alert_type
    FROM (SELECT {TRUNCATED_NAMES}, size_mb, observed_at FROM stats_log) sizes JOIN baselines ON {null_safe_equals("sizes", "baselines")}
)
SELECT {NAME_COLUMNS}, alert_type, baseline_mb, min(observed_at) AS first_breach_at, max(observed_at) AS last_breach_at,
    CASE WHEN alert_type = 'doubled' THEN max(size_mb) ELSE min(size_mb) END AS extreme_size_mb
FROM breaches
WHERE baseline_mb > 0 AND observed_at IS NOT NULL AND alert_type IS NOT NULL
GROUP BY {NAME_COLUMNS}, alert_type, baseline_mb
"""

_OBSERVED_AT_WINDOW = f"PARTITION BY {NAME_COLUMNS} ORDER BY observed_at"

OBSERVATION_SESSIONS = f"""
WITH marked AS (
    SELECT *, observed_at > lag(observed_at) OVER ({_OBSERVED_AT_WINDOW}) + INTERVAL 36 HOUR AS after_pause
    FROM stats_log
    WHERE observed_at IS NOT NULL
)
SELECT {NAME_COLUMNS}, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS observations
FROM (SELECT *, count(*) FILTER (after_pause) OVER ({_OBSERVED_AT_WINDOW}) AS session_no FROM marked)
GROUP BY {NAME_COLUMNS}, session_no
"""
