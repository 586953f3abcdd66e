"""DuckDB SQL equivalents of the table attribute timeline reports."""

from tablewatch.queries.shared_sql import (
    NAME_COLUMNS,
    differs_from_previous,
    qualify_max_row,
)

_OBSERVED_AT_WINDOW = f"PARTITION BY {NAME_COLUMNS} ORDER BY observed_at"
_NEXT_RUN_START = (
    f"lead(min(observed_at)) OVER (PARTITION BY {NAME_COLUMNS} ORDER BY run_no)"
)


def _build_numbered_runs_cte(
    source_sql: str,
    tiebreak_columns: str,
    state_columns: str,
    split_condition: str = "false",
) -> str:
    """Build the ``numbered`` CTE, which has one row per table and timestamp with its run number."""
    return f"""
kept AS (SELECT * FROM ({source_sql}) WHERE observed_at IS NOT NULL {qualify_max_row(f"{NAME_COLUMNS}, observed_at", tiebreak_columns)}),
marked AS (SELECT *, {differs_from_previous(state_columns, _OBSERVED_AT_WINDOW)} OR {split_condition} AS opens FROM kept),
numbered AS (SELECT *, count(*) FILTER (opens) OVER ({_OBSERVED_AT_WINDOW}) AS run_no FROM marked)"""


_AFTER_DROP = (
    f"observed_at > lag(observed_at) OVER ({_OBSERVED_AT_WINDOW}) + INTERVAL 72 HOUR"
)

SIZE_HISTORY_WITH_DROPS = f"""
WITH {_build_numbered_runs_cte("FROM stats_log", "table_id, size_mb", "table_id, size_mb", _AFTER_DROP)},
runs AS (
    SELECT {NAME_COLUMNS}, table_id, size_mb, min(observed_at) AS valid_from, {_NEXT_RUN_START} AS next_from,
        max(observed_at) + INTERVAL 72 HOUR AS deadline
    FROM numbered
    GROUP BY {NAME_COLUMNS}, run_no, table_id, size_mb
)
SELECT {NAME_COLUMNS}, valid_from, CASE WHEN dropped THEN deadline ELSE next_from END AS valid_to,
    CASE WHEN dropped THEN 'dropped' WHEN next_from IS NOT NULL THEN 'changed' END AS end_reason, table_id, size_mb
FROM (SELECT *, coalesce(next_from, (SELECT max(observed_at) FROM stats_log)) > deadline AS dropped FROM runs)
"""

_DESIGN_COLUMNS = "diststyle, sortkey1, sortkey_num"

DESIGN_PERIODS = f"""
WITH {_build_numbered_runs_cte("FROM stats_log", f"{_DESIGN_COLUMNS}, skew_rows, unsorted", _DESIGN_COLUMNS)}
SELECT {NAME_COLUMNS}, min(observed_at) AS valid_from, {_NEXT_RUN_START} AS valid_to, {_DESIGN_COLUMNS}, count(*) AS observations,
    avg(skew_rows) AS mean_skew_rows, avg(unsorted) AS mean_unsorted
FROM numbered
GROUP BY {NAME_COLUMNS}, run_no, {_DESIGN_COLUMNS}
"""

_FLAGGED_OBSERVATIONS = (
    "SELECT *, unsorted >= 20 AS is_bad FROM stats_log WHERE unsorted IS NOT NULL"
)

UNSORTED_EPISODES = f"""
WITH {_build_numbered_runs_cte(_FLAGGED_OBSERVATIONS, "unsorted", "is_bad")}
SELECT {NAME_COLUMNS}, min(observed_at) AS started_at, {_NEXT_RUN_START} AS resolved_at, count(*) AS observations,
    max(unsorted) AS peak_unsorted
FROM numbered
GROUP BY {NAME_COLUMNS}, run_no
QUALIFY peak_unsorted >= 20
"""

DEADBAND_HISTORY = f"""
WITH RECURSIVE sizes AS (
    SELECT {NAME_COLUMNS}, observed_at, max(size_mb) AS size_mb, dense_rank() OVER (ORDER BY {NAME_COLUMNS}) AS table_no
    FROM stats_log
    WHERE observed_at IS NOT NULL AND size_mb IS NOT NULL
    GROUP BY {NAME_COLUMNS}, observed_at
),
anchors(table_no, valid_from, anchor_mb) AS (
    SELECT table_no, min(observed_at), arg_min(size_mb, observed_at) FROM sizes GROUP BY table_no
    UNION ALL
    SELECT table_no, min(observed_at), arg_min(size_mb, observed_at)
    FROM anchors JOIN sizes USING (table_no)
    WHERE observed_at > valid_from AND 10 * abs(size_mb::HUGEINT - anchor_mb) > anchor_mb
    GROUP BY table_no
)
SELECT {NAME_COLUMNS}, valid_from, lead(valid_from) OVER (PARTITION BY {NAME_COLUMNS} ORDER BY valid_from) AS valid_to,
    anchor_mb AS size_mb, count(*) AS observations
FROM sizes ASOF JOIN anchors ON sizes.table_no = anchors.table_no AND observed_at >= valid_from
GROUP BY {NAME_COLUMNS}, valid_from, anchor_mb
"""

VACUUMS = f"""
WITH kept AS (
    SELECT * FROM stats_log WHERE observed_at IS NOT NULL AND table_id IS NOT NULL AND unsorted IS NOT NULL
    {qualify_max_row(f"{NAME_COLUMNS}, observed_at", "table_id, unsorted, size_mb, tbl_rows, estimated_visible_rows")}
),
paired AS (SELECT *, lag(kept) OVER ({_OBSERVED_AT_WINDOW}) AS was FROM kept),
measured AS (
    SELECT *, was.tbl_rows - was.estimated_visible_rows - (tbl_rows - estimated_visible_rows) AS fall,
        if(fall < 0, 0, fall) AS purged_rows,
        (was.size_mb::HUGEINT * (tbl_rows + purged_rows) // nullif(was.tbl_rows, 0))::BIGINT - size_mb AS saved
    FROM paired
    WHERE table_id = was.table_id AND 2 * unsorted < was.unsorted
)
SELECT {NAME_COLUMNS}, observed_at AS detected_at, was.unsorted AS unsorted_before, unsorted AS unsorted_after,
    if(saved < 0, 0, saved) AS reclaimed_mb, purged_rows, size_mb - was.size_mb AS net_change_mb
FROM measured
"""
