"""DuckDB reference SQL for the growth reports, including exact baselines for the approximate ones."""

from tablewatch.queries.shared_sql import (
    NAME_COLUMNS,
    format_columns,
    qualify_max_row,
    null_safe_equals,
)

_FROM_VALID_SIZES = (
    "FROM stats_log WHERE observed_at IS NOT NULL AND size_mb IS NOT NULL"
)
_WEEK_START = "date_trunc('week', observed_at)::DATE AS week_start"

WEEKLY_GROWTH = f"""
WITH last_sizes AS (
    SELECT *, {_WEEK_START} {_FROM_VALID_SIZES}
    {qualify_max_row(f"{NAME_COLUMNS}, week_start", "observed_at, size_mb")}
),
weeks AS (
    SELECT database_name, schema_name, week_start, count(*) AS table_count, sum(size_mb)::BIGINT AS total_size_mb
    FROM last_sizes
    GROUP BY ALL
)
SELECT weeks.*, weeks.total_size_mb - earlier.total_size_mb AS growth_mb
FROM weeks LEFT JOIN weeks earlier
    ON {null_safe_equals("weeks", "earlier", "database_name, schema_name")} AND earlier.week_start = weeks.week_start - 7
"""

FASTEST_GROWING = f"""
WITH ends AS (
    SELECT {NAME_COLUMNS}, first(size_mb ORDER BY observed_at, size_mb DESC) AS first_size_mb,
        first(size_mb ORDER BY observed_at DESC, size_mb DESC) AS last_size_mb,
        last_size_mb - first_size_mb AS growth_mb
    {_FROM_VALID_SIZES}
    GROUP BY {NAME_COLUMNS}
)
SELECT {NAME_COLUMNS}, (row_number() OVER (ORDER BY growth_mb DESC, {format_columns("{0} NULLS LAST", NAME_COLUMNS)}))::INTEGER AS growth_rank,
    first_size_mb, last_size_mb, growth_mb
FROM ends
WHERE growth_mb > 0
QUALIFY growth_rank <= 100
"""

ROW_COUNT_ANOMALIES = f"""
WITH days AS (
    SELECT {NAME_COLUMNS}, observed_at::DATE AS observed_day, estimated_visible_rows AS row_count
    FROM stats_log
    WHERE observed_at IS NOT NULL AND estimated_visible_rows IS NOT NULL
    {qualify_max_row(f"{NAME_COLUMNS}, observed_day", "observed_at, estimated_visible_rows")}
),
changes AS (
    SELECT days.*, days.row_count - earlier.row_count AS row_change, earlier.row_count AS previous
    FROM days JOIN days earlier ON {null_safe_equals("days", "earlier")} AND earlier.observed_day = days.observed_day - 1
),
centred AS (
    SELECT *, median(row_change) OVER (PARTITION BY {NAME_COLUMNS}) AS median_change
    FROM changes
    QUALIFY count(*) OVER (PARTITION BY {NAME_COLUMNS}) >= 14
)
SELECT {NAME_COLUMNS}, observed_day, row_change, median_change,
    median(abs(row_change - median_change)) OVER (PARTITION BY {NAME_COLUMNS}) AS median_deviation
FROM centred
QUALIFY abs(row_change - median_change) > greatest(10 * median_deviation, previous / 4)
"""

EXACT_DISTINCT_TABLES = f"""
SELECT schema_name, {_WEEK_START}, count(*) AS observations, count(DISTINCT [{NAME_COLUMNS}]) AS tables,
    count(DISTINCT table_id) AS table_ids
FROM stats_log
WHERE observed_at IS NOT NULL
GROUP BY schema_name, ROLLUP (week_start)
"""

SORTED_WEEKLY_SIZES = f"""
SELECT schema_name, week_start, list(daily_mb ORDER BY daily_mb) AS sizes
FROM (SELECT {NAME_COLUMNS}, observed_at::DATE, {_WEEK_START}, max(size_mb) AS daily_mb {_FROM_VALID_SIZES} GROUP BY ALL)
GROUP BY ALL
"""
