"""DuckDB reference SQL for the forecasts and the exactly reproducible columns of the ML model outputs."""

from tablewatch.queries.shared_sql import NAME_COLUMNS

_DAY_NO = "(day - DATE '2025-01-01')"

SIZE_FORECASTS = f"""
WITH points AS (
    SELECT {NAME_COLUMNS}, observed_at::DATE AS day, max(size_mb) AS size_mb
    FROM stats_log
    WHERE observed_at IS NOT NULL AND size_mb IS NOT NULL
    GROUP BY ALL
)
SELECT {NAME_COLUMNS}, count(*) AS day_count, max(day) AS last_day, regr_slope(size_mb, {_DAY_NO}) AS slope_mb_per_day,
    greatest(regr_intercept(size_mb, {_DAY_NO}) + slope_mb_per_day * (max({_DAY_NO}) + 30), 0) AS forecast_mb
FROM points
GROUP BY {NAME_COLUMNS}
HAVING day_count >= 7
"""

CAPACITY_FORECASTS = f"""
WITH points AS (
    SELECT {NAME_COLUMNS}, observed_at::DATE AS day, max(size_mb) AS size_mb, max(pct_used) AS pct_used
    FROM stats_log
    WHERE observed_at IS NOT NULL AND size_mb IS NOT NULL AND pct_used IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT database_name, day, sum(size_mb)::BIGINT AS size_mb, sum(pct_used) AS pct_used FROM points GROUP BY ALL
),
trends AS (
    SELECT database_name, max(day) AS last_day, arg_max(size_mb, day) AS used_mb,
        100e0 * used_mb / nullif(arg_max(pct_used, day), 0) AS capacity_mb,
        regr_slope(size_mb, {_DAY_NO}) AS slope_mb_per_day
    FROM days
    GROUP BY database_name
    HAVING count(*) >= 7
)
SELECT *,
    CASE WHEN capacity_mb IS NOT NULL AND slope_mb_per_day > 0.001
        THEN greatest((capacity_mb - used_mb) / slope_mb_per_day, 0)
    END AS days_until_full
FROM trends
"""

VACUUM_OUTCOMES = f"""
SELECT {NAME_COLUMNS}, max(unsorted) FILTER (observed_at::DATE = '2025-04-22') AS unsorted_now,
    count(*) FILTER (unsorted >= 20 AND observed_at::DATE BETWEEN '2025-04-23' AND '2025-04-29') > 0 AS needed_vacuum
FROM stats_log
GROUP BY {NAME_COLUMNS}
HAVING unsorted_now < 20
"""

TABLE_FEATURES = f"""
SELECT {NAME_COLUMNS}, ln(1 + coalesce(avg(size_mb), 0)) AS log_size, coalesce(avg(unsorted), 0) AS mean_unsorted,
    coalesce(avg(stats_off), 0) AS mean_stats_off, ln(1 + count(DISTINCT table_id)) AS log_ids
FROM stats_log
GROUP BY {NAME_COLUMNS}
"""
