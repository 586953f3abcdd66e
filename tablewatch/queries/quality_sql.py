"""DuckDB reference SQL for the input data quality checks."""

from tablewatch.queries.ingest_sql import VALIDATED_LINES, MANIFEST_ENTRIES
from tablewatch.queries.replay_sql import build_replay_ctes
from tablewatch.queries.shared_sql import (
    CURRENT_COLUMNS,
    IS_MONITORED,
    NAME_COLUMNS,
    qualify_max_row,
    null_safe_equals,
    staging_select_list,
)

DROPPED_ROWS = f"""
WITH {build_replay_ctes()}
SELECT {NAME_COLUMNS}, batch_id, observed_at,
    CASE WHEN batch_id IS NULL THEN 'no_batch' WHEN observed_at IS NULL THEN 'no_time' ELSE 'late' END AS reason,
    CASE WHEN observed_at <= mark THEN mark END AS high_water_mark
FROM stats_log LEFT JOIN batches USING (batch_id)
WHERE {IS_MONITORED} AND (batch_id IS NULL OR observed_at IS NULL OR observed_at <= mark)
"""

DUPLICATE_OBSERVATIONS = f"""
WITH variants AS (
    SELECT *, count(*) AS repeats
    FROM (SELECT {staging_select_list()}, batch_id FROM stats_log WHERE batch_id IS NOT NULL)
    GROUP BY ALL
)
SELECT {NAME_COLUMNS}, batch_id, (sum(repeats) OVER in_batch)::BIGINT AS copies, count(*) OVER in_batch AS variants,
    last_analyzed_at AS kept_observed_at, table_size_mb AS kept_size_mb, table_statistics_freshness AS kept_freshness
FROM variants
WINDOW in_batch AS (PARTITION BY {NAME_COLUMNS}, batch_id)
{qualify_max_row(f"{NAME_COLUMNS}, batch_id", f"last_analyzed_at, {CURRENT_COLUMNS}")} AND copies > 1
"""

OUT_OF_RANGE_VALUES = f"""
SELECT {NAME_COLUMNS}, table_id, column_name, problem
FROM stats_live, LATERAL (
    VALUES
        ('database_name', 'cut', length(database_name) > 255),
        ('schema_name', 'cut', length(schema_name) > 255),
        ('table_name', 'cut', length(table_name) > 255),
        ('sortkey1', 'cut', length(sortkey1) > 255),
        ('diststyle', 'cut', length(diststyle) > 50),
        ('sortkey1_enc', 'cut', length(sortkey1_enc) > 32),
        ('stats_off', 'overflow', abs(stats_off) >= 999.995),
        ('unsorted', 'overflow', abs(unsorted) >= 999.995),
        ('pct_used', 'overflow', abs(pct_used) >= 999999.99995),
        ('vacuum_sort_benefit', 'overflow', abs(vacuum_sort_benefit) >= 9999999999.995),
        ('estimated_visible_rows', 'overflow', round(estimated_visible_rows) NOT BETWEEN {-(2**63)} AND {2**63 - 1})
) checks(column_name, problem, offends)
WHERE offends
"""

REJECTED_LINES = f"SELECT line_id, received_at, payload, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

BATCH_QUALITY = f"""
SELECT batch_id, count(*) AS row_count, count(DISTINCT [{NAME_COLUMNS}]) AS table_count,
    count(*) FILTER ({IS_MONITORED}) AS monitored_rows,
    count(*) FILTER (('' NOT IN ({NAME_COLUMNS})) IS NOT TRUE) AS unnamed_rows,
    count(*) - count(observed_at) AS untimed_rows, count(*) - count(size_mb) AS unsized_rows,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM stats_log
GROUP BY batch_id
"""

MANIFEST_COVERAGE = f"""
WITH listed AS (SELECT {NAME_COLUMNS}, count(*) AS listings FROM ({MANIFEST_ENTRIES}) GROUP BY ALL),
logged AS (
    SELECT {NAME_COLUMNS}, count(DISTINCT observed_at::DATE) AS observed_days, max(observed_at) AS last_observed_at
    FROM stats_log
    GROUP BY ALL
)
SELECT coalesce(listed.database_name, logged.database_name) AS database_name,
    coalesce(listed.schema_name, logged.schema_name) AS schema_name,
    coalesce(listed.table_name, logged.table_name) AS table_name,
    CASE WHEN listings IS NULL THEN 'unlisted' WHEN observed_days IS NULL THEN 'never_observed' ELSE 'covered'
    END AS coverage,
    coalesce(listings, 0) AS listings, coalesce(observed_days, 0) AS observed_days, last_observed_at
FROM listed FULL JOIN logged ON {null_safe_equals("listed", "logged")}
"""

ALLOW_LIST_COVERAGE = f"""
WITH live AS (
    SELECT schema_name, count(*) AS table_count, coalesce(sum(size_mb), 0)::BIGINT AS total_size_mb
    FROM (SELECT {NAME_COLUMNS}, max(size_mb) AS size_mb FROM stats_live GROUP BY ALL)
    GROUP BY schema_name
)
SELECT schema_name, CASE WHEN {IS_MONITORED} THEN 'monitored' ELSE 'unmonitored' END AS coverage,
    table_count, total_size_mb,
    CASE WHEN ({IS_MONITORED}) IS NOT TRUE THEN (
        SELECT min(listed.schema_name) FROM monitored_schemas listed
        WHERE lower(trim(listed.schema_name, ' ')) = lower(trim(live.schema_name, ' '))
    ) END AS near_match
FROM live
UNION ALL
SELECT DISTINCT schema_name, 'unused', 0, 0, NULL FROM monitored_schemas ANTI JOIN live USING (schema_name)
"""
