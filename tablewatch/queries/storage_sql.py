"""DuckDB SQL equivalents of the storage reports."""

from tablewatch.queries.shared_sql import IS_MONITORED, NAME_COLUMNS, qualify_max_row

_TABLE_SIZES = (
    f"SELECT {NAME_COLUMNS}, max(size_mb) AS size_mb FROM stats_live GROUP BY ALL"
)
_TOTALS = "count(*) AS table_count, coalesce(sum(size_mb), 0)::BIGINT AS total_size_mb"
_ORDER_BY_SIZE_DESC = (
    "ORDER BY size_mb DESC NULLS LAST, schema_name NULLS LAST, table_name NULLS LAST"
)

STORAGE_ROLLUP = f"""
WITH sizes AS ({_TABLE_SIZES}),
grouped AS (SELECT * FROM sizes JOIN (SELECT DISTINCT * FROM monitored_schemas) USING (schema_name))
SELECT 'schema' AS rollup_level, group_name, database_name, schema_name, {_TOTALS} FROM grouped GROUP BY ALL
UNION ALL
SELECT 'database', group_name, database_name, NULL, {_TOTALS} FROM grouped GROUP BY ALL
UNION ALL
SELECT 'group', group_name, NULL, NULL, {_TOTALS} FROM grouped GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, NULL, {_TOTALS} FROM sizes WHERE {IS_MONITORED}
"""

LARGEST_TABLES = f"""
SELECT {NAME_COLUMNS}, (row_number() OVER ranked)::INTEGER AS size_rank, size_mb,
    size_mb / nullif(sum(size_mb) OVER whole, 0) AS size_share,
    sum(size_mb) OVER ranked / nullif(sum(size_mb) OVER whole, 0) AS cumulative_share
FROM ({_TABLE_SIZES})
WHERE size_mb IS NOT NULL
WINDOW whole AS (PARTITION BY database_name), ranked AS (PARTITION BY database_name {_ORDER_BY_SIZE_DESC})
QUALIFY size_rank <= 10
"""

MAINTENANCE_QUEUE = f"""
WITH worst AS (
    SELECT {NAME_COLUMNS}, max(COLUMNS(['size_mb', 'unsorted', 'stats_off', 'skew_rows']))
    FROM stats_live
    WHERE {IS_MONITORED}
    GROUP BY ALL
),
tasks AS (
    SELECT {NAME_COLUMNS}, 'vacuum' AS task, unsorted AS measured_value, size_mb FROM worst WHERE unsorted >= 20
    UNION ALL
    SELECT {NAME_COLUMNS}, 'analyze', stats_off, size_mb FROM worst WHERE stats_off >= 10
    UNION ALL
    SELECT {NAME_COLUMNS}, 'redistribute', skew_rows, size_mb FROM worst WHERE skew_rows >= 4
)
SELECT *, row_number() OVER (PARTITION BY database_name, task {_ORDER_BY_SIZE_DESC}) AS queue_no FROM tasks
"""

DESIGN_BREAKDOWN = f"""
WITH designs AS (
    SELECT *, coalesce(diststyle LIKE 'AUTO(%)', false) AS dist_auto,
        CASE WHEN dist_auto THEN diststyle[6:-2] ELSE diststyle END AS style
    FROM stats_live
    {qualify_max_row(NAME_COLUMNS, "size_mb, diststyle, sortkey1")}
)
SELECT database_name,
    CASE WHEN style IN ('EVEN', 'ALL') THEN style WHEN style LIKE 'KEY(%)' THEN 'KEY' ELSE 'UNKNOWN' END AS dist_kind,
    dist_auto,
    CASE WHEN sortkey1 IS NULL THEN 'none' WHEN sortkey1 LIKE 'AUTO(%' THEN 'auto' ELSE 'manual' END AS sort_kind,
    {_TOTALS}
FROM designs
GROUP BY ALL
"""
