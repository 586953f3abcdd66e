"""DuckDB reference SQL for the table key, ID and lifecycle queries."""

from tablewatch.queries.shared_sql import (
    TRUNCATED_NAMES,
    NAME_COLUMNS,
    qualify_max_row,
    null_safe_equals,
    scd_id_expr,
)

KEY_COLLISIONS = f"""
SELECT *, CASE WHEN joined_key IS NOT NULL THEN count(*) OVER (PARTITION BY joined_key) END AS sharing_tables
FROM (SELECT DISTINCT {NAME_COLUMNS}, database_name || schema_name || table_name AS joined_key FROM stats_log)
QUALIFY sharing_tables IS DISTINCT FROM 1
"""

RECOMPUTED_SCD_IDS = f"""
SELECT {NAME_COLUMNS}, valid_from, count(*) AS stored_rows, min(scd_id) AS old_scd_id, {scd_id_expr("valid_from")} AS version_id
FROM stored_history
GROUP BY {NAME_COLUMNS}, valid_from
"""

RECREATIONS = f"""
WITH kept AS (
    SELECT * FROM stats_log WHERE observed_at IS NOT NULL AND table_id IS NOT NULL
    {qualify_max_row(f"{NAME_COLUMNS}, observed_at", "table_id, estimated_visible_rows")}
)
SELECT {NAME_COLUMNS}, observed_at AS detected_at, lag(observed_at) OVER in_time AS previous_at,
    lag(table_id) OVER in_time AS old_table_id, table_id AS new_table_id,
    lag(estimated_visible_rows) OVER in_time AS old_rows, estimated_visible_rows AS new_rows
FROM kept
WINDOW in_time AS (PARTITION BY {NAME_COLUMNS} ORDER BY observed_at)
QUALIFY old_table_id <> new_table_id
"""

MISSING_TABLES = f"""
WITH live AS (SELECT {TRUNCATED_NAMES}, table_id FROM stats_live),
gone AS (
    SELECT {NAME_COLUMNS}, last_analyzed_at, table_id, table_size_mb
    FROM stored_current old
    WHERE NOT EXISTS (SELECT 1 FROM live WHERE {null_safe_equals("old", "live")})
    {qualify_max_row(NAME_COLUMNS, "last_analyzed_at, table_id, table_size_mb")}
)
SELECT gone.*, CASE WHEN live.table_id IS NULL THEN 'dropped' ELSE 'renamed' END AS fate,
    live.schema_name AS new_schema_name, live.table_name AS new_table_name
FROM gone LEFT JOIN live ON {null_safe_equals("gone", "live", "database_name")} AND gone.table_id = live.table_id
QUALIFY row_number() OVER (
    PARTITION BY gone.database_name, gone.schema_name, gone.table_name
    ORDER BY live.schema_name NULLS LAST, live.table_name NULLS LAST
) = 1
"""

LINEAGES = f"""
WITH RECURSIVE sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY database_name, schema_name NULLS LAST, table_name NULLS LAST) AS node
    FROM (SELECT DISTINCT {NAME_COLUMNS}, table_id FROM stats_log)
),
nodes AS (SELECT DISTINCT node, {NAME_COLUMNS} FROM sightings),
links AS (
    SELECT DISTINCT one.node, other.node AS neighbour
    FROM sightings one JOIN sightings other ON {null_safe_equals("one", "other", "database_name")} AND one.table_id = other.table_id
),
reach(node, member) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reach.node, links.neighbour FROM reach JOIN links ON links.node = reach.member
),
lineages AS (SELECT node, min(member) AS root, count(*) AS lineage_size FROM reach GROUP BY node)
SELECT nodes.* EXCLUDE (node), roots.schema_name AS root_schema_name, roots.table_name AS root_table_name, lineage_size
FROM nodes JOIN lineages ON lineages.node = nodes.node JOIN nodes roots ON roots.node = lineages.root
"""
