"""DuckDB reference SQL for the event history and latest order queries."""

from tablewatch.queries.shared_sql import differs_from_previous, qualify_max_row

EVENT_TYPE_HISTORY = f"""
WITH kept AS (SELECT * FROM events WHERE ts IS NOT NULL {qualify_max_row("user_id, ts", "event_id, event_type, value")}),
changes AS (SELECT * FROM kept QUALIFY {differs_from_previous("event_type", "PARTITION BY user_id ORDER BY ts")})
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to, event_type, value
FROM changes
"""

LATEST_ORDERS = f"""
SELECT * FROM orders WHERE o_orderdate IS NOT NULL {qualify_max_row("o_custkey", "o_orderdate, o_orderkey")}
"""
