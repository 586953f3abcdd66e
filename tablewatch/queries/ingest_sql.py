"""DuckDB reference SQL for the ingest queries."""

from tablewatch.queries.shared_sql import NAME_COLUMNS, format_columns, split_names

_TEXT_LIMITS = {
    "database_name": 255,
    "schema_name": 255,
    "table_name": 255,
    "encoded": 15,
    "diststyle": 50,
    "sortkey1": 255,
    "sortkey1_enc": 32,
    "risk_event": 2**31,
}
_NUMBER_TYPES = {
    "table_id": "BIGINT",
    "max_varchar": "INTEGER",
    "sortkey_num": "INTEGER",
    "size_mb": "BIGINT",
    "pct_used": "DECIMAL(10, 4)",
    "empty_blocks": "BIGINT",
    "unsorted": "DECIMAL(5, 2)",
    "stats_off": "DECIMAL(5, 2)",
    "tbl_rows": "BIGINT",
    "skew_sortkey1": "DECIMAL(19, 2)",
    "skew_rows": "DECIMAL(19, 2)",
    "estimated_visible_rows": "BIGINT",
    "vacuum_sort_benefit": "DECIMAL(12, 2)",
}
_LOG_COLUMNS = """database_name, schema_name, table_id, table_name, encoded, diststyle, sortkey1, max_varchar, sortkey1_enc,
    sortkey_num, size_mb, pct_used, empty_blocks, unsorted, stats_off, tbl_rows, skew_sortkey1, skew_rows,
    estimated_visible_rows, risk_event, vacuum_sort_benefit, create_time, batch_id, observed_at"""
_PAYLOAD_FIELDS = _LOG_COLUMNS.replace(" batch_id,", "")


def _extract_field(name: str) -> str:
    """Build SQL that extracts a payload field as its column type, yielding null for invalid values."""
    raw_value = f"(doc ->> '$.{name}')"
    json_type = f"json_type(doc, '$.{name}')"
    if name in _TEXT_LIMITS:
        is_valid = (
            f"{json_type} = 'VARCHAR' AND length({raw_value}) <= {_TEXT_LIMITS[name]}"
        )
        value = raw_value
    elif name in _NUMBER_TYPES:
        is_valid = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        value = f"TRY_CAST(TRY_CAST({raw_value} AS DECIMAL(38, 14)) AS {_NUMBER_TYPES[name]})"
    else:
        is_valid = rf"regexp_full_match({raw_value}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')"
        value = f"TRY_CAST({raw_value} AS TIMESTAMP)"
    return f"CASE WHEN {is_valid} THEN {value} END AS {name}"


_INVALID_FIELDS = format_columns(
    "CASE WHEN {0} IS NULL AND (doc ->> '$.{0}') IS NOT NULL THEN '{0}' END",
    _PAYLOAD_FIELDS,
)

VALIDATED_LINES = f"""
WITH docs AS MATERIALIZED (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM stats_inbox),
typed AS (SELECT *, {", ".join(map(_extract_field, split_names(_PAYLOAD_FIELDS)))} FROM docs)
SELECT *, epoch(date_trunc('second', observed_at))::BIGINT AS batch_id,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_a_json_object'
        WHEN unfit <> '' THEN 'bad_value: ' || unfit
        WHEN ('' NOT IN ({NAME_COLUMNS})) IS NOT TRUE THEN 'incomplete_name'
        WHEN observed_at IS NULL THEN 'no_time'
    END AS reason
FROM (SELECT *, concat_ws(', ', {_INVALID_FIELDS}) AS unfit FROM typed)
"""

MANIFEST_ENTRIES = """
WITH arrays AS (
    SELECT manifest_id, CASE WHEN json_valid(json_text) THEN json_extract(json_text, '$[*]') END AS entries
    FROM manifest_files
), entries AS (
    SELECT manifest_id, generate_subscripts(entries, 1)::INTEGER AS entry_no, unnest(entries) AS entry FROM arrays
)
SELECT manifest_id, entry_no, (entry ->> '$.database') AS database_name, (entry ->> '$.schema') AS schema_name,
    (entry ->> '$.table') AS table_name
FROM entries
WHERE json_type(entry, ['$.database', '$.schema', '$.table']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
    AND '' NOT IN (database_name, schema_name, table_name)
"""

ACCEPTED_LINES = f"SELECT {_LOG_COLUMNS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"

ACCEPTED_DISTINCT_PAYLOADS = f"SELECT DISTINCT ON (payload) {_LOG_COLUMNS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"

DAILY_LOG_TOTALS = """
SELECT observed_at::DATE AS observed_day, 'monitoring' AS namespace_name, count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count, sum(size_mb)::BIGINT AS total_size_mb
FROM stats_log
GROUP BY observed_day
"""
