"""SQL fragments shared by the DuckDB reference queries.

The SQL prioritizes readability over scalability and is independent of the Spark implementation it is compared against.
"""

NAME_COLUMNS = "database_name, schema_name, table_name"

TRACKED_COLUMNS = """table_id, table_created_at, table_size_mb, table_size_percent, table_rows_estimate, table_unsorted_percent,
    table_skew_rows, table_max_varchar, table_dist_style, sortkey_num, sortkey1, sortkey1_enc, sortkey1_skew_ratio"""

STATE_COLUMNS = f"{NAME_COLUMNS}, {TRACKED_COLUMNS}"

CURRENT_COLUMNS = f"""{NAME_COLUMNS}, table_id, table_statistics_freshness, table_vacuum_sort_benefit_percent,
    {TRACKED_COLUMNS.removeprefix("table_id, ")}, last_analyzed_at"""

HISTORY_COLUMNS = f"{NAME_COLUMNS}, {TRACKED_COLUMNS}, last_analyzed_at, scd_id, updated_at, valid_from, valid_to"

IS_MONITORED = "schema_name IN (SELECT schema_name FROM monitored_schemas)"

TRUNCATED_NAMES = """substr(database_name, 1, 255) AS database_name, substr(schema_name, 1, 255) AS schema_name,
    substr(table_name, 1, 255) AS table_name"""


def split_names(columns: str) -> list[str]:
    """Split a comma-separated string into trimmed names."""
    return [name.strip() for name in columns.split(",")]


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each column for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in split_names(columns))


def null_safe_equals(left: str, right: str, columns: str = NAME_COLUMNS) -> str:
    """Build a null-safe equality predicate comparing ``columns`` between two relations."""
    return (
        "("
        + format_columns(
            f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", columns, " AND "
        )
        + ")"
    )


def qualify_max_row(partition_by: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per partition, ordered descending with nulls last."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {format_columns('{0} DESC NULLS LAST', order_by)}) = 1"


def differs_from_previous(columns: str, window: str) -> str:
    """Build a predicate matching rows that are first in their partition or differ from the previous row in ``columns``."""
    has_changed = format_columns(
        f"{{0}} IS DISTINCT FROM lag({{0}}) OVER ({window})", columns, " OR "
    )
    return f"(row_number() OVER ({window}) = 1 OR {has_changed})"


def divide_rounded(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build an exact decimal division of two non-negative integers, rounded half up; null if the denominator is zero."""
    unscaled_value = f"(2 * {10**scale} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator})::HUGEINT, 0)"
    return f"(({unscaled_value})::DECIMAL(24, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def staging_select_list(analyzed_at: str = "observed_at") -> str:
    """Build the SELECT list that maps raw statistics to the current table's schema."""
    return f"""{TRUNCATED_NAMES}, table_id,
    round(stats_off, 2)::DECIMAL(5, 2) AS table_statistics_freshness,
    round(vacuum_sort_benefit, 2)::DECIMAL(12, 2) AS table_vacuum_sort_benefit_percent,
    create_time AS table_created_at, size_mb AS table_size_mb,
    round(pct_used, 4)::DECIMAL(10, 4) AS table_size_percent,
    round(estimated_visible_rows)::BIGINT AS table_rows_estimate,
    round(unsorted, 2)::DECIMAL(5, 2) AS table_unsorted_percent,
    round(skew_rows, 2)::DECIMAL(19, 2) AS table_skew_rows,
    max_varchar AS table_max_varchar, substr(diststyle, 1, 50) AS table_dist_style, sortkey_num,
    substr(sortkey1, 1, 255) AS sortkey1, substr(sortkey1_enc, 1, 32) AS sortkey1_enc,
    round(skew_sortkey1, 2)::DECIMAL(19, 2) AS sortkey1_skew_ratio, {analyzed_at} AS last_analyzed_at"""


def scd_id_expr(valid_from: str) -> str:
    """Build the SCD surrogate key expression: an MD5 hash of the name columns and ``valid_from``."""
    key_parts = format_columns("coalesce(length({0}) || ':' || {0}, '')", NAME_COLUMNS)
    return f"md5(concat_ws('|', {key_parts}, epoch_us({valid_from})))"


def version_select_list(valid_from: str, valid_to: str = "NULL::TIMESTAMP") -> str:
    """Build the SELECT list that maps a current-table row to an SCD Type 2 version."""
    return f"""{NAME_COLUMNS}, {TRACKED_COLUMNS}, last_analyzed_at, {scd_id_expr(valid_from)} AS scd_id,
    {valid_from} AS updated_at, {valid_from} AS valid_from, {valid_to} AS valid_to"""


def build_upsert_sql(source_relation: str) -> str:
    """Build a query returning the stored current table with each table's latest row in ``source_relation`` upserted."""
    return f"""
SELECT * FROM stored_current old WHERE NOT EXISTS (SELECT 1 FROM {source_relation} fresh WHERE {null_safe_equals("old", "fresh")})
UNION ALL
SELECT {CURRENT_COLUMNS} FROM {source_relation} {qualify_max_row(NAME_COLUMNS, f"last_analyzed_at, {CURRENT_COLUMNS}")}
"""
