"""Table identity resolution: key collisions, IDs, rebuilds, renames and drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.identity import table_fingerprint, table_key, version_id
from tablewatch.functions.times import epoch_second
from tablewatch.operators.components import find_component_roots
from tablewatch.operators.keyed import get_max_row_per_key, join_on_keys, union_all
from tablewatch.operators.runs import LAST_ROW, NEXT_RUN, collapse_runs
from tablewatch.operators.skew import find_hot_keys, lookup_join
from tablewatch.operators.staging import truncate_names
from tablewatch.schemas import ANALYZED_AT, NAME_COLUMNS, OBSERVED_AT
from tablewatch.workspace import materialize


def find_key_collisions(log: DataFrame) -> DataFrame:
    """Find tables whose concatenated name key collides with another table's, or is null and so never matches."""
    tables = materialize(
        log.select(*NAME_COLUMNS)
        .distinct()
        .withColumn("joined_key", table_key(*NAME_COLUMNS))
    )
    key_counts = (
        tables.filter(F.isnotnull("joined_key"))
        .groupBy("joined_key")
        .agg(F.count("*").alias("sharing_tables"))
    )
    tables_with_counts = lookup_join(
        tables, key_counts.filter(F.col("sharing_tables") > 1), ["joined_key"]
    )
    return tables_with_counts.filter(
        F.isnull("joined_key") | F.isnotnull("sharing_tables")
    )


def recompute_scd_ids(history: DataFrame) -> DataFrame:
    """Return the minimum stored SCD ID, row count and recomputed version ID per table and ``valid_from``."""
    return (
        history.groupBy(*NAME_COLUMNS, "valid_from")
        .agg(F.count("*").alias("stored_rows"), F.min("scd_id").alias("old_scd_id"))
        .withColumn("version_id", version_id(NAME_COLUMNS, "valid_from"))
    )


def compute_table_fingerprints(log: DataFrame) -> DataFrame:
    """Return the fingerprint and observation count per table and creation second, skipping rows with null keys."""
    complete_rows = log.select(*NAME_COLUMNS, "create_time").dropna()
    return complete_rows.groupBy(
        *NAME_COLUMNS, epoch_second("create_time").alias("created_second")
    ).agg(
        table_fingerprint(NAME_COLUMNS, F.min("create_time")).alias("fingerprint"),
        F.count("*").alias("observations"),
    )


def detect_recreations(log: DataFrame) -> DataFrame:
    """Return each change of a table's physical ID, with the timestamp, ID and row count before and after."""
    value_columns = ["table_id", "estimated_visible_rows"]
    observations = log.filter(F.isnotnull("table_id")).select(
        *NAME_COLUMNS, OBSERVED_AT, *value_columns
    )
    runs = collapse_runs(
        observations, NAME_COLUMNS, OBSERVED_AT, ["table_id"], peek=value_columns
    )
    old, new = F.col(LAST_ROW), F.col(NEXT_RUN)
    return runs.filter(new.isNotNull()).select(
        *NAME_COLUMNS,
        new[OBSERVED_AT].alias("detected_at"),
        old[OBSERVED_AT].alias("previous_at"),
        F.col("table_id").alias("old_table_id"),
        new["table_id"].alias("new_table_id"),
        old["estimated_visible_rows"].alias("old_rows"),
        new["estimated_visible_rows"].alias("new_rows"),
    )


def find_missing_tables(current: DataFrame, live: DataFrame) -> DataFrame:
    """Label stored tables missing from the live view as 'renamed' if their ID is still in the database, else 'dropped'."""
    current = truncate_names(current)
    live_tables = truncate_names(live)
    stored_tables = get_max_row_per_key(
        current.select(*NAME_COLUMNS, ANALYZED_AT, "table_id", "table_size_mb"),
        NAME_COLUMNS,
    )
    missing_tables = join_on_keys(
        stored_tables,
        live_tables.select(*NAME_COLUMNS).distinct(),
        NAME_COLUMNS,
        "left_anti",
    )
    physical_keys = ["database_name", "table_id"]
    live_names_by_id = (
        live_tables.filter(F.isnotnull("table_id"))
        .groupBy(*physical_keys)
        .agg(F.min(_table_sort_key()).alias("heir"))
    )
    return lookup_join(
        missing_tables,
        live_names_by_id,
        physical_keys,
        hot=find_hot_keys(current, physical_keys),
    ).select(
        *stored_tables.columns,
        F.when(F.isnull("heir"), "dropped").otherwise("renamed").alias("fate"),
        F.col("heir.schema_name").alias("new_schema_name"),
        F.col("heir.table_name").alias("new_table_name"),
    )


def compute_lineages(log: DataFrame) -> DataFrame:
    """Return each table with the root (minimum name) and size of its lineage.

    A rename preserves the ID and a rebuild preserves the name, so a lineage is a connected component of names that
    share IDs within a database. Names with the same ID are linked to their minimum name rather than pairwise.
    """
    physical_keys = ["database_name", "table_id"]
    name_id_pairs = materialize(log.select(*NAME_COLUMNS, "table_id").distinct())
    members = name_id_pairs.filter(F.isnotnull("table_id")).select(
        *physical_keys, _table_sort_key().alias("member")
    )
    min_names_by_id = members.groupBy(*physical_keys).agg(
        F.min("member").alias("hub"), F.count("*").alias("names")
    )
    roots = find_component_roots(
        lookup_join(
            members, min_names_by_id.filter(F.col("names") > 1), physical_keys, "inner"
        ),
        "member",
        "hub",
    )
    component_sizes = roots.groupBy("root").agg(
        (F.count("*") + 1).alias("lineage_size")
    )
    component_nodes = union_all(
        [
            lookup_join(roots, component_sizes, ["root"]),
            component_sizes.withColumn("node", F.col("root")),
        ]
    )
    tables = (
        name_id_pairs.select(*NAME_COLUMNS)
        .distinct()
        .withColumn("node", _table_sort_key())
        .join(component_nodes, "node", "left")
    )
    root = F.coalesce("root", "node")
    return tables.select(
        *NAME_COLUMNS,
        root["schema_name"].alias("root_schema_name"),
        root["table_name"].alias("root_table_name"),
        F.coalesce("lineage_size", F.lit(1)).alias("lineage_size"),
    )


def _table_sort_key() -> Column:
    """Build a struct that identifies a table and sorts by schema and table name within its database, nulls last."""
    return F.struct(
        "database_name",
        F.isnull("schema_name").alias("no_schema"),
        "schema_name",
        F.isnull("table_name").alias("no_name"),
        "table_name",
    )
