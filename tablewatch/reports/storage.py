"""Current storage usage reports based on the live view. Tables with duplicate rows are counted once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import matching_labels
from tablewatch.functions.numbers import sum_or_zero
from tablewatch.functions.packed import dist_kind, is_auto_diststyle, sort_kind
from tablewatch.operators.keyed import get_max_row_per_key, join_on_keys, union_all
from tablewatch.operators.running import with_row_number
from tablewatch.operators.skew import find_hot_keys
from tablewatch.schemas import NAME_COLUMNS

UNSORTED_THRESHOLD = 20
STALENESS_THRESHOLD = 10
SKEW_THRESHOLD = 4

# Maps each maintenance task to the measure column and inclusive threshold that trigger it.
MAINTENANCE_RULES = {
    "vacuum": ("unsorted", UNSORTED_THRESHOLD),
    "analyze": ("stats_off", STALENESS_THRESHOLD),
    "redistribute": ("skew_rows", SKEW_THRESHOLD),
}


def get_table_sizes(live: DataFrame) -> DataFrame:
    """Return the maximum reported ``size_mb`` for each table."""
    return live.groupBy(*NAME_COLUMNS).agg(F.max("size_mb").alias("size_mb"))


def compute_storage_rollup(live: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Roll up table counts and storage for allow-listed schemas at the 'schema', 'database', 'group' and 'total' levels.

    A schema in several groups is counted in each group, but only once in the total.
    """
    schema_totals = (
        get_table_sizes(live)
        .groupBy("database_name", "schema_name")
        .agg(F.count("*").alias("table_count"), F.sum("size_mb").alias("total_size_mb"))
        .join(allow_list, "schema_name", "left_semi")
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("table_count", "total_size_mb")
    ]
    group_columns = ["group_name", "database_name", "schema_name"]
    rollup_level = F.when(F.grouping("database_name") == 1, "group").when(
        F.grouping("schema_name") == 1, "database"
    )
    subtotals = (
        schema_totals.join(
            allow_list.select("group_name", "schema_name").distinct(), "schema_name"
        )
        .groupingSets(
            [group_columns[:1], group_columns[:2], group_columns], *group_columns
        )
        .agg(rollup_level.otherwise("schema").alias("rollup_level"), *sum_exprs)
    )
    grand_total = schema_totals.agg(F.lit("total").alias("rollup_level"), *sum_exprs)
    return union_all([subtotals, grand_total]).select(
        "rollup_level", *group_columns, "table_count", "total_size_mb"
    )


def find_largest_tables(live: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest tables per database, with their individual and cumulative share of its total storage."""
    sizes = get_table_sizes(live.filter(F.isnotnull("size_mb")))
    # Spark applies the rank limit to each partition before the shuffle, so this scales to databases of any size.
    size_window = Window.partitionBy("database_name").orderBy(*_order_by_size_desc())
    top_tables = sizes.withColumn("size_rank", F.row_number().over(size_window)).filter(
        F.col("size_rank") <= top_n
    )
    database_totals = sizes.groupBy("database_name").agg(
        F.sum("size_mb").alias("total_mb")
    )
    with_running_total = top_tables.withColumn(
        "so_far_mb", F.sum("size_mb").over(size_window)
    )
    return join_on_keys(with_running_total, database_totals, ["database_name"]).select(
        *NAME_COLUMNS,
        "size_rank",
        "size_mb",
        F.try_divide("size_mb", "total_mb").alias("size_share"),
        F.try_divide("so_far_mb", "total_mb").alias("cumulative_share"),
    )


def build_maintenance_queue(
    live: DataFrame, rules: Mapping[str, tuple[str, float]] = MAINTENANCE_RULES
) -> DataFrame:
    """Return one row per table and required task, ranked by descending size within each database and task."""
    measures = {"size_mb", *(measure for measure, _ in rules.values())}
    tables = live.groupBy(*NAME_COLUMNS).agg(
        *(F.max(name).alias(name) for name in sorted(measures))
    )
    required_tasks = matching_labels(
        {
            task: F.col(measure) >= threshold
            for task, (measure, threshold) in rules.items()
        }
    )
    measured_value = F.coalesce(
        *(
            F.when(F.col("task") == task, F.col(measure))
            for task, (measure, _) in rules.items()
        )
    )
    tasks = tables.withColumn("task", F.explode(required_tasks)).select(
        *NAME_COLUMNS, "task", measured_value.alias("measured_value"), "size_mb"
    )
    hot_keys = find_hot_keys(live, ["database_name"])
    return with_row_number(
        tasks, ["database_name", "task"], _order_by_size_desc(), "queue_no", hot_keys
    )


def compute_design_breakdown(live: DataFrame) -> DataFrame:
    """Aggregate table counts and storage by database, distribution style and sort key type."""
    tables = get_max_row_per_key(
        live.select(*NAME_COLUMNS, "size_mb", "diststyle", "sortkey1"), NAME_COLUMNS
    )
    return tables.groupBy(
        "database_name",
        dist_kind("diststyle").alias("dist_kind"),
        is_auto_diststyle("diststyle").alias("dist_auto"),
        sort_kind("sortkey1").alias("sort_kind"),
    ).agg(
        F.count("*").alias("table_count"), sum_or_zero("size_mb").alias("total_size_mb")
    )


def _order_by_size_desc() -> list[Column]:
    return [
        F.desc_nulls_last("size_mb"),
        F.asc_nulls_last("schema_name"),
        F.asc_nulls_last("table_name"),
    ]
