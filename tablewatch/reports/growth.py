"""Table size and row count trends derived from the log.

Each report first reduces the log to one row per table and day or week. This gives frequently observed tables the
same weight as any other, and downstream window functions operate on one row per calendar period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.identity import key_hash
from tablewatch.functions.sketches import distinct_estimate, distinct_sketch
from tablewatch.functions.times import to_day, week_start
from tablewatch.operators.current import get_latest_records
from tablewatch.schemas import NAME_COLUMNS, OBSERVED_AT


def select_complete_observations(log: DataFrame, *measures: str) -> DataFrame:
    """Select the name, timestamp and measure columns, dropping rows with a null timestamp or measure."""
    observations = log.select(*NAME_COLUMNS, OBSERVED_AT, *measures)
    for name in (OBSERVED_AT, *measures):
        observations = observations.filter(F.isnotnull(name))
    return observations


def compute_daily_max(log: DataFrame, *measures: str) -> DataFrame:
    """Return the maximum of each measure per table and ``day``, ignoring rows where any measure is null."""
    daily_groups = select_complete_observations(log, *measures).groupBy(
        *NAME_COLUMNS, to_day(OBSERVED_AT).alias("day")
    )
    return daily_groups.agg(*(F.max(name).alias(name) for name in measures))


def compute_weekly_growth(log: DataFrame) -> DataFrame:
    """Sum the latest table sizes per schema and week, and compute the change from exactly one week earlier."""
    sizes = select_complete_observations(log, "size_mb").withColumn(
        "week_start", week_start(OBSERVED_AT)
    )
    weekly_totals = (
        get_latest_records(sizes, [*NAME_COLUMNS, "week_start"], OBSERVED_AT)
        .groupBy("database_name", "schema_name", "week_start")
        .agg(F.count("*").alias("table_count"), F.sum("size_mb").alias("total_size_mb"))
    )
    week_window = Window.partitionBy("database_name", "schema_name").orderBy(
        F.unix_date("week_start")
    )
    previous_week_window = week_window.rangeBetween(-7, -7)
    return weekly_totals.withColumn(
        "growth_mb",
        F.col("total_size_mb") - F.max("total_size_mb").over(previous_week_window),
    )


def find_fastest_growing(log: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` tables by storage growth between their first and last observations."""
    size = F.col("size_mb")
    table_growth = (
        select_complete_observations(log, "size_mb")
        .groupBy(key_hash(NAME_COLUMNS), *NAME_COLUMNS)
        .agg(
            F.min(F.struct(OBSERVED_AT, -size, size))["size_mb"].alias("first_size_mb"),
            F.max(F.struct(OBSERVED_AT, size))["size_mb"].alias("last_size_mb"),
        )
        .withColumn("growth_mb", F.col("last_size_mb") - F.col("first_size_mb"))
    )
    sort_order = [
        F.desc("growth_mb"),
        *(F.asc_nulls_last(name) for name in NAME_COLUMNS),
    ]
    top_tables = (
        table_growth.filter(F.col("growth_mb") > 0).orderBy(*sort_order).limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_tables.select(
        *NAME_COLUMNS,
        rank.alias("growth_rank"),
        "first_size_mb",
        "last_size_mb",
        "growth_mb",
    )


def detect_row_count_anomalies(
    log: DataFrame,
    min_changes: int = 14,
    mad_multiplier: float = 10,
    min_fraction: float = 0.25,
) -> DataFrame:
    """Detect outliers in the day-over-day change of each table's visible row count.

    A change is flagged if it deviates from the table's median change by more than both ``mad_multiplier`` times
    the median absolute deviation (MAD) and ``min_fraction`` of the previous count.
    """
    counts = select_complete_observations(log, "estimated_visible_rows").withColumn(
        "observed_day", to_day(OBSERVED_AT)
    )
    daily_counts = get_latest_records(
        counts, [*NAME_COLUMNS, "observed_day"], OBSERVED_AT
    ).withColumn("hash", key_hash(NAME_COLUMNS))
    table_window = Window.partitionBy("hash", *NAME_COLUMNS)
    day_window = table_window.orderBy("observed_day")
    is_consecutive_day = (
        F.datediff("observed_day", F.lag("observed_day").over(day_window)) == 1
    )
    abs_deviation = F.abs(F.col("row_change") - F.col("median_change"))
    return (
        daily_counts.withColumn(
            "previous",
            F.when(
                is_consecutive_day, F.lag("estimated_visible_rows").over(day_window)
            ),
        )
        .filter(F.isnotnull("previous"))
        .withColumn("row_change", F.col("estimated_visible_rows") - F.col("previous"))
        .withColumns(
            {
                "changes": F.count("*").over(table_window),
                "median_change": F.median("row_change").over(table_window),
            }
        )
        .filter(F.col("changes") >= min_changes)
        .withColumn("median_deviation", F.median(abs_deviation).over(table_window))
        .filter(
            abs_deviation
            > F.greatest(
                F.col("median_deviation") * mad_multiplier,
                F.col("previous") * min_fraction,
            )
        )
        .select(
            *NAME_COLUMNS,
            "observed_day",
            "row_change",
            "median_change",
            "median_deviation",
        )
    )


def estimate_distinct_tables(log: DataFrame) -> DataFrame:
    """Estimate distinct tables and physical IDs per schema and week. Rows with a null week cover all weeks.

    The totals are computed by merging the weekly HyperLogLog sketches, so the log is scanned only once.
    """
    weekly_sketches = (
        log.filter(F.isnotnull(OBSERVED_AT))
        .groupBy("schema_name", week_start(OBSERVED_AT).alias("week_start"))
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(key_hash(NAME_COLUMNS)).alias("tables"),
            distinct_sketch("table_id").alias("ids"),
        )
    )
    group_columns = ["schema_name", "week_start"]
    return weekly_sketches.groupingSets(
        [group_columns, group_columns[:1]], *group_columns
    ).agg(
        F.sum("rows").alias("observations"),
        distinct_estimate(F.hll_union_agg("tables")).alias("approx_tables"),
        distinct_estimate(F.hll_union_agg("ids")).alias("approx_table_ids"),
    )


def estimate_size_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of daily table sizes per schema and week, with relative rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "size_mb", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        compute_daily_max(log, "size_mb")
        .groupBy("schema_name", week_start("day").alias("week_start"))
        .agg(
            F.count("*").alias("value_count"),
            *(
                estimates[index].alias(f"p{percentile}_mb")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
