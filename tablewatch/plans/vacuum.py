"""Jobs that vacuum Parquet tables and profile them before and after to measure the effect."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import quoted
from tablewatch.operators.keyed import sort_by
from tablewatch.plans.profile import log_scanned_table_stats
from tablewatch.plans.store import Store
from tablewatch.profiling.batch import TableSpec


def vacuum_table(spark: SparkSession, spec: TableSpec, output_dir: str) -> TableSpec:
    """Copy non-deleted rows to a new directory, globally sorted by any sort keys, and return the copy's spec."""
    df = spark.read.parquet(spec.folder)
    if spec.deleted is not None:
        df = df.filter(~F.expr(spec.deleted).eqNullSafe(True))
    (
        sort_by(df, list(map(quoted, spec.sort_keys))) if spec.sort_keys else df
    ).write.parquet(output_dir)
    return replace(spec, folder=output_dir)


def vacuum_and_measure(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    output_dir: str,
    store: Store,
    before: datetime | None = None,
    after: datetime | None = None,
) -> list[TableSpec]:
    """Log the tables' statistics, vacuum each into a numbered subdirectory, and log the statistics of the copies.

    ``before`` and ``after`` are the timestamps of the two batches. Each defaults to the time of profiling.
    """
    log_scanned_table_stats(spark, specs, store, before)
    vacuumed_specs = [
        vacuum_table(spark, spec, f"{output_dir}/{index}")
        for index, spec in enumerate(specs)
    ]
    log_scanned_table_stats(spark, vacuumed_specs, store, after)
    return vacuumed_specs
