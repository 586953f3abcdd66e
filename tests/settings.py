"""Helpers for temporarily overriding Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablewatch.operators.skew import MAX_BROADCAST_ROWS_CONF, MIN_HOT_ROWS_CONF

# Force small inputs through the large-scale code paths: hot-key splitting, no broadcast joins and many Arrow batches.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_ROWS_CONF: 5,
    MAX_BROADCAST_ROWS_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Apply the config overrides and restore the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
