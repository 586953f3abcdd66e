"""SCD Type 2 history and upsert queries on datasets other than table statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.times import time_literal
from tablewatch.operators.current import update_current
from tablewatch.operators.history import history_from_log
from tablewatch.queries.inputs import create_empty_store, load
from tablewatch.sources.tables import read_table, replace_table

FIRST_LOAD_BEFORE = datetime(2000, 1, 1)


def keyed_history_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's event type, breaking timestamp ties by highest ``event_id``."""
    events = load(spark, data_dir, "events").select(
        "user_id", "ts", "event_id", "event_type", "value"
    )
    history = history_from_log(
        events, keys=["user_id"], check_cols=["event_type"], time_col="ts"
    )
    return history.select("user_id", "valid_from", "valid_to", "event_type", "value")


def keyed_upsert_of_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Return each customer's latest order by loading orders before ``cutoff``, then upserting the full table."""
    orders = load(spark, data_dir, "orders")
    target = create_empty_store(spark).table("latest_orders")
    for batch_df in (
        orders.filter(F.col("o_orderdate") < time_literal(cutoff)),
        orders,
    ):
        latest_orders = update_current(
            read_table(spark, target),
            batch_df,
            keys=["o_custkey"],
            time_col="o_orderdate",
        )
        stored_orders = replace_table(latest_orders, target)
    return stored_orders
