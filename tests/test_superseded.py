"""Tests for pruning superseded log rows before selecting the latest record for each table."""

from random import Random

import pytest

from tablewatch.operators import current
from tablewatch.schemas import LOG_COLUMNS, NAME_COLUMNS, OBSERVED_AT
from tablewatch.sources.tables import read_table
from tablewatch.streaming.deliveries import read_stream
from tablewatch.streaming.state import stream_current
from tests.builders import GROUPS, make_log_df, named, observation
from tests.compare import assert_same_rows
from tests.effort import get_shuffle_metrics


@pytest.mark.usefixtures("either_route")
def test_drop_superseded_keeps_ties_null_names_and_tables_without_timestamps(spark):
    rows = [
        observation(name, hour, size_mb=size)
        for name in ("a", None)
        for hour, size in ((1, 9), (2, 3), (2, 4))
    ]
    log_df = make_log_df(
        spark,
        [
            *rows,
            named("a", size_mb=7),
            named("untimed", size_mb=1),
            named("untimed", size_mb=2),
        ],
    )
    latest_df = current.get_latest_records(
        current.drop_superseded(log_df, NAME_COLUMNS, OBSERVED_AT),
        NAME_COLUMNS,
        OBSERVED_AT,
    )
    assert_same_rows(
        latest_df.select("table_name", "size_mb"), [("a", 4), (None, 4), ("untimed", 2)]
    )


def test_micro_batch_does_not_shuffle_full_superseded_rows(
    spark, store, configure, tmp_path
):
    configure("spark.sql.files.minPartitionNum", 10)
    rng, source_dir = Random(1), str(tmp_path / "log")
    table_names = [f"t{i}" for i in range(400)]
    rows = [
        observation(name, hour, sortkey1=rng.randbytes(125).hex())
        for hour in range(10)
        for name in table_names
    ]
    make_log_df(spark, rows).coalesce(1).write.option(
        "maxRecordsPerFile", len(table_names)
    ).parquet(source_dir)
    query = stream_current(read_stream(spark, source_dir, LOG_COLUMNS), store, GROUPS)
    query.awaitTermination()
    expected = [
        (row["table_name"], row["sortkey1"]) for row in rows[-len(table_names) :]
    ]
    assert_same_rows(
        read_table(spark, store.current).select("table_name", "sortkey1"), expected
    )
    assert get_shuffle_metrics(spark, query.runId).size < 250 * len(rows) / 2
