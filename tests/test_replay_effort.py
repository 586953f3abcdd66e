"""Test the execution cost of replaying large logs and the correctness of the optimized results."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewatch.operators.history import merge_versions
from tablewatch.operators.replay import replay_batches
from tablewatch.schemas import (
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    LOG_COLUMNS,
    NAME_COLUMNS,
    TRACKED_COLUMNS,
)
from tablewatch.session import even_tasks
from tablewatch.sources.history_table import read_history_head, write_history
from tests.builders import (
    GROUPS,
    make_arrow_table,
    at,
    frame,
    make_history_df,
    make_log_df,
    named,
    observation,
    version,
)
from tests.compare import assert_same_rows
from tests.effort import run_in_job_group, get_shuffle_metrics

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def test_even_tasks_prevents_partition_skew_from_small_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.minPartitionNum", 8)
    daily_log = make_arrow_table(
        LOG_COLUMNS, [observation(f"t{i}", 1, size_mb=i) for i in range(20_000)]
    )
    for i in range(32):
        pq.write_table(
            daily_log if i < 8 else daily_log.slice(0, 1), tmp_path / f"{i}.parquet"
        )
    with even_tasks(spark):
        partition_counts = (
            spark.read.parquet(str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    large_files_per_task = [row["count"] // len(daily_log) for row in partition_counts]
    assert sum(large_files_per_task) == 8 and max(large_files_per_task) <= 2


def test_even_tasks_restores_config_after_failure(spark, configure):
    configure(OPEN_COST_SETTING, "1m")
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), even_tasks(spark):
        assert spark.conf.get(OPEN_COST_SETTING) == "1m"
        raise RuntimeError
    assert spark.conf.getAll == original_conf


def test_merge_shuffles_open_versions_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = make_history_df(spark, [version(f"t{i}", 0, None) for i in range(2000)])
    incoming_df = make_history_df(spark, [version("t0", 1, None, table_size_mb=1)])
    jobs = run_in_job_group(
        spark,
        lambda: merge_versions(
            stored_df, incoming_df, None, NAME_COLUMNS, TRACKED_COLUMNS
        ).collect(),
    )
    # Hot key detection also shuffles one hash per version.
    assert get_shuffle_metrics(spark, jobs).rows < 2.5 * 2000


def test_timestamp_ties_are_broken_in_current_table_column_order(spark, either_route):
    low, high = Decimal(1), Decimal(2)
    tied_rows = {
        "id": (
            {"table_id": 2, "stats_off": low, "size_mb": 1},
            {"table_id": 1, "stats_off": high, "size_mb": 2},
        ),
        "volatile": (
            {"stats_off": high, "size_mb": 1},
            {"stats_off": low, "size_mb": 2},
        ),
        "null": ({"size_mb": 1}, {"size_mb": None, "unsorted": high}),
    }
    log_rows = [
        observation(name, hour, **row)
        for name, rows in tied_rows.items()
        for row in rows
        for hour in range(5)
    ]
    for df in replay_batches(make_log_df(spark, log_rows), None, None, GROUPS):
        assert_same_rows(
            df.select("table_name", "table_size_mb"), [(name, 1) for name in tied_rows]
        )


def test_history_files_have_flat_schema_and_are_sorted_by_valid_to_and_name(
    spark, store
):
    rows = [version(f"t{i * 37 % 100:02d}", 0, 1 + i % 3) for i in range(100)]
    write_history(make_history_df(spark, rows), store.history, NAME_COLUMNS)
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in Path(store.history.folder).rglob("stored_part=closed/*.parquet")
    ]
    assert sum(map(len, arrow_tables)) == len(rows)
    for table in arrow_tables:
        sort_keys = [(row["valid_to"], row["table_name"]) for row in table.to_pylist()]
        assert table.column_names == list(HISTORY_COLUMNS) and sort_keys == sorted(
            sort_keys
        )


def test_merge_shuffles_new_versions_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = make_history_df(
        spark, [version(f"t{i}", 0, None, table_size_mb=0) for i in range(2000)]
    )
    incoming_df = make_history_df(
        spark, [version(f"t{i}", 1, None, table_size_mb=i % 2) for i in range(2000)]
    )
    jobs = run_in_job_group(
        spark,
        lambda: merge_versions(
            stored_df, incoming_df, None, NAME_COLUMNS, TRACKED_COLUMNS
        ).collect(),
    )
    assert get_shuffle_metrics(spark, jobs).rows < 3.5 * 2000


@pytest.mark.parametrize("copies", [1, 20])
def test_merge_reuses_any_matching_open_version(spark, either_route, copies):
    stored_sizes = [
        ("mixed", 1),
        ("mixed", 2),
        ("changed", 1),
        ("absent", 1),
        (None, None),
    ]
    stored_df = make_history_df(
        spark,
        [version(name, 0, None, table_size_mb=size) for name, size in stored_sizes]
        * copies,
    )
    incoming_sizes = [("mixed", 2), ("changed", None), ("added", 1), (None, None)]
    incoming_df = make_history_df(
        spark,
        [version(name, 1, 5, table_size_mb=size) for name, size in incoming_sizes],
    )
    end_times = [at(1), at(5), at(1), None, at(5)]
    expected = [
        (name, size, at(0), end) for (name, size), end in zip(stored_sizes, end_times)
    ] * copies
    expected += [("changed", None, at(1), at(5)), ("added", 1, at(1), at(5))]
    merged_df = merge_versions(
        stored_df, incoming_df, None, NAME_COLUMNS, TRACKED_COLUMNS
    )
    assert_same_rows(
        merged_df.select("table_name", "table_size_mb", "valid_from", "valid_to"),
        expected,
    )


def test_replay_upserts_latest_rows_without_extra_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = frame(spark, CURRENT_COLUMNS, [named("t0", last_analyzed_at=at(0))])
    log_df = make_log_df(spark, [observation(f"t{i}", 1) for i in range(2000)])
    current_df = replay_batches(log_df, stored_df, None, GROUPS).current
    # Only the name columns are shuffled twice, to find the stored rows to replace.
    assert (
        get_shuffle_metrics(spark, run_in_job_group(spark, current_df.collect)).rows
        < 2.5 * 2000
    )


def test_history_head_includes_closed_version_only_if_latest_for_key(spark, store):
    periods_by_table = {
        "ended": [(0, 1), (1, 2)],
        "open": [(0, 1), (1, None)],
        "tie": [(1, 2), (1, None)],
    }
    periods_by_table["overtaken"] = [(0, None), (3, 4)]
    rows = [
        version(name, *period)
        for name, periods in periods_by_table.items()
        for period in periods
    ]
    write_history(make_history_df(spark, rows), store.history, NAME_COLUMNS)
    closed_df = read_history_head(spark, store.history).filter(F.isnotnull("valid_to"))
    assert_same_rows(
        closed_df.select("table_name", "valid_from"),
        [("ended", at(1)), ("overtaken", at(3))],
    )
