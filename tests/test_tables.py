"""Tests for the catalog table lifecycle and write atomicity."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewatch.schemas import NAME_COLUMNS
from tablewatch.sources.catalog import qualified_name, scan_table
from tablewatch.sources.history_table import extend_history, read_history, write_history
from tablewatch.sources.log_table import append_observations, scan_log
from tablewatch.sources.tables import (
    iter_table_versions,
    ensure_table,
    read_table,
    register_table,
    replace_table,
)
from tablewatch.workspace import CHECKPOINT_SETTING, new_scratch_dir, get_shared_dir
from tests.builders import at, make_history_df, make_log_df, named, observation, version
from tests.compare import assert_same_rows


def with_failing_task(df):
    """Replicate the rows in each of four partitions and make the last partition's task fail."""
    task_ids_df = df.sparkSession.range(4, numPartitions=4)
    replicated_df = task_ids_df.select(
        "id", F.inline(df.agg(F.collect_list(F.struct("*"))).scalar())
    )
    return replicated_df.filter(
        F.assert_true(F.col("id") < 3, "task failed").isNull()
    ).drop("id")


def test_custom_namespace_is_trimmed_and_overrides_default():
    assert qualified_name("log") == "`public`.`log`"
    assert qualified_name("log", " monitoring ") == "`monitoring`.`log`"


def test_append_resolves_columns_by_name_and_only_recreate_truncates(spark, store):
    log_df = make_log_df(spark, [observation("a", 1, size_mb=5)])
    append_observations(log_df, store.log)
    append_observations(log_df.select(*reversed(log_df.columns)), store.log)
    ensure_table(spark, store.log)
    assert_same_rows(
        scan_table(spark, "stats_log", store.namespace), log_df.union(log_df)
    )
    ensure_table(spark, store.log, recreate=True)
    assert scan_table(spark, "stats_log", store.namespace).isEmpty()


def test_failed_append_commits_no_rows(spark, store):
    log_df = make_log_df(spark, [observation("a", 1)])
    append_observations(log_df, store.log)
    with pytest.raises(Exception, match="task failed"):
        append_observations(with_failing_task(log_df), store.log)
    assert_same_rows(read_table(spark, store.log), log_df)


def test_failed_replace_preserves_existing_table(spark, store):
    table = store.table("readings")
    original_df = replace_table(make_log_df(spark, [observation("a", 1)]), table)
    with pytest.raises(Exception, match="task failed"):
        replace_table(with_failing_task(original_df), table)
    (Path(table.folder) / "00000007").mkdir()
    assert_same_rows(read_table(spark, table), original_df)
    assert_same_rows(spark.table(table.qualified_name), original_df)
    replace_table(original_df.select("table_name"), table)
    assert_same_rows(spark.table(table.qualified_name), [("a",)])


def test_managed_table_with_same_name_is_not_overwritten(spark, store):
    spark.sql(f"CREATE NAMESPACE {store.namespace}")
    spark.range(3).write.saveAsTable(store.log.qualified_name)
    with pytest.raises(ValueError, match="not an external table"):
        ensure_table(spark, store.log, recreate=True)
    assert spark.table(store.log.qualified_name).count() == 3


def test_append_is_idempotent_per_load_id_across_date_partitions(spark, store):
    for hour in (1, 1, 100):
        append_observations(
            make_log_df(spark, [observation("a", hour), named("undated")]),
            store.log,
            "monday",
        )
    assert_same_rows(
        scan_log(spark, store.log).select("observed_day"), [(at(1).date(),), (None,)]
    )


def test_extend_history_replaces_open_versions_and_keeps_closed_versions(spark, store):
    v1 = version("a", 1, 2)
    v2 = version("a", 2, 3)
    v3 = version("a", 3, 4)
    write_history(
        make_history_df(spark, [v1, version("a", 2, None)]), store.history, NAME_COLUMNS
    )
    extend_history(
        make_history_df(spark, [v2, version("a", 3, None)]), store.history, NAME_COLUMNS
    )
    extend_history(
        make_history_df(spark, [v3, version("a", 4, None)]), store.history, NAME_COLUMNS
    )
    expected_df = make_history_df(spark, [v1, v2, v3, version("a", 4, None)])
    for write_fn in (extend_history, write_history):
        with pytest.raises(Exception, match="task failed"):
            write_fn(with_failing_task(expected_df), store.history, NAME_COLUMNS)
    assert_same_rows(read_history(spark, store.history), expected_df)
    assert_same_rows(spark.table(store.history.qualified_name), expected_df)
    write_history(
        read_history(spark, store.history).filter("scd_id != 'a-1'"),
        store.history,
        NAME_COLUMNS,
    )
    assert spark.table(store.history.qualified_name).count() == 3
    assert len(list(iter_table_versions(spark, store.history))) == 2


def test_history_view_returns_all_rows_and_plain_table_access_is_rejected(spark, store):
    for hour in range(3):
        changes_df = make_history_df(
            spark, [version("a", hour, hour + 1), version("a", hour + 1, None)]
        )
        extend_history(changes_df, store.history, NAME_COLUMNS)
    spark.sql(f"DROP VIEW {store.history.qualified_name}")
    session = spark.newSession()
    store.register(session)
    assert scan_table(session, "stats_history", store.namespace).count() == 4
    for access_fn in (read_table, register_table):
        with pytest.raises(ValueError, match="is a history"):
            access_fn(session, store.table("stats_history"))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get(CHECKPOINT_SETTING, shared_dir).rstrip("/")
    first_dir = new_scratch_dir(spark)
    second_dir = new_scratch_dir(spark)
    assert first_dir != second_dir and shared_dir in first_dir
