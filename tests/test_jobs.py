"""End-to-end job tests against a store, covering reruns, failures and restarts."""

from dataclasses import replace
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest

from tablewatch.operators.replay import replay_batches
from tablewatch.plans import replay, upkeep
from tablewatch.plans.refresh import refresh
from tablewatch.queries.history import recluster_history
from tablewatch.schemas import ALLOW_LIST_COLUMNS, LIVE_COLUMNS, NAME_COLUMNS
from tablewatch.sources.history_table import read_history, write_history
from tablewatch.sources.parquet import scan_observations
from tablewatch.sources.tables import get_latest_table_version, read_table
from tests.builders import (
    GROUPS,
    at,
    frame,
    make_history_df,
    make_log_df,
    named,
    observation,
    version,
)
from tests.compare import assert_same_rows

COMPARED_COLUMNS = ["table_size_mb", "valid_from", "valid_to"]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedCrash


def make_live_view(spark, **values):
    return frame(spark, LIVE_COLUMNS, [named("a", **values)])


def test_daily_refresh_writes_history_incrementally(spark, store):
    for hour, size in ((1, 10), (2, 20), (3, 10), (3, 99)):
        history = refresh(
            make_live_view(spark, size_mb=size), store, GROUPS, now=at(hour)
        )
    assert_same_rows(
        history.select(COMPARED_COLUMNS),
        [(10, at(1), at(2)), (20, at(2), at(3)), (10, at(3), None)],
    )
    assert (
        spark.read.parquet(
            f"{get_latest_table_version(spark, store.history)}/stored_run=3"
        ).count()
        == 1
    )


def test_refresh_aborts_on_numeric_overflow(spark, store):
    with pytest.raises(Exception, match="numeric overflow"):
        refresh(make_live_view(spark, stats_off=Decimal(1000)), store, GROUPS)
    assert [
        read_table(spark, table)
        for table in (store.staging, store.current, store.history)
    ] == [None] * 3


def test_crash_between_history_and_current_writes_loses_no_versions(
    spark, store, monkeypatch
):
    log = make_log_df(
        spark,
        [
            observation("a", hour, size_mb=size)
            for hour, size in enumerate([10, 20, 10, 10])
        ],
    )
    replay.catch_up(log.filter("batch_id = 0"), store, GROUPS)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(replay, "replace_table", stop)
        replay.catch_up(log, store, GROUPS)
    assert read_table(spark, store.current).first().last_analyzed_at == at(0)
    spark.sql(f"DROP VIEW {store.history.qualified_name}")

    current, history = replay.catch_up(log, store, GROUPS)
    assert_same_rows(
        history.select(COMPARED_COLUMNS),
        [(10, at(0), at(1)), (20, at(1), at(2)), (10, at(2), None)],
    )
    assert current.first().last_analyzed_at == at(3)

    paths_before_rerun = sorted(Path(store.root).rglob("*"))
    assert_same_rows(replay.catch_up(log, store, GROUPS).history, history)
    assert sorted(Path(store.root).rglob("*")) == paths_before_rerun


def test_high_water_mark_does_not_advance_when_history_write_fails(
    spark, store, monkeypatch
):
    monkeypatch.setattr(replay, "extend_history", stop)
    with pytest.raises(SimulatedCrash):
        replay.catch_up(make_log_df(spark, [observation("a", 1)]), store, GROUPS)
    assert read_table(spark, store.current) is None


def test_incremental_backfill_matches_full_replay(spark, store, awkward_dir):
    log = scan_observations(spark, f"{awkward_dir}/stats_log.parquet")
    for until in (at(240), at(602.5), None):
        actual = replay.backfill(log, store, GROUPS, until)
    expected = replay_batches(log, None, None, GROUPS)
    assert_same_rows(actual.current, expected.current)
    assert_same_rows(actual.history, expected.history)


def test_archive_retry_after_crash_is_idempotent(spark, store, monkeypatch):
    old = [version("a", 1, 2)] * 2 + [version("a", 2, 3)]
    recent = [version("a", 3, 4), version("b", 0, None)]
    write_history(make_history_df(spark, old + recent), store.history, NAME_COLUMNS)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(upkeep, "write_history", stop)
        upkeep.archive(spark, store, at(2))
    assert read_history(spark, store.history).count() == 5
    for _ in range(2):
        archived, active = upkeep.archive(spark, store, at(3))
        assert_same_rows(archived, make_history_df(spark, old))
        assert_same_rows(active, make_history_df(spark, recent))


def test_refresh_bootstraps_from_history_origin_without_modifying_it(
    spark, store, tmp_path
):
    origin = tmp_path / "old_history"
    make_history_df(
        spark, [version("a", 0, 1, table_size_mb=1), version("a", 1, None)]
    ).write.parquet(str(origin))
    original_contents = {path: path.read_bytes() for path in origin.iterdir()}
    refresh(
        make_live_view(spark, size_mb=3),
        replace(store, history_origin=str(origin)),
        GROUPS,
        now=at(2),
    )
    expected = [(1, at(0), at(1)), (None, at(1), at(2)), (3, at(2), None)]
    assert_same_rows(
        read_history(spark, store.history).select(COMPARED_COLUMNS), expected
    )
    assert {path: path.read_bytes() for path in origin.iterdir()} == original_contents


def test_reclustered_history_is_sorted_across_files(spark, awkward_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    reclustered = recluster_history(spark, awkward_dir)
    assert_same_rows(
        reclustered.drop("file_no", "row_no"),
        spark.read.parquet(f"{awkward_dir}/stored_history.parquet"),
    )
    rows = reclustered.orderBy("file_no", "row_no").collect()
    sort_keys = [
        [(row[name] is None, row[name]) for name in ("valid_to", *NAME_COLUMNS)]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    positions = [(row.file_no, row.row_no) for row in rows]
    assert positions[0] == (1, 1) and positions[-1][0] > 1
    for (file_no, row_no), next_position in pairwise(positions):
        assert next_position in ((file_no, row_no + 1), (file_no + 1, 1))


def test_refresh_skips_table_with_later_version_even_if_closed(spark, store):
    write_history(
        make_history_df(spark, [version("a", 0, None), version("a", 8, 9)]),
        store.history,
        NAME_COLUMNS,
    )
    for hour, expected_count in ((5, 2), (8, 2), (9, 3)):
        assert (
            refresh(
                make_live_view(spark, size_mb=hour), store, GROUPS, now=at(hour)
            ).count()
            == expected_count
        )


def test_corrected_batches_can_be_replayed_after_rollback(spark, store):
    def make_size_log(*sizes):
        return make_log_df(
            spark,
            [observation("a", hour, size_mb=size) for hour, size in enumerate(sizes)],
        )

    replay.catch_up(make_size_log(10, 20, 20, 999, 30), store, GROUPS)
    for _ in range(2):
        current, history = upkeep.roll_back(spark, store, at(2))
        assert_same_rows(
            current.select("table_size_mb", "last_analyzed_at"), [(20, at(1))]
        )
    history = replay.catch_up(make_size_log(10, 20, 20, 20, 30), store, GROUPS).history
    assert_same_rows(
        history.select(COMPARED_COLUMNS),
        [(10, at(0), at(1)), (20, at(1), at(4)), (30, at(4), None)],
    )


@pytest.mark.parametrize("as_frame", [False, True])
def test_allow_list_change_backfills_added_schemas_and_retires_removed_ones(
    spark, store, as_frame
):
    schemas = ("sales", "sales_prep", "audit")
    log = make_log_df(
        spark,
        [
            observation("a", hour, schema_name=name, size_mb=hour)
            for hour in (1, 2)
            for name in schemas
        ],
    )
    replay.catch_up(log.filter("batch_id = 1"), store, GROUPS)
    with pytest.raises(ValueError, match="names no schema"):
        upkeep.change_allow_list(log, store, GROUPS, {})
    allow_list_df = frame(
        spark, ALLOW_LIST_COLUMNS, [{"schema_name": "sales"}, {"schema_name": "audit"}]
    )
    new_allow_list = allow_list_df if as_frame else {"production": ["sales", "audit"]}
    current, history = upkeep.change_allow_list(
        log, store, GROUPS, new_allow_list, at(7)
    )
    assert_same_rows(
        current.select("schema_name", "table_size_mb"), [("sales", 2), ("audit", 2)]
    )
    expected = [
        (name, *row)
        for name in ("sales", "audit")
        for row in [(1, at(1), at(2)), (2, at(2), None)]
    ]
    assert_same_rows(
        history.select("schema_name", *COMPARED_COLUMNS),
        [*expected, ("sales_prep", 1, at(1), at(7))],
    )
