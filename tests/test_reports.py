"""Test reports and forecasts on small datasets with hand-computed results."""

from datetime import date
from decimal import Decimal

from tablewatch.models.forecast import forecast_capacity, forecast_sizes
from tablewatch.operators.history import detect_changes
from tablewatch.operators.intervals import versions_as_of
from tablewatch.profiling.listing import profile_file_overlap
from tablewatch.reports import timelines, versions
from tablewatch.reports.identity import find_missing_tables
from tablewatch.reports.quality import find_dropped_rows, find_out_of_range_values
from tablewatch.schemas import (
    CURRENT_COLUMNS,
    FILE_COLUMNS,
    LIVE_COLUMNS,
    NAME_COLUMNS,
    TRACKED_COLUMNS,
)
from tablewatch.sources.log_table import append_observations
from tablewatch.sources.tables import read_table
from tablewatch.streaming import monitors
from tablewatch.streaming.deliveries import stream_table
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


def drop_namespace_columns(df):
    return df.drop("database_name", "schema_name")


def make_sized_version(table, start, end, size_mb):
    return version(table, start, end, table_size_mb=size_mb)


def test_vacuum_detection_accounts_for_same_day_load(spark):
    def make_observation(
        table, hour, table_id, unsorted, size_mb, row_count, visible_count
    ):
        stats = {
            "size_mb": size_mb,
            "tbl_rows": row_count,
            "estimated_visible_rows": visible_count,
        }
        return observation(
            table, hour, table_id=table_id, unsorted=Decimal(unsorted), **stats
        )

    # 300 deleted rows are purged and 500 are loaded. Without the vacuum, 1,500 rows would take 150 MiB.
    loaded_rows = [
        make_observation("loaded", 0, 1, 40, 100, 1000, 700),
        make_observation("loaded", 24, 1, 2, 120, 1200, 1200),
    ]
    missing_count_rows = [
        make_observation("uncounted", 0, 2, 40, 100, 1000, None),
        make_observation("uncounted", 24, 2, 19, 90, 900, 900),
    ]
    rebuilt_rows = [
        make_observation("rebuilt", 0, 3, 40, 100, 1000, 700),
        make_observation("rebuilt", 24, 4, 0, 70, 700, 700),
    ]
    actual_df = timelines.detect_vacuums(
        make_log_df(spark, loaded_rows + missing_count_rows + rebuilt_rows)
    )
    expected = [
        ("loaded", at(24), 40, 2, 30, 300, 20),
        ("uncounted", at(24), 40, 19, None, None, -10),
    ]
    assert_same_rows(drop_namespace_columns(actual_df), expected)


def test_version_is_closed_as_dropped_when_observation_gap_exceeds_three_days(spark):
    sizes_by_hour = {0: 5, 72: 5, 100: 6, 200: 6}
    log_df = make_log_df(
        spark,
        [
            observation("a", hour, table_id=1, size_mb=size)
            for hour, size in sizes_by_hour.items()
        ],
    )
    actual_df = timelines.build_size_history_with_drops(log_df).select(
        "valid_from", "valid_to", "end_reason", "size_mb"
    )
    expected = [
        (at(0), at(100), "changed", 5),
        (at(100), at(172), "dropped", 6),
        (at(200), None, None, 6),
    ]
    assert_same_rows(actual_df, expected)


def test_design_periods_and_unsorted_episodes(spark):
    states = [
        ("EVEN", 10),
        ("EVEN", 30),
        ("ALL", 50),
        ("ALL", None),
        ("EVEN", 5),
        ("EVEN", 20),
    ]
    rows = [
        observation("a", i, diststyle=style, unsorted=x and Decimal(x))
        for i, (style, x) in enumerate(states)
    ]
    periods_df = timelines.find_design_periods(make_log_df(spark, rows)).select(
        "valid_to", "observations", "mean_unsorted"
    )
    assert_same_rows(periods_df, [(at(2), 2, 20.0), (at(4), 2, 50.0), (None, 2, 12.5)])
    episodes_df = timelines.find_unsorted_episodes(
        make_log_df(spark, rows), threshold=20
    )
    assert_same_rows(
        drop_namespace_columns(episodes_df),
        [("a", at(1), at(4), 2, 50), ("a", at(5), None, 1, 20)],
    )


def test_point_in_time_snapshots_diffs_and_column_changes(spark):
    grown = [
        make_sized_version("grown", 0, 5, 1),
        make_sized_version("grown", 5, None, 2),
    ]
    reverted = [
        make_sized_version("back", 0, 2, 1),
        make_sized_version("back", 2, 4, 9),
        make_sized_version("back", 4, None, 1),
    ]
    overlapping = [
        make_sized_version("new", 3, None, 7),
        make_sized_version("new", 4, None, 6),
    ]
    history_df = make_history_df(
        spark, [*grown, *reverted, *overlapping, make_sized_version("gone", 0, 5, 3)]
    )
    snapshot_df = versions_as_of(history_df, NAME_COLUMNS, at(5)).select(
        "table_name", "table_size_mb"
    )
    assert_same_rows(snapshot_df, [("grown", 2), ("back", 1), ("new", 6)])
    expected = [
        ("grown", "changed", ["table_size_mb"], 1, 2),
        ("new", "added", [], None, 6),
    ]
    expected.append(("gone", "removed", [], 3, None))
    assert_same_rows(
        drop_namespace_columns(versions.diff_between(history_df, at(1), at(5))),
        expected,
    )
    changes_df = drop_namespace_columns(versions.get_column_changes(history_df)).drop(
        "column_name"
    )
    assert_same_rows(
        changes_df,
        [
            ("grown", at(5), "1", "2"),
            ("back", at(2), "1", "9"),
            ("back", at(4), "9", "1"),
        ],
    )


def test_daily_storage_and_change_rates(spark):
    rows = [
        make_sized_version("a", 1, 24, 10),
        make_sized_version("a", 24, 55, 20),
        make_sized_version("a", 55, None, 40),
        make_sized_version("b", 30, 60, 1),
    ]
    history_df = make_history_df(spark, rows)
    storage_df = versions.compute_daily_storage(history_df).drop("database_name")
    assert_same_rows(
        storage_df,
        [
            (date(2025, 3, 9), 1, 20),
            (date(2025, 3, 10), 2, 21),
            (date(2025, 3, 11), 1, 40),
        ],
    )
    rates_df = drop_namespace_columns(versions.compute_change_rates(history_df))
    assert_same_rows(
        rates_df,
        [("a", 3, at(1), at(55), 0.75, 27.0), ("b", 1, at(30), at(30), 0.25, 30.0)],
    )


def test_forecasts_extrapolate_linear_trend(spark):
    rows = [
        observation("a", 24 * day, size_mb=100 + 10 * day, pct_used=Decimal(10 + day))
        for day in range(7)
    ]
    log_df = make_log_df(spark, [*rows, observation("young", 0, size_mb=1)])
    assert_same_rows(
        drop_namespace_columns(forecast_sizes(log_df)),
        [("a", 7, date(2025, 3, 15), 10.0, 460.0)],
    )
    assert_same_rows(
        forecast_capacity(log_df),
        [("shop", date(2025, 3, 15), 160, 1000.0, 10.0, 84.0)],
    )


def test_row_is_unchanged_if_any_open_version_matches(spark):
    open_versions_df = make_history_df(
        spark,
        [
            make_sized_version("same", 0, None, 1),
            make_sized_version("same", 1, None, None),
            make_sized_version("other", 0, None, 1),
        ],
    )
    source_df = frame(spark, CURRENT_COLUMNS, map(named, ["same", "other", None]))
    changes_df = detect_changes(
        open_versions_df, source_df, NAME_COLUMNS, TRACKED_COLUMNS
    ).select("table_name", "change_type")
    assert_same_rows(
        changes_df, [("same", "unchanged"), ("other", "update"), (None, "insert")]
    )


def test_dropped_rows_include_reason(spark):
    slow_batch = [observation("a", 1), observation("b", 1, observed_at=at(3))]
    rows = [
        observation("late", 2),
        observation("timely", 2, observed_at=at(4)),
        observation("x", 2, schema_name="tmp"),
    ]
    rows += [
        observation("unbatched", 5, batch_id=None),
        observation("untimed", 6, observed_at=None),
    ]
    dropped_df = find_dropped_rows(
        make_log_df(spark, slow_batch + rows), GROUPS
    ).select("table_name", "reason", "high_water_mark")
    assert_same_rows(
        dropped_df,
        [
            ("late", "late", at(3)),
            ("unbatched", "no_batch", None),
            ("untimed", "no_time", None),
        ],
    )


def test_out_of_range_detection_at_declared_type_boundaries(spark):
    valid_row = named("fits", stats_off=Decimal("999.9949"), diststyle="k" * 50)
    invalid_row = named("unfit", stats_off=Decimal("999.9950"), diststyle="k" * 51)
    actual_df = find_out_of_range_values(
        frame(spark, LIVE_COLUMNS, [valid_row, invalid_row])
    ).select("table_name", "column_name", "problem")
    assert_same_rows(
        actual_df, [("unfit", "stats_off", "overflow"), ("unfit", "diststyle", "cut")]
    )


def test_file_overlap_uses_inclusive_key_ranges(spark):
    key_ranges = {1: (0, 10), 2: (10, 20), 4: (8, 12), 8: (21, 30), 16: (25, 22)}
    files = [
        {"spec_id": 7, "file_bytes": size, "key_min": low, "key_max": high}
        for size, (low, high) in key_ranges.items()
    ]
    assert_same_rows(
        profile_file_overlap(frame(spark, FILE_COLUMNS, files)), [(7, 4, 3, 7, 3)]
    )


def test_overlong_stored_name_matches_staged_name(spark, store):
    long_name = "n" * 300
    current_df = frame(
        spark, CURRENT_COLUMNS, [named(long_name, table_id=1, table_size_mb=5)]
    )
    assert find_missing_tables(
        current_df, frame(spark, LIVE_COLUMNS, [named(long_name, table_id=1)])
    ).isEmpty()

    log_df = make_log_df(
        spark,
        [
            observation(
                long_name, 9, size_mb=10, risk_event="disk|7|2025-03-09 08:00:00"
            )
        ],
    )
    assert (
        versions.summarize_risk_events(
            log_df, make_history_df(spark, [make_sized_version(long_name, 0, None, 5)])
        )
        .first()
        .table_size_mb
        == 5
    )

    append_observations(log_df, store.log)
    monitors.stream_size_alerts(
        stream_table(spark, store.log), current_df, store
    ).awaitTermination()
    assert (
        read_table(spark, store.table(monitors.ALERTS_TABLE)).first().alert_type
        == "doubled"
    )
