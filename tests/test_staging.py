"""Tests for filtering, casting and timestamping raw statistics."""

import json
from decimal import Decimal

import pytest

from tablewatch.operators.staging import (
    filter_complete_names,
    filter_monitored,
    order_by_name,
    stage_table_info,
)
from tablewatch.schemas import CURRENT_COLUMNS, LIVE_COLUMNS, to_struct_type
from tablewatch.sources.allow_list import read_allow_list
from tablewatch.sources.parquet import scan_observations
from tests.builders import GROUPS, at, frame, make_log_df, named, observation
from tests.compare import assert_same_rows


def test_schemas_match_exactly_without_duplicating_rows(spark):
    log_df = make_log_df(
        spark,
        [named("t", schema_name=name) for name in ("sales", "Sales", "sales ", None)],
    )
    monitored_df = filter_monitored(
        log_df, {"production": ["sales", "sales"], "external": ["sales"]}
    )
    assert_same_rows(monitored_df.select("schema_name"), [("sales",)])


def test_joined_and_inlined_allow_lists_return_same_rows(spark, awkward_dir):
    log_df = scan_observations(spark, f"{awkward_dir}/stats_log.parquet")
    inlined, joined = (
        read_allow_list(spark, f"{awkward_dir}/monitored_schemas.parquet", limit)
        for limit in (99, 2)
    )
    assert isinstance(inlined, dict) and not isinstance(joined, dict)
    assert_same_rows(
        filter_monitored(log_df, joined), filter_monitored(log_df, inlined)
    )


def test_read_allow_list_accepts_json_file(spark, tmp_path):
    path = tmp_path / "schemas.json"
    path.write_text(json.dumps(GROUPS, indent=2))
    assert read_allow_list(spark, str(path)) == GROUPS


def test_only_null_and_empty_names_are_incomplete(spark):
    valid_df = filter_complete_names(make_log_df(spark, map(named, ["", None, " "])))
    assert_same_rows(valid_df.select("table_name"), [(" ",)])


def test_replay_mode_stages_one_batch_with_original_timestamps(spark):
    log_df = make_log_df(
        spark,
        [
            observation("a", 1, pct_used=Decimal("0.25"), stats_off=Decimal(90)),
            observation("a", 2),
        ],
    )
    staged_df = stage_table_info(log_df, GROUPS, "replay", batch_id="1")
    assert (
        staged_df.schema.simpleString()
        == to_struct_type(CURRENT_COLUMNS).simpleString()
    )
    result_df = staged_df.select(
        "table_size_percent", "table_statistics_freshness", "last_analyzed_at"
    )
    assert_same_rows(result_df, [(Decimal("0.25"), Decimal(90), at(1))])


def test_live_mode_uses_run_timestamp_and_ignores_overflow_in_dropped_rows(spark):
    rows = [
        named("a", estimated_visible_rows=Decimal("2.5")),
        named("b", schema_name="other", stats_off=Decimal(1000)),
    ]
    staged_df = stage_table_info(
        frame(spark, LIVE_COLUMNS, rows), GROUPS, "live", now=at(2.5)
    )
    assert_same_rows(
        staged_df.select("table_name", "table_rows_estimate", "last_analyzed_at"),
        [("a", 3, at(2.5))],
    )
    assert len(staged_df.collect()) == 1


@pytest.mark.parametrize(
    ("groups", "mode", "batch_id", "message"),
    [
        (GROUPS, "replay", None, "batch id"),
        (GROUPS, "replay", " ", "batch id"),
        ({"production": []}, "live", None, "allow-list"),
        (GROUPS, "dev", None, "mode"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, groups, mode, batch_id, message):
    with pytest.raises(ValueError, match=message):
        stage_table_info(make_log_df(spark, []), groups, mode, batch_id)


def test_names_sort_by_code_point_with_nulls_last(spark):
    names = ["B", "a", "～", "\U0001f4e6", None]
    sorted_df = order_by_name(make_log_df(spark, map(named, reversed(names))))
    assert [row.table_name for row in sorted_df.collect()] == names
