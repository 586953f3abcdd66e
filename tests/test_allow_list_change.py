"""Tests for the read cost of changing a store's allow-list."""

from tablewatch.plans.upkeep import change_allow_list
from tablewatch.schemas import NAME_COLUMNS
from tablewatch.sources.history_table import read_history, write_history
from tests.builders import (
    GROUPS,
    at,
    make_history_df,
    make_log_df,
    observation,
    version,
)
from tests.compare import assert_same_rows
from tests.effort import measure_job_metrics


def test_both_replays_skip_versions_of_unlisted_schemas(spark, store):
    retired = [version(f"t{i}", 0, None, schema_name="legacy") for i in range(5000)]
    write_history(make_history_df(spark, retired), store.history, NAME_COLUMNS)
    log = make_log_df(
        spark, [observation("a", 1), observation("b", 1, schema_name="scratch")]
    )
    metrics = measure_job_metrics(
        spark,
        lambda: change_allow_list(
            log, store, GROUPS, {**GROUPS, "added": ["scratch"]}, at(9)
        ),
    )
    version_counts = (
        read_history(spark, store.history).groupBy("schema_name", "valid_to").count()
    )
    assert_same_rows(
        version_counts,
        [("legacy", at(9), 5000), ("sales", None, 1), ("scratch", None, 1)],
    )
    # The history write scans the retired versions three times: for range bounds, output rows and closed keys.
    assert metrics.rows_read // len(retired) == 3
