"""Test the query plan properties that scalability depends on."""

import re
import shutil
import uuid
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import functions as F

from tablewatch.functions.times import time_literal
from tablewatch.operators.batches import compute_batch_watermarks, filter_pending_rows
from tablewatch.operators.history import get_open_versions
from tablewatch.operators.keyed import sort_by
from tablewatch.operators.replay import replay_batches
from tablewatch.operators.running import with_row_number
from tablewatch.operators.series import SLICE_ID, slice_series
from tablewatch.operators.skew import (
    MIN_HOT_ROWS_CONF,
    HotKeys,
    find_hot_keys,
    lookup_join,
)
from tablewatch.operators.staging import stage_table_info
from tablewatch.plans.refresh import snapshot
from tablewatch.plans.replay import apply_batches, catch_up, read_pending_log
from tablewatch.profiling.batch import (
    TableSpec,
    collect_table_stats,
    profile_registered_tables,
)
from tablewatch.queries.inputs import load
from tablewatch.reports.storage import find_largest_tables
from tablewatch.schemas import FILE_COLUMNS, NAME_COLUMNS, SPEC_COLUMNS
from tablewatch.sources.history_table import extend_history, read_history, write_history
from tablewatch.sources.log_table import append_observations, scan_log
from tests.builders import (
    GROUPS,
    at,
    frame,
    make_history_df,
    make_log_df,
    observation,
    version,
)
from tests.compare import assert_same_rows
from tests.effort import measure_job_metrics


def get_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df):
    """Execute a shuffle-free query and return the total number of rows output by its file scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def max_partition_share(df, partition_expr):
    sizes = [
        row["count"]
        for row in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame where a third of the rows have a null key and the rest have unique keys."""
    return spark.range(9000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )


def test_hot_keys_must_exceed_both_thresholds(spark, configure):
    df = make_skewed_df(spark)
    assert not find_hot_keys(df, ["key"]).hashes
    configure(MIN_HOT_ROWS_CONF, 0)
    assert df.filter(find_hot_keys(df, ["key"]).is_hot).count() == 3000


def test_slice_series_balances_bursts_and_duplicate_timestamps(spark):
    df = spark.range(8000).select(F.lit("hot").alias("key"), "id")
    hot_keys = HotKeys(row_count=8000, slices=16)
    burst_df = df.withColumn(
        "time", F.when(F.col("id") < 10, -F.col("id") * 10**12).otherwise(F.col("id"))
    )
    assert (
        max_partition_share(
            slice_series(burst_df, ["key"], "time", hot_keys), F.col(SLICE_ID)
        )
        < 0.1
    )
    duplicates_df = df.withColumn("time", F.greatest("id", F.lit(4000)))
    assert (
        max_partition_share(
            slice_series(duplicates_df, ["key"], "time", hot_keys), F.col(SLICE_ID)
        )
        < 0.2
    )


def test_lookup_join_avoids_partition_skew_on_hot_keys(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_skewed_df(spark)
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.count("*").alias("rows")), ["key"], "inner"
    )
    assert joined_df.count() == 9000
    assert max_partition_share(joined_df, F.spark_partition_id()) < 0.15


def test_sort_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sorted_df = sort_by(make_skewed_df(spark).drop("id"), ["key"])
    assert max_partition_share(sorted_df, F.spark_partition_id()) < 0.25


def test_replay_job_count_is_independent_of_batch_count(spark, configure):
    # Disable adaptive execution so that the job count depends only on the query plans.
    configure("spark.sql.adaptive.enabled", False)

    def count_jobs(num_batches):
        log_df = make_log_df(
            spark, [observation("a", hour, size_mb=hour) for hour in range(num_batches)]
        )
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counting jobs")
        assert replay_batches(log_df, None, None, GROUPS).history.count() == num_batches
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(3000) == count_jobs(30)


def test_watermark_lookup_omits_regular_batches(spark):
    rows = [observation("a", hour) for hour in range(500)] + [
        observation("b", 7, observed_at=at(8))
    ]
    assert {
        row.batch_id
        for row in compute_batch_watermarks(make_log_df(spark, rows), GROUPS).collect()
    } == {7, 8}


def test_staging_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_plan(
        stage_table_info(
            load(spark, sample_dir, "stats_log"), GROUPS, "replay", batch_id="7"
        )
    )
    pushed_filters, read_schema = (
        re.search(rf"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(batch_id,7)" in pushed_filters and "In(schema_name" in pushed_filters
    )
    assert "risk_event" not in read_schema


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_plan(find_largest_tables(load(spark, sample_dir, "stats_live"))),
    )


def test_catch_up_prunes_partitions_before_watermark(spark, store):
    for day in range(3):
        append_observations(
            make_log_df(
                spark, [observation("a", 24 * day + hour) for hour in range(10)]
            ),
            store.log,
        )
    pending_df = filter_pending_rows(scan_log(spark, store.log), time_literal(at(50)))
    assert (pending_df.count(), count_scanned_rows(pending_df)) == (7, 10)


def test_catch_up_does_not_list_old_loads_or_read_old_partitions(spark, store):
    for hours in ([0], [24, 48]):
        append_observations(
            make_log_df(
                spark, [observation("a", hour, size_mb=hour) for hour in hours]
            ),
            store.log,
        )
    catch_up(read_pending_log(spark, store), store, GROUPS)
    append_observations(
        make_log_df(spark, [observation("a", 49, size_mb=49)]), store.log
    )
    for hour in (0, 24):
        (old_file,) = Path(store.log.folder).rglob(
            f"observed_day={at(hour).date()}/*.parquet"
        )
        old_file.write_text("made unreadable for the test")
    assert len(read_pending_log(spark, store).inputFiles()) == 3
    assert catch_up(read_pending_log(spark, store), store, GROUPS).history.count() == 4


def test_append_task_count_is_independent_of_load_count(spark, store):
    log_df = make_log_df(spark, [observation("a", 1)])
    append_observations(log_df, store.log, "first")
    baseline = measure_job_metrics(
        spark, lambda: append_observations(log_df, store.log, "second")
    )
    (first_load_dir,) = Path(store.log.folder).glob("*/last_day=*/load=first")
    for load_id in range(998):
        shutil.copytree(first_load_dir, first_load_dir.with_name(f"load={load_id}"))
    assert (
        measure_job_metrics(
            spark, lambda: append_observations(log_df, store.log, "last")
        )
        == baseline
    )


def test_open_versions_are_read_only_from_latest_run(spark, store):
    closed_versions = [version("a", hour, hour + 1) for hour in range(20)]
    write_history(
        make_history_df(spark, [*closed_versions, version("a", 20, None)]),
        store.history,
        NAME_COLUMNS,
    )
    extend_history(
        make_history_df(spark, [version("a", 20, 21), version("a", 21, None)]),
        store.history,
        NAME_COLUMNS,
    )
    assert (
        count_scanned_rows(get_open_versions(read_history(spark, store.history))) == 1
    )


def test_rows_read_by_apply_batches_and_snapshot_are_independent_of_run_count(
    spark, store
):
    def apply_batch(hour):
        apply_batches(
            make_log_df(
                spark, [observation(name, hour, size_mb=hour) for name in "abc"]
            ),
            store,
            GROUPS,
        )

    def measure_rows_read(hour):
        actions = (
            lambda: apply_batch(hour),
            lambda: snapshot(spark, store, at(hour + 0.5)),
        )
        return [measure_job_metrics(spark, action).rows_read for action in actions]

    apply_batch(1)
    baseline = measure_rows_read(2)
    (run_dir,) = Path(store.history.folder).glob("*/stored_run=1")
    for run_number in range(3, 31):
        shutil.copytree(run_dir, run_dir.with_name(f"stored_run={run_number}"))
    assert measure_rows_read(3) == baseline
    history_df = read_history(spark, store.history)
    assert count_scanned_rows(history_df) == history_df.count()


def test_replay_with_hot_key_scans_log_at_most_four_times(spark, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)
    rows = [observation("hot", hour, size_mb=hour) for hour in range(60)] + [
        observation("cold", 0)
    ]

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log_df = make_log_df(spark, rows)
    assert (
        replay_batches(
            log_df.mapInArrow(track_rows_read, log_df.schema), None, None, GROUPS
        ).history.count()
        == 61
    )
    assert rows_read.value <= 4 * len(rows)


def test_profiler_scans_table_and_file_listing_twice_each(spark, tmp_path):
    table_path = str(tmp_path / "table")
    listing_path = str(tmp_path / "listing")
    row_count = 10_000
    spark.range(row_count).withColumn("name", F.lit("x")).write.parquet(table_path)
    spec = TableSpec("lake", "raw", "numbers", table_path, ["id"], "id", "id < 5")
    assert (
        measure_job_metrics(
            spark, lambda: collect_table_stats(spark, [spec]).collect()
        ).rows_read
        // row_count
        == 2
    )

    frame(
        spark,
        FILE_COLUMNS,
        [{"spec_id": 1, "chunks": [{"column_name": "id"}]}] * row_count,
    ).write.parquet(listing_path)
    specs_df = frame(spark, SPEC_COLUMNS, [{"spec_id": 1}])
    files_df = spark.read.parquet(listing_path)
    assert (
        measure_job_metrics(
            spark, lambda: profile_registered_tables(specs_df, files_df).collect()
        ).rows_read
        // row_count
        == 2
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_large):
    numbered_df = with_row_number(
        make_skewed_df(spark).repartition(5), [], ["id"], "place"
    ).select("id", "place")
    expected = [(i, i + 1) for i in range(9000)]
    assert_same_rows(numbered_df, expected)
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, expected)
