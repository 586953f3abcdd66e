"""Tests for Bloom filter pruning, which avoids shuffling non-matching rows."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tablewatch.functions.identity import key_hash
from tablewatch.operators import skew
from tablewatch.reports.quality import find_duplicate_observations
from tests.builders import make_log_df, observation
from tests.compare import assert_same_rows
from tests.effort import run_in_job_group, get_shuffle_metrics


@pytest.mark.parametrize(
    ("blocks", "most_others"), [(0, 19_000), (50, 190), (500_000, 0)]
)
def test_bloom_filter_keeps_all_matches_with_bounded_false_positives(
    spark, configure, blocks, most_others
):
    configure(skew.MAX_BROADCAST_ROWS_CONF, blocks)
    df = spark.range(20_000).withColumn("key", F.nullif("id", F.lit(0)))
    hashes_df = df.filter("id < 1000").select(key_hash(["key"]).alias("hash"))
    matched_ids = sorted(
        row.id
        for row in skew.apply_bloom_filter(
            df, ["key"], hashes_df.union(hashes_df)
        ).collect()
    )
    assert (
        matched_ids[:1000] == list(range(1000))
        and len(matched_ids) <= 1000 + most_others
    )


def test_duplicates_above_broadcast_limit_do_not_shuffle_entire_log(spark, configure):
    configure(skew.MAX_BROADCAST_ROWS_CONF, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        observation(f"t{i}", 1, sortkey1=Random(i).randbytes(125).hex())
        for i in range(5000)
    ]
    log_df = make_log_df(spark, rows + rows[:100])

    def check_duplicates():
        duplicates_df = find_duplicate_observations(log_df).select(
            "table_name", "copies", "variants"
        )
        assert_same_rows(duplicates_df, [(f"t{i}", 2, 1) for i in range(100)])

    assert (
        get_shuffle_metrics(spark, run_in_job_group(spark, check_duplicates)).size
        < 250 * len(rows) / 3
    )
