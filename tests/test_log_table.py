"""Tests for bulk loading the log table."""

from pyspark.sql import functions as F

from tablewatch.sources.log_table import append_observations, scan_log
from tests.builders import make_log_df, observation

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def test_bulk_load_is_sorted_within_small_partitions(spark, store, configure, tmp_path):
    # With an open cost of 8 MB per file, Spark would otherwise pack all twelve files into one partition.
    configure("spark.sql.files.openCostInBytes", 8 << 20)
    configure("spark.sql.files.minPartitionNum", 1)
    batches = spark.range(120, numPartitions=12).select(
        (-F.col("id")).alias("batch_id")
    )
    template_df = make_log_df(spark, [observation("a", 1)]).drop("batch_id")
    batches.crossJoin(F.broadcast(template_df)).write.parquet(
        source_path := str(tmp_path / "source")
    )
    original_split_size = spark.conf.get(SPLIT_SETTING)
    append_observations(spark.read.parquet(source_path), store.log)
    assert spark.conf.get(SPLIT_SETTING) == original_split_size
    log = scan_log(spark, store.log).withColumn("file", F.input_file_name())
    batch_ids_per_file = [
        ids for _, ids in log.groupBy("file").agg(F.collect_list("batch_id")).collect()
    ]
    assert sorted(batch_id for ids in batch_ids_per_file for batch_id in ids) == list(
        range(-119, 1)
    )
    assert all(len(ids) <= 20 and ids == sorted(ids) for ids in batch_ids_per_file)
