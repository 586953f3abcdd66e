"""Tests for work table cleanup, recovery from lost shuffle output, and executor-side dependencies."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from tablewatch.llm.exact_dedup import drop_exact_duplicates
from tablewatch.llm.jaccard_join import find_near_duplicates
from tablewatch.llm.kernels import (
    anchors,
    bundles,
    channel,
    chunks,
    forest,
    languages,
    sequences,
    stems,
    suffixes,
)
from tablewatch.llm.work import work_tables
from tablewatch.workspace import get_shared_dir
from tests.llm.samples import documents, generate_text


def test_work_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), work_tables(spark) as materialize:
        work_dir = Path(
            urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        ).parents[1]
        assert work_dir.exists()
        raise ZeroDivisionError
    assert work_dir.parent.exists() and not work_dir.exists()


def test_similarity_join_cleans_up_work_tables(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.rglob("tablewatch-*"))
    clusters_df = find_near_duplicates(
        documents(spark, [(i, f"{generate_text('same', 100)} {i}") for i in range(3)])
    )
    assert set(shared_dir.rglob("tablewatch-*")) == paths_before
    assert [row.class_id for row in clusters_df.collect()] == [0, 0, 0]


def test_result_is_recoverable_after_shuffle_output_loss(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(i, str(i % 3)) for i in range(9)])
    ).select("doc_id")
    spark_env = spark.sparkContext._jsc.env()
    for _ in range(2):
        assert sorted(row.doc_id for row in deduped_df.collect()) == [6, 7, 8]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_kernels_unpickle_without_tablewatch_installed(tmp_path):
    modules = [
        anchors,
        bundles,
        channel,
        chunks,
        forest,
        languages,
        sequences,
        stems,
        suffixes,
    ]
    script = "import pickle, sys; sys.modules['tablewatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(modules),
        cwd=tmp_path,
        check=True,
    )
