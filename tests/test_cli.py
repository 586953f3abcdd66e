"""Tests for CLI commands run in sequence against one store."""

import json

from tablewatch.cli import main
from tablewatch.reports.audit import (
    find_current_history_mismatches,
    find_integrity_violations,
)
from tablewatch.schemas import LIVE_COLUMNS, NAME_COLUMNS
from tests.builders import GROUPS, frame, make_log_df, named, observation


def test_manifest_limits_profiled_tables(spark, store, sample_dir, tmp_path):
    specs_path, files_path = (
        f"{sample_dir}/{name}.parquet" for name in ("table_specs", "data_files")
    )
    name_parts = spark.read.parquet(specs_path).select(*NAME_COLUMNS).first()
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps([dict(zip(("database", "schema", "table"), name_parts))] * 2)
    )
    store_args = ["--store", store.root, "--namespace", store.namespace]
    main(
        [
            "profile",
            *store_args,
            "--specs",
            specs_path,
            "--files",
            files_path,
            "--manifest",
            str(manifest),
        ]
    )
    assert spark.table(store.log.qualified_name).select(*NAME_COLUMNS).collect() == [
        name_parts
    ]


def test_accepts_views_with_warehouse_column_names(spark, store, tmp_path):
    column_mapping = {
        "database_name": "database",
        "schema_name": "schema",
        "table_name": "table",
        "size_mb": "size",
    }
    column_mapping["empty_blocks"] = "empty"
    log_view = f"{store.namespace}_log"
    live_view = f"{store.namespace}_live"
    make_log_df(spark, [observation("a", 1, size_mb=5)]).withColumnsRenamed(
        column_mapping
    ).createTempView(log_view)
    frame(spark, LIVE_COLUMNS, [named("a", size_mb=6)]).withColumnsRenamed(
        column_mapping
    ).createTempView(live_view)
    (tmp_path / "schemas.json").write_text(json.dumps(GROUPS))
    common_args = [
        "--store",
        store.root,
        "--namespace",
        store.namespace,
        "--allow-list",
        str(tmp_path / "schemas.json"),
    ]
    main(["catch-up", *common_args, "--log", log_view])
    main(["refresh", *common_args, "--live", live_view])
    assert sorted(
        row.table_size_mb for row in spark.table(store.history.qualified_name).collect()
    ) == [5, 6]
