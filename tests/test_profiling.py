"""Test profiles that depend on physical file layout against PyArrow reads of the same files."""

import math
import zlib
from collections import Counter
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewatch.plans.profile import (
    log_registered_table_stats,
    track_growth,
    track_listed_tables,
)
from tablewatch.plans.refresh import refresh
from tablewatch.profiling.batch import TableSpec, collect_table_stats
from tablewatch.profiling.stored_order import (
    profile_sort_benefit,
    profile_stored_order,
    profile_unsorted,
)
from tablewatch.queries import identity, profiles
from tablewatch.queries.ingest_sql import MANIFEST_ENTRIES
from tablewatch.queries.inputs import load
from tablewatch.queries.profiles_sql import REGISTERED_TABLE_PROFILES
from tablewatch.schemas import (
    FILE_COLUMNS,
    LIVE_COLUMNS,
    LOG_COLUMNS,
    NAME_COLUMNS,
    SPEC_COLUMNS,
)
from tablewatch.sources.files import list_files, read_footers
from tablewatch.sources.tables import read_table
from tests.builders import GROUPS, at, frame, named
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, configure):
    """Return each data directory, using small splits and Arrow batches for the edge-case dataset."""
    if request.param == "awkward_dir":
        configure("spark.sql.files.maxPartitionBytes", 4096)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return request.getfixturevalue(request.param)


def list_table_files(data_dir, table):
    path = Path(data_dir, f"{table}.parquet")
    return sorted(path.glob("*.parquet")) if path.is_dir() else [path]


def read_keys_by_file(data_dir, table, column):
    return [
        pq.read_table(file)[column].cast(pa.int64()).to_pylist()
        for file in list_table_files(data_dir, table)
    ]


def ratio(numerator, denominator, precision="0.01"):
    return (
        (Decimal(numerator) / denominator).quantize(Decimal(precision), ROUND_HALF_UP)
        if denominator
        else None
    )


def compute_unsorted_stats(data_dir, table):
    keys_by_file = read_keys_by_file(data_dir, table, profiles.SORT_KEYS[table])
    row_count = sum(map(len, keys_by_file))
    unsorted_count = sum(
        None not in pair and pair[1] < pair[0]
        for keys in keys_by_file
        for pair in pairwise(keys)
    )
    return row_count, unsorted_count, ratio(100 * unsorted_count, row_count)


def test_unsorted_rows(spark, data_dir):
    expected = [
        (table, *compute_unsorted_stats(data_dir, table))
        for table in profiles.SORT_KEYS
    ]
    assert_same_rows(profiles.profile_unsorted(spark, data_dir), expected)


def test_sort_benefit(spark, data_dir):
    def key_range(keys):
        non_null_keys = [key for key in keys if key is not None]
        return max(non_null_keys, default=0) - min(non_null_keys, default=0)

    expected = []
    for table, column in profiles.SORT_KEYS.items():
        zones = [
            zone
            for keys in read_keys_by_file(data_dir, table, column)
            for zone in batched(keys, 1000)
        ]
        zone_range_sum = sum(map(key_range, zones))
        table_range = key_range(key for zone in zones for key in zone)
        expected.append(
            (
                table,
                len(zones),
                ratio(100 * max(zone_range_sum - table_range, 0), zone_range_sum) or 0,
            )
        )
    assert_same_rows(profiles.profile_sort_benefit(spark, data_dir), expected)


def test_footers(spark, data_dir):
    expected = []
    for table in profiles.FOOTER_TABLES:
        footers = [
            pq.read_metadata(file).to_dict()
            for file in list_table_files(data_dir, table)
        ]
        chunks = [
            chunk
            for footer in footers
            for group in footer["row_groups"]
            for chunk in group["columns"]
        ]
        total = sum(chunk["total_compressed_size"] for chunk in chunks)
        for name, codec in {
            (chunk["path_in_schema"], chunk["compression"]) for chunk in chunks
        }:
            column_chunks = [
                chunk
                for chunk in chunks
                if (chunk["path_in_schema"], chunk["compression"]) == (name, codec)
            ]
            compressed, uncompressed = (
                sum(chunk[f"total_{kind}_size"] for chunk in column_chunks)
                for kind in ("compressed", "uncompressed")
            )
            expected.append(
                (
                    table,
                    name,
                    codec.lower(),
                    len(column_chunks),
                    compressed,
                    uncompressed,
                    compressed / total if total else None,
                )
            )
    assert_same_rows(profiles.profile_file_footers(spark, data_dir), expected)


def test_logged_table_statistics(spark, data_dir):
    sizes_mb = {
        table: math.ceil(
            sum(file.stat().st_size for file in list_table_files(data_dir, table))
            / 2**20
        )
        for table in profiles.DIST_KEYS
    }
    expected = []
    for table, dist_key in profiles.DIST_KEYS.items():
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        encoded_strings = [
            value.encode()
            for row in rows
            for value in row.values()
            if isinstance(value, str)
        ]
        max_varchar = max(map(len, encoded_strings), default=0)
        bucket_counts = Counter((row[dist_key] or 0) % 8 for row in rows).values()
        metadata = ("lake", "shared", table, datetime(2025, 5, 1), 1746057600)
        storage = (
            len(rows),
            sizes_mb[table],
            ratio(100 * sizes_mb[table], sum(sizes_mb.values()), "0.0001"),
            max_varchar,
        )
        skew = ratio(max(bucket_counts, default=0), min(bucket_counts, default=0))
        layout = (f"KEY({dist_key})", profiles.SORT_KEYS[table], skew)
        expected.append(
            (*metadata, *storage, *layout, compute_unsorted_stats(data_dir, table)[2])
        )
    assert_same_rows(profiles.collect_table_stats(spark, data_dir), expected)


def test_fingerprints(spark, data_dir):
    identity_columns = [*NAME_COLUMNS, "create_time"]
    counts_by_identity = Counter(
        (
            *(row[name] for name in NAME_COLUMNS),
            math.floor(row["create_time"].replace(tzinfo=UTC).timestamp()),
        )
        for row in pq.read_table(
            list_table_files(data_dir, "stats_log"), columns=identity_columns
        )
        .drop_null()
        .to_pylist()
    )
    expected = [
        (*key, zlib.crc32("|".join(map(str, key)).encode()), count)
        for key, count in counts_by_identity.items()
    ]
    assert_same_rows(identity.table_fingerprints(spark, data_dir), expected)


def test_table_stats_cover_all_log_columns(spark, tmp_path):
    path = tmp_path / "plain 100%.parquet"
    columns = {
        "city.name": ["b", "a", "éé", None],
        "tags": [["x"], [], None, ["y" * 500]],
        "gone": [True, None, False, False],
    }
    pq.write_table(pa.table(columns), path, compression="none")
    keyed_spec = TableSpec(
        "lake",
        "raw",
        "keyed",
        str(path),
        ["city.name"],
        "city.name",
        "gone",
        5,
        at(2.5),
    )
    batch_df = collect_table_stats(
        spark,
        [keyed_spec, TableSpec("lake", "raw", "bare", str(path))],
        at(3),
        capacity_mb=8,
    )
    assert batch_df.columns == ["spec_id", *LOG_COLUMNS]
    keyed_row, unkeyed_row = (
        row.asDict() for row in batch_df.orderBy("spec_id").collect()
    )
    data_stats = {
        "tbl_rows": 4,
        "estimated_visible_rows": 3,
        "max_varchar": 4,
        "unsorted": 25,
        "stats_off": 20,
    }
    storage_stats = {
        "encoded": "N",
        "sortkey1_enc": "none",
        "pct_used": Decimal("12.5"),
        "vacuum_sort_benefit": 0,
    }
    assert (
        keyed_row.items()
        >= (
            data_stats
            | storage_stats
            | {"table_id": zlib.crc32(b"lake|raw|keyed|1741487400")}
        ).items()
    )
    assert keyed_row["skew_sortkey1"] > 1
    null_stats = dict.fromkeys(
        ["unsorted", "skew_rows", "sortkey1", "sortkey1_enc", "skew_sortkey1"]
    )
    assert (
        unkeyed_row.items()
        >= (
            null_stats | {"diststyle": "ALL", "sortkey_num": 0, "stats_off": 100}
        ).items()
    )
    assert unkeyed_row["create_time"].replace(tzinfo=UTC).timestamp() == pytest.approx(
        path.stat().st_mtime, abs=1
    )
    assert {
        row.column_name for row in read_footers(list_files(spark, str(path))).collect()
    } == set(columns)


def test_explicit_position_overrides_stored_order(spark):
    rows = [
        ("x", 2, 1.0),
        ("y", 0, 9.0),
        ("x", 0, 5.0),
        ("x", 1, float("nan")),
        ("x", 3, 0.0),
        ("y", 1, 9.0),
    ]
    df = spark.createDataFrame(rows, "part string, place int, key double")
    profile_df = profile_unsorted(df, "key", position=("part", "place"))
    assert_same_rows(profile_df, [(6, 2, Decimal("33.33"))])


def test_registered_table_jobs_write_stats_and_growth_tables(spark, awkward_dir, store):
    specs_df = load(spark, awkward_dir, "table_specs")
    files_df = load(spark, awkward_dir, "data_files")
    batch_df = log_registered_table_stats(specs_df, files_df, store, at(2.5))
    assert_same_rows(read_table(spark, store.log), batch_df.drop("spec_id"))
    assert_same_rows(
        batch_df.select("batch_id", "observed_at").distinct(), [(1741487400, at(2.5))]
    )
    track_growth(specs_df, files_df, store, date(2025, 4, 1), date(2025, 6, 1))
    columns = ["spec_id", "size_mb", "estimated_visible_rows"]
    assert_same_rows(
        read_table(spark, store.table("growth_current")).select(columns),
        batch_df.select(columns),
    )


def test_monitored_manifest_tables_are_profiled_into_open_versions(spark, sample_dir):
    history_df = profiles.profile_manifest_into_history(spark, sample_dir)
    opened_df = history_df.filter(
        "valid_from = TIMESTAMP_NTZ '2025-05-01' AND valid_to IS NULL"
    )
    candidates = connect_duckdb(sample_dir).sql(
        f"""SELECT database_name, schema_name, table_name, size_mb
        FROM ({REGISTERED_TABLE_PROFILES}) SEMI JOIN ({MANIFEST_ENTRIES}) USING (database_name, schema_name, table_name)
        WHERE schema_name IN (SELECT schema_name FROM monitored_schemas)"""
    )
    expected = set(candidates.fetchall())
    assert expected
    assert_same_rows(opened_df.select(*NAME_COLUMNS), {row[:3] for row in expected})
    assert set(opened_df.select(*NAME_COLUMNS, "table_size_mb").collect()) <= expected
    preserved_columns = ["scd_id", "valid_from"]
    assert (
        load(spark, sample_dir, "stored_history")
        .select(preserved_columns)
        .exceptAll(history_df.select(preserved_columns))
        .isEmpty()
    )


def test_profiling_opens_no_version_for_id_mismatch_or_uncollected_stats(spark, store):
    create_times = {"same": at(0), "undated": None, "rebuilt": at(5), "unlisted": at(0)}
    rows = [
        named(name, spec_id=i, sort_keys=["id"], create_time=create_times[name])
        for i, name in enumerate(create_times)
    ]
    specs_df = frame(spark, SPEC_COLUMNS, rows)
    files_df = frame(
        spark,
        FILE_COLUMNS,
        [{"spec_id": i, "file_bytes": 1, "modified_at": at(1)} for i in range(3)],
    )
    collected_stats = {
        "size_mb": 1,
        "pct_used": Decimal("33.3333"),
        "estimated_visible_rows": 0,
        "max_varchar": 0,
    }
    design = {
        "diststyle": "ALL",
        "sortkey1": "id",
        "sortkey_num": 1,
        "create_time": at(0),
    }
    uncollected_stats = {
        "table_id": 77,
        "unsorted": Decimal(12),
        "sortkey1_enc": "lzo",
        "skew_sortkey1": Decimal(2),
    }
    live_df = frame(
        spark,
        LIVE_COLUMNS,
        [
            named(name, **collected_stats, **design, **uncollected_stats)
            for name in create_times
        ],
    )
    refresh(live_df, store, GROUPS, now=at(2))
    history_df = track_listed_tables(
        specs_df, specs_df, files_df, store, GROUPS, now=at(9)
    ).history
    assert history_df.count() == 5
    new_id_df = history_df.filter("table_id != 77").select(
        "table_name", "table_unsorted_percent"
    )
    assert_same_rows(new_id_df, [("rebuilt", None)])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_vacuumed_copy_is_sorted_and_excludes_deleted_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stats = {
        (row.table_name, row.phase): row[3:]
        for row in profiles.vacuum_and_remeasure(spark, data_dir).collect()
    }
    for name in profiles.DIST_KEYS:
        count_sql = f"SELECT count(*), count(*) FILTER (({profiles.SOFT_DELETES[name]}) IS NOT TRUE) FROM {name}"
        [(row_count, visible_count)] = (
            connect_duckdb(data_dir).sql(count_sql).fetchall()
        )
        assert stats[name, "before"][:2] == (row_count, visible_count)
        assert stats[name, "after"] == (
            visible_count,
            visible_count,
            0 if visible_count else None,
        )


@pytest.mark.parametrize("name", ["lineitem", "stats_log"])
def test_single_scan_sort_metrics_match_separate_profiles(
    spark, awkward_dir, as_if_large, name
):
    df = load(spark, awkward_dir, name)
    sort_key = profiles.SORT_KEYS[name]
    expected = (
        *profile_unsorted(df, sort_key).first(),
        profile_sort_benefit(df, sort_key, 10).first().vacuum_sort_benefit,
    )
    assert tuple(profile_stored_order(df, sort_key, zone_rows=10).first()) == expected
