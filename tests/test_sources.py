"""Tests for the Parquet, JDBC, manifest and collector line readers. The malformed JSON is synthetic test data."""

import json
import uuid
from decimal import Decimal

import pytest

from tablewatch.operators.staging import filter_monitored
from tablewatch.plans.ingest import load_lines, load_manifests
from tablewatch.schemas import INBOX_COLUMNS, LOG_COLUMNS, MANIFEST_FILE_COLUMNS
from tablewatch.sources.allow_list import read_allow_list
from tablewatch.sources.inbox import validate_lines
from tablewatch.sources.manifest import parse_manifest_entries, read_manifest
from tablewatch.sources.parquet import MissingColumnError, scan_observations
from tablewatch.sources.tables import read_table
from tests.builders import at, frame, make_log_df, named, observation
from tests.compare import assert_same_rows


def payload(**fields):
    return json.dumps(named("t", **{"observed_at": "2025-03-09 02:30:00.9", **fields}))


def inbox(spark, payloads):
    lines = [
        {"line_id": i, "received_at": at(0), "payload": text}
        for i, text in enumerate(payloads)
    ]
    return frame(spark, INBOX_COLUMNS, lines)


def test_partitioned_log_is_read_by_column_name(spark, tmp_path):
    log_df = make_log_df(spark, [observation("a", 1), observation("b", 2)])
    log_df.selectExpr("1 AS extra", *reversed(log_df.columns)).write.partitionBy(
        "batch_id"
    ).parquet(str(tmp_path / "log"))
    result_df = scan_observations(spark, str(tmp_path / "log"))
    assert result_df.dtypes == log_df.dtypes
    assert_same_rows(result_df, log_df)


def test_read_fails_on_missing_column(spark, tmp_path):
    make_log_df(spark, [observation("a", 1)]).drop("size_mb").write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(MissingColumnError, match="size_mb"):
        scan_observations(spark, str(tmp_path / "log"))


def test_read_manifest_accepts_files_or_tuples(spark, tmp_path):
    identifiers = [
        ("shop", "sales", "café"),
        ("shop", "sales", "café"),
        ("shop", "", None),
    ]
    entries = [
        dict(zip(("database", "schema", "table"), identifier))
        for identifier in identifiers
    ]
    (tmp_path / "tables.json").write_text(json.dumps(entries, indent=2))
    expected = [
        (position, *identifier)
        for position, identifier in enumerate(identifiers, start=1)
    ]
    assert_same_rows(read_manifest(spark, str(tmp_path)).drop("manifest_id"), expected)
    assert_same_rows(read_manifest(spark, identifiers).drop("manifest_id"), expected)


def test_load_manifests_allows_duplicate_keys_and_skips_double_encoded_json(
    spark, store
):
    entry = '{"database": "shop", "schema": "sales", "table": "old", "table": "new"}'
    json_texts = [
        f"[7, {entry}, null]",
        json.dumps([entry]),
        json.dumps(f"[{entry}]"),
        f"[{entry}] x",
        entry,
    ]
    files = [{"manifest_id": i, "json_text": text} for i, text in enumerate(json_texts)]
    entries_df = load_manifests(frame(spark, MANIFEST_FILE_COLUMNS, files), store)
    assert_same_rows(entries_df, [(0, 2, "shop", "sales", "new")])


def test_unreadable_manifests_are_reported(spark, store, caplog):
    json_texts = ["[]", None, "{}", "[] []", "[],[]", "[{'database': 'shop'}]"]
    files = [{"manifest_id": i, "json_text": text} for i, text in enumerate(json_texts)]
    assert load_manifests(frame(spark, MANIFEST_FILE_COLUMNS, files), store).isEmpty()
    report_df = read_table(spark, store.table("unreadable_manifests")).drop("file_name")
    assert_same_rows(
        report_df, [(1, "no_text")] + [(i, "not_a_json_array") for i in range(2, 6)]
    )
    assert "5 manifests could not be read" in caplog.text


def test_validate_lines_assigns_rejection_reasons(spark):
    malformed = [None, "", "null", f"[{payload()}]", payload()[:-1]]
    malformed += [payload().replace('"', "'"), payload(size_mb=float("nan"))]
    malformed += [payload() + suffix for suffix in (" x", "]", "}", "," + payload())]
    expected = dict.fromkeys(malformed, "not_a_json_object") | {
        payload(size_mb="12"): "bad_value: size_mb",
        payload(size_mb=True, encoded=["Y"]): "bad_value: encoded, size_mb",
        payload(size_mb=2**63): "bad_value: size_mb",
        payload(size_mb=1e300): "bad_value: size_mb",
        payload(max_varchar=2**31): "bad_value: max_varchar",
        payload(unsorted=999.995): "bad_value: unsorted",
        payload(table_name=7): "bad_value: table_name",
        payload(encoded="Y" * 16): "bad_value: encoded",
        payload(create_time="2025-02-29 00:00:00"): "bad_value: create_time",
        payload(observed_at=1741487400): "bad_value: observed_at",
        payload(table_name=""): "incomplete_name",
        payload().replace("table_name", "TABLE_NAME"): "incomplete_name",
        payload(observed_at=None): "no_time",
        payload(
            table_name=" ",
            encoded="\U0001f4e6" * 15,
            size_mb=2**63 - 1,
            unknown={"a": [1]},
        ): None,
        payload(size_mb=1).replace("{", '{"size_mb": "n/a", '): None,
        f" {payload(_seal='text')}\n": None,
    }
    assert (
        dict(
            validate_lines(inbox(spark, expected)).select("payload", "reason").collect()
        )
        == expected
    )


def test_payload_numbers_are_rounded_to_column_scale(spark):
    validated_df = validate_lines(
        inbox(
            spark, [payload(size_mb=-2.5, pct_used=5e-05, unsorted=1.005, stats_off=7)]
        )
    )
    result_df = validated_df.select(
        "size_mb", "pct_used", "unsorted", "stats_off", "batch_id"
    )
    assert_same_rows(
        result_df, [(-3, Decimal("0.0001"), Decimal("1.01"), 7, 1741487400)]
    )


def test_each_line_is_loaded_or_rejected_once_per_load_id(spark, store):
    lines_df = inbox(spark, [payload(), payload(), "{"])
    for _ in range(2):
        load_lines(lines_df, store, load_id="monday")
    log_df = spark.table(store.log.qualified_name)
    assert (log_df.columns, log_df.count()) == (list(LOG_COLUMNS), 2)
    assert_same_rows(
        read_table(spark, store.rejects), [(2, at(0), "{", "not_a_json_object")]
    )
    load_lines(lines_df, store, load_id="tuesday")
    assert spark.table(store.log.qualified_name).count() == 4


def test_double_encoded_entry_parses_as_null_alongside_duplicate_keys(spark):
    encoded_entry = json.dumps(
        json.dumps({"database": "x", "schema": "y", "table": "z"})
    )
    valid_entry = r'{"database": "d\"", "schema": "s", "table": "t", "n": 1, "n": 2}'
    text = (
        f"[{valid_entry}, {encoded_entry}, {encoded_entry.replace(r'\"', r'\u0022')}]"
    )
    result_df = parse_manifest_entries(
        spark.createDataFrame([(1, text)], "manifest_id long, json_text string")
    )
    assert_same_rows(
        result_df.drop("manifest_id"),
        [(1, 'd"', "s", "t"), (2, None, None, None), (3, None, None, None)],
    )


@pytest.mark.parametrize("max_inlined", [1, 100])
def test_schema_with_null_group_is_monitored_regardless_of_inline_limit(
    spark, tmp_path, max_inlined
):
    entries = [("one", "a"), ("one", "b"), (None, "c"), ("one", None)]
    spark.createDataFrame(
        entries, "group_name string, schema_name string"
    ).write.parquet(str(tmp_path / "list"))
    df = spark.createDataFrame(
        [(name,) for name in ("a", "c", "d", None)], "schema_name string"
    )
    monitored_df = filter_monitored(
        df, read_allow_list(spark, str(tmp_path / "list"), max_inlined)
    )
    assert_same_rows(monitored_df, [("a",), ("c",)])
