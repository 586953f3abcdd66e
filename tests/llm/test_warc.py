"""Tests for WARC archives: lossless round trips, the file format and random access to records."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tablewatch.llm.warc import read_archive, read_index, write_archive
from tests.llm.samples import sort_rows, generate_text, with_clashing_columns

# The URLs and the page that mimics a WARC record are synthetic test data.
PAGES = [
    *(
        (i, f"https://example.org/{i}", f"<p>{generate_text(i % 25, 50, 'de')}</p>")
        for i in range(40)
    ),
    (50, None, None),
    (51, "", ""),
    (
        52,
        "https://example.org/a b\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (53, "https://example.org/long", generate_text("long", 200_000)),
    *[(54, "https://example.org/é", "repeated")] * 3,
    (None, "https://example.org/", "repeated"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "crawl's 100% é"
    pages_df = with_clashing_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    write_archive(pages_df, str(archive_dir), frame_bytes=2000, bundle_frames=4)
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if payload in first_id_by_payload
            else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
        first_id_by_payload.setdefault(payload, page_id)
    records = {
        row.record_id: row for row in read_archive(spark, str(archive)).collect()
    }
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page",
        "payload",
    )
    assert sort_rows(
        [row[name] for name in columns] for row in records.values()
    ) == sort_rows(expected)
    for row in records.values():
        original = records[row.refers_to or row.record_id]
        assert (original.record_type, original.payload_digest) == (
            "response",
            row.payload_digest,
        )
    assert {"about:blank", "https://example.org/a%20b%0D%0AWARC-Type:%20fake"} < {
        row.url for row in records.values()
    }


def test_bundle_is_valid_zstandard_with_seek_table(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert {row.bundle for row in index} == {
        path.name for path in (archive / "bundles").iterdir()
    }
    assert max(row.frame for row in index) == 3 and any(row.offset for row in index)
    for row in index:
        bundle = (archive / "bundles" / row.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", bundle[-9:])
        compressed_sizes, decompressed_sizes, _ = zip(
            *struct.iter_unpack("<III", bundle[-9 - 12 * num_frames : -9])
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(bundle), read_across_frames=True)
            .read()
        )
        assert (
            magic,
            sum(compressed_sizes) + 17 + 12 * num_frames,
            sum(decompressed_sizes),
        ) == (0x8F92EAB1, len(bundle), len(decompressed))
        record = decompressed[sum(decompressed_sizes[: row.frame]) + row.offset :][
            : row.length
        ]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {row.record_id}\r\n".encode() in record
        )


def test_index_lookup_reads_only_the_requested_frame(spark, tmp_path):
    pages_df = spark.createDataFrame(PAGES[:9], "page_id long, url string, html string")
    write_archive(pages_df, str(tmp_path), frame_bytes=1)
    filtered_index_df = read_index(spark, str(tmp_path)).filter("frame = 2")
    # Deliberately corrupt the first frame so that any attempt to read it fails.
    for bundle_path in (tmp_path / "bundles").iterdir():
        bundle_path.write_bytes(bytes(20) + bundle_path.read_bytes()[20:])
    (record,) = read_archive(spark, str(tmp_path), filtered_index_df).collect()
    assert record.payload.decode() == PAGES[record.page_id][2]
    with pytest.raises(PythonException):
        read_archive(spark, str(tmp_path)).collect()
