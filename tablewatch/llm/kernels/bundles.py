"""Read and write bundles: files of WARC 1.1 records in the Zstandard seekable format."""

import itertools
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs

# Seek table layout, from the Zstandard seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"

# Columns stored as WARC record headers. The last two are extension fields.
_WARC_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
    "refers_to_page": "Refers-To-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    [(name, pa.int64() if "page" in name else pa.string()) for name in _WARC_HEADERS]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
INDEX_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("page_id", pa.int64()), ("bundle", pa.string())]
    + [(name, pa.int64()) for name in ("frame", "offset", "length")]
)


def encode_record(record: dict) -> bytes:
    """Serialize a WARC record: a response with its payload, or a revisit with HTTP headers only."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), record["url"])
    headers = {
        _WARC_HEADERS[name]: value
        for name, value in (record | {"url": url}).items()
        if name in _WARC_HEADERS
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        record["payload"] or b""
    )
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def decode_record(encoded: bytes) -> dict:
    """Parse a serialized WARC record. Inverse of ``encode_record``."""
    headers, body = _split_headers(encoded)
    if (
        not encoded.startswith(b"WARC/1.")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("the index does not point at a whole WARC record")
    http_headers, payload = _split_headers(body[:-4])
    record = {name: headers.get(header) for name, header in _WARC_HEADERS.items()}
    record |= {
        name: int(record[name])
        for name in ("page_id", "refers_to_page")
        if record[name] is not None
    }
    is_response = record["record_type"] == "response"
    return record | {
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload": payload if is_response else None,
    }


def write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    frame_bytes: int,
    bundle_frames: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records, buffering one frame at a time, and yield their index rows.

    Each bundle is written to a hidden temporary file and then renamed to its content hash. Task retries are therefore
    idempotent, and partially written files are never visible.
    """
    file_system, path = _resolve_filesystem(folder)
    compressor = zstandard.ZstdCompressor(level=level)
    frames = _iter_frames(batches, frame_bytes)
    for first_frame in frames:
        file_system.create_dir(path)
        temp_path, seek_table, index = f"{path}/.{uuid.uuid4().hex}", b"", []
        hasher = xxhash.xxh3_128()
        frames_to_write = itertools.chain(
            [first_frame], itertools.islice(frames, bundle_frames - 1)
        )
        with file_system.open_output_stream(temp_path, compression=None) as out:
            for frame_idx, (frame, entries) in enumerate(frames_to_write):
                compressed = compressor.compress(frame)
                out.write(compressed)
                hasher.update(compressed)
                seek_table += struct.pack(
                    _ENTRY, len(compressed), len(frame), _checksum(frame)
                )
                index += [entry | {"frame": frame_idx} for entry in entries]
            seek_table += struct.pack(
                _FOOTER, frame_idx + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
            )
            out.write(
                struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
            )
        name = f"{hasher.hexdigest()}.warc.zst"
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"bundle": name} for entry in index], INDEX_SCHEMA
        )


def read_bundles(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the records for index rows sorted by bundle and frame. Only the referenced frames are read."""
    file_system, path = _resolve_filesystem(folder)
    decompressor = zstandard.ZstdDecompressor()
    for name, bundle_entries in itertools.groupby(
        _iter_rows(batches), lambda entry: entry["bundle"]
    ):
        with file_system.open_input_file(f"{path}/{name}") as bundle:
            seek_table = _read_seek_table(bundle)
            for frame_idx, entries in itertools.groupby(
                bundle_entries, lambda entry: entry["frame"]
            ):
                start, size, checksum = seek_table[frame_idx]
                frame = decompressor.decompress(bundle.read_at(size, start))
                if _checksum(frame) != checksum:
                    raise ValueError(f"frame {frame_idx} of {name} is damaged")
                records = [
                    decode_record(frame[e["offset"] : e["offset"] + e["length"]])
                    for e in entries
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _iter_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    frame, entries = bytearray(), []
    for record in _iter_rows(batches):
        encoded = encode_record(record)
        location = {"offset": len(frame), "length": len(encoded)}
        entries.append(
            {"record_id": record["record_id"], "page_id": record["page_id"], **location}
        )
        frame += encoded
        if len(frame) >= frame_bytes:
            yield frame, entries
            frame, entries = bytearray(), []
    if entries:
        yield frame, entries


def _read_seek_table(bundle: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Return each frame's file offset, compressed size and checksum."""
    footer_start = bundle.size() - struct.calcsize(_FOOTER)
    num_frames, flags, magic = struct.unpack(
        _FOOTER, bundle.read_at(struct.calcsize(_FOOTER), footer_start)
    )
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
        raise ValueError("the bundle does not end with a seek table")
    table_size = num_frames * struct.calcsize(_ENTRY)
    sizes, _, checksums = zip(
        *struct.iter_unpack(
            _ENTRY, bundle.read_at(table_size, footer_start - table_size)
        )
    )
    return list(zip(itertools.accumulate(sizes, initial=0), sizes, checksums))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _checksum(frame: bytes) -> int:
    return xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path (not percent-encoded, ``s3a`` scheme for S3) to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))
