"""Archive web pages as WARC records in seekable Zstandard bundles.

An archive is a directory. Each file in ``bundles/`` is a series of independently compressed frames of whole records,
followed by a seek table; any Zstandard tool decompresses it into a plain WARC file. The Parquet table ``index/`` maps
each record ID to its bundle, frame and offset within the frame. Executors open the bundles through
``pyarrow.fs``, so the directory must be on shared storage accessible to both PyArrow and Spark.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewatch.functions.times import resolve_run_time
from tablewatch.llm.corpus import collapse_duplicates, expand_duplicates
from tablewatch.llm.kernels.bundles import (
    INDEX_SCHEMA,
    RECORD_SCHEMA,
    read_bundles,
    write_bundles,
)
from tablewatch.llm.work import MaterializeFn, get_shuffle_partitions, work_tables
from tablewatch.sources.storage import qualify_path

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_FRAMES_PER_READ = 32


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_frames: int = 1024,
    compression_level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive.

    Pages are deduplicated by payload. The one with the smallest ID (nulls last, ties broken by URL) is the
    ``response``; all others, including its exact duplicates, are ``revisit`` records that refer to it and store no
    payload. Null HTML becomes an empty payload. A null or empty URL is stored as ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. A frame is closed once it reaches ``frame_bytes``, so a long
    record is never split. The index is committed last and determines which bundles belong to the archive.
    """
    archive_path = qualify_path(pages.sparkSession, archive_dir)
    warc_date = resolve_run_time(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches):
        return write_bundles(
            batches,
            f"{archive_path}/bundles",
            frame_bytes,
            bundle_frames,
            compression_level,
        )

    with work_tables(pages.sparkSession) as materialize:
        records = _build_records(pages, materialize).withColumn(
            "captured_at", F.lit(warc_date)
        )
        # Pages from the same site compress better together, and a deterministic order makes task retries idempotent.
        sorted_records = records.sortWithinPartitions("url", "record_id")
        sorted_records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{archive_path}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` in the frame and ``length``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose ``record_id`` is in ``record_ids``, loading only the frames that contain them.

    Returns the headers and the ``payload``, which is null for a revisit. ``payload_bytes`` and ``payload_digest``
    describe the full payload for both record types. A corrupt frame raises an error.
    """
    bundles_dir = f"{qualify_path(spark, archive_dir)}/bundles"
    index = read_index(spark, archive_dir)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    partitioned_index = index.repartition(
        get_shuffle_partitions(index),
        "bundle",
        F.floor(F.col("frame") / _FRAMES_PER_READ),
    )
    sorted_index = partitioned_index.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_index.mapInArrow(
        lambda batches: read_bundles(batches, bundles_dir),
        from_arrow_schema(RECORD_SCHEMA),
    )


def sha1_base32(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, the format used by WARC tools."""
    return _hex_to_base32(F.sha1(payload))


def _hex_to_base32(hex_digest: Column) -> Column:
    chunks = (
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), _BASE32_DIGITS, _BASE32)


def _build_records(pages: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Build the response and revisit records, merging duplicate payloads before the shuffle.

    The deduplication key is SHA-256, because SHA-1 is vulnerable to collision attacks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce(
        F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit("about:blank")
    )
    page_id = F.col("page_id").cast("long")
    page = F.struct(
        F.isnull(page_id).alias("unnumbered"), page_id.alias("id"), url.alias("url")
    ).alias("page")
    captures = pages.select(
        page, F.unhex(F.sha2(payload, 256)).alias("content"), payload.alias("payload")
    )
    metadata_cols = [
        F.sha1("payload").alias("sha1"),
        F.length("payload").cast("long").alias("payload_bytes"),
    ]

    responses = captures.groupBy("content").agg(
        F.min("page").alias("page"), F.first("payload").alias("payload")
    )
    responses = responses.select(
        "*", *metadata_cols, F.lit(0).cast("long").alias("repeat")
    )

    visits = materialize(
        collapse_duplicates(captures.select("page", "content", *metadata_cols))
    )
    content_stats = visits.groupBy("content").agg(
        F.min("page").alias("original"), F.sum("repeats").alias("visits")
    )
    duplicates = expand_duplicates(
        materialize(
            visits.join(
                materialize(content_stats.where(F.col("visits") > 1)), "content"
            )
        )
    )
    revisits = duplicates.where(
        (F.col("page") != F.col("original")) | (F.col("repeat") > 0)
    )

    is_revisit = F.isnotnull("original")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page"), F.col("repeat")).alias("record_id"),
        "page.url",
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, _record_id(F.col("original"), F.lit(0))).alias("refers_to"),
        F.col("page.id").alias("page_id"),
        F.col("original.id").alias("refers_to_page"),
        "payload_bytes",
        "payload",
    )


def _record_id(page: Column, repeat_index: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's ID without a lookup."""
    digest = F.md5(F.concat_ws("|", F.to_json(page), F.hex("content"), repeat_index))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
