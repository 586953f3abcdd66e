"""Read manifests: JSON arrays of ``{"database", "schema", "table"}`` that list the tables to observe."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.documents import json_string, parse_objects
from tablewatch.schemas import NAME_COLUMNS

# The JSON fields of an entry, in the same order as NAME_COLUMNS.
_FIELDS = ("database", "schema", "table")
_ENTRY_SCHEMA = "manifest_id bigint, entry_no int, database_name string, schema_name string, table_name string"


def read_manifest(
    spark: SparkSession, path_or_triples: str | Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Load manifest entries from the files at a path, or from explicit (database, schema, table) triples.

    Duplicate and incomplete entries are kept; ``filter_complete_names`` drops the latter.
    """
    if isinstance(path_or_triples, str):
        return parse_manifest_entries(read_manifest_files(spark, path_or_triples))
    entries = [
        (0, entry_no, *triple)
        for entry_no, triple in enumerate(path_or_triples, start=1)
    ]
    return spark.createDataFrame(entries, _ENTRY_SCHEMA)


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at a path as one row of manifest_id, file_name and json_text. The id is a hash of the file path."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("manifest_id"),
        "_metadata.file_name",
        F.col("value").alias("json_text"),
    )


def parse_manifest_entries(files: DataFrame) -> DataFrame:
    """Explode each readable manifest into one row per entry, numbered from 1. Non-string names become null."""
    entries = files.select(
        "manifest_id",
        F.posexplode(parse_objects("json_text", _FIELDS)).alias("place", "entry"),
    )
    name_columns = [
        json_string(F.col("entry")[field]).alias(name)
        for field, name in zip(_FIELDS, NAME_COLUMNS)
    ]
    return entries.select(
        "manifest_id", (F.col("place") + 1).alias("entry_no"), *name_columns
    )


def unreadable_manifests(files: DataFrame) -> DataFrame:
    """Return the manifests that yield no entries because their text is null or is not a single JSON array."""
    problem = F.when(F.isnull("json_text"), "no_text").otherwise("not_a_json_array")
    unreadable = files.filter(parse_objects("json_text", _FIELDS).isNull())
    return unreadable.select("manifest_id", "file_name", problem.alias("problem"))
