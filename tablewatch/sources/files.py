"""Read Parquet file metadata without scanning rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.functions.times import instant_to_utc
from tablewatch.kernels import footers


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list file_path, file_bytes and modified_at for the data files at a path, without opening them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    # The binaryFile source plans tasks by file size, as if contents were read; a listing needs far fewer.
    return listing.coalesce(spark.sparkContext.defaultParallelism).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_bytes"),
        instant_to_utc("modificationTime").alias("modified_at"),
    )


def read_footers(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return chunk_count, compressed_bytes and uncompressed_bytes per file, top-level column and codec.

    The footers are read on the executors. The ``keep`` columns of the listing are passed through.
    """
    passthrough_schema = files.select(*keep).schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(footers.COLUMNS)]
    )
    return files.select(*keep, "file_path").mapInArrow(
        footers.column_totals, output_schema
    )
