"""File listings as DataFrames with `file_path`, `modified_at`, `size_bytes` and `content`.

Folders and inventory tables share this schema, so every file-based job
works with either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.conditions import any_of
from starforge.functions.dates import to_utc_timestamp_ntz
from starforge.schemas import empty_frame
from starforge.storage.paths import Folder, literal_glob

FILE_SCHEMA = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "content": "binary",
    "uri": "string",
}


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the non-empty files under `root` whose relative path starts with `prefix`.

    As in an object store, `products` also matches `products_x/`. Files are opened only by a query
    that uses `content`.
    """
    folder = Folder(spark, root)
    paths = [folder / name for name in folder.glob(f"{literal_glob(prefix)}*")]
    return files_at(spark, paths, folder.path)


def files_at(spark: SparkSession, paths: Sequence[str], base_path: str) -> DataFrame:
    """Recursively list the files at the fully qualified `paths`, with `file_path` relative to `base_path`."""
    if not paths:
        return empty_frame(spark, FILE_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return to_file_listing(
        reader.load([literal_glob(path) for path in paths]), base_path
    )


def to_file_listing(binary_files: DataFrame, base_path: str) -> DataFrame:
    """Convert Spark's `binaryFile` output to `FILE_SCHEMA`, with paths relative to `base_path`."""
    return binary_files.select(
        F.substr("path", F.lit(len(base_path) + 2)).alias("file_path"),
        to_utc_timestamp_ntz("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
        F.col("path").alias("uri"),
    )


def relative_file_path(base_path: str) -> Column:
    """Return each row's source path from file scan metadata, matching `file_path` in `files_at`."""
    # Scan metadata is percent-encoded, but a plus sign in it is not an encoded space.
    uri = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(uri, F.lit(len(base_path) + 2))


def filter_by_prefix(
    files: DataFrame, *prefixes: str, suffix: str = ".csv"
) -> DataFrame:
    """Keep files whose path starts with any of `prefixes` and ends with `suffix` (case-sensitive)."""
    path = F.col("file_path")
    return files.filter(any_of(map(path.startswith, prefixes)) & path.endswith(suffix))


def require_files(files: DataFrame, prefix: str) -> DataFrame:
    """Like `filter_by_prefix`, but raise if nothing matches, which usually means the prefix is wrong."""
    matched_files = filter_by_prefix(files, prefix)
    if matched_files.isEmpty():
        raise FileNotFoundError(f"no delimited file starts with {prefix}")
    return matched_files
