"""Load text files as (path, modified_at, content) rows, the input to all file readers.

The source is either a directory or the `spool_files` table, which compacts many small files into a
few large ones.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.session import shuffle_partitions, create_small_dataframe
from metrikeep.sources.location import Location

WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

# Paths that Spark's readers skip, and the subset of them that its own writers create.
HIDDEN_PATH_PATTERN = (
    r"(^|/)(\.|_(?!metadata|common_metadata)[^/=]*(/|$))|\._COPYING_(/|$)"
)
WRITER_ARTIFACT_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)$"

_FILE_LISTING_SCHEMA = "path STRING, modified_us BIGINT, n_bytes BIGINT"


def filter_spool_files(spool_df: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given `kind` from the spool table."""
    return spool_df.where(F.col("kind") == kind).select(
        "path", "modified_at", "content"
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` recursively, decompressing as needed. Paths are relative.

    Files and directories whose names start with `.` or `_` may be partially written. Such files are
    not opened, and are returned with null content so that they can be reported.
    """
    root = Location(spark, folder)
    text_df = to_spool_rows(
        spark.read.format("text").options(**WHOLE_FILE_OPTIONS).load(root.literal), root
    )
    skipped_df = list_files(root).where(F.col("is_hidden") | (F.col("n_bytes") == 0))
    return text_df.union(
        skipped_df.select("path", "modified_at", F.when(~F.col("is_hidden"), ""))
    )


def get_skipped_paths(files_df: DataFrame) -> DataFrame:
    """Return the paths that `read_folder` skipped."""
    return files_df.where(F.col("content").isNull()).select("path")


def list_files(root: Location) -> DataFrame:
    """List files under `root` on the executors as (path, modified_at, n_bytes, is_hidden).

    Unlike Spark's readers, this includes empty and hidden files.
    """
    root_uri = root.uri

    def list_entries(dirs_df: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root_path = FileSystem.from_uri(root_uri)
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                selector = FileSelector(
                    posixpath.join(root_path, folder), recursive=recursive
                )
                file_infos = fs.get_file_info(selector)
                paths = [posixpath.relpath(info.path, root_path) for info in file_infos]
                mtimes_us = [(info.mtime_ns or 0) // 1000 for info in file_infos]
                sizes = [info.size if info.is_file else None for info in file_infos]
                columns = {
                    "path": pa.string(),
                    "modified_us": pa.int64(),
                    "n_bytes": pa.int64(),
                }
                yield pa.record_batch(
                    [paths, mtimes_us, sizes], schema=pa.schema(columns)
                )

        return dirs_df.mapInArrow(list_folders, _FILE_LISTING_SCHEMA)

    top_level_df = list_entries(
        create_small_dataframe(root.spark, [("",)], "path STRING"), recursive=False
    )
    top_level_df = top_level_df.repartition(shuffle_partitions(root.spark), "path")
    nested_df = list_entries(
        top_level_df.where(F.col("n_bytes").isNull()), recursive=True
    )
    return (
        top_level_df.union(nested_df)
        .where(
            F.col("n_bytes").isNotNull() & ~F.col("path").rlike(WRITER_ARTIFACT_PATTERN)
        )
        .select(
            "path",
            F.timestamp_micros("modified_us").alias("modified_at"),
            "n_bytes",
            F.col("path").rlike(HIDDEN_PATH_PATTERN).alias("is_hidden"),
        )
    )


def to_spool_rows(text_df: DataFrame, root: Location) -> DataFrame:
    """Convert a batch or streaming `wholetext` read of files under `root` to the spool schema."""
    return text_df.select(
        _relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _relative_path(uri: Column, root: Location) -> Column:
    """Convert a file URI reported by Spark to a path relative to `root`."""
    without_empty_authority = F.regexp_replace(uri, r"^(\w+):///", "$1:/")
    # Escape "+": it is literal in a URI, but `url_decode` treats it as a form-encoded space.
    path = F.url_decode(F.replace(without_empty_authority, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.qualified) + 2))
