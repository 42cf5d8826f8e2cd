"""Write text files with custom file names, which Spark's built-in writers do not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.sources.database import Database
from metrikeep.sources.location import Location

# File systems limit names to 255 bytes. Longer names are truncated to fit a SHA-256 suffix.
MAX_NAME_LENGTH = 255
TRUNCATED_NAME_LENGTH = 160


def encode_folder_name(text: Column) -> Column:
    """Encode `text` as a unique path segment that is safe on any file system.

    Everything except letters, digits, spaces and `._-` is percent-encoded. A leading dot or
    underscore is also encoded, since it would hide the directory or allow path traversal (`..`).
    """
    name = F.url_encode(text)
    for pattern, replacement in (
        (r"\+", " "),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
    ):
        name = F.regexp_replace(name, pattern, replacement)
    truncated = F.concat(
        F.substring(name, 1, TRUNCATED_NAME_LENGTH), F.lit("~"), F.sha2(text, 256)
    )
    return (
        F.when(text == "", "~")
        .when(F.length(name) > MAX_NAME_LENGTH, truncated)
        .otherwise(name)
    )


def write_documents(
    chunks_df: DataFrame, output_dir: Location, order: Sequence[str]
) -> int:
    """Write one UTF-8 file per `path` under `output_dir`, concatenating `text` sorted by `order`.

    Executors stream each file in chunks, so it does not have to fit in memory. Each file is written
    to a temporary path and renamed once complete, overwriting any existing file, which makes task
    retries and reruns idempotent. Returns the number of files written.
    """
    root_uri = output_dir.uri

    def concat_text_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        runs = pc.run_end_encode(batch["path"])
        chunks = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"]
        )
        for path, text in zip(runs.values, pc.binary_join(chunks, ""), strict=True):
            yield path.as_py(), text.as_buffer()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        rows = (row for batch in batches for row in concat_text_by_path(batch))
        n_files = 0
        for path, chunks in groupby(rows, key=itemgetter(0)):
            final_path = posixpath.join(root, path)
            temp_path = posixpath.join(
                posixpath.dirname(final_path), f".{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(final_path))
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for _, text in chunks:
                    stream.write(text)
            fs.move(temp_path, final_path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    file_counts_df = (
        chunks_df.repartition("path")
        .sortWithinPartitions("path", *order)
        .select("path", "text")
        .mapInArrow(write_partition, "n_files BIGINT")
    )
    return sum(row.n_files for row in file_counts_df.collect())


def update_document_manifest(
    database: Database, name: str, paths_df: DataFrame
) -> None:
    """Update table `name`, the manifest of documents from all runs. Call before writing the files.

    Rows in `paths_df` get `is_current` true. All other documents are superseded and get false.
    Their files remain in place until their owner deletes them.
    """
    manifest_df = paths_df.withColumn("is_current", F.lit(True))
    table = database.table(name)
    if table.exists():
        stale_df = (
            table.read().join(paths_df, "path", "left_anti").select(*paths_df.columns)
        )
        database.store_findings(
            f"{name}_superseded", stale_df, "some documents are superseded"
        )
        manifest_df = manifest_df.union(stale_df.withColumn("is_current", F.lit(False)))
    table.replace(manifest_df)
