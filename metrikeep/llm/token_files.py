"""Store a corpus as a flat array of token IDs that a training job can memory-map.

    <folder>/shards/<digest>.ids      concatenated token IDs of the shard's documents, little-endian
    <folder>/shards/<digest>.bounds   each document's start offset, plus the final end offset
    <folder>/shards/<digest>.docs     document IDs, relative to the first in the shard
    <folder>/manifest/*.parquet       one row per shard, with its `start` offset in the full array

Offsets and document IDs are Elias-Fano encoded. Each offset takes about 12 bits and supports random
access without decoding the rest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrikeep.llm import arrays
from metrikeep.llm.elias_fano import EliasFano
from metrikeep.llm.files import StagedFile, Folder
from metrikeep.llm.frames import BLOCK_BYTES, prepare_workers, valid_text
from metrikeep.llm.text_encoder import TextEncoder
from metrikeep.session import shuffle_partitions
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import workspace

SHARD_BYTES = 256 * 2**20
MAX_SHARD_DOCUMENTS = 2**20
DOCUMENTS_PER_SELECT = 2**16
IDS_PER_READ = 2**20

_SHARDS_SCHEMA = pa.schema(
    {
        "task": pa.int64(),
        "number": pa.int64(),
        "ids_file": pa.string(),
        "bounds_file": pa.string(),
        "docs_file": pa.string(),
        "id_bytes": pa.int64(),
        "n_ids": pa.int64(),
        "n_documents": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)


class TokenFiles:
    """Reader and writer for token files under `path`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str | Location):
        prepare_workers(spark)
        self.spark = spark
        self._shards = Location(spark, str(path)) / "shards"
        self._manifest = Location(spark, str(path)) / "manifest"

    def write(
        self,
        documents: DataFrame,
        encoder: TextEncoder,
        eos_token_id: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> TokenFiles:
        """Tokenize each `text`, append `eos_token_id`, and write to a new folder in `doc_id` order.

        Token IDs are stored as uint16 if the vocabulary fits, otherwise as uint32. Null or empty
        texts produce only the EOS token, long texts are never truncated, and malformed bytes are
        read as U+FFFD. Document IDs sort ascending with nulls first. Rows with the same `doc_id`
        are all kept, ordered by text hash. Other columns are ignored, and empty input produces an
        empty manifest.
        """
        if self._manifest.exists():
            raise FileExistsError(self._manifest.path)
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)
        uri = self._shards.uri
        token_dtype = np.dtype(
            "<u2" if max(encoder.highest_id, eos_token_id) < 2**16 else "<u4"
        )

        def encode_block(
            block: pa.RecordBatch,
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            token_ids, offsets = arrays.flatten_lists(
                broadcast_encoder.value.encode(block["text"])
            )
            ids_with_eos = np.insert(
                token_ids.to_numpy().astype(token_dtype), offsets[1:], eos_token_id
            )
            return (
                pa.concat_arrays([block["doc_id"]]),
                np.diff(offsets) + 1,
                ids_with_eos,
            )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = map(
                encode_block, arrays.text_blocks(batches, min(BLOCK_BYTES, shard_bytes))
            )
            for shard_idx, first_block in enumerate(blocks):
                shard = _write_shard(
                    Folder(uri), chain([first_block], blocks), shard_bytes
                )
                shard_key = {
                    "task": TaskContext.get().partitionId(),
                    "number": shard_idx,
                }
                yield pa.RecordBatch.from_pylist([shard_key | shard], _SHARDS_SCHEMA)

        # Include the input partition ID so that heavily duplicated rows can span partitions.
        sort_cols = ["doc_id", "text_hash", "reader"]
        shards_df = (
            documents.select(
                F.col("doc_id").cast("bigint"),
                F.xxhash64("text").alias("text_hash"),
                F.spark_partition_id().alias("reader"),
                valid_text().alias("text"),
            )
            .repartitionByRange(shuffle_partitions(self.spark), *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(write_shards, from_arrow_schema(_SHARDS_SCHEMA))
        )
        # An unpartitioned window is safe here because there is only one row per shard.
        cumulative_tokens = F.sum("n_ids").over(Window.orderBy("task", "number"))
        with workspace(self.spark, "token-files") as save:
            manifest_df = save(shards_df, "shards").withColumn(
                "start", cumulative_tokens - F.col("n_ids")
            )
            manifest_df.drop("task", "number").write.parquet(self._manifest.path)
        return self

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(self._manifest.literal)

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Read (doc_id, start, ids) rows, optionally filtered to a contiguous range of `doc_ids`.

        `start` is the document's token offset in the corpus, and `ids` includes the EOS token.
        """
        shards_df, uri = self.manifest(), self._shards.uri
        if doc_ids is not None:
            shards_df = shards_df.where(
                (F.col("first_doc_id") < doc_ids.stop)
                & (F.col("last_doc_id") >= doc_ids.start)
            )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield from _read_shard(Folder(uri), shard, doc_ids)

        return shards_df.repartition(max(shards_df.count(), 1)).mapInArrow(
            read_shards, "doc_id BIGINT, start BIGINT, ids ARRAY<INT>"
        )


def _write_shard(
    folder: Folder,
    blocks: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    shard_bytes: int,
) -> dict:
    """Write (doc IDs, lengths, token IDs) blocks until a shard is full and return its metadata."""
    ids_file = StagedFile(folder)
    doc_ids = []
    lengths = []
    for block_doc_ids, block_lengths, token_ids in blocks:
        ids_file.write(token_ids.tobytes())
        doc_ids.append(block_doc_ids)
        lengths.append(block_lengths)
        if (
            ids_file.size >= shard_bytes
            or sum(map(len, lengths)) >= MAX_SHARD_DOCUMENTS
        ):
            break
    offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
    non_null_doc_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()

    def write_sequence(values: np.ndarray, suffix: str) -> str:
        staged_file = StagedFile(folder)
        staged_file.write(EliasFano.of(values.view(np.uint64)).to_bytes())
        return staged_file.publish(suffix)

    return {
        "ids_file": ids_file.publish(".ids"),
        "bounds_file": write_sequence(offsets, ".bounds"),
        "docs_file": write_sequence(non_null_doc_ids - non_null_doc_ids[:1], ".docs"),
        "id_bytes": ids_file.size // offsets[-1],
        "n_ids": offsets[-1],
        "n_documents": len(offsets) - 1,
        "first_doc_id": non_null_doc_ids[0] if len(non_null_doc_ids) else None,
        "last_doc_id": non_null_doc_ids[-1] if len(non_null_doc_ids) else None,
    }


def _read_shard(
    folder: Folder, shard: dict, doc_id_range: range | None
) -> Iterator[pa.RecordBatch]:
    def read_sequence(name: str) -> EliasFano:
        with folder.open(shard[name]) as file:
            return EliasFano.from_bytes(file.read())

    doc_offsets = read_sequence("bounds_file")
    relative_doc_ids = read_sequence("docs_file")
    n_nulls = shard["n_documents"] - len(relative_doc_ids)
    base_id = shard["first_doc_id"] or 0
    first_row, end_row = 0, shard["n_documents"]
    if doc_id_range is not None:
        first_row = n_nulls + bisect_left(
            relative_doc_ids, doc_id_range.start - base_id
        )
        end_row = n_nulls + bisect_left(relative_doc_ids, doc_id_range.stop - base_id)

    id_bytes = shard["id_bytes"]
    with folder.open(shard["ids_file"]) as file:
        for start in range(first_row, end_row, DOCUMENTS_PER_SELECT):
            row_idx = np.arange(start, min(start + DOCUMENTS_PER_SELECT, end_row))
            offsets = doc_offsets.take(np.append(row_idx, row_idx[-1] + 1)).view(
                np.int64
            )
            non_null_doc_ids = (
                relative_doc_ids.take(row_idx[row_idx >= n_nulls] - n_nulls).view(
                    np.int64
                )
                + base_id
            )
            null_doc_ids = pa.nulls(len(row_idx) - len(non_null_doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([null_doc_ids, pa.array(non_null_doc_ids)])
            for chunk in arrays.slices_by_size(np.diff(offsets), IDS_PER_READ):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                data = file.read_at(
                    (chunk_offsets[-1] - chunk_offsets[0]) * id_bytes,
                    chunk_offsets[0] * id_bytes,
                )
                token_ids = np.frombuffer(
                    data, f"<u{id_bytes}", chunk_offsets[-1] - chunk_offsets[0]
                ).astype(np.int32)
                columns = {
                    "doc_id": doc_ids[chunk],
                    "start": shard["start"] + chunk_offsets[:-1],
                    "ids": arrays.list_array(
                        token_ids, chunk_offsets - chunk_offsets[0]
                    ),
                }
                yield pa.record_batch(columns)
