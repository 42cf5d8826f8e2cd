"""Byte-level BPE encoding and decoding, with long texts pre-tokenized in overlapping chunks.

A pattern splits each text into pre-tokens, which are encoded independently. The pattern has no
lookbehind, so a scan that starts mid-text is correct from the first true boundary it reaches.
Chunks of a long text can therefore be scanned by separate tasks and stitched together where their
boundaries match. The resulting token ids are identical to those from a single full-text scan.
"""

from __future__ import annotations

import base64
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.llm import arrays
from metrikeep.llm.frames import (
    prepare_workers,
    row_key,
    make_text_udf,
    unpack_row,
    valid_text,
)
from metrikeep.llm.pieces import PieceCache
from metrikeep.llm.pre_tokens import PreTokenizer

CHUNK_BYTES = 16_384
OVERLAP_BYTES = 256

# Special token that terminates each pre-token, so many can be BPE-merged in one call. It cannot
# occur inside a pre-token, because pre-tokens never mix digits and letters.
PIECE_END = "0a"
CACHE_BYTES = 16 * 2**20


class Vocabulary:
    """BPE ranks loaded from a `.tiktoken` file, with one base64 token and its rank per line."""

    def __init__(self, path: str | Path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.splitter = PreTokenizer()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids in a single scan."""
        data, offsets = arrays.flatten_bytes(texts)
        return self._cache.encode(
            data, offsets, self.splitter.boundaries(data, offsets)
        )

    def scan(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's confirmed pre-token boundaries, delta-encoded from its start."""
        data, offsets = arrays.flatten_bytes(chunks)
        confirmed = (
            self.splitter.sure_boundaries(data[start:end])
            for start, end in pairwise(offsets)
        )
        return pa.array(
            [np.diff(bounds, prepend=0).astype(np.int32) for bounds in confirmed]
        )

    def encode_scanned(self, texts: pa.Array, scans: pa.Array) -> pa.Array:
        """Encode each text as token ids using the `start` and `steps` of its scanned chunks."""
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = [offsets[:1]]
        for (start, end), chunks in zip(pairwise(offsets), scans, strict=True):
            chunk_bounds = (
                chunk["start"].as_py() + np.cumsum(chunk["steps"].values)
                for chunk in chunks
            )
            boundaries.append(
                start + self.splitter.stitch(data[start:end], chunk_bounds)[1:]
            )
        return self._cache.encode(data, offsets, np.concatenate(boundaries))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into its concatenated token bytes."""
        values, offsets = arrays.flatten_lists(ids)
        tokens = self._tokens.take(values)
        if tokens.null_count:
            raise IndexError("an id is null or has no token")
        data, token_offsets = arrays.flatten_bytes(tokens)
        return arrays.binary_array(data, token_offsets[offsets])

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "splitter": self.splitter}

    @cached_property
    def _cache(self) -> PieceCache:
        end_id = len(self._tokens)
        encoding = tiktoken.Encoding(
            "",
            pat_str="(?s).+",
            mergeable_ranks=self.ranks,
            special_tokens={PIECE_END: end_id},
        )

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            data, _ = arrays.flatten_bytes(
                pc.binary_join_element_wise(pieces, PIECE_END, "")
            )
            ids = encoding.encode_to_numpy(
                data.tobytes().decode(), allowed_special="all"
            )
            offsets = np.append(
                0, np.flatnonzero(ids == end_id) - np.arange(len(pieces))
            )
            return arrays.list_array(ids[ids != end_id].view(np.int32), offsets)

        return PieceCache(encode_pieces, CACHE_BYTES)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Tokenize `text` into an `ids` column, replacing any existing column of that name.

    The ids match tiktoken's output without special tokens, regardless of chunk size. Texts that
    fit in a single chunk are encoded without a shuffle.

    Null or empty text yields an empty list, and malformed bytes are read as U+FFFD. Duplicate rows
    get identical token ids, document ids may be null or non-unique, and empty input yields no rows.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    encode_udf = make_text_udf(lambda texts: vocab_bc.value.encode(texts), "ARRAY<INT>")
    scan_udf = make_text_udf(lambda chunks: vocab_bc.value.scan(chunks), "ARRAY<INT>")
    encode_scanned_udf = make_text_udf(
        lambda *args: vocab_bc.value.encode_scanned(*args), "ARRAY<INT>"
    )

    is_long = F.zeroifnull(F.octet_length("text")) > chunk_bytes
    short_docs = documents.where(~is_long)
    long_docs = documents.where(is_long)
    starts = F.sequence(F.lit(0), F.length("bytes") - 1, F.lit(chunk_bytes))
    chunk = F.substring("bytes", F.col("start") + 1, chunk_bytes + overlap_bytes)
    scans = (
        long_docs.select(row_key(), valid_text().cast("binary").alias("bytes"))
        .withColumn("start", F.explode(starts))
        .select("key", "start", chunk.alias("chunk"))
        .distinct()
        .withColumn("steps", scan_udf("chunk"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "steps"))).alias("scans"))
    )
    row = F.struct("*").alias("row")
    text = valid_text("row.text")
    encoded_short = short_docs.select(row).withColumn("ids", encode_udf(text))
    encoded_long = (
        long_docs.select(row_key(), row)
        .join(scans, "key")
        .select("row", encode_scanned_udf(text, "scans"))
    )
    return unpack_row(encoded_short.union(encoded_long))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` column, replacing any existing column of that name.

    The column is binary because a token sequence may end mid-character. A null list yields empty
    bytes, and an out-of-vocabulary id raises an error.
    """
    prepare_workers(encoded.sparkSession)
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocab_bc.value.decode(ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "BINARY")("ids"))
