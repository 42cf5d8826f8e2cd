"""Corpus-wide counts for the n-grams in each document.

One row per n-gram would be shuffled three times and take many times the space of the text. Instead,
documents are packed into blocks of a few megabytes, and each block emits its distinct n-gram hashes
as sorted, compressed slices, one per hash range. The reducer for a range sums the slices and returns
the totals for each. An n-gram therefore needs only one entry per block, regardless of frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.llm import arrays
from metrikeep.llm.frames import BLOCK_BYTES
from metrikeep.llm.words import WHITESPACE_TRANSLATION, split_words

# Approximate hash count and maximum sender count for each aggregation group.
HASHES_PER_GROUP = 2**21
SENDERS_PER_GROUP = 512

_SLICE_SCHEMA = "sender BIGINT, hash_range BIGINT, hashes BINARY, counts BINARY"
_TOTALS_SCHEMA = "sender BIGINT, hash_range BIGINT, totals BINARY"


class HashCounts(NamedTuple):
    """Distinct hashes in ascending order, and a row of one or more counts for each."""

    hashes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class WordBlock:
    """One row of the blocks DataFrame, including any added columns."""

    row: pa.RecordBatch

    def __getitem__(self, column: str) -> object:
        return self.row[column][0].as_py()

    def keys(self) -> pa.Array:
        return self.row["keys"].flatten()

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every word and the document offsets."""
        vocabulary = self.row["vocabulary"].flatten().to_numpy().view(np.uint64)
        return vocabulary[_unpack(self["codes"])], arrays.lengths_to_offsets(
            _unpack(self["lengths"])
        )

    def totals(self, column: str = "totals", n_counts: int = 1) -> np.ndarray:
        """Decode a `corpus_totals` column into one row per hash in the block's `HashCounts`."""
        return _unpack_all(self[column]).reshape(-1, n_counts)


def pack_blocks(texts: DataFrame) -> DataFrame:
    """Pack (key, text) rows into blocks of lowercased, whitespace-delimited words.

    Each block holds its document `keys`, the total `n_words`, and a `vocabulary` of distinct word
    hashes. Assign ids with `with_block_id` and materialize the blocks before using them.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, BLOCK_BYTES):
            words, offsets = split_words(block["text"], WHITESPACE_TRANSLATION)
            encoded = words.dictionary_encode()
            vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
            )
            columns = {
                "keys": arrays.list_array(block["key"], np.array([0, block.num_rows])),
                "n_words": [len(words)],
                "vocabulary": arrays.list_array(
                    hashes.view(np.int64), np.array([0, len(hashes)])
                ),
                "codes": [_pack(encoded.indices.to_numpy())],
                "lengths": [_pack(np.diff(offsets))],
            }
            yield pa.record_batch(columns)

    keys_ddl = f"keys ARRAY<{texts.schema['key'].dataType.simpleString()}>"
    return texts.mapInArrow(
        pack_partition,
        f"{keys_ddl}, n_words BIGINT, vocabulary ARRAY<BIGINT>, codes BINARY, lengths BINARY",
    )


def with_block_id(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("block", F.monotonically_increasing_id())


def map_blocks(
    blocks: DataFrame, func: Callable[[WordBlock], pa.RecordBatch], columns: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield func(WordBlock(batch[index : index + 1]))

    return blocks.mapInArrow(map_partition, columns)


def corpus_totals(
    blocks: DataFrame, count_fn: Callable[[WordBlock], HashCounts]
) -> DataFrame:
    """Return (block, totals) with corpus-wide counts for each hash `count_fn` finds in the block.

    Blocks with no hashes are omitted.
    """
    n_blocks, n_words = blocks.agg(F.count("*"), F.zeroifnull(F.sum("n_words"))).first()
    bits = _range_bits(n_words, n_blocks)
    slices = map_blocks(
        blocks,
        lambda block: _split_by_hash_range(block["block"], count_fn(block), bits),
        _SLICE_SCHEMA,
    )
    return _aggregate_totals(slices, n_words, n_blocks).withColumnRenamed(
        "sender", "block"
    )


def _aggregate_totals(slices: DataFrame, n_hashes: int, n_senders: int) -> DataFrame:
    """Sum the slices in each hash range and return the totals for each of `n_senders` senders.

    With too many senders, use tree aggregation: each group of senders (the `team` column) sums its
    slices and becomes a single sender of narrower ranges at the next level. This keeps group and
    slice sizes independent of corpus size.
    """
    n_groups = _n_sender_groups(n_senders)
    group_key = F.col("hash_range") * n_groups + F.pmod(
        F.xxhash64("sender"), F.lit(n_groups)
    )
    grouped = slices.withColumn("team", group_key).groupBy("team")
    bits = _range_bits(n_hashes, n_groups)

    def aggregate_final(group: pa.Table) -> pa.Table:
        merged, slice_indices = _merge_slices(group)
        return _build_slice_totals(group, merged.counts, slice_indices)

    def aggregate_partial(group: pa.Table) -> pa.Table:
        return pa.table(
            _split_by_hash_range(
                group["team"][0].as_py(), _merge_slices(group)[0], bits
            )
        )

    def propagate_totals(group: pa.Table, parent_totals: pa.Table) -> pa.Table:
        merged, slice_indices = _merge_slices(group)
        totals = _unpack_all(parent_totals["totals"][0].as_py()).reshape(
            merged.counts.shape
        )
        return _build_slice_totals(group, totals, slice_indices)

    if n_groups == 1:
        slice_totals = grouped.applyInArrow(aggregate_final, _TOTALS_SCHEMA)
    else:
        group_totals = _aggregate_totals(
            grouped.applyInArrow(aggregate_partial, _SLICE_SCHEMA), n_hashes, n_groups
        )
        slice_totals = grouped.cogroup(group_totals.groupBy("sender")).applyInArrow(
            propagate_totals, _TOTALS_SCHEMA
        )
    sorted_totals = F.sort_array(F.collect_list(F.struct("hash_range", "totals")))
    return slice_totals.groupBy("sender").agg(sorted_totals["totals"].alias("totals"))


def _n_sender_groups(n_senders: int) -> int:
    return max(1, -(-n_senders // SENDERS_PER_GROUP))


def _range_bits(n_hashes: int, n_senders: int) -> int:
    """Return the number of leading hash bits used for range partitioning."""
    return max(
        1, (n_hashes // (_n_sender_groups(n_senders) * HASHES_PER_GROUP)).bit_length()
    )


def _split_by_hash_range(
    sender: int, hash_counts: HashCounts, bits: int
) -> pa.RecordBatch:
    hash_ranges = (hash_counts.hashes >> np.uint64(64 - bits)).view(np.int64)
    offsets = arrays.run_offsets(hash_ranges)
    parts = [slice(start, end) for start, end in pairwise(offsets)]
    deltas = [
        _pack(np.diff(hash_counts.hashes[part], prepend=np.uint64(0))) for part in parts
    ]
    columns = {
        "sender": np.full(len(parts), sender),
        "hash_range": hash_ranges[offsets[:-1]],
        "hashes": pa.array(deltas, pa.binary()),
        "counts": pa.array(
            [_pack(hash_counts.counts[part].ravel()) for part in parts], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _merge_slices(slices: pa.Table) -> tuple[HashCounts, list[np.ndarray]]:
    """Sum counts by hash, returning the merged counts and each slice's indices into them."""
    parts = [
        np.cumsum(_unpack(deltas), dtype=np.uint64)
        for deltas in slices["hashes"].to_pylist()
    ]
    hashes, inverse = np.unique(np.concatenate(parts), return_inverse=True)
    counts = _unpack_all(slices["counts"].to_pylist()).reshape(len(inverse), -1)
    sums = np.stack(
        [np.bincount(inverse, column).astype(np.int64) for column in counts.T], axis=1
    )
    return HashCounts(hashes, sums), np.split(
        inverse, np.cumsum([len(part) for part in parts[:-1]])
    )


def _build_slice_totals(
    slices: pa.Table, totals: np.ndarray, slice_indices: list[np.ndarray]
) -> pa.Table:
    packed = [_pack(totals.take(indices, axis=0).ravel()) for indices in slice_indices]
    return slices.select(["sender", "hash_range"]).append_column(
        "totals", pa.array(packed)
    )


def _pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a width byte plus compressed byte planes, low byte first."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).ravel().view(f"<u{width}")


def _unpack_all(parts: list[bytes] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint8), *map(_unpack, parts or ())])
