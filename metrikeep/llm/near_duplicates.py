"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate exact copies. Weight each shingle by its term frequency times the square root of
   `1 + ln((1 + n_texts) / (1 + document frequency))` to down-weight boilerplate. Without the square
   root, the few edits in each copy of a heavily duplicated text would outweigh the shared content.
2. Split each text's consistent weighted samples into locality-sensitive hashing (LSH) bands. Texts
   with a matching band share a bucket and become candidates. Texts with too much weight in unique
   shingles cannot reach the threshold, so they are pruned before bucketing.
3. Verify candidates by exact weighted Jaccard similarity, first against the bucket's most central
   text and then against any candidates they are not yet connected to. This resolves a large group
   of near duplicates in linear time without losing connectivity between candidates.
4. Compute the connected components of the similarity graph. Each is a duplicate class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.llm import arrays
from metrikeep.llm.frames import prepare_workers, utf8_bytes
from metrikeep.llm.weighted_minhash import band_keys, weighted_jaccard, weighted_samples
from metrikeep.llm.word_blocks import (
    HashCounts,
    WordBlock,
    corpus_totals,
    map_blocks,
    with_block_id,
    pack_blocks,
)
from metrikeep.operators.components import connected_components
from metrikeep.operators.skew import salted_join
from metrikeep.session import shuffle_partitions
from metrikeep.sources.scratch import SaveFn, materialize, workspace

DIGEST_BYTES = 16
# Approximate size of the vectors in one tile. A task compares two tiles of a bucket at a time.
TILE_BYTES = 4 * 2**20
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9

# `unique` is the weight of the shingles found only in this text, which the vector omits.
# `slack` is the maximum unique weight another text can have and still be similar to this one.
_VECTORS_SCHEMA = (
    "digest BINARY, total DOUBLE, unique DOUBLE, slack DOUBLE, n_bytes BIGINT, "
    "shingles BINARY, weights BINARY, bands ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` is a candidate with probability `1 - (1 - s**band_size)**n_bands`,
    which is 0.9996 at the threshold with the default settings.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 20
    band_size: int = 5


def duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, is_first) per row. `class_id` is the lowest `doc_id` in the class.

    Texts are split on whitespace, with A-Z lowercased, and are never truncated. A text shorter than
    the shingle size forms a single shingle. A text with no words matches only its exact duplicates;
    null is treated as empty. Null IDs sort last, so `class_id` is null only if every ID in the
    class is null. Ties on ID are broken by text digest. Duplicate rows get identical results, empty
    input returns no rows, and other columns are ignored.
    """
    return _cluster_duplicates(documents, similarity).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the first row in each of the `duplicate_classes`, preserving all columns."""
    key = F.struct("doc_id", _digest()).alias("key")
    representatives = _cluster_duplicates(documents, similarity).where("is_first")
    return (
        documents.select(key, F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(
            representatives.select(
                F.struct("doc_id", "digest").alias("key")
            ).distinct(),
            "key",
        )
        .select("row.*")
    )


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(utf8_bytes(), 256)), 1, DIGEST_BYTES).alias(
        "digest"
    )


def _cluster_duplicates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    spark = documents.sparkSession
    prepare_workers(spark)
    with workspace(spark, "near-duplicates") as save:
        edges = _find_similarity_edges(
            _build_vectors(documents, similarity, save), similarity.threshold, save
        )
        components = connected_components(edges, save).toDF("digest", "component")
        digests = save(documents.select("doc_id", _digest()), "digests")
        members = salted_join(digests, components, "digest", "left")
        component = F.coalesce("component", "digest")
        members = save(members.withColumn("component", component), "members")
        rank = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
        representatives = save(
            members.groupBy("component").agg(F.min(rank).alias("first")), "firsts"
        )
        classes = salted_join(members, representatives, "component").select(
            "doc_id",
            "digest",
            F.col("first.doc_id").alias("class_id"),
            (rank == F.col("first")).alias("is_first"),
        )
        return materialize(classes, "duplicate-classes")


def _build_vectors(
    documents: DataFrame, similarity: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """Compute weighted shingles and LSH bands for each distinct text that could have a match."""
    texts = documents.select(_digest().alias("key"), utf8_bytes().alias("text"))
    blocks = save(with_block_id(pack_blocks(texts.dropDuplicates(["key"]))), "blocks")
    n_texts = blocks.agg(F.zeroifnull(F.sum(F.size("keys")))).first()[0]

    def count_doc_frequencies(block: WordBlock) -> HashCounts:
        shingles, _, _ = _shingle_counts(block, similarity.shingle_words)
        offsets = arrays.run_offsets(shingles)
        return HashCounts(shingles[offsets[:-1]], np.diff(offsets)[:, None])

    frequencies = save(corpus_totals(blocks, count_doc_frequencies), "frequencies")
    vectorize = partial(_vectorize_block, n_texts=n_texts, similarity=similarity)
    return save(
        map_blocks(blocks.join(frequencies, "block"), vectorize, _VECTORS_SCHEMA),
        "vectors",
    )


def _shingle_counts(
    block: WordBlock, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count shingles per text. Return (shingle, text index, count), sorted by shingle and text."""
    words, offsets = block.words()
    text_ids = arrays.row_numbers(offsets)
    # Zero-pad each text so that one shorter than `size` still produces a full shingle.
    padded = np.zeros(len(words) + (size - 1) * len(offsets), np.uint64)
    padded[np.arange(len(words)) + (size - 1) * text_ids] = words
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        hashes = arrays.chain_hashes(hashes, padded[shift : shift + len(hashes)])

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    row_ids = np.arange(len(n_words))
    shingles = hashes[
        arrays.concat_ranges(offsets[:-1] + (size - 1) * row_ids, n_shingles)
    ]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = np.repeat(row_ids, n_shingles)[order]
    runs = arrays.run_offsets(shingles, text_ids)
    return shingles[runs[:-1]], text_ids[runs[:-1]], np.diff(runs)


def _vectorize_block(
    block: WordBlock, n_texts: int, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, text_ids, counts = _shingle_counts(block, similarity.shingle_words)
    frequencies = np.repeat(block.totals()[:, 0], np.diff(arrays.run_offsets(shingles)))
    weights = counts * np.sqrt(1 + np.log((1 + n_texts) / (1.0 + frequencies)))
    total = np.bincount(text_ids, weights)
    unique = np.bincount(text_ids, weights * (frequencies == 1))
    slack = (total - unique) / (similarity.threshold - TOLERANCE) - total
    is_eligible = (slack >= 0) & (total > 0)

    eligible_idx = np.flatnonzero(is_eligible[text_ids])
    eligible_idx = eligible_idx[np.argsort(text_ids[eligible_idx], kind="stable")]
    offsets = arrays.run_offsets(text_ids[eligible_idx])
    n_samples = similarity.n_bands * similarity.band_size
    bands = [
        band_keys(
            weighted_samples(shingles[idx], weights[idx], n_samples), similarity.n_bands
        )
        for idx in np.split(eligible_idx, offsets[1:])[:-1]
    ]
    shared_idx = eligible_idx[frequencies[eligible_idx] > 1]
    offsets = arrays.run_offsets(text_ids[shared_idx])
    columns = {
        "digest": block.keys().take(np.flatnonzero(is_eligible)),
        "total": total[is_eligible],
        "unique": unique[is_eligible],
        "slack": slack[is_eligible],
        "n_bytes": 8 * (2 * np.diff(offsets) + similarity.n_bands),
        "shingles": arrays.binary_array(shingles[shared_idx], offsets),
        "weights": arrays.binary_array(weights[shared_idx], offsets),
        "bands": pa.array(bands, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, save: SaveFn
) -> DataFrame:
    """Return enough verified edges (a, b) to connect any two similar texts that share a bucket."""
    rank = F.struct(
        (F.col("unique") / F.col("total")).alias("oddness"), "digest"
    ).alias("rank")
    entries = vectors.select(
        F.explode("bands").alias("bucket"), rank, "unique", "slack", "n_bytes"
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("rank").alias("centre"),
            F.min("unique").alias("least"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    members = salted_join(entries, buckets, "bucket").where(
        F.col("slack") >= F.col("least")
    )
    members = save(
        members.select("bucket", "rank.digest", "rank", "centre", "n_bytes"), "buckets"
    )

    is_centre = F.col("rank") == F.col("centre")
    centre_candidates = members.select(
        F.col("centre.digest").alias("group"),
        is_centre.alias("camp"),
        "digest",
        F.col("digest").alias("label"),
        "n_bytes",
    )
    centre_edges = _verify_candidates(
        centre_candidates.distinct(), vectors, threshold, save
    )

    # Label each text with its most central neighbour. Texts sharing a label are already connected.
    symmetric_edges = centre_edges.union(centre_edges.select("b", "a")).toDF(
        "digest", "neighbour"
    )
    ranks = vectors.select("digest", rank)
    neighbour_ranks = salted_join(
        symmetric_edges, ranks.toDF("neighbour", "rank"), "neighbour"
    ).drop("neighbour")
    labels = (
        neighbour_ranks.union(ranks)
        .groupBy("digest")
        .agg(F.min("rank")["digest"].alias("label"))
    )
    remaining_candidates = (
        members.where(~is_centre)
        .join(labels, "digest")
        .select(F.col("bucket").alias("group"), F.col("label").alias("camp"), "*")
        .drop("rank", "centre")
    )
    return centre_edges.union(
        _verify_candidates(remaining_candidates, vectors, threshold, save)
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float, save: SaveFn
) -> DataFrame:
    """Find similarity edges in each `group`, skipping pairs within its largest subgroup (`camp`).

    The smaller subgroups fill a group's first tiles and the largest fills the rest. Each of the
    first tiles is compared with itself and every later tile, so a task holds at most two at a time.
    """
    candidates = save(candidates, "candidates")
    max_bytes = F.max("n_bytes")
    total_bytes = F.sum("n_bytes")
    layouts = (
        candidates.groupBy("group", "camp")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy("group")
        .agg(
            F.max(F.struct("n_bytes", "camp"))["camp"].alias("largest"),
            F.ceil((total_bytes - max_bytes) / TILE_BYTES).alias("n_first"),
            F.ceil(max_bytes / TILE_BYTES).alias("n_later"),
        )
        .where(F.col("n_first") > 0)
    )
    n_first = F.col("n_first")
    n_later = F.col("n_later")
    digest_hash = F.xxhash64("digest")
    in_largest = F.col("camp") == F.col("largest")
    tile = F.when(in_largest, n_first + F.pmod(digest_hash, n_later)).otherwise(
        F.pmod(digest_hash, n_first)
    )
    last_paired_tile = F.when(in_largest, n_first).otherwise(n_first + n_later) - 1
    tile_pair_cols = ["group", "low", "high"]

    def find_edges(texts: pa.Table) -> pa.Table:
        return _spanning_edges(texts, threshold)

    edges = (
        salted_join(candidates, layouts, "group")
        .join(vectors.drop("n_bytes"), "digest")
        .withColumn("tile", tile)
        .withColumn(
            "met",
            F.explode(F.array_remove(F.sequence(F.lit(0), last_paired_tile), tile)),
        )
        .withColumns({"low": F.least("tile", "met"), "high": F.greatest("tile", "met")})
        .repartition(shuffle_partitions(candidates.sparkSession), *tile_pair_cols)
        .groupBy(*tile_pair_cols)
        .applyInArrow(find_edges, "a BINARY, b BINARY")
    )
    return save(edges, "links")


def _spanning_edges(texts: pa.Table, threshold: float) -> pa.Table:
    """Find similarity edges between two tiles, skipping texts that are already connected.

    If the tiles are adjacent, the lower tile is also compared with itself.
    """
    tile, total, unique, slack = (
        texts[n].to_numpy() for n in ("tile", "total", "unique", "slack")
    )
    labels = (
        texts["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    bands = (
        texts["bands"].combine_chunks().flatten().to_numpy().reshape(texts.num_rows, -1)
    )
    vectors = [
        (
            np.frombuffer(shingles.as_buffer(), np.uint64),
            np.frombuffer(weights.as_buffer()),
        )
        for shingles, weights in zip(texts["shingles"], texts["weights"], strict=True)
    ]
    low = texts["low"][0].as_py()
    high = texts["high"][0].as_py()
    # A pair that shares several buckets is compared only in the first one.
    has_bucket = "bucket" in texts.column_names
    prev_bands = bands[
        :, : np.argmax(bands[0] == texts["bucket"][0].as_py()) if has_bucket else 0
    ]

    edges = []
    is_pending = (tile == high) | (high == low + 1)
    for i in np.flatnonzero(tile == low):
        is_pending[i] = False
        can_match = (unique <= slack[i]) & (slack >= unique[i])
        candidates = np.flatnonzero(is_pending & can_match & (labels != labels[i]))
        for j in candidates[(prev_bands[candidates] != prev_bands[i]).all(axis=1)]:
            if labels[j] == labels[i]:
                continue
            jaccard = weighted_jaccard(vectors[i], vectors[j], total[i] + total[j])
            if jaccard >= threshold - TOLERANCE:
                labels[labels == labels[j]] = labels[i]
                edges.append((i, j))
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {"a": texts["digest"].take(pairs[:, 0]), "b": texts["digest"].take(pairs[:, 1])}
    )
