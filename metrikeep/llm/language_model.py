"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. Mixture weights are bucketed by the length and frequency of the longest context seen
in training. They are fitted by expectation-maximisation (EM) on the *deleted* split, a tenth of the
training documents, using n-gram counts from the rest. Scoring uses the full training counts.

No n-grams are pruned. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.llm import arrays
from metrikeep.llm.frames import prepare_workers, utf8_bytes
from metrikeep.llm.word_blocks import (
    HashCounts,
    WordBlock,
    corpus_totals,
    map_blocks,
    with_block_id,
    pack_blocks,
)
from metrikeep.sources.scratch import materialize, workspace

MAX_ORDER = 5
DELETED_ONE_IN = 10

# Number of log2 buckets for counts, and for probabilities when fitting the weights.
OCTAVES = 64
EM_TOLERANCE = 1e-6

# Document roles: training counts, validation split for fitting the weights, and held out.
COUNTED, DELETED, UNSEEN = range(3)

# Arbitrary sentinel hashes for the start-of-text and end-of-text tokens.
START_TOKEN_HASH = np.uint64(0x243F6A8885A308D3)
END_TOKEN_HASH = np.uint64(0x13198A2E03707344)

_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


class CorpusSize(NamedTuple):
    n_documents: int
    n_tokens: int
    n_distinct: int


class ScoredCorpus(NamedTuple):
    """Scoring results. `weights[bucket]` holds the mixture weights: uniform, unigram, and so on."""

    scores: DataFrame
    training: CorpusSize
    weights: np.ndarray


def score_documents(
    documents: DataFrame, held_out: Column, order: int = 3
) -> ScoredCorpus:
    """Train on the documents that are not `held_out`, then score all documents.

    Texts are split on whitespace, with A-Z lowercased and an end-of-text token appended. For each
    input row, `scores` has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training)
    and two log10 probabilities: `base_score` (unigrams with add-0.5 smoothing) and `score`.
    All out-of-vocabulary words share one extra vocabulary entry.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows
    are counted and scored separately. IDs may be null or non-unique, a null `held_out` is treated
    as false, and other columns are ignored. Without training documents every score is 0. Empty
    input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
    spark = documents.sparkSession
    prepare_workers(spark)
    with workspace(spark, "language-model") as save:
        blocks = save(_blocks_by_role(documents, held_out), "blocks")
        train_size, counted_size = _corpus_sizes(blocks)
        totals = {
            f"totals_{n}": save(
                corpus_totals(blocks, partial(_count_ngrams, order=n)), f"{n}-grams"
            )
            for n in range(order, 0, -1)
        }
        for name, table in totals.items():
            blocks = blocks.join(table.withColumnRenamed("totals", name), "block")
        weights = _learn_weights(
            blocks.where(F.col("role") == DELETED), counted_size, order
        )
        scores = map_blocks(
            blocks,
            partial(_score_block, size=train_size, weights=weights),
            _SCORES_SCHEMA,
        )
        return ScoredCorpus(
            materialize(scores, "language-model-scores"), train_size, weights
        )


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit per-bucket mixture weights by EM to maximise the likelihood of held-out events.

    Event `i` occurred `counts[i]` times in `buckets[i]` and has component probabilities
    `estimates[i]`. Each component whose context is known in a bucket gets a pseudocount of one,
    so its weight stays positive even if the bucket has no held-out events.
    """
    n_components = estimates.shape[1]
    highest_order = np.arange(n_components * OCTAVES) // OCTAVES
    prior = (np.arange(n_components) <= highest_order[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    prev_weights = np.zeros_like(prior)
    while np.abs(weights - prev_weights).max() > EM_TOLERANCE:
        posteriors = weights[buckets] * estimates
        posteriors *= (counts / posteriors.sum(axis=1))[:, None]
        expected = prior + np.stack(
            [np.bincount(buckets, p, len(prior)) for p in posteriors.T], axis=1
        )
        weights, prev_weights = expected / expected.sum(axis=1, keepdims=True), weights
    return weights


def _blocks_by_role(documents: DataFrame, held_out: Column) -> DataFrame:
    is_validation = F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_ONE_IN)) == 0
    role_col = F.when(held_out, UNSEEN).when(is_validation, DELETED).otherwise(COUNTED)
    columns = F.col("doc_id").cast("bigint").alias("key"), utf8_bytes().alias("text")
    splits = (
        pack_blocks(documents.where(role_col == role).select(*columns)).withColumn(
            "role", F.lit(role)
        )
        for role in (COUNTED, DELETED, UNSEEN)
    )
    return with_block_id(reduce(DataFrame.union, splits))


def _corpus_sizes(blocks: DataFrame) -> tuple[CorpusSize, CorpusSize]:
    """Return training sizes with and without the deleted split. Both use the full vocabulary."""
    train_blocks = blocks.where(F.col("role") != UNSEEN)
    n_words = train_blocks.select(F.explode("vocabulary")).distinct().count()
    sums = (
        F.zeroifnull(F.sum(F.when(F.col("role").isin(roles), count_col)))
        for roles in ([COUNTED, DELETED], [COUNTED])
        for count_col in (F.size("keys"), F.size("keys") + F.col("n_words"))
    )
    n_documents, n_tokens, *counted_totals = train_blocks.agg(*sums).first()
    n_distinct = n_words + (n_documents > 0)
    return CorpusSize(n_documents, n_tokens, n_distinct), CorpusSize(
        *counted_totals, n_distinct
    )


def _tokens(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = block.words()
    return np.insert(words, offsets[1:], END_TOKEN_HASH), offsets + np.arange(
        len(offsets)
    )


def _lag(values: np.ndarray, offsets: np.ndarray, fill_value: object) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _grams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to `order`."""
    ngrams = tokens
    yield ngrams
    for _ in range(order - 1):
        ngrams = arrays.chain_hashes(_lag(ngrams, offsets, START_TOKEN_HASH), tokens)
        yield ngrams


def _count_ngrams(block: WordBlock, order: int) -> HashCounts:
    """Return a block's n-grams and their training counts, with and without the deleted split."""
    *_, ngrams = _grams(*_tokens(block), order)
    ngrams = np.sort(ngrams)
    runs = arrays.run_offsets(ngrams)
    split_flags = [block["role"] != UNSEEN, block["role"] == COUNTED]
    return HashCounts(
        ngrams[runs[:-1]],
        np.stack([np.diff(runs) * flag for flag in split_flags], axis=1),
    )


class _Predictions(NamedTuple):
    """Unigram count, bucket and component probabilities for each token in a block."""

    bounds: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    estimates: np.ndarray


def _predict(
    block: WordBlock, size: CorpusSize, order: int, without_deleted: bool
) -> _Predictions:
    tokens, offsets = _tokens(block)
    estimates = np.full((order + 1, len(tokens)), 1 / (size.n_distinct + 1))
    buckets = np.zeros(len(tokens), np.int64)
    context_counts = np.full(len(tokens), float(size.n_tokens))
    counts = []
    for n, ngrams in enumerate(_grams(tokens, offsets, order), 1):
        totals = block.totals(f"totals_{n}", 2)[:, int(without_deleted)].astype(float)
        counts.append(totals[np.unique(ngrams, return_inverse=True)[1]])
        estimates[n] = counts[-1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0, n * OCTAVES + np.frexp(context_counts)[1], buckets
        )
        # Every word is followed by a token, so a context's count equals its count as an n-gram.
        context_counts = _lag(counts[-1], offsets, size.n_documents)
    return _Predictions(offsets, counts[0], buckets, estimates)


def _learn_weights(
    validation_blocks: DataFrame, counted_size: CorpusSize, order: int
) -> np.ndarray:
    """Aggregate the deleted split's tokens in one pass and fit the mixture weights to the counts.

    Tokens whose estimates fall in the same log2 buckets are grouped into one event with their mean
    estimates. The event count therefore depends on the log of the corpus size and fits in memory.
    """
    sum_cols = [f"sum_{n}" for n in range(order + 1)]

    def count_events(block: WordBlock) -> pa.RecordBatch:
        _, _, events, estimates = _predict(
            block, counted_size, order, without_deleted=True
        )
        for estimate in estimates[1:]:
            events = events * OCTAVES + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            )
        events, inverse, counts = np.unique(
            events, return_inverse=True, return_counts=True
        )
        columns = [
            events,
            counts,
            *(np.bincount(inverse, estimate) for estimate in estimates),
        ]
        return pa.record_batch(columns, ["event", "n", *sum_cols])

    schema = ", ".join(
        ["event BIGINT", "n BIGINT", *(f"{name} DOUBLE" for name in sum_cols)]
    )
    table = (
        map_blocks(validation_blocks, count_events, schema)
        .groupBy("event")
        .sum("n", *sum_cols)
        .toArrow()
    )
    events, counts, *totals = (
        column.to_numpy() for column in table.sort_by("event").columns
    )
    return fit_mixture_weights(
        events // OCTAVES**order, np.stack(totals, 1) / counts[:, None], counts
    )


def _score_block(
    block: WordBlock, size: CorpusSize, weights: np.ndarray
) -> pa.RecordBatch:
    order = weights.shape[1] - 1
    offsets, counts, buckets, estimates = _predict(
        block, size, order, without_deleted=False
    )
    probs = sum(
        weight[buckets] * p for weight, p in zip(weights.T, estimates, strict=True)
    )
    base_probs = (counts + 0.5) / (size.n_tokens + 0.5 * (size.n_distinct + 1))
    columns = {
        "doc_id": block.keys(),
        "held_out": np.full(len(offsets) - 1, block["role"] == UNSEEN),
        "n_tokens": np.diff(offsets),
        "n_known": arrays.row_sums(counts > 0, offsets),
        "base_score": arrays.row_sums(np.log10(base_probs), offsets),
        "score": arrays.row_sums(np.log10(probs), offsets),
    }
    return pa.record_batch(columns)
