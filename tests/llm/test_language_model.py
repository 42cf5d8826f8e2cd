"""Tests for deleted interpolation against a reference that counts n-grams in dictionaries."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrikeep.llm import queries, word_blocks
from metrikeep.llm.language_model import OCTAVES, fit_mixture_weights, score_documents
from tests.building import collect_sorted_rows
from tests.llm import corpus


def events(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def brute_force_scores(
    rows: list[tuple], is_held_out, weights: np.ndarray
) -> list[tuple]:
    counts, context_counts = Counter(), Counter()
    for doc_id, text in rows:
        if not is_held_out(doc_id):
            ngrams = [ngram for event in events(text) for ngram in event]
            counts.update(ngrams)
            context_counts.update(ngram[:-1] for ngram in ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    results = []
    for doc_id, text in rows:
        doc_events, base_score, score = events(text), 0.0, 0.0
        for event in doc_events:
            seen = [ngram for ngram in event if context_counts[ngram[:-1]]]
            bucket = len(seen) * OCTAVES + context_counts[seen[-1][:-1]].bit_length()
            estimates = [
                1 / (vocab_size + 1),
                *(counts[g] / context_counts[g[:-1]] for g in seen),
            ]
            score += math.log10(weights[bucket][: len(estimates)] @ estimates)
            base_score += math.log10(
                (counts[event[0]] + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1))
            )
        n_known = sum(event[0] in counts for event in doc_events)
        results.append(
            (doc_id, is_held_out(doc_id), len(doc_events), n_known, base_score, score)
        )
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.mark.parametrize("senders_per_group", [512, 2])
def test_scores_match_brute_force_with_flat_and_tree_aggregation(
    monkeypatch, senders_per_group
):
    monkeypatch.setattr(word_blocks, "SENDERS_PER_GROUP", senders_per_group)
    monkeypatch.setattr(word_blocks, "HASHES_PER_GROUP", 5000)
    rng = Random(1)
    rows = [
        (n, corpus.generate_text(rng, rng.randrange(80)).title()) for n in range(300)
    ]
    rows += [(301, corpus.generate_text(rng, 40_000)), *corpus.EDGE_CASE_ROWS]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(rows, 2), "score", "role"
    )
    scored = score_documents(input_df, F.pmod("doc_id", 4) == 0)
    expected = brute_force_scores(
        rows, lambda n: n is not None and n % 4 == 0, scored.weights
    )
    actual = [(row[:4], row[4:]) for row in collect_sorted_rows(scored.scores)]
    assert actual == [(row[:4], pytest.approx(row[4:], rel=1e-9)) for row in expected]
    assert scored.weights.sum(axis=1) == pytest.approx(1)
    assert not scored.weights[: 2 * OCTAVES, 2:].any()
    assert not scored.weights[: 3 * OCTAVES, 3].any()


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[1 / 3, 1 / 3, 1 / 3], [0.8, 0.2, 0.0]])
    counts = 10**6 * np.array([0.25, 0.75]) @ components
    weights = fit_mixture_weights(np.full(3, OCTAVES + 5), components.T, counts)
    assert weights[OCTAVES + 5] == pytest.approx([0.25, 0.75], abs=1e-3)


def test_bigram_weight_is_high_only_when_word_order_is_predictive():
    rng = Random(2)
    phrases = [corpus.generate_text(rng, 12) for _ in range(60)]
    phrase_rows = [(n, " ".join(rng.sample(phrases, 5))) for n in range(400)]
    shuffled_rows = [
        (n, " ".join(rng.sample(text.split(), 60))) for n, text in phrase_rows
    ]
    phrase_weights, shuffled_weights = (
        score_documents(corpus.documents(rows, 1), F.lit(False), order=2).weights[
            2 * OCTAVES + 6
        ]
        for rows in (phrase_rows, shuffled_rows)
    )
    assert phrase_weights[2] > 0.8 and shuffled_weights[2] < 0.2


def test_empty_training_set_and_empty_corpus():
    scored = score_documents(corpus.documents([(1, "a b")]), F.lit(True), order=1)
    assert collect_sorted_rows(scored.scores) == [(1, True, 3, 0, 0.0, 0.0)]
    assert score_documents(corpus.documents([]), F.lit(False)).scores.collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in actual
    )
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
