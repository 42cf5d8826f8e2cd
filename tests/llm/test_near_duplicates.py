"""Tests for near-duplicate clustering against all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from metrikeep.llm import near_duplicates, queries
from metrikeep.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from metrikeep.llm.weighted_minhash import weighted_jaccard, weighted_samples
from tests.llm import corpus


def brute_force_components(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Map each document id to the lowest id in its connected component."""
    counts = {}
    for text in {text for _, text in rows}:
        words = text.encode().lower().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = {
        s: (1 + math.log((1 + len(counts)) / (1 + n))) ** 0.5
        for s, n in doc_freqs.items()
    }
    totals = {
        text: sum(n * idf[s] for s, n in tf.items()) for text, tf in counts.items()
    }

    components = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, text_a), (id_b, text_b) in combinations(rows, 2):
        shared = counts[text_a].keys() & counts[text_b].keys()
        intersection = sum(
            min(counts[text_a][s], counts[text_b][s]) * idf[s] for s in shared
        )
        if intersection >= 0.8 * (totals[text_a] + totals[text_b] - intersection):
            low, high = sorted((components[id_a], components[id_b]))
            if low != high:
                components = {
                    doc_id: low if old == high else old
                    for doc_id, old in components.items()
                }
    return components


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


def generate_near_duplicate_clusters() -> list[tuple[int, str]]:
    """Generate star and chain clusters straddling the similarity threshold, plus unrelated texts."""
    rng = Random(1)
    texts = [corpus.words(rng, rng.randrange(1, 200)) for _ in range(60)]
    base = corpus.words(rng, 300)
    texts += [base] * 30 + [apply_random_edits(rng, base, 1 + n % 6) for n in range(90)]
    for n_edits in (2, 3, 4, 5):
        revision = corpus.words(rng, 200)
        texts += [
            revision := apply_random_edits(rng, revision, n_edits) for _ in range(12)
        ]
    boilerplate = corpus.words(rng, 120)
    texts += [boilerplate + corpus.words(rng, n) for n in range(0, 40, 2)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("n_features", [3, 300, 5000])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_features):
    rng = np.random.default_rng(n_features)
    errors = []
    for _ in range(60):
        features = np.sort(rng.integers(0, 2**64, n_features, np.uint64))
        left, right = rng.uniform(0.1, 30, (2, n_features))
        expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        actual = weighted_jaccard(
            (features, left), (features, right), left.sum() + right.sum()
        )
        assert actual == pytest.approx(expected)
        collisions = weighted_samples(features, left, 100) == weighted_samples(
            features, right, 100
        )
        errors.append(collisions.mean() - expected)
    assert abs(np.mean(errors)) < 0.02


def test_clusters_match_brute_force():
    rows = generate_near_duplicate_clusters()
    actual = duplicate_classes(corpus.documents(rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_components(rows)
    assert all(row.is_first == (row.doc_id == row.class_id) for row in actual)


def test_tiling_large_buckets_preserves_clusters(monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 9000)
    rows = generate_near_duplicate_clusters()
    actual = duplicate_classes(
        corpus.documents(rows), SimilarityConfig(n_bands=8, band_size=1)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_components(rows)


def test_near_duplicates_covering_a_third_of_corpus_form_one_cluster():
    rng = Random(3)
    base = corpus.words(rng, 150)
    texts = [base, *(apply_random_edits(rng, base, 2) for _ in range(999))]
    texts += [corpus.words(rng, 30) for _ in range(2000)]
    actual = duplicate_classes(
        corpus.documents(enumerate(map(" ".join, texts)))
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, n * (n >= 1000)) for n in range(3000)
    ]


def test_keeps_one_row_per_cluster_on_edge_cases():
    rng = Random(2)
    long_doc = corpus.words(rng, 120_000)
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, " ".join(long_doc)),
        (2, "\n".join(apply_random_edits(rng, long_doc, 500))),
        (3, " ".join(long_doc[:60_000] + corpus.words(rng, 60_000))),
        (4, "No  ID at all"),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(rows), "class_id", "is_first"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    actual = deduplicated_df.collect()
    assert sorted(row.doc_id for row in actual) == [-5, -3, -2, -1, -1, 1, 3, 4]
    corpus.assert_columns_preserved(actual, "class_id", "is_first")


def test_duplicate_rows_with_blank_text_or_null_ids():
    result_df = duplicate_classes(
        corpus.documents([(None, None), (None, ""), (7, " "), (7, " ")])
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (None, None, True): 2,
        (7, 7, True): 2,
    }


def test_empty_corpus():
    assert drop_near_duplicates(corpus.documents([])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_data_dir):
    actual = queries.near_duplicate_classes(spark, small_data_dir).collect()
    expected = brute_force_components(
        corpus.read_input_rows(small_data_dir, "documents", "doc_id", "text")
    )
    assert {row.doc_id: row.class_id for row in actual} == expected
