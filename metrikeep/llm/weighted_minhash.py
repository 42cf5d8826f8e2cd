"""Improved consistent weighted sampling (Ioffe, ICDM 2010) and weighted Jaccard similarity."""

from __future__ import annotations

from functools import cache

import numpy as np

from metrikeep.llm.arrays import chain_hashes

# A feature's three random variables come from lookup tables, each indexed by different hash bits.
TABLE_BITS = 12
FEATURES_PER_BATCH = 1024


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of `n_samples` hashes.

    Requires one or more 64-bit `features` with positive `weights`. Two signatures match at a given
    position with probability equal to the `weighted_jaccard` of their vectors.
    """
    rates, offsets, log_scales = _random_tables(n_samples)
    running_min = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    sample_idx = np.arange(n_samples)
    for start in range(0, len(features), FEATURES_PER_BATCH):
        batch = features[start : start + FEATURES_PER_BATCH]
        log_weights = np.log(
            weights[start : start + FEATURES_PER_BATCH], dtype=np.float32
        )
        rate, offset, log_scale = (
            table[
                (batch >> np.uint64(64 - TABLE_BITS * position)).view(np.int64)
                % len(table)
            ]
            for position, table in enumerate((rates, offsets, log_scales), 1)
        )
        level = np.floor(log_weights[:, None] / rate + offset)
        log_value = log_scale - rate * (level - offset + 1)
        min_idx = log_value.argmin(axis=0)
        hashes = chain_hashes(
            batch[min_idx], level[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        )
        signature = np.where(
            log_value[min_idx, sample_idx] < running_min, hashes, signature
        )
        running_min = np.minimum(running_min, log_value[min_idx, sample_idx])
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive samples into an LSH key, seeded with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for column in signature.reshape(n_bands, -1).T:
        keys = chain_hashes(keys, column)
    return keys.view(np.int64)


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    total_weight: float,
) -> float:
    """Return the sum of per-feature minimum weights divided by the sum of maximum weights.

    Each vector is (features in ascending order, weights). It may omit features that cannot occur in
    the other, since `total_weight` is the combined weight of both complete vectors.
    """
    (features, weights), (other_features, other_weights) = left, right
    idx = np.searchsorted(other_features, features) % len(other_features)
    intersection = np.minimum(weights, other_weights[idx])[
        other_features[idx] == features
    ].sum()
    return intersection / (total_weight - intersection)


@cache
def _random_tables(n_samples: int) -> tuple[np.ndarray, ...]:
    # Unlike NumPy's newer generators, RandomState is reproducible across versions.
    rng = np.random.RandomState(0)
    shape = (2**TABLE_BITS, n_samples)
    rates, scales = rng.gamma(2, 1, (2, *shape))
    offsets = rng.uniform(0, 1, shape)
    return tuple(table.astype(np.float32) for table in (rates, offsets, np.log(scales)))
