"""Toxicity classification based on compressed size under two zstandard dictionaries.

Each text is split into fixed-size word windows. A window is flagged as toxic if the toxic
dictionary compresses it to fewer bytes than the ordinary (non-toxic) one, by at least a margin. The
score comes from the span with the highest length-penalized count of toxic windows, so surrounding
non-toxic text does not mask it.

Toxic text consists mostly of non-toxic words. Zstandard's built-in trainer selects by frequency
alone, so the differences between its dictionaries are dominated by noise. Instead, each dictionary
here holds the discriminative words of its class, followed by the shared common words at identical
match offsets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrikeep.llm import arrays
from metrikeep.llm.frames import (
    prepare_workers,
    make_text_udf,
    valid_text,
    with_struct_fields,
)
from metrikeep.llm.words import ALPHANUMERIC_TRANSLATION, Words, split_words

# Per-class limits on the training sample: document count and total bytes.
MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 6 * 2**20

WINDOW_WORDS = 8
WORD_START, WORD_END = b" ", b"\n"
# Zstandard skips match finding in the last bytes of its input, and stores the input uncompressed if
# the gain is too small. Either would hide savings, so each window is padded with a repeated byte.
WINDOW_PADDING = b"\x01" * 64
COMPRESSION_LEVEL, MIN_MATCH_BYTES = 9, 6

COMMON_WORDS = 30_000
MAX_TYPICAL_WORDS = 4000
MAX_WORD_BYTES = 64
# A word is typical of a class if its stem (byte prefix) is significantly overrepresented there.
STEM_BYTES = range(4, 17)
MIN_STEM_RATIO, MIN_WORD_RATIO = 8, 4
MIN_LOG_LIKELIHOOD_RATIO = 12

CALIBRATION_FOLDS = 5
MARGINS = range(1, 6)
# Span length penalty: this many windows cancel out one toxic window.
WINDOWS_PER_HIT = 25
NEWTON_STEPS, RIDGE = 50, 1e-4

TOXICITY_THRESHOLD = 0.5

_MODEL_SCHEMA = pa.schema(
    {
        "dictionaries": pa.list_(pa.binary()),
        "margin": pa.int64(),
        "slope": pa.float64(),
        "intercept": pa.float64(),
    }
)
_SCORES_SCHEMA = "score DOUBLE, n_windows BIGINT, n_toxic_windows BIGINT"


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and per-text window offsets."""
        words = _tokenize(texts)
        data, word_starts = words.framed(WORD_START, WORD_END)
        n_windows = -(-np.diff(words.bounds) // WINDOW_WORDS)
        window_indices = arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
        window_starts = (
            np.repeat(words.bounds[:-1], n_windows) + window_indices * WINDOW_WORDS
        )
        unpadded = arrays.binary_array(
            data, np.append(word_starts[window_starts], len(data))
        )
        windows = pc.binary_join_element_wise(unpadded, WINDOW_PADDING, b"").to_numpy(
            False
        )
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(self._compressor(dictionary).compress, windows)), np.int64
            )
            for dictionary in self
        )
        return ordinary_sizes - toxic_sizes, arrays.lengths_to_offsets(n_windows)

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL, dict_size=max(map(len, self)), min_match=MIN_MATCH_BYTES
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Flags windows that save at least `margin` bytes and scores texts with a logistic model."""

    dictionaries: CompressionDictionaries
    margin: int
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        savings, offsets = self.dictionaries.savings(texts)
        toxic_mask = savings >= self.margin
        return arrays.struct_array(
            score=_logistic(
                self.slope * _toxicity_evidence(toxic_mask, offsets) + self.intercept
            ),
            n_windows=np.diff(offsets),
            n_toxic_windows=arrays.row_sums(toxic_mask, offsets),
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the `documents` labelled 1 or 0 in `labels` (doc_id, toxic).

    A single task fits the model on a deterministic random sample of untruncated texts, capped at
    `max_examples` and `max_example_bytes` per class. The margin and score are calibrated on
    held-out folds, weighted to match the fraction of toxic labels.

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. If
    there are no toxic examples, the model scores every text as 0.
    """
    labelled = (
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    ordinary, toxic = (
        labelled.where(F.col("toxic") == label)
        .orderBy(sample_order)
        .limit(max_examples)
        for label in (False, True)
    )
    cumulative_window = Window.partitionBy("toxic").orderBy(sample_order)
    sample = (
        documents.select("doc_id", valid_text().alias("text"))
        .join(F.broadcast(ordinary.union(toxic)), "doc_id")
        .where(F.octet_length("text") <= max_example_bytes)
        .groupBy("toxic", "doc_id")
        .agg(F.min("text").alias("text"))
        .withColumn("n_bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .where(F.col("n_bytes") <= max_example_bytes)
    )
    toxic_fraction = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0]

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("toxic", "n_bytes", "text")]
        )
        texts = examples["text"].combine_chunks()
        is_toxic = examples["toxic"].to_numpy()
        fields = vars(fit_toxicity(texts, is_toxic, toxic_fraction))
        return pa.Table.from_pylist([fields], _MODEL_SCHEMA)

    prepare_workers(documents.sparkSession)
    model_row = (
        sample.groupBy().applyInArrow(fit, from_arrow_schema(_MODEL_SCHEMA)).first()
    )
    if model_row is None:
        return fit_toxicity(pa.array([], pa.string()), np.zeros(0, bool), 0.0)
    return ToxicityModel(
        CompressionDictionaries(*model_row.dictionaries), *model_row[1:]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score`, `n_windows` and `n_toxic_windows` columns.

    The score, from 0 to 1, is the estimated probability that `text` is toxic, and depends on no
    other column. Long texts are not truncated. A null or empty text has no windows and scores the
    same as any text without toxic windows. Duplicate rows get the same score, and empty input
    produces empty output.
    """
    prepare_workers(documents.sparkSession)
    return with_struct_fields(
        documents, make_text_udf(model.score, _SCORES_SCHEMA)(valid_text())
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows that score below `TOXICITY_THRESHOLD`, preserving the input columns."""
    scored = score_toxicity(
        documents.select("text", F.struct("*").alias("original")), model
    )
    return scored.where(F.col("score") < TOXICITY_THRESHOLD).select("original.*")


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, toxic_fraction: float
) -> ToxicityModel:
    """Fit a model to sampled texts, using the population's `toxic_fraction` as the class prior."""
    trainer = _DictionaryTrainer(texts)
    dictionaries = trainer.train(~is_toxic, is_toxic)
    if not is_toxic.any():
        return ToxicityModel(dictionaries, MARGINS[0], 0.0, -np.inf)

    evidence = np.zeros((len(MARGINS), len(texts)))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = np.arange(len(texts)) % CALIBRATION_FOLDS == fold
        fold_dictionaries = trainer.train(
            ~is_toxic & ~is_held_out, is_toxic & ~is_held_out
        )
        savings, offsets = fold_dictionaries.savings(texts.filter(is_held_out))
        for row, margin in zip(evidence, MARGINS, strict=True):
            row[is_held_out] = _toxicity_evidence(savings >= margin, offsets)

    n_ordinary, n_toxic = np.bincount(is_toxic)
    weights = np.where(
        is_toxic, toxic_fraction / n_toxic, (1 - toxic_fraction) / max(n_ordinary, 1)
    )
    # Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    fits = [_fit_logistic(row, targets, weights * len(texts)) for row in evidence]
    (_, slope, intercept), margin = min(zip(fits, MARGINS, strict=True))
    return ToxicityModel(dictionaries, margin, slope, intercept)


class _DictionaryTrainer:
    """Builds the ordinary and toxic dictionaries from any two subsets of the training texts."""

    def __init__(self, texts: pa.Array):
        words = _tokenize(texts)
        encoded = words.words.dictionary_encode()
        self.entries = pc.binary_join_element_wise(
            WORD_START, encoded.dictionary, WORD_END, b""
        )
        self.fits = pc.binary_length(encoded.dictionary).to_numpy() <= MAX_WORD_BYTES
        self.stems = [
            pc.binary_slice(self.entries, 1, 1 + size)
            .dictionary_encode()
            .indices.to_numpy()
            for size in STEM_BYTES
        ]
        # Count each word once per trigram context so that duplicate texts do not inflate counts.
        codes = encoded.indices.to_numpy().astype(np.uint64)
        contexts = reduce(
            arrays.chain_hashes, (np.roll(codes, 1), codes, np.roll(codes, -1))
        )
        order = np.argsort(contexts)
        self.contexts = contexts[order]
        self.codes = codes[order].view(np.int64)
        self.text_of = arrays.row_numbers(words.bounds)[order]

    def train(
        self, is_ordinary: np.ndarray, is_toxic: np.ndarray
    ) -> CompressionDictionaries:
        ordinary = self._counts(is_ordinary)
        toxic = self._counts(is_toxic)
        typical = self._typical(ordinary, toxic), self._typical(toxic, ordinary)
        shared_counts = ordinary + toxic
        shared_counts[np.concatenate(typical)] = 0
        common = self._most_frequent(shared_counts * (ordinary > 0), COMMON_WORDS)
        # NUL separators prevent a match from extending into the next word.
        contents = (
            self.entries.take(np.concatenate((codes, common))).to_pylist()
            for codes in typical
        )
        return CompressionDictionaries(
            *(b"\0".join([bytes(8), *entries, bytes(8)]) for entries in contents)
        )

    def _counts(self, text_mask: np.ndarray) -> np.ndarray:
        word_mask = text_mask[self.text_of]
        is_new_context = arrays.differs_from_previous(self.contexts[word_mask])
        return np.bincount(
            self.codes[word_mask][is_new_context], minlength=len(self.entries)
        )

    def _typical(
        self, class_counts: np.ndarray, other_counts: np.ndarray
    ) -> np.ndarray:
        if not (class_counts.any() and other_counts.any()):
            return np.zeros(0, np.int64)
        odds = class_counts.sum() / other_counts.sum()
        has_typical_stem = np.zeros(len(class_counts), bool)
        for stems in self.stems:
            n_class = np.bincount(stems, class_counts)
            n_other = np.bincount(stems, other_counts)
            expected_other = np.maximum(n_class + n_other, 1) / (1 + odds)
            llr = n_class * np.log(np.maximum(n_class, 1) / (expected_other * odds))
            llr += n_other * np.log(np.maximum(n_other, 1) / expected_other)
            is_overrepresented = n_class > MIN_STEM_RATIO * odds * n_other
            has_typical_stem |= (
                is_overrepresented & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
            )[stems]
        is_typical = has_typical_stem & (
            class_counts > MIN_WORD_RATIO * odds * other_counts
        )
        return self._most_frequent(class_counts * is_typical, MAX_TYPICAL_WORDS)

    def _most_frequent(self, counts: np.ndarray, limit: int) -> np.ndarray:
        """Return the top `limit` word codes, most frequent last, where matches are cheapest."""
        candidates = np.flatnonzero(counts * self.fits)
        return candidates[np.argsort(counts[candidates], kind="stable")][-limit:]


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)


def _toxicity_evidence(toxic_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum subarray sum of window scores, normalized for text length.

    The maximum expected by chance grows with the logarithm of the text's length.
    """
    window_scores = WINDOWS_PER_HIT * toxic_mask - 1
    span_scores = np.zeros(len(offsets) - 1)
    for i in np.flatnonzero(arrays.row_sums(toxic_mask, offsets)):
        prefix_sums = arrays.lengths_to_offsets(
            window_scores[offsets[i] : offsets[i + 1]]
        )
        span_scores[i] = (
            prefix_sums - np.minimum.accumulate(prefix_sums)
        ).max() / WINDOWS_PER_HIT
    return np.sqrt(span_scores / np.log(np.diff(offsets) + np.e))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    evidence: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps and return (loss, slope, intercept)."""
    inputs = np.stack((evidence, np.ones_like(evidence)))
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        predicted = _logistic(coefficients @ inputs)
        gradient = inputs @ (weights * (predicted - targets)) + RIDGE * coefficients
        hessian = (
            inputs * weights * predicted * (1 - predicted)
        ) @ inputs.T + RIDGE * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    log_odds = coefficients @ inputs
    return (
        float(weights @ (np.logaddexp(0, log_odds) - targets * log_odds)),
        *coefficients.tolist(),
    )
