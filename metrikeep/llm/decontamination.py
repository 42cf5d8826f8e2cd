"""Detect benchmark passages in a corpus to keep test data out of the training set.

Both inputs are normalized to lowercase words, each preceded by a single space. Every word n-gram
of a benchmark item is then a byte pattern, and a single Wu-Manber scan searches for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from metrikeep.llm import arrays
from metrikeep.llm.frames import prepare_workers, make_text_udf, unpack_row, utf8_bytes
from metrikeep.llm.words import ALPHANUMERIC_TRANSLATION, SPACE, Words, split_words
from metrikeep.llm.wu_manber import PatternSet
from metrikeep.sources.scratch import materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. The lookup tables are about 20 times this size.
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_HITS_SCHEMA = "n_words BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words`, `hit_words` and `item_ids`, replacing any existing columns of those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    `benchmark` row (item_id, text) is split into n-grams of `window_words` words; a shorter item
    forms a single n-gram. `hit_words` holds the zero-based indexes of document words covered by a
    match, and `item_ids` the matching items' ids as strings. Both are sorted and deduplicated.

    The corpus is never shuffled. A benchmark larger than `bytes_per_pass` requires multiple passes.

    Null and empty texts have no words in either input, and long texts are searched in full. Items
    with a null id still match but are omitted from `item_ids`. Duplicate items count once,
    duplicate documents get identical results, and an empty benchmark matches nothing.
    """
    return unpack_row(_with_hits(documents, benchmark, window_words, bytes_per_pass))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no `mark_contamination` hits, preserving the input schema."""
    marked = _with_hits(documents, benchmark, window_words, BENCHMARK_BYTES_PER_PASS)
    return marked.where(F.size("hit_words") == 0).select("row.*")


class BenchmarkIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = split_words(
            pa.array([text for _, text in items], pa.binary()), ALPHANUMERIC_TRANSLATION
        )
        data, word_starts = _join_words(words)
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        item_indexes = np.repeat(np.arange(len(items)), n_windows)
        first_words = arrays.concat_ranges(words.bounds[:-1], n_windows)
        sizes = np.minimum(n_words, window_words)[item_indexes]
        # Include the trailing space so the last word cannot match a prefix of a longer word.
        starts = word_starts[first_words]
        ends = word_starts[first_words + sizes] + 1

        normalized, ids_by_pattern = data.tobytes(), {}
        canonical_ids = (
            ids_by_pattern.setdefault(normalized[start:end], window_id)
            for window_id, (start, end) in enumerate(zip(starts, ends, strict=True))
        )
        window_ids, self.items = _distinct_pairs(
            np.fromiter(canonical_ids, np.int64), item_indexes
        )
        self.item_bounds = arrays.run_offsets(window_ids)
        distinct_ids = window_ids[self.item_bounds[:-1]]
        self.sizes = sizes[distinct_ids]
        self.windows = PatternSet(
            data, starts[distinct_ids], (ends - starts)[distinct_ids]
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word indexes and matching item ids for each text."""
        words = split_words(texts, ALPHANUMERIC_TRANSLATION)
        data, word_starts = _join_words(words)
        positions, windows = self.windows.find(data)
        first_words = np.searchsorted(word_starts, positions)
        rows = np.searchsorted(words.bounds, first_words, "right") - 1
        within_row = first_words + self.sizes[windows] <= words.bounds[rows + 1]
        first_words = first_words[within_row]
        rows = rows[within_row]
        windows = windows[within_row]

        start_counts = np.bincount(first_words, minlength=len(word_starts))
        end_counts = np.bincount(
            first_words + self.sizes[windows], minlength=len(word_starts)
        )
        hits = np.flatnonzero(np.cumsum(start_counts - end_counts))
        hit_offsets = np.searchsorted(hits, words.bounds)
        hits -= np.repeat(words.bounds[:-1], np.diff(hit_offsets))

        rows, windows = _distinct_pairs(rows, windows)
        n_items = self.item_bounds[windows + 1] - self.item_bounds[windows]
        items = self.items[arrays.concat_ranges(self.item_bounds[windows], n_items)]
        rows, items = _distinct_pairs(np.repeat(rows, n_items), items)
        item_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
        return arrays.struct_array(
            n_words=np.diff(words.bounds),
            hit_words=arrays.list_array(hits, hit_offsets),
            item_ids=arrays.list_array(self.item_ids.take(items), item_offsets),
        )


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, bytes_per_pass: int
) -> DataFrame:
    spark = documents.sparkSession
    prepare_workers(spark)
    empty = F.array()
    df = documents.select(F.struct("*"), empty, empty).toDF(
        "row", "hit_words", "item_ids"
    )
    for pass_index, items in enumerate(
        _batch_benchmark_items(benchmark, bytes_per_pass)
    ):
        if pass_index:
            df = materialize(df, "contamination")
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, window_words))
        search_udf = make_text_udf(
            lambda texts, index=index: index.value.search(texts), _HITS_SCHEMA
        )
        merged_columns = (
            F.sort_array(F.array_compact(F.array_union(name, f"found.{name}"))).alias(
                name
            )
            for name in ("hit_words", "item_ids")
        )
        df = df.withColumn(
            "found", F.explode(F.array(search_udf(utf8_bytes("row.text"))))
        )
        df = df.select("row", "found.n_words", *merged_columns)
    return df


def _batch_benchmark_items(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield at least one batch of items. Only a single-item batch can exceed `max_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes().alias("text")
    )
    batch, n_bytes = [], 0
    for item in items.toLocalIterator(prefetchPartitions=True):
        size = len(item.text) + arrays.ROW_BYTES
        if batch and n_bytes + size > max_bytes:
            yield batch
            batch, n_bytes = [], 0
        batch.append(item)
        n_bytes += size
    yield batch


def _join_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the words joined and surrounded by single spaces, and the offset of every space."""
    data, word_starts = words.framed(b" ")
    return np.append(data, np.uint8(SPACE)), word_starts


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of 31-bit integers in ascending order."""
    return np.divmod(np.unique(first << 31 | second), 1 << 31)
