"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is the substring of `length` bytes at a given position in a document.

1. The corpus is split into shards. Each shard's suffix array makes equal windows adjacent, and its
   longest common prefix (LCP) array identifies them.
2. Merging all pairs of shards would be quadratic, so each window gets an *anchor*: its minimizer,
   the minimum hash of its shorter substrings. Equal windows have equal anchors, and adjacent
   windows usually share one, forming a *window range* (`stretches` in the data). Each range is
   sorted in suffix array order and shuffled by anchor. Ranges with a unique anchor are skipped,
   since they cannot match another shard.
3. Each task merges the sorted runs for its anchors by binary search to find windows that occur in
   more than one shard.

A single search handles multiple window lengths. They share the suffix arrays and the shuffled text,
because a longer window uses the anchor of the shortest window at the same position.

Hashes are used only for partitioning. Every duplicate is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrikeep.llm import arrays
from metrikeep.llm.frames import (
    prepare_workers,
    row_key,
    make_text_udf,
    utf8_bytes,
    join_results,
)
from metrikeep.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from metrikeep.operators.skew import salted_join
from metrikeep.sources.scratch import SaveFn, materialize, workspace

WINDOW_BYTES = 400
# Roughly 50 short words.
PASSAGE_BYTES = 250
SHARD_BYTES = 2**19
SEGMENTS_PER_SHARD = 4

# Window offsets within a range are stored as uint8.
MAX_STRETCH_WINDOWS = 256
# Indices into the list of window lengths are also stored as uint8.
MAX_LENGTHS = 256
# Skewed anchors with more windows than this are split across tasks by the full window's hash.
WINDOWS_PER_PART = 2**20
# Target size of the window data that a task materializes at once while merging.
MERGE_BYTES = 2**24

_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SEGMENT_TYPE = pa.struct({"key": _KEY_TYPE, "start": pa.int64()})
_WINDOW_RANGES_SCHEMA = pa.schema(
    {
        "segment": _SEGMENT_TYPE,
        "first": pa.int64(),
        "n_windows": pa.int64(),
        "anchor": pa.int64(),
    }
)
_SPANS_SCHEMA = pa.schema(
    {"key": _KEY_TYPE, "start": pa.int64(), "end": pa.int64(), "length": pa.int64()}
)
# A run holds a document `excerpt` and, in `order`, its window offsets sorted by length and then by
# content. `kinds` holds each window's index into the list of lengths.
_RUNS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "part": pa.int64(),
        "excerpt": pa.binary(),
        "order": pa.binary(),
        "kinds": pa.binary(),
    }
)
_SHARD_RESULTS_SCHEMA = pa.schema([*_SPANS_SCHEMA, *_RUNS_SCHEMA])


def mark_repeated_spans(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `spans`: the maximal byte ranges (start, end) of `text` covered by repeated windows.

    A window is repeated if it occurs at any other position, in the same document or another. All
    occurrences are marked, including the first. Windows never cross document boundaries.

    Null, empty and short texts have no spans, and long texts are split across shards. Duplicate
    rows count as repeats. IDs may be null or non-unique. Empty input returns no rows, and an
    existing `spans` column is replaced. `shard_bytes` does not affect the result.
    """
    marked_df = mark_spans_by_length(documents, [length], shard_bytes)
    return marked_df.withColumn("spans", F.col("spans")[length])


def mark_spans_by_length(
    documents: DataFrame, lengths: Iterable[int], shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Like `mark_repeated_spans`, but `spans` is a map from each of `lengths` to its spans."""
    lengths = sorted(set(lengths))
    if not 1 <= len(lengths) <= MAX_LENGTHS:
        raise ValueError(
            f"a search takes 1 to {MAX_LENGTHS} lengths, not {len(lengths)}"
        )
    segment_bytes = max(1, shard_bytes // SEGMENTS_PER_SHARD)
    for length in lengths:
        if length < 1 or shard_bytes + segment_bytes + length > MAX_SHARD_BYTES:
            raise ValueError(
                f"cannot search for {length} bytes in shards of {shard_bytes}"
            )
    spark = documents.sparkSession
    prepare_workers(spark)
    segments_df = _split_segments(documents, lengths, segment_bytes)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.text_blocks(batches, shard_bytes):
            yield from _search_shard(shard, lengths, segment_bytes)

    with workspace(spark, "suffix-arrays") as save:
        ranges_df = _find_shared_window_ranges(segments_df, lengths, shard_bytes, save)
        shards_df = segments_df.join(ranges_df, "segment", "left")
        results_df = save(
            shards_df.mapInArrow(
                search_shards, from_arrow_schema(_SHARD_RESULTS_SCHEMA)
            ),
            "findings",
        )
        intra_shard_df = results_df.where(F.col("anchor").isNull()).select(
            *_SPANS_SCHEMA.names
        )
        cross_shard_df = _merge_shards(
            results_df.where(F.col("anchor").isNotNull()), lengths
        )
        merged_df = _merge_overlapping_spans(
            intra_shard_df.union(cross_shard_df), lengths
        )
        spans_df = materialize(merged_df, "repeated-spans")
    empty_spans = _map_by_length(lengths, lambda _: F.array())
    return join_results(documents, spans_df).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def remove_repeated_spans(
    documents: DataFrame, length: int = WINDOW_BYTES
) -> DataFrame:
    """Remove the spans found by `mark_repeated_spans` from `text`, keeping the same columns.

    A character is removed if a span covers any of its bytes. Documents whose text is removed
    entirely are dropped. Documents without spans are unchanged, even if their text is null or empty.
    """
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("original"))
    has_spans = F.size("spans") > 0
    strip_spans_udf = make_text_udf(
        partial(_strip_spans, whole_characters=True), "BINARY"
    )
    remainder = strip_spans_udf(F.when(has_spans, utf8_bytes()), "spans").cast("string")
    text = F.when(has_spans, F.col("remainder")).otherwise(F.col("text"))
    return (
        mark_repeated_spans(packed_df, length)
        .withColumn("remainder", F.explode(F.array(remainder)))
        .where(~has_spans | (F.col("remainder") != ""))
        .select(F.col("original").withField("text", text).alias("original"))
        .select("original.*")
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of binary `text` outside `spans`, which must be sorted and disjoint."""
    return make_text_udf(partial(_strip_spans, whole_characters=False), "BINARY")(
        text, spans
    )


def covered_size(spans: Column) -> Column:
    """Return the total number of bytes covered by the disjoint `spans`."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _split_segments(documents: DataFrame, lengths: list[int], stride: int) -> DataFrame:
    """Split texts into overlapping (segment, text) rows, each with up to `stride` window starts."""
    last_window_start = (F.octet_length("text") - min(lengths)).cast("bigint")
    size = stride + max(lengths) - 1
    return (
        documents.where(last_window_start >= 0)
        .select(row_key(), utf8_bytes().alias("text"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_window_start, F.lit(stride)))
        )
        .select(
            F.struct("key", "start").alias("segment"),
            F.substring("text", F.col("start").cast("int") + 1, size).alias("text"),
        )
    )


def _find_shared_window_ranges(
    segments_df: DataFrame, lengths: list[int], block_bytes: int, save: SaveFn
) -> DataFrame:
    """Return (segment, stretches) rows for window ranges that share an anchor with another range."""

    def find_window_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, block_bytes):
            yield _split_window_ranges(block, min(lengths))

    ranges_df = save(
        segments_df.mapInArrow(
            find_window_ranges, from_arrow_schema(_WINDOW_RANGES_SCHEMA)
        ),
        "stretches",
    )
    shared_anchors_df = (
        ranges_df.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            (F.sum("n_windows") * len(lengths)).alias("n_windows"),
        )
        .where(F.col("n") > 1)
        .select(
            "anchor", F.ceil(F.col("n_windows") / WINDOWS_PER_PART).alias("n_parts")
        )
    )
    window_range = F.struct("first", "n_windows", "anchor", "n_parts")
    shared_df = salted_join(ranges_df, shared_anchors_df, "anchor")
    return save(
        shared_df.groupBy("segment").agg(
            F.collect_set(window_range).alias("stretches")
        ),
        "shared",
    )


def _split_window_ranges(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Split each segment into ranges of consecutive windows with the same anchor."""
    data, offsets = arrays.flatten_bytes(block["text"])
    ngram_size = max(length - MAX_STRETCH_WINDOWS + 1, -(-length // 3))
    anchors = _widen_windows(
        _rolling_hashes(data, ngram_size), 1, length - ngram_size + 1, np.minimum
    )
    is_range_start = arrays.differs_from_previous(anchors)
    is_range_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_range_start)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[segment_idx + 1] - length + 1
    )

    # Split oversized ranges (periodic text never changes anchor) and drop cross-segment windows.
    n_chunks = np.maximum(-((starts - ends) // MAX_STRETCH_WINDOWS), 0)
    starts, ends, segment_idx = (
        np.repeat(values, n_chunks) for values in (starts, ends, segment_idx)
    )
    starts += (
        arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks) * MAX_STRETCH_WINDOWS
    )
    columns = [
        block["segment"].take(segment_idx),
        starts - offsets[segment_idx],
        np.minimum(ends - starts, MAX_STRETCH_WINDOWS),
        anchors[starts].view(np.int64),
    ]
    return pa.record_batch(columns, schema=_WINDOW_RANGES_SCHEMA)


def _search_shard(
    shard: pa.RecordBatch, lengths: list[int], stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a shard, then its sorted runs for the cross-shard merge."""
    data, offsets = arrays.flatten_bytes(shard["text"])
    order = build_suffix_array(data)
    lcp = build_lcp_array(data, order, max(lengths))
    # Prune early: most suffixes have neither a local duplicate nor a candidate in another shard.
    range_by_position = _window_range_indices(shard, offsets)
    matches = lcp >= min(lengths)
    candidate_idx = np.flatnonzero(
        matches | np.append(matches[1:], False) | (range_by_position >= 0)[order]
    )
    order = order[candidate_idx]
    lcp = lcp[candidate_idx]

    # Maximum window length per suffix. Starts at or beyond `stride` belong to the next segment.
    row_idx = np.repeat(np.arange(shard.num_rows, dtype=np.int32), np.diff(offsets))[
        order
    ]
    max_window_bytes = np.where(
        order - offsets[row_idx] < stride, offsets[row_idx + 1] - order, 0
    )

    segments = pa.RecordBatch.from_struct_array(shard["segment"])
    distinct_windows = []
    for kind, length in enumerate(lengths):
        valid_idx = np.flatnonzero(max_window_bytes >= length)
        starts = order[valid_idx]
        is_first = arrays.differs_from_previous(np.cumsum(lcp < length)[valid_idx])
        is_repeated = ~(is_first & np.append(is_first[1:], True))
        spans = _covered_spans(starts[is_repeated], offsets, segments, length)
        null_columns = [pa.nulls(spans.num_rows, field.type) for field in _RUNS_SCHEMA]
        yield pa.record_batch(
            [*spans.columns, *null_columns], schema=_SHARD_RESULTS_SCHEMA
        )
        starts = starts[is_first]
        distinct_windows.append(
            (starts, np.full(len(starts), kind, np.uint8), is_repeated[is_first])
        )
    yield _build_sorted_runs(
        shard,
        range_by_position,
        *map(np.concatenate, zip(*distinct_windows, strict=True)),
        lengths,
    )


def _window_range_indices(shard: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Map each shard position to the index of its shared window range, or -1 if it has none."""
    ranges, range_offsets = arrays.flatten_lists(shard["stretches"])
    starts, n_windows = (
        ranges.field(name).to_numpy() for name in ("first", "n_windows")
    )
    positions = arrays.concat_ranges(
        offsets[arrays.row_numbers(range_offsets)] + starts, n_windows
    )
    range_by_position = np.full(offsets[-1], -1, np.int32)
    range_by_position[positions] = np.repeat(np.arange(len(ranges)), n_windows)
    return range_by_position


def _build_sorted_runs(
    shard: pa.RecordBatch,
    range_by_position: np.ndarray,
    starts: np.ndarray,
    kinds: np.ndarray,
    is_repeated: np.ndarray,
    lengths: list[int],
) -> pa.RecordBatch:
    """Group distinct windows, presorted by length and content, into one run per range and part."""
    data, offsets = arrays.flatten_bytes(shard["text"])
    ranges, range_offsets = arrays.flatten_lists(shard["stretches"])
    anchors, n_parts = (ranges.field(name).to_numpy() for name in ("anchor", "n_parts"))
    segment_by_range = arrays.row_numbers(range_offsets)

    window_idx = np.flatnonzero(range_by_position[starts] >= 0)
    range_idx, part = range_by_position[starts[window_idx]], np.zeros(
        len(window_idx), np.int64
    )
    if (n_parts > 1).any():
        for kind, length in enumerate(lengths):
            length_mask = kinds[window_idx] == kind
            hashes = _rolling_hashes(data, length)[starts[window_idx[length_mask]]]
            part[length_mask] = (hashes.view(np.int64) >> 32) % n_parts[
                range_idx[length_mask]
            ]
    # Downcast the keys: NumPy uses linear-time radix sort for types of up to 16 bits.
    sort_idx = np.lexsort(
        [k.astype(np.min_scalar_type(k.max(initial=0))) for k in (part, range_idx)]
    )
    window_idx, range_idx, part = (
        window_idx[sort_idx],
        range_idx[sort_idx],
        part[sort_idx],
    )
    starts = starts[window_idx]
    kinds = kinds[window_idx]
    run_offsets = arrays.run_offsets(range_idx, part)
    run_starts = run_offsets[:-1]
    excerpt_starts = np.minimum.reduceat(starts, run_starts)
    sizes = (
        np.maximum.reduceat(starts + np.take(lengths, kinds), run_starts)
        - excerpt_starts
    )

    # Runs already known to repeat are only used to match other runs, so omit their source location.
    is_known_duplicate = np.logical_and.reduceat(is_repeated[window_idx], run_starts)
    segment_idx = segment_by_range[range_idx[run_starts]]
    start = (
        shard["segment"].field("start").to_numpy()[segment_idx]
        + excerpt_starts
        - offsets[segment_idx]
    )
    columns = [
        shard["segment"]
        .field("key")
        .take(pa.array(segment_idx, mask=is_known_duplicate)),
        np.where(is_known_duplicate, 0, start),
        np.where(is_known_duplicate, 0, start + sizes),
        pa.nulls(len(run_starts), pa.int64()),
        anchors[range_idx[run_starts]],
        part[run_starts],
        arrays.binary_array(
            data[arrays.concat_ranges(excerpt_starts, sizes)],
            arrays.lengths_to_offsets(sizes),
        ),
        arrays.binary_array(
            (starts - np.repeat(excerpt_starts, np.diff(run_offsets))).astype(np.uint8),
            run_offsets,
        ),
        arrays.binary_array(kinds, run_offsets),
    ]
    return pa.record_batch(columns, schema=_SHARD_RESULTS_SCHEMA)


def _merge_shards(runs_df: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the spans of windows that occur in more than one run."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_runs = pa.RecordBatch.from_pylist([], _SHARD_RESULTS_SCHEMA)
        for batch in batches:
            runs = pa.concat_batches([pending_runs, batch.cast(_SHARD_RESULTS_SCHEMA)])
            distinct_runs, duplicate_spans = _deduplicate_runs(runs)
            last_group_start = _group_offsets(distinct_runs)[-2]
            for kind, length in enumerate(lengths):
                yield _duplicate_excerpt_spans(duplicate_spans, length)
                yield _merge_groups(distinct_runs[:last_group_start], kind, length)
            pending_runs = distinct_runs[last_group_start:]
        for kind, length in enumerate(lengths):
            yield _merge_groups(pending_runs, kind, length)

    # Deduplicate null-key runs: a very common passage produces the same one in every shard.
    known_duplicates_df = runs_df.where(F.col("key").isNull()).distinct()
    return (
        runs_df.where(F.col("key").isNotNull())
        .union(known_duplicates_df)
        .repartition("anchor", "part")
        .sortWithinPartitions(*_RUNS_SCHEMA.names)
        .mapInArrow(merge_partition, from_arrow_schema(_SPANS_SCHEMA))
        .where(F.col("key").isNotNull())
    )


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate adjacent runs, returning the distinct runs and the spans of all duplicates."""
    column_matches = [
        pc.equal(runs[name][1:], runs[name][:-1]).to_numpy(False)
        for name in _RUNS_SCHEMA.names
    ]
    equals_previous = np.append(False, np.logical_and.reduce(column_matches))
    has_duplicate = equals_previous | np.append(equals_previous[1:], False)
    return runs.filter(~equals_previous), runs.select(_SPANS_SCHEMA.names).filter(
        has_duplicate
    )


def _duplicate_excerpt_spans(duplicates: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of duplicate excerpts that are at least `length` bytes long."""
    spans = duplicates.filter(
        duplicates["end"].to_numpy() - duplicates["start"].to_numpy() >= length
    )
    columns = [
        spans["key"],
        spans["start"],
        spans["end"],
        np.full(spans.num_rows, length),
    ]
    return pa.record_batch(columns, schema=_SPANS_SCHEMA)


def _group_offsets(runs: pa.RecordBatch) -> np.ndarray:
    return arrays.run_offsets(runs["anchor"].to_numpy(), runs["part"].to_numpy())


def _merge_groups(runs: pa.RecordBatch, kind: int, length: int) -> pa.RecordBatch:
    """Merge windows of one length by (anchor, part) and return the spans of duplicates."""
    n_runs = np.diff(_group_offsets(runs))
    runs = runs.filter(np.repeat(n_runs > 1, n_runs))
    if not runs.num_rows:
        return runs.select(_SPANS_SCHEMA.names)
    data, excerpt_offsets = arrays.flatten_bytes(runs["excerpt"])
    window_offsets, run_offsets = arrays.flatten_bytes(runs["order"])
    length_mask = arrays.flatten_bytes(runs["kinds"])[0] == kind
    run_ids = arrays.row_numbers(run_offsets)[length_mask]
    starts = excerpt_offsets[run_ids] + window_offsets[length_mask]
    group_ids = arrays.row_numbers(_group_offsets(runs))[run_ids]

    max_windows = max(1, MERGE_BYTES // length)
    n_buckets = -(-np.bincount(group_ids) // max_windows)
    if (n_buckets > 1).any():
        # Bucket on different hash bits from those used to assign `part`.
        hash_bits = _rolling_hashes(data, length)[starts].view(np.int64) >> 8 & 0xFFFFFF
        group_ids = (
            arrays.lengths_to_offsets(n_buckets)[group_ids]
            + hash_bits % n_buckets[group_ids]
        )
        sort_idx = np.argsort(group_ids, kind="stable")
        starts = starts[sort_idx]
        run_ids = run_ids[sort_idx]
        group_ids = group_ids[sort_idx]

    group_offsets = arrays.run_offsets(group_ids)
    repeated_starts = [starts[:0]]
    for chunk in arrays.slices_by_size(np.diff(group_offsets), max_windows):
        windows = slice(group_offsets[chunk.start], group_offsets[chunk.stop])
        repeated_starts.append(
            merge_runs(
                data, starts[windows], run_ids[windows], group_ids[windows], length
            )
        )
    return _covered_spans(
        np.concatenate(repeated_starts), excerpt_offsets, runs, length
    )


def _covered_spans(
    starts: np.ndarray, offsets: np.ndarray, sources: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Convert window starts in concatenated texts to document spans via `sources` (key, start)."""
    starts = np.sort(starts)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    span_offsets = arrays.run_offsets(
        row_idx, np.cumsum(np.diff(starts, prepend=0) > length)
    )
    row_idx = row_idx[span_offsets[:-1]]
    shift = sources["start"].to_numpy()[row_idx] - offsets[row_idx]
    first_start = starts[span_offsets[:-1]] + shift
    last_start = starts[span_offsets[1:] - 1] + shift
    columns = [
        sources["key"].take(row_idx),
        first_start,
        last_start + length,
        np.full(len(row_idx), length),
    ]
    return pa.record_batch(columns, schema=_SPANS_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame, lengths: list[int]) -> DataFrame:
    """Merge adjacent or overlapping spans per document and length into (key, spans) rows."""

    def collect_spans(length: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("length") == length, F.col("span")))
        )

    window_spec = Window.partitionBy("key", "length").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .repartition("key")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "length", "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(_map_by_length(lengths, collect_spans).alias("spans"))
    )


def _map_by_length(lengths: list[int], value: Callable[[int], Column]) -> Column:
    return F.map_from_arrays(F.lit(lengths), F.array(*map(value, lengths)))


def _strip_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    remainders = []
    for text, text_spans in zip(
        texts.fill_null(b"").to_pylist(), spans.to_pylist(), strict=True
    ):
        offsets = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        pieces = [
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        remainders.append(b"".join(pieces))
    return pa.array(remainders, pa.binary())


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of `size` bytes in `data`."""
    width = min(size, 8)
    prefixes = arrays.sliding_uint64_view(data)[: len(data) - width + 1] << np.uint64(
        64 - 8 * width
    )
    return _widen_windows(prefixes, width, size, arrays.chain_hashes)


def _widen_windows(
    values: np.ndarray, width: int, size: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `size` positions by repeated doubling."""
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
