"""Tests for suffix arrays and repeated span detection against a brute-force reference."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metrikeep.llm import queries, repeated_spans
from metrikeep.llm.repeated_spans import (
    mark_repeated_spans,
    mark_spans_by_length,
    remove_repeated_spans,
)
from metrikeep.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.building import collect_sorted_rows
from tests.llm import corpus

small_alphabet_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20])
).map(b"".join)


def brute_force_spans(texts: list[str | None], length: int) -> list[tuple]:
    """Return each text's maximal byte spans covered by repeated windows of `length` bytes."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded, windows, strict=True):
        mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        spans.append(tuple(match.span() for match in re.finditer(b"x+", mask)))
    return spans


def assert_matches_brute_force(rows: list[tuple], length: int, **options) -> None:
    marked_rows = mark_repeated_spans(
        corpus.documents(rows), length, **options
    ).collect()
    expected = brute_force_spans([text for _, text in rows], length)
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in marked_rows
    )
    assert actual == Counter(
        (*row, spans) for row, spans in zip(rows, expected, strict=True)
    )


@settings(deadline=None, database=None)
@given(st.one_of(small_alphabet_bytes, st.binary(max_size=300)), st.integers(1, 100))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    assert build_lcp_array(data, suffix_array, limit)[1:].tolist() == [
        min(n, limit) for n in lcp
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sets(st.text("a\0", min_size=3, max_size=3)), max_size=7),
        max_size=3,
    )
)
def test_merge_runs_finds_duplicates_across_runs(groups):
    entries = [
        (group, run, string)
        for group, runs in enumerate(groups)
        for run, strings in enumerate(runs)
        for string in sorted(strings)
    ]
    data = np.frombuffer(
        "".join([*(string for *_, string in entries), "end"]).encode(), np.uint8
    )
    group_ids, run_ids = (
        np.array([entry[i] for entry in entries], np.int64) for i in (0, 1)
    )
    actual = merge_runs(data, 3 * np.arange(len(entries)), run_ids, group_ids, 3)
    counts = Counter((group, string) for group, _, string in entries)
    assert set(actual) == {
        3 * i for i, entry in enumerate(entries) if counts[entry[::2]] > 1
    }


@pytest.mark.parametrize(
    "length, shard_bytes", [(5, 300), (40, 700), (400, 5000), (400, 2**19)]
)
def test_spans_are_exact_for_any_shard_size(length, shard_bytes):
    rng = Random(length)
    passage = corpus.generate_text(rng, 400)
    too_short, exact_length = "#" + "s" * (length - 2), "%" + "e" * (length - 1)
    texts = [
        *(
            f"{corpus.generate_text(rng, 50)}{passage[n * 37 : n * 90]}{n}"
            for n in range(20)
        ),
        *(f"{n}{too_short}{n}" for n in range(2)),
        *(f"{n}{exact_length}{n}" for n in range(2)),
        "z" * length,
        "y" * (length + 1),
        "abc" * 700,
    ]
    assert_matches_brute_force(
        [*enumerate(texts), *corpus.EDGE_CASE_ROWS], length, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize(
    "lengths, shard_bytes, windows_per_part",
    [([40, 5, 12, 40], 100, 2**20), ([250, 400], 5000, 2**20), ([250, 400], 700, 500)],
)
def test_spans_are_exact_for_multiple_lengths(
    monkeypatch, lengths, shard_bytes, windows_per_part
):
    monkeypatch.setattr(repeated_spans, "WINDOWS_PER_PART", windows_per_part)
    rng = Random(shard_bytes)
    passage = corpus.generate_text(rng, 400)
    boundary_texts = [
        rng.randbytes(n).hex()[: n + delta] for n in lengths for delta in (-1, 0, 1)
    ]
    texts = [
        *(
            f"{corpus.generate_text(rng, 50)}{passage[n * 37 : n * 70]}{n}"
            for n in range(20)
        ),
        *(f"{corpus.generate_text(rng, 300)}#{text}#" for text in boundary_texts),
        *boundary_texts,
        *(letter * (n + 1) for letter, n in zip("WXYZ", lengths)),
        "abc" * 700,
    ]
    rows = [
        *enumerate(texts),
        *[(99, corpus.generate_text(rng, 65))] * 2,
        *corpus.EDGE_CASE_ROWS,
    ]
    marked_rows = mark_spans_by_length(
        corpus.documents(rows), lengths, shard_bytes
    ).collect()
    for n in lengths:
        expected = brute_force_spans([text for _, text in rows], n)
        actual = Counter(
            (row.doc_id, row.text, tuple(map(tuple, row.spans[n])))
            for row in marked_rows
        )
        assert actual == Counter(
            (*row, spans) for row, spans in zip(rows, expected, strict=True)
        )


def test_adjacent_windows_are_grouped_into_ranges():
    text = corpus.generate_text(Random(1), 20_000).encode()
    batch = pa.record_batch(
        {"segment": pa.nulls(1, repeated_spans._SEGMENT_TYPE), "text": [text]}
    )
    sizes = repeated_spans._split_window_ranges(batch, 400)["n_windows"].to_numpy()
    assert sizes.sum() == len(text) - 399 and sizes.mean() > 100


def test_windows_do_not_cross_document_boundaries():
    assert_matches_brute_force(
        list(enumerate(["0123456789", "abcdefghij", "-56789abcde-", "=fghij01234="])), 8
    )


def test_long_text_is_searched_without_truncation():
    long_text = corpus.generate_text(Random(1), 150_000)
    assert_matches_brute_force(
        [(1, long_text + long_text[1000:1100]), (2, long_text[-60:])], 50
    )


def test_skewed_passage_is_split_across_tasks(monkeypatch):
    monkeypatch.setattr(repeated_spans, "WINDOWS_PER_PART", 500)
    rng = Random(2)
    passage = corpus.generate_text(rng, 20)
    texts = [
        corpus.generate_text(rng, 9) + passage + corpus.generate_text(rng, 9)
        for _ in range(600)
    ]
    assert_matches_brute_force(
        [*enumerate(texts), *[(7, passage)] * 300], 60, shard_bytes=400
    )


def test_group_too_large_to_materialize_is_merged_incrementally():
    rng = Random(3)
    passage = corpus.generate_text(rng, 85)
    texts = [
        corpus.generate_text(rng, 50) + passage + corpus.generate_text(rng, 50)
        for _ in range(700)
    ]
    assert_matches_brute_force(list(enumerate(texts)), 400, shard_bytes=20_000)


def test_removal_preserves_utf8_boundaries_and_other_columns():
    texts = [
        "aé-the shared passage-ñ",
        "bĩ-the shared passage-ö",
        "the shared passage",
        None,
        "",
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(enumerate(texts, 1)), "spans"
    )
    deduplicated_df = remove_repeated_spans(input_df, 10)
    assert deduplicated_df.columns == input_df.columns
    actual = deduplicated_df.collect()
    assert sorted(row[:2] for row in actual) == [(1, "a"), (2, "b"), (4, None), (5, "")]
    corpus.assert_columns_preserved(actual, "spans")


def test_handles_empty_input():
    assert mark_repeated_spans(corpus.documents([])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_data_dir):
    rows = corpus.read_input_rows(small_data_dir, "documents", "doc_id", "text")
    expected = []
    all_spans = brute_force_spans([text for _, text in rows], 400)
    all_passages = brute_force_spans([text for _, text in rows], 250)
    for (doc_id, text), spans, passages in zip(
        rows, all_spans, all_passages, strict=True
    ):
        data = text.encode()
        retained = bytearray(data)
        for start, end in reversed(spans):
            del retained[start:end]
        digest = hashlib.sha256(retained).hexdigest()
        n_passage_bytes = sum(end - start for start, end in passages)
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(retained),
                len(spans),
                digest,
                n_passage_bytes,
            )
        )
    assert collect_sorted_rows(
        queries.repeated_span_removal(spark, small_data_dir)
    ) == sorted(expected)


def test_query_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    rng = Random(4)
    passage = corpus.generate_text(rng, 60)
    n_passage_bytes = len(passage.encode())
    assert n_passage_bytes < 400
    texts = [f"{corpus.generate_text(rng, 90)}{n}{passage}{n}" for n in range(2)]
    texts += [corpus.generate_text(rng, 300), None]
    corpus.documents(enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = (
        queries.repeated_span_removal(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.n_passage_bytes for row in actual] == [
        n_passage_bytes,
        n_passage_bytes,
        0,
        0,
    ]
    for row, text in zip(actual, texts, strict=True):
        original_digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert (row.n_removed, row.n_spans, row.kept_sha256) == (0, 0, original_digest)
