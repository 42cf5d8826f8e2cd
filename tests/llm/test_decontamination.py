"""Tests for Wu-Manber search and contamination matches against a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metrikeep.llm import queries
from metrikeep.llm.arrays import lengths_to_offsets
from metrikeep.llm.decontamination import drop_contaminated, mark_contamination
from metrikeep.llm.wu_manber import PatternSet
from metrikeep.plans import sql
from metrikeep.session import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm import corpus

byte_fragments = st.sampled_from([b"a", b"b", b"\0", b"abcdefghi", b"a" * 40])


def benchmark(spark, items: list[tuple]):
    return create_small_dataframe(spark, items, "item_id BIGINT, text STRING")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(byte_fragments, min_size=1, max_size=4).map(b"".join), max_size=8
    ),
    st.lists(byte_fragments, max_size=80).map(b"".join),
)
def test_finds_all_pattern_occurrences(patterns, text):
    offsets = lengths_to_offsets(list(map(len, patterns)))
    pattern_set = PatternSet(
        np.frombuffer(b"".join(patterns), np.uint8), offsets[:-1], np.diff(offsets)
    )
    assert sorted(
        zip(*pattern_set.find(np.frombuffer(text, np.uint8)), strict=True)
    ) == [
        (position, pattern_id)
        for position in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]


@pytest.mark.parametrize("bytes_per_pass", [10**6, 300])
def test_hits_match_brute_force_in_single_and_multiple_passes(spark, bytes_per_pass):
    rng = Random(1)
    question = corpus.words(rng, 30)
    items = [
        (9, " ".join(question)),
        (9, " ".join(question)),
        (10, "? ".join(question[5:20])),
        (11, "Same ROW"),
        (12, "ünïcode"),
        (13, "字"),
        (14, "..."),
        (15, None),
        (None, "shared id"),
    ]
    texts = [
        " ".join(question[:9]),
        " ".join(question[9:18]),
        " ".join(question[:10]) + "x",
        "x" + " ".join(question[:10]),
        ",\n".join(question).encode().upper().decode(),
        " ".join(question[:12] + ["gap"] + question[20:]),
        corpus.generate_text(rng, 100_000) + " " + " ".join(question[3:13]),
        "same",
        "row",
    ]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(rows, 1), "N_Words", "hit_words"
    )
    actual = mark_contamination(
        input_df, benchmark(spark, items), 10, bytes_per_pass
    ).collect()
    hits = Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in actual
    )
    assert hits == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    corpus.assert_columns_preserved(actual)


def test_drops_contaminated_documents_without_shuffle(spark):
    input_df = corpus.with_conflicting_columns(
        corpus.documents(corpus.EDGE_CASE_ROWS), "hit_words"
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, "row twice")]))
    assert (
        clean_df.columns == input_df.columns
        and "Exchange" not in corpus.get_executed_plan(clean_df)
    )
    actual = clean_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        r for r in corpus.EDGE_CASE_ROWS if r[0] != -2
    )
    corpus.assert_columns_preserved(actual, "hit_words")


def test_empty_tables(spark):
    edge_case_df = corpus.documents(corpus.EDGE_CASE_ROWS)
    assert drop_contaminated(edge_case_df, benchmark(spark, [])).count() == len(
        corpus.EDGE_CASE_ROWS
    )
    assert (
        mark_contamination(corpus.documents([]), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    statement = sql.load_statements(queries.SQL_FOLDER)["benchmark_contamination"]
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir), statement, data_dir
    )
