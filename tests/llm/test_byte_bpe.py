"""Tests that chunked encoding matches tiktoken's token ids and decoding restores the text."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrikeep.llm import byte_bpe, queries
from metrikeep.llm.pre_tokens import SPLIT_PATTERN
from metrikeep.session import create_small_dataframe
from tests.llm import corpus

# Edge cases at chunk boundaries: contractions, several kinds of whitespace, and long runs.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'ll",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "\xa0",
    *"\u2003\x1c0é字!",
    "a" * 30,
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(corpus.vocabulary_file(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    pattern, ranks = SPLIT_PATTERN, vocabulary.ranks
    return tiktoken.Encoding(
        "all", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def get_regex_boundaries(text: str) -> list[int]:
    return [
        0,
        *accumulate(
            len(match.encode()) for match in regex.findall(SPLIT_PATTERN, text)
        ),
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(edge_case_texts, st.integers(1, 20), st.integers(0, 12))
def test_merged_chunk_boundaries_match_full_scan(vocabulary, text, size, overlap):
    data = np.frombuffer(text.encode(), np.uint8)
    splitter = vocabulary.splitter
    starts = range(0, len(data), size)
    boundaries = [
        pos + splitter.sure_boundaries(data[pos : pos + size + overlap])
        for pos in starts
    ]
    assert splitter.stitch(data, boundaries).tolist() == get_regex_boundaries(text)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(edge_case_texts, max_size=4))
def test_batched_texts_are_encoded_independently(vocabulary, library, texts):
    actual = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == list(map(library.encode_ordinary, texts))


def test_encoding_matches_tiktoken_across_unicode_versions(vocabulary, library):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 7), 0x88F]
    text = "".join(f"{chr(code_point)}'s 1" for code_point in code_points)
    (ids,) = vocabulary.encode(pa.array([text])).to_pylist()
    assert ids == library.encode_ordinary(text)


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(byte_bpe.CHUNK_BYTES, 256), (61, 9)]
)
def test_edge_cases_match_tiktoken_and_round_trip(
    vocabulary, library, chunk_bytes, overlap_bytes
):
    rng = Random(1)
    edge_case_text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9000))
    texts = [
        corpus.generate_text(rng, 50_000),
        edge_case_text,
        "ab" * 20_000 + " " * 20_000,
        "<|endoftext|>",
    ]
    rows = [
        *enumerate(texts),
        (1, edge_case_text),
        (None, edge_case_text),
        *corpus.EDGE_CASE_ROWS,
    ]
    input_df = corpus.with_conflicting_columns(corpus.documents(rows), "ids", "decoded")
    encoded_df = byte_bpe.encode(input_df, vocabulary, chunk_bytes, overlap_bytes)
    actual = byte_bpe.decode(encoded_df, vocabulary).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    corpus.assert_columns_preserved(actual)


def test_malformed_bytes_become_replacement_character(vocabulary):
    # The text is deliberately invalid UTF-8.
    input_df = corpus.documents([(1, "")]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(input_df, vocabulary), vocabulary)
    assert decoded_df.first().decoded == "a�b".encode()


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    df = create_small_dataframe(
        spark, [([vocabulary.ranks[b"\xc3"]],), (None,)], "ids ARRAY<INT>"
    )
    assert [row.decoded for row in byte_bpe.decode(df, vocabulary).collect()] == [
        b"\xc3",
        b"",
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.ranks)]]))


def test_empty_corpus(vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(corpus.documents([]), vocabulary), vocabulary
    ).isEmpty()


def test_query_matches_tiktoken_on_sample_corpus(spark, data_dir, library):
    expected = []
    for doc_id, text in corpus.read_input_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)
