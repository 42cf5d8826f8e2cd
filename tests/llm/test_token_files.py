"""Tests for Elias-Fano sequences, and for token files against tokenizer output on unsplit texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metrikeep.llm import queries
from metrikeep.llm.elias_fano import EliasFano
from metrikeep.llm.text_encoder import TextEncoder
from metrikeep.llm.token_files import TokenFiles
from tests.llm import corpus

# Edge cases for text splitting: whitespace variants, punctuation and contractions.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0  　.,!'7sé字—",
    "  ",
    "'re",
    "word",
    "<|endoftext|>",
]


def load_reference_encoder(filename: str):
    tokenizer = Tokenizer.from_file(str(corpus.vocabulary_file(filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(corpus.vocabulary_file(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return load_reference_encoder(queries.TOKENIZER_FILE)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))),
    st.integers(1, 200),
)
def test_elias_fano_supports_random_access(values, n_copies):
    values = sorted(values * n_copies)
    sequence = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence[len(values)]


def test_elias_fano_bits_per_offset_are_near_log2_of_mean_gap():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    sequence = EliasFano.of(offsets)
    assert 8 * len(sequence.to_bytes()) / len(offsets) < math.log2(1000) + 2.2
    assert (sequence.take(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=3)
)
def test_text_splitting_preserves_token_ids(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library, texts)
    )


def test_other_tokenizer_types_receive_unsplit_text():
    filename = "word_bpe_49k.json"
    text = "Some  Words, and\nmore."
    encoded = TextEncoder(corpus.vocabulary_file(filename)).encode(pa.array([text]))
    assert encoded.to_pylist() == [load_reference_encoder(filename)(text)]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_files_store_all_documents_in_order(spark, tmp_path, encoder, library, end_id):
    rng = Random(1)
    rows = [(n * 7, corpus.generate_text(rng, rng.randrange(60))) for n in range(300)]
    rows += [
        (2**63 - 1, corpus.generate_text(rng, 100_000)),
        (-(2**63), "first"),
        *corpus.EDGE_CASE_ROWS,
    ]
    rng.shuffle(rows)
    input_df = corpus.with_conflicting_columns(corpus.documents(rows), "ids", "reader")
    token_files = TokenFiles(spark, tmp_path).write(
        input_df, encoder, end_id, shard_bytes=2000
    )

    actual = sorted(token_files.read().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *library(text), end_id) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    shards = token_files.manifest().orderBy("start").collect()
    shard_tokens = [
        np.fromfile(tmp_path / "shards" / s.ids_file, f"<u{s.id_bytes}") for s in shards
    ]
    assert len(shards) > 8
    assert np.concatenate(shard_tokens).tolist() == [
        token_id for row in actual for token_id in row.ids
    ]
    rows_in_range = [row for row in actual[2:] if -2 <= row.doc_id < 700]
    assert sorted(token_files.read(range(-2, 700)).collect()) == rows_in_range
    with pytest.raises(FileExistsError):
        token_files.write(input_df, encoder, end_id)


def test_handles_empty_input(spark, tmp_path, encoder):
    assert (
        TokenFiles(spark, tmp_path)
        .write(corpus.documents([]), encoder, 0)
        .read()
        .isEmpty()
    )


def test_query_matches_reference_tokenizer_on_sample_corpus(
    spark, small_data_dir, library
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        corpus.read_input_rows(small_data_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*library(text), 0], "<u4")
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert (
        sorted(queries.token_file_round_trip(spark, small_data_dir).collect())
        == expected
    )
