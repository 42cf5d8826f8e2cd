"""Tests that each corpus pipeline stage removes only the injected data it targets."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metrikeep.llm.queries import load_multilingual_vocabulary
from metrikeep.session import create_small_dataframe
from metrikeep.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.test_toxicity import generate_labelled_texts

RANDOM = Random(5)
ORIGINAL, PASSAGE, QUESTION = (
    corpus.generate_text(RANDOM, size) for size in (400, 120, 25)
)
OPENINGS = [corpus.generate_text(RANDOM, 300) + mark for mark in ".?!"]
INJECTED_DOCS = {
    1: ORIGINAL,
    2: ORIGINAL,
    3: ORIGINAL + " with a short addition",
    4: OPENINGS[0] + PASSAGE,
    5: OPENINGS[1] + PASSAGE,
    6: OPENINGS[2] + QUESTION,
    7: corpus.generate_text(RANDOM, 100_000),
}
LABELLED_TEXTS = generate_labelled_texts(1, 240)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *INJECTED_DOCS.items(),
        *(row[:2] for row in LABELLED_TEXTS),
        *corpus.EDGE_CASE_ROWS,
    ]
    docs_df = corpus.documents(rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    tables = {
        "documents": corpus.with_conflicting_columns(
            docs_df, "score", "spans", "ids", "n_words"
        ),
        "labels": create_small_dataframe(
            spark, [row[::2] for row in LABELLED_TEXTS], "doc_id BIGINT, toxic INT"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, QUESTION)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    current_rows, removed_ids = docs_df.collect(), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        docs_df, output_rows = output_df, output_df.collect()
        removed_ids[name] = {row.doc_id for row in current_rows} - {
            row.doc_id for row in output_rows
        }
        current_rows = output_rows
    assert removed_ids == {
        "toxicity": {doc_id for doc_id, _, toxic in LABELLED_TEXTS if toxic},
        "near_dedup": {2, 3, -4},
        "suffix_array_dedup": set(),
        "decontamination": {6},
    }
    texts = {row.doc_id: row.text for row in current_rows}
    assert [texts[doc_id] for doc_id in (1, 4, 5, 7)] == [
        ORIGINAL,
        *OPENINGS[:2],
        INJECTED_DOCS[7],
    ]
    assert all(
        row.n_chars == len(row.text) for row in current_rows if row.text is not None
    )
    corpus.assert_columns_preserved(current_rows, "score", "spans", "ids", "n_words")

    encoded = corpus_pipeline.encode_tokens(spark, docs_df, planted_dir).collect()
    decoded = (
        load_multilingual_vocabulary()
        .decode(pa.array([row.ids for row in encoded]))
        .to_pylist()
    )
    assert sorted(decoded) == sorted((row.text or "").encode() for row in current_rows)
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in encoded)


def test_pipeline_handles_empty_tables(spark, planted_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{planted_dir}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_accepts_null_type_text_column(spark, planted_dir):
    docs_df = spark.range(2).select(
        F.col("id").cast("int").alias("doc_id"), F.lit(None).alias("text")
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = stage(spark, docs_df, planted_dir)
    assert docs_df.collect() == [(0, 0, [], True)]


def test_pipeline_retains_most_of_sample_corpus(spark, small_data_dir):
    result = corpus_pipeline.run(spark, small_data_dir).collect()
    n_input_rows = len(corpus.read_input_rows(small_data_dir, "documents", "doc_id"))
    assert 0.7 * n_input_rows < len(result) < n_input_rows and all(
        row.round_trips for row in result
    )
