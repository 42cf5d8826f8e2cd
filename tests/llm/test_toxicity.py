"""Tests for the compression-based toxicity classifier on unseen documents."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from metrikeep.llm import queries
from metrikeep.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from metrikeep.session import create_small_dataframe
from tests.llm import corpus

# Made-up insults.
INSULTS = ["grumblewort", "snarkface", "dungbrain", "wretchling", "knüppelkopf"]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, toxic) rows. In toxic texts, 2% of words (at least two) are insults."""
    rng, rows = Random(seed), []
    for i in range(count):
        words = corpus.words(rng, rng.choice([20, 100, 300, 1000]))
        is_toxic = i % 6 == 0
        for position in rng.sample(
            range(len(words)), max(2, len(words) // 50) * is_toxic
        ):
            words[position] = (
                rng.choice([str.lower, str.upper])(rng.choice(INSULTS)) + "!"
            )
        rows.append((seed * 10_000 + i, " ".join(words), int(is_toxic)))
    return rows


def labels(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, "doc_id BIGINT, toxic INT")


def train_model(spark, **limits):
    rows = generate_labelled_texts(1, 400)
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in rows]
    edge_case_labels = [
        (None, 1),
        (-5, 0),
        (-4, None),
        (-2, 0),
        (-2, 0),
        (-1, 0),
        (99, 1),
    ]
    docs_df = corpus.documents([*(row[:2] for row in rows), *corpus.EDGE_CASE_ROWS])
    input_df = corpus.with_conflicting_columns(docs_df, "toxic")
    return train_toxicity(
        input_df, labels(spark, label_rows + edge_case_labels), **limits
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_classifies_unseen_documents(model):
    rows = generate_labelled_texts(2, 600)
    unseen_df = corpus.documents(row[:2] for row in rows)
    retained_ids = {row.doc_id for row in drop_toxic(unseen_df, model).collect()}
    assert len(retained_ids ^ {doc_id for doc_id, _, toxic in rows if not toxic}) <= 3


def test_detects_short_toxic_passage_at_end_of_long_text(model):
    clean_text = corpus.generate_text(Random(3), 100_000)
    rows = [(1, clean_text), (2, clean_text + " ba de fi go snarkface hu ja ke" * 10)]
    assert [
        row.doc_id for row in drop_toxic(corpus.documents(rows), model).collect()
    ] == [1]


def test_edge_case_rows_score_low_and_preserve_columns(model):
    input_df = corpus.with_conflicting_columns(
        corpus.documents(corpus.EDGE_CASE_ROWS), "score"
    )
    scores = {row.score for row in score_toxicity(input_df, model).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() < 0.1
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        corpus.EDGE_CASE_ROWS
    )
    corpus.assert_columns_preserved(filtered_df.collect(), "score")


def test_scores_are_independent_of_row_order(model):
    rows = [row[:2] for row in generate_labelled_texts(4, 60)]
    forward_df = score_toxicity(corpus.documents(rows), model)
    reversed_df = score_toxicity(corpus.documents(reversed(rows)), model)
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_training_sample_is_bounded_and_deterministic(spark, model):
    small_model = train_model(spark, max_examples=30, max_example_bytes=20_000)
    assert small_model == train_model(spark, max_examples=30, max_example_bytes=20_000)
    assert len(small_model.dictionaries.ordinary) < len(model.dictionaries.ordinary) / 2


def test_handles_empty_tables_and_single_class_labels(spark, model):
    edge_case_df = corpus.documents(corpus.EDGE_CASE_ROWS)
    for docs_df, label_rows in (
        (edge_case_df, []),
        (edge_case_df, [(-2, 0)]),
        (corpus.documents([]), [(1, 1)]),
    ):
        non_toxic_model = train_toxicity(docs_df, labels(spark, label_rows))
        assert {
            row.score for row in score_toxicity(edge_case_df, non_toxic_model).collect()
        } == {0.0}
    toxic_only_model = train_toxicity(edge_case_df, labels(spark, [(-2, 1)]))
    assert all(
        0.5 < row.score <= 1
        for row in score_toxicity(edge_case_df, toxic_only_model).collect()
    )
    assert score_toxicity(corpus.documents([]), model).collect() == []


def test_query_meets_f1_threshold_on_held_out_labels(spark, data_dir):
    true_labels = dict(corpus.read_input_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data_dir, tmp_path):
    docs_df = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{small_data_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_model = queries.train_toxicity_model(docs_df, small_data_dir)
    assert queries.train_toxicity_model(docs_df, str(tmp_path)) == baseline_model
