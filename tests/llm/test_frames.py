"""Tests that a table is repartitioned for parallelism only when it has very few files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrikeep.llm import frames
from metrikeep.llm.frames import repartition_if_needed
from metrikeep.sources.scratch import materialize
from tests.llm import corpus

ROWS = [*corpus.EDGE_CASE_ROWS, *[(1, "copies of one row")] * 100]


def stored(n_files: int):
    return materialize(corpus.documents(ROWS).repartition(n_files), "documents")


def test_single_file_is_repartitioned_to_default_parallelism(spark):
    actual = (
        repartition_if_needed(stored(1))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(ROWS)
    assert len({row.task for row in actual}) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    ("n_files", "row_group_bytes"), [(5, frames.ROW_GROUP_BYTES), (1, 10)]
)
def test_skips_shuffle_for_many_or_large_files(monkeypatch, n_files, row_group_bytes):
    monkeypatch.setattr(frames, "ROW_GROUP_BYTES", row_group_bytes)
    assert "Exchange" not in corpus.get_executed_plan(
        repartition_if_needed(stored(n_files))
    )
