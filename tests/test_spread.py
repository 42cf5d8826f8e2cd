"""Tests that larger inputs increase partition count rather than size, without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators import skew, spread
from metrikeep.operators.series import (
    split_by_validation_status,
    with_validation_status,
)
from metrikeep.sources.merging import get_new_rows
from metrikeep.sources.table import Table
from tests.building import NOW, collect_sorted_rows

MAX_ROWS_PER_PARTITION = 15_000


@pytest.fixture
def two_tasks(unaided, monkeypatch):
    """Return a session with two shuffle partitions and a target of about 8,000 samples per task."""
    monkeypatch.setattr(spread, "TASK_BYTES", 2**20)
    unaided.conf.set("spark.sql.shuffle.partitions", 2)
    return unaided


def samples(
    session, n_distinct: int, n_duplicates: int = 0, duplicate_seq: int | None = 0
) -> DataFrame:
    """Build distinct samples across 1,000 items, plus duplicates whose `seq` is `duplicate_seq`."""
    seq = F.when(F.col("id") < n_distinct, F.col("id")).otherwise(duplicate_seq)
    return session.range(n_distinct + n_duplicates).select(
        (seq % 1000).alias("itemid"),
        F.lit(NOW).alias("clock"),
        seq.alias("seq"),
        F.lit("history").alias("series"),
        F.lit(1.0).alias("value_float"),
        F.lit(None).cast("decimal(20, 0)").alias("value_uint"),
        F.lit(None).cast("string").alias("value_text"),
    )


def items(session) -> DataFrame:
    return (
        session.range(900)
        .toDF("itemid")
        .withColumn("value_type", F.lit(codes.VALUE_FLOAT))
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("n_samples", [50_000, 200_000])
def test_validation_partition_size_stays_bounded_as_input_grows(two_tasks, n_samples):
    sizes = get_partition_sizes(
        with_validation_status(samples(two_tasks, n_samples, 10), items(two_tasks), NOW)
    )
    assert sum(sizes) == n_samples and max(sizes) < MAX_ROWS_PER_PARTITION


def test_validation_status_is_correct_with_many_duplicates_and_large_lookup(
    two_tasks, large_lookups
):
    validated_df = with_validation_status(
        samples(two_tasks, 50_000, 30_000), items(two_tasks), NOW
    )
    assert collect_sorted_rows(validated_df.groupBy("verdict", "copies").count()) == [
        ("ok", 1, 44_999),
        ("ok", 30_001, 1),
        ("unknown_item", 1, 5000),
    ]


@pytest.mark.parametrize("may_be_heavy", [False, True])
def test_quarantine_scans_once_and_shuffles_only_when_skew_is_possible(
    unaided, may_be_heavy
):
    validated_df = unaided.range(4).selectExpr(
        "id AS seq",
        "IF(id < 2, 'ok', 'future') AS verdict",
        "id % 2 * 250000 + 1 AS copies",
    )
    quarantined_df = split_by_validation_status(validated_df, may_be_heavy).removed
    assert collect_sorted_rows(quarantined_df.groupBy("seq", "verdict").count()) == [
        (1, "copy", 250_000),
        (2, "future", 1),
        (3, "copy", 250_000),
        (3, "future", 1),
    ]
    plan = quarantined_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Range"), plan.count("Exchange")) == (1, int(may_be_heavy))


@pytest.mark.parametrize("copied", [-1, None])
def test_heavily_duplicated_sample_does_not_skew_partitions(two_tasks, copied):
    def check_and_deduplicate(subset_df: DataFrame) -> DataFrame:
        assert max(get_partition_sizes(subset_df)) < MAX_ROWS_PER_PARTITION
        return subset_df.distinct()

    df = samples(two_tasks, 50_000, 30_000, copied)
    assert (
        spread.Partitioning.of(df, ["seq"]).group(df, check_and_deduplicate).count()
        == 50_001
    )


def test_shuffle_join_uses_requested_partition_count(two_tasks, large_lookups):
    facts = samples(two_tasks, 100_000)
    sizes = get_partition_sizes(
        skew.join_lookup(facts, items(two_tasks), "itemid", "left", n_tasks=16)
    )
    assert (len(sizes), sum(sizes)) == (16, 100_000)


@pytest.mark.parametrize(
    "n_samples, n_stored", [(50_000, 0), (200_000, 0), (200_000, 20_000)]
)
def test_load_partition_size_stays_bounded_as_batch_grows(
    two_tasks, tmp_path, n_samples, n_stored
):
    table = Table(two_tasks, tmp_path / "samples", ["series"])
    if n_stored:
        table.append(samples(two_tasks, n_stored))
    sizes = get_partition_sizes(
        get_new_rows(table, samples(two_tasks, n_samples, 10), ["seq"])
    )
    assert sum(sizes) == n_samples - n_stored and max(sizes) < MAX_ROWS_PER_PARTITION


@pytest.mark.parametrize("copied", [0, 40_000])
def test_heavily_duplicated_sample_is_loaded_once_unless_already_stored(
    two_tasks, tmp_path, copied
):
    table = Table(two_tasks, tmp_path / "samples", ["series"]).append(
        samples(two_tasks, 10)
    )
    new_df = get_new_rows(table, samples(two_tasks, 50_000, 30_000, copied), ["seq"])
    assert sorted(new_df.toArrow()["seq"].to_pylist()) == list(range(10, 50_000))
