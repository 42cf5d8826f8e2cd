"""Tests for table storage, merges, input schemas and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from metrikeep.plans.samples import extract_series_range
from metrikeep.session import create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.jdbc import read_jdbc_table
from metrikeep.sources.merging import insert_new, upsert
from metrikeep.sources.schemas import MissingColumnsError
from metrikeep.sources.scratch import materialize, new_folder, scratch_scope, workspace
from metrikeep.sources.table import ProgressMarker, Table, WriteConflictError
from tests.building import (
    NOW,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "id INT, part STRING, text STRING"
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a separate run."""
    return lambda: Table(spark, tmp_path / "a [b] {c}*", ["part"])


def test_table_can_be_overwritten_from_itself_without_deleting_files(table, rows):
    target = table().replace(rows((1, "a", "x"), (2, "b", "y")))
    snapshot_df = target.read()
    target.replace(snapshot_df.where("id = 1"))
    assert collect_sorted_values(table().read(), "id") == [1]
    assert collect_sorted_values(snapshot_df, "id") == [1, 2]


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, tmp_path, rows):
    target = Table(spark, tmp_path).replace(rows((1, "a", "x"), (2, "b", "y")))
    target.reorganize(target.read(), ["part"]).drop([("a",)])
    folders = map(Path, target.unused_folders())
    unused_files = [file.name for folder in folders for file in folder.rglob("part-*")]
    active_files = [Path(file).name for file in target.read().inputFiles()]
    assert sorted(unused_files + active_files) == sorted(
        file.name for file in tmp_path.rglob("part-*")
    )
    assert len(target.unused_folders()) == 2 and len(active_files) == 1


def test_partition_values_can_be_arbitrary_strings(table, rows):
    partition_values = ["", " ", "007", "1e3", "a/b=c", "%41", "é", "x}*["]
    target = table().replace(
        rows(*((n, part, "x") for n, part in enumerate(partition_values)))
    )
    assert target.partitions() == {(part,) for part in partition_values}
    assert collect_sorted_rows(target.read(), "id", "part") == list(
        enumerate(partition_values)
    )
    assert collect_sorted_values(
        target.drop([("",), ("%41",)]).read([("",), ("007",)]), "id"
    ) == [2]


def test_interrupted_write_leaves_table_unchanged(table, rows, stopping_at):
    table().replace(rows((1, "a", "x")))
    with stopping_at("versions"):
        table().replace(rows((2, "a", "y")))
    assert collect_sorted_values(table().read(), "id") == [1]


def test_overwrite_preserves_concurrent_appends(table, rows):
    writer = table().replace(rows((1, "a", "x"), (2, "a", "y")))
    filtered_df = writer.read().where("id = 1")
    table().append(rows((3, "a", "z")))
    assert collect_sorted_values(writer.replace(filtered_df).read(), "id") == [1, 3]


def test_overwrite_takes_precedence_over_concurrent_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr("metrikeep.sources.table.FOLDERS_PER_MERGE", 2)
    writer = table().replace(rows((1, "a", "x"), (2, "a", "y")))
    for row_id in (3, 4):
        table().append(rows((row_id, "a", "z"))).merge_appends()
    stale_compactor = table().append(rows((5, "a", "z")))
    writer.replace(writer.read().where("id = 1"))
    stale_compactor.merge_appends()
    assert collect_sorted_values(table().read(), "id") == [1, 3, 4, 5]
    assert collect_sorted_values(table().merge_appends().read(), "id") == [1, 3, 4, 5]
    assert len(table().files()) == 1


def test_second_concurrent_overwrite_raises_write_conflict(table, rows):
    stale_writer = table().replace(rows((1, "a", "x")))
    table().replace(rows((2, "a", "y")))
    with pytest.raises(WriteConflictError):
        stale_writer.replace(rows((3, "a", "z")))
    assert collect_sorted_values(table().read(), "id") == [2]


def test_progress_marker_makes_writes_idempotent_per_writer(table, rows):
    for row_id, marker in enumerate(
        [
            ProgressMarker("one", 0),
            ProgressMarker("one", 0),
            ProgressMarker("two", 0),
            ProgressMarker("one", 1),
        ]
    ):
        table().append(rows((row_id, "a", "x")), marker)
    assert collect_sorted_values(table().read(), "id") == [0, 2, 3]


def test_table_rejects_mismatched_partition_columns(spark, table, rows):
    target = table().replace(rows())
    assert target.read().columns == ["id", "part", "text"] and target.read().isEmpty()
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, target.location, ["text"])


def test_append_rejects_schema_mismatch(table, rows):
    target = table().replace(rows((1, "a", "x")))
    with pytest.raises(ValueError, match="has the columns"):
        target.append(rows((2, "a", "y")).drop("text"))


def test_partition_layout_change_conflicts_with_concurrent_append(spark, table, rows):
    target = table().replace(rows((1, "a", "x")))
    table().append(rows((2, "a", "y")))
    with pytest.raises(WriteConflictError, match="layout"):
        target.reorganize(target.read(), ["text"])
    table().reorganize(table().read(), ["text"])
    assert Table(spark, target.location).partitions() == {("x",), ("y",)}


def test_upsert_rewrites_only_affected_partitions(table, rows):
    target = upsert(table(), rows((1, "a", "x"), (2, "a", "x"), (3, "b", "x")), ["id"])
    unaffected_files = target.read([("b",)]).inputFiles()
    for _ in range(2):
        upsert(target, rows((2, "a", "new"), (4, "c", "new")), ["id"])
    assert collect_sorted_rows(target.read(), "id", "text") == [
        (1, "x"),
        (2, "new"),
        (3, "x"),
        (4, "new"),
    ]
    assert target.read([("b",)]).inputFiles() == unaffected_files


def test_insert_new_deduplicates_by_key(table, rows):
    insert_new(table(), rows((1, "a", "x"), (1, "a", "x")), ["id"])
    insert_new(table(), rows((1, "a", "other"), (2, "a", "y"), (2, "a", "y")), ["id"])
    insert_new(table(), rows(), ["id"])
    assert collect_sorted_rows(table().read(), "id", "text") == [(1, "x"), (2, "y")]


def test_source_requires_only_referenced_columns(spark, tmp_path):
    sample = {"series": "history_uint", "clock": NOW - 1, "value_uint": 2**64 - 1}
    samples_df = make_dataframe("mon_samples", sample)
    samples_df.drop("value_text").write.parquet(str(tmp_path / "mon_samples.parquet"))
    assert collect_sorted_values(
        extract_series_range(spark, str(tmp_path)), "value"
    ) == [2**64 - 1]
    with pytest.raises(MissingColumnsError, match="value_text"):
        extract_series_range(spark, str(tmp_path), series="history_log")
    with pytest.raises(MissingColumnsError):
        Database(spark, tmp_path).read("mon_samples")


def test_range_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, capsys
):
    extract_series_range(spark, small_data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(series,history_uint)" in plan and "GreaterThanOrEqual(clock," in plan
    )
    assert "value_text" not in plan


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(conf={"spark.checkpoint.dir": str(tmp_path)})
    assert Path(new_folder(session, "work").path).parent == tmp_path
    assert collect_sorted_values(materialize(spark.range(2), "numbers"), "id") == [0, 1]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(2), "numbers")
    with scratch_scope(spark):
        with workspace(spark, "steps") as save:
            intermediate_df = save(outer_df, "step")
            result_df = materialize(intermediate_df, "result")
        assert input_files_exist(result_df) and not input_files_exist(intermediate_df)
    assert input_files_exist(outer_df) and not input_files_exist(result_df)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "work")


def test_jdbc_read_is_partitioned_by_column_bounds():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = (10, 99)
    read_jdbc_table(session, "jdbc:example", "public.history", "clock", connections=4)
    expected_options = {
        "column": "clock",
        "lowerBound": 10,
        "upperBound": 100,
        "numPartitions": 4,
    }
    assert expected_options.items() <= session.read.jdbc.call_args.kwargs.items()
    with pytest.raises(ValueError, match="plain SQL name"):
        read_jdbc_table(session, "jdbc:example", "history; --", "clock")
