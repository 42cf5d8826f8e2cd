"""Tests for snapshots, restores, backup retention and nightly job failure recovery."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from metrikeep.codes import CONFIG_TABLES, DAY
from metrikeep.jobs import backups, nightly
from metrikeep.jobs.backups import BackupRoot
from metrikeep.jobs.fleet import fleet_backup, import_fleet
from metrikeep.session import create_small_dataframe
from metrikeep.sources import scratch
from metrikeep.sources.csv_export import read_series_csv, write_series_csv
from metrikeep.sources.fleet import Fleet, read_fleet_folder
from metrikeep.sources.location import Location
from metrikeep.sources.snapshots import IncompleteSnapshotError, Snapshot
from tests.building import (
    NOW,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
)

TABLES = {
    "mon_hosts": [{}],
    "mon_items": [{"applications": ["DR"], "history": "0"}, {}, {"value_type": 0}],
    "mon_triggers": [{}],
    "mon_events": [{"objectid": 1}, {"objectid": 9}, {"source": 3, "objectid": 9}],
    "mon_samples": [
        {"itemid": 1, "value_text": "purged, yet in the script"},
        *({"itemid": 2, "value_text": text} for text in "aab"),
        {"itemid": 3, "series": "history", "value_float": 1.0},
    ],
    "global_macros": [{"macro": "{$A}", "value": "old"}],
}


@pytest.fixture
def root(spark, tmp_path) -> BackupRoot:
    return BackupRoot(spark, tmp_path / "backups")


def test_restore_is_resumable_and_rolls_back_config_but_not_samples(
    database, root, stopping_at
):
    db = database(**TABLES)
    snapshot = backups.snapshot_config(db, root, NOW)
    assert snapshot.location.path.endswith("backups/2024/02/05/1400/config")
    db.store(
        "global_macros",
        make_dataframe("global_macros", {"macro": "{$B}", "value": "new"}),
    )
    db.store("mon_samples", make_dataframe("mon_samples", {"seq": 77}))

    with stopping_at("global_macros/versions"):
        backups.restore_config(root.latest_snapshot(), database())
    assert backups.restore_config(root.latest_snapshot(), database()) == list(
        CONFIG_TABLES
    )
    assert collect_sorted_rows(database().read("global_macros")) == [(1, "{$A}", "old")]
    assert collect_sorted_values(database().read("mon_samples"), "seq") == [77]


def test_restore_rejects_incomplete_or_corrupt_snapshot(database, root, stopping_at):
    db = database(**TABLES)
    corrupt_snapshot = backups.snapshot_config(db, root, NOW - DAY)
    with stopping_at("manifest"):
        backups.snapshot_config(db, root, NOW)
    assert root.latest_snapshot().location.path == corrupt_snapshot.location.path

    next(Path(corrupt_snapshot.location.path).glob("*/mon_events/part-*")).write_bytes(
        b""
    )
    for snapshot in (corrupt_snapshot, Snapshot(root.folder_at(NOW) / "config")):
        with pytest.raises(IncompleteSnapshotError):
            backups.restore_config(snapshot, db)
    assert db.stored_tables() == []


def test_unknown_profile_is_rejected_before_writing(root):
    with pytest.raises(ValueError, match="everything"):
        backups.take_snapshots({}, root, NOW, ["schema", "everything"])
    assert root.current() == []


def test_backup_expiry_is_idempotent_and_preserves_files(root):
    for age in (38 * DAY + 60, 38 * DAY):
        backups.take_snapshots(
            {"mon_hosts": make_dataframe("mon_hosts")}, root, NOW - age, ["schema"]
        )
    assert root.expire(NOW, 38) == root.expired() == ["2023/12/29/1359"]
    assert root.expire(NOW, 38) == []
    assert root.current() == ["2023/12/29/1400"]
    assert Snapshot(root.location / "2023/12/29/1359/schema").is_complete()


def test_restore_rejects_expired_backup(database, root):
    db = database(**TABLES)
    expired_snapshot = backups.snapshot_config(db, root, NOW - 31 * DAY)
    root.expire(NOW, 30)
    with pytest.raises(backups.ExpiredBackupError):
        backups.restore_config(expired_snapshot, db)
    assert db.stored_tables() == []


def test_claim_rejects_different_timestamp_with_same_local_minute(root):
    assert root.claim(1_698_539_400).path == root.claim(1_698_539_400).path
    with pytest.raises(FileExistsError, match="1698539400"):
        root.claim(1_698_543_000)


def test_staging_export_is_deleted_only_after_archive_completes(
    spark, tmp_path, monkeypatch, stopping_at
):
    staging_dirs = (Location(spark, tmp_path / name) for name in ("first", "second"))
    monkeypatch.setattr(scratch, "new_folder", lambda *_: next(staging_dirs))
    tables = {"mon_samples": make_dataframe("mon_samples", *TABLES["mon_samples"])}
    archive = Snapshot(Location(spark, tmp_path / "final"))

    def read_codecs(folder: str) -> set[str]:
        files = (tmp_path / folder).rglob("part-*")
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    with stopping_at("final/manifest"):
        backups.archive_without_numeric_history(tables, archive)
    backups.archive_without_numeric_history(tables, archive)
    assert (
        Snapshot(Location(spark, tmp_path / "first")).read("mon_samples").count() == 4
    )
    assert not (tmp_path / "second").exists()
    assert read_codecs("final") == {"ZSTD"} != read_codecs("first")
    assert collect_sorted_values(archive.read("mon_samples"), "seq") == [1, 2, 3, 4]


def test_in_place_housekeeping_returns_same_report_after_failures(
    database, root, stopping_at
):
    def run_backup():
        db = database()
        return nightly.housekeeping_backup(db, db, root, NOW)

    database(**TABLES)
    for step in ("clean.json", "archive/manifest"):
        with stopping_at(step):
            run_backup()
    assert collect_sorted_rows(run_backup()) == [
        ("events", "kept", 2, 2),
        ("events", "orphan_trigger", 1, 0),
        ("history", "kept", 1, 0),
        ("history_text", "kept", 2, 2),
        ("history_text", "not_kept", 1, 0),
        ("history_text", "unchanged", 1, 0),
    ]
    assert collect_sorted_values(database().read("mon_samples"), "seq") == [3, 4, 5]
    (script,) = Path(root.location.path).rglob("restore.sh")
    assert "purged, yet in the script" in script.read_text()


def test_config_backup_resumes_and_next_run_removes_no_rows(
    database, root, stopping_at
):
    def run_backup(now: int) -> dict:
        db = database()
        report_df = nightly.config_backup(db, db, root, now)
        return {name: tuple(counts) for name, *counts in report_df.collect()}

    database(**TABLES)
    with stopping_at("config_data/manifest"):
        run_backup(NOW)
    assert (run_backup(NOW)["mon_events"], run_backup(NOW)["mon_samples"]) == (
        (3, 2, 2),
        (5, 4, 0),
    )
    backup = Path(root.folder_at(NOW).path)
    assert json.loads((backup / "steps/config_backup/snapshot.json").read_text())[
        "bytes"
    ]["config"]
    assert all(
        rows_in == rows_kept
        for rows_in, rows_kept, _ in run_backup(NOW + 40 * DAY).values()
    )
    assert root.expired() == ["2024/02/05/1400"]


def test_later_runs_do_not_rewrite_numeric_history_and_report_reclaimable_space(
    database, root
):
    def list_sample_files() -> set[str]:
        return set(database().read("mon_samples").inputFiles())

    db = database(**TABLES)
    nightly.config_backup(db, db, root, NOW - 40 * DAY)
    files_before = list_sample_files()
    nightly.housekeeping_backup(db, db, root, NOW)
    assert [
        "series=history/" in file for file in files_before & list_sample_files()
    ] == [True]

    steps_dir = Path(root.folder_at(NOW).path) / "steps/housekeeping_backup"
    cleanup_counts = json.loads((steps_dir / "clean.json").read_text())
    assert cleanup_counts["history_text"] == {"kept": 2, "not_kept": 1}
    reclaimable_bytes = json.loads((steps_dir / "reclaimable_space.json").read_text())
    (replaced_file,) = (
        Path(urlparse(file).path) for file in files_before - list_sample_files()
    )
    assert reclaimable_bytes[str(replaced_file.parent)] == replaced_file.stat().st_size
    assert reclaimable_bytes[root.folder_at(NOW - 40 * DAY).path] > 0


def test_resumed_fleet_backup_scopes_ids_per_database(database, root, stopping_at):
    sample = {"tbl": "trends", "itemid": 7, "value": "1"}
    other_db_samples = [sample | {"server": "south"}, sample | {"db": "tmp"}]
    rows = [{"tbl": "items", "itemid": 7}, sample, *other_db_samples]
    db = database(fleet_rows=rows)
    with stopping_at("export.json"):
        fleet_backup(db, db, root, NOW)
    db = database()
    assert collect_sorted_rows(fleet_backup(db, db, root, NOW)) == [
        ("north", "z40", "items", 1, 1, 1),
        ("north", "z40", "trends", 1, 1, 1),
        ("south", "z40", "trends", 1, 0, 0),
    ]
    assert collect_sorted_values(db.read("fleet_rows"), "db") == ["tmp", "z40", "z40"]
    schemas_df = Snapshot(root.folder_at(NOW) / "fleet").read("fleet_schemas")
    south_schemas = dict(
        collect_sorted_rows(schemas_df.where("server = 'south'"), "tbl", "schema")
    )
    assert south_schemas["trends"] == "itemid BIGINT, clock BIGINT, value STRING"
    assert south_schemas["triggers"] == "triggerid BIGINT, name STRING, status INT"


def test_in_place_fleet_purge_rewrites_only_tables_with_deleted_rows(database, root):
    orphan = {"tbl": "history", "itemid": 8}
    db = database(fleet_rows=[{"tbl": "items", "itemid": 7}, orphan | {"db": "tmp"}])
    fleet_backup(db, db, root, NOW)
    files = db.read("fleet_rows").inputFiles()
    db.table("fleet_rows").append(make_dataframe("fleet_rows", orphan))
    assert ("north", "z40", "history", 1, 0, 0) in collect_sorted_rows(
        fleet_backup(db, db, root, NOW + 60)
    )
    assert (
        sorted(database().read("fleet_rows").inputFiles()) == sorted(files)
        and len(files) == 2
    )


def test_fleet_import_and_backup_preserve_all_tables_and_columns(
    spark, database, root, tmp_path
):
    schema = "itemid INT, clock INT, num INT, value_min DOUBLE, value_avg DOUBLE, value_max DOUBLE"
    tables = {
        "hosts": (
            [(3, "web", None, "x")],
            "hostid INT, host STRING, error STRING, source STRING",
        ),
        "items": ([(1, 3, "cpu")], "itemid BIGINT, hostid BIGINT, item_key STRING"),
        "trends": ([(1, 3600, 60, 0.1, 0.5, 2.0)], schema),
        "trends_uint": (
            [(1, 3600, 1, 0, 5, 2**64 - 1)],
            schema.replace("DOUBLE", "DECIMAL(20, 0)"),
        ),
        "triggers": ([], "triggerid BIGINT, expression STRING"),
    }
    input_dfs = {
        name: create_small_dataframe(spark, *table) for name, table in tables.items()
    }
    for name, df in input_dfs.items():
        df.write.parquet(str(tmp_path / f"fleet/north/z40/{name}.parquet"))
    db = database()
    import_fleet(str(tmp_path / "fleet"), db)
    assert collect_sorted_values(fleet_backup(db, db, root, NOW), "rows_backed_up") == [
        1,
        1,
        1,
        1,
    ]

    backup = root.folder_at(NOW)
    snapshot = Snapshot(backup / "fleet")
    export = backup / "steps/fleet_backup/export.json"
    series_df = read_series_csv(
        backup / export.read_json()["folder"], export.read_json()["columns"]
    )
    backup_df = snapshot.read("fleet_rows").unionByName(
        series_df, allowMissingColumns=True
    )
    for name, df in input_dfs.items():
        restored_df = Fleet(backup_df, snapshot.read("fleet_schemas")).table(
            "north", "z40", name
        )
        assert (restored_df.dtypes, restored_df.collect()) == (df.dtypes, df.collect())


def test_csv_escapes_quotes_and_distinguishes_null_from_empty_string(spark, tmp_path):
    values = [None, "", 'a "b", c', " x ", "\\N"]
    samples = [
        {"tbl": "trends", "itemid": n, "value": value} for n, value in enumerate(values)
    ]
    df = make_dataframe("fleet_rows", *samples)
    write_series_csv(df, Location(spark, tmp_path / "csv"))
    (file,) = tmp_path.glob("csv/server=north/db=z40/tbl=trends/*.csv.gz")
    lines = sorted(gzip.decompress(file.read_bytes()).decode().splitlines())
    assert lines == ["0,,,", '1,,,""', '2,,,"a ""b"", c"', "3,,, x ", "4,,,\\N"]


def test_read_fleet_folder_supports_mixed_schema_versions(spark, tmp_path):
    old_df = create_small_dataframe(spark, [(1, 5)], "itemid INT, value INT")
    new_df = create_small_dataframe(
        spark, [(1, 7, "6")], "itemid BIGINT, ns INT, value STRING"
    )
    tables = {
        "a/z30/history": old_df,
        "b/z30/history": new_df,
        "a/tmp1/history": new_df,
        "a/z52/items": old_df,
    }
    for path, df in tables.items():
        df.write.parquet(str(tmp_path / f"{path}.parquet"))
    history_df = read_fleet_folder(spark, str(tmp_path), ["history"]).rows
    assert collect_sorted_rows(history_df, "server", "db", "ns", "value") == [
        ("a", "z30", None, "5"),
        ("b", "z30", 7, "6"),
    ]
    assert read_fleet_folder(spark, str(tmp_path), ["trends"]).rows.isEmpty()
