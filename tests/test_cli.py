"""End-to-end CLI tests, from file ingestion to database restore."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from metrikeep.cli import main
from metrikeep.codes import DAY
from tests.building import NOW, make_arrow_table, trap, collect_sorted_values


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_query_prints_or_writes_result_and_respects_now_option(
    database, tmp_path, capsys
):
    source = database(
        bookkeeping=[{"tbl": "sessions", "lastaccess": NOW, "userid": 4711}]
    ).location
    run("query", source=source, name="expire_sessions", now=NOW)
    assert "4711" not in capsys.readouterr().out
    run(
        "query",
        source=source,
        name="expire_sessions",
        now=NOW + 40 * DAY,
        output=tmp_path / "out",
    )
    assert pq.read_table(tmp_path / "out")["userid"].to_pylist() == [4711]
    with pytest.raises(SystemExit, match="choose from"):
        run("query", source=source, name="nothing")


def test_restore_rolls_back_in_place_changes(database, tmp_path, capsys):
    db_location = database(
        mon_hosts=[{}, {"available": 2}], mon_items=[{"hostid": 2}]
    ).location
    run("snapshot", source=db_location, backup_root=tmp_path / "backups")
    run("delete-unreachable-hosts", source=db_location, target=f"file://{db_location}/")
    assert collect_sorted_values(database().read("mon_hosts"), "hostid") == [1]

    run("restore", target=db_location, backup_root=tmp_path / "backups")
    assert collect_sorted_values(database().read("mon_hosts"), "hostid") == [1, 2]
    capsys.readouterr()
    run("unused-folders", target=db_location)
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("/")[-3] for line in lines] == ["mon_hosts", "mon_items"]
    (report,) = tmp_path.glob("db/reclaimable/*.json")
    assert [
        f"{size}\t{path}" for path, size in json.loads(report.read_text()).items()
    ] == lines


def test_settle_delivery_replaces_stored_table_with_new_source_data(database):
    db_location = database(mon_hosts=[{"available": 2}]).location
    run("delete-unreachable-hosts", source=db_location, target=db_location)
    database(mon_hosts=[{"hostid": 7}])
    run("settle-delivery", target=db_location, table="mon_hosts", keep="delivered")
    assert collect_sorted_values(database().read("mon_hosts"), "hostid") == [7]


def test_samples_are_ingested_from_dated_folders(database, tmp_path):
    for seq, day in enumerate(["2024-02-04", "2024-02-05"]):
        (tmp_path / "in" / day).mkdir(parents=True)
        pq.write_table(
            make_arrow_table("mon_samples", [{"seq": seq}]),
            tmp_path / f"in/{day}/a.parquet",
        )
    path_args = [f"--files={tmp_path / 'in'}", f"--progress={tmp_path / 'progress'}"]
    main(["ingest-samples", "--dated", f"--target={database().location}", *path_args])
    assert collect_sorted_values(database().read("mon_samples"), "seq") == [0, 1]


def test_ingested_samples_expire_with_their_partitions(database, tmp_path):
    db_location = database(bookkeeping=[]).location
    (tmp_path / "in").mkdir()
    samples = make_arrow_table("mon_samples", [{}, {"clock": NOW - 9 * DAY}])
    pq.write_table(samples, tmp_path / "in/a.parquet")
    run(
        "ingest-samples",
        files=tmp_path / "in",
        target=db_location,
        progress=tmp_path / "progress",
    )
    run(
        "maintain-partitions",
        source=db_location,
        target=db_location,
        now=NOW,
        history_days=8,
    )
    assert collect_sorted_values(database().read("mon_samples"), "partition_name") == [
        "p2024_02_05"
    ]


def test_received_traps_are_logged_and_can_be_imported(database, tmp_path):
    (tmp_path / "in").mkdir()
    input_traps = make_arrow_table("snmp_traps", [trap("192.0.2.1", (".1.3", "x"))])
    pq.write_table(input_traps, tmp_path / "in/a.parquet")
    run(
        "receive-traps",
        files=tmp_path / "in",
        log=tmp_path / "log",
        progress=tmp_path / "state",
    )
    (log_file,) = tmp_path.glob("log/batch=*/part-*")
    assert log_file.read_text().startswith(
        "14:00:00 2024/02/05 ZBXTRAP 192.0.2.1\nPDU INFO:\n"
    )

    run("import-trap-logs", files=tmp_path / "log", target=database().location)
    assert collect_sorted_values(database().read("trap_record_varbinds"), "oid") == [
        ".1.3"
    ]


def test_imports_api_responses_and_fleet_tables(spark, database, tmp_path):
    (tmp_path / "api").mkdir()
    (tmp_path / "api/hosts.json").write_text('{"result": [{"hostid": "7"}]}')
    spark.range(1).toDF("itemid").write.parquet(
        str(tmp_path / "fleet/north/z40/items.parquet")
    )
    run("import-responses", files=tmp_path / "api", target=database().location)
    run("import-fleet", files=tmp_path / "fleet", target=database().location)
    assert collect_sorted_values(database().read("api_results"), "hostid") == [7]
    assert collect_sorted_values(database().read("fleet_rows"), "server") == ["north"]
