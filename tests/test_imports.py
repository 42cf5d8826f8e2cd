"""Tests for importing SNMP walks, trap logs and API responses. All test data is synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrikeep.codes import LOCAL_ZONE
from metrikeep.functions import traps
from metrikeep.jobs import imports
from metrikeep.sources import trap_logs
from metrikeep.sources.location import Location
from metrikeep.sources.spool import read_folder
from tests.building import (
    NOW,
    make_dataframe,
    collect_sorted_rows,
    scalar,
    make_table_nodes,
    trap,
    collect_sorted_values,
)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def test_imported_walks_are_cleaned_and_readable_by_device(spark, database, tmp_path):
    dump = ".1.1 = INTEGER: 5\nmore text\n.1.2 = NULL\n.1.3 = STRING: fe80:0000\n.1.4 = a = b\r\n"
    paths = ["rack 4 192.0.2.1", "a+b/192.0.2.2.gz", "192.0.2.3/unnamed"]
    folder = write_files(tmp_path / "my walks", dict.fromkeys(paths, dump))
    for _ in range(2):
        records_df = imports.import_walks(read_folder(spark, folder), database())
    assert collect_sorted_rows(records_df.where("line_no = 1"), "ip", "path") == [
        (None, paths[2]),
        ("192.0.2.1", paths[0]),
        ("192.0.2.2", paths[1]),
    ]
    assert collect_sorted_rows(
        imports.read_device_walks(database(), "192.0.2.2").drop("path", "ip")
    ) == [
        (1, ".1.1", "INTEGER", "5"),
        (5, ".1.4", None, "a = b\r"),
    ]


@pytest.mark.parametrize(
    ("layout", "record"),
    [("full", traps.full_record), ("varbind", traps.varbind_record)],
)
def test_trap_log_round_trip(spark, tmp_path, layout, record):
    varbinds = [
        (".1.3", "STRING: two\nlines ZBXTRAP x"),
        (".1" * 40, "INTEGER: 2"),
        (".1.3", ""),
    ]
    traps_df = make_dataframe(
        "snmp_traps", trap("192.0.2.1", *varbinds), trap("192.0.2.2")
    )
    with_host_df = traps_df.withColumn("host", traps.sender_address())
    records_df = with_host_df.select(record(LOCAL_ZONE).alias("record"))
    for _ in range(2):
        trap_logs.append_to_log(
            records_df.coalesce(1), Location(spark, tmp_path), "one"
        )

    parsed_df = trap_logs.parse_log_records(
        trap_logs.read_log_folder(spark, str(tmp_path), layout)
    )
    assert collect_sorted_rows(parsed_df, "record_no", "clock", "host") == [
        (1, NOW, "192.0.2.1"),
        (2, NOW, "192.0.2.2"),
    ]
    varbinds_df = trap_logs.parse_varbinds(parsed_df)
    assert [
        row[1:] for row in collect_sorted_rows(varbinds_df, "pos", "oid", "value")
    ] == varbinds


def test_parses_dst_timestamps_and_reports_leading_text(
    spark, database, tmp_path, caplog
):
    timestamps = ["03:30:00 2023/10/29", "03:30:00 2024/03/31", "10:00:00 2023/02/29"]
    log = "rest of a record\n" + "".join(
        f"{timestamp} ZBXTRAP h\n" for timestamp in timestamps
    )
    folder = write_files(tmp_path / "logs", {"traps.log.1": log})
    logs_df = trap_logs.read_log_folder(spark, folder, "full")
    assert collect_sorted_rows(
        imports.read_trap_logs(logs_df, database()), "record_no", "clock"
    ) == [
        (1, 1_698_539_400),
        (2, 1_711_848_600),
        (3, None),
    ]
    assert "start inside a record" in caplog.text and "traps.log.1" in caplog.text


def test_every_log_is_read_or_reported(spark, database, tmp_path):
    truncated = [f"traps.log.{number}" for number in range(8)]
    hidden = [".partial", "_old/traps.log", "new._COPYING_", "rack/_traps.log"]
    contents = dict.fromkeys([*truncated, *hidden, "_SUCCESS"], "rest\nZBXTRAP h\n") | {
        "empty": ""
    }
    logs_df = trap_logs.read_log_folder(
        spark, write_files(tmp_path / "logs", contents), "shell"
    )
    assert collect_sorted_values(logs_df, "path") == sorted(
        [*truncated, *hidden, "empty"]
    )
    assert (
        collect_sorted_values(imports.read_trap_logs(logs_df, database()), "path")
        == truncated
    )
    assert (
        collect_sorted_values(database().read("trap_logs_with_leading_text"), "path")
        == truncated
    )
    assert (
        collect_sorted_values(database().read("unopened_trap_logs"), "path") == hidden
    )


def test_responses_without_result_list_are_rejected_with_their_paths(
    spark, database, tmp_path
):
    responses = {
        "_b.json": '{"result": [{"hostid": "9"}]}',
        "blank": "",
        "cut": '{"result": [{"hostid": "1"}',
        "empty": '{"result": []}',
        "failed": '{"error": {"code": -32602}}',
        "good": '{\n"result": [{"hostid": "7", "host": "a"}, {"eventid": 8, "hostid": "x"}]}',
        "login": '{"result": "[token"}',
    }
    files_df = read_folder(spark, write_files(tmp_path / "api", responses))
    entities_df = imports.read_api_results(files_df, database())
    assert collect_sorted_rows(entities_df, "pos", "hostid", "host", "eventid") == [
        (0, 7, "a", None),
        (1, None, None, 8),
    ]
    assert collect_sorted_rows(
        database().read("rejected_api_responses"), "path", "problem"
    ) == [
        ("_b.json", "hidden"),
        ("blank", "unreadable"),
        ("cut", "unreadable"),
        ("failed", "error"),
        ("login", "no_list"),
    ]


def test_resyncing_discovered_items_upserts_without_duplicates(database):
    walk = '.1.1.1.3 = STRING: "eth0"\n.1.1.2.3 = INTEGER: 1'
    files_df = make_dataframe("spool_files", {"path": "192.0.2.1", "content": walk})
    tables = {
        "mib_nodes": [
            *make_table_nodes(".1"),
            scalar(".1.1.1", "xDescr"),
            scalar(".1.1.2", "state"),
        ],
        "mon_hosts": [{"ip": "192.0.2.1"}],
    }
    existing_items = [
        {"flags": 4, "type": 4, "snmp_oid": oid} for oid in (".1.1.2.9", "1.1.2.3")
    ]
    for n_items in (1, 2):
        db = database(**tables, mon_items=existing_items[:n_items])
        actions_df = imports.sync_discovered_items(files_df, db, db)
    assert collect_sorted_rows(
        actions_df.where(F.col("hostid") == 1), "snmp_oid", "action", "item_key"
    ) == [
        (".1.1.1.3", "create", 'xDescr["eth0"]'),
        (".1.1.2.3", "keep", 'state["eth0"]'),
        (".1.1.2.9", "lost", "key"),
    ]
