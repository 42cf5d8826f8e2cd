"""Streaming results match a single batch when input is split into micro-batches with a restart."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metrikeep.codes import DAY
from metrikeep.plans import sql, streams
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location
from metrikeep.streaming import trap_logs, traps
from metrikeep.streaming.feed import Feed
from metrikeep.streaming.samples import store_changes
from tests.building import (
    NOW,
    make_arrow_table,
    make_dataframe,
    epoch_to_datetime,
    collect_sorted_rows,
    trap,
    collect_sorted_values,
)
from tests.comparing import assert_matches_sql

N_BATCHES = 3

# Maps each query to its input table and the last output it commits per batch. Failing just before
# that commit leaves the rest of the batch written, so a restart could produce duplicates.
LAST_WRITES = {
    "receive_traps_full": ("snmp_traps", "_records/"),
    "receive_traps_varbind": ("snmp_traps", "_records/"),
    "receive_traps_shell": ("spool_files", "_records/"),
    "dump_raw_traps": ("spool_files", "_records/"),
    "stream_ingest_samples": ("mon_samples", "mon_samples/"),
    "stream_latest_values": ("mon_samples", "latest_texts/"),
    "stream_discard_unchanged": ("mon_samples", "text_changes_state/"),
    "stream_counter_rates": ("mon_samples", "counter_rates_state/"),
    "stream_route_traps": ("snmp_traps", "seen_traps/"),
    "stream_trap_storms": ("snmp_traps", "seen_traps/"),
    "stream_trap_bursts": ("snmp_traps", "seen_traps/"),
}
STREAMS_REQUIRING_INCREASING_SEQ = {"stream_discard_unchanged", "stream_counter_rates"}


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    (tmp_path / "in").mkdir()
    return Feed(
        spark, str(tmp_path / "in"), str(tmp_path / "progress"), files_per_batch=1
    )


@pytest.fixture
def log(spark, tmp_path) -> trap_logs.TrapLog:
    return trap_logs.TrapLog(Location(spark, tmp_path / "log"), with_origins=True)


def write_input_batch(feed: Feed, arrow_table) -> None:
    file_index = len(os.listdir(feed.source))
    path = Path(feed.source) / f"{file_index}.parquet"
    pq.write_table(arrow_table, path)
    os.utime(path, (file_index + 1, file_index + 1))


def read_log_text(log: Path) -> str:
    return "".join(
        file.read_bytes().decode() for file in sorted(log.glob("batch=*/part-*"))
    )


@pytest.mark.parametrize("name", LAST_WRITES)
def test_micro_batching_and_restart_do_not_change_result(
    spark, awkward_dir, feed, tmp_path, monkeypatch, stopping_at, name
):
    table_name, last_write = LAST_WRITES[name]
    arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    arrow_table = (
        arrow_table.sort_by("seq")
        if name in STREAMS_REQUIRING_INCREASING_SEQ
        else arrow_table
    )
    batch_size = -(-arrow_table.num_rows // N_BATCHES)
    for offset in range(0, arrow_table.num_rows, batch_size):
        write_input_batch(feed, arrow_table.slice(offset, batch_size))
    monkeypatch.setattr(streams, "table_as_feed", lambda *_: feed)
    monkeypatch.setattr(
        streams, "new_folder", lambda *_: Location(spark, tmp_path / "out")
    )

    query = getattr(streams, name)
    with stopping_at(last_write, nth=2):
        query(spark, awkward_dir)
    result_df = query(spark, awkward_dir)

    assert_matches_sql(result_df, sql.load_statements()[name], awkward_dir)
    if "record" in result_df.columns:
        records = collect_sorted_values(result_df, "record")
        log_text = read_log_text(tmp_path / "out")
        assert sorted(log_text.split("\n")) == sorted("".join(records).split("\n"))
        assert all(record in log_text for record in records)


def test_running_stream_logs_text_files_on_arrival(feed, log, tmp_path):
    query = trap_logs.receive_shell(replace(feed, interval="100 milliseconds"), log)
    try:
        for name, text in {
            "a 1": "sw\nUDP: [192.0.2.1]:1\n.1 x\n\n",
            "b": "no sender\r",
        }.items():
            (tmp_path / "arriving").write_bytes(text.encode())
            (tmp_path / "arriving").rename(tmp_path / "in" / name)
            query.processAllAvailable()
    finally:
        query.stop()
    expected_records = [
        "ZBXTRAP 192.0.2.1\nsw\nUDP: [192.0.2.1]:1\n.1 x\n",
        "ZBXTRAP \nno sender\r\n",
    ]
    assert read_log_text(tmp_path / "log") == "".join(expected_records)
    assert collect_sorted_values(log.origins().read(), "path") == ["a 1", "b"]


def test_empty_trap_files_are_logged_across_many_batches(feed, log, tmp_path):
    file_names = [f"trap +{i:02d}" for i in range(11)]
    for i, name in enumerate(file_names):
        (tmp_path / "in" / name).write_text("x" if i == 3 else "")
        os.utime(tmp_path / "in" / name, (i + 1, i + 1))
    trap_logs.dump_raw(feed, log).awaitTermination()
    assert read_log_text(tmp_path / "log") == "\n" * 3 + "x" + "\n" * 8
    assert collect_sorted_values(log.origins().read(), "path") == file_names


def test_file_with_old_modification_time_is_ingested(feed, log, tmp_path):
    for name, mtime in {
        "recent": NOW,
        "copied from an archive": NOW - 400 * DAY,
    }.items():
        (tmp_path / "in" / name).write_text(name)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        trap_logs.dump_raw(feed, log).awaitTermination()
    assert read_log_text(tmp_path / "log") == "recent\ncopied from an archive\n"


def test_empty_file_arriving_during_downtime_is_logged_exactly_once(
    feed, log, tmp_path, stopping_at
):
    unlimited_source = replace(feed, files_per_batch=None)
    (tmp_path / "in/a").touch()
    with stopping_at("_records/"):
        trap_logs.dump_raw(unlimited_source, log).awaitTermination()
    (tmp_path / "in/b").touch()
    trap_logs.dump_raw(unlimited_source, log).awaitTermination()
    assert read_log_text(tmp_path / "log") == "\n\n"
    assert collect_sorted_values(log.origins().read(), "path") == ["a", "b"]


def test_backlog_is_batched_by_size_and_written_once(spark, feed, tmp_path):
    for name in "abcd":
        (tmp_path / "in" / name).write_text("12345")
    size_limited_source = replace(feed, files_per_batch=None, bytes_per_batch=10)
    log_without_origins = trap_logs.TrapLog(Location(spark, tmp_path / "log"))
    trap_logs.dump_raw(size_limited_source, log_without_origins).awaitTermination()
    assert [path.name[:6] for path in (tmp_path / "log").iterdir()] == ["batch="] * 2
    assert read_log_text(tmp_path / "log") == "12345\n" * 4


def test_date_directories_are_reprocessed_only_for_late_files(feed, log, tmp_path):
    def ingest_files(*paths: str) -> list[str]:
        for path in paths:
            (tmp_path / "in" / path).parent.mkdir(exist_ok=True)
            (tmp_path / "in" / path).write_text(path)
        return feed.work_off_by_folder(partial(trap_logs.dump_raw, log=log))

    assert ingest_files("02-04/a", "02-05/a") == ["02-04", "02-05"]
    assert ingest_files() == []
    assert ingest_files("02-04/late") == ["02-04"]
    assert sorted(read_log_text(tmp_path / "log").split()) == [
        "02-04/a",
        "02-04/late",
        "02-05/a",
    ]


def test_micro_batches_are_compacted_and_rewrite_only_affected_state(
    spark, feed, tmp_path, monkeypatch, stopping_at
):
    def run_stream(*samples: dict) -> Database:
        for sample in samples:
            write_input_batch(feed, make_arrow_table("mon_samples", [sample]))
        store_changes(feed, str(tmp_path / "out")).awaitTermination()
        return Database(spark, tmp_path / "out")

    monkeypatch.setattr("metrikeep.sources.table.FOLDERS_PER_MERGE", 3)
    (idle_item_state_file,) = (
        run_stream({"itemid": 2, "seq": 0}).read("text_changes_state").inputFiles()
    )
    # The third commit to the table from this point is its first compaction.
    with stopping_at("text_changes/versions", nth=3):
        run_stream(
            *({"seq": n, "clock": n, "value_text": str(n)} for n in range(1, 12))
        )
    output_db = run_stream()
    changes_df = output_db.read("text_changes")
    assert collect_sorted_values(changes_df, "seq") == list(range(12))
    assert len({Path(file).parent for file in changes_df.inputFiles()}) == 2
    assert idle_item_state_file in output_db.read("text_changes_state").inputFiles()


def test_late_trap_merges_two_bursts_across_midnight(spark, feed, tmp_path):
    def ingest_and_collect_bursts(**timestamps: float) -> list[tuple]:
        trap_rows = [
            trap("a", trap_id=ord(name), received_at=epoch_to_datetime(t))
            for name, t in timestamps.items()
        ]
        write_input_batch(feed, make_arrow_table("snmp_traps", trap_rows))
        traps.group_bursts(feed, str(tmp_path / "out")).awaitTermination()
        bursts_df = Database(spark, tmp_path / "out").read("bursts")
        return [
            (chr(first_id), n)
            for first_id, n in collect_sorted_rows(
                bursts_df, "first_trap_id", "n_traps"
            )
        ]

    assert ingest_and_collect_bursts(a=86_200, b=86_800, c=87_100.000001) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert ingest_and_collect_bursts(d=86_500, a=86_200) == [("a", 3), ("c", 1)]


def test_trap_streams_can_share_target_and_quarantine_unknown_senders(
    spark, feed, tmp_path
):
    trap_rows = [trap("192.0.2.1", (oid, None)) for oid in (".1.3.5", ".1.3.50")] + [
        trap("192.0.2.9")
    ]
    write_input_batch(feed, make_arrow_table("snmp_traps", trap_rows))
    hosts_df = make_dataframe("mon_hosts", {"ip": "192.0.2.1"})
    items_df = make_dataframe("mon_items", {"type": 17, "snmp_oid": ".1.3.5"})
    target = str(tmp_path / "out")
    traps.route(feed, hosts_df, items_df, target).awaitTermination()
    storm_source = replace(feed, progress=str(tmp_path / "second"))
    traps.detect_storms(storm_source, target, min_traps=2).awaitTermination()

    output_db = Database(spark, target)
    routed_df = output_db.read("routed_traps")
    assert collect_sorted_rows(routed_df, "trap_id", "item_key") == [
        (1, "key"),
        (2, "snmptrap.fallback"),
    ]
    assert collect_sorted_rows(
        output_db.read("unrouted_traps"), "trap_id", "address"
    ) == [(3, "192.0.2.9")]
    assert collect_sorted_rows(output_db.read("storms"), "address", "n_traps") == [
        ("192.0.2.1", 2)
    ]
