"""Tests for problem closing, macro updates, maintenance windows and availability reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from metrikeep.codes import DAY
from metrikeep.jobs import administration, backups
from metrikeep.operators import availability
from metrikeep.operators.intervals import overlap
from metrikeep.operators.maintenance import flag_maintenance
from metrikeep.plans.problems import service_sla, sla_outside_maintenance
from metrikeep.sources.database import Database
from tests.building import (
    NOW,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
)

MAINTENANCE_REQUEST = {"action": "maintenance", "host": "web"}
CLOSE_REQUEST = {
    "action": "close",
    "triggerid": 1,
    "max_problems": 1,
    "confirmed": True,
}


def closed_by(db: Database, now: int = NOW) -> list[tuple]:
    events_df = administration.close_problems(db, db, now)
    return collect_sorted_rows(
        events_df.where("r_clock IS NOT NULL"), "eventid", "requestid", "r_clock"
    )


def test_close_requests_are_idempotent(database, stopping_at):
    requests = [
        CLOSE_REQUEST,
        CLOSE_REQUEST,
        CLOSE_REQUEST | {"confirmed": False, "max_problems": 9},
    ]
    with stopping_at("mon_events/versions"):
        closed_by(database(mon_events=[{}] * 4, admin_requests=requests))
    assert closed_by(database()) == [(1, 1, NOW)]
    assert closed_by(database(), NOW + 1) == [(1, 1, NOW)]
    db_with_new_request = database(admin_requests=[*requests, CLOSE_REQUEST])
    assert closed_by(db_with_new_request, NOW + 2) == [(1, 1, NOW), (2, 4, NOW + 2)]


def test_closing_to_separate_target_reflects_source_changes(spark, database, tmp_path):
    for n_events in (2, 3):
        source_db = database(mon_events=[{}] * n_events, admin_requests=[CLOSE_REQUEST])
        events_df = administration.close_problems(
            source_db, Database(spark, tmp_path / "out"), NOW
        )
        assert collect_sorted_values(events_df, "r_clock") == [None] * (
            n_events - 1
        ) + [NOW]


def test_closing_rewrites_only_affected_weekly_partition(database):
    events = [{"clock": NOW - n * 7 * DAY, "objectid": n} for n in (1, 2, 3)]
    closed_by(database(mon_events=events, admin_requests=[CLOSE_REQUEST]))
    files_before = set(database().read("mon_events").inputFiles())
    db = database(admin_requests=[CLOSE_REQUEST, CLOSE_REQUEST | {"triggerid": 3}])
    assert closed_by(db) == [(1, 1, NOW), (3, 2, NOW)]
    assert (
        len(files_before) == 3
        and len(files_before & set(db.read("mon_events").inputFiles())) == 2
    )


def test_restore_allows_replaying_requests_since_snapshot(spark, database, tmp_path):
    db = database(mon_events=[{}] * 3, admin_requests=[CLOSE_REQUEST])
    backup_root = backups.BackupRoot(spark, tmp_path / "backups")
    snapshot_before = backups.snapshot_config(db, backup_root, NOW - DAY)
    closed_by(db)
    snapshot_after = backups.snapshot_config(db, backup_root, NOW)
    for snapshot, closed_at in ((snapshot_before, NOW + 1), (snapshot_after, NOW)):
        backups.restore_config(snapshot, database())
        assert closed_by(database(), NOW + 1) == [(1, 1, closed_at)]


def test_unconfirmed_requests_are_ignored(database):
    db = database(mon_events=[{}], admin_requests=[CLOSE_REQUEST | {"confirmed": None}])
    administration.close_problems(db, db, NOW)
    assert db.stored_tables() == []


def test_applies_latest_macro_request_and_reports_unmatched(database, caplog):
    updates = [("{$A}", "1"), ("{$A}", ""), ("{$A}", None), ("{$a}", "2"), (None, "3")]
    db = database(
        global_macros=[{"macro": "{$A}", "value": "old"}],
        admin_requests=[
            {"action": "macro", "macro": m, "value": value} for m, value in updates
        ],
    )
    updated_df = administration.update_global_macros(db, db)
    assert collect_sorted_rows(updated_df) == [(1, "{$A}", "old", "", 2, 2)]
    administration.update_global_macros(db, db)
    assert collect_sorted_rows(database().read("global_macros")) == [(1, "{$A}", "")]
    assert collect_sorted_values(db.read("unmatched_macro_requests"), "requestid") == [
        4,
        5,
    ]
    assert "match no macro" in caplog.text


def test_rerun_does_not_duplicate_maintenance_windows(database):
    requests = [
        {"action": "maintenance", "host": name} for name in ("web", "Web", "web")
    ]
    for n_requests in (2, 3, 3):
        db = database(mon_hosts=[{}, {}], admin_requests=requests[:n_requests])
        windows_df = administration.create_maintenance(db, db)
    assert collect_sorted_rows(windows_df, "requestid", "hostid") == [
        (1, 1),
        (1, 2),
        (3, 1),
        (3, 2),
    ]
    assert collect_sorted_values(db.read("unmatched_maintenance_requests"), "host") == [
        "Web"
    ]


def test_maintenance_window_includes_start_and_excludes_end():
    clocks = [99, 100, 3699, 3700, 4999, 5000, 8699, 8700]
    flagged_df = flag_maintenance(
        make_dataframe("mon_samples", *({"clock": clock} for clock in clocks)),
        make_dataframe("mon_items", {}),
        make_dataframe("mon_hosts", {}),
        make_dataframe(
            "admin_requests",
            *(MAINTENANCE_REQUEST | {"clock": t} for t in (100, 5000, 5100)),
        ),
    )
    assert collect_sorted_values(flagged_df.where("in_maintenance"), "clock") == [
        100,
        3699,
        5000,
        8699,
    ]
    assert flagged_df.count() == len(clocks)


def test_sla_merges_overlapping_outages_and_reports_invalid_intervals(
    spark, database, caplog
):
    source_path = database(
        mon_hosts=[{}],
        mon_triggers=[
            {"serviceid": 5},
            {"serviceid": 5, "hostid": 2},
            {"serviceid": 6},
        ],
        mon_events=[
            {"clock": 10, "r_clock": 30},
            {"objectid": 2, "clock": 20, "r_clock": 40},
            {"clock": 90},
        ],
        admin_requests=[
            {"action": "sla", "from_s": 0, "to_s": 100},
            {"action": "sla", "from_s": 100, "to_s": 0},
            MAINTENANCE_REQUEST | {"clock": 15},
        ],
    ).location.path
    assert collect_sorted_rows(service_sla(spark, source_path)) == [
        (5, 0, 100, 40, 60, 60.0),
        (6, 0, 100, 0, 100, 100.0),
    ]
    assert "intervals are invalid" in caplog.text
    assert collect_sorted_rows(sla_outside_maintenance(spark, source_path))[0] == (
        5,
        0,
        100,
        25,
        15,
        75.0,
    )


def test_every_invalid_interval_is_stored_and_counted(database, caplog):
    db = database(
        admin_requests=[{"action": "sla", "from_s": n, "to_s": 1} for n in range(9)]
    )
    assert collect_sorted_rows(administration.requested_intervals(db, db)) == [(0, 1)]
    assert collect_sorted_values(db.read("invalid_sla_requests"), "from_s") == list(
        range(1, 9)
    )
    assert "all 8 are in" in caplog.text


def test_sla_aggregates_only_outages_overlapping_each_interval(spark, monkeypatch):
    def overlap_or_fail(start, end):
        overlap_s = overlap(start, end)
        return F.when(overlap_s > 0, overlap_s).otherwise(
            F.raise_error("a pair without overlap")
        )

    monkeypatch.setattr(availability, "overlap", overlap_or_fail)
    monkeypatch.setattr(availability, "INTERVALS_PER_PASS", 8)
    events_df = make_dataframe(
        "mon_events", *({"clock": 10 * n, "r_clock": 11 * n} for n in range(10))
    )
    intervals_df = spark.range(20).selectExpr(
        "10 * id AS from_s", "10 * id + 10 AS to_s"
    )
    report_df = availability.service_sla(
        make_dataframe("mon_triggers", {"serviceid": 5}), events_df, intervals_df
    )
    assert collect_sorted_rows(report_df, "from_s", "problem_s") == [
        (10 * n, n * (n < 10)) for n in range(20)
    ]
