"""Tests for purge rules and jobs, including in-place runs, idempotency and failure recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrikeep.functions.calendar import subtract_months
from metrikeep.jobs import purges as purge_jobs
from metrikeep.jobs.partitions import partitioned_samples
from metrikeep.operators import purges
from metrikeep.operators.series import get_latest_values
from metrikeep.operators.unchanged import discard_unchanged, discard_unchanged_legacy
from metrikeep.sources.database import SourceTableChangedError, Database
from tests.building import (
    NOW,
    collect_multiset,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)

# Each case lists one item's (value, clock) samples and the indices kept by the exact and legacy rules.
RUN_CASES = [
    ([("A", 1), ("A", 2), ("B", 3), ("B", 4), ("A", 5)], [1, 3, 4], [1, 3, 4]),
    ([("A", 1)], [0], [0]),
    ([("a", 1), ("A", 2)], [0, 1], [0, 1]),
    ([("zero", 1), ("B", 2)], [0, 1], [1]),
    ([(None, 1), ("A", 2)], [0, 1], [1]),
    ([(None, 1), (None, 2)], [1], [0, 1]),
    ([("", 1), (None, 2)], [0, 1], [0, 1]),
    ([("A", 1), ("A", 1), ("B", 2)], [1, 2], [2]),
]


@pytest.mark.parametrize(
    ("discard", "rule"), [(discard_unchanged, 1), (discard_unchanged_legacy, 2)]
)
def test_deduplicates_consecutive_values(discard, rule):
    samples = [
        {
            "itemid": itemid,
            "seq": 10 * itemid + position,
            "value_text": value,
            "clock": clock,
        }
        for itemid, (item_samples, _, _) in enumerate(RUN_CASES, 1)
        for position, (value, clock) in enumerate(item_samples)
    ]
    items_df = make_dataframe("mon_items", *[{}] * len(RUN_CASES))
    retained_df = discard(
        make_dataframe("mon_samples", *samples),
        items_df,
        make_dataframe("mon_hosts", {}),
    ).kept
    expected = [
        10 * n + position
        for n, case in enumerate(RUN_CASES, 1)
        for position in case[rule]
    ]
    assert collect_sorted_values(retained_df, "seq") == expected


@pytest.mark.parametrize(
    ("purge", "tables"),
    [
        (discard_unchanged, ["mon_samples", "mon_items", "mon_hosts"]),
        (discard_unchanged_legacy, ["mon_samples", "mon_items", "mon_hosts"]),
        (purges.purge_orphan_samples, ["mon_samples", "mon_items"]),
        (purges.purge_unkept_samples, ["mon_samples", "mon_items"]),
        (purges.purge_orphan_events, ["mon_events", "mon_items", "mon_triggers"]),
    ],
)
def test_union_of_retained_and_removed_rows_equals_input(
    spark, awkward_dir, purge, tables
):
    input_df, *parent_dfs = Database(spark, awkward_dir).read_all(*tables)
    retained_df, removed_df = purge(input_df, *parent_dfs)
    assert collect_multiset(retained_df) + collect_multiset(
        removed_df.drop("reason")
    ) == collect_multiset(input_df)
    assert not removed_df.isEmpty()
    if purge is not discard_unchanged_legacy:
        assert purge(retained_df, *parent_dfs).removed.isEmpty()


def test_discard_unchanged_preserves_latest_samples(spark, awkward_dir):
    source = Database(spark, awkward_dir)
    samples_df, *parent_dfs = source.read_all("mon_samples", "mon_items", "mon_hosts")
    retained_df = discard_unchanged(samples_df, *parent_dfs).kept
    assert collect_multiset(get_latest_values(retained_df)) == collect_multiset(
        get_latest_values(samples_df)
    )


def test_retains_sessions_at_cutoff_or_with_null_last_access():
    last_access_times = (0, 1_704_455_999, 1_704_456_000, None)
    sessions = [{"tbl": "sessions", "lastaccess": clock} for clock in last_access_times]
    retained_df, removed_df = purges.expire_sessions(
        make_dataframe("bookkeeping", *sessions), NOW
    )
    assert (
        collect_sorted_values(removed_df, "row_id"),
        collect_sorted_values(retained_df, "row_id"),
    ) == ([1, 2], [3, 4])


def test_subtract_months_clamps_to_month_end_and_preserves_local_time_across_dst():
    assert subtract_months(1_711_875_600, 1, "Europe/Riga") == 1_709_200_800


def test_every_sample_is_stored_or_quarantined_after_failure_and_rerun(
    database, stopping_at
):
    valid = {"seq": 1, "value_text": ""}
    invalid = [
        {"itemid": 9},
        {"series": "history"},
        {},
        {"clock": NOW + 1, "value_text": "x"},
    ]
    db = database(mon_items=[{}], mon_samples=[valid, valid, valid, *invalid])
    with stopping_at("mon_samples/versions"):
        purge_jobs.validate_samples(db, db, NOW)
    for _ in range(2):
        db = database()
        purge_jobs.validate_samples(db, db, NOW)
    assert collect_sorted_values(database().read("mon_samples"), "seq") == [1]
    assert collect_sorted_rows(
        database().read("quarantined_samples"), "seq", "verdict"
    ) == [
        (1, "copy"),
        (1, "copy"),
        (4, "unknown_item"),
        (5, "wrong_series"),
        (6, "no_value"),
        (7, "future"),
    ]


def count_stored_verdicts(db: Database) -> list[tuple]:
    valid_df, quarantined_df = db.read_all("mon_samples", "quarantined_samples")
    df = valid_df.withColumn("verdict", F.lit("ok")).unionByName(quarantined_df, True)
    return collect_sorted_rows(
        df.groupBy("series", "verdict").agg(F.count("*"), F.count_distinct("itemid"))
    )


def test_verdict_counts_do_not_rescan_stored_samples(spark, database, tmp_path):
    source = database(mon_items=[{}], mon_samples=[{"value_text": "x"}, {}])
    counts_df = purge_jobs.validate_samples(
        source, Database(spark, tmp_path / "target"), NOW
    )
    assert collect_sorted_rows(counts_df, "verdict", "n_rows") == [
        ("no_value", 1),
        ("ok", 1),
    ]
    assert not [path for path in counts_df.inputFiles() if str(tmp_path) in path]


def test_verdict_counts_match_stored_rows_for_edge_cases(spark, database, tmp_path):
    valid = {"seq": 1, "value_text": ""}
    incomplete = [
        valid | {name: None} for name in ("itemid", "series", "seq", "value_text")
    ]
    nan_sample = valid | {"itemid": 2, "series": "history", "value_float": float("nan")}
    target = Database(spark, tmp_path / "target")
    for samples in ([valid, *[valid, *incomplete, nan_sample] * 2], []):
        source = database(mon_items=[{}, {"value_type": 0}], mon_samples=samples)
        counts_df = purge_jobs.validate_samples(source, target, NOW)
        assert collect_sorted_rows(counts_df) == count_stored_verdicts(target)
        assert sum(collect_sorted_values(counts_df, "n_rows")) == len(samples)


def test_in_place_counts_include_earlier_removals_but_exclude_failed_runs(
    database, stopping_at
):
    def validate(*itemids: int) -> list[tuple]:
        db = database(mon_items=[{"itemid": itemid} for itemid in itemids])
        return collect_sorted_rows(purge_jobs.validate_samples(db, db, NOW))

    database(
        mon_samples=[{"itemid": n, "seq": n, "value_text": "x"} for n in (1, 1, 2, 3)]
    )
    validate(1, 2)
    with stopping_at("mon_samples/versions"):
        validate(1)
    expected = [("copy", 1, 1), ("ok", 1, 1), ("unknown_item", 2, 2)]
    assert (
        validate(1)
        == count_stored_verdicts(database())
        == [("history_text", *e) for e in expected]
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_item_changes_between_runs_do_not_lose_or_duplicate_samples(
    database, stopping_at, stopped
):
    def validate(*itemids: int) -> tuple[list, list]:
        db = database(mon_items=[{"itemid": itemid} for itemid in itemids])
        purge_jobs.validate_samples(db, db, NOW)
        return tuple(collect_sorted_values(df, "seq") for df in db.read_all(*tables))

    tables = ("mon_samples", "quarantined_samples")
    samples = [{"itemid": itemid, "value_text": "x"} for itemid in (1, 1, 2, 2, 3, 3)]
    partitioned_samples(database(mon_samples=samples))
    assert validate(1, 2, 3) == ([1, 2, 3, 4, 5, 6], [])
    if stopped:
        with stopping_at("mon_samples/versions"):
            validate(2, 3)
    assert validate(1, 3) == ([1, 2, 5, 6], [3, 4])
    assert validate(1) == validate(1) == ([1, 2], [3, 4, 5, 6])


def test_copying_samples_from_another_database_preserves_quarantine(
    spark, database, tmp_path
):
    db = database(mon_items=[{}], mon_samples=[{"seq": 1}])
    other_dir = write_tables(
        tmp_path / "other", mon_items=[{}], mon_samples=[{"seq": 2}]
    )
    purge_jobs.validate_samples(db, db, NOW)
    purge_jobs.purge_orphan_samples(Database(spark, other_dir), db)
    purge_jobs.validate_samples(db, db, NOW)
    assert collect_sorted_values(db.read("quarantined_samples"), "seq") == [1, 2]


def test_discards_unchanged_text_when_host_becomes_monitored_after_noop_run(database):
    partitioned_samples(database(mon_items=[{}], mon_samples=[{"value_text": "x"}] * 3))
    for status in (3, 0):
        db = database(mon_hosts=[{"status": status}])
        purge_jobs.discard_unchanged(db, db)
    assert collect_sorted_values(database().read("mon_samples"), "seq") == [3]
    assert collect_sorted_values(database().read("discarded_samples"), "seq") == [1, 2]


@pytest.mark.parametrize(("keep_stored", "remaining"), [(False, [2, 3]), (True, [2])])
def test_changed_source_table_raises_until_conflict_is_resolved(
    database, keep_stored, remaining
):
    db = database(
        mon_hosts=[{"available": 2}, {}], mon_items=[{"hostid": 1}, {"hostid": 2}]
    )
    purge_jobs.delete_unreachable_hosts(db, db)
    new_rows = [{"itemid": 2}, {"itemid": 3}]
    db = database(mon_items=new_rows, mon_samples=new_rows)
    with pytest.raises(SourceTableChangedError, match="mon_items"):
        purge_jobs.purge_orphan_samples(db, db)
    db.settle_delivery("mon_items", keep_stored)
    db = database()
    purge_jobs.purge_orphan_samples(db, db)
    assert collect_sorted_values(db.read("mon_samples"), "itemid") == remaining


UNREACHABLE_FIRST_HOST = {
    "mon_hosts": [{"available": 2}, {"available": 2, "status": 1}],
    "mon_items": [{"hostid": 1}, {"hostid": 2}, {"hostid": 9}],
    "mon_samples": [{"itemid": itemid} for itemid in (1, 2, 3, 4)],
    "mon_events": [{"source": 3, "object": 4, "objectid": n} for n in (1, 2, 4, None)]
    + [{}],
}


@pytest.mark.parametrize("table", ["mon_items", "mon_hosts", "mon_samples"])
def test_host_removal_produces_same_result_after_failure(database, stopping_at, table):
    db = database(**UNREACHABLE_FIRST_HOST)
    with stopping_at(f"{table}/versions"):
        purge_jobs.remove_hosts_with_history(db, db)
    db = database()
    purge_jobs.remove_hosts_with_history(db, db)
    assert collect_sorted_values(db.read("mon_hosts"), "hostid") == [2]
    assert collect_sorted_values(db.read("mon_items"), "itemid") == [2, 3]
    assert collect_sorted_values(db.read("mon_samples"), "itemid") == [2, 3]
    assert collect_sorted_values(db.read("mon_events"), "eventid") == [2, 4, 5]


def test_delete_unreachable_hosts_rerun_is_noop(database):
    db = database(**UNREACHABLE_FIRST_HOST)
    assert collect_sorted_rows(
        purge_jobs.delete_unreachable_hosts(db, db), "hostid", "n_items"
    ) == [(1, 1)]
    files = db.read("mon_items").inputFiles()
    assert purge_jobs.delete_unreachable_hosts(db, db).isEmpty()
    assert database().read("mon_items").inputFiles() == files
