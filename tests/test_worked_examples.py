"""Test query edge cases on small inputs against hand-calculated results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import pytest

from metrikeep.cli import discover_queries
from metrikeep.codes import DAY, HOUR
from tests.building import (
    NOW,
    epoch_to_datetime,
    node,
    collect_sorted_rows,
    scalar,
    trap,
)

TAGGED_ITEM = {"applications": ["DR"]}


@pytest.fixture
def result(spark, database) -> Callable[..., list[tuple]]:
    """Return a function that runs a built-in query on the given tables and collects sorted rows."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            discover_queries()[query_name](spark, database(**tables).location.path)
        )

    return run_query


def make_problem_events(*rows: tuple) -> list[dict]:
    """Build problem events from (trigger ID, clock) or (trigger ID, clock, recovery clock)."""
    return [
        dict(zip(("objectid", "clock", "r_clock"), row, strict=False)) for row in rows
    ]


def make_text_samples(*rows: tuple[int, str | None], **columns) -> list[dict]:
    return [{"clock": clock, "value_text": text} | columns for clock, text in rows]


def test_incidents_group_transitively_by_host_or_service_within_five_minutes(result):
    triggers = [
        {"hostid": 1},
        {"hostid": 1, "serviceid": 5},
        {"hostid": 2, "serviceid": 5},
    ]
    triggers.append({"hostid": 3})
    events = make_problem_events((3, 600), (1, 0), (2, 300), (3, 901), (4, 0), (99, 0))
    assert result("group_incidents", mon_triggers=triggers, mon_events=events) == [
        (1, 1, 3, 0),
        (2, 1, 3, 0),
        (3, 1, 3, 0),
        (4, 4, 1, 901),
        (5, 5, 1, 0),
    ]


def test_trigger_stats_ignore_negative_durations_and_use_one_hour_sliding_window(
    result,
):
    closed_events = make_problem_events(
        (1, 0, 0), (1, 0, 10), (1, 3599, 3619), (1, 3600, 3690), (1, 9000, 8999)
    )
    events = closed_events + make_problem_events((1, 20_000), (1, 10_000))
    assert result(
        "trigger_problem_stats", mon_triggers=[{}, {}], mon_events=events
    ) == [
        (1, 3, 7, 2, 10_000, 30.0, 15.0, 3),
        (2, 3, 0, 0, None, None, None, 0),
    ]


def test_trap_lookback_uses_whole_seconds_and_inclusive_bounds(result):
    timestamps = {1: 699.9, 2: 700, 3: 1000.9, 4: 1000.1, 5: 1001}
    trap_rows = [
        trap("192.0.2.1", trap_id=n, received_at=epoch_to_datetime(t))
        for n, t in timestamps.items()
    ]
    assert result(
        "traps_before_problems",
        mon_hosts=[{"ip": "192.0.2.1"}, {}],
        mon_triggers=[{}, {"hostid": 2}],
        mon_events=make_problem_events((1, 1000), (2, 1000), (1, 1301)),
        snmp_traps=[*trap_rows, trap_rows[1]],
    ) == [(1, 1, 3, 3, 0), (2, 2, 0, None, None), (3, 1, 1, 5, 300)]


def test_daily_and_rolling_30_day_availability_handle_dst_transition(result):
    midnight = 1_698_526_800
    events = make_problem_events(
        (1, midnight - 864, midnight + 500), (1, midnight + 100, midnight + 900)
    )
    rows = result(
        "daily_service_availability", mon_triggers=[{"serviceid": 5}], mon_events=events
    )
    metrics_by_day = {day: metrics for _, day, *metrics in rows}
    assert (min(metrics_by_day), max(metrics_by_day), len(metrics_by_day)) == (
        date(2023, 10, 21),
        date(2024, 2, 4),
        107,
    )
    nine_day_seconds = 8 * DAY + 90_000
    thirty_day_seconds = 29 * DAY + 90_000
    assert metrics_by_day[date(2023, 10, 28)] == pytest.approx(
        [DAY, 864, 99, 100 - 1 / 8]
    )
    assert metrics_by_day[date(2023, 10, 29)] == pytest.approx(
        [90_000, 900, 99, 100 - 176_400 / nine_day_seconds]
    )
    assert metrics_by_day[date(2023, 11, 27)] == pytest.approx(
        [DAY, 0, 100, 100 - 90_000 / thirty_day_seconds]
    )
    assert metrics_by_day[date(2023, 11, 28)] == [DAY, 0, 100, 100]


def test_config_history_treats_reverts_as_new_versions_and_ignores_nulls(result):
    samples = make_text_samples((1, "a"), (2, None), (3, "a"), (5, "A"), (5, "a"))
    assert result(
        "config_version_history",
        mon_hosts=[{}],
        mon_items=[TAGGED_ITEM],
        mon_samples=samples + make_text_samples((1, "a"), seq=1),
    ) == [(1, 1, 1, 5, 2, "a"), (1, 2, 5, 5, 1, "A"), (1, 3, 5, None, 1, "a")]


def test_config_is_latest_non_null_text_as_of_problem_time(result):
    assert result(
        "config_at_problem_time",
        mon_hosts=[{}],
        mon_items=[TAGGED_ITEM, {}],
        mon_triggers=[{}],
        mon_events=make_problem_events((1, 9), (1, 10), (1, 25), (99, 25)),
        mon_samples=make_text_samples((10, "a"), (10, "b"), (20, None), (26, "c")),
    ) == [(1, 1, None, None, None), (2, 1, 10, 0, "b"), (3, 1, 10, 15, "b")]


def test_recovery_coverage_distinguishes_missing_from_stale_configs(result):
    week_ago = NOW - 7 * DAY
    assert result(
        "recovery_coverage",
        mon_hosts=[{}, {}, {}, {}, {"status": 1}],
        mon_items=[TAGGED_ITEM | {"hostid": hostid} for hostid in (1, 2, 3, 3, 3, 5)],
        mon_samples=[
            *make_text_samples((week_ago, "x"), itemid=1),
            *make_text_samples((week_ago - 1, "x"), itemid=2),
            *make_text_samples((NOW - 1, "x"), (NOW, ""), itemid=3),
            *make_text_samples((0, "x"), itemid=4),
        ],
    ) == [
        (1, "web", 1, 0, 0, "ready"),
        (2, "web", 1, 0, 1, "stale"),
        (3, "web", 3, 2, 1, "incomplete"),
        (4, "web", 0, 0, 0, "untagged"),
    ]


def test_gaps_over_three_polling_intervals_are_reported_for_enabled_items(result):
    readings = [(clock, None) for clock in (0, 180, 361, 361, 720)]
    samples = [
        sample
        for itemid in (1, 2, 3)
        for sample in make_text_samples(*readings, itemid=itemid)
    ]
    assert result(
        "polling_gaps",
        mon_items=[{}, {"status": 1}, {"delay": 0}],
        mon_samples=[*samples, {"clock": 500, "series": "trends"}],
    ) == [(1, 180, 361, 1, 2), (1, 361, 720, 1, 4)]


def test_storage_ranking_returns_top_twenty_by_row_count_then_item_id(result):
    samples = [{"itemid": n} for n in range(1, 24)] + make_text_samples(
        (0, "é"), (0, "ab"), itemid=22
    )
    rows = result(
        "top_storage_items", mon_hosts=[{}], mon_items=[{}], mon_samples=samples
    )
    assert rows[:2] == [
        ("history_text", 1, 22, None, None, 3, 4, 0.12),
        ("history_text", 2, 1, "item", "web", 1, 0, 0.04),
    ]
    assert [row[1:3] for row in rows[2:]] == [(n + 1, n) for n in range(2, 20)]


def test_item_drift_detects_missing_items_and_name_mismatches(result):
    def make_items(server: str, *names: str | None, **columns) -> list[dict]:
        base_row = {"server": server, "tbl": "items"} | columns
        return [
            base_row | {"itemid": n, "name": name} for n, name in enumerate(names, 1)
        ]

    replica_rows = (
        make_items("a", None, "x", "y")
        + make_items("b", None, "X")
        + make_items("b", None)
    )
    other_db_rows = (
        make_items("a", "x", db="z50")
        + make_items("a", "x", db="tmp")
        + make_items("b", "y", db="tmp")
    )
    missing_table_rows = [
        {"server": "c", "db": "z60", "tbl": "events"},
        *make_items("a", "x", db="z60"),
    ]
    assert result(
        "fleet_item_drift", fleet_rows=replica_rows + other_db_rows + missing_table_rows
    ) == [
        ("z40", 2, 2, 2, 2, []),
        ("z40", 3, 2, 1, 1, ["b"]),
        ("z60", 1, 2, 1, 1, ["c"]),
    ]


def test_rates_and_scaling_use_catalog_instead_of_item_settings(result):
    counter_readings = [
        (1, 0, 0),
        (1, 10, 100),
        (1, 20, 50),
        (1, 30, 350),
        (1, 30, 400),
    ]
    samples = [
        {
            "series": "history_uint",
            "itemid": itemid,
            "clock": clock,
            "value_uint": value,
        }
        for itemid, clock, value in [
            *counter_readings,
            (2, DAY - 1, 200),
            (2, DAY, 300),
            (3, 0, 1),
        ]
    ]
    polled_oids = [".1.2.7", "1.3.0", ".1.20.0"]
    assert result(
        "catalog_driven_values",
        mib_nodes=[
            scalar(".1.2", type="COUNTER", units="octets"),
            scalar(".1.3", type="TICKS"),
        ],
        mon_items=[{"type": 4, "snmp_oid": oid, "formula": "9"} for oid in polled_oids],
        mon_samples=samples,
    ) == [
        (1, date(1970, 1, 1), "Bps", 2, 20.0, 30.0),
        (2, date(1970, 1, 1), "uptime", 1, 2.0, 2.0),
        (2, date(1970, 1, 2), "uptime", 1, 3.0, 3.0),
    ]


INVALID_MIB_TREE = [
    node(".1", "top"),
    node(".1.2", "a.b", status="Obsolete"),
    node(".1.2.1", "alarm", type="TRAP", module="N"),
    node(".1.20", "top"),
    node(".1.3.1", "adrift"),
    node(".1.3.1.1", "leaf"),
]


def test_oid_path_stops_at_missing_parent(result):
    assert result("oid_paths", mib_nodes=INVALID_MIB_TREE) == [
        (".1", "top", 1, ".1"),
        (".1.2", "top.a.b", 2, ".1"),
        (".1.2.1", "top.a.b.alarm", 3, ".1"),
        (".1.20", "top.top", 2, ".1"),
        (".1.3.1", "adrift", 1, ".1.3.1"),
        (".1.3.1.1", "adrift.leaf", 2, ".1.3.1"),
    ]


def test_subtree_traversal_includes_obsolete_nodes_and_stops_at_missing_nodes(result):
    assert result("catalog_subtree_sizes", mib_nodes=INVALID_MIB_TREE) == [
        (".1", 3, 1, 1, 2, 2),
        (".1.2", 1, 1, 0, 1, 1),
        (".1.3.1", 1, 0, 0, 1, 1),
    ]


def test_header_field_with_non_printable_byte_is_hex_encoded(result):
    fields = {"a": b"x\n", "b": b"x\n\n", "c": "é".encode(), "d": b"", "e": None}
    first_trap = {"trap_id": 1, "pdu": fields}
    trap_rows = [
        first_trap,
        first_trap,
        {"pdu": {"receivedfrom": b"[::1]:1->[x]"}},
        {"pdu": {}},
        {},
    ]
    assert result("normalize_traps", snmp_traps=trap_rows) == [
        (1, "a", "unknown", "x\n", False),
        (1, "b", "unknown", "0x780a0a", True),
        (1, "c", "unknown", "0xc3a9", True),
        (1, "d", "unknown", "", False),
        (1, "e", "unknown", None, False),
        (3, "receivedfrom", "::1", "[::1]:1->[x]", False),
    ]


def test_varbind_label_uses_only_longest_prefix_match(result):
    nodes = [node(".1", enums={"top": 3}), node(".1.2", enums={"down": 2, "Down": 2})]
    varbinds = [
        (".1.2.5", "INTEGER: 2"),
        (".1.2", "INTEGER: 3"),
        (".1.2", "INTEGER: 02"),
    ]
    trap_row = trap("192.0.2.1", *varbinds, (".1.20", "INTEGER: 3"), (".10", None))
    assert result("translate_varbinds", mib_nodes=nodes, snmp_traps=[trap_row]) == [
        (1, 0, ".1.2.5", ".1.2", "Down", "INTEGER: 2 (Down)"),
        (1, 1, ".1.2", ".1.2", None, "INTEGER: 3"),
        (1, 2, ".1.2", ".1.2", None, "INTEGER: 02"),
        (1, 3, ".1.20", ".1", "top", "INTEGER: 3 (top)"),
        (1, 4, ".10", None, None, None),
    ]


def test_partition_expires_at_cutoff_and_becomes_cold_after_ten_days(result):
    cutoff = 1_699_308_000
    trend_cutoff = 1_675_202_400
    history = [
        {"clock": clock} for clock in (cutoff - 1, cutoff, cutoff, NOW - 10 * DAY)
    ]
    trends = [{"series": "trends", "clock": trend_cutoff - offset} for offset in (1, 0)]
    assert result("partition_stats", mon_samples=history + trends) == [
        ("history_text", "p2023_11_06", cutoff, 1, True, True),
        ("history_text", "p2023_11_07", cutoff + DAY, 2, False, True),
        ("history_text", "p2024_01_26", NOW - 10 * DAY + 10 * HOUR, 1, False, False),
        ("trends", "p2023_01", trend_cutoff, 1, True, True),
        ("trends", "p2023_02", trend_cutoff + 28 * DAY, 1, False, True),
    ]


def test_closure_preview_ranks_problems_by_event_id_per_request(result):
    request_filters = [
        {"time_till": 20, "max_problems": 1},
        {},
        {"max_problems": 0},
        {"triggerid": None},
    ]
    assert result(
        "preview_problem_closures",
        mon_events=make_problem_events((1, 21), (1, 5, 6), (1, 20), (1, 10), (2, 0)),
        admin_requests=[
            {"action": "close", "triggerid": 1} | filters for filters in request_filters
        ],
    ) == [(1, 3, 1, 20, 1), (2, 1, 1, 21, 1), (2, 3, 1, 20, 2), (2, 4, 1, 10, 3)]


def test_walk_rows_count_as_known_only_under_typed_nodes(result):
    walks = {
        "192.0.2.1": ".1.2.0 = 1\n.1.2.0 = 1\n.1.20 = 1\n.9 = 1",
        "unnamed": ".1.2 = 1",
    }
    assert result(
        "walk_catalog_coverage",
        mib_nodes=[node(".1", module="TOP"), scalar(".1.2")],
        spool_files=[
            {"kind": "walk", "path": path, "content": text}
            for path, text in walks.items()
        ],
    ) == [("", 0, 1, 0, 1), ("M", 3, 0, 1, 1), ("TOP", 0, 1, 0, 1)]


def test_lateness_is_measured_from_max_previously_seen_event_time(result):
    samples = [
        {"clock": NOW - offset} for offset in (0, HOUR, HOUR + 1, DAY + 1, 10 * DAY + 1)
    ]
    extra_samples = [samples[2] | {"seq": 3}, {"itemid": 2, "clock": 0}]
    assert result("delivery_lateness", mon_samples=samples + extra_samples) == [
        ("history_text", 6, 3, 2, 1, 10 * DAY + 1)
    ]


def test_streaming_rates_skip_late_readings_and_restart_after_counter_reset(result):
    max_uint64 = 2**64 - 1
    readings = [
        (10, max_uint64 - 30),
        (20, max_uint64),
        (20, 1),
        (15, 2),
        (25, None),
        (30, 5),
        (34, 7),
    ]
    samples = [
        {"series": "history_uint", "clock": clock, "value_uint": value}
        for clock, value in readings
    ]
    assert result(
        "stream_counter_rates", mon_items=[{"delta": 1}], mon_samples=samples
    ) == [
        (2, 1, 20, 10, False, 3.0),
        (6, 1, 30, 10, True, None),
        (7, 1, 34, 4, False, 0.5),
    ]


def test_stream_drops_consecutive_duplicate_text_values(result):
    samples = make_text_samples(
        (1, "a"), (2, "a"), (2, "b"), (1, "c"), (3, None), (4, None), (5, "")
    )
    assert result("stream_discard_unchanged", mon_samples=samples) == [
        (1, "history_text", 1, 1, "a", None),
        (5, "history_text", 1, 3, None, 2),
        (7, "history_text", 1, 5, "", 4),
    ]
