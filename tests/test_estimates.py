"""Tests that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrikeep.codes import DAY
from metrikeep.operators import estimates
from metrikeep.plans import samples, sql, traps
from tests.building import NOW, collect_sorted_rows
from tests.comparing import connect_duckdb

SQL_STATEMENTS = sql.load_statements()


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT (series, itemid), list(number ORDER BY number)
            FROM ({SQL_STATEMENTS["numeric_samples"]}) WHERE series LIKE 'history%' GROUP BY ALL"""
    )
    values_by_key = dict(exact.fetchall())
    result = samples.approx_value_percentiles(spark, folder).collect()
    assert len(result) == len(values_by_key)
    for row in result:
        sorted_values = values_by_key[row.series, row.itemid]
        assert row.n == len(sorted_values) and row.p50 <= row.p95 <= row.p99
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.n) + 1, row.n)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_active_item_estimates_are_within_five_percent(spark, folder):
    daily_rows = (
        connect_duckdb(folder)
        .sql(f"""SELECT series, local::DATE, count(*), list(DISTINCT itemid)
            FROM ({SQL_STATEMENTS["sample_partitions"]})
            WHERE series LIKE 'history%' GROUP BY ALL ORDER BY ALL""")
        .fetchall()
    )
    for row, (series, day, n_rows, daily_ids) in zip(
        collect_sorted_rows(samples.approx_active_items(spark, folder)),
        daily_rows,
        strict=True,
    ):
        weekly_ids = {
            i
            for s, d, _, ids in daily_rows
            if s == series and 0 <= (day - d).days < 7
            for i in ids
        }
        assert row[:3] == (series, day, n_rows)
        assert row[3:] == pytest.approx(
            (len(daily_ids), len(weekly_ids)), rel=0.05, abs=2
        )


def test_active_item_estimates_are_accurate_at_high_cardinality(spark):
    clock = NOW - F.col("id") % 2 * DAY
    samples_df = spark.range(400_000).withColumns(
        {"series": F.lit("history"), "itemid": F.col("id"), "clock": clock}
    )
    *_, latest_row = collect_sorted_rows(estimates.estimate_active_items(samples_df))
    assert latest_row[3:] == pytest.approx((200_000, 400_000), rel=0.05)


def assert_finds_heavy_hitters(result_df, counts: Counter, total: int) -> None:
    rows_by_address = {row.address: row for row in result_df.collect()}
    assert {
        address for address, n in counts.items() if n >= total / 1000
    } <= rows_by_address.keys()
    for address, row in rows_by_address.items():
        assert row.n_total == total and counts[address] >= total / 2000
        assert abs(row.n_estimate - counts[address]) <= total / 2000


def test_finds_noisy_trap_sources(spark, folder):
    senders = connect_duckdb(folder).sql(
        f"SELECT address FROM ({SQL_STATEMENTS['trap_senders']})"
    )
    counts = Counter(address for (address,) in senders.fetchall())
    assert_finds_heavy_hitters(
        traps.approx_noisy_trap_sources(spark, folder), counts, counts.total()
    )


def test_finds_noisy_trap_sources_when_senders_exceed_sketch_capacity(spark):
    sender = F.expr(
        """CASE WHEN id % 1000 = 1 THEN 'noisy' WHEN id % 2500 = 3 THEN 'quiet'
           WHEN id % 2 = 0 THEN 'flood' ELSE string(id) END"""
    )
    transport = F.concat(F.lit("["), sender, F.lit("]")).cast("binary")
    traps_df = spark.range(1_000_000).withColumn(
        "pdu", F.create_map(F.lit("receivedfrom"), transport)
    )
    counts = Counter(flood=500_000, noisy=1000, quiet=400)
    assert_finds_heavy_hitters(
        estimates.frequent_trap_sources(traps_df), counts, 1_000_000
    )
