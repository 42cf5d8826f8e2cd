"""Tests for partition boundaries, retention, merging and compaction."""

from __future__ import annotations

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from metrikeep.codes import DAY, LOCAL_ZONE
from metrikeep.functions.calendar import Period, local_midnight, partition_end
from metrikeep.jobs import compaction, partitions, purges
from metrikeep.operators.partitions import PartitionScheme, Retention, apply_retention
from metrikeep.sources.location import Location
from tests.building import (
    NOW,
    collect_multiset,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
)


def make_rows_days_ago(*ages: int, **columns) -> list[dict]:
    return [{"clock": NOW - age * DAY} | columns for age in ages]


@pytest.mark.parametrize(
    ("period", "name_format"),
    [(Period.DAY, "p%Y_%m_%d"), (Period.WEEK, "p%Y_%m_w%W"), (Period.MONTH, "p%Y_%m")],
)
def test_partition_names_and_bounds_over_eight_years(spark, period, name_format):
    day = F.date_add(F.lit(date(2018, 1, 1)), F.col("id").cast("int"))
    period_start = period.first_day(day)
    period_end = local_midnight(period.next_first_day(period_start), LOCAL_ZONE)
    days = spark.range(8 * 366).select(
        "id", period.partition_name(period_start), period_end
    )
    for offset, name, upper_bound in days.collect():
        row_date = date(2018, 1, 1) + timedelta(days=offset)
        assert name == period.shift(row_date, 0).strftime(name_format)
        assert upper_bound == partition_end(name, LOCAL_ZONE)


def test_daily_partition_spans_23_hours_at_dst_start():
    bounds = [
        partition_end(name, LOCAL_ZONE) for name in ("p2024_03_30", "p2024_03_31")
    ]
    assert bounds == [1_711_836_000, 1_711_918_800]


def test_retention_drops_partitions_per_series_without_rewriting_files(
    database, caplog
):
    retention_by_prefix = {
        "trends": Retention(Period.MONTH, 12),
        "trends_uint": Retention(Period.WEEK, 1),
    }
    scheme = PartitionScheme(Retention(Period.DAY, 20), retention_by_prefix)
    samples = make_rows_days_ago(19, 20, 21) + make_rows_days_ago(
        369, 370, series="trends"
    )
    db = database(mon_samples=samples + make_rows_days_ago(7, 8, series="trends_uint"))
    within_retention = collect_multiset(
        apply_retention(db.read("mon_samples"), scheme, NOW).kept
    )

    with caplog.at_level(logging.INFO, "metrikeep"):
        dropped = partitions.maintain_partitions(db, db, NOW, scheme)
    assert [name for _, name in dropped] == ["p2024_01_15", "p2023_01", "p2024_01_w04"]
    assert "dropped partition p2023_01 of trends" in caplog.text
    assert (
        collect_multiset(db.read("mon_samples").drop("partition_name"))
        == within_retention
    )

    files = set(db.read("mon_samples").inputFiles())
    assert partitions.maintain_partitions(db, db, NOW, scheme) == []
    assert len(partitions.maintain_partitions(db, db, NOW + DAY, scheme)) == 1
    assert set(database().read("mon_samples").inputFiles()) < files


def test_filter_on_series_and_partition_name_prunes_partitions(database, capsys):
    db = database(
        mon_samples=make_rows_days_ago(0, 1) + make_rows_days_ago(0, series="history")
    )
    stored_df = partitions.partition_samples(db.read("mon_samples"), db).read()
    filtered_df = stored_df.where(
        "series = 'history' AND partition_name = 'p2024_02_05'"
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (filters,) = [line for line in plan if "PartitionFilters" in line]
    assert "history" in filters and "p2024_02_05" in filters
    assert collect_sorted_values(filtered_df, "seq") == [3]


def test_merging_late_samples_is_idempotent_and_append_only(database, stopping_at):
    db = database(mon_samples=make_rows_days_ago(0, 5))
    table = partitions.partition_samples(db.read("mon_samples"), db)
    files = set(table.read().inputFiles())
    late_df = make_dataframe(
        "mon_samples",
        *make_rows_days_ago(5, seq=2),
        *make_rows_days_ago(5, 5, seq=3),
        *make_rows_days_ago(9, seq=4),
    )
    with stopping_at("versions"):
        partitions.merge_samples(table, late_df)
    for _ in range(2):
        partitions.merge_samples(table, late_df)
    assert collect_sorted_values(table.read(), "seq") == [1, 2, 3, 4]
    assert files < set(table.read().inputFiles()) and len(table.files()) == 4


def test_merge_evaluates_computed_batch_once(spark, database):
    table = partitions.partition_samples(make_dataframe("mon_samples", {}), database())
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    late_df = make_dataframe("mon_samples", *make_rows_days_ago(0, 5, 9))
    partitions.merge_samples(table, late_df.mapInArrow(count_rows, late_df.schema))
    assert collect_sorted_values(table.read(), "seq") == [1, 2, 3]
    assert n_computed.value == 3


def test_merge_does_not_materialize_file_backed_batch(database, monkeypatch):
    monkeypatch.setattr(
        partitions, "materialize", lambda *_: pytest.fail("copied the files")
    )
    db = database(mon_samples=make_rows_days_ago(0, 5, 9))
    source_df = db.read("mon_samples")
    table = partitions.partition_samples(source_df.where("seq = 1"), db)
    partitions.merge_samples(table, source_df.where("seq < 3").drop("value_float"))
    assert collect_sorted_values(table.read(), "seq") == [1, 2]


@pytest.mark.parametrize("is_computed", [False, True])
def test_merge_handles_duplicates_nulls_and_empty_batches(database, is_computed):
    def merge(*samples: dict) -> list[tuple]:
        late_df = make_dataframe("mon_samples", *samples)
        partitions.merge_samples(
            table, late_df.repartition(2) if is_computed else late_df
        )
        return collect_sorted_rows(table.read(), "seq", "value_text")

    table = partitions.partition_samples(
        make_dataframe("mon_samples", {"value_text": "a"}), database()
    )
    assert merge() == [(1, "a")]
    texts = [(1, "b"), (2, None), (2, None), (3, ""), (3, "c")]
    merged = merge(*({"seq": seq, "value_text": text} for seq, text in texts))
    assert merged == [(1, "a"), (2, None), (3, ""), (3, "c")]
    with pytest.raises(Exception, match="lacks its series"):
        merge({"seq": 4}, {"seq": None})
    assert merge() == merged


def test_merge_fills_extra_target_columns_with_null(database):
    wide_df = make_dataframe("mon_samples", {"series": "trends"}).withColumn(
        "num", F.lit(60)
    )
    table = partitions.partition_samples(wide_df, database())
    partitions.merge_samples(table, make_dataframe("mon_samples", {"seq": 2}))
    assert collect_sorted_rows(table.read(), "seq", "num") == [(1, 60), (2, None)]


def test_merge_rejects_entire_batch_if_any_clock_is_null(database):
    table = partitions.partitioned_samples(database())
    with pytest.raises(Exception, match="lacks its series"):
        partitions.merge_samples(
            table, make_dataframe("mon_samples", {}, {"clock": None})
        )
    assert not database().has("mon_samples")


def test_rebuild_compacts_cold_partitions_once_and_skips_warm_partitions(
    database, stopping_at
):
    table = partitions.partitioned_samples(database())
    for itemid in (1, 2, 3):
        samples = make_rows_days_ago(
            10, itemid=itemid, seq=itemid
        ) + make_rows_days_ago(11, itemid=itemid, seq=-itemid)
        partitions.merge_samples(table, make_dataframe("mon_samples", *samples))
    original_rows = collect_multiset(table.read())
    warm_partitions = [("history_text", "p2024_01_26")]
    warm_files = set(table.read(warm_partitions).inputFiles())

    def rebuild() -> list[tuple]:
        report = compaction.rebuild_report(
            table, compaction.rebuild_cold_partitions(table, NOW)
        )
        return collect_sorted_rows(report.drop("series", "upper_bound", "n_rows"))

    with stopping_at("versions"):
        rebuild()
    assert collect_multiset(database().read("mon_samples")) == original_rows
    assert rebuild() == [
        ("p2024_01_25", True, 3, 3, 1),
        ("p2024_01_26", False, 3, 3, 3),
    ]
    assert rebuild()[0] == ("p2024_01_25", False, 3, 1, 1)
    assert (
        collect_multiset(table.read()) == original_rows
        and set(table.read(warm_partitions).inputFiles()) == warm_files
    )


def test_interrupted_rebuild_preserves_committed_batches(
    database, monkeypatch, stopping_at
):
    monkeypatch.setattr(compaction, "WAVE_BYTES", 1)
    table = partitions.partitioned_samples(
        database(mon_samples=make_rows_days_ago(20, 21, 22))
    )
    with stopping_at("versions", nth=3):
        compaction.rebuild_cold_partitions(table, NOW)
    table = partitions.partitioned_samples(database())
    resumed_report = compaction.rebuild_report(
        table, compaction.rebuild_cold_partitions(table, NOW)
    )
    assert collect_sorted_values(resumed_report.where("rebuilt"), "partition_name") == [
        "p2024_01_16"
    ]
    assert collect_sorted_values(resumed_report, "n_rows") == [1, 1, 1]


def test_noop_rebuild_does_not_list_or_read_data_files(database, monkeypatch):
    table = partitions.partitioned_samples(
        database(mon_samples=make_rows_days_ago(0, 20))
    )
    assert compaction.rebuild_cold_partitions(table, NOW) == [
        ("history_text", "p2024_01_16", 1)
    ]
    monkeypatch.delattr(Location, "glob")
    monkeypatch.delattr(SparkSession, "read")
    assert compaction.rebuild_cold_partitions(table, NOW) == []


def test_retention_pushes_down_clock_and_partition_filters(database):
    db = database(
        mon_samples=make_rows_days_ago(0, 200)
        + make_rows_days_ago(200, 500, series="trends")
    )
    weekly_scheme = PartitionScheme(Retention(Period.WEEK, 1), {})
    source_df = db.read("mon_samples")
    stored_df = partitions.partition_samples(source_df, db, weekly_scheme).read()
    for samples in (source_df, stored_df):
        retained_df = apply_retention(samples, PartitionScheme(), NOW).kept
        scan = (
            retained_df._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
            .metadata()
        )
        assert "GreaterThanOrEqual(clock,1699308000)" in scan.apply("PushedFilters")
        assert collect_sorted_values(retained_df, "seq") == [1, 3]
    assert "p2023_10" in scan.apply("PartitionFilters")


def test_initial_partitioning_skips_expired_samples(database):
    db = database(mon_samples=make_rows_days_ago(0, 100))
    assert partitions.maintain_partitions(db, db, NOW) == [
        ("history_text", "p2023_10_28")
    ]
    assert db.table("mon_samples").unused_folders() == []


@pytest.mark.parametrize(
    ("purge", "kept"),
    [
        (purges.purge_orphan_samples, [1, 2, 3, 4]),
        (purges.discard_unchanged, [1, 3, 4, 5, 6]),
    ],
)
def test_in_place_purge_does_not_rewrite_unaffected_partitions(database, purge, kept):
    unaffected_rows = make_rows_days_ago(9, value_text="x")
    repeated_rows = make_rows_days_ago(5, 5, value_text="y") + make_rows_days_ago(
        5, series="history_log"
    )
    orphan_rows = make_rows_days_ago(5, itemid=7) + make_rows_days_ago(
        9, itemid=7, series="history_log"
    )
    db = database(
        mon_hosts=[{}],
        mon_items=[{}],
        mon_samples=unaffected_rows + repeated_rows + orphan_rows,
    )
    table = partitions.partitioned_samples(db)
    unaffected_partitions = [
        ("history_text", "p2024_01_27"),
        ("history_log", "p2024_01_31"),
    ]
    files = set(table.read(unaffected_partitions).inputFiles())

    purge(db, db)
    assert collect_sorted_values(database().read("mon_samples"), "seq") == kept
    assert (
        set(table.read(unaffected_partitions).inputFiles()) == files and len(files) == 2
    )
    unused_dirs = table.unused_folders()
    assert purge(db, db).isEmpty() and table.unused_folders() == unused_dirs


def test_unpartitioned_job_output_can_be_partitioned_in_place(database):
    db = database(mon_items=[{}], mon_samples=make_rows_days_ago(0, 100))
    purges.purge_orphan_samples(db, db)
    assert len(partitions.maintain_partitions(db, db, NOW)) == 1
    assert collect_sorted_values(database().read("mon_samples"), "partition_name") == [
        "p2024_02_05"
    ]


def test_most_fragmented_table_is_compacted_first(database):
    db = database()
    for name, n_appends in {"mon_hosts": 2, "mon_items": 3, "mon_triggers": 1}.items():
        for _ in range(n_appends):
            db.table(name).append(make_dataframe(name, {}))
    assert compaction.compact_tables(db, db.stored_tables()) == [
        ("mon_items", 1, 3, 1),
        ("mon_hosts", 2, 2, 1),
        ("mon_triggers", 3, 1, 1),
    ]
    assert collect_sorted_values(database().read("mon_items"), "itemid") == [1, 1, 1]


def test_rollup_upserts_hourly_aggregates(database):
    def roll_up(*samples: tuple[int, float]):
        rows = [
            {"series": "history", "clock": clock, "value_float": x}
            for clock, x in samples
        ]
        return partitions.roll_up_hours(
            make_dataframe("mon_samples", *rows), database()
        ).read()

    roll_up((NOW, 1.0), (NOW - 1, 5.0), (NOW - 30 * DAY, 9.0))
    hourly_df = roll_up((NOW, 1.0), (NOW + 3599, 3.0))
    assert collect_sorted_rows(hourly_df, "partition_name", "num", "value_avg") == [
        ("p2024_01", 1, 9.0),
        ("p2024_02", 1, 5.0),
        ("p2024_02", 2, 2.0),
    ]
