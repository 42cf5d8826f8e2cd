"""Tests that skewed keys are distributed across tasks without changing results."""

from __future__ import annotations

import statistics
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.jobs.nightly import NightlyPurges
from metrikeep.operators import skew
from metrikeep.operators.catalog import templates
from metrikeep.operators.catalog.template_xml import render_document_parts
from metrikeep.operators.catalog.tree import ancestry, match_longest_prefix
from metrikeep.operators.components import connected_components
from metrikeep.operators.copies import repeat_rows
from metrikeep.operators.intervals import TrailingWindow, trim_overlaps
from metrikeep.operators.maintenance import flag_maintenance
from metrikeep.operators.medians import exact_median
from metrikeep.operators.purges import unretained_series
from metrikeep.operators.timeline import (
    PrecedingMax,
    Lead,
    Lag,
    RunningSum,
    Timeline,
    Total,
)
from metrikeep.operators.unchanged import CleanupResult, build_cleanup_policies
from metrikeep.session import create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import materialize
from tests.building import (
    NOW,
    collect_multiset,
    node,
    collect_sorted_rows,
    scalar,
    write_tables,
)


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_dataframe(session):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return session.range(600_000).select(key.alias("key"), F.col("id").alias("seq"))


def test_skewed_key_is_split_across_tasks_even_with_identical_timestamps(unaided):
    df = make_skewed_dataframe(unaided).withColumn("clock", F.lit(5)).repartition("key")
    ranked = (
        Timeline.of(df, ["key"], ["clock", "seq"])
        .measure(rank=RunningSum(F.lit(1)))
        .rows()
    )
    assert largest_partition_fraction(ranked.where("rank > 0")) < 0.1
    assert ranked.where("key = 0").agg(
        F.max("rank"), F.count_distinct("rank")
    ).first() == ((df.where("key = 0").count(),) * 2)


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    unaided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup = unaided.range(5000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("more")
    )
    joined = skew.join_lookup(make_skewed_dataframe(unaided), lookup, "key")
    assert joined.where("more = key + 1").count() == 600_000
    assert largest_partition_fraction(joined) < 0.1


def test_skew_detection_is_skipped_for_auto_broadcast_lookup(spark):
    lookup = spark.range(5000).withColumnRenamed("id", "key")
    joined = skew.salted_join(
        make_skewed_dataframe(spark), lookup, "key", "left", pytest.fail
    )
    assert largest_partition_fraction(joined) < 0.15


@pytest.mark.parametrize("heavy_key", [0, None])
def test_duplicate_rows_and_null_keys_are_distributed_across_tasks(
    unaided, large_lookups, heavy_key
):
    is_skewed = F.col("key") == 0
    facts = make_skewed_dataframe(unaided).select(
        F.when(is_skewed, heavy_key).otherwise(F.col("key")).alias("key"),
        F.when(is_skewed, 0).otherwise(F.col("seq")).alias("seq"),
    )
    lookup = unaided.range(5000).select(F.col("id").cast("int").alias("key"), "id")
    joined = skew.join_lookup(facts, lookup, "key", "left")
    assert joined.where("key <=> id").count() == 600_000
    assert largest_partition_fraction(joined) < 0.15


def test_common_oid_prefix_is_salted(unaided, large_lookups):
    def make_nodes(parent: str, count: int):
        oid = F.concat(F.lit(f"{parent}."), "id")
        return unaided.range(count).select(oid.alias("oid"))

    catalog = make_nodes("", 2).union(make_nodes(".1.3.6", 20_000))
    matched = match_longest_prefix(make_nodes(".1.3.6", 40_000), catalog)
    assert "_salt" in matched._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(matched.groupBy(F.col("node_oid") == ".1").count()) == [
        (False, 20_000),
        (True, 20_000),
    ]


def test_rendering_for_skewed_root_oid_is_distributed_across_tasks(
    unaided, large_lookups, tmp_path
):
    requests = [{"action": "template", "root_oid": ".1"}] * 400
    catalog = [node(".1"), *(scalar(f".1.{n}") for n in range(100))]
    unaided.conf.set("spark.sql.shuffle.partitions", 8)
    source = Database(
        unaided, write_tables(tmp_path, mib_nodes=catalog, admin_requests=requests)
    )
    nodes = source.read("mib_nodes")
    options = templates.TemplateOptions()
    valid_requests = templates.validate_requests(source.read("admin_requests"), nodes)
    template_args = valid_requests, nodes, ancestry(nodes, nodes), options
    content = templates.build_template_content(*template_args, materialize)
    parts = render_document_parts(
        templates.build_template_headers(*template_args), content, options, NOW
    )
    assert largest_partition_fraction(parts) < 0.5


class TestScansOfTheSamples:
    """Check that chained steps keep the number of sample scans bounded, even with large lookups."""

    N_SAMPLES = 60_000

    @pytest.fixture
    def tables(self, unaided, large_lookups, tmp_path):
        unaided.conf.set("spark.sql.shuffle.partitions", 4)
        items = [{}, {"status": 1}, {"value_type": 0}]
        requests = [{"action": "maintenance", "host": "web"}]
        data_dir = write_tables(
            tmp_path, mon_hosts=[{}], mon_items=items, admin_requests=requests
        )
        self.live = Database(unaided, data_dir)
        self.rows_read = rows_read = unaided.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        samples = unaided.range(self.N_SAMPLES).selectExpr(
            "id % 3 + 1 AS itemid",
            "id AS clock",
            "id AS seq",
            "IF(id % 3 = 2, 'history', 'history_text') AS series",
            "'same' AS value_text",
        )
        lookup_tables = self.live.read_named([*codes.CONFIG_TABLES, "admin_requests"])
        return lookup_tables | {
            "mon_samples": samples.mapInArrow(count_rows, samples.schema)
        }

    def n_scans(self) -> float:
        return self.rows_read.value / self.N_SAMPLES

    def test_flag_maintenance_scans_at_most_twice(self, tables):
        names = ("mon_samples", "mon_items", "mon_hosts", "admin_requests")
        assert (
            flag_maintenance(*map(tables.get, names)).where("in_maintenance").count()
            == 3600
        )
        assert self.n_scans() <= 2

    def test_nightly_cleanup_scans_at_most_four_times(self, tables):
        items = tables["mon_items"]
        policies = build_cleanup_policies(
            items, tables["mon_hosts"], unretained_series(items)
        )
        assert (
            CleanupResult.of(tables["mon_samples"], policies).kept().count() == 20_001
        )
        assert self.n_scans() <= 4

    def test_counting_outcomes_adds_at_most_one_scan(self, tables):
        with NightlyPurges(tables, self.live, self.live, purge_unkept=True) as nightly:
            outcomes = nightly.store()
        assert outcomes == {
            "history": {"kept": 20_000},
            "history_text": {"kept": 1, "unchanged": 19_999, "disabled": 20_000},
        }
        assert self.n_scans() <= 5


def test_unskewed_keys_use_single_shuffle_window(spark):
    df = spark.range(200_000).select((F.col("id") % 500).alias("key"), "id")
    ranked = Timeline.of(df, ["key"], ["id"]).measure(rank=RunningSum(F.lit(1))).rows()
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    df = create_small_dataframe(
        spark, [("a", 1_600_000), ("b", 1), ("c", 0)], "name STRING, n BIGINT"
    )
    repeated = repeat_rows(df, F.col("n"))
    assert collect_sorted_rows(repeated.groupBy("name").count()) == [
        ("a", 1_600_000),
        ("b", 1),
    ]
    assert largest_partition_fraction(repeated) < 0.5


@pytest.mark.usefixtures("tiny_slices")
class TestAgainstBruteForce:
    @pytest.mark.parametrize("n_copies", [2, 500])
    def test_timeline_window_functions(self, spark, n_copies):
        rng = Random(1)
        rows = [
            (rng.choice("aaaaabcé"), n, rng.choice([None, 1, 5, n])) for n in range(400)
        ]
        row_counts = Counter(rows + rows[::7] + rows[50:51] * n_copies)
        input_df = create_small_dataframe(
            spark, row_counts.elements(), "key STRING, seq INT, value INT"
        )
        timeline = Timeline.of(input_df, ["key"], ["seq"], fold_copies=True)
        assert timeline.cuts
        result = timeline.measure(
            before=Lag("value"), after=Lead("value"), top=PrecedingMax(F.col("value"))
        ).measure(up_to=RunningSum(F.col("copies")), n_all=Total(F.lit(1)))

        expected = []
        for _, group in groupby(sorted(rows), key=lambda row: row[0]):
            group_rows = list(group)
            for i, row in enumerate(group_rows):
                lag = group_rows[i - 1][2:] if i else None
                lead = group_rows[i + 1][2:] if i + 1 < len(group_rows) else None
                preceding_max = max(
                    (value for *_, value in group_rows[:i] if value is not None),
                    default=None,
                )
                running_sum = sum(
                    row_counts[group_row] for group_row in group_rows[: i + 1]
                )
                expected.append(
                    (
                        *row,
                        row_counts[row],
                        lag,
                        lead,
                        preceding_max,
                        running_sum,
                        len(group_rows),
                    )
                )
        assert collect_sorted_rows(result.rows()) == expected

    def test_timeline_handles_thousands_of_split_points(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 4000)
        timeline = Timeline.of(
            session.range(60_000).withColumn("key", F.lit(1)), ["key"], ["id"]
        )
        session.conf.set("spark.sql.shuffle.partitions", 8)
        assert len(timeline.cuts) > 10_000
        ranked = timeline.measure(rank=RunningSum(F.lit(1))).rows()
        assert ranked.where("rank = id + 1").count() == 60_000

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_large_lookup_join_matches_plain_join(self, unaided, monkeypatch, how):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 200)
        rng = Random(2)
        skewed_keys = [1] * 9 + [None, 2, 3, 9]
        fact_rows = [
            (rng.choice(skewed_keys), rng.choice("xxy"), n) for n in range(200)
        ]
        facts = create_small_dataframe(unaided, fact_rows, "a INT, b STRING, n INT")
        lookup_rows = [(a, "x", f"{a}") for a in (None, 1, 1, 2, 4, 5, 6)]
        lookup = create_small_dataframe(
            unaided, lookup_rows, "a INT, b STRING, more STRING"
        )
        join_keys = ["a", "b"]
        expected = collect_multiset(facts.join(lookup, join_keys, how))
        assert (
            collect_multiset(skew.join_lookup(facts, lookup, join_keys, how))
            == expected
        )

    def test_exact_median(self, spark):
        rng = Random(3)
        groups = {
            n: [float(rng.randrange(40)) for _ in range(n)] for n in (1, 2, 5, 300)
        }
        rows = [
            (key, value) for key, values in groups.items() for value in [*values, None]
        ]
        medians = exact_median(
            create_small_dataframe(spark, rows, "key INT, x DOUBLE"),
            ["key"],
            "x",
            "mid",
        )
        assert collect_sorted_rows(medians) == [
            (n, statistics.median(xs), n) for n, xs in groups.items()
        ]

    def test_trimmed_intervals_cover_each_second_once(self, spark):
        rng = Random(4)
        starts = [rng.randrange(900) for _ in range(200)]
        intervals = [
            (1, start, start + rng.choice([-2, 0, 1, 3, 30])) for start in starts
        ]
        trimmed = trim_overlaps(
            create_small_dataframe(spark, intervals, "key INT, start INT, end INT"),
            ["key"],
        )
        seconds = [
            second
            for _, start, end in collect_sorted_rows(trimmed)
            for second in range(start, end)
        ]
        assert seconds == sorted(
            {s for _, start, end in intervals for s in range(start, end)}
        )

    def test_trailing_window_across_time_buckets(self, spark):
        timestamps = sorted(Random(5).sample(range(-300, 300), 200))
        window = TrailingWindow(["key"], 5)
        counts_per_second = create_small_dataframe(
            spark, [(1, t, 1) for t in timestamps], "key INT, clock BIGINT, n INT"
        )
        rolling_counts = window.over(counts_per_second, recent=window.sum("n"))
        expected = [
            (t, sum(t - 5 < other <= t for other in timestamps)) for t in timestamps
        ]
        assert collect_sorted_rows(rolling_counts, "clock", "recent") == expected


def test_connected_components_on_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges = [*chain, *star, (7000, 7000)]
    components = connected_components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    component_stats = components.groupBy("component").agg(
        F.min("vertex"), F.max("vertex"), F.count("*")
    )
    assert collect_sorted_rows(component_stats.drop("component")) == [
        (0, 300, 301),
        (1000, 1099, 100),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_high_degree_vertex_is_salted(unaided):
    unaided.conf.set("spark.sql.shuffle.partitions", 4)
    plans = []

    def materialize_spy(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    star = unaided.range(1, 200).selectExpr(
        "BINARY('hub') AS a", "BINARY(STRING(id)) AS b"
    )
    components = connected_components(star, materialize_spy)
    assert any("_salt" in plan for plan in plans)
    assert collect_sorted_rows(components.groupBy("component").count(), "count") == [
        (200,)
    ]


def test_star_graphs_of_any_size_contract_in_two_iterations(spark):
    call_counts = Counter()

    def materialize_spy(df, name):
        call_counts[name] += 1
        return materialize(df, name)

    stars = spark.range(1, 2**15).selectExpr("-FLOOR(LOG2(id + 0.5)) AS a", "id AS b")
    sizes = connected_components(stars, materialize_spy).groupBy("component").count()
    assert collect_sorted_rows(sizes, "count") == [(2**n + 1,) for n in range(15)]
    assert call_counts["component-leaders"] == 2
