"""Tests for converting native server tables into samples and tagged items."""

from __future__ import annotations

import pytest

from metrikeep.operators.recovery import tagged_items
from metrikeep.operators.reshaping import union_series_tables, with_applications
from metrikeep.session import create_small_dataframe
from tests.building import make_dataframe, collect_sorted_rows, collect_sorted_values


@pytest.mark.usefixtures("tiny_slices")
class TestStackSeries:
    def test_casts_values_and_assigns_seq_in_timestamp_order(self, spark):
        text_rows = [(1, 5, 2, "b"), (1, 5, 1, "z"), (1, 5, 1, "z"), (1, 7, None, None)]
        tables = {
            "history_text": create_small_dataframe(
                spark, text_rows, "itemid INT, clock INT, ns INT, value STRING"
            ),
            "trends_uint": create_small_dataframe(
                spark, [(2, 6, str(2**64 - 1))], "itemid INT, clock INT, value STRING"
            ),
        }
        assert collect_sorted_rows(
            union_series_tables(tables, last_seq=10), "seq", "value_text", "value_uint"
        ) == [
            (11, "z", None),
            (12, "b", None),
            (13, None, 2**64 - 1),
            (14, None, None),
        ]

    def test_preserves_trend_count_min_and_max(self, spark):
        trend_schema = "itemid INT, clock INT, num INT, value_min INT, value_avg INT, value_max INT"
        samples = union_series_tables(
            {
                "trends": create_small_dataframe(
                    spark, [(1, 3600, 60, 1, 2, 3)], trend_schema
                )
            }
        )
        aggregate_columns = ("num", "value_float_min", "value_float", "value_float_max")
        assert collect_sorted_rows(samples, *aggregate_columns) == [(60, 1.0, 2.0, 3.0)]

    def test_seq_is_contiguous_across_partitions(self, spark):
        history = spark.range(2000).selectExpr(
            "id % 7 AS itemid", "-id AS clock", "id AS value"
        )
        samples = union_series_tables({"history": history})
        assert (
            samples.schema.simpleString()
            == make_dataframe("mon_samples").schema.simpleString()
        )
        assert samples.where("seq = 2000 + clock").count() == 2000


def test_items_are_tagged_via_link_table(spark):
    links = create_small_dataframe(
        spark, [(1, 7), (1, 8), (2, 9), (2, 99)], "itemid INT, applicationid INT"
    )
    applications = create_small_dataframe(
        spark, [(7, "DR"), (8, "DR"), (9, "dr")], "applicationid INT, name STRING"
    )
    items = with_applications(
        make_dataframe("mon_items", {}, {}, {}).drop("applications"),
        links,
        applications,
    )
    assert collect_sorted_rows(items, "itemid", "applications") == [
        (1, ["DR"]),
        (2, ["dr"]),
        (3, None),
    ]
    assert collect_sorted_values(
        tagged_items(make_dataframe("mon_hosts", {}), items), "itemid"
    ) == [1]
