"""Tests for rates, scaling and labels at numeric type boundaries."""

from __future__ import annotations

from decimal import Decimal

from metrikeep.operators import conversions
from metrikeep.operators.catalog.definitions import value_maps
from tests.building import make_dataframe, collect_sorted_rows, scalar


def make_unsigned_samples(*values: int, **columns) -> list[dict]:
    row = {"series": "history_uint"} | columns
    return [
        row | {"value_uint": value, "clock": 60 * n} for n, value in enumerate(values)
    ]


def collect_in_seq_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "seq", column)]


def test_counter_rate_is_null_on_reset_and_exact_near_uint64_max():
    near_max_samples = make_unsigned_samples(2**64 - 2, 2**64 - 1, itemid=2)
    samples = make_dataframe(
        "mon_samples", *make_unsigned_samples(100, 160, 10, 40), *near_max_samples
    )
    rates = conversions.counter_rates(
        samples, make_dataframe("mon_items", {"delta": 1}, {"delta": 2})
    )
    assert collect_in_seq_order(rates, "result") == [None, 1.0, None, 0.5, None, 1.0]


def test_scaling_preserves_precision():
    formulas = ["999999.999999", "-.001", "1,5"]
    samples = [
        row for n in (1, 2, 3) for row in make_unsigned_samples(2**64 - 1, itemid=n)
    ]
    items = make_dataframe("mon_items", *({"formula": formula} for formula in formulas))
    scaled = conversions.scale_samples(make_dataframe("mon_samples", *samples), items)
    assert collect_in_seq_order(scaled, "scaled_uint") == [
        Decimal("18446744073691104870926290.448385"),
        Decimal("-18446744073709551.615"),
        None,
    ]


def test_only_integers_in_int64_range_become_codes():
    values = (2.0, 2.5, -(2.0**63), 2.0**63, float("nan"))
    float_samples = [{"series": "history", "value_float": value} for value in values]
    labelled = conversions.label_samples(
        make_dataframe(
            "mon_samples", *float_samples, *make_unsigned_samples(2, 2**63 - 1, 2**63)
        ),
        make_dataframe("mon_items", {"valuemap": "M::state"}),
        value_maps(
            make_dataframe(
                "mib_nodes", scalar(".1", "state", enums={"down": 2, "Down": 2})
            )
        ),
    )
    assert collect_in_seq_order(labelled, "code") == [
        2,
        None,
        -(2**63),
        None,
        None,
        2,
        2**63 - 1,
        None,
    ]
    assert collect_sorted_rows(labelled.dropna(), "seq", "label") == [
        (1, "Down"),
        (6, "Down"),
    ]
