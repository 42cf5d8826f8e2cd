"""Column expressions for samples and items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep import codes


def is_history() -> Column:
    """Check whether a sample is raw history of any value type rather than a trend."""
    return F.col("series").startswith("history")


def is_unsigned() -> Column:
    return F.col("series").endswith("_uint")


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def number() -> Column:
    """Return a numeric sample's value as a double, selecting the value column by series."""
    return F.when(is_unsigned(), F.col("value_uint").cast("double")).otherwise(
        F.col("value_float")
    )


def increase_over(previous: Column) -> Column:
    """Return the sample's value minus the value in the `previous` struct.

    Unsigned values are subtracted as decimals to preserve precision: near 2^64, consecutive
    doubles are 2048 apart.
    """
    uint_delta = (F.col("value_uint") - previous["value_uint"]).cast("double")
    return F.when(is_unsigned(), uint_delta).otherwise(
        F.col("value_float") - previous["value_float"]
    )


def is_data_item() -> Column:
    """Check whether an item collects values, which excludes discovery rules and prototypes."""
    return F.col("flags").isin(codes.ITEM_PLAIN, codes.ITEM_DISCOVERED)


def is_polled_by_snmp() -> Column:
    return F.col("type").isin(*codes.ITEM_TYPE_BY_SNMP_VERSION.values())
