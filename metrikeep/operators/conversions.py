"""Converting raw samples to base units, enum labels and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions import oids
from metrikeep.functions.calendar import utc_date
from metrikeep.functions.samples import (
    increase_over,
    is_polled_by_snmp,
    is_unsigned,
    number,
)
from metrikeep.operators.catalog.tree import match_longest_prefix
from metrikeep.operators.series import numeric_samples
from metrikeep.operators.skew import join_lookup, make_skew_sampler
from metrikeep.operators.timeline import Lag, Timeline
from metrikeep.sources.scratch import materialize

# Up to six digits on each side of the point, so that every product fits DECIMAL(38, 6) exactly.
MULTIPLIER_PATTERN = r"\A-?(?=\.?[0-9])[0-9]{0,6}(\.[0-9]{0,6})?\z"


def scale_samples(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Multiply each raw numeric value by its item's `formula`. An invalid multiplier yields null."""
    formula = F.when(F.col("formula").rlike(MULTIPLIER_PATTERN), F.col("formula"))
    factors = items.select(
        "itemid", "units", formula.cast("decimal(12, 6)").alias("factor")
    )
    scaled_float = F.col("value_float") * F.col("factor").cast("double")
    scaled_decimal = (F.col("value_uint") * F.col("factor")).cast("decimal(38, 6)")
    return (
        _raw_numeric_samples(samples)
        .distinct()
        .transform(
            join_lookup,
            factors,
            "itemid",
            probes=make_skew_sampler(_raw_numeric_samples(samples)),
        )
        .select(
            "seq",
            "itemid",
            "clock",
            F.when(~is_unsigned(), scaled_float).alias("scaled_float"),
            F.when(is_unsigned(), scaled_decimal).alias("scaled_uint"),
            "units",
        )
    )


def label_samples(
    samples: DataFrame, items: DataFrame, value_maps: DataFrame
) -> DataFrame:
    """Return the integer `code` and its `label` for each sample whose item has a value map."""
    mapped_items = items.where(F.col("valuemap").isNotNull()).select(
        "itemid", "valuemap"
    )
    labels = value_maps.groupBy(
        F.col("name").alias("valuemap"), F.col("value").alias("code")
    ).agg(F.min("newvalue").alias("label"))
    return (
        _raw_numeric_samples(samples)
        .transform(join_lookup, mapped_items, "itemid")
        .select(
            "seq", "itemid", "clock", "valuemap", _exact_integer_value().alias("code")
        )
        .distinct()
        .transform(join_lookup, labels, ["valuemap", "code"], "left")
        .select("seq", "itemid", "clock", "code", "label")
    )


def counter_rates(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Apply each item's configured delta mode to its numeric samples."""
    rates = apply_delta_modes(samples, items.select("itemid", "delta"))
    return rates.select("seq", "itemid", "clock", "delta", "result")


def apply_delta_modes(samples: DataFrame, modes: DataFrame) -> DataFrame:
    """Deduplicate numeric samples, join them to `modes` (itemid, delta, ...) and add `result`.

    Depending on the mode, the result is the raw value, the rate per second or the delta. Rates
    and deltas are null for the first sample and after a decrease, which indicates a counter
    reset. Only items that need their previous sample are sorted.
    """
    delta = F.col("delta")
    is_differenced = delta.isin(codes.DELTA_PER_SECOND, codes.DELTA_CHANGE)
    joined = join_lookup(numeric_samples(samples), modes, "itemid")
    passthrough = (
        joined.where(~is_differenced)
        .distinct()
        .withColumn("result", F.when(delta == codes.DELTA_AS_IS, number()))
    )

    increase = increase_over(F.col("before"))
    per_second = F.try_divide(increase, F.col("clock") - F.col("before.clock"))
    change = F.when(delta == codes.DELTA_PER_SECOND, per_second).otherwise(increase)
    timeline = Timeline.of(
        joined.where(is_differenced),
        codes.SERIES_KEY,
        ["clock", "seq"],
        fold_copies=True,
    )
    differenced = (
        timeline.measure(before=Lag("clock", "value_float", "value_uint"))
        .rows()
        .select(*joined.columns, F.when(increase >= 0, change).alias("result"))
    )
    return passthrough.unionByName(differenced)


def catalog_driven_values(
    samples: DataFrame, items: DataFrame, units: DataFrame
) -> DataFrame:
    """Aggregate SNMP items by day, using the catalog's delta mode and multiplier, not the item's.

    `units` is the output of `catalog.definitions.item_units`. Each item is matched to the row
    whose OID is the longest proper prefix of its own.
    """
    snmp_items = items.where(is_polled_by_snmp()).select(
        "itemid", oids.with_leading_dot(F.col("snmp_oid")).alias("oid")
    )
    definitions = (
        match_longest_prefix(snmp_items, units, proper=True)
        .join(units.withColumnRenamed("oid", "node_oid"), "node_oid")
        .select(
            "oid", "delta", "units", F.col("formula").cast("double").alias("factor")
        )
    )
    modes = join_lookup(
        snmp_items, materialize(definitions, "oid-definitions"), "oid"
    ).drop("oid")
    value = F.col("result") * F.col("factor")
    return (
        apply_delta_modes(samples, modes)
        .where(F.col("result").isNotNull())
        .groupBy("itemid", utc_date(F.col("clock")).alias("day"), "units")
        .agg(
            F.count("*").alias("n_values"),
            F.avg(value).alias("value_avg"),
            F.max(value).alias("value_max"),
        )
    )


def _raw_numeric_samples(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("series").isin(*codes.RAW_NUMERIC_SERIES)).select(
        "series", "itemid", "clock", "seq", "value_float", "value_uint"
    )


def _exact_integer_value() -> Column:
    """Return the sample's value as a BIGINT, or null if the cast would be lossy."""
    value = F.col("value_float")
    is_exact_bigint = (
        (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
    )
    return F.when(is_unsigned(), F.col("value_uint").try_cast("bigint")).when(
        is_exact_bigint, value.try_cast("bigint")
    )
