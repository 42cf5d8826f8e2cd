"""Approximate aggregates using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import local_date
from metrikeep.functions.samples import is_history
from metrikeep.functions.traps import sender_address
from metrikeep.operators.series import numbers

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Limits the rank error to 0.1% of the row count.
PERCENTILE_ACCURACY = 1_000

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14

# Keeps the count error below a fifth of the requested minimum share.
TRACKED_PER_FREQUENT_SOURCE = 20
SKETCH_MERGERS = 256


def value_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each item's raw numeric values."""
    estimates = F.percentile_approx(
        "number", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        numbers(samples)
        .groupBy("series", "itemid")
        .agg(F.count("*").alias("n"), *percentile_cols)
    )


def estimate_active_items(
    samples: DataFrame, zone: str = codes.LOCAL_ZONE
) -> DataFrame:
    """Estimate distinct items per history series for each local day and its trailing week.

    The samples are scanned once; weekly estimates come from merging the daily sketches.
    """
    daily_sketches = (
        samples.where(is_history())
        .groupBy("series", local_date(F.col("clock"), zone).alias("day"), "itemid")
        .count()
        .groupBy("series", "day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.hll_sketch_agg("itemid", HLL_BITS).alias("items"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy("series", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("items"))).alias(
                "items_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items_week"),
        )
        .dropna(subset="n_rows")
    )


def frequent_trap_sources(traps: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every address that sends at least `min_share` of the traps, and none below half that.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no
    single task receives them all. The final stage groups by a constant key so that empty input
    yields no rows; a global aggregate would fail on the empty sketch.
    """
    n_tracked = F.lit(math.ceil(TRACKED_PER_FREQUENT_SOURCE / min_share))
    n_reported = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("address"), n_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked)
    merge_bucket = F.spark_partition_id() % SKETCH_MERGERS
    return (
        traps.select(sender_address().alias("address"), merge_bucket.alias("merger"))
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_total"))
        .withColumn(
            "top", F.call_function("approx_top_k_estimate", F.col("sketch"), n_reported)
        )
        .select(F.inline("top").alias("address", "n_estimate"), "n_total")
        .where(F.col("n_estimate") >= 0.75 * min_share * F.col("n_total"))
    )
