"""Maintenance windows, requested by host name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import floor_to
from metrikeep.functions.samples import is_history
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.operators.skew import join_lookup, make_skew_sampler

# A maintenance window is active for one day and starts with a single one-time period of one hour.
ACTIVE_SECONDS = codes.DAY
PERIOD_SECONDS = codes.HOUR
ONE_TIME_PERIOD = 0


def maintenance_windows(hosts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one window per maintenance request and host, matched on exact host name."""
    return (
        filter_requests_by_action(requests, "maintenance")
        .join(hosts, "host")
        .select(
            "requestid",
            "hostid",
            F.col("clock").alias("active_since"),
            (F.col("clock") + ACTIVE_SECONDS).alias("active_till"),
            F.lit(ONE_TIME_PERIOD).alias("timeperiod_type"),
            F.lit(PERIOD_SECONDS).cast("bigint").alias("period"),
        )
    )


def unknown_host_requests(hosts: DataFrame, requests: DataFrame) -> DataFrame:
    return filter_requests_by_action(requests, "maintenance").join(
        hosts, "host", "left_anti"
    )


def maintenance_spans(hosts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return maintenance intervals as (hostid, start, end). Consecutive intervals may overlap.

    Periods that start in the same period-long slot all overlap and are merged into one interval,
    so a host has at most one interval per slot regardless of the number of requests.
    """
    return (
        filter_requests_by_action(requests, "maintenance")
        .groupBy("host", floor_to(F.col("clock"), PERIOD_SECONDS))
        .agg(
            F.min("clock").alias("start"),
            (F.max("clock") + PERIOD_SECONDS).alias("end"),
        )
        .join(hosts, "host")
        .select("hostid", "start", "end")
    )


def flag_maintenance(
    samples: DataFrame, items: DataFrame, hosts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return deduplicated history samples with their `hostid` and an `in_maintenance` flag.

    Maintenance can cover the head of a slot, carried over from the previous slot, and its tail.
    Both fit in one row per host and slot, so the range check is an equi-join with no fan-out.
    """
    intervals = maintenance_spans(hosts, requests)
    slot = floor_to(F.col("start"), PERIOD_SECONDS)
    interval_starts = intervals.select("hostid", slot.alias("slot"), "start")
    interval_ends = intervals.select(
        "hostid", (slot + PERIOD_SECONDS).alias("slot"), "end"
    )
    slot_bounds = (
        interval_starts.unionByName(interval_ends, allowMissingColumns=True)
        .groupBy("hostid", "slot")
        .agg(F.min("start").alias("tail_start"), F.max("end").alias("head_end"))
    )
    in_maintenance = (F.col("clock") < F.col("head_end")) | (
        F.col("clock") >= F.col("tail_start")
    )
    history = samples.where(is_history()).select(
        "seq", "itemid", "clock", floor_to(F.col("clock"), PERIOD_SECONDS).alias("slot")
    )
    item_hosts = items.select("itemid", "hostid")
    skew_sampler = make_skew_sampler(history)

    def sample_with_hosts() -> DataFrame:
        return skew_sampler().join(item_hosts, "itemid", "left")

    return (
        join_lookup(history, item_hosts, "itemid", "left", skew_sampler)
        .transform(
            join_lookup, slot_bounds, ["hostid", "slot"], "left", sample_with_hosts
        )
        .withColumn("in_maintenance", in_maintenance.eqNullSafe(True))
        .select("seq", "itemid", "clock", "hostid", "in_maintenance")
        .distinct()
    )
