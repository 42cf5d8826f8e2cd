"""Closing problems in bulk.

A request selects up to `max_problems` of a trigger's open problems at or before `time_till`, in
ascending event id order. A null limit means unbounded.

A flapping trigger has many problems and many requests, so joining them directly would explode the
row count. Instead, a trigger's P problems are bucketed by event id into about sqrt(P) blocks.
Per-block counts determine each request's quota, and only the blocks it selects from are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrikeep.operators.problems import select_trigger_problems
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.timeline import RunningSum, Timeline
from metrikeep.sources.scratch import materialize

# Acknowledgement action and message set on closed problems.
CLOSE_ACTION = 1
CLOSE_MESSAGE = "Problem resolved."

UNBOUNDED = 2**63 - 1
FIRST_BLOCK_SIZE = 64

_BLOCK_KEY = ["triggerid", "block"]


def select_problems(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per close request and selected problem, including unconfirmed requests."""
    bucketed = _bucket_open_problems(events)
    return _select_within_quotas(
        _allocate_block_quotas(bucketed, filter_requests_by_action(requests, "close")),
        bucketed,
    )


def first_request_per_problem(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (eventid, requestid) with the lowest confirmed request id that selects each problem."""
    bucketed = _bucket_open_problems(events)
    quotas = _allocate_block_quotas(
        bucketed, filter_requests_by_action(requests, "close").where("confirmed")
    )
    # Deduplicate requests that select the same problems in a block: only the lowest id matters.
    dedup_keys = [
        *_BLOCK_KEY,
        "n_in_time",
        F.least("quota", "n_in_time").alias("quota"),
    ]
    first_requests = quotas.groupBy(*dedup_keys).agg(
        F.min("requestid").alias("requestid"),
        F.min("time_till").alias("time_till"),
        F.lit(0).alias("n_before"),
    )
    selected = _select_within_quotas(first_requests, bucketed)
    return selected.groupBy("eventid").agg(F.min("requestid").alias("requestid"))


def close_selected(events: DataFrame, selected: DataFrame, now: int) -> DataFrame:
    """Return all events, with the `selected` problems closed at `now` and acknowledged.

    `selected` is the output of `first_request_per_problem`. `ack_action`, `message` and
    `requestid` are added, or updated if an earlier run added them.
    """
    closures = selected.withColumnRenamed("requestid", "closed_by")
    closed_values = {
        "r_clock": F.lit(now).cast("bigint"),
        "acknowledged": F.lit(1),
        "ack_action": F.lit(CLOSE_ACTION),
        "message": F.lit(CLOSE_MESSAGE),
        "requestid": F.col("closed_by"),
    }
    updates = {
        name: F.when(F.col("closed_by").isNotNull(), value).otherwise(
            F.col(name) if name in events.columns else None
        )
        for name, value in closed_values.items()
    }
    return (
        events.join(closures, "eventid", "left").withColumns(updates).drop("closed_by")
    )


def _bucket_open_problems(events: DataFrame) -> DataFrame:
    open_problems = select_trigger_problems(events).where(F.col("r_clock").isNull())
    timeline = Timeline.of(open_problems, ["triggerid"], ["eventid"]).measure(
        rank=RunningSum(F.lit(1))
    )
    block = F.floor(F.sqrt((F.col("rank") - 1) / FIRST_BLOCK_SIZE))
    bucketed = timeline.rows().select(
        "triggerid", block.alias("block"), "eventid", "clock"
    )
    return materialize(bucketed, "open-problems")


def _allocate_block_quotas(bucketed: DataFrame, close_requests: DataFrame) -> DataFrame:
    """Return each request's blocks, with the count from earlier blocks and the remaining quota."""
    request_limits = close_requests.select(
        "requestid",
        "triggerid",
        F.coalesce("time_till", F.lit(UNBOUNDED)).alias("clock"),
        F.coalesce("max_problems", F.lit(UNBOUNDED)).alias("max_problems"),
    ).where(F.col("max_problems") > 0)
    blocks = bucketed.groupBy(*_BLOCK_KEY).agg(F.min("clock").alias("earliest"))
    request_blocks = join_lookup(request_limits, blocks, "triggerid").where(
        F.col("earliest") <= F.col("clock")
    )

    # Union requests with each block's problems and sort by time, so that a running sum counts the
    # problems at or before each request's cutoff.
    combined = bucketed.select(
        *_BLOCK_KEY, "clock", F.lit(0).alias("is_request"), F.col("eventid").alias("id")
    ).unionByName(
        request_blocks.select(
            *_BLOCK_KEY,
            "clock",
            F.lit(1).alias("is_request"),
            F.col("requestid").alias("id"),
            "max_problems",
        ),
        allowMissingColumns=True,
    )
    block_counts = (
        Timeline.of(combined, _BLOCK_KEY, ["clock", "is_request", "id"])
        .measure(n_in_time=RunningSum(1 - F.col("is_request")))
        .rows()
        .where(F.col("is_request") == 1)
        .withColumnsRenamed({"id": "requestid", "clock": "time_till"})
    )
    running_count = F.sum("n_in_time").over(
        Window.partitionBy("requestid").orderBy("block")
    )
    return (
        block_counts.withColumn("n_before", running_count - F.col("n_in_time"))
        .withColumn("quota", F.col("max_problems") - F.col("n_before"))
        .where(F.col("quota") > 0)
    )


def _select_within_quotas(quotas: DataFrame, bucketed: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("requestid", "block").orderBy("eventid")
    return (
        quotas.join(bucketed, _BLOCK_KEY)
        .where(F.col("clock") <= F.col("time_till"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= F.col("quota"))
        .withColumn("position", F.col("n_before") + F.col("rank"))
        .select("requestid", "eventid", "triggerid", "clock", "position")
    )
