"""Operators on problems: events raised by a trigger that stay open until `r_clock` is set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators.components import connected_components
from metrikeep.operators.intervals import TrailingWindow
from metrikeep.operators.medians import exact_median
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.timeline import PrecedingMax, Lag, Timeline
from metrikeep.sources.scratch import materialize

INCIDENT_GAP = 300


def is_problem() -> Column:
    return (
        (F.col("source") == codes.SOURCE_TRIGGER)
        & (F.col("object") == codes.OBJECT_TRIGGER)
        & (F.col("value") == codes.EVENT_PROBLEM)
    )


def select_trigger_problems(events: DataFrame) -> DataFrame:
    """Return (eventid, triggerid, clock, r_clock) for problems with a non-null trigger id."""
    return events.where(is_problem() & F.col("objectid").isNotNull()).select(
        "eventid", F.col("objectid").alias("triggerid"), "clock", "r_clock"
    )


def problems_with_triggers(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Inner-join problems to their triggers to add the host, service and priority."""
    return join_lookup(
        select_trigger_problems(events), triggers.drop("description"), "triggerid"
    )


def trigger_problem_stats(triggers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each trigger's backlog, time to recovery and peak problem count in a rolling hour."""
    is_open = F.col("r_clock").isNull()
    duration = F.when(
        F.col("r_clock") >= F.col("clock"), F.col("r_clock") - F.col("clock")
    )
    problems = select_trigger_problems(events).withColumn("duration", duration)

    totals = problems.groupBy("triggerid").agg(
        F.count("*").alias("n_problems"),
        F.count_if(is_open).alias("n_open"),
        F.min(F.when(is_open, F.col("clock"))).alias("oldest_open"),
        F.avg("duration").alias("mean_s"),
    )
    medians = exact_median(problems, ["triggerid"], "duration", "median_s").drop("n")
    hour_window = TrailingWindow(["triggerid"], codes.HOUR)
    counts_per_second = problems.groupBy("triggerid", "clock").count()
    peaks = (
        hour_window.over(counts_per_second, in_hour=hour_window.sum("count"))
        .groupBy("triggerid")
        .agg(F.max("in_hour").alias("peak_hour"))
    )
    return (
        triggers.select("triggerid", "priority")
        .join(totals, "triggerid", "left")
        .join(medians, "triggerid", "left")
        .join(peaks, "triggerid", "left")
        .fillna(0, ["n_problems", "n_open", "peak_hour"])
    )


def group_incidents(
    events: DataFrame, triggers: DataFrame, gap: int = INCIDENT_GAP
) -> DataFrame:
    """Transitively group problems that share a host or service and are within `gap` seconds.

    To avoid a pairwise join, problems are sessionized into runs per host and per service. Each
    problem is an edge between its host run and its service run, and incidents are the connected
    components of that graph.
    """
    edges = materialize(
        _with_run_start_ids(problems_with_triggers(events, triggers), gap), "runs"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "a")
    assignments = join_lookup(edges, components, "a", "left").select(
        "eventid", "clock", F.coalesce("component", "a").alias("component")
    )
    assignments = materialize(assignments, "placed-problems")
    incidents = assignments.groupBy("component").agg(
        F.min("eventid").alias("incident_id"),
        F.count("*").alias("n_problems"),
        F.min("clock").alias("started"),
    )
    return join_lookup(assignments, incidents, "component").drop("component", "clock")


def _with_run_start_ids(problems: DataFrame, gap: int) -> DataFrame:
    """Return (eventid, clock, a, b) for each problem.

    `a` and `b` are the ids of the events that start its host and service runs, in ascending order.
    """
    memberships = problems.unpivot(
        ["eventid", "clock"], ["hostid", "serviceid"], "shares", "shared_id"
    ).dropna()
    continues_run = F.coalesce(
        F.col("clock") - F.col("before.clock") <= gap, F.lit(False)
    )
    run_start = F.when(~continues_run, F.struct("clock", "eventid"))
    run_start_id = F.coalesce(run_start, "earlier_head")["eventid"]
    return (
        Timeline.of(memberships, ["shares", "shared_id"], ["clock", "eventid"])
        .measure(before=Lag("clock"))
        .measure(earlier_head=PrecedingMax(run_start))
        .rows()
        .groupBy("eventid", "clock")
        .agg(F.min(run_start_id).alias("a"), F.max(run_start_id).alias("b"))
    )
