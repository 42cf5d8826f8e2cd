"""Service availability. A service is down while any of its triggers has a problem."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import local_date, local_midnight, start_of_day
from metrikeep.operators.intervals import OPEN_END, trim_overlaps, overlap
from metrikeep.operators.problems import problems_with_triggers
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.operators.timeline import COPIES, Lead, RunningSum, Timeline
from metrikeep.sources.scratch import materialize

INTERVALS_PER_PASS = 50_000


def requested_intervals(requests: DataFrame) -> DataFrame:
    """Return the distinct valid (from_s, to_s) intervals of the SLA requests."""
    return (
        filter_requests_by_action(requests, "sla")
        .where(_is_valid_interval())
        .select("from_s", "to_s")
        .distinct()
    )


def invalid_interval_requests(requests: DataFrame) -> DataFrame:
    """Return SLA requests whose interval is incomplete, empty or reversed."""
    return filter_requests_by_action(requests, "sla").where(~_is_valid_interval())


def service_sla(
    triggers: DataFrame, events: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Compute downtime and uptime in seconds, and uptime percentage, per service and interval."""
    downtime = trim_overlaps(_get_outages(triggers, events), ["serviceid"])
    duration = F.col("to_s") - F.col("from_s")
    return _seconds_per_interval(triggers, intervals, problem_s=downtime).withColumns(
        {
            "ok_s": duration - F.col("problem_s"),
            "sla": _uptime_percent(F.col("problem_s"), duration),
        }
    )


def sla_outside_maintenance(
    triggers: DataFrame, events: DataFrame, intervals: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Like `service_sla`, but exclude a problem while its own host is in maintenance.

    `maintenance` has columns (hostid, start, end). A second of downtime is excluded only if every
    problem active during it is on a host in maintenance.
    """
    outages = materialize(_get_outages(triggers, events), "outages")
    unplanned_outages = materialize(
        _exclude_maintenance(outages, maintenance), "unplanned-outages"
    )
    downtime = _seconds_per_interval(
        triggers,
        intervals,
        problem_s=trim_overlaps(outages, ["serviceid"]),
        unplanned_s=trim_overlaps(unplanned_outages, ["serviceid"]),
    )
    return downtime.select(
        "serviceid",
        "from_s",
        "to_s",
        "unplanned_s",
        (F.col("problem_s") - F.col("unplanned_s")).alias("excused_s"),
        _uptime_percent(F.col("unplanned_s"), F.col("to_s") - F.col("from_s")).alias(
            "sla"
        ),
    )


def daily_availability(
    triggers: DataFrame,
    events: DataFrame,
    first_day: date,
    last_day: date,
    zone: str = codes.LOCAL_ZONE,
) -> DataFrame:
    """Compute each service's availability per local day and over a trailing 30-day window."""
    day_start = local_midnight(F.col("day"), zone)
    day_end = local_midnight(F.date_add("day", 1), zone)
    clipped_outages = _get_outages(triggers, events).withColumns(
        {
            "start": F.greatest("start", F.lit(start_of_day(first_day, zone))),
            "end": F.least(
                "end", F.lit(start_of_day(last_day + timedelta(days=1), zone))
            ),
        }
    )
    outage_days = F.sequence(
        local_date(F.col("start"), zone), local_date(F.col("end") - 1, zone)
    )
    daily_downtime = (
        trim_overlaps(clipped_outages, ["serviceid"])
        .withColumn("day", F.explode(outage_days))
        .groupBy("serviceid", "day")
        .agg(F.sum(overlap(day_start, day_end)).alias("problem_s"))
    )
    window_30d = Window.partitionBy("serviceid").orderBy("day").rowsBetween(-29, 0)
    return (
        _distinct_services(triggers)
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .withColumn("day_s", day_end - day_start)
        .join(daily_downtime, ["serviceid", "day"], "left")
        .fillna(0, "problem_s")
        .withColumns(
            {
                "sla": _uptime_percent(F.col("problem_s"), F.col("day_s")),
                "sla_30d": _uptime_percent(
                    F.sum("problem_s").over(window_30d), F.sum("day_s").over(window_30d)
                ),
            }
        )
    )


def _is_valid_interval() -> Column:
    return (F.col("from_s") < F.col("to_s")).eqNullSafe(True)


def _uptime_percent(down: Column, length: Column) -> Column:
    return 100.0 * (length - down) / length


def _distinct_services(triggers: DataFrame) -> DataFrame:
    return triggers.select("serviceid").dropna().distinct()


def _get_outages(triggers: DataFrame, events: DataFrame) -> DataFrame:
    return (
        problems_with_triggers(events, triggers.where(F.col("serviceid").isNotNull()))
        .withColumns(
            {"start": F.col("clock"), "end": F.coalesce("r_clock", F.lit(OPEN_END))}
        )
        .where(F.col("start") < F.col("end"))
        .select("serviceid", "hostid", "start", "end")
    )


def _exclude_maintenance(outages: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Subtract each host's maintenance windows from its outages.

    Uses a sweep line over the start and end times, counting the open intervals of each kind.
    """
    keys = ["serviceid", "hostid"]

    def to_boundaries(intervals: DataFrame, kind: str) -> DataFrame:
        boundaries = intervals.unpivot(keys, ["start", "end"], "side", "clock")
        return boundaries.withColumn("kind", F.lit(kind))

    def count_open(kind: str) -> RunningSum:
        delta = F.when(F.col("side") == "start", F.col(COPIES)).otherwise(
            -F.col(COPIES)
        )
        return RunningSum(F.when(F.col("kind") == kind, delta).otherwise(0))

    maintenance_windows = outages.select(*keys).distinct().join(maintenance, "hostid")
    all_boundaries = to_boundaries(outages, "outage").unionByName(
        to_boundaries(maintenance_windows, "maintenance")
    )
    return (
        Timeline.of(all_boundaries, keys, ["clock", "kind", "side"], fold_copies=True)
        .measure(
            down=count_open("outage"),
            planned=count_open("maintenance"),
            next=Lead("clock"),
        )
        .rows()
        .where((F.col("down") > 0) & (F.col("planned") == 0))
        .select(
            "serviceid", F.col("clock").alias("start"), F.col("next.clock").alias("end")
        )
    )


def _seconds_per_interval(
    triggers: DataFrame, intervals: DataFrame, **outages_by_metric: DataFrame
) -> DataFrame:
    """Return one row per service and interval, with the seconds covered by each set of outages.

    Intervals are sent to every task in batches of bounded size, so more intervals need more passes.
    An outage produces rows only for the intervals it overlaps.
    """
    tagged_outages = reduce(
        DataFrame.unionByName,
        (
            df.withColumn("figure", F.lit(metric))
            for metric, df in outages_by_metric.items()
        ),
    )
    n_passes = intervals.count() // INTERVALS_PER_PASS + 1

    def overlaps(interval: Column) -> Column:
        return (interval["from_s"] < F.col("end")) & (F.col("start") < interval["to_s"])

    def join_interval_batch(batch_id: int) -> DataFrame:
        batch = intervals.where(
            F.pmod(F.hash("from_s", "to_s"), F.lit(n_passes)) == batch_id
        )
        interval_array = (
            batch.agg(F.collect_set(F.struct("from_s", "to_s")))
            .scalar()
            .alias("intervals")
        )
        service_intervals = (
            _distinct_services(triggers)
            .select("*", interval_array)
            .select("serviceid", F.inline("intervals"))
        )
        outage_intervals = tagged_outages.select("*", interval_array).select(
            *tagged_outages.columns, F.inline(F.filter("intervals", overlaps))
        )
        return outage_intervals.unionByName(service_intervals, allowMissingColumns=True)

    overlap_s = overlap(F.col("from_s"), F.col("to_s"))
    sums = (
        F.sum(F.when(F.col("figure") == m, overlap_s).otherwise(0)).alias(m)
        for m in outages_by_metric
    )
    joined = reduce(DataFrame.union, map(join_interval_batch, range(n_passes)))
    return joined.groupBy("serviceid", "from_s", "to_s").agg(*sums)
