"""Service availability and problem analysis queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from metrikeep import codes
from metrikeep.functions.calendar import local_time
from metrikeep.jobs import models
from metrikeep.jobs.administration import requested_intervals
from metrikeep.operators import availability, problems
from metrikeep.operators.maintenance import maintenance_spans
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database

FIRST_REPORTED_DAY = date(2023, 10, 21)
START_OF_2024 = 1_704_067_200


def service_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability for each service and requested interval."""
    source = Database(spark, data_dir)
    intervals = requested_intervals(source, create_temp_target(spark))
    return availability.service_sla(
        *source.read_all("mon_triggers", "mon_events"), intervals
    )


def sla_outside_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability as in `service_sla`, excluding downtime during host maintenance."""
    tables = ("mon_triggers", "mon_events", "mon_hosts", "admin_requests")
    source = Database(spark, data_dir)
    triggers, events, hosts, requests = source.read_all(*tables)
    intervals = requested_intervals(source, create_temp_target(spark))
    return availability.sla_outside_maintenance(
        triggers, events, intervals, maintenance_spans(hosts, requests)
    )


def daily_service_availability(
    spark: SparkSession,
    data_dir: str,
    now: int = AS_OF,
    first_day: date = FIRST_REPORTED_DAY,
) -> DataFrame:
    """Compute daily and rolling 30-day service availability through yesterday, in local time."""
    triggers, events = Database(spark, data_dir).read_all("mon_triggers", "mon_events")
    yesterday = local_time(now, codes.LOCAL_ZONE).date() - timedelta(days=1)
    return availability.daily_availability(triggers, events, first_day, yesterday)


def trigger_problem_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog, recovery time and flapping per trigger to find bulk-close candidates."""
    triggers, events = Database(spark, data_dir).read_all("mon_triggers", "mon_events")
    return problems.trigger_problem_stats(triggers, events)


def group_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each problem to an incident based on shared hosts and services."""
    events, triggers = Database(spark, data_dir).read_all("mon_events", "mon_triggers")
    return problems.group_incidents(events, triggers)


def predict_long_problems(
    spark: SparkSession,
    data_dir: str,
    now: int = AS_OF,
    trained_at: int = START_OF_2024,
) -> DataFrame:
    """Train on problems before `trained_at` and predict which later ones last over an hour."""
    source = Database(spark, data_dir)
    model_store = create_temp_target(spark)
    models.train_long_problem_model(source, model_store, trained_at)
    scored = models.predict_long_problems(
        source, model_store, trained_at, now - codes.HOUR
    )
    return scored.select("eventid", "is_long", "probability")
