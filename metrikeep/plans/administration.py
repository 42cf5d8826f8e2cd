"""Queries for managing hosts, macros, maintenance windows and problem closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrikeep.jobs import administration, purges
from metrikeep.operators import maintenance
from metrikeep.operators.closures import select_problems
from metrikeep.operators.hosts import is_unreachable
from metrikeep.operators.problems import is_problem
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database


def unreachable_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monitored hosts that are unreachable, as a dry run of deleting them."""
    hosts = Database(spark, data_dir).read("mon_hosts")
    return hosts.where(is_unreachable()).select("hostid", "host", "lastaccess")


def delete_unreachable_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreachable hosts and their items, and return the deleted hosts."""
    return purges.delete_unreachable_hosts(
        Database(spark, data_dir), create_temp_target(spark)
    )


def host_removal_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreachable hosts with their items, samples and events, and return row counts."""
    return purges.remove_hosts_with_history(
        Database(spark, data_dir), create_temp_target(spark)
    )


def preview_problem_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open problems that each close request would close, without modifying any data."""
    return select_problems(
        *Database(spark, data_dir).read_all("mon_events", "admin_requests")
    )


def close_problems(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Apply the confirmed close requests, and return all problems as stored afterwards."""
    events = administration.close_problems(
        Database(spark, data_dir), create_temp_target(spark), now
    )
    return events.where(is_problem()).drop("source", "object", "value")


def update_global_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the macro requests, and return every macro with its old and new value."""
    return administration.update_global_macros(
        Database(spark, data_dir), create_temp_target(spark)
    )


def create_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the requested maintenance windows, and return them as stored."""
    return administration.create_maintenance(
        Database(spark, data_dir), create_temp_target(spark)
    )


def flag_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history samples, flagging those taken while their host was in maintenance."""
    tables = ("mon_samples", "mon_items", "mon_hosts", "admin_requests")
    return maintenance.flag_maintenance(*Database(spark, data_dir).read_all(*tables))
