"""Disaster recovery queries: restore scripts, coverage and configuration history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrikeep.jobs.recovery import write_recovery_scripts
from metrikeep.operators import recovery
from metrikeep.plans.defaults import AS_OF
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import new_folder


def recovery_bundles(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Write each host's restore script from the latest text values of its recovery items."""
    return write_recovery_scripts(
        Database(spark, data_dir), new_folder(spark, "scripts").path, now
    )


def tagged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that hold recovery data, with their hosts."""
    return recovery.tagged_items(
        *Database(spark, data_dir).read_all("mon_hosts", "mon_items")
    )


def tagged_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of hosts that get a restore script."""
    return tagged_items(spark, data_dir).select("host").distinct()


def recovery_coverage(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Report which monitored hosts are recoverable and what is missing for the others."""
    hosts, samples = Database(spark, data_dir).read_all("mon_hosts", "mon_samples")
    return recovery.assess_recovery_coverage(
        hosts, tagged_items(spark, data_dir), samples, now
    )


def config_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered versions of each recovery item's text with their validity intervals."""
    samples = Database(spark, data_dir).read("mon_samples")
    return recovery.version_history(tagged_items(spark, data_dir), samples)


def config_at_problem_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host's recovery configuration as of each problem's start time."""
    source = Database(spark, data_dir)
    events, triggers, samples = source.read_all(
        "mon_events", "mon_triggers", "mon_samples"
    )
    return recovery.config_at_problem_time(
        events, triggers, tagged_items(spark, data_dir), samples
    )
