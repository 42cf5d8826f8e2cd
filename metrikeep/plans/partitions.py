"""Queries for calendar-based partitioning of the time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.functions.calendar import Period
from metrikeep.functions.samples import is_history
from metrikeep.jobs.partitions import (
    maintain_partitions,
    partition_samples,
    roll_up_hours,
)
from metrikeep.operators import partitions
from metrikeep.operators.copies import count_rows
from metrikeep.operators.partitions import PARTITION_KEY, PartitionScheme, Retention
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database


def partition_stats(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Return each partition's bound and size, and whether it is due to be dropped or rebuilt."""
    samples = Database(spark, data_dir).read("mon_samples")
    return partitions.partition_stats(samples, PartitionScheme(), now)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sample arrival delay per series to help choose when to rebuild partitions."""
    return partitions.lateness_by_series(Database(spark, data_dir).read("mon_samples"))


def apply_retention(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Return samples within the retention period: 90 days for history, 12 months for trends."""
    samples = Database(spark, data_dir).read("mon_samples")
    return partitions.apply_retention(samples, PartitionScheme(), now).kept


def partition_maintenance(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Partition the series, drop expired data, clean up bookkeeping, and count remaining rows."""
    target = create_temp_target(spark)
    scheme = PartitionScheme()
    maintain_partitions(Database(spark, data_dir), target, now, scheme)
    samples, bookkeeping = target.read_all("mon_samples", "bookkeeping")
    cleaned = {
        n: bookkeeping.where(F.col("tbl") == n)
        for n in ("sessions", "auditlog_details")
    }
    return (
        partitions.partition_contents(samples, scheme)
        .select(
            F.col("series").alias("table_name"),
            "partition_name",
            "upper_bound",
            "n_rows",
        )
        .unionByName(count_rows(cleaned), allowMissingColumns=True)
        .fillna("", "partition_name")
    )


def write_week_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history series to weekly partitions and return their bounds and row counts."""
    weekly_scheme = PartitionScheme(default=Retention(Period.WEEK, 13))
    history = Database(spark, data_dir).read("mon_samples").where(is_history())
    table = partition_samples(history, create_temp_target(spark), weekly_scheme)
    summary = partitions.partition_contents(table.read(), weekly_scheme)
    return summary.select(*PARTITION_KEY, "lower_bound", "upper_bound", "n_rows")


def hourly_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back hourly numeric rollups, which are retained longer than raw samples."""
    table = roll_up_hours(
        Database(spark, data_dir).read("mon_samples"), create_temp_target(spark)
    )
    return table.read().drop("partition_name")
