"""Nightly backup, snapshot and archive queries for a single database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.jobs import backups, nightly
from metrikeep.plans.defaults import AS_OF, create_temp_backup_root, create_temp_target
from metrikeep.session import create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import new_folder
from metrikeep.sources.snapshots import PROFILES, Snapshot


def nightly_config_backup(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Clean up events and text values, back up all but samples, and return table row counts."""
    source = Database(spark, data_dir)
    return nightly.config_backup(
        source, create_temp_target(spark), create_temp_backup_root(spark), now
    )


def nightly_housekeeping_backup(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Run the full nightly job and return event and sample counts by outcome."""
    source = Database(spark, data_dir)
    return nightly.housekeeping_backup(
        source, create_temp_target(spark), create_temp_backup_root(spark), now
    )


def snapshot_profiles(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Take a snapshot with each of the five profiles and return their manifests."""
    tables = backups.split_samples_by_series(
        Database(spark, data_dir).read_named(codes.DATABASE_TABLES)
    )
    snapshots = backups.take_snapshots(
        tables, create_temp_backup_root(spark), now, list(PROFILES)
    )
    return backups.manifest_rows(spark, snapshots)


def recompress_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive text history and trends via a fast export and return control totals per series."""
    samples = Database(spark, data_dir).read("mon_samples")
    archive = Snapshot(new_folder(spark, "archive"))
    fast_export_bytes = backups.archive_without_numeric_history(
        {"mon_samples": samples}, archive
    )
    archive_bytes = archive.bytes_by_partition("mon_samples")
    sizes = create_small_dataframe(
        spark,
        (
            (series, fast_export_bytes[series], size)
            for series, size in archive_bytes.items()
        ),
        "series STRING, bytes_fast BIGINT, bytes_archive BIGINT",
    )
    has_value = (
        F.isnotnull("value_float")
        | F.isnotnull("value_uint")
        | F.isnotnull("value_text")
    )
    return (
        archive.read("mon_samples", samples.schema)
        .groupBy("series")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("itemid").alias("n_items"),
            F.count_if(has_value).alias("n_values"),
            F.zeroifnull(F.sum(F.col("value_uint").cast("decimal(38, 0)"))).alias(
                "uint_sum"
            ),
            F.zeroifnull(F.sum(F.octet_length("value_text"))).alias("text_bytes"),
        )
        .join(sizes, "series")
    )
