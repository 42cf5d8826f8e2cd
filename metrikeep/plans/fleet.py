"""Fleet-wide queries across multiple databases and servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrikeep.jobs.fleet import fleet_backup
from metrikeep.operators.fleet import detect_item_drift
from metrikeep.plans.defaults import AS_OF, create_temp_backup_root, create_temp_target
from metrikeep.sources.csv_export import read_series_csv, write_series_csv
from metrikeep.sources.database import Database
from metrikeep.sources.fleet import scan_unsigned_series
from metrikeep.sources.scratch import new_folder


def fleet_housekeeping_backup(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Purge, back up and export each permanent database, and return table row counts."""
    source = Database(spark, data_dir)
    return fleet_backup(
        source, create_temp_target(spark), create_temp_backup_root(spark), now
    )


def scan_fleet_table(
    spark: SparkSession, data_dir: str, table: str = "history_uint"
) -> DataFrame:
    """Read an unsigned series from all permanent databases, with row origins and exact values."""
    return scan_unsigned_series(Database(spark, data_dir).read("fleet_rows"), table)


def export_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the text and trend series to CSV and read the records back."""
    export_dir = new_folder(spark, "csv-export")
    write_series_csv(Database(spark, data_dir).read("fleet_rows"), export_dir)
    return read_series_csv(export_dir)


def fleet_item_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that are missing or differ across databases with the same name."""
    return detect_item_drift(Database(spark, data_dir).read("fleet_rows"))
