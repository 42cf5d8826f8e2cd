"""Queries over spooled text files: SNMP walks, trap logs and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrikeep.jobs import imports
from metrikeep.operators.discovery import catalog_coverage
from metrikeep.plans.defaults import create_temp_target
from metrikeep.sources import trap_logs
from metrikeep.sources.database import Database
from metrikeep.sources.spool import filter_spool_files
from metrikeep.sources.walks import walk_records


def clean_walk_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid lines of the SNMP walk dumps by device and return them."""
    return imports.import_walks(
        _read_walk_files(Database(spark, data_dir)), create_temp_target(spark)
    )


def discover_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one item instance per device, table row and column from each device's latest walk."""
    source = Database(spark, data_dir)
    return imports.discover_instances(
        _read_walk_files(source), source.read("mib_nodes")
    )


def sync_discovered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile discovered and existing items per host into new, retained and lost items."""
    source = Database(spark, data_dir)
    return imports.sync_discovered_items(
        _read_walk_files(source), source, create_temp_target(spark)
    )


def walk_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog modules appear in device walks and which walked OIDs are unknown."""
    source = Database(spark, data_dir)
    return catalog_coverage(
        walk_records(_read_walk_files(source)), source.read("mib_nodes")
    )


def read_trap_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived trap log record, with its timestamp and sender."""
    logs = trap_logs.get_spooled_logs(Database(spark, data_dir).read("spool_files"))
    return imports.read_trap_logs(logs, create_temp_target(spark))


def read_trap_log_varbinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per varbind in the archived trap records."""
    logs = trap_logs.get_spooled_logs(Database(spark, data_dir).read("spool_files"))
    return trap_logs.parse_varbinds(trap_logs.parse_log_records(logs))


def read_api_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hosts, problems and macros from stored JSON-RPC responses into one typed table."""
    responses = filter_spool_files(Database(spark, data_dir).read("spool_files"), "api")
    return imports.read_api_results(responses, create_temp_target(spark))


def _read_walk_files(source: Database) -> DataFrame:
    return filter_spool_files(source.read("spool_files"), "walk")
