"""Batch queries over decoded SNMP traps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrikeep.operators import estimates, traps
from metrikeep.sources.database import Database


def normalize_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trap's header fields as strings, with the sender's address."""
    return traps.normalize_traps(Database(spark, data_dir).read("snmp_traps"))


def translate_varbinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each varbind with its catalog node and value label."""
    return traps.translate_varbinds(
        *Database(spark, data_dir).read_all("snmp_traps", "mib_nodes")
    )


def route_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trap with its destination hosts and items."""
    snmp_traps, hosts, items = Database(spark, data_dir).read_all(
        "snmp_traps", "mon_hosts", "mon_items"
    )
    return traps.route_traps(traps.select_arrivals(snmp_traps), hosts, items).drop(
        "received_at"
    )


def traps_before_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem with the traps its host sent in the preceding five minutes."""
    tables = ("mon_events", "mon_triggers", "mon_hosts", "snmp_traps")
    return traps.traps_before_problems(*Database(spark, data_dir).read_all(*tables))


def approx_noisy_trap_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that send at least 0.1% of all traps, with approximate counts."""
    return estimates.frequent_trap_sources(Database(spark, data_dir).read("snmp_traps"))
