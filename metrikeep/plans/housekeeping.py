"""Purge and validation queries for events, samples and bookkeeping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.jobs import purges as purge_jobs
from metrikeep.operators import purges, unchanged
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and string items whose unchanged values may be discarded."""
    return unchanged.eligible_items(
        *Database(spark, data_dir).read_all("mon_items", "mon_hosts")
    )


def discard_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive equal text and string samples, keeping the last of each run."""
    return unchanged.discard_unchanged(*_read_texts_items_hosts(spark, data_dir)).kept


def discard_unchanged_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and string samples the legacy SQL cleanup deletes, including side effects."""
    return unchanged.discard_unchanged_legacy(
        *_read_texts_items_hosts(spark, data_dir)
    ).removed


def purge_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge events of deleted items and triggers, and return the purged events."""
    return purge_jobs.purge_orphan_events(
        Database(spark, data_dir), create_temp_target(spark)
    )


def purge_orphan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge samples of deleted items and return the purged count per item."""
    return purge_jobs.purge_orphan_samples(
        Database(spark, data_dir), create_temp_target(spark)
    )


def purge_unkept_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge trend and text samples of disabled or zero-retention items, and count them per item."""
    return purge_jobs.purge_unkept_samples(
        Database(spark, data_dir), create_temp_target(spark)
    )


def expire_sessions(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Return login sessions that have been inactive for more than a calendar month."""
    expired = purges.expire_sessions(
        Database(spark, data_dir).read("bookkeeping"), now
    ).removed
    return expired.select(F.col("row_id").alias("sessionid"), "userid", "lastaccess")


def purge_orphan_audit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit details whose parent audit entry no longer exists."""
    result = purges.purge_orphan_audit_details(
        Database(spark, data_dir).read("bookkeeping")
    )
    return result.removed.select(F.col("row_id").alias("detailid"), "auditid", "note")


def validate_samples(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Write valid samples, quarantine invalid ones, and return counts by validation result."""
    return purge_jobs.validate_samples(
        Database(spark, data_dir), create_temp_target(spark), now
    )


def _read_texts_items_hosts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    source = Database(spark, data_dir)
    samples, items, hosts = source.read_all("mon_samples", "mon_items", "mon_hosts")
    text_samples = samples.where(F.col("series").isin(*unchanged.COMPACTED_SERIES))
    return (
        text_samples.select("series", "itemid", "clock", "seq", "value_text"),
        items,
        hosts,
    )
