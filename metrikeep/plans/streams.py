"""Queries that replay an input table through a streaming job and return the stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrikeep.operators.partitions import PartitionScheme, partition_contents
from metrikeep.operators.recovery import tagged_items
from metrikeep.plans.defaults import table_as_feed
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import new_folder
from metrikeep.streaming import samples, trap_logs, traps


def receive_traps_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log decoded traps with their header fields and typed varbinds."""
    return _stream_to_log(spark, data_dir, "snmp_traps", trap_logs.receive_full)


def receive_traps_varbind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log decoded traps with their varbinds resolved against the catalog."""
    nodes = Database(spark, data_dir).read("mib_nodes")
    return _stream_to_log(
        spark, data_dir, "snmp_traps", trap_logs.receive_varbind, nodes=nodes
    )


def receive_traps_shell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log raw traps, each with a sender header."""
    return _stream_to_log(
        spark, data_dir, "spool_files", trap_logs.receive_shell, from_spool=True
    )


def dump_raw_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump raw traps verbatim."""
    records = _stream_to_log(
        spark, data_dir, "spool_files", trap_logs.dump_raw, from_spool=True
    )
    return records.withColumn("n_bytes", F.octet_length("record").cast("bigint"))


def stream_ingest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest samples into partitions without duplicates and return a summary per partition."""
    ingested = _stream_to_database(spark, data_dir, "mon_samples", samples.ingest).read(
        "mon_samples"
    )
    return partition_contents(ingested, PartitionScheme()).drop(
        "lower_bound", "upper_bound"
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest text value of each recovery item."""
    tagged = tagged_items(*Database(spark, data_dir).read_all("mon_hosts", "mon_items"))
    target = _stream_to_database(
        spark, data_dir, "mon_samples", samples.track_latest_texts, tagged=tagged
    )
    return target.read("latest_texts").drop("bucket")


def stream_discard_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the text and string samples that differ from the previous value."""
    return _stream_to_database(
        spark, data_dir, "mon_samples", samples.store_changes
    ).read("text_changes")


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert counter readings to per-second rates."""
    items = Database(spark, data_dir).read("mon_items")
    target = _stream_to_database(
        spark, data_dir, "mon_samples", samples.store_counter_rates, items=items
    )
    return target.read("counter_rates")


def stream_route_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route traps to their hosts' items and maintain totals per host."""
    hosts, items = Database(spark, data_dir).read_all("mon_hosts", "mon_items")
    target = _stream_to_database(
        spark, data_dir, "snmp_traps", traps.route, hosts=hosts, items=items
    )
    return target.read("host_totals").drop("last_received_at", "bucket")


def stream_trap_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows in which an address sends at least ten traps."""
    target = _stream_to_database(spark, data_dir, "snmp_traps", traps.detect_storms)
    return target.read("storms").drop("partition_name")


def stream_trap_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize traps into bursts per address using a five-minute inactivity gap."""
    target = _stream_to_database(spark, data_dir, "snmp_traps", traps.group_bursts)
    return target.read("bursts").select(
        "first_trap_id",
        "address",
        F.unix_seconds("first_at").alias("first_clock"),
        F.unix_seconds("last_at").alias("last_clock"),
        "n_traps",
    )


def _stream_to_log(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    **options,
) -> DataFrame:
    log = trap_logs.TrapLog(new_folder(spark, "trap-log"), with_origins=True)
    start(table_as_feed(spark, data_dir, table), log=log, **options).awaitTermination()
    return log.origins().read()


def _stream_to_database(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    **options,
) -> Database:
    target = new_folder(spark, "target").path
    start(
        table_as_feed(spark, data_dir, table), target=target, **options
    ).awaitTermination()
    return Database(spark, target)
