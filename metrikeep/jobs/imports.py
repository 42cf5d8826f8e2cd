"""Ingestion of SNMP walks, trap logs and API responses, and item discovery from walk results.

Input files are rows from `sources.spool`, so they can come from the spool table or a directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators import discovery
from metrikeep.operators.catalog.definitions import item_prototypes, table_columns
from metrikeep.operators.catalog.tree import walk_catalog
from metrikeep.session import run_in_parallel
from metrikeep.sources import api_results, trap_logs, walks
from metrikeep.sources.database import Database
from metrikeep.sources.merging import upsert
from metrikeep.sources.scratch import materialize
from metrikeep.sources.spool import get_skipped_paths

DEVICE_BUCKETS = 16

HIDDEN_FILES_MESSAGE = "some files are hidden and were not read"


def import_walks(files: DataFrame, target: Database) -> DataFrame:
    """Overwrite `walk_records` with the cleaned walk dump lines and return the stored records.

    Hidden files are skipped and reported in `unopened_walks`.
    """
    target.store_findings(
        "unopened_walks", get_skipped_paths(files), HIDDEN_FILES_MESSAGE
    )
    records = walks.walk_records(files).withColumn(
        "device_bucket", _device_bucket(F.col("ip"))
    )
    table = target.table(
        "walk_records", ["device_bucket"], sort_by=["ip", "path", "line_no"]
    )
    return table.replace(records).read().drop("device_bucket")


def read_device_walks(database: Database, ip: str) -> DataFrame:
    """Read one device's walk records, pruning the scan to its bucket, which is sorted by IP."""
    bucket_filter = F.col("device_bucket") == _device_bucket(F.lit(ip))
    records = database.read("walk_records").where(bucket_filter & (F.col("ip") == ip))
    return records.drop("device_bucket")


def read_trap_logs(
    logs: DataFrame, target: Database, zone: str = codes.LOCAL_ZONE
) -> DataFrame:
    """Parse trap logs into records.

    Logs with text before their first record are reported in `trap_logs_with_leading_text`, and
    skipped hidden files in `unopened_trap_logs`.
    """
    truncated_logs = trap_logs.find_logs_with_leading_text(logs)
    target.store_findings(
        "trap_logs_with_leading_text", truncated_logs, "some logs start inside a record"
    )
    target.store_findings(
        "unopened_trap_logs", get_skipped_paths(logs), HIDDEN_FILES_MESSAGE
    )
    return trap_logs.parse_log_records(logs, zone)


def read_api_results(files: DataFrame, target: Database) -> DataFrame:
    """Parse entities from stored API responses.

    Responses without a result list are reported in `rejected_api_responses`.
    """
    target.store_findings(
        "rejected_api_responses",
        api_results.get_rejected_responses(files),
        "some responses hold no list of results",
    )
    return api_results.parse_result_rows(files)


def discover_instances(files: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand the catalog's item prototypes into concrete items using each device's latest walk."""
    latest_records = walks.get_latest_records(files).select(
        "ip", "line_no", "oid", "value"
    )
    records, columns = run_in_parallel(
        files.sparkSession,
        [
            lambda: materialize(latest_records, "walk-records"),
            lambda: table_columns(walk_catalog(nodes), nodes),
        ],
    )
    return discovery.discover_instances(records, item_prototypes(columns))


def sync_discovered_items(
    files: DataFrame, source: Database, target: Database
) -> DataFrame:
    """Upsert items to create, keep or mark as lost into `discovered_items` and return the table."""
    nodes, hosts, items = source.read_all("mib_nodes", "mon_hosts", "mon_items")
    actions = discovery.reconcile_items(discover_instances(files, nodes), hosts, items)
    return upsert(
        target.table("discovered_items"), actions, ["hostid", "snmp_oid"]
    ).read()


def _device_bucket(ip: Column) -> Column:
    return F.pmod(F.xxhash64(ip), F.lit(DEVICE_BUCKETS)).cast("string")
