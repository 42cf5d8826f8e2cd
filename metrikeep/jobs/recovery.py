"""Write a disaster-recovery script for each host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import local_time
from metrikeep.functions.text import concat_parts
from metrikeep.operators import recovery
from metrikeep.session import logger
from metrikeep.sources.database import Database
from metrikeep.sources.documents import (
    encode_folder_name,
    update_document_manifest,
    write_documents,
)
from metrikeep.sources.location import Location

SCRIPT_NAME = "restore.sh"


def write_recovery_scripts(
    source: Database,
    target: str,
    now: int,
    tag: str = recovery.RECOVERY_TAG,
    zone: str = codes.LOCAL_ZONE,
) -> DataFrame:
    """Write `<target>/YYYY/MM/DD/<host>/restore.sh` for every host name with a tagged item.

    Rerunning on the same day overwrites the scripts. In the same folder, the `_scripts` manifest
    marks each script as current or superseded, and `_sections` holds the sections from the latest
    run. Scripts are never run or made executable. Returns (host, n_items, script).
    """
    hosts, items, samples = source.read_all("mon_hosts", "mon_items", "mon_samples")
    folder = Location(source.spark, target) / f"{local_time(now, zone):%Y/%m/%d}"
    sections = recovery.build_script_sections(
        recovery.tagged_items(hosts, items, tag), samples
    )
    metadata_db = Database(source.spark, folder)
    sections = metadata_db.store("_sections", sections)

    path = concat_parts(encode_folder_name(F.col("host")), f"/{SCRIPT_NAME}")
    script_hosts = sections.select("host").distinct()
    headers = script_hosts.withColumn("text", F.lit(recovery.SCRIPT_HEADER))
    parts = headers.unionByName(sections, allowMissingColumns=True).withColumn(
        "path", path
    )
    update_document_manifest(
        metadata_db, "_scripts", script_hosts.withColumn("path", path)
    )
    n_scripts = write_documents(parts, folder, order=["itemid"])
    logger.info("wrote %d recovery scripts under %s", n_scripts, folder)
    return recovery.build_restore_scripts(sections)
