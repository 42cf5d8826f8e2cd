"""Report reclaimable storage. Deletion is left to the storage owner."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from metrikeep.jobs.backups import BackupRoot
from metrikeep.session import logger
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location


def reclaimable_space(
    database: Database, root: BackupRoot | None = None
) -> dict[str, int]:
    """Return the size in bytes of each expired backup and folder of replaced or dropped rows."""
    tables = map(database.table, database.stored_tables())
    folders = [folder for table in tables for folder in table.unused_folders()]
    if root is not None:
        folders += [(root.location / name).path for name in root.expired()]
    return {folder: Location(database.spark, folder).n_bytes() for folder in folders}


def record_reclaimable_space(database: Database) -> None:
    """Write the database's `reclaimable_space` report to `reclaimable/<time>.json` if non-empty."""
    if sizes := reclaimable_space(database):
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        report = database.location / f"reclaimable/{name}.json"
        report.create_json(sizes)
        logger.info(
            "%d bytes may be reclaimed; the folders are in %s",
            sum(sizes.values()),
            report,
        )
