"""Fleet import and the nightly backup job, which processes all fleet databases in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.jobs.backups import BackupRoot, CheckpointedSteps
from metrikeep.jobs.purges import write_retained_rows
from metrikeep.jobs.space import reclaimable_space
from metrikeep.operators.copies import count_by
from metrikeep.operators.fleet import DATABASE_KEY, purge_fleet_orphans
from metrikeep.sources.csv_export import (
    RECORD_COLUMNS,
    read_series_csv,
    write_series_csv,
)
from metrikeep.sources.database import Database
from metrikeep.sources.fleet import (
    TABLE_KEY,
    get_declared_schemas,
    is_permanent,
    read_fleet_folder,
)
from metrikeep.sources.snapshots import Snapshot
from metrikeep.sources.table import Table

KEEP_DAYS = 15


def import_fleet(folder: str, target: Database) -> None:
    """Load the permanent databases under `folder` into `fleet_rows` and `fleet_schemas`."""
    fleet = read_fleet_folder(target.spark, folder)
    target.store("fleet_schemas", fleet.schemas)
    target.table("fleet_rows").reorganize(fleet.rows, TABLE_KEY)


def fleet_backup(
    source: Database,
    target: Database,
    root: BackupRoot,
    now: int,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Purge orphans in every permanent database, snapshot it, and export its text and trends.

    The snapshot is partitioned by server and database, with every table's schema but no samples.
    The export includes all columns of the imported series. Temporary databases are stored
    unchanged and not backed up. Like the other nightly jobs, this one resumes when rerun with the
    same timestamp. An in-place run rewrites only the tables with purged rows.

    Returns (server, db, tbl, rows_in, rows_kept, rows_backed_up).
    """
    backup_dir = root.claim(now)
    steps = CheckpointedSteps(backup_dir / "steps" / "fleet_backup")
    input_counts = Table(source.spark, backup_dir / "fleet_census")
    snapshot = Snapshot(backup_dir / "fleet")
    fleet_rows = source.read("fleet_rows")
    schemas = source.read("fleet_schemas") if source.has("fleet_schemas") else None

    def count_input_rows() -> dict:
        counts = count_by(TABLE_KEY, rows_in=fleet_rows.where(is_permanent()))
        return {"stored": input_counts.replace(counts).location.path}

    def purge_orphans() -> dict:
        write_retained_rows(source, target, fleet_rows=purge_fleet_orphans(fleet_rows))
        if schemas is not None and not target.is_same_as(source):
            target.store("fleet_schemas", schemas)
        return {"stored": target.table("fleet_rows").location.path}

    def take_snapshot() -> dict:
        non_sample_rows = retained.where(~F.col("tbl").isin(*codes.SERIES))
        tables = {
            "fleet_rows": non_sample_rows.hint("rebalance", *DATABASE_KEY),
            "fleet_schemas": (
                get_declared_schemas(input_counts.read())
                if schemas is None
                else schemas
            ),
        }
        snapshot.write(
            tables, "empty_series", partition_by={"fleet_rows": DATABASE_KEY}
        )
        return {"bytes": snapshot.n_bytes()}

    def export_series() -> dict:
        attempt_dir = f"series-{uuid.uuid4().hex}"
        columns = _exported_columns(fleet_rows, schemas)
        write_series_csv(retained, backup_dir / attempt_dir, columns)
        return {"folder": attempt_dir, "columns": columns}

    steps.run("count_rows", count_input_rows)
    steps.run("clean", purge_orphans)
    retained = target.read("fleet_rows").where(is_permanent())
    _, export_result = steps.run_together(snapshot=take_snapshot, export=export_series)
    steps.run("expire", lambda: {"expired": root.expire(now, keep_days)})
    steps.run("reclaimable_space", lambda: reclaimable_space(target, root))

    exported = read_series_csv(
        backup_dir / export_result["folder"], export_result["columns"]
    )
    backed_up = (
        snapshot.read("fleet_rows")
        .select(*TABLE_KEY)
        .union(exported.select(*TABLE_KEY))
    )
    output_counts = count_by(TABLE_KEY, rows_kept=retained, rows_backed_up=backed_up)
    return input_counts.read().join(output_counts, TABLE_KEY, "left").fillna(0)


def _exported_columns(df: DataFrame, schemas: DataFrame | None) -> dict[str, str]:
    """Map the standard record columns, then any extra imported series columns, to their types."""
    if schemas is None:
        return RECORD_COLUMNS
    series_schemas = schemas.where(F.col("tbl").isin(*codes.TEXT_AND_TREND_SERIES))
    series_cols = {
        name
        for (name,) in series_schemas.select(F.explode("stored_as"))
        .distinct()
        .collect()
    }
    return RECORD_COLUMNS | {
        name: dtype.upper() for name, dtype in df.dtypes if name in series_cols
    }
