"""Timestamped backups: snapshot creation, archiving, restore and expiration."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import local_time
from metrikeep.session import run_in_parallel, logger, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import staging_folder
from metrikeep.sources.snapshots import FAST_CODEC, PROFILES, SAMPLE_TABLES, Snapshot

DATED_FOLDER = "%Y/%m/%d/%H%M"
DATED_FOLDER_GLOB = "/".join("[0-9]" * n_digits for n_digits in (4, 2, 2, 4))
EXPIRY_MARKER_FILE = "expired.json"
RUN_METADATA_FILE = "run.json"

QUICK_RESTORE_PROFILE = "config"
QUICK_RESTORE_DAYS = 30


class ExpiredBackupError(RuntimeError):
    """Raised when a backup is past its retention period and its files may be deleted."""


class BackupRoot:
    """A root directory with one backup per run, stored under `YYYY/MM/DD/HHMM` in local time."""

    def __init__(
        self, spark: SparkSession, path: str | Location, zone: str = codes.LOCAL_ZONE
    ):
        self.location = Location(spark, str(path))
        self.zone = zone

    def folder_at(self, now: int) -> Location:
        return self.location / local_time(now, self.zone).strftime(DATED_FOLDER)

    def claim(self, now: int) -> Location:
        """Reserve and return the folder for `now`, raising if another run timestamp owns it.

        Timestamps map to the same folder within a minute and when daylight saving time ends.
        Without this check, the second run would reuse the first run's step checkpoints.
        """
        metadata_file = self.folder_at(now) / RUN_METADATA_FILE
        if not metadata_file.exists():
            metadata_file.create_json({"now": now})
        elif (claimed_at := metadata_file.read_json()["now"]) != now:
            raise FileExistsError(
                f"{self.folder_at(now)} is the backup of {claimed_at}, not {now}"
            )
        return self.folder_at(now)

    def current(self) -> list[str]:
        """List the unexpired backups, oldest first."""
        return sorted(self.location.glob(DATED_FOLDER_GLOB) - set(self.expired()))

    def expired(self) -> list[str]:
        """List the backups marked as expired, whose storage can be reclaimed."""
        markers = self.location.glob(f"{DATED_FOLDER_GLOB}/{EXPIRY_MARKER_FILE}")
        return sorted(marker.rpartition("/")[0] for marker in markers)

    def expire(self, now: int, keep_days: int) -> list[str]:
        """Mark backups older than `keep_days` as expired and return their names.

        Deleting their files is left to the storage owner.
        """
        to_expire = [
            name
            for name in self.current()
            if self._age(name, now) > keep_days * codes.DAY
        ]
        for name in to_expire:
            (self.location / name / EXPIRY_MARKER_FILE).create_json({"expired_at": now})
            logger.info("backup %s has expired", self.location / name)
        return to_expire

    def latest_snapshot(self, profile: str = QUICK_RESTORE_PROFILE) -> Snapshot:
        """Return the latest complete, unexpired snapshot for a profile."""
        for name in reversed(self.current()):
            snapshot = Snapshot(self.location / name / profile)
            if snapshot.is_complete():
                return snapshot
        raise FileNotFoundError(f"no complete {profile} snapshot under {self.location}")

    def _age(self, name: str, now: int) -> float:
        backup_time = datetime.strptime(name, DATED_FOLDER).replace(
            tzinfo=ZoneInfo(self.zone)
        )
        return now - backup_time.timestamp()


class CheckpointedSteps:
    """Runs a job's steps and checkpoints each completed step's result in `folder`.

    A restart with the same run timestamp skips completed steps and returns their saved results.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def run(self, name: str, action: Callable[[], dict]) -> dict:
        checkpoint = self._folder / f"{name}.json"
        if checkpoint.exists():
            logger.info("step %s was done before", name)
            return checkpoint.read_json()
        try:
            result = action()
        except Exception:
            logger.error(
                "step %s failed; run the job again with the same time to resume", name
            )
            raise
        checkpoint.create_json(result)
        logger.info("step %s is done: %s", name, result)
        return result

    def run_together(self, **actions: Callable[[], dict]) -> list[dict]:
        """Run independent steps in parallel and return their results in argument order."""
        steps = [partial(self.run, name, action) for name, action in actions.items()]
        return run_in_parallel(self._folder.spark, steps)


def split_samples_by_series(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `tables` with `mon_samples` split into one DataFrame for each of its seven series."""
    other_tables = {name: df for name, df in tables.items() if name != "mon_samples"}
    return other_tables | {
        s: tables["mon_samples"].where(F.col("series") == s) for s in codes.SERIES
    }


def take_snapshots(
    tables: Mapping[str, DataFrame],
    root: BackupRoot,
    now: int,
    profiles: Sequence[str],
    marks: Mapping[str, Mapping[str, int]] | None = None,
) -> dict[str, Snapshot]:
    """Write one snapshot of `tables` and their `marks` per profile to the backup for `now`."""
    unknown_profiles = sorted(set(profiles) - PROFILES.keys())
    if unknown_profiles:
        raise ValueError(
            f"unknown profiles {unknown_profiles}; choose from {sorted(PROFILES)}"
        )
    backup_dir = root.claim(now)
    write_tasks = [
        partial(Snapshot(backup_dir / p).write, tables, p, marks=marks)
        for p in profiles
    ]
    return dict(
        zip(profiles, run_in_parallel(root.location.spark, write_tasks), strict=True)
    )


def manifest_rows(spark: SparkSession, snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Return the manifests written by `take_snapshots`, with one row per profile and table."""
    return create_small_dataframe(
        spark,
        (
            (
                profile,
                name,
                bool(entry.schema),
                bool(entry.folder),
                entry.n_rows,
                entry.n_bytes,
            )
            for profile, snapshot in snapshots.items()
            for name, entry in snapshot.entries.items()
        ),
        """profile STRING, table_name STRING, has_schema BOOLEAN, has_data BOOLEAN,
           n_rows BIGINT, n_bytes BIGINT""",
    )


def snapshot_config(
    source: Database, root: BackupRoot, now: int, keep_days: int = QUICK_RESTORE_DAYS
) -> Snapshot:
    """Take a quick-restore snapshot of all tables except samples, and expire old backups."""
    tables = source.read_named(codes.CONFIG_TABLES)
    marks = {name: source.table(name).marks() for name in tables}
    (snapshot,) = take_snapshots(
        tables, root, now, [QUICK_RESTORE_PROFILE], marks
    ).values()
    root.expire(now, keep_days)
    return snapshot


def restore_config(snapshot: Snapshot, target: Database) -> list[str]:
    """Restore the snapshot's tables, excluding samples, and return their names.

    Table marks are also rolled back, so requests applied after the snapshot will be replayed.
    Nothing is modified unless the snapshot is complete and unexpired. Each table is replaced
    atomically, so an interrupted restore is safe to rerun.
    """
    if (snapshot.location.parent / EXPIRY_MARKER_FILE).exists():
        raise ExpiredBackupError(f"{snapshot.location.parent} has expired")
    snapshot.verify()
    names = [
        n
        for n, entry in snapshot.entries.items()
        if entry.folder and n not in SAMPLE_TABLES
    ]

    def restore_table(name: str) -> None:
        target.store(name, snapshot.read(name), snapshot.entries[name].marks)

    run_in_parallel(target.spark, [partial(restore_table, name) for name in names])
    logger.info("restored %s from %s", names, snapshot.location)
    return names


def archive_without_numeric_history(
    tables: Mapping[str, DataFrame], archive: Snapshot
) -> dict[str, int]:
    """Stage all data except raw numeric history with a fast codec, then rewrite it to `archive`.

    Staging releases the source early. The staged export is deleted only after the archive is
    complete and the row counts match. Returns the staged size of each series in bytes.
    """
    is_raw_numeric = F.col("series").isin(*codes.RAW_NUMERIC_SERIES)
    to_archive = {**tables, "mon_samples": tables["mon_samples"].where(~is_raw_numeric)}
    partition_cols = {"mon_samples": ["series"]}
    with staging_folder(archive.location.spark, "quick-export") as staging_dir:
        staged = Snapshot(staging_dir).write(
            to_archive, "no_raw_numeric", FAST_CODEC, partition_cols
        )
        staged_tables = {
            name: staged.read(name, df.schema) for name, df in to_archive.items()
        }
        archive.write(staged_tables, "no_raw_numeric", partition_by=partition_cols)
        for name, entry in staged.entries.items():
            if archive.entries[name].n_rows != entry.n_rows:
                raise RuntimeError(
                    f"{name} differs between {staging_dir} and {archive.location}"
                )
        return staged.bytes_by_partition("mon_samples")
