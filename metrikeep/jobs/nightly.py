"""The two nightly cleanup and backup jobs for a single monitoring database.

Both can be interrupted at any point. When rerun with the same timestamp, they resume from the
first incomplete step and produce the same tables, backup and report.
"""

from __future__ import annotations

from collections import Counter
from contextlib import ExitStack
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.jobs.backups import (
    BackupRoot,
    CheckpointedSteps,
    archive_without_numeric_history,
    take_snapshots,
)
from metrikeep.jobs.compaction import compact_tables
from metrikeep.jobs.recovery import write_recovery_scripts
from metrikeep.jobs.space import reclaimable_space
from metrikeep.operators import purges
from metrikeep.operators.copies import count_rows
from metrikeep.operators.split import remove_with_reason
from metrikeep.operators.timeline import COPIES
from metrikeep.operators.unchanged import CleanupResult, build_cleanup_policies
from metrikeep.session import cached, run_in_parallel, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.snapshots import Snapshot

KEEP_DAYS = 38
KEPT = "kept"

# Internal events of deleted triggers are handled by the standalone purge.
TRIGGER_SOURCES = (codes.SOURCE_TRIGGER,)


def config_backup(
    source: Database,
    target: Database,
    root: BackupRoot,
    now: int,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Purge orphan events and unchanged text values, then back up all schemas and non-sample data.

    Returns (table_name, rows_in, rows_kept, rows_backed_up).
    """
    steps = CheckpointedSteps(root.claim(now) / "steps" / "config_backup")
    tables = source.read_named(codes.DATABASE_TABLES)

    rows_in = steps.run("count_rows", lambda: dict(count_rows(tables).collect()))
    with NightlyPurges(tables, source, target, purge_unkept=False) as nightly_purges:
        steps.run("clean", nightly_purges.store)
    cleaned = target.read_named(codes.DATABASE_TABLES)
    rows_kept, _ = steps.run_together(
        count_kept_rows=lambda: dict(count_rows(cleaned).collect()),
        snapshot=lambda: _take_snapshots(
            target, cleaned, root, now, "schema", "config", "config_data"
        ),
    )
    steps.run("expire", lambda: {"expired": root.expire(now, keep_days)})
    steps.run("reclaimable_space", lambda: reclaimable_space(target, root))

    entries = Snapshot(root.folder_at(now) / "config").entries
    rows_backed_up = Counter({name: entry.n_rows for name, entry in entries.items()})
    return create_small_dataframe(
        source.spark,
        (
            (name, rows_in[name], rows_kept[name], rows_backed_up[name])
            for name in tables
        ),
        "table_name STRING, rows_in BIGINT, rows_kept BIGINT, rows_backed_up BIGINT",
    )


def housekeeping_backup(
    source: Database,
    target: Database,
    root: BackupRoot,
    now: int,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Write recovery scripts, run all purges, archive all but raw numeric history, and compact.

    The scripts are included in the backup. Returns (table_name, outcome, n_rows, n_archived),
    counting each event and sample under the first rule that removes it, or under `kept`.
    """
    backup_dir = root.claim(now)
    steps = CheckpointedSteps(backup_dir / "steps" / "housekeeping_backup")
    tables = source.read_named(codes.DATABASE_TABLES)

    def write_scripts() -> dict:
        recovery_dir = (backup_dir / "recovery").path
        write_recovery_scripts(source, recovery_dir, now, zone=root.zone)
        return {"folder": recovery_dir}

    def compact_config_tables() -> dict:
        existing_tables = [
            name for name in codes.CONFIG_TABLES if target.table(name).exists()
        ]
        return {
            "tables": [
                result._asdict() for result in compact_tables(target, existing_tables)
            ]
        }

    with NightlyPurges(tables, source, target, purge_unkept=True) as nightly_purges:
        _, outcome_counts = steps.run_together(
            recovery_scripts=write_scripts, count_rows=nightly_purges.count
        )
        steps.run("clean", nightly_purges.store)
    cleaned = target.read_named(codes.DATABASE_TABLES)
    _, archive_stats = steps.run_together(
        snapshot=lambda: _take_snapshots(
            target, cleaned, root, now, "schema", "config"
        ),
        archive=lambda: _write_archive(cleaned, Snapshot(backup_dir / "archive")),
    )
    steps.run("expire", lambda: {"expired": root.expire(now, keep_days)})
    steps.run("compact", compact_config_tables)
    steps.run("reclaimable_space", lambda: reclaimable_space(target, root))
    return create_small_dataframe(
        source.spark,
        sorted(
            (
                name,
                outcome,
                n_rows,
                archive_stats["rows"].get(name, 0) if outcome == KEPT else 0,
            )
            for name, counts in outcome_counts.items()
            for outcome, n_rows in counts.items()
        ),
        "table_name STRING, outcome STRING, n_rows BIGINT, n_archived BIGINT",
    )


class NightlyPurges(ExitStack):
    """Context manager for the event and sample purges of one nightly run.

    Intermediate results are computed lazily and shared between `count` and `store`.
    """

    def __init__(
        self,
        tables: dict[str, DataFrame],
        source: Database,
        target: Database,
        purge_unkept: bool,
    ):
        super().__init__()
        self._tables = tables
        self._source = source
        self._target = target
        self._purge_unkept = purge_unkept

    def count(self) -> dict[str, dict[str, int]]:
        """Count retained rows and rows removed per rule, for `events` and each series."""
        outcome_counts: dict[str, Counter] = {}
        for groups in self._groups.values():
            for group in groups:
                outcome_counts.setdefault(group.name, Counter())[
                    group.reason or KEPT
                ] += group.n_rows
        return {name: dict(counts) for name, counts in outcome_counts.items()}

    def store(self) -> dict[str, dict[str, int]]:
        """Write the retained rows and return the result of `count`.

        An in-place run rewrites only partitions with purged rows. A separate target also receives
        the remaining tables, so that it is a complete database.
        """
        source, target = self._source, self._target
        retained = {
            n: remove_with_reason(df).kept.drop(COPIES)
            for n, df in self._judged.items()
        }

        def rewrite_affected_partitions(name: str) -> None:
            n_partition_cols = len(source.table(name).partition_by)
            affected_partitions = {
                group[:n_partition_cols] for group in self._groups[name] if group.reason
            }
            target.change(name, retained[name], affected_partitions)

        if not target.is_same_as(source):
            tables = self._tables | retained
            copy_tasks = (
                partial(target.store_from, source, *entry) for entry in tables.items()
            )
            return run_in_parallel(target.spark, [self.count, *copy_tasks])[0]
        outcome_counts = self.count()
        run_in_parallel(
            target.spark,
            [partial(rewrite_affected_partitions, name) for name in retained],
        )
        return outcome_counts

    @cached_property
    def _judged(self) -> dict[str, DataFrame]:
        """Events and samples with their purge `reason` (null if retained) and `copies` count."""
        parents = self._tables["mon_items"], self._tables["mon_triggers"]
        events = purges.mark_orphan_events(
            self._tables["mon_events"], *parents, TRIGGER_SOURCES
        )
        return {
            "mon_events": events.withColumn(COPIES, F.lit(1)),
            "mon_samples": self._samples(),
        }

    def _samples(self) -> DataFrame:
        samples, items, hosts = map(
            self._tables.get, ("mon_samples", "mon_items", "mon_hosts")
        )
        unretained = purges.unretained_series(items) if self._purge_unkept else None
        # No rule applies to raw numeric series, so they skip the join if partitioned separately.
        is_partitioned_by_series = F.lit(
            "series" in self._source.table("mon_samples").partition_by
        )
        is_exempt = is_partitioned_by_series & F.col("series").isin(
            *codes.RAW_NUMERIC_SERIES
        )
        cleanup = CleanupResult.of(
            samples.where(~is_exempt), build_cleanup_policies(items, hosts, unretained)
        )
        self.enter_context(cached(cleanup.thinned))
        exempt_samples = samples.where(is_exempt).withColumn(COPIES, F.lit(1))
        return cleanup.rows().unionByName(exempt_samples, allowMissingColumns=True)

    @cached_property
    def _groups(self) -> dict[str, list[Row]]:
        """Row counts (`n_rows`) for both tables by storage partition, report `name` and `reason`."""

        def collect_group_counts(table_name: str, df: DataFrame) -> list[Row]:
            name_col = (
                F.col("series") if table_name == "mon_samples" else F.lit("events")
            )
            group_keys = (
                *self._source.table(table_name).partition_by,
                name_col.alias("name"),
                "reason",
            )
            return df.groupBy(*group_keys).agg(F.sum(COPIES).alias("n_rows")).collect()

        count_tasks = [
            partial(collect_group_counts, *entry) for entry in self._judged.items()
        ]
        return dict(
            zip(
                self._judged,
                run_in_parallel(self._source.spark, count_tasks),
                strict=True,
            )
        )


def _take_snapshots(
    source: Database,
    tables: dict[str, DataFrame],
    root: BackupRoot,
    now: int,
    *profiles: str,
) -> dict:
    marks = {name: source.table(name).marks() for name in tables}
    snapshots = take_snapshots(tables, root, now, profiles, marks)
    return {
        "bytes": {
            profile: snapshot.n_bytes() for profile, snapshot in snapshots.items()
        }
    }


def _write_archive(tables: dict[str, DataFrame], archive: Snapshot) -> dict:
    """Write the archive unless it is already complete.

    Returns its size and the row counts for `events` and each series, read back from the archive.
    """
    if not archive.is_complete():
        archive_without_numeric_history(tables, archive)
    samples = archive.read("mon_samples", tables["mon_samples"].schema)
    series_counts = dict(samples.groupBy("series").count().collect())
    row_counts = {"events": archive.entries["mon_events"].n_rows} | series_counts
    return {"bytes": archive.n_bytes(), "rows": row_counts}
