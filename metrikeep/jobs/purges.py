"""Standalone purge jobs that write the retained rows and report the removed ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators import purges, series, unchanged
from metrikeep.operators.copies import count_by
from metrikeep.operators.hosts import HostDeletion, delete_unreachable
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.split import Split
from metrikeep.operators.spread import Partitioning
from metrikeep.session import cached, run_in_parallel, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.layouts import WEEK_NUMBER
from metrikeep.sources.merging import get_affected_partitions
from metrikeep.sources.scratch import materialize
from metrikeep.sources.table import ProgressMarker

REPORT_TABLE_NAMES = {
    "mon_hosts": "hosts",
    "mon_items": "items",
    "mon_events": "events",
}


def write_retained_rows(source: Database, target: Database, **splits: Split) -> None:
    """Write the retained rows of each named table. In-place writes skip unaffected partitions."""
    writes = (
        partial(_write_retained_table, source, target, *entry)
        for entry in splits.items()
    )
    run_in_parallel(target.spark, writes)


def purge_orphan_events(source: Database, target: Database) -> DataFrame:
    """Write the events whose item or trigger exists and return the orphans with a `reason`."""
    split = purges.purge_orphan_events(
        *source.read_all("mon_events", "mon_items", "mon_triggers")
    )
    write_retained_rows(source, target, mon_events=split)
    return split.removed.select(
        "eventid", "source", "object", "objectid", "clock", "reason"
    )


def purge_orphan_samples(source: Database, target: Database) -> DataFrame:
    """Write the samples whose item exists and return orphan counts and time ranges per item."""
    split = purges.purge_orphan_samples(*source.read_all("mon_samples", "mon_items"))
    write_retained_rows(source, target, mon_samples=split)
    return split.removed.groupBy("series", "itemid").agg(
        F.count("*").alias("n_removed"),
        F.min("clock").alias("first_clock"),
        F.max("clock").alias("last_clock"),
    )


def purge_unkept_samples(source: Database, target: Database) -> DataFrame:
    """Write the samples that items are configured to retain and return removal counts per item."""
    split = purges.purge_unkept_samples(*source.read_all("mon_samples", "mon_items"))
    write_retained_rows(source, target, mon_samples=split)
    return split.removed.groupBy("series", "itemid", "reason").agg(
        F.count("*").alias("n_removed")
    )


def discard_unchanged(
    source: Database, target: Database, legacy: bool = False
) -> DataFrame:
    """Move unchanged text samples to `discarded_samples` and return them."""
    discard = (
        unchanged.discard_unchanged_legacy if legacy else unchanged.discard_unchanged
    )
    split = discard(*source.read_all("mon_samples", "mon_items", "mon_hosts"))
    return _quarantine_samples(split, "discarded_samples", source, target)


def validate_samples(source: Database, target: Database, now: int) -> DataFrame:
    """Write the valid samples and move the rest to `quarantined_samples` with their `verdict`.

    Returns the number of rows and distinct items written, grouped by `series` and `verdict`.
    """
    samples, items = source.read_all("mon_samples", "mon_items")
    partitioning = Partitioning.of(samples, ["seq"])
    with cached(
        series.with_validation_status(samples, items, now, partitioning)
    ) as validated:
        split = series.split_by_validation_status(
            validated, may_be_heavy=bool(partitioning.heavy)
        )
        _quarantine_samples(split, "quarantined_samples", source, target)
        counts = (
            split.kept.withColumn("verdict", F.lit("ok"))
            .unionByName(target.read("quarantined_samples"), allowMissingColumns=True)
            .groupBy("series", "verdict")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("itemid").alias("n_items"),
            )
        )
        return materialize(counts, "verdicts")


def delete_unreachable_hosts(source: Database, target: Database) -> DataFrame:
    """Write the remaining hosts and items and return the deleted hosts with their `n_items`."""
    deletion = delete_unreachable(*source.read_all("mon_hosts", "mon_items"))
    _apply_host_deletion(deletion, source, target)
    item_counts = deletion.items.removed.groupBy("hostid").agg(
        F.count("*").alias("n_items")
    )
    deleted = deletion.hosts.removed.select("hostid", "host", "lastaccess")
    return deleted.join(item_counts, "hostid", "left").fillna(0, "n_items")


def remove_hosts_with_history(source: Database, target: Database) -> DataFrame:
    """Delete unreachable hosts and their items, then all samples and events whose item is missing.

    Returns the input, cascade-deleted, previously orphaned and retained row counts for `hosts`,
    `items`, `events` and each series.
    """
    tables = source.read_named(["mon_hosts", "mon_items", "mon_events", "mon_samples"])
    hosts, items, events, samples = tables.values()
    deletion = delete_unreachable(hosts, items)
    _apply_host_deletion(deletion, source, target)
    remaining_items = target.read("mon_items")
    splits = {
        "mon_events": purges.purge_item_events(events, remaining_items),
        "mon_samples": purges.purge_orphan_samples(samples, remaining_items),
    }
    write_retained_rows(source, target, **splits)

    item_events = events.where(purges.orphan_kind() == purges.ORPHAN_ITEM)
    child_rows = samples.select(F.col("series").alias("table_name"), "itemid").union(
        item_events.select(F.lit("events"), "objectid").dropna()
    )
    deleted = {"mon_hosts": deletion.hosts.removed, "mon_items": deletion.items.removed}
    cascaded = join_lookup(child_rows, deletion.items.removed, "itemid", "left_semi")
    counts = count_by(
        ["table_name"],
        rows_in=_table_names(tables),
        rows_cascaded=_table_names(deleted).union(cascaded.select("table_name")),
        rows_orphaned=join_lookup(child_rows, items, "itemid", "left_anti"),
        rows_kept=_table_names(target.read_named(list(tables))),
        even_if_empty=create_small_dataframe(
            source.spark, zip(REPORT_TABLE_NAMES.values()), "table_name STRING"
        ),
    )
    return counts.drop("even_if_empty")


def _write_retained_table(
    source: Database,
    target: Database,
    name: str,
    split: Split,
    mark: ProgressMarker | None = None,
) -> None:
    if target.is_same_as(source):
        affected_partitions = get_affected_partitions(target.table(name), split.removed)
        if affected_partitions or not target.table(name).partition_by:
            target.change(name, split.kept, affected_partitions, mark)
    else:
        target.store_from(source, name, split.kept)


def _quarantine_samples(
    samples: Split, name: str, source: Database, target: Database
) -> DataFrame:
    """Write removed samples to table `name` before writing retained ones. Returns the removed rows.

    Each in-place removal gets its own partition, and its id is committed atomically with the
    deletion from the samples table. A retry before that commit reuses the id and overwrites the
    partition, so no rows are lost or duplicated even if the data changed between attempts.
    """
    in_place = target.is_same_as(source)
    removal_id = (
        (source.table("mon_samples").position(name) or 0) + 1 if in_place else 0
    )
    partitions = [(str(removal_id),)]
    removed = samples.removed.drop("partition_name", WEEK_NUMBER)
    quarantine = target.table(name, ["removal"])
    quarantine.replace(
        removed.withColumn("removal", F.lit(str(removal_id))),
        partitions if in_place else None,
    )
    _write_retained_table(
        source, target, "mon_samples", samples, ProgressMarker(name, removal_id)
    )
    return quarantine.read(partitions).drop("removal")


def _apply_host_deletion(
    deletion: HostDeletion, source: Database, target: Database
) -> None:
    if target.is_same_as(source) and deletion.hosts.removed.isEmpty():
        return
    # Delete items first: a restarted job needs the host rows to identify the items to delete.
    write_retained_rows(source, target, mon_items=deletion.items)
    write_retained_rows(source, target, mon_hosts=deletion.hosts)


def _table_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each row of `tables` to its table name in the report. Samples use their series."""
    name_dfs = (
        df.select(
            F.lit(REPORT_TABLE_NAMES[name]) if name in REPORT_TABLE_NAMES else "series"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, name_dfs).toDF("table_name")
