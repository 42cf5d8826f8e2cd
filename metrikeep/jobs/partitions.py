"""Maintenance of time-partitioned series: loading, merging, retention and hourly rollups."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import Period, local_date, partition_end
from metrikeep.operators.partitions import (
    PARTITION_KEY,
    PartitionScheme,
    apply_retention,
    with_partition_name,
)
from metrikeep.operators.purges import clean_bookkeeping
from metrikeep.operators.series import hourly_rollup
from metrikeep.session import is_plain_scan, logger
from metrikeep.sources.database import Database
from metrikeep.sources.layouts import apply_partition_layout
from metrikeep.sources.merging import insert_new, upsert
from metrikeep.sources.scratch import materialize
from metrikeep.sources.table import Partition, Table

SAMPLE_ORDER = ["itemid", "clock", "seq"]


def partition_samples(
    samples: DataFrame, target: Database, scheme: PartitionScheme = PartitionScheme()
) -> Table:
    """Overwrite the samples in `target`, partitioned by series and period and sorted by item."""
    keyed_samples = with_partition_name(
        apply_partition_layout(samples, PARTITION_KEY), scheme
    )
    return target.table("mon_samples").reorganize(
        keyed_samples, PARTITION_KEY, SAMPLE_ORDER
    )


def partitioned_samples(
    database: Database, scheme: PartitionScheme = PartitionScheme()
) -> Table:
    """Return the partitioned samples table, rewriting it first if its partition layout differs."""
    if not database.has("mon_samples"):
        return database.table("mon_samples", PARTITION_KEY, SAMPLE_ORDER)
    if database.table("mon_samples").partition_by != tuple(PARTITION_KEY):
        partition_samples(database.read("mon_samples"), database, scheme)
    return database.table("mon_samples")


def merge_samples(
    stored: Table, incoming: DataFrame, scheme: PartitionScheme = PartitionScheme()
) -> Table:
    """Insert incoming samples that are not already stored, including any late-arriving data.

    Only the matching partitions are scanned, and no existing files are rewritten.
    """
    # A column missing from an input file is read as nulls, which must not reach the table.
    has_null_key = reduce(or_, map(F.isnull, ["series", *SAMPLE_ORDER]))
    null_key_error = F.raise_error(
        "a delivered sample lacks its series, itemid, clock or seq"
    )
    validated = incoming.where(F.when(has_null_key, null_key_error).otherwise(True))
    keyed_samples = with_partition_name(validated, scheme)
    if stored.exists():
        keyed_samples = keyed_samples.unionByName(
            stored.read([]), allowMissingColumns=True
        )
    if not is_plain_scan(incoming):
        # The merge evaluates its input to size it, find its partitions and write it. Rescanning
        # files is fine, but materialize other plans so that joins and shuffles run only once.
        keyed_samples = materialize(keyed_samples, "delivery")
    return insert_new(stored, keyed_samples, ["seq"])


def drop_expired_partitions(
    stored: Table, scheme: PartitionScheme, now: int
) -> list[Partition]:
    """Drop partitions past their retention period without reading any rows."""
    expired = sorted(
        (series, name)
        for series, name in stored.partitions()
        if partition_end(name, scheme.zone)
        <= scheme.retention(series).cutoff(now, scheme.zone)
    )
    if expired:
        stored.drop(expired)
    return expired


def maintain_partitions(
    source: Database,
    target: Database,
    now: int,
    scheme: PartitionScheme = PartitionScheme(),
) -> list[Partition]:
    """Partition the samples, drop expired partitions, and clean up sessions and audit details.

    An in-place run does not rewrite samples that are already partitioned. Otherwise, only retained
    samples are written. Returns the dropped partitions.
    """
    samples_table = target.table("mon_samples")
    if target.is_same_as(source) and samples_table.partition_by == tuple(PARTITION_KEY):
        dropped = drop_expired_partitions(samples_table, scheme, now)
    else:
        retained, removed = apply_retention(source.read("mon_samples"), scheme, now)
        expired = with_partition_name(removed, scheme).select(*PARTITION_KEY).distinct()
        dropped = sorted(map(tuple, expired.collect()))
        partition_samples(retained, target, scheme)
    for series, name in dropped:
        logger.info("dropped partition %s of %s", name, series)
    cleaned = clean_bookkeeping(source.read("bookkeeping"), now, scheme.zone)
    target.table("bookkeeping").replace(cleaned)
    return dropped


def roll_up_hours(
    samples: DataFrame, target: Database, zone: str = codes.LOCAL_ZONE
) -> Table:
    """Upsert the hourly figures of `samples` into `hourly_trends`, partitioned by month.

    `samples` should hold whole hours, since each of its hours replaces the stored one.
    """
    month = Period.MONTH.first_day(local_date(F.col("hour_clock"), zone))
    rollups = hourly_rollup(samples).withColumn(
        "partition_name", Period.MONTH.partition_name(month)
    )
    merge_key = ["series", "itemid", "hour_clock"]
    return upsert(
        target.table("hourly_trends", PARTITION_KEY, sort_by=merge_key[1:]),
        rollups,
        merge_key,
    )
