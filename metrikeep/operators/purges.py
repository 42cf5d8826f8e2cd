"""Purge orphaned rows and rows that should not be retained under their item's settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import subtract_months
from metrikeep.functions.samples import is_data_item
from metrikeep.functions.text import map_lookup
from metrikeep.operators.series import join_by_series
from metrikeep.operators.skew import join_lookup, split_by_match
from metrikeep.operators.split import Split, remove_where, remove_with_reason

ORPHAN_ITEM = "orphan_item"
ORPHAN_TRIGGER = "orphan_trigger"
PARENT_IDS = {ORPHAN_ITEM: "itemid", ORPHAN_TRIGGER: "triggerid"}
ALL_TRIGGER_SOURCES = (codes.SOURCE_TRIGGER, codes.SOURCE_INTERNAL)


def orphan_kind(trigger_sources: Sequence[int] = ALL_TRIGGER_SOURCES) -> Column:
    """Return the orphan kind to use if an event's parent is missing, or null if never purged."""
    source = F.col("source")
    object_type = F.col("object")
    is_item_event = (source == codes.SOURCE_INTERNAL) & (
        object_type == codes.OBJECT_ITEM
    )
    is_trigger_event = source.isin(*trigger_sources) & (
        object_type == codes.OBJECT_TRIGGER
    )
    return F.when(is_item_event, ORPHAN_ITEM).when(is_trigger_event, ORPHAN_TRIGGER)


def mark_orphans(
    df: DataFrame,
    kind: Column,
    parent_id: Column,
    parents: Mapping[str, DataFrame],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `reason`: the row's `kind` if its `parent_id` is not in `parents[kind]`, otherwise null.

    Item and trigger ids overlap, so the join key includes the kind. It also includes the `scope`
    columns, for ids that are only unique within one database. Parents must be unique. Rows with a
    null id, or whose kind has no entry in `parents`, are never marked as orphans.
    """
    parent_keys = reduce(
        DataFrame.union,
        (
            parent_df.select(
                *scope, F.lit(kind_name), PARENT_IDS[kind_name], F.lit(True)
            )
            for kind_name, parent_df in parents.items()
        ),
    ).toDF(*scope, "_kind", "_id", "_known")
    is_orphan = (
        F.col("_kind").isin(*parents)
        & F.col("_id").isNotNull()
        & F.col("_known").isNull()
    )
    return (
        df.withColumns({"_kind": kind, "_id": parent_id})
        .transform(join_lookup, parent_keys, [*scope, "_kind", "_id"], "left")
        .select(*df.columns, F.when(is_orphan, F.col("_kind")).alias("reason"))
    )


def mark_orphan_events(
    events: DataFrame,
    items: DataFrame,
    triggers: DataFrame,
    trigger_sources: Sequence[int] = ALL_TRIGGER_SOURCES,
) -> DataFrame:
    """Add `reason` to the events whose item or trigger no longer exists."""
    parents = {ORPHAN_ITEM: items, ORPHAN_TRIGGER: triggers}
    return mark_orphans(
        events, orphan_kind(trigger_sources), F.col("objectid"), parents
    )


def purge_orphan_events(
    events: DataFrame,
    items: DataFrame,
    triggers: DataFrame,
    trigger_sources: Sequence[int] = ALL_TRIGGER_SOURCES,
) -> Split:
    """Remove events whose item or trigger no longer exists; `reason` records which is missing."""
    return remove_with_reason(
        mark_orphan_events(events, items, triggers, trigger_sources)
    )


def purge_item_events(events: DataFrame, items: DataFrame) -> Split:
    """Remove only the events whose item no longer exists."""
    marked_events = mark_orphans(
        events, orphan_kind(), F.col("objectid"), {ORPHAN_ITEM: items}
    )
    return remove_with_reason(marked_events)


def purge_orphan_samples(samples: DataFrame, items: DataFrame) -> Split:
    """Remove the samples of items that no longer exist."""
    return Split(*split_by_match(samples, items, ["itemid"]))


def unretained_series(items: DataFrame) -> DataFrame:
    """Return (series, itemid, reason) for the trends and text history that should not be stored.

    The reason is `not_kept` if the item's retention setting is exactly `0`, and otherwise
    `disabled` if the item is disabled.
    """
    series_by_type = {
        codes.SERIES_VALUE_TYPES[name]: name for name in codes.TEXT_AND_TREND_SERIES
    }
    series = map_lookup(series_by_type, F.col("value_type"))
    retention = F.when(series.isin(*codes.TREND_SERIES), F.col("trends")).otherwise(
        F.col("history")
    )
    is_disabled = F.col("status") == codes.ITEM_DISABLED
    reason = F.when(retention == "0", "not_kept").when(is_disabled, "disabled")
    return (
        items.where(is_data_item())
        .select(series.alias("series"), "itemid", reason.alias("reason"))
        .dropna()
    )


def purge_unkept_samples(samples: DataFrame, items: DataFrame) -> Split:
    """Remove the samples matching `unretained_series`. Raw numeric history is never purged."""
    kept, removed = remove_with_reason(
        join_by_series(samples, unretained_series(items))
    )
    # The series filter is logically redundant, but it is pushed down to the scan.
    return Split(
        kept, removed.where(F.col("series").isin(*codes.TEXT_AND_TREND_SERIES))
    )


def expire_sessions(
    bookkeeping: DataFrame, now: int, zone: str = codes.LOCAL_ZONE
) -> Split:
    """Split the login sessions, removing those inactive for more than a calendar month."""
    sessions = bookkeeping.where(F.col("tbl") == "sessions")
    return remove_where(sessions, F.col("lastaccess") < subtract_months(now, 1, zone))


def purge_orphan_audit_details(bookkeeping: DataFrame) -> Split:
    """Split the audit details, removing those whose `auditid` is null or has no audit entry."""
    audit_details = bookkeeping.where(F.col("tbl") == "auditlog_details")
    audit_entries = bookkeeping.where(F.col("tbl") == "auditlog")
    return Split(*split_by_match(audit_details, audit_entries, ["auditid"]))


def clean_bookkeeping(
    bookkeeping: DataFrame, now: int, zone: str = codes.LOCAL_ZONE
) -> DataFrame:
    """Return the bookkeeping table without expired sessions and orphaned audit details."""
    return (
        bookkeeping.where(~F.col("tbl").isin("sessions", "auditlog_details"))
        .unionByName(expire_sessions(bookkeeping, now, zone).kept)
        .unionByName(purge_orphan_audit_details(bookkeeping).kept)
    )
