"""Compact text history by removing consecutive duplicate values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.samples import is_data_item
from metrikeep.functions.text import map_lookup
from metrikeep.operators.copies import repeat_rows
from metrikeep.operators.series import join_by_series
from metrikeep.operators.skew import SkewSampler, make_skew_sampler, split_by_match
from metrikeep.operators.split import Split, remove_with_reason
from metrikeep.operators.timeline import COPIES, Lead, Timeline
from metrikeep.sources.scratch import materialize

COMPACTED_SERIES = ("history_text", "history_str")
SAMPLE_ORDER = ["clock", "seq"]
UNCHANGED = "unchanged"

# Legacy SQL cleanups use this sentinel for "unchanged", so they also delete real samples with it.
LEGACY_PLACEHOLDER = "zero"


def eligible_items(items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return (series, itemid) for the text and string items on monitored or paused hosts."""
    series_by_type = {codes.SERIES_VALUE_TYPES[name]: name for name in COMPACTED_SERIES}
    eligible_hosts = hosts.where(
        F.col("status").isin(codes.HOST_MONITORED, codes.HOST_PAUSED)
    )
    return (
        items.where(is_data_item() & F.col("value_type").isin(*series_by_type))
        .join(eligible_hosts, "hostid", "left_semi")
        .select(
            map_lookup(series_by_type, F.col("value_type")).alias("series"), "itemid"
        )
    )


def build_cleanup_policies(
    items: DataFrame, hosts: DataFrame, purged: DataFrame | None = None
) -> DataFrame:
    """Build (series, itemid, reason) policies, with the reason `unchanged` for eligible items.

    Policies in `purged`, which remove all of an item's samples, take precedence.
    """
    compaction_policies = eligible_items(items, hosts).withColumn(
        "reason", F.lit(UNCHANGED)
    )
    if purged is None:
        return compaction_policies
    return compaction_policies.join(purged, codes.SERIES_KEY, "left_anti").unionByName(
        purged
    )


class CleanupResult(NamedTuple):
    """All samples, each with a removal `reason` (null if kept) and a row count in `copies`.

    `thinned` holds the samples that went through compaction. It needs a sort, so is worth caching.
    """

    thinned: DataFrame
    others: DataFrame

    @classmethod
    def of(cls, samples: DataFrame, policies: DataFrame) -> CleanupResult:
        """Apply all policies from `build_cleanup_policies` in one join, sampling for skew once."""
        eligible, others, probes = _split_for_compaction(samples, policies)
        is_unchanged = F.col("next").isNotNull() & F.equal_null(
            "next.value_text", "value_text"
        )
        n_kept = (~is_unchanged).cast("bigint")
        outcomes = F.stack(
            F.lit(2), F.lit(UNCHANGED), F.col(COPIES) - n_kept, F.lit(None), n_kept
        )
        compacted = (
            _with_next_value(eligible, probes)
            .select(*samples.columns, outcomes.alias("reason", COPIES))
            .where(F.col(COPIES) > 0)
        )
        return cls(compacted, others.withColumn(COPIES, F.lit(1)))

    def rows(self) -> DataFrame:
        return self.others.unionByName(self.thinned)

    def kept(self) -> DataFrame:
        return remove_with_reason(self.rows()).kept.drop(COPIES)

    def removed(self) -> DataFrame:
        return remove_with_reason(self.rows()).removed


def discard_unchanged(samples: DataFrame, items: DataFrame, hosts: DataFrame) -> Split:
    """Keep only the last sample of each run of equal values: A A B B A keeps rows 2, 4 and 5.

    The comparison is null-safe. An item's latest sample is always kept, as are all samples of
    ineligible items.
    """
    result = CleanupResult.of(samples, build_cleanup_policies(items, hosts))
    removed = repeat_rows(result.removed(), F.col(COPIES)).select(*samples.columns)
    return Split(result.kept(), removed)


def discard_unchanged_legacy(
    samples: DataFrame, items: DataFrame, hosts: DataFrame
) -> Split:
    """Reproduce the legacy SQL cleanups, for comparison with databases they have run on.

    They lose data in three ways: nulls and the text `zero` are both removed when followed by any
    non-null value, and whole seconds are deleted, which can remove even an item's latest sample.
    """
    eligible, others, probes = _split_for_compaction(
        samples, build_cleanup_policies(items, hosts)
    )
    value = F.col("value_text")
    next_value = F.col("next.value_text")
    looks_unchanged = (
        value.isNull() | (value == LEGACY_PLACEHOLDER) | (value == next_value)
    )
    is_non_null_duplicate = (F.col(COPIES) > 1) & value.isNotNull()
    marked = _with_next_value(eligible, probes).where(
        (next_value.isNotNull() & looks_unchanged) | is_non_null_duplicate
    )
    join_keys = [*codes.SERIES_KEY, "clock"]
    marked_seconds = materialize(marked.select(*join_keys).distinct(), "marked-seconds")
    removed, kept = split_by_match(eligible, marked_seconds, join_keys, probes)
    return Split(others.drop("reason").unionByName(kept), removed)


def _split_for_compaction(
    samples: DataFrame, policies: DataFrame
) -> tuple[DataFrame, DataFrame, SkewSampler]:
    """Return the samples to compact, the rest with their `reason`, and a sampler for the former."""
    probes = make_skew_sampler(samples.select(*codes.SERIES_KEY, *SAMPLE_ORDER))
    with_reason = join_by_series(samples, policies, probes)
    is_eligible = F.col("reason").eqNullSafe(UNCHANGED)
    # The series filter is logically redundant, but it is pushed down to the scan.
    is_text = F.col("series").isin(*COMPACTED_SERIES)
    eligible = with_reason.where(is_text & is_eligible).drop("reason")
    return eligible, with_reason.where(~is_eligible), lambda: probes().where(is_text)


def _with_next_value(df: DataFrame, probes: SkewSampler) -> DataFrame:
    timeline = Timeline.of(
        df, codes.SERIES_KEY, SAMPLE_ORDER, fold_copies=True, probes=probes
    )
    return timeline.measure(next=Lead("value_text")).rows()
