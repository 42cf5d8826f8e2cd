"""Calendar-based partitioning and retention policies for the series."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import (
    Period,
    local_date,
    local_midnight,
    local_time,
    start_of_day,
)
from metrikeep.operators.split import Split
from metrikeep.operators.timeline import COPIES, PrecedingMax, Timeline

PARTITION_KEY = ["series", "partition_name"]

# Stop waiting for late-arriving rows once a partition has been closed for this long.
COLD_AFTER = 10 * codes.DAY


@dataclass(frozen=True)
class Retention:
    """Policy that partitions by `period` and retains the current and `keep` previous partitions."""

    period: Period
    keep: int

    def cutoff(self, now: int, zone: str) -> int:
        """Return the start of the oldest retained partition, in epoch seconds."""
        return start_of_day(
            self.period.shift(local_time(now, zone).date(), -self.keep), zone
        )


@dataclass(frozen=True)
class PartitionScheme:
    """Retention policies per series, resolved by longest prefix match against `by_prefix`."""

    default: Retention = Retention(Period.DAY, 90)
    by_prefix: Mapping[str, Retention] = field(
        default_factory=lambda: {"trends": Retention(Period.MONTH, 12)}
    )
    zone: str = codes.LOCAL_ZONE

    def retention(self, series: str) -> Retention:
        matches = [prefix for prefix in self.by_prefix if series.startswith(prefix)]
        return self.by_prefix[max(matches, key=len)] if matches else self.default

    def cases(self) -> Iterator[tuple[Column, Retention]]:
        """Yield each retention policy with a simple predicate matching the series it applies to."""
        series = F.col("series")
        for prefix, policy in {"": self.default, **self.by_prefix}.items():
            longer_prefixes = (
                key
                for key in self.by_prefix
                if key != prefix and key.startswith(prefix)
            )
            exclusions = [~series.startswith(key) for key in longer_prefixes]
            matches_series = reduce(and_, exclusions, series.startswith(prefix))
            yield (
                matches_series if prefix else matches_series | series.isNull()
            ), policy

    def first_day(self, clock: Column) -> Column:
        """Return the local start date of the partition containing `clock` for the row's series."""
        day = local_date(clock, self.zone)
        return self._by_series(lambda policy: policy.period.first_day(day))

    def name(self, first_day: Column) -> Column:
        return self._by_series(lambda policy: policy.period.partition_name(first_day))

    def lower_bound(self, first_day: Column) -> Column:
        return local_midnight(first_day, self.zone)

    def upper_bound(self, first_day: Column) -> Column:
        return self.lower_bound(
            self._by_series(lambda policy: policy.period.next_first_day(first_day))
        )

    def cutoff(self, now: int) -> Column:
        return self._by_series(lambda policy: F.lit(policy.cutoff(now, self.zone)))

    def _by_series(self, build_expr: Callable[[Retention], Column]) -> Column:
        expr = build_expr(self.default)
        for prefix in sorted(self.by_prefix, key=len):
            matches_series = F.col("series").startswith(prefix)
            expr = F.when(matches_series, build_expr(self.by_prefix[prefix])).otherwise(
                expr
            )
        return expr


def with_partition_name(samples: DataFrame, scheme: PartitionScheme) -> DataFrame:
    return samples.withColumn(
        "partition_name", scheme.name(scheme.first_day(F.col("clock")))
    )


def apply_retention(samples: DataFrame, scheme: PartitionScheme, now: int) -> Split:
    """Remove samples in expired periods. Both sides of the split push down to a Parquet scan."""
    clock = F.col("clock")
    is_partitioned = "partition_name" in samples.columns
    keep_filters = [] if is_partitioned else [clock.isNull()]
    remove_filters = []
    for matches_series, policy in scheme.cases():
        cutoff = policy.cutoff(now, scheme.zone)
        is_retained = clock >= cutoff
        if is_partitioned:
            # This pruning bound is safe regardless of the period and time zone used to partition.
            pruning_bound = local_time(cutoff - 9 * codes.DAY, scheme.zone)
            is_retained &= F.col("partition_name") >= f"p{pruning_bound:%Y_%m}"
        keep_filters.append(matches_series & is_retained)
        remove_filters.append(matches_series & (clock < cutoff))
    return Split(
        samples.where(reduce(or_, keep_filters)),
        samples.where(reduce(or_, remove_filters)),
    )


def partition_stats(
    samples: DataFrame, scheme: PartitionScheme, now: int, cold_after: int = COLD_AFTER
) -> DataFrame:
    """Count the samples in each partition and flag whether it is `expired` or `cold`."""
    upper_bound = scheme.upper_bound(F.col("first_day"))
    return (
        samples.groupBy("series", scheme.first_day(F.col("clock")).alias("first_day"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "series",
            scheme.name(F.col("first_day")).alias("partition_name"),
            upper_bound.alias("upper_bound"),
            "n_rows",
            (upper_bound <= scheme.cutoff(now)).alias("expired"),
            (upper_bound < now - cold_after).alias("cold"),
        )
    )


def partition_contents(stored_samples: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return the bounds, row count, item count and clock range of each stored partition."""
    first_day = scheme.first_day(F.col("first_clock"))
    return (
        stored_samples.groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("itemid").alias("n_items"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
        )
        .withColumn("lower_bound", scheme.lower_bound(first_day))
        .withColumn("upper_bound", scheme.upper_bound(first_day))
    )


def with_lateness(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add their number of `copies` and `late_by`.

    `late_by` is the number of seconds a sample's clock lags behind the latest clock previously
    delivered for its item.
    """
    return (
        Timeline.of(samples, codes.SERIES_KEY, ["seq"], fold_copies=True)
        .measure(newest=PrecedingMax(F.col("clock")))
        .rows()
        .withColumn("late_by", F.greatest(F.col("newest") - F.col("clock"), F.lit(0)))
        .select(*samples.columns, COPIES, "late_by")
    )


def lateness_by_series(samples: DataFrame, cold_after: int = COLD_AFTER) -> DataFrame:
    """Count the samples per series arriving over an hour, a day and `cold_after` seconds late."""
    thresholds = {
        "n_hour_late": codes.HOUR,
        "n_day_late": codes.DAY,
        "n_past_cold": cold_after,
    }
    return (
        with_lateness(samples.select(*codes.SERIES_KEY, "clock", "seq"))
        .groupBy("series")
        .agg(
            F.count("*").alias("n_samples"),
            *(
                F.count_if(F.col("late_by") > limit).alias(name)
                for name, limit in thresholds.items()
            ),
            F.max("late_by").alias("max_late_s"),
        )
    )
