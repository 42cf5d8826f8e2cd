"""Half-open time intervals [`start`, `end`) and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metrikeep.operators.timeline import PrecedingMax, Timeline

# Sentinel `end` value for an open-ended interval.
OPEN_END = 2**62

WINDOWS_PER_BLOCK = 24


def trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping intervals that cover the same time per key as `intervals`.

    Each interval is trimmed to start no earlier than the latest end of the preceding intervals.
    """
    non_empty = intervals.where(F.col("start") < F.col("end")).select(
        *keys, "start", "end"
    )
    return (
        Timeline.of(non_empty, keys, ["start", "end"], fold_copies=True)
        .measure(covered_until=PrecedingMax(F.col("end")))
        .rows()
        .select(*keys, F.greatest("start", "covered_until").alias("start"), "end")
        .where(F.col("start") < F.col("end"))
    )


def overlap(start: Column, end: Column) -> Column:
    """Return the overlap in seconds between a row's interval and [`start`, `end`)."""
    return F.greatest(F.least("end", end) - F.greatest("start", start), F.lit(0))


class TrailingWindow:
    """Rolling aggregates over the last `width` seconds, up to and including each row's `clock`.

    The input must be pre-aggregated to one row per key and second. Time is bucketed into blocks,
    which bounds the size of every window partition regardless of skew. Rows near the end of a
    block are replicated into the next one, so that each block contains its full lookback period.
    """

    def __init__(self, keys: Sequence[str], width: int):
        self._width = width
        self._block_length = width * WINDOWS_PER_BLOCK
        self._block = Window.partitionBy(*keys, "_block").orderBy("clock")

    def sum(self, value_col: str) -> Column:
        # Subtracting two cumulative sums is O(1) per row; a sliding frame would re-sum the window.
        expired_sum = F.sum(value_col).over(self._up_to(-self._width))
        return F.sum(value_col).over(self._up_to(0)) - F.coalesce(expired_sum, F.lit(0))

    def latest(self, value_col: str) -> Column:
        """Return a struct of `clock` and `value_col` for the window's latest non-null value."""
        non_null = F.when(F.col(value_col).isNotNull(), F.struct("clock", value_col))
        last = F.last(non_null, ignorenulls=True).over(self._up_to(0))
        return F.when(last["clock"] > F.col("clock") - self._width, last)

    def over(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add `aggregates`, built with `sum` and `latest`, to the per-second rows of `df`."""
        source_block = F.floor(F.col("clock") / self._block_length)
        last_block = F.floor((F.col("clock") + self._width - 1) / self._block_length)
        return (
            df.withColumn("_block", F.explode(F.sequence(source_block, last_block)))
            .withColumns(aggregates)
            .where(F.col("_block") == source_block)
            .drop("_block")
        )

    def _up_to(self, offset: int) -> WindowSpec:
        return self._block.rangeBetween(Window.unboundedPreceding, offset)
