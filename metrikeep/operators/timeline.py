"""Skew-aware window functions.

A standard window sends all rows of a key to one task, and a single item, trigger or address may
account for a third of a table. A `Timeline` splits such a heavy key into consecutive slices,
evaluates the window within each slice, and then corrects the results using a summary with one row
per slice. Other keys are not split, and without a heavy key the plan is a standard window.

The split points only affect load balancing, never the result.

    timeline = Timeline.of(samples, keys=["itemid"], order=["clock", "seq"])
    timeline.measure(before=Lag("clock"), rank=RunningSum(F.lit(1))).rows()
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from metrikeep.operators.skew import SkewSampler, find_split_points, heavy_key_prefilter

COPIES = "copies"

_SLICE = "_slice"


class WindowFunction(ABC):
    """A window function that can be evaluated per slice and then merged across slices."""

    counts_rows = False

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that the other slices need."""

    @abstractmethod
    def carry(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the other slices' summaries."""

    def combine(self, partial: Column, carry: Column) -> Column:
        """Compute the final result over the whole key. `carry` is null for an unsplit key."""
        return F.coalesce(partial, carry)


class Lag(WindowFunction):
    """A struct of `columns` from the previous row; null on a key's first row."""

    def __init__(self, *columns: str):
        self.value = F.struct(*columns)

    def within(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.lag(summary).over(window)


class Lead(WindowFunction):
    """A struct of `columns` from the next row; null on a key's last row."""

    def __init__(self, *columns: str):
        self.value = F.struct(*columns)

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.lead(summary).over(window)


class PrecedingMax(WindowFunction):
    """The maximum non-null `value` over the preceding rows, excluding the current row."""

    def __init__(self, value: Column):
        self.value = value

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_rows_before(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.max(summary).over(_rows_before(window))

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.greatest(partial, carry)


class RunningSum(WindowFunction):
    """The cumulative sum of a non-null `value`, including the current row."""

    counts_rows = True

    def __init__(self, value: Column):
        self.value = value

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(_rows_before(window))

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


class Total(WindowFunction):
    """The sum of a non-null `value` over all rows of the key."""

    counts_rows = True

    def __init__(self, value: Column):
        self.value = value

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_all_rows(window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(_all_rows(window))

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(carry, partial)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`; none of these columns may be null."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...]
    # The pre-shuffle rows, which the first `measure` call can summarise without shuffling them.
    unfolded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fold_copies: bool = False,
        probes: SkewSampler | None = None,
    ) -> Timeline:
        """Detect heavy keys, using `probes` or else a pass over `df`, and split them into slices.

        Rows with equal `keys` and `order` values must be exact duplicates. With `fold_copies`
        they are deduplicated, and their row count is stored in the `copies` column.
        """
        split_points = tuple(find_split_points(df, keys, order, probes))
        timeline = cls(
            _with_slice_id(df, [*keys, *order], split_points),
            tuple(keys),
            tuple(order),
            split_points,
        )
        prepared = (
            timeline._with_copies_folded()
            if fold_copies
            else timeline._spread(timeline.sliced)
        )
        return replace(timeline, sliced=prepared, unfolded=timeline.sliced)

    def measure(self, **functions: WindowFunction) -> Timeline:
        """Add one column per window function. Subsequent calls reuse the same shuffle."""
        partials = {name: func.within(self._window) for name, func in functions.items()}
        windowed = self.sliced.withColumns(partials)
        if self.cuts:
            corrected = {
                name: func.combine(F.col(name), F.col("_carry")[name])
                for name, func in functions.items()
            }
            windowed = windowed.join(self._carries(functions), self._groups, "left")
            windowed = windowed.withColumns(corrected).drop("_carry")
        return replace(self, sliced=windowed, unfolded=None)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows, both for the result and for subsequent window functions."""
        return replace(self, sliced=self.sliced.where(condition), unfolded=None)

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, _SLICE] if self.cuts else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(*self.order)

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        is_duplicate_sensitive = any(func.counts_rows for func in functions.values())
        df = (
            self.sliced
            if is_duplicate_sensitive or self.unfolded is None
            else self.unfolded
        )
        sort_key = F.struct(*self.order)
        summaries = (
            df.where(heavy_key_prefilter(self.keys, self.cuts))
            .groupBy(_SLICE, *self.keys)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carries = [
            func.carry(F.col(name), window).alias(name)
            for name, func in functions.items()
        ]
        return summaries.select(*self._groups, F.struct(*carries).alias("_carry"))

    def _spread(self, df: DataFrame) -> DataFrame:
        # Repartition explicitly: input partitioned by key alone already satisfies the window's
        # required distribution, which would leave all slices of a key in one task.
        return df.repartition(*self._groups) if self.cuts else df

    def _with_copies_folded(self) -> DataFrame:
        if len(set(self.cuts)) < len(self.cuts):
            # Repeated split points mean that a row has more duplicates than fit in a slice. No
            # split point can separate them, so count them before the shuffle.
            counted = self.sliced.groupBy(*self.sliced.columns).agg(
                F.count("*").alias(COPIES)
            )
            return self._spread(counted)
        matches_prev = (
            F.lag(name).over(self._window).eqNullSafe(F.col(name))
            for name in self.order
        )
        counted = self._spread(self.sliced).withColumns(
            {
                COPIES: F.count("*").over(self._window.rangeBetween(0, 0)),
                "_is_repeat": reduce(and_, matches_prev),
            }
        )
        return counted.where(~F.col("_is_repeat")).drop("_is_repeat")


def _with_slice_id(
    df: DataFrame, columns: Sequence[str], split_points: Sequence[tuple]
) -> DataFrame:
    """Add a slice ID, which is the number of split points at or before each row.

    The ID is computed by a binary search in generated code.
    """
    if not split_points:
        return df
    points_json = json.dumps(
        [dict(zip(columns, point, strict=True)) for point in split_points]
    )
    points_array = F.from_json(
        F.lit(points_json), ArrayType(df.select(*columns).schema)
    )
    slice_id = F.lit(0)
    for bit in reversed(range(len(split_points).bit_length())):
        candidate = slice_id + (1 << bit)
        is_lower_bound = F.try_element_at(points_array, candidate) <= F.struct(*columns)
        df = df.withColumn(
            _SLICE, F.when(is_lower_bound, candidate).otherwise(slice_id)
        )
        slice_id = F.col(_SLICE)
    # Use a generator as an optimization barrier. The optimizer otherwise traces join keys back to
    # their source expression, which would triple in size with each iteration above.
    return df.withColumn(_SLICE, F.explode(F.array(slice_id)))


def _rows_before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
