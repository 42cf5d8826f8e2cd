"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.timeline import COPIES, RunningSum, Timeline, Total


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median (`output_col`) and count (`n`) of non-null `value_col` values per key.

    Spark's built-in `median` holds a group's values in the memory of one task. Here the values are
    ranked by a distributed sort, and only the middle one or two reach the aggregation.
    """
    values = df.select(*keys, value_col).where(F.col(value_col).isNotNull())
    ranked = (
        Timeline.of(values, keys, [value_col], fold_copies=True)
        .measure(n_up_to=RunningSum(F.col(COPIES)), n_all=Total(F.col(COPIES)))
        .rows()
    )
    n_below = F.col("n_up_to") - F.col(COPIES)
    middle_rows = ranked.where(
        F.col("n_all").between(2 * n_below, 2 * F.col("n_up_to"))
    )
    median = F.min(value_col) / 2 + F.max(value_col) / 2
    return middle_rows.groupBy(*keys).agg(
        median.alias(output_col), F.max("n_all").alias("n")
    )
