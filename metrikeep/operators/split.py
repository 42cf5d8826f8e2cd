"""Split a DataFrame into the rows that a purge keeps and removes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Two DataFrames whose union is the input. Each is evaluated only if it is used."""

    kept: DataFrame
    removed: DataFrame


def remove_where(df: DataFrame, condition: Column) -> Split:
    """Split with SQL DELETE semantics: rows where `condition` is null are kept."""
    return Split(df.where(~condition | condition.isNull()), df.where(condition))


def remove_with_reason(df: DataFrame) -> Split:
    """Remove the rows with a non-null `reason`, and drop that column from the kept rows."""
    has_reason = F.col("reason").isNotNull()
    return Split(df.where(~has_reason).drop("reason"), df.where(has_reason))
