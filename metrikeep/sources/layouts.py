"""Partition layouts applied to large input tables when a job first updates them in place.

Subsequent updates rewrite only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes

# Whole weeks since the Unix epoch, independent of time zone and retention settings.
WEEK_NUMBER = "week_number"

PARTITION_COLUMNS = {
    "mon_events": (WEEK_NUMBER,),
    "mon_samples": ("series", WEEK_NUMBER),
    "fleet_rows": ("server", "db", "tbl"),
}


def apply_partition_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Ensure `df` has the week number column if `partition_by` includes it; otherwise drop it."""
    if WEEK_NUMBER not in partition_by:
        return df.drop(WEEK_NUMBER)
    if WEEK_NUMBER in df.columns:
        return df
    week_number = F.floor(F.col("clock") / (7 * codes.DAY)).cast("string")
    return df.withColumn(WEEK_NUMBER, F.coalesce(week_number, F.lit("")))
