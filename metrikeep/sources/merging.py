"""Idempotent inserts, updates and deletes on a stored table.

A key must always map to the same partition, so that only the partitions receiving rows
need to be read.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.spread import Partitioning
from metrikeep.session import cached, create_small_dataframe
from metrikeep.sources.table import ProgressMarker, Partition, Table


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> Table:
    """Insert the rows of `df`, replacing existing rows that match on `keys`."""
    if not table.exists():
        return table.append(df)
    with cached(df):
        affected_partitions = get_affected_partitions(table, df)
        unchanged_df = table.read(affected_partitions).join(df, list(keys), "left_anti")
        return table.replace(df.unionByName(unchanged_df), affected_partitions)


def insert_new(table: Table, df: DataFrame, keys: Sequence[str]) -> Table:
    """Append the rows of `df` whose `keys` are not already in the table."""
    return table.append(get_new_rows(table, df, keys))


def overwrite_partitions(
    table: Table,
    df: DataFrame,
    partitions: Collection[Partition],
    marker: ProgressMarker | None = None,
) -> Table:
    """Overwrite `partitions` from `df`, which must match the table in all other partitions."""
    if not partitions:
        # A no-op request must still be marked as processed.
        return table.append(df.limit(0), marker) if marker else table
    if not table.partition_by:
        return table.replace(df, mark=marker)
    for index, name in enumerate(table.partition_by):
        # Unlike the join below, this filter enables partition pruning.
        df = df.where(
            F.col(name).isin(sorted({partition[index] for partition in partitions}))
        )
    partitions_df = create_small_dataframe(
        table.spark, partitions, df.select(*table.partition_by).schema.toDDL()
    )
    affected_df = df.join(partitions_df, list(table.partition_by), "left_semi").select(
        *df.columns
    )
    return table.replace(affected_df, partitions, marker)


def get_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of `df` whose `keys` are not in the table.

    The first key should increase with ingestion order. Its range is pushed down to the table scan,
    so that Parquet statistics can skip nearly all existing data.
    """
    distinct_df = Partitioning.of(df, keys).group(
        df, lambda input_df: input_df.distinct()
    )
    if not table.exists():
        return distinct_df
    key_ranges = (
        df.groupBy(*table.partition_by)
        .agg(F.min(keys[0]).alias("low"), F.max(keys[0]).alias("high"))
        .dropna(subset="low")
        .collect()
    )
    min_key = min((row.low for row in key_ranges), default=None)
    max_key = max((row.high for row in key_ranges), default=None)
    existing_df = table.read({tuple(row)[:-2] for row in key_ranges})
    in_range_df = existing_df.where(
        F.col(keys[0]).between(F.lit(min_key), F.lit(max_key))
    )
    return distinct_df.join(in_range_df, list(keys), "left_anti").select(*df.columns)


def get_affected_partitions(table: Table, df: DataFrame) -> set[Partition]:
    """Return the partitions that `df` maps to, or an empty set if the table is empty."""
    if not (table.partition_by and table.partitions()):
        return table.partitions()
    return {tuple(row) for row in df.select(*table.partition_by).distinct().collect()}
