"""Counting, restoring and comparing repeated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.session import shuffle_partitions

ROWS_PER_CHUNK = 100_000


def repeat_rows(rows: DataFrame, times: Column, may_be_heavy: bool = True) -> DataFrame:
    """Each row `times` times, possibly none. Many repeats of one row are shared among tasks.

    That takes a shuffle. Without `may_be_heavy`, rows are repeated in the task that has them.
    """
    first_of_chunks = F.sequence(F.lit(0), F.col("_times") - 1, F.lit(ROWS_PER_CHUNK))
    in_chunk = F.least(F.col("_times") - F.col("_first"), F.lit(ROWS_PER_CHUNK))
    chunks = (
        rows.withColumn("_times", times)
        .where(F.col("_times") > 0)
        .withColumn("_first", F.explode(first_of_chunks))
    )
    if may_be_heavy:
        # Stated outright, or the few chunk rows would be gathered into one task before they grow.
        n_tasks = shuffle_partitions(rows.sparkSession)
        chunks = chunks.repartition(n_tasks, "_first", *rows.columns)
    repeated = chunks.withColumn("_repeat", F.explode(F.sequence(F.lit(1), in_chunk)))
    return repeated.select(*rows.columns)


def count_by(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """For every value of `keys`, how many rows each of `tables` has, in a column named after it.

    With all columns as keys, this compares the tables row by row.
    """
    tagged = (
        rows.select(*keys, F.lit(name).alias("_table")) for name, rows in tables.items()
    )
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for each of `tables`, empty ones included."""
    counts = (
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, counts)
