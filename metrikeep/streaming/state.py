"""Per-key streaming state, hash-bucketed so that a batch rewrites only the affected buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.sources.database import Database
from metrikeep.sources.merging import get_affected_partitions
from metrikeep.sources.table import ProgressMarker

# Part of the storage layout: changing this would map existing keys to the wrong buckets.
N_BUCKETS = 64


class BatchState:
    """The buckets of state table `name` that hold the `key` values in `batch_df`."""

    def __init__(self, database: Database, name: str, key: str, batch_df: DataFrame):
        self._table = database.table(name, ["bucket"])
        self._bucket = F.pmod(F.xxhash64(key), F.lit(N_BUCKETS)).cast("string")
        self._touched = get_affected_partitions(
            self._table, batch_df.withColumn("bucket", self._bucket)
        )

    def read(self) -> DataFrame | None:
        """Return the rows in the affected buckets, or None before the first batch is committed."""
        return (
            self._table.read(self._touched).drop("bucket")
            if self._table.exists()
            else None
        )

    def replace(self, df: DataFrame, mark: ProgressMarker) -> None:
        self._table.replace(df.withColumn("bucket", self._bucket), self._touched, mark)
