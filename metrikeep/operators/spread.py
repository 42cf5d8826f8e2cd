"""High-cardinality aggregation with roughly constant memory per task, regardless of input size.

By default, Spark's partial aggregation holds all of a task's input in a hash table while barely
reducing it. The rows are then shuffled to a fixed number of partitions, whose hash tables grow with
the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.skew import estimate_row_bytes
from metrikeep.operators.split import remove_where
from metrikeep.session import estimated_bytes, shuffle_partitions

# Target task size, as measured by `estimate_row_bytes`. Hash tables take about five times as much.
TASK_BYTES = 64 * 2**20
# Approximate ratio of in-memory size to Parquet size.
EXPANSION_FACTOR = 8
SAMPLE_FRACTION = 1 / 256


@dataclass(frozen=True)
class Partitioning:
    """A strategy for partitioning rows by `keys`. It never affects the result.

    If `keys` is empty, partitioning is left to Spark. If `n_tasks` is None, the session's shuffle
    partition count is sufficient. `heavy` holds the hashes of keys with too many rows for one task.
    """

    keys: Sequence[str] = ()
    n_tasks: int | None = None
    heavy: Sequence[int] = ()

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Partitioning:
        """Sample `rows` in one pass to choose a partitioning, unless known to fit in one task."""
        if estimated_bytes(rows) * EXPANSION_FACTOR <= TASK_BYTES:
            return cls()
        heavy_key = F.when(F.col("n_bytes") > TASK_BYTES, F.col("key"))
        n_bytes, heavy_hashes = (
            rows.sample(SAMPLE_FRACTION, seed=0)
            .groupBy(F.xxhash64(*keys).alias("key"))
            .agg((F.sum(estimate_row_bytes(rows)) / SAMPLE_FRACTION).alias("n_bytes"))
            .agg(F.sum("n_bytes"), F.collect_list(heavy_key))
            .first()
        )
        n_tasks = math.ceil((n_bytes or 0) / TASK_BYTES)
        return cls(
            keys,
            n_tasks if n_tasks > shuffle_partitions(rows.sparkSession) else None,
            heavy_hashes,
        )

    def group(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Partition `rows` and apply `aggregate`, whose grouping columns must include the keys."""
        if not self.keys:
            return aggregate(rows)
        repartition_args = [self.n_tasks, *self.keys] if self.n_tasks else self.keys
        if not self.heavy:
            return aggregate(rows.repartition(*repartition_args))
        # Heavily duplicated rows benefit from partial aggregation before the shuffle.
        regular, heavy = remove_where(
            rows, F.xxhash64(*self.keys).isin(sorted(self.heavy))
        )
        return aggregate(regular.repartition(*repartition_args)).union(aggregate(heavy))
