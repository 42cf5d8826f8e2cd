"""Skew-aware joins and detection of heavy keys, which have too many rows for one task.

Adaptive query execution (AQE) splits a skewed join only if no downstream operator relies on its
partitioning. A join of samples to items is nearly always followed by per-item work, so the largest
item ends up in a single task. AQE also cannot avoid shuffling the large side when the other side
turns out to be small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from metrikeep.session import broadcast_threshold, estimated_bytes, shuffle_partitions

# A table is modelled as equal-sized slices. A key that spans more than one slice is heavy.
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 5_000
MAX_SLICES = 16_384
PROBES_PER_SLICE = 16

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16

# Returns a random sample of at most `MAX_SLICES * PROBES_PER_SLICE` rows of a table. The sample
# only affects partitioning, never the result.
SkewSampler = Callable[[], DataFrame]


def make_skew_sampler(rows: DataFrame) -> SkewSampler:
    """Create a cached sampler that several steps can share. It scans `rows` once, on first use."""
    return cache(
        lambda: rows.sparkSession.createDataFrame(_sample_rows(rows).toArrow())
    )


def find_split_points(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    probes: SkewSampler | None = None,
) -> list[tuple]:
    """Return sorted (keys, order) tuples that split each heavy key into slices of similar size."""
    sampled = probes() if probes else _sample_rows(rows.select(*keys, *order))
    return _heavy_key_split_points(
        map(tuple, sampled.select(*keys, *order).dropna().collect()), len(keys)
    )


def heavy_key_prefilter(keys: Sequence[str], split_points: Collection[tuple]) -> Column:
    """Build a filter that matches the keys in `split_points`, with possible false positives.

    It uses one predicate per column so that it can be pushed down to a Parquet scan.
    """
    predicates = (
        F.col(key).isin(sorted({p[i] for p in split_points}))
        for i, key in enumerate(keys)
    )
    return reduce(and_, predicates)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    probes: SkewSampler | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join a large fact table to a `lookup` with few rows per key.

    `how` may be inner or any left join. A small lookup is broadcast. Otherwise the join is salted
    as in `salted_join`, using `n_tasks` partitions if given.
    """
    keys = _as_list(keys)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys)
    return _make_lookup_joiner(facts, lookup, keys, probes, n_tasks)(how)


def split_by_match(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    probes: SkewSampler | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into (matched, unmatched) against `lookup`, joining as in `join_lookup`."""
    join = _make_lookup_joiner(facts, lookup.select(*keys), list(keys), probes)
    return join("left_semi").select(*facts.columns), join("left_anti").select(
        *facts.columns
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    probes: SkewSampler | None = None,
) -> DataFrame:
    """Run a single shuffle join, salting each heavy key of `facts` to spread it across tasks.

    Only the `lookup` rows for heavy keys are replicated for every salt value. Unlike `join_lookup`,
    this never scans `lookup` to measure its size. If Spark would broadcast it anyway, skew does not
    matter and `facts` is not sampled.
    """
    if _is_broadcastable(lookup):
        return facts.join(lookup, _as_list(keys), how)
    return _make_salted_joiner(facts, lookup, _as_list(keys), probes)(how)


def is_small(rows: DataFrame) -> bool:
    """Check whether `rows` can be broadcast, based on Spark's estimate or its measured size."""
    if _is_broadcastable(rows):
        return True
    return (
        rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    lengths = (
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    )
    return sum(lengths, F.lit(BYTES_PER_FIELD * len(rows.columns)))


def _is_broadcastable(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def _make_lookup_joiner(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    probes: SkewSampler | None,
    n_tasks: int | None = None,
) -> Callable[[str], DataFrame]:
    if is_small(lookup):
        return partial(facts.join, F.broadcast(lookup), keys)
    return _make_salted_joiner(facts, lookup, keys, probes, n_tasks)


def _make_salted_joiner(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    probes: SkewSampler | None,
    n_tasks: int | None = None,
) -> Callable[[str], DataFrame]:
    def join(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
        if n_tasks:
            left = left.repartition(n_tasks, *on)
            right = right.repartition(n_tasks, *on)
        return left.join(right, on, how)

    # Derive the salt from each row's IDs and timestamps. A random salt could change when a task is
    # retried, and would block predicate pushdown for downstream filters.
    integer_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, IntegralType) and field.name not in keys
    ]
    sampled = (
        probes()
        if probes
        else _sample_rows(facts.select(*keys, *integer_cols), n_tasks)
    )
    salt_cols = [name for name in [*keys, *integer_cols] if name in sampled.columns]
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    split_points = _heavy_key_split_points(
        map(tuple, sampled.select(key_hash, F.xxhash64(*salt_cols)).collect()), 1
    )
    if not split_points:
        return partial(join, facts, lookup, keys)
    if len(set(split_points)) < len(split_points):
        # A row has more duplicates than fit in a slice; only the partition ID distinguishes them.
        salt_cols.append(F.spark_partition_id())

    slice_counts = Counter(key for key, _ in split_points)
    n_salts = F.when(
        key_hash.isin(sorted(slice_counts)), max(slice_counts.values())
    ).otherwise(1)
    salted = facts.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_salts))
    replicated = lookup.dropna(subset=keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lambda how: join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _sample_rows(rows: DataFrame, n_tasks: int | None = None) -> DataFrame:
    n_tasks = n_tasks or shuffle_partitions(rows.sparkSession)
    slice_limit = min(n_tasks * SLICES_PER_TASK, MAX_SLICES)
    return (
        rows.sample(min(1.0, PROBES_PER_SLICE / MIN_SLICE_ROWS), seed=0)
        .withColumns({"_lot": F.floor(F.rand(1) * slice_limit), "_draw": F.rand(2)})
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_lot").orderBy("_draw"))
        )
        .where(F.col("_rank") <= PROBES_PER_SLICE)
        .select(*rows.columns)
    )


def _heavy_key_split_points(positions: Iterable[tuple], n_keys: int) -> list[tuple]:
    split_points = sorted(positions)[PROBES_PER_SLICE::PROBES_PER_SLICE]
    splits_per_key = Counter(point[:n_keys] for point in split_points)
    return [point for point in split_points if splits_per_key[point[:n_keys]] > 1]


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
