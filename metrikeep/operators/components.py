"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.skew import make_skew_sampler, salted_join
from metrikeep.sources.scratch import SaveFn, materialize


def connected_components(edges: DataFrame, save: SaveFn = materialize) -> DataFrame:
    """Return (vertex, component) for each vertex that `edges` (a, b) links to another vertex.

    A component is identified by one of its vertices. Each iteration merges every vertex into the
    lowest-ranked of itself and its neighbours. Ranks are hashes, so even a long chain shrinks by a
    constant factor, and the iteration count is logarithmic in the size of the largest component.
    Salted joins spread a high-degree vertex's edges and merged vertices across tasks.

    Ranking alone would only halve a star graph per iteration. Every other iteration therefore
    merges degree-one vertices into their neighbour, which contracts any star in two iterations.
    Doing so in every iteration would make the endpoints of an isolated edge swap indefinitely.
    """
    edges = save(_normalize_edges(edges), "component-edges")
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = save(
            _select_leaders(edges, number=len(leader_mappings)), "component-leaders"
        )
        leader_mappings.append(leaders)
        skew_sampler = make_skew_sampler(edges)
        for endpoint in ("a", "b"):
            joined = salted_join(
                edges,
                leaders.toDF(endpoint, "component"),
                endpoint,
                probes=skew_sampler,
            )
            edges = joined.withColumn(endpoint, F.col("component")).drop("component")
        edges = save(_normalize_edges(edges), "component-edges")

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("vertex", "component")
    )
    for leaders in reversed(leader_mappings):
        resolved = salted_join(
            leaders, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "vertex", F.coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, number: int) -> DataFrame:
    seed = F.lit(number)
    a_ranks_lower = F.xxhash64("a", seed) < F.xxhash64("b", seed)
    candidates = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("vertex", "neighbour"),
        F.when(a_ranks_lower, F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    leader = F.min_by("offer", F.xxhash64("offer", seed))
    if number % 2 == 0:
        leader = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(leader)
    return candidates.groupBy("vertex").agg(leader.alias("component"))
