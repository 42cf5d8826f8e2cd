"""Cluster gauges by daily profile to find off-peak hours for maintenance and backups."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes

N_BINS = 6
N_CLUSTERS = 4
MAX_PASSES = 1000

# Clustering has converged when at most this fraction of the profiles would be reassigned.
CONVERGENCE_THRESHOLD = 0.02

Centroids = dict[int, list[float]]


def daily_profiles(gauge_samples: DataFrame) -> DataFrame:
    """Average each item over six four-hour UTC bins and normalize by the mean of the bins.

    Items are dropped unless every bin has a positive mean.
    """
    bin_of_day = F.floor(F.pmod("clock", F.lit(codes.DAY)) / (codes.DAY // N_BINS))
    bin_means = [F.col(f"mean_{index}") for index in range(N_BINS)]
    overall_mean = reduce(add, bin_means) / N_BINS
    return (
        gauge_samples.groupBy("itemid")
        .agg(
            *(
                F.avg(F.when(bin_of_day == index, F.col("number"))).alias(
                    f"mean_{index}"
                )
                for index in range(N_BINS)
            )
        )
        .where(F.forall(F.array(*bin_means), lambda mean: mean > 0))
        .select(
            "itemid",
            F.array(*(mean / overall_mean for mean in bin_means)).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame) -> tuple[DataFrame, Centroids]:
    """Run k-means and return the profiles with a `cluster` column, along with the centroids.

    Clusters are initialized from each profile's peak bin. Lloyd's algorithm never increases the
    cost, so, unlike with random initialization, the result is deterministic and at least as
    compact as the peak-bin clustering. Each iteration is one aggregation that returns a row per
    cluster. `profiles` is read in every iteration and should be cached or materialized.

    Raises `RuntimeError` if the clustering does not converge.
    """
    peak_bin = F.array_position("profile", F.array_max("profile")) - 1
    assignment = F.least(peak_bin, F.lit(N_CLUSTERS - 1)).cast("int")
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    for _ in range(MAX_PASSES):
        if not centroids:
            break
        reseeded = _reseed_empty_cluster(profiles, centroids)
        new_assignment = _nearest_centroid(reseeded)["cluster"]
        new_centroids, reassigned_ratio = _update_centroids(
            profiles, new_assignment, assignment
        )
        if reassigned_ratio <= CONVERGENCE_THRESHOLD and len(reseeded) == len(
            centroids
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    else:
        raise RuntimeError(f"the clusters have not settled after {MAX_PASSES} passes")
    return profiles.withColumn("cluster", assignment), centroids


def _update_centroids(
    profiles: DataFrame, assignment: Column, before: Column
) -> tuple[Centroids, float]:
    """Return the centroids for `assignment` and the fraction of profiles it reassigns."""
    cluster_stats = (
        profiles.select("profile", assignment.alias("cluster"), before.alias("before"))
        .groupBy("cluster")
        .agg(
            F.array(*(F.avg(F.col("profile")[index]) for index in range(N_BINS))).alias(
                "mean"
            ),
            F.count("*").alias("n_members"),
            F.count_if(F.col("cluster") != F.col("before")).alias("n_moved"),
        )
        .collect()
    )
    n_profiles = max(1, sum(row.n_members for row in cluster_stats))
    reassigned_ratio = sum(row.n_moved for row in cluster_stats) / n_profiles
    return {row.cluster: row.mean for row in cluster_stats}, reassigned_ratio


def _reseed_empty_cluster(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_ids = [cluster for cluster in range(N_CLUSTERS) if cluster not in centroids]
    if not empty_ids:
        return centroids
    distances = profiles.select(
        _nearest_centroid(centroids)["distance"].alias("distance"), "profile"
    )
    farthest = distances.orderBy(F.desc("distance"), "profile").first()
    return (
        centroids | {empty_ids[0]: farthest.profile}
        if farthest.distance > 1e-24
        else centroids
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster`."""

    def squared_distance(centroid: list[float]) -> Column:
        diffs = F.zip_with("profile", F.lit(centroid), lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in sorted(centroids.items())
    )
    return F.array_min(F.array(*candidates))
