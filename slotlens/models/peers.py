"""K-means clustering of centers into peer groups with similar workload distributions.

K-means can converge to a poor local optimum, so several initializations (starts) are tried. MLlib would fit them
sequentially, and it fails when there are fewer distinct profiles than clusters. Here, a single aggregation updates the
centroids of all starts at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import BANDS
from slotlens.functions.numbers import array_literal, lot
from slotlens.models.proportional import NotConvergedError
from slotlens.operators.counts import MIN_BUCKET_N, as_counts, sum_if, tally_non_null
from slotlens.schema import BAND, CENTER
from slotlens.scratch import materialize

_PROFILE_DIM = len(BANDS.labels)

Centroids = list[list[float]]


class _ClusteringState(NamedTuple):
    """One start's empty cluster count and cost (lower is better), with its current and next centroids."""

    unused_groups: int
    cost: float
    centroids: Centroids
    next_centroids: Centroids


def build_workload_profiles(df: DataFrame, min_n: int = MIN_BUCKET_N) -> DataFrame:
    """Return the share of appointments in each utilization band, for centers with at least `min_n` across all bands."""
    shares = F.array(
        *(
            sum_if(F.col(BAND) == band, "n") / F.sum("n")
            for band in range(1, _PROFILE_DIM + 1)
        )
    )
    band_counts = tally_non_null(as_counts(df, bands=BANDS), CENTER, BAND)
    profiles = band_counts.groupBy(CENTER).agg(
        F.sum("n").alias("n"), shares.alias("profile")
    )
    return profiles.filter(F.col("n") >= min_n)


def cluster_peer_groups(
    df: DataFrame,
    num_groups: int = 4,
    min_n: int = MIN_BUCKET_N,
    num_starts: int = 8,
    seed: int = 0,
    max_passes: int = 1000,
) -> DataFrame:
    """Return each center's 1-based `peer_group` and the Euclidean `distance` from its profile to the group mean.

    Raises `NotConvergedError` if the clustering is still improving after `max_passes`.
    """
    profiles = materialize(build_workload_profiles(df, min_n))
    initial_centroids = _init_centroids(profiles, num_groups, num_starts, seed)
    centroids = (
        _fit_centroids(profiles, initial_centroids, num_groups, max_passes)
        if initial_centroids[0]
        else [[0.0] * _PROFILE_DIM]
    )

    assignments = _assign_clusters(
        profiles.withColumn("centroids", array_literal(centroids))
    )
    # Small enough to broadcast: one row per group.
    means = assignments.groupBy("peer_group").agg(_mean_profile())
    distance = F.sqrt(_squared_distance(F.col("mean_profile")))
    return assignments.join(F.broadcast(means), "peer_group").select(
        CENTER, "n", "peer_group", distance.alias("distance")
    )


def _init_centroids(
    profiles: DataFrame, num_groups: int, num_starts: int, seed: int
) -> list[Centroids]:
    """Initialize centroids with k-means++, weighting each profile by its squared distance to the nearest centroid.

    For weighted sampling, each profile draws an exponential key with rate `gap`, and the smallest key is selected.
    """
    centroids_by_start = [[] for _ in range(num_starts)]
    candidates = profiles.withColumn(
        "start", F.explode(F.lit(list(range(num_starts))))
    ).withColumn("gap", F.lit(1.0))
    for group_index in range(num_groups):
        sampling_key = -F.log1p(
            -lot(seed, F.lit(group_index), "start", CENTER)
        ) / F.col("gap")
        sampled_rows = (
            candidates.filter(F.col("gap") > 0)
            .groupBy("start")
            .agg(F.min_by("profile", sampling_key))
            .collect()
        )
        if not sampled_rows:
            break
        for start, profile in sampled_rows:
            centroids_by_start[start].append(profile)
        candidates = _assign_clusters_per_start(centroids_by_start, profiles)
    return centroids_by_start


def _assign_clusters_per_start(
    centroids_by_start: list[Centroids], profiles: DataFrame
) -> DataFrame:
    return _assign_clusters(
        profiles.select(
            "*",
            F.posexplode(F.array(*map(array_literal, centroids_by_start))).alias(
                "start", "centroids"
            ),
        )
    )


def _fit_centroids(
    profiles: DataFrame,
    centroids_by_start: list[Centroids],
    num_groups: int,
    max_passes: int,
) -> Centroids:
    """Run Lloyd's algorithm on all starts until the best one stops improving, and return its centroids."""
    aggregations = [
        _mean_profile(),
        F.sum("gap").alias("cost"),
        F.max(F.struct("gap", "profile")).alias("outlier"),
    ]
    best = None
    for _ in range(max_passes):
        stats = sorted(
            _assign_clusters_per_start(centroids_by_start, profiles)
            .groupBy("start", "peer_group")
            .agg(*aggregations)
            .collect()
        )
        states = []
        for start, centroids in enumerate(centroids_by_start):
            clusters = [row for row in stats if row.start == start]
            # Reinitialize an empty cluster with the profile farthest from its centroid.
            next_centroids = [
                *(row.mean_profile for row in clusters),
                max(row.outlier for row in clusters).profile,
            ][:num_groups]
            states.append(
                _ClusteringState(
                    num_groups - len(clusters),
                    sum(row.cost for row in clusters),
                    centroids,
                    next_centroids,
                )
            )
        candidate = min(states)
        if best and (candidate.unused_groups, candidate.cost) >= (
            best.unused_groups,
            best.cost * (1 - 1e-4),
        ):
            return best.centroids
        best = candidate
        centroids_by_start = [state.next_centroids for state in states]
    raise NotConvergedError(f"the peer groups did not settle in {max_passes} passes")


def _mean_profile() -> Column:
    return F.array(
        *(F.avg(F.col("profile")[index]) for index in range(_PROFILE_DIM))
    ).alias("mean_profile")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add the 1-based index (`peer_group`) and squared distance (`gap`) of the nearest of the flattened `centroids`."""
    offsets = F.sequence(F.lit(1), F.size("centroids"), F.lit(_PROFILE_DIM))
    squared_distances = F.transform(
        offsets,
        lambda offset: _squared_distance(F.slice("centroids", offset, _PROFILE_DIM)),
    )
    nearest = F.array_position("gaps", F.array_min("gaps")).cast("int")
    return profiles.withColumn("gaps", squared_distances).withColumns(
        {"gap": F.array_min("gaps"), "peer_group": nearest}
    )
