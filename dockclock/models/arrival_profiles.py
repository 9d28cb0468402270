"""Cluster landing folders by their hourly arrival profiles so they can share load windows.

This is k-means with custom initialization. Single-file folders have spiky profiles that trap random
initialization in a poor local optimum, and Spark's estimator does not accept initial centroids.
Folders are first aggregated into at most 48 cells by peak hour and concentration, and the best
clustering of those cells seeds the centroids. Each update is then one aggregation over all folders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import HOURS_PER_DAY
from dockclock.functions.paths import canonical_path
from dockclock.operators.staging import RAW, filter_zone
from dockclock.sources.schemas import INT, LONG, schema_of, small_frame
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

HOURS = range(HOURS_PER_DAY)
CENTROIDS_SCHEMA = schema_of(
    cluster_no=INT, n_folders=LONG, mean_profile=ArrayType(DoubleType())
)

N_STARTS = 200
SWEEPS_PER_START = 50
# Convergence threshold: at most this fraction of folders may be closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.002
TOLERANCE = 1e-9


def arrival_profiles(
    file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the fraction of each RAW folder's scans created in each hour of the day."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in HOURS)
    return (
        filter_zone(file_inventory, RAW)
        .filter("folder IS NOT NULL AND created_at IS NOT NULL")
        .withColumns(
            {"folder": canonical_path("folder", rules), "hour": F.hour("created_at")}
        )
        .groupBy("tenant", "folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .selectExpr(
            "tenant",
            "folder",
            "n_rows",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / n_rows) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, store: Store, n_clusters: int = 4
) -> DataFrame:
    """Assign each folder to a cluster, add its distance to the centroid, and save the centroids."""
    profiles = stage(profiles)
    cell = F.expr("peak_hour * 2 + int(array_max(profile) > 0.5)")
    cell_sums, cell_sizes = _sum_profiles_by_group(profiles, cell, 2 * HOURS_PER_DAY)
    centroids = _compute_centroids(*_cluster_cells(cell_sums, cell_sizes, n_clusters))
    while True:
        cluster = _nearest_centroid(centroids)
        sums, sizes = _sum_profiles_by_group(profiles, cluster, n_clusters)
        centroids = _compute_centroids(sums, sizes)
        n_misassigned, farthest_profile = _evaluate_assignments(
            profiles, cluster, centroids
        )
        # Reseeding and reassignment both lower the sum of squared distances, so the loop ends.
        if not sizes.all() and farthest_profile:
            centroids[sizes.argmin()] = farthest_profile
        elif n_misassigned <= MAX_MISASSIGNED_FRACTION * sizes.sum():
            break

    centroid_rows = [
        (i, int(sizes[i]), centroids[i].tolist()) for i in range(n_clusters) if sizes[i]
    ]
    store.write(
        "mean_profiles", small_frame(store.spark, CENTROIDS_SCHEMA, centroid_rows)
    )
    return (
        profiles.withColumn("cluster_no", cluster)
        .withColumn(
            "distance", F.get(F.array(_centroid_distances(centroids)), "cluster_no")
        )
        .drop("profile")
    )


def _sum_profiles_by_group(
    profiles: DataFrame, group: Column, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return profile sums and folder counts, indexed by group ID."""
    profile_sum = F.expr(
        f"array({', '.join(f'sum(profile[{hour}])' for hour in HOURS)})"
    )
    sums = np.zeros((n_groups, HOURS_PER_DAY))
    sizes = np.zeros(n_groups)
    for group_id, total, size in (
        profiles.groupBy(group).agg(profile_sum, F.count("*")).collect()
    ):
        sums[group_id], sizes[group_id] = total, size
    return sums, sizes


def _compute_centroids(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return mean profiles; an empty cluster gets a sentinel that is never the nearest centroid."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], -1.0)


def _cluster_cells(
    sums: np.ndarray, sizes: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, ...]:
    """Cluster cells by local search with random restarts; return the best run's sums and sizes."""
    one_hot = np.eye(n_clusters)

    def sum_by_cluster(assignments: np.ndarray) -> tuple[np.ndarray, ...]:
        membership = one_hot[assignments].swapaxes(-1, -2)
        return membership @ sums, membership @ sizes

    def score_assignments(assignments: np.ndarray) -> np.ndarray:
        total, size = sum_by_cluster(assignments)
        return ((total**2).sum(axis=-1) / np.maximum(size, 1)).sum(axis=-1)

    assignments = np.random.default_rng(0).integers(
        n_clusters, size=(N_STARTS, len(sizes))
    )
    for _ in range(SWEEPS_PER_START):
        previous = assignments.copy()
        for cell in np.flatnonzero(sizes):
            candidates = np.repeat(assignments[:, None], n_clusters, axis=1)
            candidates[:, :, cell] = range(n_clusters)
            assignments[:, cell] = score_assignments(candidates).argmax(axis=1)
        if (assignments == previous).all():
            break
    return sum_by_cluster(assignments[score_assignments(assignments).argmax()])


def _evaluate_assignments(
    profiles: DataFrame, cluster: Column, centroids: np.ndarray
) -> Row:
    """Count misassigned folders and find the profile farthest from its nearest centroid, if any."""
    distances = profiles.withColumns(
        {"own": cluster, "away": F.array(_centroid_distances(centroids))}
    )
    return distances.selectExpr(
        f"count_if(away[own] > array_min(away) + {TOLERANCE})",
        f"max_by(profile, array_min(away)) FILTER (WHERE array_min(away) > {TOLERANCE})",
    ).first()


def _centroid_distances(centroids: np.ndarray) -> list[Column]:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(profile[{hour}] - ({centroid[hour]!r}D), 2)" for hour in HOURS
        )

    return [
        F.sqrt(F.expr(squared_distance_sql(centroid)))
        for centroid in centroids.tolist()
    ]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = [
        F.struct(distance, F.lit(i).alias("no"))
        for i, distance in enumerate(_centroid_distances(centroids))
    ]
    return F.array_min(F.array(candidates))["no"]
