"""K-means clustering of products by weekly demand profile.

Every iteration scans all products. Starting from one cluster, the widest is repeatedly split along its principal axis
(Linde, Buzo and Gray, 1980). This needs no sampling or random initialisation and is independent of partitioning.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import literal_matrix
from shelfcast.operators.demand import weekday_totals
from shelfcast.session import checkpoint

logger = logging.getLogger(__name__)

_WEEKDAYS = range(7)


def weekly_profiles(daily: DataFrame, min_rows: int = 14) -> DataFrame:
    """Return the share of units sold per weekday (Monday first) for products with sales and at least ``min_rows``."""
    return (
        daily.groupBy("product_id")
        .agg(
            weekday_totals(F.col("sales")).alias("units"),
            F.sum("sales").alias("total"),
            F.count("*").alias("rows"),
        )
        .filter((F.col("rows") >= min_rows) & (F.col("total") > 0))
        .select(
            "product_id",
            F.array(*[F.col("units")[day] / F.col("total") for day in _WEEKDAYS]).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Add each product's ``cluster`` and its ``distance`` from the mean profile of that cluster.

    No cluster is empty; with fewer distinct profiles than ``n_clusters``, each gets its own. Iteration stops when the
    fraction of reassigned products is at most ``tolerance``, or with a warning after ``max_passes``.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    origin = np.zeros((1, len(_WEEKDAYS)))
    stats = _assign_clusters(profiles, origin, origin)
    for _ in range(max_passes):
        should_split = len(stats.means) < n_clusters and stats.mixed.any()
        next_stats = _assign_clusters(
            profiles,
            stats.centres,
            _split_widest_cluster(profiles, stats) if should_split else stats.means,
        )
        if not should_split and next_stats.moved <= tolerance:
            break
        stats = next_stats
    else:
        logger.warning(
            "The %d clusters had not settled after %d passes",
            len(stats.means),
            max_passes,
        )
    distance = F.sqrt(F.get(_squared_distances(stats.means), F.col("cluster")))
    return profiles.withColumn("cluster", _nearest_centroid(stats.centres)).withColumn(
        "distance", distance
    )


class _ClusterStats(NamedTuple):
    """Centroids and means of the non-empty clusters, whether their profiles differ, and the fraction reassigned."""

    centres: np.ndarray
    means: np.ndarray
    mixed: np.ndarray
    moved: float


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: Column) -> Column:
        deviations = F.zip_with("profile", centroid, lambda share, mean: share - mean)
        return F.aggregate(deviations, F.lit(0.0), lambda acc, x: acc + x * x)

    return F.transform(literal_matrix(centroids), squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_clusters(
    profiles: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> _ClusterStats:
    cluster_rows = sorted(
        profiles.select(
            "profile",
            _nearest_centroid(prev_centroids).alias("previous"),
            _nearest_centroid(centroids).alias("cluster"),
        )
        .groupBy("cluster")
        .agg(
            F.array(*[F.avg(F.col("profile")[day]) for day in _WEEKDAYS]).alias("mean"),
            (F.min(F.xxhash64("profile")) < F.max(F.xxhash64("profile"))).alias(
                "mixed"
            ),
            F.count("*").alias("size"),
            F.count_if(F.col("previous") != F.col("cluster")).alias("moved"),
        )
        .collect()
    )
    cluster_ids, means, is_splittable, sizes, n_reassigned = map(
        np.array, zip(*cluster_rows)
    )
    # Round to remove floating-point differences caused by nondeterministic summation order.
    return _ClusterStats(
        centroids[cluster_ids],
        means.round(12),
        is_splittable,
        n_reassigned.sum() / sizes.sum(),
    )


def _split_widest_cluster(profiles: DataFrame, stats: _ClusterStats) -> np.ndarray:
    """Split the cluster with the most principal-axis scatter into centroids at its mean +/- one standard deviation."""
    assigned = profiles.select(
        "profile", _nearest_centroid(stats.centres).alias("cluster")
    )
    deviations = F.zip_with(
        "profile",
        F.get(literal_matrix(stats.means), "cluster"),
        lambda share, mean: share - mean,
    )
    scatter_row = F.array(
        *[F.sum(F.col("gap") * F.col("gaps")[day]) for day in _WEEKDAYS]
    )
    by_day = assigned.select("cluster", deviations.alias("gaps")).select(
        "*", F.posexplode("gaps").alias("day", "gap")
    )
    _, _, scatter, sizes = zip(
        *sorted(
            by_day.groupBy("cluster", "day").agg(scatter_row, F.count("*")).collect()
        )
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.reshape(scatter, (-1, len(_WEEKDAYS), len(_WEEKDAYS))).astype(np.float32)
    )
    widest = np.argmax(np.where(stats.mixed, eigvals[:, -1], -1))
    axis = eigvecs[widest, :, -1]
    offset = (
        axis
        * np.sign(axis[np.abs(axis).argmax()])
        * np.sqrt(eigvals[widest, -1] / sizes[widest * len(_WEEKDAYS)])
    )
    return np.vstack(
        [
            np.delete(stats.means, widest, axis=0),
            stats.means[widest] - offset,
            stats.means[widest] + offset,
        ]
    )
