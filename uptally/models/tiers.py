"""Cluster checks by outage frequency and duration, as a basis for tiered uptime targets."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    log,
    log1p,
    struct,
)

from uptally.plans.uptime import outage_episodes
from uptally.session import run_concurrently
from uptally.sources.inputs import Inputs
from uptally.sources.workspace import materialize

Point = tuple[float, float]

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def reliability_tiers(inputs: Inputs, tiers: int = 4) -> DataFrame:
    """Cluster checks by log outage count and log mean outage duration.

    Tier 1 fails least often. There are fewer `tiers` only if there are fewer distinct checks.
    """
    checks = (
        outage_episodes(inputs)
        .filter("end_clock IS NOT NULL")
        .groupBy("check_name")
        .agg(
            log(count("*")).alias("log_outages"),
            log1p(avg("down_seconds")).alias("log_length"),
        )
    )
    return assign_tiers(materialize(checks, "check-reliability"), tiers)


def assign_tiers(checks: DataFrame, tiers: int) -> DataFrame:
    """Add `tier` by running k-means on `log_outages` and `log_length`."""
    if checks.isEmpty():
        return checks.withColumn("tier", lit(1))
    features = checks.select(
        array_to_vector(array("log_outages", "log_length")).alias("features")
    )
    fit_tasks = (
        partial(KMeans(k=tiers, seed=seed, tol=0.01).fit, features) for seed in SEEDS
    )
    best_model = min(
        run_concurrently(checks.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [(float(x), float(y)) for x, y in best_model.clusterCenters()]
    return _assign_nearest_centroid(
        checks, _fill_and_sort_centroids(checks, centroids, tiers)
    ).drop("distance")


def _fill_and_sort_centroids(
    checks: DataFrame, centroids: list[Point], tiers: int
) -> list[Point]:
    """Sort centroids by mean `log_outages`, reseeding empty clusters from the farthest checks."""
    while True:
        cluster_stats = (
            _assign_nearest_centroid(checks, centroids)
            .groupBy("tier")
            .agg(
                avg("log_outages").alias("level"),
                F.max(struct("distance", "log_outages", "log_length")).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        distance, *outlier = max(row.farthest for row in cluster_stats)
        centroids = [
            centroids[row.tier - 1]
            for row in sorted(cluster_stats, key=lambda r: (r.level, r.tier))
        ]
        if len(centroids) == tiers or distance == 0:
            return centroids
        centroids.append(tuple(outlier))


def _assign_nearest_centroid(checks: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add `tier`, the 1-based index of the nearest centroid, and the `distance` to it."""
    candidates = (
        struct(
            hypot(col("log_outages") - x, col("log_length") - y).alias("distance"),
            lit(position).alias("tier"),
        )
        for position, (x, y) in enumerate(centroids, start=1)
    )
    nearest = array_min(array(*candidates))
    return checks.withColumns(
        {"tier": nearest["tier"], "distance": nearest["distance"]}
    )
