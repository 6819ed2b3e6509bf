"""Deterministic k-means clustering from a given initial assignment.

MLlib's k-means uses random initialization, so its result depends on how the rows are partitioned. A fixed initial
assignment gives the same clusters on every run, with a within-cluster variance no higher than that assignment's.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from driftwell.operators.frames import named_columns

CONVERGENCE_RATIO = 0.99
_EPSILON = 1e-24


def k_means(
    df: DataFrame, features: Sequence[str], k: int, initial_assignment: str
) -> DataFrame:
    """Add cluster_no (1 to k) by clustering on the numeric expressions `features`, starting from `initial_assignment`.

    Each iteration scans `df` once and collects at most k * k aggregate rows. The algorithm converges when nearly every
    row is closest to its own cluster's centroid and no empty cluster can be reseeded.
    """
    aggregates = named_columns(
        size="count(1)",
        total=f"array({', '.join(f'sum({feature})' for feature in features)})",
    )
    assignment = "0"
    next_assignment = initial_assignment
    seen = set()
    while next_assignment not in seen:
        seen.add(assignment)
        assigned_df = df.select(
            "*", *named_columns(old=assignment, new=next_assignment)
        )
        transitions = sorted(
            assigned_df.groupBy("old", "new").agg(*aggregates).collect()
        )
        unchanged_count = sum(row.size for row in transitions if row.old == row.new)
        same_clusters = {row.new for row in transitions} == {
            row.old for row in transitions
        }
        if same_clusters and unchanged_count >= CONVERGENCE_RATIO * sum(
            row.size for row in transitions
        ):
            return df.select("*", *named_columns(cluster_no=assignment))
        centroids = {
            cluster: np.sum(
                [row.total for row in transitions if row.new == cluster], axis=0
            )
            / sum(row.size for row in transitions if row.new == cluster)
            for cluster in sorted({row.new for row in transitions})
        }
        _reseed_empty(df, features, centroids, k)
        assignment = next_assignment
        next_assignment = f"{_nearest_centroid(features, centroids)}.cluster_no"
    raise ArithmeticError("The clusters go round in a circle instead of settling")


def _nearest_centroid(features: Sequence[str], centroids: dict[int, np.ndarray]) -> str:
    """Build a SQL expression for a struct of the nearest centroid's squared distance and cluster number."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow({feature} - {float(coord)!r}D, 2)"
            for feature, coord in zip(features, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster_no)")
    return f"array_min(array({', '.join(candidates)}))"


def _reseed_empty(
    df: DataFrame, features: Sequence[str], centroids: dict[int, np.ndarray], k: int
) -> None:
    """Reseed each empty cluster with the row farthest from its nearest centroid, updating `centroids` in place."""
    for cluster in sorted(set(range(1, k + 1)) - set(centroids)):
        farthest_expr = f"max(struct({_nearest_centroid(features, centroids)}.distance, array({', '.join(features)})))"
        distance, point = df.selectExpr(farthest_expr).first()[0]
        if distance > _EPSILON:
            centroids[cluster] = np.array(point)
