"""Weighted k-means that converges to exactly k non-empty clusters and costs no more than a baseline grouping.

A single k-means run often ends in a poor local optimum, and each restart would scan the points dozens of times.
MLlib therefore first summarises the points as micro-clusters. The best of many restarts on these is then refined
with Lloyd iterations over all points until convergence.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    greatest,
    least,
    when,
)

Centres = list[list[float]]

# A clustering has converged when moving every centre to its cluster mean would reduce the cost by at most this fraction.
_COST_TOLERANCE = 0.002
_MICROCLUSTERS_PER_CENTRE = 16
_N_RESTARTS = 40
_ITERATIONS_PER_RESTART = 15


class _Cluster(NamedTuple):
    centre: list[float]
    mean: list[float]
    weight: float
    cost: float


def _run_local_kmeans(
    means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centres]:
    """Run k-means once on the micro-clusters with k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: list[np.ndarray]) -> np.ndarray:
        return ((means[:, None] - np.array(centres)) ** 2).sum(axis=2)

    rng, centres, sampling_weights = np.random.default_rng(seed), [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(means, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_ITERATIONS_PER_RESTART):
        labels = squared_distances(centres).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ means / member_weights.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centres).min(axis=1), centres.tolist()


def _squared_distances(centres: Centres) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(features[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centre)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centres))})")


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add ``cluster``, the 1-based index of the nearest centre (lowest on ties), and the squared ``distance`` to it."""
    min_distance = array_min("distances")
    return (
        points.withColumn(
            "distances", _squared_distances(centres).cast("array<double>")
        )
        .withColumns(
            {
                "cluster": array_position("distances", min_distance).cast("int"),
                "distance": min_distance,
            }
        )
        .drop("distances")
    )


@dataclass(frozen=True)
class WeightedKMeans:
    """Finds ``k`` centres for points with a ``features`` array and a ``weight``.

    The points should be cheap to scan repeatedly. ``max_misplaced`` optionally limits the fraction of the total
    weight that is closer to another cluster's mean than to its own.
    """

    points: DataFrame
    k: int
    dimensions: int
    max_misplaced: float | None = None

    def centres(
        self, baseline_key: Column, coarse_points: DataFrame | None = None
    ) -> Centres:
        """Return ``k`` centres in ascending order, or one per distinct point if there are fewer.

        The cost is no higher than that of grouping by ``baseline_key``, an expression with at most ``k`` distinct
        values. ``coarse_points`` is an optional pre-aggregated set of weighted points used to build the micro-clusters.
        """
        baseline_means, baseline_cost = self._split_means(baseline_key)
        if not baseline_means:
            return []
        centres, cost = self._settle(
            self._best_start(self.points if coarse_points is None else coarse_points)
        )
        return centres if cost <= baseline_cost else self._settle(baseline_means)[0]

    def _best_start(self, points: DataFrame) -> Centres:
        vectors = points.select(
            "features", "weight", array_to_vector("features").alias("vector")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            featuresCol="vector", weightCol="weight", solver="row", maxIter=1, seed=1
        )
        model = kmeans.setK(self.k * _MICROCLUSTERS_PER_CENTRE).fit(vectors)
        microclusters = model.transform(vectors).groupBy("prediction")
        summaries = microclusters.agg(array(*self._means()), F.sum("weight")).collect()
        _, means, weights = map(np.array, zip(*sorted(summaries)))
        return min(
            _run_local_kmeans(means, weights, self.k, seed)
            for seed in range(_N_RESTARTS)
        )[1]

    def _axes(self) -> list[Column]:
        return [col("features")[axis] for axis in range(self.dimensions)]

    def _means(self) -> list[Column]:
        # Clamp so that the mean of a single point is exactly that point, despite floating-point error.
        means = (
            (axis, F.sum(col("weight") * axis) / F.sum("weight"))
            for axis in self._axes()
        )
        return [least(greatest(mean, F.min(axis)), F.max(axis)) for axis, mean in means]

    def _split_means(self, group_key: Column) -> tuple[Centres, float]:
        """Return the mean of each group and the total weighted within-group sum of squares."""
        weight, means = col("weight"), self._means()
        cost = sum(
            F.sum(weight * axis**2) - F.sum(weight) * mean**2
            for axis, mean in zip(self._axes(), means)
        )
        groups = (
            self.points.groupBy(group_key)
            .agg(array(*means).alias("mean"), cost.alias("cost"))
            .collect()
        )
        return [group.mean for group in groups], sum(group.cost for group in groups)

    def _clusters(self, centres: Centres) -> list[_Cluster]:
        """Compute cluster statistics in one pass over the points. Empty clusters are omitted."""
        aggregates = (
            array(*self._means()),
            F.sum("weight"),
            F.sum(col("weight") * col("distance")),
        )
        summaries = (
            assign_clusters(self.points, centres)
            .groupBy("cluster")
            .agg(*aggregates)
            .collect()
        )
        return [
            _Cluster(centres[cluster_id - 1], *stats)
            for cluster_id, *stats in sorted(summaries)
        ]

    def _is_settled(self, clusters: list[_Cluster]) -> bool:
        cost_reduction = sum(
            cluster.weight * math.dist(cluster.centre, cluster.mean) ** 2
            for cluster in clusters
        )
        if cost_reduction > _COST_TOLERANCE * sum(cluster.cost for cluster in clusters):
            return False
        if self.max_misplaced is None:
            return True
        assignments = assign_clusters(
            self.points, [cluster.centre for cluster in clusters]
        ).withColumnRenamed("cluster", "present")
        misplaced_fraction = F.sum(
            when(col("cluster") == col("present"), 0).otherwise(col("weight"))
        ) / F.sum("weight")
        return (
            assign_clusters(assignments, [cluster.mean for cluster in clusters])
            .agg(misplaced_fraction)
            .first()[0]
            <= self.max_misplaced
        )

    def _settle(self, centres: Centres) -> tuple[Centres, float]:
        """Run Lloyd iterations until convergence and return the centres and cost.

        Empty clusters are reseeded at the farthest points.
        """
        while True:
            clusters = self._clusters(sorted(centres))
            centres, cost = [cluster.centre for cluster in clusters], sum(
                cluster.cost for cluster in clusters
            )
            if len(centres) < self.k and cost > 0:
                farthest = assign_clusters(self.points, centres).orderBy(
                    desc("distance"), "features"
                )
                centres += [
                    point.features for point in farthest.take(self.k - len(centres))
                ]
            elif self._is_settled(clusters):
                return centres, cost
            else:
                centres = [cluster.mean for cluster in clusters]
