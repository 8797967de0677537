"""Clustering and anomaly detection for process locking behaviour.

Each process's features are its log-scaled counts of waits, holds, and resources awaited and held.
"""

import json
from collections import defaultdict
from itertools import count, product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lockweave.operators.events import count_events_per_pair
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics

COUNT_COLUMNS = ("waits", "holds", "awaited", "held")
_FEATURE_EXPRS = [f"log1p({name})" for name in COUNT_COLUMNS]
_FEATURE_INDICES = range(len(COUNT_COLUMNS))

_NUM_RESTARTS = 8


def process_counts(events: DataFrame) -> DataFrame:
    """Count ``waits``, ``holds``, and distinct resources ``awaited`` and ``held`` per process."""
    return (
        count_events_per_pair(events)
        .groupBy("process_id")
        .agg(
            F.sum("waits").alias("waits"),
            F.sum("holds").alias("holds"),
            F.count_if(F.col("waits") > 0).alias("awaited"),
            F.count_if(F.col("holds") > 0).alias("held"),
        )
    )


def anomaly_scores(counts: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Return ``(process_id, score)``, the squared Mahalanobis distance from the overall mean."""
    counts = checkpoint(counts)
    index_pairs = list(product(_FEATURE_INDICES, _FEATURE_INDICES))
    covariances = (
        f"covar_pop({_FEATURE_EXPRS[i]}, {_FEATURE_EXPRS[j]})" for i, j in index_pairs
    )
    moments = counts.selectExpr(
        *(f"avg({feature})" for feature in _FEATURE_EXPRS), *covariances
    ).first()
    mean, covariance = np.split(
        np.array([value or 0.0 for value in moments]), [len(COUNT_COLUMNS)]
    )
    precision = np.linalg.inv(
        covariance.reshape(len(COUNT_COLUMNS), -1) + ridge * np.eye(len(COUNT_COLUMNS))
    )

    centred = [
        f"({feature} - {_double_literal(mu)})"
        for feature, mu in zip(_FEATURE_EXPRS, mean)
    ]
    terms = (
        f"{_double_literal(precision[i, j])} * {centred[i]} * {centred[j]}"
        for i, j in index_pairs
    )
    return counts.selectExpr("process_id", f"{' + '.join(terms)} AS score")


def behaviour_clusters(
    counts: DataFrame, n_clusters: int = 5, n_restarts: int = _NUM_RESTARTS
) -> DataFrame:
    """Add each process's k-means ``cluster``, numbered from least to most active.

    Many processes have identical counts, so every pass runs over weighted distinct points. All
    active restarts share each pass. A restart that is missing a centroid, during initialisation or
    after a cluster becomes empty, samples one as in k-means++; otherwise it updates its centroids
    until the cost stops decreasing. Sampling is hash-based, so the result is independent of
    partitioning.
    """
    counts = checkpoint(counts).withColumn(
        "point", F.expr(f"array({', '.join(_FEATURE_EXPRS)})")
    )
    points = checkpoint_with_metrics(
        counts.groupBy("point").agg(F.count("*").alias("weight"))
    )
    k = min(n_clusters, points.rows)
    active = {restart: [] for restart in range(n_restarts if k else 0)}
    best = dict.fromkeys(range(n_restarts), (np.inf, []))
    for iteration in count():
        if not active:
            break
        for restart, stats in _assign_clusters(points.frame, active, iteration).items():
            centroids = active.pop(restart)
            non_empty = [centroids[row.cluster] for row in stats if centroids]
            cost = float(f"{sum(row.cost for row in stats):.9g}")
            if len(non_empty) < k:
                active[restart] = [
                    *non_empty,
                    min(row.draw for row in stats if row.draw).point,
                ]
            elif cost < best[restart][0]:
                best[restart], active[restart] = (cost, centroids), [
                    row.mean for row in stats
                ]
    centroids = F.lit(sorted(min(best.values())[1], key=sum)).cast(
        "array<array<double>>"
    )
    return counts.withColumn(
        "cluster", _nearest_centroid(centroids)["cluster"].cast("long")
    ).drop("point")


def _assign_clusters(
    points: DataFrame, centroids: dict[int, list], iteration: int
) -> dict[int, list[Row]]:
    """Return ``mean``, ``cost`` and a k-means++ sample (``draw``) per restart and cluster."""
    restarts = F.from_json(
        F.lit(json.dumps(centroids)), "map<string, array<array<double>>>"
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64(point, attempt, {iteration}), 11) + 1) / pow(2, 53)"
    sample_expr = f"struct(-ln({uniform_expr}) / (weight * gap) AS wait, point)"
    means = ", ".join(
        f"round(sum(weight * point[{dim}]) / sum(weight), 8)"
        for dim in _FEATURE_INDICES
    )
    cluster_stats = (
        points.select("*", F.explode(restarts).alias("attempt", "centres"))
        .withColumn("nearest", _nearest_centroid(F.col("centres")))
        .withColumn("gap", F.expr("coalesce(nearest.gap, 1)"))
        .groupBy("attempt", "nearest.cluster")
        .agg(
            F.expr(f"array({means}) AS mean"),
            F.expr("sum(weight * gap) AS cost"),
            F.expr(f"min(if(gap > 0, {sample_expr}, NULL)) AS draw"),
        )
    )
    stats_by_restart = defaultdict(list)
    for row in sorted(cluster_stats.collect(), key=lambda row: row.cluster or 0):
        stats_by_restart[int(row.attempt)].append(row)
    return stats_by_restart


def _nearest_centroid(centroids: Column) -> Column:
    """Return the centroid nearest ``point``, with its ``cluster`` and squared distance ``gap``."""

    def with_distance(centroid: Column, index: Column) -> Column:
        sq_dist = sum(
            (F.col("point")[dim] - centroid[dim]) ** 2 for dim in _FEATURE_INDICES
        )
        return F.struct(
            sq_dist.alias("gap"), centroid.alias("centre"), index.alias("cluster")
        )

    return F.array_min(F.transform(centroids, with_distance))


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
