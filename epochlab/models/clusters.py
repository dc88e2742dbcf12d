"""Cluster glance behaviour with k-means on each epoch's glance label proportions.

A single k-means run can converge to a poor local optimum, so many runs are fitted in parallel. They
are initialized with k-means++ and refined with Lloyd's algorithm, both over all distinct profiles.
Each pass over the profiles is shared by all runs. Only the centers are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.operators.groups import repartition_for_parallelism

_NUM_RUNS = 32
_AXES = range(len(study.GLANCE_LABELS))

# A run has converged when at most this fraction of epochs is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.01

Centers = list[list[float]]


def build_glance_profiles(labels: DataFrame) -> DataFrame:
    """Return ``(file, n_rows, profile)``; a profile holds the six glance label proportions."""
    label = F.col("label")
    proportions = [
        F.count_if(label == name) / F.count("*") for name in study.GLANCE_LABELS
    ]
    return (
        labels.filter(label.isin(*study.GLANCE_LABELS))
        .groupBy("file")
        .agg(F.count("*").alias("n_rows"), F.array(*proportions).alias("profile"))
    )


def _literal(value: Sequence, data_type: str = "array<array<double>>") -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _squared_distances(centers_col: str, num_centers: int) -> Column:
    """Return the squared distance from the profile to each center in ``centers_col``."""
    distance_exprs = (
        " + ".join(
            f"pow(profile[{axis}] - {centers_col}[{i}][{axis}], 2)" for axis in _AXES
        )
        for i in range(num_centers)
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_center(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _compute_distances_per_run(
    points: DataFrame, **centers: Mapping[int, Centers]
) -> DataFrame:
    """Return one row per point and ``run``, with distances to each of the run's sets of centers."""
    runs = [
        {
            "run": run,
            **{name: centers_by_run[run] for name, centers_by_run in centers.items()},
        }
        for run in next(iter(centers.values()))
    ]
    fields = ", ".join(f"{name}: array<array<double>>" for name in centers)
    exploded = points.select(
        "*", F.inline(_literal(runs, f"array<struct<run: int, {fields}>>"))
    )
    return exploded.withColumns(
        {name: _squared_distances(name, len(runs[0][name])) for name in centers}
    )


def _init_centers(points: DataFrame, k: int, seed: int) -> dict[int, Centers]:
    """Initialize each run's centers with k-means++.

    Taking the smallest exponential variate samples a point in proportion to its weight.
    """
    centers = {run: [] for run in range(_NUM_RUNS)}
    for step in range(k):
        sample_hash = F.xxhash64(F.lit(seed), F.lit(step), "run", "profile")
        uniform = (F.shiftrightunsigned(sample_hash, 11) + 1) / 2.0**53
        weight = F.col("epochs") * F.coalesce(F.array_min("distances"), F.lit(1.0))
        sampled_profile = F.min_by(
            "profile", F.try_divide(-F.ln(uniform), weight)
        ).alias("profile")
        samples = (
            _compute_distances_per_run(points, distances=centers)
            .groupBy("run")
            .agg(sampled_profile)
        )
        for run, profile in samples.dropna().collect():
            centers[run].append(profile)
    return centers


def _assign_clusters(
    points: DataFrame,
    centers: Mapping[int, Centers],
    previous_centers: Mapping[int, Centers],
) -> dict[int, list[Row]]:
    """Return each run's clusters with their size, mean, cost and newly assigned epoch count."""
    epochs = F.col("epochs")
    mean = [F.sum(epochs * F.col("profile")[axis]) / F.sum(epochs) for axis in _AXES]
    summary = (
        _compute_distances_per_run(points, now=centers, before=previous_centers)
        .groupBy("run", _nearest_center("now").alias("cluster_id"))
        .agg(
            F.sum(epochs).alias("epochs"),
            F.sum(
                F.when(
                    _nearest_center("now") != _nearest_center("before"), epochs
                ).otherwise(0)
            ).alias("moved"),
            F.sum(epochs * F.array_min("now")).alias("cost"),
            F.array(*mean).alias("mean"),
        )
    )
    clusters = defaultdict(list)
    for cluster in sorted(summary.collect()):
        clusters[cluster.run].append(cluster)
    return clusters


def _fit_best_run(
    points: DataFrame, centers: dict[int, Centers]
) -> tuple[Centers, list[Row]]:
    """Iterate each run until it converges or would produce an empty cluster.

    Returns the centers and clusters of the lowest-cost run, preferring runs that converged.
    """
    clusters, finished_runs = _assign_clusters(points, centers, centers), []
    while clusters:
        means = {
            run: [cluster.mean for cluster in run_clusters]
            for run, run_clusters in clusters.items()
        }
        active_runs = {}
        for run, new_clusters in _assign_clusters(points, means, centers).items():
            has_empty_cluster = len(new_clusters) < len(clusters[run])
            if (
                has_empty_cluster
                or sum(
                    row.moved - _CONVERGENCE_TOLERANCE * row.epochs
                    for row in new_clusters
                )
                <= 0
            ):
                cost = sum(row.cost for row in clusters[run])
                finished_runs.append(
                    (has_empty_cluster, cost, run, centers[run], clusters[run])
                )
            else:
                active_runs[run] = new_clusters
        centers, clusters = means, active_runs
    return min(finished_runs, default=([], []))[-2:]


def cluster_profiles(
    profiles: DataFrame, k: int = 4, seed: int = study.DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Group profiles into ``k`` non-empty clusters, capped at the number of distinct profiles.

    Returns the profiles with ``cluster_id`` and ``distance`` to their cluster's mean, and a table
    with the size and the mean profile of each cluster.
    """
    profiles = storage.materialize(profiles)
    points = profiles.groupBy("profile").agg(F.count("*").alias("epochs"))
    points = storage.materialize(repartition_for_parallelism(points))
    centers, clusters = _fit_best_run(points, _init_centers(points, k, seed))

    means = [cluster.mean for cluster in clusters]
    assignments = (
        profiles.withColumns({"_centers": _literal(centers), "_means": _literal(means)})
        .withColumn("_centers", _squared_distances("_centers", len(centers)))
        .withColumn("cluster_id", _nearest_center("_centers"))
        .withColumn(
            "distance",
            F.sqrt(F.get(_squared_distances("_means", len(means)), "cluster_id")),
        )
        .drop("_centers", "_means")
    )
    columns = {
        "cluster_id": pa.array(
            [cluster.cluster_id for cluster in clusters], pa.int32()
        ),
        "epochs": pa.array([cluster.epochs for cluster in clusters], pa.int64()),
        **dict(zip(study.GLANCE_LABELS, np.reshape(means, (-1, len(_AXES))).T)),
    }
    return assignments, profiles.sparkSession.createDataFrame(pa.table(columns))
