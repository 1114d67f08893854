"""Cluster samples into expression subtypes with k-means.

A single initialisation often merges a small subtype into a large one, so many are tried on a fixed-size
weighted sample (a coreset). The best few are then refined on all rows in shared passes.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    lit,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from cohortlab.functions.arrays import array_literal, lists_to_matrix
from cohortlab.models.linear import Scaling
from cohortlab.operators.reduction import tree_reduce
from cohortlab.operators.scatter import scatter_by_part
from cohortlab.operators.splits import SEED
from cohortlab.workspace import materialize

NUM_SUBTYPES = 4
NUM_INITS = 48
SAMPLE_ROWS = 4096

_NUM_REFINED_INITS = 4
_MAX_ITERATIONS = 100
# A run has converged when all its centroids move by less than this distance.
_CONVERGENCE_TOLERANCE = 0.01
# Standardised points within this squared distance are treated as identical.
_ZERO_DISTANCE_TOLERANCE = 1e-18


def _squared_distances(centroids: Sequence[np.ndarray]) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        diffs = zip_with("features", centroid, lambda x, c: x - c)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(array_literal(centroids, "array<double>"), squared_distance_to)


def _assign_clusters(points: DataFrame, centroids: Sequence[np.ndarray]) -> DataFrame:
    """Add the nearest centroid's 1-based index as ``centre`` and the squared distance to it as ``gap``."""
    with_distances = points.withColumn(
        "gaps", _squared_distances(centroids)
    ).withColumn("gap", array_min("gaps"))
    return with_distances.withColumn(
        "centre", array_position("gaps", col("gap")).cast("int")
    ).drop("gaps")


def _sample_coreset(points: DataFrame, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled points and their weights, favouring distant points to include outliers (Bachem et al., 2018)."""
    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)
    importance = 1 + squared_norm / size("features")
    sampling_key = (xxhash64(lit(seed), "file") / 2.0**64 + 0.5) / importance
    candidates = points.select(
        "features", importance.alias("importance"), sampling_key.alias("draw")
    )
    sample = candidates.orderBy("draw").limit(SAMPLE_ROWS).toArrow()
    threshold = sample["draw"][-1].as_py() if sample.num_rows == SAMPLE_ROWS else 1.0
    return lists_to_matrix(sample["features"].combine_chunks()), 1 / np.minimum(
        1, sample["importance"].to_numpy() * threshold
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centroids = []
    min_sq_distances = np.inf
    sampling_weights = weights
    for _ in range(n_clusters):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centroids[-1]).sum(axis=1)
        )
        sampling_weights = weights * (min_sq_distances + _ZERO_DISTANCE_TOLERANCE)
    return np.array(centroids)


def _compute_cluster_totals(
    points: np.ndarray, weights: np.ndarray, centroid_sets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's total weight and weighted sum of points, and the total cost, for each centroid set."""
    dot_products = (centroid_sets.reshape(-1, points.shape[1]) @ points.T).reshape(
        *centroid_sets.shape[:2], -1
    )
    sq_distances = (
        np.square(centroid_sets).sum(axis=2, keepdims=True)
        - 2 * dot_products
        + np.square(points).sum(axis=1)
    )
    member_weights = (
        sq_distances.argmin(axis=1, keepdims=True)
        == np.arange(centroid_sets.shape[1])[:, None]
    ) * weights
    return (
        member_weights.sum(axis=2),
        member_weights @ points,
        sq_distances.min(axis=1) @ weights,
    )


def _run_lloyd(
    centroid_sets: np.ndarray,
    compute_totals: Callable[[np.ndarray], tuple[np.ndarray, ...]],
) -> np.ndarray:
    """Run Lloyd's algorithm on each centroid set until convergence, and return the sets by ascending cost."""
    costs = np.zeros(len(centroid_sets))
    active = np.arange(len(centroid_sets))
    for _ in range(_MAX_ITERATIONS):
        previous = centroid_sets[active]
        sizes, sums, costs[active] = compute_totals(previous)
        centroid_sets[active] = np.divide(
            sums, sizes[..., None], out=previous.copy(), where=sizes[..., None] > 0
        )
        active = active[
            np.linalg.norm(centroid_sets[active] - previous, axis=2).max(axis=1)
            >= _CONVERGENCE_TOLERANCE
        ]
        if not len(active):
            break
    return centroid_sets[np.argsort(costs.astype(np.float32), kind="stable")]


def _fit_centroids(
    points: DataFrame, n_clusters: int, n_inits: int, seed: int
) -> list[np.ndarray]:
    def compute_global_totals(centroid_sets: np.ndarray) -> tuple[np.ndarray, ...]:
        def compute_batch_totals(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            return _compute_cluster_totals(
                lists_to_matrix(batch["features"]),
                np.ones(batch.num_rows),
                centroid_sets,
            )

        return tree_reduce(points.select("features"), compute_batch_totals)

    coreset = _sample_coreset(points, seed)
    rng = np.random.default_rng(seed)
    initial_sets = np.array(
        [_init_kmeans_plus_plus(*coreset, n_clusters, rng) for _ in range(n_inits)]
    )
    best_sets = _run_lloyd(
        initial_sets,
        lambda centroid_sets: _compute_cluster_totals(*coreset, centroid_sets),
    )[:_NUM_REFINED_INITS]
    return list(_run_lloyd(best_sets, compute_global_totals)[0])


def find_subtypes(
    vectors: DataFrame,
    n_subtypes: int = NUM_SUBTYPES,
    n_inits: int = NUM_INITS,
    seed: int = SEED,
) -> DataFrame:
    """Return each file's ``subtype``, its ``distance`` to that subtype's centroid, and the subtype's mean label.

    Features are standardised over all files. Fewer than ``n_subtypes`` are returned only if there are fewer distinct points.
    """
    global_scatter = scatter_by_part(vectors, col("features"), lit([0])).get((0, 0))
    points, centroids, clusters = vectors, [], {}
    if global_scatter is not None:
        scaling = Scaling(global_scatter.mean, global_scatter.inverse_deviation())
        points = materialize(
            vectors.select("file", "label", scaling.scaled_features().alias("features"))
        )
        centroids = _fit_centroids(points, n_subtypes, n_inits, seed)
    while centroids:
        features_with_label = array_append("features", col("label"))
        clusters = scatter_by_part(
            _assign_clusters(points, centroids), features_with_label, array("centre")
        )
        if len(clusters) == n_subtypes:
            break
        # A cluster is empty: reseed it with the point farthest from its nearest centroid.
        means = [cluster.mean[:-1] for cluster in clusters.values()]
        farthest = _assign_clusters(points, means).orderBy(desc("gap"), "file").first()
        if farthest.gap <= _ZERO_DISTANCE_TOLERANCE:
            break
        centroids = [*means, np.array(farthest.features)]

    subtype = array_position(
        array_literal([cluster_id for _, cluster_id in clusters], "int"), col("centre")
    ).cast("int")
    sq_distances = _squared_distances(
        [cluster.mean[:-1] for cluster in clusters.values()]
    )
    metastasis_rates = array_literal(
        [cluster.mean[-1] for cluster in clusters.values()]
    )
    return _assign_clusters(points, centroids).select(
        "file",
        "label",
        subtype.alias("subtype"),
        sqrt(element_at(sq_distances, subtype)).alias("distance"),
        element_at(metastasis_rates, subtype).alias("metastasis_rate"),
    )
