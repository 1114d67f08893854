"""Compute an activity score per module and file: the first principal component of the module's genes.

All modules share the same passes over the profiles. Each pass multiplies a few vectors per
module by that module's covariance matrix, which is never formed explicitly.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode, var_pop, when

from cohortlab.functions.arrays import (
    array_literal,
    matrix_to_lists,
    split_batches_by_rows,
)
from cohortlab.operators import moments
from cohortlab.operators.panel import GenePanel
from cohortlab.operators.reduction import tree_reduce
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import materialize

_SUBSPACE_DIM = 12
# Iteration stops when a pass increases no module's variance by more than this fraction.
_TOLERANCE = 1e-4


def _compute_top_eigenvectors(
    profiles: DataFrame, panel: GenePanel, module_columns: list[np.ndarray]
) -> list[np.ndarray]:
    """Find each module's top eigenvector by subspace iteration. ``module_columns`` holds indices into the panel."""

    def multiply_by_covariance(blocks: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        def multiply_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            matrix = panel.standardized(batch)
            return tuple(
                matrix[:, cols].T @ (matrix[:, cols] @ block)
                for cols, block in zip(module_columns, blocks, strict=True)
            )

        return (
            tree_reduce(
                profiles.drop("file"),
                multiply_batch,
                rows_per_slice=panel.rows_per_slice,
            )
            or ()
        )

    rng = np.random.default_rng(0)
    products, prev_variances = [
        rng.standard_normal((len(cols), _SUBSPACE_DIM)) for cols in module_columns
    ], np.zeros(len(module_columns))
    while True:
        blocks = [np.linalg.qr(product).Q for product in products]
        products = multiply_by_covariance(blocks)
        decompositions = [
            np.linalg.eigh(block.T @ product)
            for block, product in zip(blocks, products, strict=True)
        ]
        variances = np.array([eigenvalues[-1] for eigenvalues, _ in decompositions])
        if not (variances > prev_variances * (1 + _TOLERANCE)).any():
            return [
                block @ rotation[:, -1]
                for block, (_, rotation) in zip(blocks, decompositions, strict=True)
            ]
        prev_variances = variances


def compute_module_activities(
    profiles: DataFrame, modules: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each file's ``activity`` in every module of two or more genes, with its ``label`` from ``labels``.

    ``variance_share`` is the fraction of the module's standardised variance that the activity explains, and
    ``r`` is its correlation with the label. The activity's sign is chosen so that ``r`` is non-negative.
    ``profiles`` is read several times, so pass a materialised table.
    """
    genes = (
        modules.where(col("module_size") > 1)
        .select("gene_id", "module_id")
        .toArrow()
        .sort_by("gene_id")
    )
    panel = GenePanel.of(profiles)
    panel = panel[np.isin(panel.ids, genes["gene_id"])]
    module_ids, module_sizes = np.unique(genes["module_id"], return_counts=True)
    module_columns = np.split(
        np.argsort(genes["module_id"].to_numpy(), kind="stable"),
        np.cumsum(module_sizes),
    )[:-1]
    eigenvectors = _compute_top_eigenvectors(profiles, panel, module_columns)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, panel.rows_per_slice):
            matrix = panel.standardized(batch)
            scores = np.reshape(
                [
                    matrix[:, cols] @ vector
                    for cols, vector in zip(module_columns, eigenvectors)
                ],
                (-1, batch.num_rows),
            )
            yield pa.record_batch(
                {"file": batch["file"], "activities": matrix_to_lists(scores.T)}
            )

    projected = profiles.mapInArrow(project, "file string, activities array<double>")
    labelled = materialize(
        projected.join(labels.select("file", "label"), "file", "left")
    )
    activities = labelled.select(
        "file", "label", posexplode("activities").alias("place", "activity")
    )
    # A standardised gene's sum of squares is n - 1, where n is the number of files that have the gene.
    total_sum_of_squares = get(
        array_literal([(panel.files[cols] - 1).sum() for cols in module_columns]),
        "place",
    )
    explained_variance = activities.groupBy("place").agg(
        (var_pop("activity") * count("*") / total_sum_of_squares).alias(
            "variance_share"
        )
    )
    label_moments = moments.compute_moments(
        activities.dropna(subset="label"), ["place"], "activity"
    )
    module_stats = explained_variance.join(
        label_moments.select("place", moments.label_correlation().alias("r")),
        "place",
        "left",
    )
    return activities.join(
        broadcast_if_small(module_stats, len(module_columns)), "place"
    ).select(
        get(array_literal(module_ids, "int"), "place").alias("module_id"),
        "file",
        get(array_literal(module_sizes, "bigint"), "place").alias("module_size"),
        "label",
        when(col("r") < 0, -col("activity"))
        .otherwise(col("activity"))
        .alias("activity"),
        "variance_share",
        F.abs("r").alias("r"),
    )
