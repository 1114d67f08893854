"""Principal component analysis of the standardised files-by-genes matrix.

The gene covariance matrix is never formed for a large panel. Each distributed pass multiplies it
by a narrow block of vectors, and a block Krylov method selects the next block.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from cohortlab.functions.arrays import matrix_to_lists, split_batches_by_rows
from cohortlab.operators.panel import GenePanel
from cohortlab.operators.reduction import tree_reduce
from cohortlab.workspace import materialize

NUM_COMPONENTS = 5
# Approximate number of entries per block of vectors. A panel of up to 724 genes needs only one pass.
BLOCK_CELLS = 1 << 19
# The maximum residual of an eigenvector, relative to its eigenvalue, and the fraction of the largest
# eigenvalue below which an eigenvalue is treated as zero.
_TOLERANCE = 3e-3
_RANK_TOLERANCE = 1e-10


def _compute_top_eigenvectors(
    profiles: DataFrame, panel: GenePanel, n_components: int, block_cells: int
) -> np.ndarray:
    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix = panel.standardized(batch)
            return matrix.T @ (matrix @ block)

        return tree_reduce(profiles, multiply_batch, np.add, panel.rows_per_slice)

    block_width = min(len(panel), max(2 * n_components, block_cells // len(panel)))
    basis = cov_basis = np.empty((len(panel), 0))
    residuals = np.random.default_rng(0).standard_normal((len(panel), block_width))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis, cov_basis = np.hstack([basis, block]), np.hstack(
            [cov_basis, multiply_by_covariance(block)]
        )
        eigenvalues, rotation = (
            part[..., ::-1][..., : 4 * block_width]
            for part in np.linalg.eigh(basis.T @ cov_basis)
        )
        basis, cov_basis = basis @ rotation, cov_basis @ rotation
        residuals = (cov_basis - basis * eigenvalues)[:, :block_width]
        top_eigenvalues = eigenvalues[:n_components]
        zero_threshold = _RANK_TOLERANCE * eigenvalues[0]
        if not (
            np.linalg.norm(residuals[:, :n_components], axis=0)
            > _TOLERANCE * top_eigenvalues + zero_threshold
        ).any():
            eigenvectors = basis[:, :n_components][:, top_eigenvalues > zero_threshold]
            largest_loading = np.take_along_axis(
                eigenvectors, np.abs(eigenvectors).argmax(axis=0, keepdims=True), axis=0
            )
            return eigenvectors * np.sign(largest_loading)


def principal_component_scores(
    profiles: DataFrame,
    n_components: int = NUM_COMPONENTS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each ``file``'s ``score`` on each leading ``component``. A low-rank matrix yields fewer components.

    Constant genes are excluded and missing values are imputed with the gene's mean. Each component's
    sign is chosen so that its largest loading is positive.
    """
    profiles = materialize(profiles.select("file", "gene_id", "expression"))
    panel = GenePanel.of(profiles)
    eigenvectors = np.empty((0, 0))
    if len(panel):
        eigenvectors = _compute_top_eigenvectors(
            profiles.drop("file"), panel, n_components, block_cells
        )

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, panel.rows_per_slice):
            yield pa.record_batch(
                {
                    "file": batch["file"],
                    "scores": matrix_to_lists(panel.standardized(batch) @ eigenvectors),
                }
            )

    return (
        profiles.mapInArrow(project, "file string, scores array<double>")
        .select("file", posexplode("scores").alias("place", "score"))
        .select("file", (col("place") + 1).alias("component"), "score")
    )
