"""Select genes jointly by recursive feature elimination with a linear SVM (Guyon et al., 2002)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cohortlab.models.classifiers import SVM_REGULARIZATION
from cohortlab.models.margin_search import MarginSearch, Objective, run_searches
from cohortlab.operators.panel import GenePanel
from cohortlab.operators.profiles import filter_genes
from cohortlab.operators.selection import NUM_SELECTED_GENES
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import materialize

ELIMINATION_FRACTION = 0.3
# These fits only need to rank the weights, so a looser tolerance than a final model's is sufficient.
_TOLERANCE = 2e-3
# Filter the stored profiles to the remaining genes whenever the gene count has shrunk by this factor.
_NARROWING_FACTOR = 5


def _fit_svm(profiles: DataFrame, panel: GenePanel, search: MarginSearch) -> None:
    def get_training_data(
        batch: pa.RecordBatch, _
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(panel.standardized(batch), batch["label"].to_numpy())]

    run_searches(profiles, {"svm": search}, get_training_data, panel.rows_per_slice)


def run_recursive_gene_elimination(
    cohort: DataFrame,
    k: int = NUM_SELECTED_GENES,
    elimination_fraction: float = ELIMINATION_FRACTION,
    regularization: float = SVM_REGULARIZATION,
) -> DataFrame:
    """Return the ``k`` selected genes with their final ``weight`` and their ``gene_rank`` by absolute weight.

    Each fit uses all files and the remaining standardised genes, with missing values imputed with the
    gene's mean. The ``elimination_fraction`` of genes with the smallest absolute weights is then dropped,
    and the next fit is warm-started from the remaining weights. Unlike ranking by correlation, this scores
    a gene by what it adds to the others. A single-class cohort returns no rows.
    """
    if not 0 < elimination_fraction <= 1:
        raise ValueError("the dropped share must be above 0 and at most 1")
    schema = "gene_id int, gene_rank int, weight double"
    profiles = materialize(cohort.select("label", "gene_id", "expression"))
    class_sizes = profiles.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    panel = GenePanel.of(profiles)
    if not (all(class_sizes) and len(panel)):
        return create_local_dataframe(cohort.sparkSession, [], schema)

    n_stored_genes = len(panel)
    objective = Objective(
        hinge=True, regularization=regularization, tolerance=_TOLERANCE
    )
    search = MarginSearch(objective, len(panel), class_sizes)
    while True:
        _fit_svm(profiles, panel, search)
        weights = search.coefficients[:-1]
        ranking = np.argsort(-np.abs(weights).round(9), kind="stable")
        if len(panel) <= k:
            selected_genes = [
                (panel.ids[index], rank, weights[index])
                for rank, index in enumerate(ranking, start=1)
            ]
            return create_local_dataframe(cohort.sparkSession, selected_genes, schema)
        retained_indices = np.sort(
            ranking[: max(k, math.floor(len(panel) * (1 - elimination_fraction)))]
        )
        panel, search = panel[retained_indices], search.restricted_to(retained_indices)
        if n_stored_genes >= _NARROWING_FACTOR * len(panel):
            profiles = materialize(filter_genes(profiles, panel.ids))
            n_stored_genes = len(panel)
