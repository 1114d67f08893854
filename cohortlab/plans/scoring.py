"""Train and save the regression model, then use it to score patients with an unknown outcome."""

from pyspark.sql import DataFrame

from cohortlab.models.design import HOLDOUT_FIT, Design
from cohortlab.models.regression import fit_regression
from cohortlab.models.store import load_model, save_model
from cohortlab.operators.clinical import clean_forms, get_unstaged_forms
from cohortlab.operators.cohort import link_samples
from cohortlab.operators.expression import pack_line_fragments
from cohortlab.operators.matrix import (
    FeatureMatrix,
    assemble_features,
    get_incomplete_files,
)
from cohortlab.operators.profiles import MIN_PER_FILE_PACKING, filter_genes, pack_lines
from cohortlab.plans.preprocessing import report_incomplete_files
from cohortlab.workspace import materialize


def train_and_save(matrix: FeatureMatrix, model_path: str) -> None:
    """Fit the regression on the training set of the holdout split and save it with its gene IDs."""
    model = fit_regression(Design.holdout(matrix.vectors))[HOLDOUT_FIT]
    save_model(matrix.assembled.sparkSession, model, matrix.gene_ids, model_path)


def score_unstaged(
    model_path: str,
    clinical_raw: DataFrame,
    sample_map: DataFrame,
    expression_raw: DataFrame,
    report_path: str,
) -> DataFrame:
    """Apply the saved model to files outside the cohort whose patient is missing only a node stage.

    Only the model's genes are shuffled. Files missing any of those genes are reported at ``report_path``.
    """
    model = load_model(clinical_raw.sparkSession, model_path)
    staged_files = link_samples(clean_forms(clinical_raw), sample_map).select("file")
    unstaged = link_samples(get_unstaged_forms(clinical_raw), sample_map).join(
        staged_files, "file", "left_anti"
    )

    def pack_model_genes(lines: DataFrame) -> DataFrame:
        return filter_genes(pack_line_fragments(lines), model.gene_ids, and_first=True)

    profiles = pack_lines(
        expression_raw,
        pack_model_genes,
        MIN_PER_FILE_PACKING,
        details=unstaged.drop("pairings"),
    )
    assembled = materialize(assemble_features(profiles, model.gene_ids))
    report_incomplete_files(get_incomplete_files(assembled), report_path)
    return model.score(assembled)
