"""Refresh a completed study with corrected forms, withdrawals and redelivered files."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from cohortlab.models.design import Design
from cohortlab.models.regression import fit_regression
from cohortlab.operators import deliveries, network, revisions
from cohortlab.operators.clinical import clean_forms
from cohortlab.operators.cohort import build_cohort, link_samples
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.operators.selection import NUM_SELECTED_GENES
from cohortlab.plans.preprocessing import store_facts
from cohortlab.plans.study import (
    DEFAULT_SETTINGS,
    StudySettings,
    outputs_in,
    write_outputs,
)
from cohortlab.sources.tables import write_table
from cohortlab.workspace import cached


def _build_findings(
    matrix: FeatureMatrix, scores: DataFrame, edge_threshold: float, version: str
) -> DataFrame:
    """Return a row with ``kind``, ``item`` and value for each sample, selected gene, edge and holdout prediction."""

    def to_findings(
        kind: str, df: DataFrame, item: Column, value_col: str
    ) -> DataFrame:
        projected = df.select(lit(kind), item.cast("string"), value_col, lit(True))
        return projected.toDF("kind", "item", f"{version}_value", f"in_{version}")

    edges = network.network_edges(
        matrix.selected, network.pair_correlations(matrix), edge_threshold
    )
    finding_dfs = (
        to_findings("sample", matrix.assembled, col("file"), "label"),
        to_findings("gene", matrix.selected, col("gene_id"), "r"),
        to_findings("edge", edges, concat_ws(",", "gene_a", "gene_b"), "weight"),
        to_findings("prediction", scores, col("file"), "score"),
    )
    return functools.reduce(DataFrame.union, finding_dfs)


def refresh_study(
    clinical_raw: DataFrame,
    sample_map: DataFrame,
    expression_raw: DataFrame,
    clinical_revisions: DataFrame,
    file_deliveries: DataFrame,
    output_folder: str,
    genes: int = NUM_SELECTED_GENES,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rerun the study on each patient's latest form and each file's latest delivery, and report what changed.

    Writes the cohort's ``facts``, the four study outputs and the ``changes`` report to ``output_folder``.
    Each is fully overwritten and depends only on the inputs, so no data from withdrawn patients remains
    and an interrupted run can safely be restarted.

    The report lists every ``kind`` and ``item`` in the original or refreshed study, with its
    ``old_value``, ``new_value`` and a ``status`` of ``added``, ``removed`` or ``kept``.
    """
    forms = clean_forms(revisions.apply_revisions(clinical_raw, clinical_revisions))
    samples = link_samples(forms, sample_map).drop("pairings")
    with cached(
        deliveries.get_current_profiles(expression_raw, file_deliveries, samples)
    ) as cohort:
        store_facts(cohort, f"{output_folder}/facts")
        new_matrix = FeatureMatrix.of(cohort, genes)
    new_outputs = write_outputs(
        new_matrix,
        Design.holdout(new_matrix.vectors),
        settings,
        outputs_in(output_folder),
    )

    old_matrix = FeatureMatrix.of(
        build_cohort(clinical_raw, sample_map, expression_raw), genes
    )
    old_design = Design.holdout(old_matrix.vectors)
    old_scores = old_design.held_out_scores(
        fit_regression(old_design, settings.steps, settings.step_size)
    )

    old_findings = _build_findings(
        old_matrix, old_scores, settings.edge_threshold, "old"
    )
    new_findings = _build_findings(
        new_matrix, new_outputs.regression_scores, settings.edge_threshold, "new"
    )
    status = (
        when(isnull("in_old"), "added")
        .when(isnull("in_new"), "removed")
        .otherwise("kept")
        .alias("status")
    )
    changes = old_findings.join(new_findings, ["kind", "item"], "full").select(
        "kind", "item", status, "old_value", "new_value"
    )
    return write_table(changes, f"{output_folder}/changes")
