"""Select a model by cross-validation on the training files, then evaluate it once on the holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from cohortlab.functions.statistics import round_for_comparison
from cohortlab.models.classifiers import fit_svm
from cohortlab.models.design import HOLDOUT_FIT, Design
from cohortlab.models.regression import fit_regression
from cohortlab.models.store import save_model
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.operators.roc import area_under_curve
from cohortlab.operators.selection import NUM_SELECTED_GENES
from cohortlab.plans.cross_validation import Experiment, cross_validate
from cohortlab.plans.study import write_holdout_scores
from cohortlab.sources.predictions import read_predictions
from cohortlab.workspace import materialize

# The regression model (None) and the SVM with two regularization values.
CANDIDATES = (None, 1, 10)
SEEDS = range(1, 6)


def select_model(
    cohort: DataFrame,
    output_folder: str,
    candidates: Sequence[float | None] = CANDIDATES,
    seeds: Sequence[int] = SEEDS,
    genes: int = NUM_SELECTED_GENES,
) -> DataFrame:
    """Return stratified cross-validation results per candidate and seed, with ``holdout_auc`` for the ``chosen`` one.

    A candidate is an SVM regularization parameter, or None for the regression model. The highest mean AUC
    is selected, and ties go to the first listed. The fold ``predictions`` and their run list, the best
    ``model`` and its ``holdout`` predictions are written to ``output_folder``, overwriting existing outputs.
    """
    matrix = FeatureMatrix.of(cohort, genes)
    design = Design.holdout(matrix.vectors)
    train_df = design.rows.where(col("split") == "train").select(
        *matrix.vectors.columns
    )
    experiments = [Experiment(seeds, candidate) for candidate in candidates]
    runs = materialize(
        cross_validate(train_df, output_folder, experiments, stratified=True)
    )

    mean_auc_by_setting = dict(
        runs.dropna(subset="mean_auc")
        .select("setting", round_for_comparison(col("mean_auc")))
        .collect()
    )
    best_experiment = max(
        experiments,
        key=lambda experiment: mean_auc_by_setting.get(experiment.setting, -1),
    )
    models = (
        fit_regression(design)
        if best_experiment.model == "regression"
        else fit_svm(design, best_experiment.svm_regularization)
    )
    save_model(
        cohort.sparkSession,
        models[HOLDOUT_FIT],
        matrix.gene_ids,
        f"{output_folder}/model",
    )
    write_holdout_scores(design, models, f"{output_folder}/holdout")
    holdout_metrics = area_under_curve(
        read_predictions(cohort.sparkSession, f"{output_folder}/holdout"), group=[]
    ).first()

    candidate_name = when(
        col("model") == "svm", concat_ws(" ", "model", "setting")
    ).otherwise(col("model"))
    is_chosen = col("setting") == best_experiment.setting
    holdout_auc = when(is_chosen, lit(holdout_metrics.auc).cast("double")).alias(
        "holdout_auc"
    )
    return runs.select(
        candidate_name.alias("candidate"),
        "seed",
        "files",
        "auc",
        "mean_auc",
        is_chosen.alias("chosen"),
        holdout_auc,
    )
