"""Queries that train metastasis models and use them to score samples."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlab.models.classifiers import SvmSetting, fit_svm, fit_svms
from cohortlab.models.design import HOLDOUT_FIT, Design
from cohortlab.models.linear import build_weight_table
from cohortlab.models.regression import fit_lasso, fit_regression
from cohortlab.operators.evaluation import run_delong_test, compute_subgroup_metrics
from cohortlab.operators.matrix import with_clinical_factors
from cohortlab.plans import cross_validation, site_holdout
from cohortlab.plans.model_selection import select_model
from cohortlab.plans.nonlinear import run_forest_study
from cohortlab.plans.reports import report_patient_risks
from cohortlab.plans.scoring import score_unstaged, train_and_save
from cohortlab.plans.study import evaluate_holdout, write_holdout_scores
from cohortlab.queries.inputs import load_cohort, load_matrix, load_study_inputs
from cohortlab.sources.tables import read_table
from cohortlab.workspace import materialize, create_work_directory

SVM_REGULARIZATIONS = (1, 10)

_WEIGHT_COLUMNS = ("position", "gene_id", "weight")
_FOLD_SCORE_COLUMNS = ("file", "fold", "label", "score")


def regression_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear regression scores for the holdout set, and also write them as label and score lines."""
    design = Design.holdout(load_matrix(spark, data_dir).vectors)
    return write_holdout_scores(
        design,
        fit_regression(design),
        f"{create_work_directory(spark, 'holdout')}/regression",
    )


def svm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw linear SVM margins for the holdout set, and also write them as label and score lines."""
    design = Design.holdout(load_matrix(spark, data_dir).vectors)
    return write_holdout_scores(
        design, fit_svm(design), f"{create_work_directory(spark, 'holdout')}/svm"
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout AUC of the regression and the SVM, with 95% confidence intervals."""
    return evaluate_holdout(Design.holdout(load_matrix(spark, data_dir).vectors))


def balanced_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout margins from an SVM with balanced class weights, which compensate for class imbalance."""
    design = Design.holdout(load_matrix(spark, data_dir).vectors)
    return design.held_out_scores(fit_svm(design, balanced=True)).select(
        "file", "label", "score"
    )


def regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression weight of each clinical factor and gene, with the intercept at position 0."""
    matrix = load_matrix(spark, data_dir)
    model = fit_regression(Design.holdout(matrix.vectors))[HOLDOUT_FIT]
    return build_weight_table(spark, model, matrix.gene_ids).select(*_WEIGHT_COLUMNS)


def lasso_variable_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse lasso regression weights, which are exactly zero for unselected features."""
    matrix = load_matrix(spark, data_dir)
    model = fit_lasso(Design.holdout(matrix.vectors))[HOLDOUT_FIT]
    return build_weight_table(spark, model, matrix.gene_ids).select(*_WEIGHT_COLUMNS)


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM weight of each feature at regularisation 1 and 10."""
    matrix = load_matrix(spark, data_dir)
    fitted = fit_svms(
        Design.holdout(matrix.vectors), *map(SvmSetting, SVM_REGULARIZATIONS)
    )
    tables = (
        build_weight_table(spark, models[HOLDOUT_FIT], matrix.gene_ids).withColumn(
            "regularization", lit(regularization)
        )
        for regularization, models in zip(SVM_REGULARIZATIONS, fitted, strict=True)
    )
    weights = functools.reduce(DataFrame.unionByName, tables)
    return weights.where(col("position") > 0).select("regularization", *_WEIGHT_COLUMNS)


def regression_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-fold regression score from five-fold cross-validation."""
    design = Design.kfold(load_matrix(spark, data_dir).vectors)
    return design.held_out_scores(fit_regression(design)).select(*_FOLD_SCORE_COLUMNS)


def svm_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-fold SVM margin from five-fold cross-validation."""
    design = Design.kfold(load_matrix(spark, data_dir).vectors)
    return design.held_out_scores(fit_svm(design)).select(*_FOLD_SCORE_COLUMNS)


def metastasis_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-sample probability of metastasis from a logistic model."""
    return cross_validation.out_of_sample_probabilities(
        load_matrix(spark, data_dir).vectors
    )


def leak_free_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated regression scores, with folds grouped by patient and gene selection inside each fold."""
    return cross_validation.leak_free_scores(load_cohort(spark, data_dir))


def cross_validation_optimism(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression's cross-validated AUC and errors with and without the study's two leaks."""
    return cross_validation.measure_optimism(load_cohort(spark, data_dir))


def cross_validation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled AUC of 25 regression and SVM cross-validation runs, with intervals per setting."""
    return cross_validation.run_cross_validation(
        load_cohort(spark, data_dir), create_work_directory(spark, "cross-validation")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the regression and the SVM differ in cross-validated AUC, tested on the same samples."""
    design = Design.kfold(load_matrix(spark, data_dir).vectors)
    scores = design.held_out_scores(fit_regression(design), fit_svm(design))
    paired = scores.groupBy("file", "label").pivot("variant", [0, 1]).max("score")
    return run_delong_test(
        paired.toDF("file", "label", "regression_score", "svm_score"),
        "regression",
        "svm",
    )


def site_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-site-out regression scores, to test generalisation to a new collection site."""
    return site_holdout.site_holdout_scores(load_cohort(spark, data_dir))


def model_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of the regression and two SVMs by stratified cross-validation, save it and test it on the holdout."""
    return select_model(
        load_cohort(spark, data_dir), create_work_directory(spark, "model-selection")
    )


def gene_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated regression's quality with ever more genes, starting from none."""
    return cross_validation.sweep_gene_counts(load_matrix(spark, data_dir))


def ridge_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated quality of the converged regression at four penalties."""
    return cross_validation.sweep_ridge_penalties(load_matrix(spark, data_dir).vectors)


def subgroup_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated regression's AUC and errors by gender, smoking and tumour size."""
    design = Design.kfold(with_clinical_factors(load_matrix(spark, data_dir).vectors))
    return compute_subgroup_metrics(
        materialize(design.held_out_scores(fit_regression(design)))
    )


def unstaged_patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the regression, then score patients whose lymph nodes were not assessed."""
    folder = create_work_directory(spark, "unstaged")
    train_and_save(load_matrix(spark, data_dir), f"{folder}/model")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("clinical_raw", "sample_map", "expression_raw")
    )
    return score_unstaged(
        f"{folder}/model", *tables, report_path=f"{folder}/incomplete_files"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated regression on growing shares of its training files, to show whether more would help."""
    return cross_validation.learning_curve(load_matrix(spark, data_dir).vectors)


def patient_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's out-of-sample score with the top five contributing clinical factors or genes."""
    return report_patient_risks(
        *load_study_inputs(spark, data_dir), create_work_directory(spark, "risks")
    )


def nonlinear_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-sample probability of metastasis from a random forest trained on all genes."""
    return run_forest_study(
        *load_study_inputs(spark, data_dir), create_work_directory(spark, "forests")
    ).probabilities
