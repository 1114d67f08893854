"""Queries that assemble, split, scale and explore the samples' feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.models.components import principal_component_scores
from cohortlab.models.design import Design
from cohortlab.models.subtypes import find_subtypes
from cohortlab.operators import splits
from cohortlab.operators.cohort import filter_measured_samples
from cohortlab.operators.matrix import flatten, select_gene_features
from cohortlab.plans.preprocessing import store_feature_matrix
from cohortlab.queries.inputs import load_matrix, load_profiles, load_samples
from cohortlab.sources.tables import read_table
from cohortlab.workspace import create_work_directory


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled feature matrix of clinical factors and selected genes, and return it in long format."""
    matrix = load_matrix(spark, data_dir)
    stored = store_feature_matrix(matrix, create_work_directory(spark, "matrix"))
    return flatten(stored, matrix.gene_ids).select(
        "file", "position", "gene_id", "label", "value"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the samples consecutively and hold out the first 20% as the test set."""
    return splits.holdout_split(
        load_matrix(spark, data_dir).vectors.select("file", "label")
    )


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the numbered samples into five contiguous folds and flag patients who appear in more than one."""
    samples = load_matrix(spark, data_dir).vectors.select("file", "patient_id", "label")
    return splits.flag_shared_patients(splits.kfold_split(samples))


def stratified_kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples into five stratified folds that preserve the cohort's class balance."""
    return splits.stratified_kfold_split(
        load_matrix(spark, data_dir).vectors.select("file", "label")
    )


def patient_kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples into five folds grouped by patient, before gene selection."""
    samples = filter_measured_samples(
        load_samples(spark, data_dir), read_table(spark, data_dir, "expression_raw")
    )
    return splits.patient_kfold_split(samples.select("file", "patient_id", "label"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale all features using training set statistics, and return them in long format."""
    matrix = load_matrix(spark, data_dir)
    scaled = Design.holdout(matrix.vectors).scaled_rows()
    return flatten(scaled, matrix.gene_ids).select("file", "position", "split", "value")


def expression_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each gene file onto the top five principal components of all genes."""
    return principal_component_scores(load_profiles(spark, data_dir))


def expression_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the samples into four clusters by their selected genes and report each cluster's metastasis rate."""
    return find_subtypes(select_gene_features(load_matrix(spark, data_dir).vectors))
