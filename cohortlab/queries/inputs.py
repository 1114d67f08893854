"""Shared loaders that build query inputs from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.clinical import clean_forms
from cohortlab.operators.cohort import link_samples, build_sample_profiles
from cohortlab.operators.expression import build_expression_profiles
from cohortlab.operators.matrix import FeatureMatrix
from cohortlab.sources.tables import read_table


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = clean_forms(read_table(spark, data_dir, "clinical_raw"))
    return link_samples(forms, read_table(spark, data_dir, "sample_map"))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expression profiles of all gene files, including files with no matching patient."""
    return build_expression_profiles(read_table(spark, data_dir, "expression_raw"))


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sample_profiles(
        load_samples(spark, data_dir), read_table(spark, data_dir, "expression_raw")
    )


def load_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return FeatureMatrix.of(load_cohort(spark, data_dir))


def load_study_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the raw clinical, sample map and expression tables, in that order."""
    return [
        read_table(spark, data_dir, name)
        for name in ("clinical_raw", "sample_map", "expression_raw")
    ]
