"""Link patients to their expression files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cohortlab.functions.parsing import extract_patient_id
from cohortlab.operators.clinical import clean_forms, deduplicate_forms
from cohortlab.operators.expression import build_expression_profiles, get_valid_lines
from cohortlab.operators.skew import salted_join


def with_patient_id(sample_map: DataFrame) -> DataFrame:
    """Add ``patient_id`` from the barcode prefix; null if the barcode is too short."""
    return sample_map.withColumn("patient_id", extract_patient_id(col("barcode")))


def link_samples(coded_forms: DataFrame, sample_map: DataFrame) -> DataFrame:
    """Join files to clinical forms through the sample map, returning one row per matched file.

    A file with several matches keeps the smallest by patient id and form. ``pairings`` counts all
    (sample map row, form) combinations, computed from counts to avoid a many-to-many join.
    """
    links = with_patient_id(sample_map).select("file", "patient_id").dropna()
    joined = salted_join(
        links, deduplicate_forms(coded_forms), "patient_id", spread_by="file"
    )
    return (
        joined.groupBy("file")
        .agg(
            F.min(struct(*coded_forms.columns)).alias("form"),
            F.sum("forms").alias("pairings"),
        )
        .select("file", "form.*", "pairings")
    )


def filter_measured_samples(samples: DataFrame, expression_raw: DataFrame) -> DataFrame:
    """Keep samples whose file has a valid line. Only the file names of the expression data are shuffled."""
    return samples.join(
        get_valid_lines(expression_raw).select("file").distinct().hint("merge"), "file"
    )


def build_sample_profiles(samples: DataFrame, expression_raw: DataFrame) -> DataFrame:
    """Build the expression profile of each linked file, joined with its clinical columns."""
    return build_expression_profiles(expression_raw, details=samples.drop("pairings"))


def build_cohort(
    clinical_raw: DataFrame, sample_map: DataFrame, expression_raw: DataFrame
) -> DataFrame:
    """Build the cohort: one profile per gene file of a patient with a valid form, with the five factors and the label.

    Exploding the profiles gives the fact table, with one row per file and gene.
    """
    return build_sample_profiles(
        link_samples(clean_forms(clinical_raw), sample_map), expression_raw
    )
