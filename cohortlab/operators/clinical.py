"""Validate and recode clinical forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortlab.functions import recoding
from cohortlab.functions.parsing import parse_decimal

# The clinical factors, in the order they appear at the start of a feature vector.
CLINICAL_FACTORS = ("gender_code", "age", "smoking", "tumor_size", "tumor_age")


def _recoded_columns() -> dict[str, Column]:
    """Return the recoding expressions. Their order also sets the precedence when deduplicating conflicting forms."""
    days_to_birth = col("days_to_birth")
    return {
        "gender_code": recoding.gender_code(col("gender")),
        "tumor_size": recoding.encode_tumor_size(col("tumor_stage")),
        "label": recoding.encode_metastasis_label(col("node_stage")),
        "smoking": recoding.smoking_exposure(col("smoking_history"), col("pack_years")),
        "age": recoding.age_in_centuries(days_to_birth),
        "tumor_age": recoding.years_since_diagnosis(
            days_to_birth, col("age_at_diagnosis")
        ),
    }


def _recode(forms: DataFrame) -> DataFrame:
    return forms.select(
        "patient_id", *(value.alias(name) for name, value in _recoded_columns().items())
    )


def clean_forms(forms: DataFrame) -> DataFrame:
    """Return the recoded forms that have a patient id, all five factors and the label. Duplicates are kept."""
    return _recode(forms).dropna()


def get_unstaged_forms(forms: DataFrame) -> DataFrame:
    """Return the recoded forms that are missing only the label."""
    return _recode(forms).where(isnull("label")).drop("label").dropna()


def get_rejected_forms(forms: DataFrame) -> DataFrame:
    """Return the forms that ``clean_forms`` drops, with all their original columns.

    ``reason`` is the first field that fails validation, and ``raw_value`` is its unparsed value.
    """
    recoded = _recoded_columns()
    parsed_fields = {
        "patient_id": col("patient_id"),
        "pack_years": recoded["smoking"],
        "days_to_birth": recoded["age"],
        "age_at_diagnosis": parse_decimal(col("age_at_diagnosis")),
        "node_stage": recoded["label"],
        "tumor_stage": recoded["tumor_size"],
    }
    failures = [
        when(
            parsed.isNull(),
            struct(lit(name).alias("reason"), col(name).alias("raw_value")),
        )
        for name, parsed in parsed_fields.items()
    ]
    rejected = forms.withColumn("failure", coalesce(*failures)).where(
        isnotnull("failure")
    )
    return rejected.select(*forms.columns, "failure.*")


def deduplicate_forms(coded_forms: DataFrame) -> DataFrame:
    """Keep each patient's lexicographically smallest recoded form, with their form count in ``forms``."""
    value_cols = [name for name in coded_forms.columns if name != "patient_id"]
    return (
        coded_forms.groupBy("patient_id")
        .agg(F.min(struct(*value_cols)).alias("form"), count("*").alias("forms"))
        .select("patient_id", "form.*", "forms")
    )
