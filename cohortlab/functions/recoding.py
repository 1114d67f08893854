"""Numeric encoding of clinical fields and expression counts. Invalid input yields null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

from cohortlab.functions.parsing import parse_decimal, is_finite

# The study's encoding scheme: tumour size by T stage, metastasis by N stage, the categories encoded
# as 0, and the factors that scale smoking, age and counts to roughly the range 0 to 1.
TUMOR_SIZES = {
    "T0": 0.0,
    "T1": 0.25,
    "T1a": 0.25,
    "T1b": 0.25,
    "T2": 0.5,
    "T2a": 0.5,
    "T2b": 0.5,
    "T3": 0.75,
    "T4": 1.0,
}
METASTASIS_LABELS = {"N0": 0.0, "N1": 1.0, "N2": 1.0, "N3": 1.0}
MALE = "Male"
NON_SMOKER = "Lifelong Non-smoker"
PACK_YEARS_SCALE = 100.0
SMOKING_FLOOR = -0.1
DAYS_PER_YEAR = 365.25
DAYS_PER_CENTURY = 36525.0
COUNT_SCALE = 10000.0


def _lookup_code(codes: Mapping[str, float], key: Column) -> Column:
    entries = [lit(item) for entry in codes.items() for item in entry]
    return try_element_at(create_map(*entries), key)


def gender_code(gender: Column, reference_category: str = MALE) -> Column:
    """Encode an exact match of ``reference_category`` as 0 and any other value, including null, as 1."""
    return when(gender == reference_category, 0.0).otherwise(1.0)


def encode_tumor_size(tumor_stage: Column) -> Column:
    return _lookup_code(TUMOR_SIZES, tumor_stage)


def encode_metastasis_label(node_stage: Column) -> Column:
    return _lookup_code(METASTASIS_LABELS, node_stage)


def smoking_exposure(smoking_history: Column, pack_years: Column) -> Column:
    """Return 0 for lifelong non-smokers, otherwise the scaled pack-years. Negative sentinel values mean "unknown"."""
    scaled = parse_decimal(pack_years) / PACK_YEARS_SCALE
    return when(smoking_history == NON_SMOKER, 0.0).when(scaled > SMOKING_FLOOR, scaled)


def age_in_centuries(days_to_birth: Column) -> Column:
    return -parse_decimal(days_to_birth) / DAYS_PER_CENTURY


def years_since_diagnosis(days_to_birth: Column, age_at_diagnosis: Column) -> Column:
    return -parse_decimal(days_to_birth) / DAYS_PER_YEAR - parse_decimal(
        age_at_diagnosis
    )


def scale_expression_count(normalized_count: Column) -> Column:
    """Return the scaled count, or null if it is not finite. Adding zero normalises -0.0 to 0.0."""
    return when(is_finite(normalized_count), normalized_count / COUNT_SCALE + 0.0)
