"""Apply revisions (upserts and withdrawals) to clinical forms.

Each stored form records its source revision, and a withdrawal is kept as a tombstone row marked
``withdrawn``. This prevents a late-arriving older revision from overwriting a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from cohortlab.operators.clinical import clean_forms, deduplicate_forms
from cohortlab.sources.tables import STUDY_FIELDS, build_string_schema

STORED_FORM_SCHEMA = f"{build_string_schema(STUDY_FIELDS)}, revision_id bigint, revised_at timestamp_ntz, withdrawn boolean"
REVISION_ORDER = ("revised_at", "revision_id")


def _rejection_reason() -> Column:
    is_valid_change_type = coalesce(
        col("change_type").isin("upsert", "withdraw"), lit(False)
    )
    return (
        when(~is_valid_change_type, "change_type")
        .when(isnull("patient_id"), "patient_id")
        .when(isnull("revised_at"), "revised_at")
    )


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that fail validation, with the first invalid field as ``reason``."""
    return (
        revisions.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def get_base_forms(clinical_raw: DataFrame) -> DataFrame:
    """Return the distinct study fields of forms with a ``patient_id``, as stored forms with null revision columns."""
    forms = clinical_raw.select(*STUDY_FIELDS).dropna(subset="patient_id").distinct()
    null_revision_columns = {
        "revision_id": lit(None).cast("bigint"),
        "revised_at": lit(None).cast("timestamp_ntz"),
    }
    return forms.withColumns(null_revision_columns | {"withdrawn": lit(False)})


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each patient, as a stored form."""
    is_withdrawn = (col("change_type") == "withdraw").alias("withdrawn")
    latest_revision = F.max(struct(*REVISION_ORDER, is_withdrawn, *STUDY_FIELDS)).alias(
        "latest"
    )
    return (
        revisions.where(_rejection_reason().isNull())
        .groupBy("patient_id")
        .agg(latest_revision)
        .select("latest.*")
    )


def filter_newer_records(
    candidates: DataFrame, stored_records: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the candidates that are newer, by the ``order`` columns, than every stored record with the same ``key``."""
    latest_versions = stored_records.groupBy(key).agg(
        F.max(struct(*order)).alias("_stored")
    )
    is_newer = isnull("_stored") | (struct(*order) > col("_stored"))
    return candidates.join(latest_versions, key, "left").where(is_newer).drop("_stored")


def get_active_forms(stored_forms: DataFrame) -> DataFrame:
    """Return the study fields and ``revision_id`` of patients who have not withdrawn."""
    return stored_forms.where(~col("withdrawn")).select(*STUDY_FIELDS, "revision_id")


def apply_revisions(clinical_raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the active forms after applying all revisions in one batch, without a stored table."""
    latest_revisions = get_latest_revisions(revisions)
    return get_active_forms(
        get_base_forms(clinical_raw)
        .join(latest_revisions, "patient_id", "left_anti")
        .unionByName(latest_revisions)
    )


def get_patient_groups(stored_forms: DataFrame) -> DataFrame:
    """Return ``patient_id``, ``tumor_size`` and ``label`` for every active patient with a valid form."""
    encoded_forms = clean_forms(get_active_forms(stored_forms)).select(
        "patient_id", "gender_code", "tumor_size", "label"
    )
    return deduplicate_forms(encoded_forms).select("patient_id", "tumor_size", "label")
