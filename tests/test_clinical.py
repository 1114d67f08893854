import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortlab.functions.parsing import (
    parse_decimal,
    parse_gene_id,
    parse_gene_ids_arrow,
)
from cohortlab.operators.clinical import (
    clean_forms,
    get_rejected_forms,
    get_unstaged_forms,
)
from cohortlab.operators.cohort import link_samples
from cohortlab.sources.tables import create_local_dataframe
from tests.made_up import INVALID_GENE_KEYS, INVALID_NUMBERS, make_clinical_form, table
from tests.support import assert_same_rows, collect_tuples

NEVER = "Lifelong Non-smoker"
MISSING = "[Not Available]"


def test_clean_forms_encodes_clinical_fields(spark):
    forms = [
        make_clinical_form(
            "a", tumor_stage="T1a", smoking_history=NEVER, pack_years=MISSING
        ),
        make_clinical_form(
            "b",
            gender="Female",
            tumor_stage="T2b",
            node_stage="N2",
            days_to_birth="-18263",
            age_at_diagnosis="49",
        ),
        make_clinical_form(
            "c",
            gender="MALE",
            tumor_stage="T4",
            node_stage="N1",
            smoking_history=NEVER,
            pack_years="30",
        ),
        make_clinical_form(
            "d",
            gender=None,
            tumor_stage="T3",
            node_stage="N3",
            smoking_history=None,
            pack_years="150",
        ),
    ]
    expected = [
        ("a", 0.0, 0.25, 0.0, 0.0, 0.6, 0.0),
        ("b", 1.0, 0.5, 1.0, 0.2, 0.500014, 1.001369),
        ("c", 1.0, 1.0, 1.0, 0.0, 0.6, 0.0),
        ("d", 1.0, 0.75, 1.0, 1.5, 0.6, 0.0),
    ]
    assert_same_rows(clean_forms(table(spark, "clinical_raw", forms)), expected, 1e-6)


def test_rejected_forms_report_first_invalid_field(spark):
    rows = [
        make_clinical_form(None, pack_years=MISSING),
        make_clinical_form("a", pack_years="-10", days_to_birth=MISSING),
        make_clinical_form("b", days_to_birth="NaN", age_at_diagnosis=None),
        make_clinical_form("c", age_at_diagnosis=">89", node_stage="NX"),
        make_clinical_form("d", node_stage="NX", tumor_stage="TX"),
        make_clinical_form("e", tumor_stage="TX"),
        make_clinical_form("f", node_stage=None),
    ]
    forms_df = table(spark, "clinical_raw", rows)
    expected = [
        (None, "patient_id", None),
        ("a", "pack_years", "-10"),
        ("b", "days_to_birth", "NaN"),
        ("c", "age_at_diagnosis", ">89"),
        ("d", "node_stage", "NX"),
        ("e", "tumor_stage", "TX"),
        ("f", "node_stage", None),
    ]
    assert_same_rows(
        get_rejected_forms(forms_df).select("patient_id", "reason", "raw_value"),
        expected,
    )
    assert get_rejected_forms(forms_df).columns[:60] == forms_df.columns
    assert clean_forms(forms_df).isEmpty()
    assert collect_tuples(get_unstaged_forms(forms_df).select("patient_id")) == [("f",)]


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    expected = [(text, None) for text in [*INVALID_NUMBERS, "5\n", "\t5"]]
    expected += [(".5", 0.5), ("5.", 5.0), (" +4E1 ", 40.0), ("-2e-1", -0.2)]
    text_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "text string"
    )
    assert_same_rows(text_df.select("text", parse_decimal(col("text"))), expected)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("||0019 -+.\nAβ５", max_size=14), min_size=100, max_size=200))
def test_spark_and_arrow_gene_id_parsers_match_reference(spark, random_keys):
    def parse_reference(key: str | None) -> int | None:
        field = ((key or "") + "|").split("|")[1]
        return (
            int(field)
            if field.isascii() and field.isdigit() and int(field) < 2**31
            else None
        )

    keys = [
        *random_keys,
        *INVALID_GENE_KEYS,
        "?|100",
        "|0",
        "A|2147483647",
        "A|" + "0" * 30 + "7|x",
        "A|" + "9" * 30,
    ]
    expected = [parse_reference(key) for key in keys]
    parsed_df = create_local_dataframe(
        spark, [(key,) for key in keys], "key string"
    ).select(parse_gene_id(col("key")))
    assert [row[0] for row in parsed_df.collect()] == expected
    assert parse_gene_ids_arrow(pa.array(keys)).to_pylist() == expected


def test_link_samples_keeps_smallest_match_per_file_and_counts_all_matches(spark):
    patient_a = "TEST-AA-0001"
    patient_b = "TEST-AA-0002"
    forms = [
        make_clinical_form(patient_a, node_stage="N1"),
        make_clinical_form(patient_a, gender="Female"),
        make_clinical_form(patient_b),
        make_clinical_form("TEST-AA-0003"),
    ]
    mappings = [
        ("x", patient_a + "-01A"),
        ("x", patient_a + "-01B"),
        ("x", patient_b),
        ("y", patient_b),
        ("z", "TEST"),
        (None, patient_a),
    ]
    sample_map_df = create_local_dataframe(
        spark, mappings, "file string, barcode string"
    )
    samples_df = link_samples(
        clean_forms(table(spark, "clinical_raw", forms)), sample_map_df
    )
    expected = [("x", patient_a, 0.0, 1.0, 5), ("y", patient_b, 0.0, 0.0, 1)]
    assert_same_rows(
        samples_df.select("file", "patient_id", "gender_code", "label", "pairings"),
        expected,
    )
