"""Small test studies. All patients, files and values are synthetic, and many are deliberately corrupted."""

import hashlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.operators.clinical import CLINICAL_FACTORS
from cohortlab.sources.tables import SCHEMAS, STUDY_FIELDS, create_local_dataframe

NAN, INF = float("nan"), float("inf")
EXPRESSION_FILE_SUFFIX = ".genes.normalized_results"
START_TIME = datetime(2024, 1, 20)

SPECIAL_CHARACTER_FILE_NAMES = [
    "a b",
    "a+b",
    "50%25",
    "x#y?z",
    "é😀",
    "￮",
    "_under",
    ".dot",
    "st*r[1]{2}",
    'q"\\',
    "k=v",
    "t:1",
]
UNWRITABLE_FILE_NAMES = [
    "",
    "/rooted",
    "../outside",
    "a//b",
    "x" * 300,
    "plain",
    "plain/below",
]
INVALID_GENE_KEYS = [
    None,
    "",
    "NOPIPE",
    "A|",
    "A||5",
    "A| 5",
    "A|5 ",
    "A|5\n",
    "A|+5",
    "A|-5",
    "A|5.0",
    "A|５",
    "A|2147483648",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1.5d",
    "0x1p3",
    "12,5",
    ">89",
    "６２",
    "−5",
    ".",
    "1e",
    "- 5",
]


def make_clinical_form(patient_id: str | None, **overrides: str | None) -> dict:
    """Build a clinical form with valid defaults, then apply the given field overrides."""
    defaults = ("Male", "T1", "N0", "Current smoker", "20", "-21915", "60")
    return dict(zip(STUDY_FIELDS, (patient_id, *defaults), strict=True)) | overrides


def _generate_clinical_form(
    rng: np.random.Generator, patient_id: str | None, node_stage: str | None
) -> dict:
    age_days = int(rng.integers(15000, 30000))
    return make_clinical_form(
        patient_id,
        gender=rng.choice(["Male", "Male", "Female", "MALE", None]),
        tumor_stage=str(
            rng.choice(["T0", "T1", "T1a", "T1b", "T2", "T2a", "T2b", "T3", "T4"])
        ),
        node_stage=node_stage,
        smoking_history=rng.choice(
            ["Lifelong Non-smoker", "Current smoker", "Former smoker", None]
        ),
        pack_years=str(rng.choice(["0", ".5", " 4e1 ", "+20", "35.", "-9.5", "150"])),
        days_to_birth=str(-age_days),
        age_at_diagnosis=str(age_days // 365 - int(rng.integers(0, 4))),
    )


def _generate_gene_counts(
    rng: np.random.Generator, genes: int, label: int
) -> np.ndarray:
    """Generate counts from overlapping signed co-expression modules, some label-correlated, plus edge-case genes."""
    gene_idx = np.arange(genes)
    modules = rng.normal(size=9) + label * np.array([1.0, -0.8, 0.5, 0, 0, 0, 0, 0, 0])
    module_signal = (
        modules[gene_idx % 9] + (gene_idx % 7 == 0) * modules[(gene_idx + 1) % 9]
    )
    log_expression = np.where(gene_idx % 5 == 0, -1, 1) * module_signal * (
        gene_idx < 0.8 * genes
    ) + 0.6 * rng.normal(size=genes)
    counts = np.round(500 * np.exp(0.3 * log_expression), 3)
    edge_case_counts = [
        0.0,
        1234.5,
        counts[1],
        1e7 + counts[2],
        float(rng.random() < 0.1),
        -counts[3],
    ]
    if genes > 2 * len(edge_case_counts):
        counts[-len(edge_case_counts) :] = edge_case_counts
    return counts


def generate_clean_study(
    patients: int,
    genes: int,
    stages: tuple = ("N0", "N1", "N0", "N2", "N0", "N3", "N0"),
) -> dict:
    rng = np.random.default_rng(7)
    tables = {name: [] for name in SCHEMAS}
    for i in range(patients):
        patient_id = f"TEST-{'AABCD'[i % 5]}1-{i:04d}"
        stage = stages[i % len(stages)]
        tables["clinical_raw"].append(
            _generate_clinical_form(rng, patient_id, stage)
            | {"record_uuid": f"form-{i}"}
        )
        _add_expression_file(
            tables,
            rng,
            f"s{i}{EXPRESSION_FILE_SUFFIX}",
            patient_id,
            _generate_gene_counts(rng, genes, stage != "N0"),
        )
    tables["model_runs"] = [{"run_id": 1, "model": "svm"}]
    tables["fold_predictions"] = [
        {
            "run_id": 1,
            "fold": 1,
            "label": float(stages[i % len(stages)] != "N0"),
            "score": rng.normal(),
        }
        for i in range(patients)
    ]
    return tables


def _add_expression_file(
    tables: dict, rng, file_name: str, patient_id: str | None, counts, received_at=None
) -> None:
    delivery_id = int(
        hashlib.md5(str(len(tables["file_deliveries"])).encode()).hexdigest()[:10], 16
    )
    received_at = received_at or START_TIME + timedelta(
        days=int(rng.choice([*range(60), *range(110, 170)]))
    )
    delay = timedelta(hours=float(rng.choice([-3, 0.25, 48, 48.000001, 500])))
    tables["file_deliveries"].append(
        {
            "delivery_id": delivery_id,
            "file": file_name,
            "lab": rng.choice(["north", "north", "NORTH", "unknown", None]),
            "produced_at": received_at - delay if rng.random() < 0.9 else None,
            "received_at": received_at,
            "declared_lines": rng.choice(
                [len(counts)] * 5 + [len(counts) + 1, len(counts) - 1, None]
            ),
        }
    )
    if patient_id is not None:
        tables["sample_map"].append({"file": file_name, "barcode": f"{patient_id}-01A"})
    tables["expression_raw"] += [
        {
            "file": file_name,
            "gene_key": f"G{gene_idx}|{gene_idx**3}",
            "normalized_count": count,
            "delivery_id": delivery_id,
        }
        for gene_idx, count in enumerate(counts)
    ]


def _corrupt_clinical(tables: dict, rng, genes: int) -> None:
    forms = tables["clinical_raw"]
    sample_map = tables["sample_map"]
    first_patient_id = forms[0]["patient_id"]
    second_patient_id = forms[1]["patient_id"]
    forms += forms[:4] + [
        forms[5] | {"node_stage": "N0"},
        make_clinical_form(None),
        {},
        {"field_07": "only this"},
        {"gender": "  "},
    ]
    forms += [
        {name: name for name in STUDY_FIELDS},
        make_clinical_form('"lone', record_uuid="#\0", note_text="a\tb\r\nc" * 9000),
    ]
    forms += [
        make_clinical_form(
            "back\\",
            gender='"quoted"',
            tumor_stage=" T1",
            smoking_history="\0x \x85",
            field_02='"',
        )
    ]
    for field in ("pack_years", "days_to_birth", "age_at_diagnosis"):
        forms += [
            make_clinical_form("TEST-XX-FAIL", **{field: text})
            for text in INVALID_NUMBERS
        ]
    forms += [
        make_clinical_form("TEST-XX-FAIL", pack_years="-10"),
        make_clinical_form("TEST-XX-FAIL", tumor_stage="t1", node_stage="n0"),
    ]
    for i, stage in enumerate(["NX", None, "N1mi", "NX"]):
        forms.append(_generate_clinical_form(rng, f"TEST-😀U-{i:04d}", stage))
        counts = _generate_gene_counts(rng, genes, i % 2)[: genes if i else 20]
        _add_expression_file(
            tables,
            rng,
            f"unstaged{i}{EXPRESSION_FILE_SUFFIX}",
            f"TEST-😀U-{i:04d}",
            counts,
        )
    forms.append(forms[6] | {"node_stage": "NX"})
    for name, patient_id in [
        ("rejected", "TEST-XX-FAIL"),
        ("unknown", "TEST-XX-NONE"),
        ("unmapped", None),
    ]:
        _add_expression_file(
            tables,
            rng,
            name + EXPRESSION_FILE_SUFFIX,
            patient_id,
            _generate_gene_counts(rng, genes, 0),
        )
    sample_map += sample_map[:3] + [
        {"file": "file", "barcode": "barcode"},
        {"file": f"s0{EXPRESSION_FILE_SUFFIX}", "barcode": second_patient_id},
        {"file": f"unmapped{EXPRESSION_FILE_SUFFIX}", "barcode": "short"},
        {"file": f"never sent{EXPRESSION_FILE_SUFFIX}", "barcode": first_patient_id},
        {"file": f" s2{EXPRESSION_FILE_SUFFIX}", "barcode": first_patient_id.lower()},
        {"file": None, "barcode": first_patient_id},
        {"file": '"tab\there', "barcode": None},
        {"file": " ", "barcode": ""},
        {},
    ]


def _corrupt_expression(tables: dict, rng, genes: int) -> None:
    patient_ids = [row["patient_id"] for row in tables["clinical_raw"][:20]]
    for i, name in enumerate(SPECIAL_CHARACTER_FILE_NAMES):
        _add_expression_file(
            tables,
            rng,
            name + EXPRESSION_FILE_SUFFIX,
            patient_ids[i // 7],
            _generate_gene_counts(rng, genes, i // 7),
        )
    for name in [
        *UNWRITABLE_FILE_NAMES,
        f"old/s1{EXPRESSION_FILE_SUFFIX}",
        f"k=v/s1{EXPRESSION_FILE_SUFFIX}",
        "s1.isoforms",
        f"s1{EXPRESSION_FILE_SUFFIX.upper()}",
    ]:
        _add_expression_file(tables, rng, name, patient_ids[2], [1.0, 2.0])
    for i in range(6):
        _add_expression_file(
            tables,
            rng,
            f"s{i % 4}{EXPRESSION_FILE_SUFFIX}",
            None,
            _generate_gene_counts(rng, genes, 0)[: genes - 9 * i],
        )
    for i in range(40):
        received_at = START_TIME if i % 2 else None
        _add_expression_file(
            tables,
            rng,
            f"control{EXPRESSION_FILE_SUFFIX}",
            None,
            _generate_gene_counts(rng, genes, 0),
            received_at,
        )
    _add_expression_file(
        tables,
        rng,
        f"cut short{EXPRESSION_FILE_SUFFIX}",
        patient_ids[3],
        _generate_gene_counts(rng, genes, 0)[:30],
    )
    _add_expression_file(
        tables,
        rng,
        f"one gene{EXPRESSION_FILE_SUFFIX}",
        patient_ids[3],
        [NAN] * 40 + [5.0],
    )
    _add_expression_file(
        tables,
        rng,
        f"no counts{EXPRESSION_FILE_SUFFIX}",
        patient_ids[4],
        [None, NAN, INF, -INF],
    )
    _add_expression_file(
        tables,
        rng,
        f"s5{EXPRESSION_FILE_SUFFIX}",
        None,
        [NAN],
        START_TIME + timedelta(days=290),
    )
    _add_expression_file(
        tables, rng, f"empty{EXPRESSION_FILE_SUFFIX}", patient_ids[4], []
    )

    rows = tables["expression_raw"]
    rows += rows[:5] + [rows[0] | {"gene_key": key} for key in INVALID_GENE_KEYS]
    rows += [
        rows[1] | {"gene_key": key}
        for key in ("|1", "?|0000000000001", 'a"\t\n|1|alt', "L" * 2000 + "|1")
    ]
    rows += [
        rows[2] | {"gene_key": "EDGE|2147483647", "normalized_count": zero}
        for zero in (0.0, -0.0)
    ]
    rows += [
        row | {"normalized_count": -1.0, "delivery_id": -1}
        for row in rows[3 * genes : 3 * genes + 3]
    ]


def _add_revisions(tables: dict, rng) -> None:
    patient_ids = [row["patient_id"] for row in tables["clinical_raw"][:25]] + [
        "TEST-ZZ-0001",
        "TEST-XX-FAIL",
        None,
    ]
    for revision_id in range(90):
        patient_id = patient_ids[0] if revision_id % 3 == 0 else rng.choice(patient_ids)
        change_type = rng.choice(["upsert"] * 6 + ["withdraw"] * 2 + ["UPSERT", None])
        fields = (
            {}
            if change_type == "withdraw"
            else _generate_clinical_form(
                rng, None, rng.choice(["N0", "N1", "NX", None])
            )
        )
        revised_at = (
            None
            if revision_id % 17 == 0
            else START_TIME + timedelta(days=int(rng.integers(0, 6)))
        )
        revision = {
            "revision_id": revision_id,
            "change_type": change_type,
            "revised_at": revised_at,
        }
        tables["clinical_revisions"].append(
            fields | revision | {"patient_id": patient_id}
        )
    tables["clinical_revisions"] += tables["clinical_revisions"][::9]


def _add_model_runs(tables: dict, rng) -> None:
    def add_noise(label: float) -> float:
        return label + rng.normal()

    runs = [
        ("regression", None, 400, add_noise),
        ("regression", "default", 150, add_noise),
        (
            "regression",
            None,
            150,
            lambda label: round(add_noise(label) * 2) / 2 * rng.choice([1, 1, -0.0]),
        ),
        ("svm", "C=1", 150, lambda label: -add_noise(label)),
        ("svm", "C=1", 150, lambda label: 1e300 * -add_noise(label)),
        ("svm", "C=10", 120, lambda label: 0.5),
        ("svm", "C=10", 120, lambda label: 0.5 + 1e-12 * add_noise(label)),
        ("svm", "c=10", 120, lambda label: label),
        ("svm", "few", 3, add_noise),
        ("svm", "one row", 1, add_noise),
        ("svm", "no rows", 0, add_noise),
        (None, None, 50, add_noise),
    ]
    tables["model_runs"], predictions = [], []
    for run_id, (model, setting, num_rows, score_fn) in enumerate(runs, start=-1):
        if model:
            tables["model_runs"].append(
                {"run_id": run_id, "model": model, "setting": setting}
            )
        labels = [float(i % 3 == 0) for i in range(num_rows)]
        predictions += [
            (run_id, 1 + i % 5, label, float(score_fn(label)))
            for i, label in enumerate(labels)
        ]
    predictions += predictions[:20] + [
        (1 << 40, 1, 0.0, 0.1),
        (1 << 40, 2, 0.0, 0.2),
        (99, 1, None, None),
    ]
    predictions += [
        (0, 1, 1.0, invalid_score) for invalid_score in (None, NAN, INF, -INF)
    ] + [(0, 7, invalid_label, 0.3) for invalid_label in (-1.0, NAN, 0.5)]
    tables["fold_predictions"] = [
        dict(zip(("run_id", "fold", "label", "score"), row)) for row in predictions
    ]


def messy_study() -> dict:
    """Build a study with more genes than feature selection keeps and every kind of edge-case input row."""
    genes, rng = 115, np.random.default_rng(11)
    tables = generate_clean_study(patients=120, genes=genes)
    _corrupt_clinical(tables, rng, genes)
    _corrupt_expression(tables, rng, genes)
    _add_revisions(tables, rng)
    _add_model_runs(tables, rng)
    return tables


def patchy_study() -> dict:
    """Build a study where each file is missing one gene, so genes are selected but no feature vector is complete."""
    tables = generate_clean_study(patients=12, genes=6)
    tables["expression_raw"] = [
        row for i, row in enumerate(tables["expression_raw"]) if i % 6 != i // 6 % 6
    ]
    return tables


def one_complete_study() -> dict:
    tables = patchy_study()
    tables["expression_raw"].append(tables["expression_raw"][0] | {"gene_key": "G0|0"})
    return tables


STUDY_FACTORIES = {
    "messy": messy_study,
    "empty": lambda: {name: [] for name in SCHEMAS},
    "three_files": lambda: generate_clean_study(patients=3, genes=4),
    "one_class": lambda: generate_clean_study(patients=12, genes=4, stages=("N0",)),
    "one_positive": lambda: generate_clean_study(
        patients=16, genes=4, stages=("N1",) + ("N0",) * 15
    ),
    "patchy": patchy_study,
    "one_complete": one_complete_study,
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def make_profiles_df(
    spark: SparkSession, values: np.ndarray, labels=None, gene_ids=None
) -> DataFrame:
    """Build a cohort with one file per row of ``values`` and constant clinical factors. NaN marks a missing gene."""
    ids = np.arange(values.shape[1]) if gene_ids is None else np.array(gene_ids)
    labels = np.zeros(len(values)) if labels is None else labels
    rows = [
        (
            f"f{i:05d}",
            f"p{i}",
            float(label),
            ids[~np.isnan(row)].tolist(),
            row[~np.isnan(row)].tolist(),
        )
        for i, (row, label) in enumerate(zip(values.astype(float), labels))
    ]
    schema = "file string, patient_id string, label double, gene_id array<int>, expression array<double>"
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CLINICAL_FACTORS, lit(0.0))
    )


def write_tables(tables: dict, data_dir: Path) -> Path:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return data_dir
