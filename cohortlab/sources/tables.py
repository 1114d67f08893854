"""Read and write a study's Parquet tables. Inputs have fixed schemas and live at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.sources.filesystem import validate_overwrite_target, escape_glob

# Clinical form fields used by the study, mapped to their 0-based position in the form.
STUDY_FIELD_POSITIONS = {
    "patient_id": 1,
    "gender": 6,
    "tumor_stage": 20,
    "node_stage": 21,
    "smoking_history": 41,
    "pack_years": 45,
    "days_to_birth": 55,
    "age_at_diagnosis": 58,
}
STUDY_FIELDS = tuple(STUDY_FIELD_POSITIONS)

_NAMED_FIELDS = {0: "record_uuid", 59: "note_text"} | {
    position: name for name, position in STUDY_FIELD_POSITIONS.items()
}
CLINICAL_FIELDS = tuple(
    _NAMED_FIELDS.get(position, f"field_{position:02d}") for position in range(60)
)


def build_string_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


SCHEMAS = {
    "clinical_raw": build_string_schema(CLINICAL_FIELDS),
    "sample_map": "file string, barcode string",
    "expression_raw": "file string, gene_key string, normalized_count double, delivery_id bigint",
    "file_deliveries": (
        "delivery_id bigint, file string, lab string, produced_at timestamp_ntz, "
        "received_at timestamp_ntz, declared_lines int"
    ),
    "clinical_revisions": (
        f"revision_id bigint, change_type string, revised_at timestamp_ntz, {build_string_schema(STUDY_FIELDS)}"
    ),
    "fold_predictions": "run_id bigint, fold int, label double, score double",
    "model_runs": "run_id bigint, model string, setting string, started_at timestamp_ntz",
}

BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a Parquet file stream. By default, micro-batch size scales with cluster parallelism."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob also matches a single-file table.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting any previous output, and read it back."""
    validate_overwrite_target(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, that Spark can read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
