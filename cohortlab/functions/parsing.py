"""Parse numbers and identifiers from raw text. Malformed values become null."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_extract, substring, when

# Input file formats: the gene file name suffix, the length of the patient id prefix of a sample
# barcode, the numeric id in a ``symbol|id`` gene key, and a decimal number.
GENE_FILE_SUFFIX = "genes.normalized_results"
PATIENT_ID_LENGTH = 12
GENE_KEY_PATTERN = r"\A[^|]*\|0*(?<id>[0-9]{1,10})(?:\||\z)"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse ASCII decimal text as a finite double. A plain cast would also accept ``NaN`` and ``1.5d``."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def parse_gene_id(gene_key: Column) -> Column:
    """Parse the second ``|``-separated field as an int, or return null if it is not all digits or overflows."""
    return regexp_extract(gene_key, GENE_KEY_PATTERN, 1).try_cast("int")


def parse_gene_ids_arrow(gene_keys: pa.Array) -> pa.Array:
    """Arrow version of ``parse_gene_id``. Every file repeats the same keys, so only distinct keys are parsed."""
    encoded_keys = gene_keys.dictionary_encode()
    ids = pc.struct_field(
        pc.extract_regex(encoded_keys.dictionary, GENE_KEY_PATTERN), "id"
    ).cast(pa.int64())
    return (
        pc.if_else(pc.less(ids, 1 << 31), ids, None)
        .cast(pa.int32())
        .take(encoded_keys.indices)
    )


def is_gene_file(path: Column) -> Column:
    """Check whether the path is a gene file at the top level of the expression folder."""
    return path.endswith(GENE_FILE_SUFFIX) & ~path.contains("/")


def extract_patient_id(barcode: Column) -> Column:
    return when(
        length(barcode) >= PATIENT_ID_LENGTH, substring(barcode, 1, PATIENT_ID_LENGTH)
    )


def extract_site_code(patient_id: Column) -> Column:
    """Extract the two-character collection site code from a patient id."""
    return substring(patient_id, 6, 2)
