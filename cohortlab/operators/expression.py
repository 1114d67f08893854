"""Parse raw expression lines and deduplicate them to one value per gene file and gene."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from cohortlab.functions.parsing import GENE_FILE_SUFFIX, parse_gene_id, is_gene_file
from cohortlab.functions.recoding import scale_expression_count
from cohortlab.operators.profiles import (
    MIN_PER_FILE_PACKING,
    PackingSpec,
    combine_locally,
    pack_lines,
    explode_profiles,
)


def parse_lines(expression_raw: DataFrame) -> DataFrame:
    """Filter to gene file lines and add ``gene_id`` and ``expression``, which are null for invalid input."""
    return expression_raw.where(is_gene_file(col("file"))).withColumns(
        {
            "gene_id": parse_gene_id(col("gene_key")),
            "expression": scale_expression_count(col("normalized_count")),
        }
    )


def get_valid_lines(expression_raw: DataFrame) -> DataFrame:
    """Return ``file``, ``gene_id`` and ``expression`` for every valid line, including duplicates."""
    return parse_lines(expression_raw).select("file", "gene_id", "expression").dropna()


def get_invalid_lines(expression_raw: DataFrame) -> DataFrame:
    """Return invalid gene file lines with their raw columns and a ``reason`` of ``bad_key`` or ``bad_count``."""
    reason = when(isnull("gene_id"), "bad_key").when(isnull("expression"), "bad_count")
    return (
        parse_lines(expression_raw)
        .select(*expression_raw.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def pack_line_fragments(
    expression_raw: DataFrame, packing: PackingSpec = MIN_PER_FILE_PACKING
) -> DataFrame:
    """Pack valid gene file lines into fragments with a map-side combine.

    The scan filters on the file suffix only; the full file name check runs per fragment instead of per line.
    """
    candidates = expression_raw.where(col("file").endswith(GENE_FILE_SUFFIX))
    lines = candidates.withColumn(
        "expression", scale_expression_count(col("normalized_count"))
    )
    return combine_locally(lines, packing).where(is_gene_file(col("file")))


def build_expression_profiles(
    expression_raw: DataFrame,
    packing: PackingSpec = MIN_PER_FILE_PACKING,
    details: DataFrame | None = None,
) -> DataFrame:
    """Build one profile per gene file, deduplicating each gene's measurements by taking the minimum.

    Using the minimum makes the result independent of row order and the number of duplicates.
    If ``details`` is given, only the files it lists are kept and its columns are joined to them.
    """
    return pack_lines(
        expression_raw,
        lambda lines: pack_line_fragments(lines, packing),
        packing,
        details,
    )


def get_expression_values(expression_raw: DataFrame) -> DataFrame:
    """Return one row per gene file and gene, with its count of valid ``measurements``."""
    packing = PackingSpec(measures={"expression": "min", "measurements": "sum"})
    with_counts = expression_raw.withColumn("measurements", lit(1).cast("bigint"))
    return explode_profiles(build_expression_profiles(with_counts, packing), packing)
