"""Quality control metrics for individual samples and patient replicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_remove,
    ceil,
    col,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cohortlab.functions.arrays import flatten_lists
from cohortlab.functions.pair_moments import (
    correlation_from_moments,
    compute_cross_moments,
)
from cohortlab.functions.parsing import is_gene_file
from cohortlab.operators.expression import build_expression_profiles
from cohortlab.operators.panel import dense_rows
from cohortlab.operators.skew import salted_join
from cohortlab.workspace import materialize

FILES_PER_BLOCK = 128


def profile_statistics(profiles: DataFrame) -> DataFrame:
    """Compute each file's gene coverage, zero fraction, total, exact median and upper quartile, and most expressed gene."""
    profiles = materialize(profiles)
    total_genes = profiles.select(explode("gene_id")).distinct().count()
    gene_count = size("gene_id").cast("bigint")

    def compute_quantile(probability: float) -> Column:
        position = probability * (gene_count - 1)
        lower, upper = (
            get("ascending", index.cast("int"))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    top_gene_position = array_position("expression", array_max("expression")).cast(
        "int"
    )
    return profiles.withColumn("ascending", sort_array("expression")).select(
        "file",
        gene_count.alias("genes"),
        (gene_count / total_genes).alias("coverage"),
        ((gene_count - size(array_remove("expression", 0.0))) / gene_count).alias(
            "zero_share"
        ),
        aggregate("expression", lit(0.0), lambda acc, x: acc + x).alias("total"),
        compute_quantile(0.5).alias("median"),
        compute_quantile(0.75).alias("upper_quartile"),
        element_at("gene_id", top_gene_position).alias("top_gene"),
    )


def replicate_concordance(
    samples: DataFrame,
    expression_raw: DataFrame,
    files_per_block: int = FILES_PER_BLOCK,
) -> DataFrame:
    """Compute the correlation over shared genes for every pair of files from the same patient.

    A patient's files are hashed into blocks, and each block pair is multiplied in one task. This spreads
    a patient with many files across many tasks and avoids materializing a row per file pair and gene.
    """
    gene_files = samples.where(is_gene_file(col("file"))).select("file", "patient_id")
    block_counts = (
        gene_files.groupBy("patient_id")
        .count()
        .where(col("count") > 1)
        .select("patient_id", ceil(col("count") / files_per_block).alias("blocks"))
    )
    profiles = build_expression_profiles(
        expression_raw,
        details=salted_join(gene_files, block_counts, "patient_id", "file"),
    )

    def correlate_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        gene_matrix = dense_rows(batch, np.unique(flatten_lists(batch["gene_id"]))).T
        left, right = (
            np.flatnonzero(batch["block"].to_numpy() == block.as_py())
            for block in key[1:]
        )
        i, j = np.nonzero((left[:, None] < right) | (key[1] != key[2]))
        moments = compute_cross_moments(gene_matrix[:, left], gene_matrix[:, right])[
            :, i, j
        ]
        return pa.table(
            {
                "file": batch["file"].take(left[i]),
                "other_file": batch["file"].take(right[j]),
                "patient_id": batch["patient_id"].take(left[i]),
                "shared_genes": moments[0].astype(np.int64),
                "r": pa.array(correlation_from_moments(moments), from_pandas=True),
            }
        )

    return (
        profiles.withColumn("block", pmod(xxhash64("file"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"first": least("block", "partner"), "second": greatest("block", "partner")}
        )
        .groupBy("patient_id", "first", "second")
        .applyInArrow(
            correlate_block_pair,
            "file string, other_file string, patient_id string, shared_genes bigint, r double",
        )
        .select(
            least("file", "other_file").alias("file_a"),
            greatest("file", "other_file").alias("file_b"),
            "patient_id",
            "shared_genes",
            "r",
        )
    )
