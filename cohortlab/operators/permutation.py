"""Permutation test for each gene's correlation with the label.

All permutations are correlated with all genes in one blocked matrix product, so the expression data
is read once and never replicated per permutation.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    when,
)

from cohortlab.functions.arrays import array_literal, matrix_to_lists, lists_to_matrix
from cohortlab.operators.pairwise import (
    BLOCK_WIDTH,
    Block,
    PairFilter,
    Tile,
    split_into_blocks,
    correlate_chunks,
    build_tile_chunks,
)
from cohortlab.operators.panel import GenePanel
from cohortlab.operators.selection import gene_correlations
from cohortlab.operators.splits import SEED, with_hash_order
from cohortlab.workspace import materialize

NUM_PERMUTATIONS = 500
FILES_PER_BUCKET = 1024
# A permutation that ties the observed correlation must count towards the p-value despite rounding error.
_TOLERANCE = 1e-9


def permute_labels(
    samples: DataFrame,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
    files_per_deal: int = FILES_PER_BUCKET,
) -> DataFrame:
    """Return each ``file`` with its label under ``shuffles`` permutations, as the boolean array ``shuffled``.

    Each permutation is uniform and is generated without collecting the files in one task. The numbered
    files are bucketed and the bucket range is bisected recursively, with a hypergeometric draw seeded by
    the range splitting the positives between the halves. Each task replays only the draws leading to its bucket.
    """
    num_positives = samples.where(col("label") == 1).count()

    def permute_bucket(files: pa.Table) -> pa.Table:
        files = files.sort_by("row_no")
        bucket_id = files["deal"][0].as_py()
        num_files = files["row_count"][0].as_py()
        start = 0
        end = math.ceil(num_files / files_per_deal)
        positive_counts = np.full(shuffles, num_positives)
        while end - start > 1:
            middle = (start + end) // 2
            half_sizes = (middle - start) * files_per_deal, min(
                end * files_per_deal, num_files
            ) - middle * files_per_deal
            left_counts = np.random.default_rng([seed, start, end]).hypergeometric(
                *half_sizes, positive_counts
            )
            start, end, positive_counts = (
                (start, middle, left_counts)
                if bucket_id < middle
                else (middle, end, positive_counts - left_counts)
            )
        labels = np.arange(len(files))[:, None] < positive_counts
        permuted_labels = np.random.default_rng([seed, start, end]).permuted(
            labels, axis=0
        )
        return pa.table(
            {"file": files["file"], "shuffled": matrix_to_lists(permuted_labels)}
        )

    return (
        with_hash_order(samples.select("file"), "file", seed)
        .withColumn(
            "deal", call_function("div", col("row_no") - 1, lit(files_per_deal))
        )
        .groupBy("deal")
        .applyInArrow(permute_bucket, "file string, shuffled array<boolean>")
    )


def permutation_test(
    cohort: DataFrame,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Return each gene's correlation ``r`` with two permutation p-values for its absolute value.

    ``p_value`` is the unadjusted p-value for the gene. ``family_p`` compares against the maximum over
    all genes, which controls the family-wise error rate (Westfall and Young, 1993).
    """
    cohort = materialize(cohort.select("file", "label", "gene_id", "expression"))
    panel = GenePanel.of(cohort)

    def build_tiles(batch: pa.RecordBatch) -> Iterable[Tile]:
        label_block = Block(
            np.arange(shuffles), lists_to_matrix(batch["shuffled"]).astype(float)
        )
        return [
            Tile([gene_block, label_block])
            for gene_block in split_into_blocks(
                panel.ids, panel.dense(batch), block_width
            )
        ]

    permuted_labels = permute_labels(cohort, shuffles, seed).hint("merge")
    rows = cohort.join(permuted_labels, "file").select(
        "gene_id", "expression", "shuffled"
    )
    chunks = build_tile_chunks(rows, build_tiles, panel.rows_per_slice)
    pairs = correlate_chunks(
        chunks, math.ceil(len(panel) / block_width), PairFilter()
    ).drop("tile")
    null_correlations = materialize(
        pairs.select(
            col("left_id").alias("gene_id"),
            col("right_id").alias("shuffle"),
            F.abs("r").alias("reach"),
        )
    )
    max_per_permutation = [
        row[1] for row in null_correlations.groupBy("shuffle").max("reach").collect()
    ]
    null_distributions = null_correlations.groupBy("gene_id").agg(
        collect_list("reach").alias("reaches")
    )

    def estimate_p_value(null_distribution: Column) -> Column:
        # A permutation whose correlation is undefined has no entry and counts as a correlation of 0.
        threshold = F.abs("r") - _TOLERANCE
        num_extreme = when(threshold <= 0, shuffles).otherwise(
            size(F.filter(null_distribution, lambda abs_r: abs_r >= threshold))
        )
        return (num_extreme + 1) / (shuffles + 1)

    return (
        gene_correlations(cohort)
        .join(null_distributions, "gene_id", "left")
        .select(
            "gene_id",
            "r",
            estimate_p_value(coalesce("reaches", array_literal([]))).alias("p_value"),
            estimate_p_value(array_literal(max_per_permutation)).alias("family_p"),
        )
    )
