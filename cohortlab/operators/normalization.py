"""Quantile normalisation across files and batch effect correction across collection sites."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    try_divide,
    when,
)

from cohortlab.functions.parsing import extract_site_code
from cohortlab.operators import moments
from cohortlab.operators.profiles import explode_profiles
from cohortlab.operators.reduction import tree_reduce
from cohortlab.operators.selection import NUM_SELECTED_GENES, rank_all_genes
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import materialize, materialize_table

# Residual variance at or below this fraction of a gene's total variance is treated as rounding error.
_RESIDUAL_VARIANCE_TOLERANCE = 1e-9


def _interpolate_quantiles(sorted_values: np.ndarray, probs: np.ndarray) -> np.ndarray:
    return np.interp(
        probs * (len(sorted_values) - 1), np.arange(len(sorted_values)), sorted_values
    )


def _percent_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's ascending rank, scaled to [0, 1]. Ties get their average rank."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts + 1) / 2)[inverse]
    return ranks / (len(values) - 1) if len(values) > 1 else np.full(len(values), 0.5)


def quantile_normalize(profiles: DataFrame) -> DataFrame:
    """Return one row per file and gene, with its value ``normalized`` to the mean distribution of all files.

    Values are ranked within each file's profile, so no shuffle or global sort is needed.
    """
    profiles = materialize(profiles.select("file", "gene_id", "expression"))
    num_files, max_genes = profiles.agg(count("*"), F.max(size("gene_id"))).first()
    grid = np.linspace(0, 1, max(max_genes or 0, 2))

    def compute_partial_target(batch: pa.RecordBatch) -> np.ndarray:
        return (
            sum(
                _interpolate_quantiles(np.sort(values.values), grid)
                for values in batch["expression"]
            )
            / num_files
        )

    target = tree_reduce(profiles.select("expression"), compute_partial_target, np.add)

    def normalize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _interpolate_quantiles(target, _percent_ranks(values.values.to_numpy()))
                for values in batch["expression"]
            ]
            yield batch.append_column(
                "normalized", pa.array(rows, pa.list_(pa.float64()))
            )

    normalized = profiles.mapInArrow(
        normalize, f"{profiles.schema.toDDL()}, normalized array<double>"
    )
    return normalized.select(
        "file", inline(arrays_zip("gene_id", "expression", "normalized"))
    )


def _with_site(cohort: DataFrame) -> DataFrame:
    return cohort.select(
        "file",
        "gene_id",
        extract_site_code(col("patient_id")).alias("site"),
        "expression",
        "label",
    )


def _estimate_site_shifts(facts: DataFrame) -> DataFrame:
    """Return the moments and the estimated ``shift`` for each gene and site.

    Each gene is fitted with a per-site intercept and a shared label effect, so a higher metastasis rate is not
    mistaken for a site effect. The fit needs only the moments, and the shifts preserve each gene's mean.
    """
    n = col("n")
    positives = col("positives")
    gene_window = Window.partitionBy("gene_id")
    label_effect = try_divide(
        F.sum("products").over(gene_window),
        F.sum(positives * (n - positives) / n).over(gene_window),
    )
    intercept = col("mean") - coalesce(label_effect, lit(0.0)) * positives / n
    is_correctable = (
        F.min("low").over(gene_window) < F.max("high").over(gene_window)
    ) & (count("*").over(gene_window) > 1)
    shift = when(
        is_correctable,
        col("level")
        - F.sum(n * col("level")).over(gene_window) / F.sum(n).over(gene_window),
    ).otherwise(0.0)
    return (
        moments.compute_moments(facts, ["gene_id", "site"])
        .withColumn("level", intercept)
        .withColumn("shift", shift)
    )


def correct_site_effects(cohort: DataFrame) -> DataFrame:
    """Return one row per file and gene, with its ``site`` and its value ``corrected`` by subtracting the site shift."""
    facts = explode_profiles(materialize(_with_site(cohort)))
    shifts = materialize_table(
        _estimate_site_shifts(facts).select("gene_id", "site", "shift")
    )
    corrected = (col("expression") - col("shift")).alias("corrected")
    with_shifts = facts.join(broadcast_if_small(shifts), ["gene_id", "site"])
    return with_shifts.select("file", "gene_id", "site", "expression", corrected)


def compare_site_corrected_selection(
    cohort: DataFrame, k: int = NUM_SELECTED_GENES
) -> DataFrame:
    """Return the genes in the top ``k`` before or after site correction, with both correlations and ranks.

    ``status`` is ``kept``, ``entered``, or ``dropped`` for a gene that was selected only because of site effects.
    ``corrected_r`` is null if site effects fully explain the gene. A shift changes only the site's mean, so the
    correction is applied to the moments rather than row by row, and the facts are scanned once.
    """
    by_site = materialize_table(
        _estimate_site_shifts(explode_profiles(_with_site(cohort)))
    )

    def compute_pooled_stats(site_moments: DataFrame, prefix: str) -> DataFrame:
        pooled = moments.merge_moments(site_moments, ["gene_id"]).select(
            "gene_id", "squares", moments.label_correlation()
        )
        return pooled.toDF("gene_id", f"{prefix}squares", f"{prefix}r")

    corrected = compute_pooled_stats(
        by_site.withColumn("mean", col("mean") - col("shift")), "corrected_"
    )
    has_residual_variance = col(
        "corrected_squares"
    ) > _RESIDUAL_VARIANCE_TOLERANCE * col("squares")
    genes = (
        compute_pooled_stats(by_site, "").dropna(subset="r").join(corrected, "gene_id")
    )
    genes = materialize_table(
        genes.withColumn("corrected_r", when(has_residual_variance, col("corrected_r")))
    )

    ranked = genes.join(rank_all_genes(genes, "r", "gene_rank"), "gene_id")
    ranked = ranked.join(
        rank_all_genes(genes, "corrected_r", "corrected_rank"), "gene_id", "left"
    )
    was_selected = col("gene_rank") <= k
    is_selected = col("corrected_rank") <= k
    status = (
        when(was_selected & is_selected, "kept")
        .when(was_selected, "dropped")
        .when(is_selected, "entered")
        .alias("status")
    )
    return ranked.select(
        "gene_id", "r", "gene_rank", "corrected_r", "corrected_rank", status
    ).dropna(subset="status")
