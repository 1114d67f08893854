"""Select the genes whose expression is most correlated with the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
)

from cohortlab.functions.statistics import abs_correlation
from cohortlab.operators import moments
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.operators.profiles import explode_profiles
from cohortlab.workspace import materialize

NUM_SELECTED_GENES = 100


def correlations_from_moments(
    gene_moments: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``r`` from per-gene moments, dropping rows whose correlation is undefined."""
    return gene_moments.select(
        *group, "gene_id", "n", moments.label_correlation().alias("r")
    ).dropna(subset="r")


def gene_correlations(cohort: DataFrame) -> DataFrame:
    """Compute each gene's correlation with the label over the files that contain the gene."""
    return correlations_from_moments(
        moments.compute_moments(explode_profiles(cohort), ["gene_id"])
    )


def select_top_k(
    correlations: DataFrame, k: int = NUM_SELECTED_GENES, group: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` genes per group by absolute ``r``, with their ``gene_rank``.

    Ties go to the smaller gene id. Spark limits each task to ``k`` rows per group before the shuffle.
    """
    sort_keys = [abs_correlation(col("r")).desc(), col("gene_id")]
    if not group:
        correlations = correlations.orderBy(*sort_keys).limit(k)
    ranked = correlations.withColumn(
        "gene_rank", row_number().over(Window.partitionBy(*group).orderBy(*sort_keys))
    )
    return ranked.where(col("gene_rank") <= k)


def rank_all_genes(genes: DataFrame, correlation_col: str, rank_col: str) -> DataFrame:
    """Rank the genes of a materialized table in ``select_top_k`` order, skipping those with a null ``correlation_col``."""
    keyed = genes.dropna(subset=correlation_col).select(
        "gene_id", (1 - abs_correlation(col(correlation_col))).alias("weakness")
    )
    sort_keys = ["weakness", "gene_id"]
    numbered = with_row_numbers(keyed, [], sort_keys, range_bucket(keyed, sort_keys))
    return numbered.select("gene_id", col("row_no").cast("int").alias(rank_col))


def top_genes(cohort: DataFrame, k: int = NUM_SELECTED_GENES) -> DataFrame:
    """Select the top ``k`` genes. ``gene_order`` is a gene's position among them in the feature vector."""
    gene_order = row_number().over(Window.orderBy("gene_id"))
    return select_top_k(gene_correlations(cohort), k).select(
        "gene_id", "gene_rank", gene_order.alias("gene_order"), "r"
    )


def flag_genes(df: DataFrame, top_k: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose gene is in ``top_k``, which has at most k rows and is broadcast."""
    flags = broadcast(top_k.select("gene_id", lit(True).alias(flag_col)))
    return df.join(flags, "gene_id", "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )


def top_genes_by_subgroup(cohort: DataFrame, k: int = NUM_SELECTED_GENES) -> DataFrame:
    """Select the top genes per gender and smoking status, flagging those also selected for the full cohort."""
    subgroup_cols = ["gender_code", "smoker"]
    encoded = cohort.withColumns(
        {"gender_code": col("gender_code").cast("int"), "smoker": col("smoking") > 0}
    )
    subgroup_moments = materialize(
        moments.compute_moments(explode_profiles(encoded), [*subgroup_cols, "gene_id"])
    )
    overall_top_k = select_top_k(
        correlations_from_moments(moments.merge_moments(subgroup_moments, ["gene_id"])),
        k,
    )
    selected = select_top_k(
        correlations_from_moments(subgroup_moments, subgroup_cols), k, subgroup_cols
    )
    return flag_genes(
        selected.select(*subgroup_cols, "gene_id", "gene_rank", "n", "r"),
        overall_top_k,
        "selected_overall",
    )


def top_genes_by_fold(
    cohort_with_folds: DataFrame, k: int = NUM_SELECTED_GENES
) -> DataFrame:
    """Select the top genes per ``fold`` from its training files. ``folds_selected`` measures selection stability.

    The facts are scanned once: each fold's moments are replicated to every other fold and then merged.
    """
    fold_moments = materialize(
        moments.compute_moments(
            explode_profiles(cohort_with_folds), ["fold", "gene_id"]
        )
    )
    folds = fold_moments.agg(collect_set("fold")).first()[0]
    training_moments = fold_moments.withColumn(
        "fold", explode(array_remove(lit(folds).cast("array<int>"), col("fold")))
    )
    selected = select_top_k(
        correlations_from_moments(
            moments.merge_moments(training_moments, ["fold", "gene_id"]), ["fold"]
        ),
        k,
        ["fold"],
    )
    folds_selected = count("*").over(Window.partitionBy("gene_id")).cast("int")
    return selected.select(
        "fold", "gene_id", "gene_rank", "r", folds_selected.alias("folds_selected")
    )
