"""Co-expression networks of the selected genes, split by positive or negative correlation with the label."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atanh,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    signum,
    when,
)

from cohortlab.functions.statistics import round_for_comparison, abs_correlation
from cohortlab.operators.matrix import FeatureMatrix, select_gene_features
from cohortlab.operators.scatter import Scatter, scatter_by_part
from cohortlab.sources.tables import create_local_dataframe

# Two genes share an edge if their absolute correlation exceeds the threshold. A node's display
# size is (|r| - offset) * scale, where r is the gene's correlation with the label.
EDGE_THRESHOLD = 0.5
NODE_SIZE_OFFSET = 0.16
NODE_SIZE_SCALE = 200

# The Fisher z-transformation diverges at 1, so absolute correlations above this are not compared.
_MAX_ABS_CORRELATION = 0.999999


def _compute_gene_scatters(
    matrix: FeatureMatrix, group_key: Column
) -> dict[int, Scatter]:
    scatters = scatter_by_part(
        select_gene_features(matrix.vectors),
        col("features"),
        array(group_key.cast("int")),
    )
    return {group_id: scatter for (_, group_id), scatter in scatters.items()}


def _build_pair_table(matrix: FeatureMatrix, **scatters: Scatter | None) -> DataFrame:
    """Return the upper triangle of each scatter's k x k correlation matrix as a column named after its keyword."""
    gene_ids = matrix.gene_ids
    nan_matrix = np.full((len(gene_ids), len(gene_ids)), np.nan)
    corr_matrices = [
        nan_matrix if scatter is None else scatter.correlation()
        for scatter in scatters.values()
    ]
    rows = [
        (
            gene_ids[i],
            gene_ids[j],
            *(None if np.isnan(corr[i, j]) else corr[i, j] for corr in corr_matrices),
        )
        for i, j in itertools.combinations(range(len(gene_ids)), 2)
    ]
    schema = ", ".join(
        ["gene_a int", "gene_b int", *(f"{name} double" for name in scatters)]
    )
    return create_local_dataframe(matrix.assembled.sparkSession, rows, schema)


def pair_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Return ``r`` for each pair of selected genes over the matrix's ``n`` files; null if either gene is constant.

    A k x k scatter matrix is accumulated in a single pass, which avoids generating a row per file and pair.
    """
    scatter = _compute_gene_scatters(matrix, lit(0)).get(0)
    n = lit(scatter.n if scatter else 0).cast("bigint")
    return _build_pair_table(matrix, r=scatter).select(
        "gene_a", "gene_b", n.alias("n"), "r"
    )


def differential_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Return each pair's correlation without and with metastasis, and Fisher's ``z`` for the difference."""
    by_label = _compute_gene_scatters(matrix, col("label"))
    class_sizes = [by_label[label].n if label in by_label else 0 for label in (0, 1)]
    z = lit(None).cast("double")
    if min(class_sizes) > 3:
        standard_error = sum(1 / (n - 3) for n in class_sizes) ** 0.5
        is_comparable = greatest(F.abs("r0"), F.abs("r1")) <= _MAX_ABS_CORRELATION
        z = when(is_comparable, (atanh("r1") - atanh("r0")) / standard_error)
    return _build_pair_table(matrix, r0=by_label.get(0), r1=by_label.get(1)).withColumn(
        "z", z
    )


def _with_sign(selected: DataFrame) -> DataFrame:
    """Assign each gene to a network by the ``sign`` of its label correlation, dropping genes where it is zero."""
    return selected.withColumn(
        "sign", signum(round_for_comparison(col("r"))).cast("int")
    ).where(col("sign") != 0)


def network_edges(
    selected: DataFrame, pairs: DataFrame, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Return the strongly correlated ``pairs`` within each network. ``weight`` is the pair's signed correlation."""

    def endpoint_signs(endpoint_col: str) -> DataFrame:
        return _with_sign(selected).select(col("gene_id").alias(endpoint_col), "sign")

    return (
        pairs.where(abs_correlation(col("r")) > threshold)
        .join(endpoint_signs("gene_a"), "gene_a")
        .join(endpoint_signs("gene_b"), ["gene_b", "sign"])
        .select("gene_a", "gene_b", "sign", col("r").alias("weight"))
    )


def network_nodes(selected: DataFrame) -> DataFrame:
    """Return each node's ``gene_id``, ``sign`` and display ``size``. Weakly correlated genes get a negative size."""
    size = (F.abs("r") - NODE_SIZE_OFFSET) * NODE_SIZE_SCALE
    return _with_sign(selected).select("gene_id", "sign", size.alias("size"))


def with_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    degrees = (
        edges.select(explode(array("gene_a", "gene_b")).alias("gene_id"))
        .groupBy("gene_id")
        .count()
    )
    return nodes.join(degrees, "gene_id", "left").select(
        *nodes.columns, coalesce("count", lit(0)).alias("degree")
    )
