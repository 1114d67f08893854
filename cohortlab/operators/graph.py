"""Graph algorithms on an undirected gene network, implemented as joins and aggregations over its edge table.

``nodes`` has a ``gene_id`` column; ``edges`` stores each edge once, as ``gene_a < gene_b``, with a signed ``weight``.
Both are read several times, so pass materialised tables.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from cohortlab.operators.selection import flag_genes
from cohortlab.workspace import materialize, materialize_table

DAMPING = 0.5
PROPAGATION_ERROR = 1e-11
_STEPS_PER_CYCLE = 7


def symmetrize_edges(edges: DataFrame, *columns) -> DataFrame:
    """Return each edge in both directions, as ``gene_id`` and ``neighbour``."""
    endpoints = [("gene_a", "gene_b"), ("gene_b", "gene_a")]
    directions = array(
        *(
            struct(col(a).alias("gene_id"), col(b).alias("neighbour"))
            for a, b in endpoints
        )
    )
    return edges.select(inline(directions), *columns)


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``strength`` (sum of absolute weights) of every gene with an edge."""
    aggregates = count("*").alias("degree"), F.sum(F.abs("weight")).alias("strength")
    return symmetrize_edges(edges, "weight").groupBy("gene_id").agg(*aggregates)


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``node_values`` to both endpoints of each edge, suffixing its columns with ``_a`` and ``_b``."""
    for suffix in "ab":
        column_names = [
            f"gene_{suffix}" if name == "gene_id" else f"{name}_{suffix}"
            for name in node_values.columns
        ]
        edges = edges.join(node_values.toDF(*column_names), f"gene_{suffix}", how)
    return edges


def _count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count ``triangles`` per gene, omitting genes that have none.

    Edges are oriented towards the higher-degree endpoint. This bounds the out-degree by sqrt(2 * edges),
    even for large hubs, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    is_forward = col("degree_a") <= col("degree_b")
    directed_edges = with_endpoint_values(
        edges, degrees.select("gene_id", "degree")
    ).select(
        when(is_forward, col("gene_a")).otherwise(col("gene_b")).alias("gene_id"),
        when(is_forward, col("gene_b")).otherwise(col("gene_a")).alias("neighbour"),
    )
    adjacency = materialize(
        directed_edges.groupBy("gene_id").agg(
            collect_list("neighbour").alias("outgoing")
        )
    )
    edge_triangles = with_endpoint_values(edges, adjacency).withColumn(
        "apexes", array_intersect("outgoing_a", "outgoing_b")
    )
    vertices = posexplode(concat(array("gene_a", "gene_b"), "apexes")).alias(
        "place", "gene_id"
    )
    return (
        edge_triangles.select(size("apexes").alias("on_edge"), vertices)
        .groupBy("gene_id")
        .agg(
            F.sum(when(col("place") < 2, col("on_edge")).otherwise(1)).alias(
                "triangles"
            )
        )
    )


def hub_statistics(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each gene's degree, strength, triangle count, local clustering coefficient and rank by degree."""
    node_degrees = materialize(
        nodes.join(compute_degrees(edges), "gene_id", "left").fillna(0)
    )
    degree = col("degree")
    # The unpartitioned window runs over distinct degrees, of which there are at most 2 * sqrt(edges) + 1.
    higher_degree_count = F.sum("count").over(Window.orderBy(degree.desc())) - col(
        "count"
    )
    ranks = (
        node_degrees.groupBy("degree")
        .count()
        .select("degree", (higher_degree_count + 1).alias("hub_rank"))
    )
    clustering = try_divide("triangles", degree * (degree - 1) / 2)
    return (
        node_degrees.join(ranks, "degree")
        .join(_count_triangles(edges, node_degrees), "gene_id", "left")
        .fillna({"triangles": 0})
        .select(
            "gene_id",
            "degree",
            "strength",
            "triangles",
            clustering.alias("clustering"),
            "hub_rank",
        )
    )


def assign_module_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``module_id``, the minimum gene id in each node's connected component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., 2014).
    The edge table never grows, and a path of length n converges in about log(n) iterations.
    """
    gene = col("gene_id")
    neighbour = col("neighbour")
    min_id = col("smallest")
    gene_window = Window.partitionBy("gene_id")
    current_edges = edges.select("gene_a", "gene_b")
    while not _is_star_forest(current_edges):
        large_star = (
            symmetrize_edges(current_edges)
            .withColumn("smallest", least(gene, F.min(neighbour).over(gene_window)))
            .where(neighbour > gene)
            .select(neighbour.alias("gene_id"), min_id.alias("neighbour"))
        )
        small_star = large_star.withColumn(
            "smallest", F.min(neighbour).over(gene_window)
        ).select(
            min_id.alias("gene_a"),
            when(neighbour == min_id, gene).otherwise(neighbour).alias("gene_b"),
        )
        current_edges = materialize(small_star.distinct())
    module_ids = current_edges.select(
        col("gene_b").alias("gene_id"), col("gene_a").alias("module_id")
    )
    return nodes.join(module_ids, "gene_id", "left").withColumn(
        "module_id", coalesce("module_id", "gene_id")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every gene with a lower-id neighbour has exactly one neighbour."""
    per_gene = (
        symmetrize_edges(edges)
        .groupBy("gene_id")
        .agg(F.min("neighbour").alias("low"), count("*").alias("n"))
    )
    return per_gene.where((col("low") < col("gene_id")) & (col("n") > 1)).isEmpty()


def with_group_size(genes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    sizes = genes.groupBy(group_col).agg(count("*").alias(output_col))
    return genes.join(sizes, group_col).select(*genes.columns, output_col)


def find_connected_modules(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each gene's ``module_id`` and ``module_size``. An isolated gene forms its own module."""
    return with_group_size(assign_module_ids(nodes, edges), "module_id", "module_size")


def run_personalized_pagerank(
    nodes: DataFrame, edges: DataFrame, selected: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run personalised PageRank seeded with the ``selected`` genes, weighted by their absolute ``r``.

    A gene's ``score`` is ``1 - damping`` times its prior plus ``damping`` times its neighbours' contributions.
    The result is empty if there are no seeds or their total weight is zero.
    """
    total_weight = selected.agg(F.sum(F.abs("r"))).first()[0]
    priors = selected.select(
        "gene_id", (F.abs("r") / (total_weight or 1)).alias("prior")
    )
    genes = (
        nodes.where(lit(bool(total_weight)))
        .join(priors, "gene_id", "left")
        .fillna({"prior": 0.0})
    )
    strengths = compute_degrees(edges).select("gene_id", "strength")
    out_edges = symmetrize_edges(edges, "weight").join(strengths, "gene_id")
    # Add a self-loop to every gene. It carries the prior and the previous score into the next
    # iteration, and lets an isolated gene retain its own score.
    self_loops = genes.join(strengths, "gene_id", "left").withColumn(
        "neighbour", col("gene_id")
    )
    transitions = materialize_table(
        out_edges.select(
            "gene_id", "neighbour", (F.abs("weight") / col("strength")).alias("share")
        ).unionByName(
            self_loops.select(
                "gene_id",
                "neighbour",
                isnull("strength").cast("double").alias("share"),
                "prior",
            ),
            allowMissingColumns=True,
        )
    )

    # Chebyshev acceleration converges to the same fixed point with about half as many joins.
    roots = [
        math.cos(math.pi * (step + 0.5) / _STEPS_PER_CYCLE)
        for step in range(_STEPS_PER_CYCLE)
    ]
    error_reduction = math.cosh(_STEPS_PER_CYCLE * math.acosh(1 / damping))
    previous_score = F.max(when(isnotnull("prior"), col("score")))
    target_score = (1 - damping) * F.max("prior") + damping * F.sum(
        col("score") * col("share")
    )
    scores = transitions.dropna(subset="prior").select(
        "gene_id", col("prior").alias("score")
    )
    for _ in range(math.ceil(-math.log(PROPAGATION_ERROR, error_reduction))):
        for root in roots:
            next_score = previous_score + (target_score - previous_score) / (
                1 - damping * root
            )
            scores = (
                scores.join(transitions, "gene_id")
                .groupBy("neighbour")
                .agg(next_score)
                .toDF("gene_id", "score")
            )
        scores = materialize_table(scores)
    flagged = flag_genes(scores, selected, "selected")
    return flagged.select(
        "gene_id", "selected", greatest("score", lit(0.0)).alias("score")
    )
