"""Detect high-modularity communities in a gene network with the Louvain method (Blondel et al., 2008).

Each iteration joins all edges to their endpoints' communities and finds every node's best move in parallel.
Once the moves converge, communities are contracted into nodes and the process repeats; the individual
genes are refined last. Several independent trials share these joins, and the best result is returned.

An *assignments* table has one row per ``trial`` and ``node``, with its ``strength`` and ``community``. *Arcs*
are the edges in both directions. Weights are normalised so that the strengths in each trial sum to 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortlab.operators.graph import (
    symmetrize_edges,
    compute_degrees,
    assign_module_ids,
    with_endpoint_values,
    with_group_size,
)
from cohortlab.operators.skew import broadcast_if_small, repartition_across_cores
from cohortlab.workspace import ScratchSpace, materialize_table, partitioned

NUM_TRIALS = 3

# Moving all nodes at once would make neighbours oscillate, so only a slowly decaying fraction may move.
_FIRST_SHARE, _LEAST_SHARE = 0.7, 0.25
_COOLING_RATE = 0.98
# Local moving stops when the total potential modularity gain is below both this value and this fraction of its peak.
_MIN_MODULARITY_GAIN = 4e-3
_MIN_RELATIVE_GAIN = 0.15
# Scales a hash to just above rounding error, so that it breaks ties between equally good communities.
_TIE_BREAK_EPSILON = 1e-22


def _move_nodes(
    assignments: DataFrame, arcs: DataFrame, n_rows: int, iteration: int
) -> DataFrame:
    """Move a random fraction of nodes to their best community. ``gain`` is each node's potential modularity gain."""
    community_strength = F.sum("strength").over(
        Window.partitionBy("trial", "community")
    )
    nodes = broadcast_if_small(
        assignments.select(
            "trial", "node", "strength", "community", community_strength.alias("mass")
        ),
        n_rows,
    )
    targets = nodes.drop("strength").toDF("trial", "neighbour", "target", "target_mass")
    link_weights = (
        arcs.join(targets, ["trial", "neighbour"])
        .groupBy("trial", "node", "target")
        .agg(F.sum("weight").alias("pull"), F.max("target_mass").alias("target_mass"))
    )
    link_weight = col("pull")
    strength = col("strength")
    is_current = col("target") == col("community")
    move_score = when(~is_current, link_weight - strength * col("target_mass"))
    stay_score = F.sum(when(is_current, link_weight).otherwise(0.0)) - F.max(
        strength * (col("mass") - strength)
    )
    best_target = max_by(
        "target", move_score + F.hash("trial", "target") * _TIE_BREAK_EPSILON
    ).alias("target")
    gain = F.round(2 * (F.max(move_score) - stay_score), 12).alias("gain")
    best_moves = (
        link_weights.join(nodes, ["trial", "node"])
        .groupBy("trial", "node")
        .agg(best_target, gain)
    )
    candidates = assignments.drop("gain").join(best_moves, ["trial", "node"], "left")
    random_value = pmod(xxhash64("trial", "node", lit(iteration)), lit(1000)) / 1000
    should_move = (col("gain") > 0) & (
        random_value < max(_FIRST_SHARE * _COOLING_RATE**iteration, _LEAST_SHARE)
    )
    community = when(should_move, col("target")).otherwise(col("community"))
    return candidates.select(
        "trial", "node", "strength", community.alias("community"), "gain"
    )


def _run_local_moving(
    assignments: DataFrame, arcs: DataFrame, n_rows: int, scratch: ScratchSpace
) -> DataFrame:
    peak_gain, iteration = 0.0, 0
    while True:
        assignments = scratch.table(_move_nodes(assignments, arcs, n_rows, iteration))
        # An Observation would avoid this job, but in Spark 4.1 it breaks later Spark ML classifiers in the same session.
        potential_gain = (
            assignments.where(col("gain") > 0).agg(F.sum("gain")).first()[0] or 0.0
        ) / NUM_TRIALS
        peak_gain = max(peak_gain, potential_gain)
        iteration = iteration + 1
        if potential_gain <= min(_MIN_MODULARITY_GAIN, _MIN_RELATIVE_GAIN * peak_gain):
            return assignments


def _aggregate_community_arcs(
    arcs: DataFrame, assignments: DataFrame, n_rows: int
) -> DataFrame:
    """Sum arc weights by the communities of their endpoints, including intra-community arcs."""
    for endpoint in ("node", "neighbour"):
        labels = broadcast_if_small(
            assignments.select("trial", col("node").alias(endpoint), "community"),
            n_rows,
        )
        arcs = (
            arcs.join(labels, ["trial", endpoint])
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return arcs.groupBy("trial", "node", "neighbour").agg(
        F.sum("weight").alias("weight")
    )


def _contract_communities(assignments: DataFrame) -> DataFrame:
    communities = assignments.groupBy("trial", "community").agg(
        F.sum("strength").alias("strength")
    )
    return communities.withColumn("node", col("community"))


def _run_multilevel_louvain(
    assignments: DataFrame, arcs: DataFrame, n_rows: int, scratch: ScratchSpace
) -> DataFrame | None:
    """Run local moving, recurse on the contracted graph, then refine. Return None if no nodes merge."""
    assignments = _run_local_moving(assignments, arcs, n_rows, scratch)
    n_communities = _contract_communities(assignments).count()
    if n_communities == n_rows:
        return None
    coarse_arcs = scratch.table(
        _aggregate_community_arcs(arcs, assignments, n_rows).where(
            col("node") != col("neighbour")
        )
    )
    coarse_assignments = _run_multilevel_louvain(
        _contract_communities(assignments), coarse_arcs, n_communities, scratch
    )
    if coarse_assignments is None:
        return assignments
    community_mapping = coarse_assignments.select(
        "trial", col("node").alias("community"), col("community").alias("merged")
    )
    assignments = assignments.join(
        community_mapping, ["trial", "community"]
    ).withColumn("community", col("merged"))
    return _run_local_moving(assignments, arcs, n_rows, scratch)


def _select_best_trial(assignments: DataFrame, arcs: DataFrame, n_rows: int) -> int:
    internal_weight = F.sum(
        when(col("node") == col("neighbour"), col("weight")).otherwise(0.0)
    )
    contributions = _aggregate_community_arcs(arcs, assignments, n_rows).groupBy(
        "trial", "node"
    )
    contributions = contributions.agg(
        (internal_weight - F.sum("weight") ** 2).alias("share")
    )
    modularities = dict(
        contributions.groupBy("trial").agg(F.round(F.sum("share"), 9)).collect()
    )
    return max(sorted(modularities), key=modularities.get, default=0)


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``community_id`` (the community's smallest gene id) and ``community_size`` for every gene with an edge.

    Uses absolute edge weights, and every community is internally connected. ``edges`` is
    read in every iteration, so pass a materialised table.
    """
    total_strength = 2 * (edges.agg(F.sum(F.abs("weight"))).first()[0] or 1.0)
    normalized_edges = edges.select(
        "gene_a", "gene_b", (F.abs("weight") / total_strength).alias("weight")
    )
    trial = explode(sequence(lit(1), lit(NUM_TRIALS))).alias("trial")
    # Partition the arcs by node once, before replicating them per trial, so that no iteration has to shuffle them.
    arcs_by_node = repartition_across_cores(
        symmetrize_edges(normalized_edges, "weight").withColumnRenamed(
            "gene_id", "node"
        ),
        "node",
    )
    with ScratchSpace() as scratch, partitioned(arcs_by_node):
        arcs = arcs_by_node.select(trial, "*")
        genes = compute_degrees(normalized_edges).select(
            trial, col("gene_id").alias("node"), "strength"
        )
        singletons = scratch.table(genes.withColumn("community", col("node")))
        n_rows = singletons.count()
        assignments = (
            _run_multilevel_louvain(singletons, arcs, n_rows, scratch) or singletons
        )
        best_assignments = assignments.where(
            col("trial") == _select_best_trial(assignments, arcs, n_rows)
        )
        members = best_assignments.select(col("node").alias("gene_id"), "community")
        internal_edges = scratch.table(
            with_endpoint_values(normalized_edges, members).where(
                col("community_a") == col("community_b")
            )
        )
        # Splitting a disconnected community into its connected components can only increase modularity.
        components = assign_module_ids(
            members.select("gene_id"), internal_edges
        ).withColumnRenamed("module_id", "community_id")
        return materialize_table(
            with_group_size(components, "community_id", "community_size")
        )
