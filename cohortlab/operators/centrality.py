"""Closeness and betweenness centrality of every gene, using Brandes's algorithm (2001) on batches of sources.

Pendant trees are pruned and merged into their attachment genes (Sariyuce et al., 2013). Each such gene
represents ``weight`` genes, whose distances to it sum to ``depth``, and BFS runs only on the remaining
core. Paths are counted rather than enumerated, in log space because the counts can overflow a float.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cohortlab.functions.arrays import split_batches_by_rows
from cohortlab.functions.shortest_paths import Adjacency
from cohortlab.operators.graph import symmetrize_edges
from cohortlab.operators.skew import broadcast_if_small, repartition_across_cores
from cohortlab.workspace import ScratchSpace, materialize_table

# Up to this many arcs, the core is broadcast and each task runs BFS from its own sources. Larger cores use joins.
MAX_BROADCAST_ARCS = 1 << 22
# Source batches are sized to store at most this many (source, gene) pairs.
PAIRS_PER_BATCH = 1 << 25
# Pruning stops when a round would remove fewer genes than this count or this fraction of the remaining genes.
MIN_FOLDED, MIN_FOLDED_SHARE = 256, 0.05

_ARCS_PER_BFS = 1 << 20
_LOG_BIN_WIDTH = 300
_PAIR_KEYS = ["source", "gene_id"]
# Per-gene BFS output: ``module_size`` and ``farness`` as a source, and ``through`` as an intermediate node.
_BFS_RESULT_SCHEMA = "gene_id int, module_size double, farness double, through double"


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    )


def _find_leaves(genes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return degree-one genes with their neighbour as ``parent``. In an isolated pair, the larger id is the leaf."""
    degrees = arcs.groupBy("gene_id").agg(
        count("*").alias("degree"), F.min("neighbour").alias("parent")
    )
    degree_one = degrees.where(col("degree") == 1).drop("degree")
    larger_ids = degree_one.where(col("gene_id") > col("parent")).select(
        col("gene_id").alias("parent")
    )
    return genes.join(degree_one.join(larger_ids, "parent", "left_anti"), "gene_id")


def _prune_trees(
    genes: DataFrame, arcs: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Prune leaves iteratively and return the core's genes and arcs, plus the leaves removed in each round."""
    leaf_layers = []
    n_genes = genes.count()
    weight = col("weight")
    while n_genes > MIN_FOLDED:
        leaves = scratch.table(_find_leaves(genes, arcs))
        n_leaves = leaves.count()
        if n_leaves < max(MIN_FOLDED, MIN_FOLDED_SHARE * n_genes):
            break
        subtrees = leaves.select(
            "parent", weight, col("depth") + weight, weight * weight
        )
        remaining = genes.join(leaves, "gene_id", "left_anti").union(subtrees)
        genes = scratch.table(
            remaining.groupBy("gene_id")
            .sum("weight", "depth", "squares")
            .toDF(*genes.columns)
        )
        for endpoint in ("gene_id", "neighbour"):
            arcs = arcs.join(
                broadcast_if_small(
                    leaves.select(col("gene_id").alias(endpoint)), n_leaves
                ),
                endpoint,
                "left_anti",
            )
        arcs = scratch.table(arcs)
        n_genes = n_genes - n_leaves
        leaf_layers.append(leaves)
    return genes, arcs, leaf_layers


def _run_broadcast_bfs(genes: DataFrame, arcs: DataFrame) -> DataFrame:
    connected_genes = (
        genes.join(arcs.select("gene_id").distinct(), "gene_id")
        .toArrow()
        .sort_by("gene_id")
    )
    ids, weights, depths = (
        connected_genes[name].to_numpy() for name in ("gene_id", "weight", "depth")
    )
    endpoints = (
        np.searchsorted(ids, column)
        for column in arcs.select("gene_id", "neighbour").toArrow().columns
    )
    broadcast_graph = genes.sparkSession.sparkContext.broadcast(
        (ids, weights, depths, *Adjacency.of(*endpoints, len(ids)))
    )

    def run_partition_bfs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, weights, depths, *adjacency_arrays = broadcast_graph.value
        graph = Adjacency(*adjacency_arrays)
        totals = np.zeros((3, len(ids)))
        for batch in split_batches_by_rows(
            batches, math.ceil(_ARCS_PER_BFS / (len(graph.neighbours) + 1))
        ):
            sources = batch["id"].to_numpy()
            distances, dependencies = graph.sweep(sources, weights)
            totals[0, sources] = (distances >= 0) @ weights
            totals[1, sources] = distances.clip(0) @ weights + (distances >= 0) @ depths
            totals[2] += weights[sources] @ dependencies
        result = pa.record_batch(
            [ids, *totals], ["gene_id", "module_size", "farness", "through"]
        )
        yield result.filter(totals.any(axis=0))

    return repartition_across_cores(genes.sparkSession.range(len(ids))).mapInArrow(
        run_partition_bfs, _BFS_RESULT_SCHEMA
    )


def _logsumexp_by_neighbour(
    level: DataFrame, arcs: DataFrame, log_value: Column, output_col: str
) -> DataFrame:
    """Compute the log-sum-exp of the values sent to each neighbour, summing values of similar magnitude first."""
    scaled = level.select(*_PAIR_KEYS, log_value.alias("log")).withColumn(
        "base", floor(col("log") / _LOG_BIN_WIDTH) * _LOG_BIN_WIDTH
    )
    scaled = scaled.withColumn("amount", exp(col("log") - col("base"))).join(
        arcs, "gene_id"
    )
    bin_sums = scaled.groupBy("source", "neighbour", "base").agg(
        (log(F.sum("amount")) + col("base")).alias("log")
    )
    grouped = bin_sums.groupBy("source", "neighbour").agg(
        collect_list("log").alias("logs"), F.max("log").alias("top")
    )
    sum_exp = aggregate("logs", lit(0.0), lambda acc, x: acc + exp(x - col("top")))
    return grouped.select("source", "neighbour", col("top") + log(sum_exp)).toDF(
        *_PAIR_KEYS, output_col
    )


def _run_join_bfs(
    sources: DataFrame, genes: DataFrame, arcs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Run BFS with one arc join per level. A level holds all (source, gene) pairs at the same distance."""
    log_paths = col("log_paths")
    weight = col("weight")
    dependency = col("dependency")
    levels = [
        sources.select(
            col("gene_id").alias("source"), "gene_id", lit(0.0).alias("log_paths")
        )
    ]
    while not levels[-1].isEmpty():
        # In an undirected graph, already visited neighbours can only be in the last two levels.
        reached = _logsumexp_by_neighbour(levels[-1], arcs, log_paths, "log_paths")
        levels.append(
            scratch.table(
                reached.join(_union_all(levels[-2:]), _PAIR_KEYS, "left_anti")
            )
        )

    initial_values = {"dependency": lit(0.0), "distance": lit(0)}
    accumulated = [
        level.join(genes, "gene_id").withColumns(initial_values)
        for level in (levels[0], levels[-1])
    ]
    for distance in reversed(range(1, len(levels) - 1)):
        credit = _logsumexp_by_neighbour(
            accumulated[-1], arcs, log(weight + dependency) - log_paths, "credit"
        )
        columns = {
            "dependency": zeroifnull(exp(log_paths + col("credit"))),
            "distance": lit(distance),
        }
        level = (
            levels[distance]
            .join(credit, _PAIR_KEYS, "left")
            .join(genes, "gene_id")
            .withColumns(columns)
        )
        accumulated.append(scratch.replace(levels[distance], level.drop("credit")))

    pairs = _union_all(accumulated).join(
        sources.select("gene_id", "weight").toDF("source", "source_weight"), "source"
    )
    source_aggs = F.sum(weight).alias("module_size"), F.sum(
        weight * col("distance") + col("depth")
    ).alias("farness")
    dependency_totals = pairs.groupBy("gene_id").agg(
        F.sum(col("source_weight") * dependency).alias("through")
    )
    return _union_all(
        [
            pairs.groupBy(col("source").alias("gene_id")).agg(*source_aggs),
            dependency_totals,
        ]
    )


def _run_batched_bfs(
    genes: DataFrame, arcs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    n_genes = genes.count()
    n_batches = min(n_genes, math.ceil(n_genes**2 / PAIRS_PER_BATCH))
    gene_lookup = broadcast_if_small(genes.drop("squares"), n_genes)

    def run_batch(batch_id: int) -> DataFrame:
        sources = genes.where(pmod(xxhash64("gene_id"), lit(n_batches)) == batch_id)
        with ScratchSpace() as batch_scratch:
            return scratch.table(
                _run_join_bfs(sources, gene_lookup, arcs, batch_scratch)
            )

    return _union_all(map(run_batch, range(n_batches)))


def compute_path_centralities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each gene's number of other ``reachable`` genes, ``closeness`` to them, and ``betweenness``.

    Edges are unweighted. Betweenness counts each pair of other genes once and is not normalised.
    Both inputs are read several times, so they should be materialised.
    """
    weight = col("weight")
    module_size = col("module_size")
    farness = col("farness")
    genes = nodes.select("gene_id").withColumns(
        {"weight": lit(1.0), "depth": lit(0.0), "squares": lit(0.0)}
    )
    with ScratchSpace() as scratch:
        genes, arcs, leaf_layers = _prune_trees(genes, symmetrize_edges(edges), scratch)
        can_broadcast = arcs.count() <= MAX_BROADCAST_ARCS
        bfs_results = (
            _run_broadcast_bfs(genes, arcs)
            if can_broadcast
            else _run_batched_bfs(genes, arcs, scratch)
        )
        totals = bfs_results.groupBy("gene_id").agg(
            *(F.sum(name).alias(name) for name in bfs_results.columns[1:])
        )
        isolated_defaults = {
            "module_size": coalesce(module_size, weight),
            "farness": coalesce(farness, "depth"),
        }
        gene_stats = genes.join(totals, "gene_id", "left").withColumns(
            isolated_defaults
        )
        for leaves in reversed(leaf_layers):
            # Relative to its parent, a leaf is one hop closer to its own subtree and one hop further from all other genes.
            leaf_stats = leaves.join(
                gene_stats.select(col("gene_id").alias("parent"), module_size, farness),
                "parent",
            )
            leaf_stats = leaf_stats.withColumn(
                "farness", farness + module_size - 2 * weight
            ).drop("parent")
            gene_stats = scratch.table(_union_all([gene_stats, leaf_stats]))

        tree_betweenness = ((weight - 1) ** 2 - col("squares")) / 2 + (weight - 1) * (
            module_size - weight
        )
        columns = {
            "reachable": (module_size - 1).cast("bigint"),
            "closeness": zeroifnull(try_divide(module_size - 1, farness)),
            "betweenness": zeroifnull("through") / 2 + tree_betweenness,
        }
        return materialize_table(
            gene_stats.withColumns(columns).select("gene_id", *columns)
        )
