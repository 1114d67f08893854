"""Skew-tolerant connected components, implemented with DataFrame operations only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, least, when

from cohortlab.operators.skew import BROADCAST_ROWS
from cohortlab.workspace import ScratchSpace


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.where(src != dst).select(*endpoints).distinct()


def _convergence_checksum(edges: DataFrame) -> tuple:
    """Return the edge count and sum of node ids. Ids only decrease, so an unchanged checksum means convergence."""
    return tuple(
        edges.agg(
            count("*"), F.sum(col("node").cast("decimal(20)") + col("root"))
        ).first()
    )


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. Each iteration makes a node's smallest neighbour its parent,
    relinks nodes to their grandparents, and relinks all other edges to the parents of their endpoints
    (Liu and Tarjan, 2019). The edge count never grows, and the edges of a high-degree node are never
    collected in one partition. The result is materialised in ``scratch``.
    """
    current_edges = scratch.table(
        _orient_edges(edges.toDF("a", "b"), col("a"), col("b"))
    )
    previous_checksum = (0, None)
    checksum = _convergence_checksum(current_edges)
    while checksum != previous_checksum:
        parents = current_edges.groupBy("node").agg(F.min("root").alias("parent"))
        parents = (
            broadcast(parents)
            if checksum[0] <= BROADCAST_ROWS
            else scratch.table(parents)
        )
        with_parents = current_edges.join(parents, "node", "left").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        current_edges = scratch.replace(
            current_edges,
            _orient_edges(with_parents, new_src, coalesce("above", "root")),
        )
        previous_checksum = checksum
        checksum = _convergence_checksum(current_edges)
    return current_edges
