"""Nearest-neighbour graph construction with NN-descent (Dong et al., 2011), which explores neighbours of neighbours.

The graph has one row per shard, and a node id encodes the node's shard and its slot within that shard.
Every node starts with random neighbours of the same dimension. Each iteration performs three joins:

1. the graph with its reversed edges, to sample a *neighbourhood* for each node, preferring new edges;
2. the neighbourhoods with their members' vectors, to propose candidate edges between members (the local join);
3. the graph with those candidate edges, keeping the nearest for each node.

Vectors are shuffled in half precision, once per shard that needs them. Edges are pruned to the top k per
node before each shuffle, so hub nodes do not cause skew. Missing neighbours are padded with the node itself.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.packing import pack_columns, unpacked
from cohortlab.llm.serving import (
    BLOCKS_SCHEMA,
    Row,
    split_into_blocks,
    map_rows,
    cogroup_with_blocks,
    serve_block_requests,
)
from cohortlab.llm.words import RaggedArray, mix64
from cohortlab.workspace import ScratchSpace, materialize_table

SLOT_BITS = 14
# The graph has converged once at most this fraction of the edges changes in an iteration.
MIN_CHANGE_RATE = 0.05

_NUM_SHORTCUT_EDGES = 4
_CANDIDATES_PER_MEMBER = 3
_NODES_PER_MATMUL = 128
_GRAPH_SCHEMA = "shard long, n_nodes long, compact binary, edges binary, changed long"
# Distances are stored as the high bits of the float64 squared distance, which preserves their ordering.
_DROPPED_BITS = 40
_UNKNOWN_DISTANCE = int(np.float64(np.inf).view(np.int64) >> _DROPPED_BITS)


class DimensionGroup(NamedTuple):
    """The ``n_nodes`` vectors of one dimension, assigned round-robin to ``n_shards`` shards from ``first_shard``."""

    dimension: int
    n_nodes: int
    first_shard: int
    n_shards: int

    @classmethod
    def of(cls, row: Row) -> Self:
        return cls(*(row[name] for name in cls._fields))

    def nodes(self, ranks: np.ndarray) -> np.ndarray:
        slots, shards = np.divmod(ranks % self.n_nodes, self.n_shards)
        return (shards + self.first_shard) << SLOT_BITS | slots

    def vectors(self, row: Row) -> np.ndarray:
        return np.frombuffer(row["vectors"]).reshape(-1, self.dimension)


def get_node_slots(nodes: np.ndarray) -> np.ndarray:
    return nodes & (1 << SLOT_BITS) - 1


def top_k_per_owner(
    owners: np.ndarray, neighbours: np.ndarray, priorities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each owner's top ``k`` neighbours by ascending priority. Duplicates keep the first."""
    owners = np.unique(owners, return_inverse=True)[1]
    indices = np.unique(
        owners * (neighbours.max(initial=0) + 1) + neighbours, return_index=True
    )[1]
    indices = indices[np.lexsort((priorities[indices], owners[indices]))]
    ranks = RaggedArray.of_lengths(indices, np.bincount(owners[indices])).places()
    return indices[ranks < k], ranks[ranks < k]


class _Edges(NamedTuple):
    """A columnar edge list. ``fresh`` flags new edges that have not been through a local join yet."""

    nodes: np.ndarray
    others: np.ndarray
    distances: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, shard: Row, blocks: Iterable[bytes] = ()) -> Self:
        return cls(*np.hstack([unpacked(block) for block in (shard["edges"], *blocks)]))

    def take(self, indices: np.ndarray) -> Self:
        return _Edges(*(column[indices] for column in self))

    def best(
        self, priority_fn: Callable[[Self], np.ndarray], k: int
    ) -> tuple[Self, np.ndarray]:
        """Return the top ``k`` edges per node, sorted by node and excluding self-loops, along with their ranks."""
        valid_edges = self.take(self.nodes != self.others)
        indices, ranks = top_k_per_owner(
            valid_edges.nodes, valid_edges.others, priority_fn(valid_edges), k
        )
        return valid_edges.take(indices), ranks

    def blocks(self, shard: Row) -> Iterator[Row]:
        return split_into_blocks(shard["shard"], self.nodes >> SLOT_BITS, self)


def _nearest_first_priority(edges: _Edges) -> np.ndarray:
    return edges.distances


def _new_first_priority(edges: _Edges) -> np.ndarray:
    tiebreaker = (
        mix64(mix64(edges.nodes.view(np.uint64)) + edges.others.view(np.uint64)) >> 44
    )
    return ((1 - edges.fresh) << 30 | edges.distances) << 20 | tiebreaker.view(np.int64)


def _quantized_dtype(dimension: int) -> np.dtype:
    return np.dtype(
        [
            ("dimension", "i4"),
            ("radius", "i4"),
            ("scale", "f8"),
            ("direction", "f2", (dimension,)),
        ]
    )


def _quantize_vectors(data: bytes) -> np.ndarray:
    """View ``data`` as half-precision vector records. A new neighbour must be closer than a record's ``radius``."""
    return np.frombuffer(data, _quantized_dtype(np.frombuffer(data, "i4", 1)[0]))


def _init_random_graph(shards: DataFrame, degree: int) -> DataFrame:
    def init_shard(shard: Row) -> Iterator[Row]:
        group = DimensionGroup.of(shard)
        vectors = group.vectors(shard)
        quantized = np.empty(len(vectors), _quantized_dtype(group.dimension))
        scales = np.abs(vectors).max(axis=1)
        quantized["dimension"], quantized["radius"] = group.dimension, _UNKNOWN_DISTANCE
        quantized["scale"], quantized["direction"] = scales, vectors / scales[:, None]
        nodes = np.repeat(shard["shard"] << SLOT_BITS | np.arange(len(vectors)), degree)
        neighbours = group.nodes(
            np.random.default_rng(shard["shard"]).integers(
                group.n_nodes, size=len(nodes)
            )
        )
        edges = pack_columns(
            nodes,
            neighbours,
            np.full(len(nodes), _UNKNOWN_DISTANCE),
            np.ones_like(nodes),
        )
        yield {
            "shard": shard["shard"],
            "n_nodes": len(vectors),
            "compact": quantized.tobytes(),
            "edges": edges,
        }

    return map_rows(shards, init_shard, _GRAPH_SCHEMA)


def _with_neighbourhoods(
    graph: DataFrame, priority_fn: Callable[[_Edges], np.ndarray], size: int
) -> DataFrame:
    """Build each node's neighbourhood: itself and up to ``size`` forward or reverse neighbours, with ``fresh`` flags."""

    def reverse_edges(shard: Row) -> Iterator[Row]:
        edges = _Edges.of(shard)
        return (
            edges._replace(nodes=edges.others, others=edges.nodes)
            .best(priority_fn, size // 2)[0]
            .blocks(shard)
        )

    def build_neighbourhoods(shard: Row, incoming: list[bytes]) -> Iterator[Row]:
        edges, ranks = _Edges.of(shard, incoming).best(priority_fn, size)
        members = np.repeat(
            shard["shard"] << SLOT_BITS | np.arange(shard["n_nodes"])[:, None],
            size + 1,
            axis=1,
        )
        is_new = np.zeros_like(members)
        indices = (get_node_slots(edges.nodes), ranks + 1)
        members[indices], is_new[indices] = edges.others, edges.fresh
        yield shard | {"circles": pack_columns(members.ravel(), is_new.ravel())}

    edges = graph.select("shard", "n_nodes", "edges")
    incoming = map_rows(edges, reverse_edges, BLOCKS_SCHEMA)
    return cogroup_with_blocks(
        edges,
        "shard",
        incoming,
        "shard",
        build_neighbourhoods,
        "shard long, n_nodes long, circles binary",
    )


def _map_neighbourhood_distances(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    func: Callable[[Row, Iterator[tuple]], Iterable[Row]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard and its neighbourhood batches: members, ``fresh`` flags, radii, pairwise distances."""

    def request_vectors(shard: Row) -> Iterator[Row]:
        member_ids = np.unique(unpacked(shard["circles"])[0])
        return split_into_blocks(
            shard["shard"], member_ids >> SLOT_BITS, [get_node_slots(member_ids)]
        )

    def compute_distances(shard: Row, replies: list[bytes]) -> Iterator[tuple]:
        members, is_new = (
            column.reshape(shard["n_nodes"], -1)
            for column in unpacked(shard["circles"])
        )
        vector_idx = np.unique(members, return_inverse=True)[1]
        quantized = _quantize_vectors(b"".join(replies))
        for start in range(0, len(members), _NODES_PER_MATMUL):
            batch = slice(start, start + _NODES_PER_MATMUL)
            vectors = quantized.take(vector_idx[batch])
            points = vectors["direction"] * vectors["scale"][..., None]
            points -= points[:, :1].copy()
            sq_distances = points @ points.transpose(0, 2, 1)
            sq_norms = np.diagonal(sq_distances, axis1=1, axis2=2).copy()
            sq_distances *= -2
            sq_distances += sq_norms[:, :, None] + sq_norms[:, None, :]
            yield members[batch], is_new[batch] > 0, vectors["radius"], np.abs(
                sq_distances
            ).view(np.int64) >> _DROPPED_BITS

    replies_df = serve_block_requests(
        graph.select("shard", "compact"),
        map_rows(neighbourhoods, request_vectors, BLOCKS_SCHEMA),
        lambda shard: _quantize_vectors(shard["compact"]),
        lambda quantized, block: quantized.take(unpacked(block)[0]).tobytes(),
    )
    return cogroup_with_blocks(
        neighbourhoods,
        "shard",
        replies_df,
        "sender",
        lambda shard, replies: func(shard, compute_distances(shard, replies)),
        schema,
    )


def _propose_edges(
    members: np.ndarray, is_new: np.ndarray, radii: np.ndarray, distances: np.ndarray
) -> Iterator:
    """Yield candidate edges from each neighbourhood member to the nearest other members within its current radius."""
    skip_mask = ~(is_new[:, :, None] | is_new[:, None, :]) | (
        members[:, :, None] == members[:, None, :]
    )
    distances[skip_mask] = _UNKNOWN_DISTANCE
    for _ in range(_CANDIDATES_PER_MEMBER):
        nearest_idx = distances.argmin(axis=2, keepdims=True)
        min_distances = np.take_along_axis(distances, nearest_idx, axis=2)[..., 0]
        is_closer = min_distances < radii
        neighbours = np.take_along_axis(members, nearest_idx[..., 0], axis=1)
        yield np.stack(
            [
                members[is_closer],
                neighbours[is_closer],
                min_distances[is_closer],
                is_closer[is_closer],
            ]
        )
        np.put_along_axis(distances, nearest_idx, _UNKNOWN_DISTANCE, axis=2)


def _run_descent_iteration(
    graph: DataFrame, degree: int, scratch: ScratchSpace
) -> DataFrame:
    """Run one iteration and return the updated graph, with the number of ``changed`` edges per shard."""

    def generate_candidates(shard: Row, batches: Iterator[tuple]) -> Iterator[Row]:
        candidates = _Edges(
            *np.hstack([edges for batch in batches for edges in _propose_edges(*batch)])
        )
        return candidates.best(_nearest_first_priority, degree)[0].blocks(shard)

    def merge_candidates(shard: Row, candidates: list[bytes]) -> Iterator[Row]:
        edges = _Edges.of(shard, candidates)
        quantized = _quantize_vectors(shard["compact"]).copy()
        edges.fresh[: len(_Edges.of(shard).fresh)] = 0
        edges, ranks = edges.take(edges.distances < _UNKNOWN_DISTANCE).best(
            _nearest_first_priority, degree
        )
        farthest = edges.take(ranks == degree - 1)
        quantized["radius"][get_node_slots(farthest.nodes)] = farthest.distances
        yield shard | {
            "compact": quantized.tobytes(),
            "edges": pack_columns(*edges),
            "changed": edges.fresh.sum(),
        }

    neighbourhoods = scratch.table(
        _with_neighbourhoods(graph, _new_first_priority, 3 * degree // 2)
    )
    return cogroup_with_blocks(
        graph,
        "shard",
        _map_neighbourhood_distances(
            graph, neighbourhoods, generate_candidates, BLOCKS_SCHEMA
        ),
        "shard",
        merge_candidates,
        _GRAPH_SCHEMA,
    )


def _select_diverse_links(
    members: np.ndarray, distances: np.ndarray, n_links: int
) -> np.ndarray:
    """Select each node's links, ranking a neighbour last if it is closer to a nearer link than to the node (Fu et al., 2019)."""
    occluded = members == members[:, :1]
    for rank in range(2, members.shape[1]):
        is_closer_to_link = distances[:, rank, :rank] < distances[:, rank, :1]
        occluded[:, rank] |= (is_closer_to_link & ~occluded[:, :rank]).any(axis=1)
    return np.take_along_axis(
        members[:, 1:],
        np.argsort(occluded[:, 1:], axis=1, kind="stable")[:, :n_links],
        axis=1,
    )


def _build_search_graph(
    graph: DataFrame, shards: DataFrame, degree: int, scratch: ScratchSpace
) -> DataFrame:
    """Link each node to diverse neighbours, and add a few shortcut edges so that every node is reachable."""

    def select_links(shard: Row, batches: Iterator[tuple]) -> Iterator[Row]:
        links = np.vstack(
            [
                _select_diverse_links(members, distances, 3 * degree // 2)
                for members, *_, distances in batches
            ]
        )
        yield shard | {"links": pack_columns(links.ravel())}

    def add_shortcuts(shard: Row) -> Iterator[Row]:
        group = DimensionGroup.of(shard)
        ranks = np.arange(
            shard["shard"] - group.first_shard, group.n_nodes, group.n_shards
        )[:, None]
        links = unpacked(shard["links"])[0].reshape(len(ranks), -1), group.nodes(
            ranks + 7 ** np.arange(_NUM_SHORTCUT_EDGES)
        )
        yield shard | {"links": pack_columns(np.hstack(links).ravel())}

    neighbourhoods = scratch.table(
        _with_neighbourhoods(graph, _nearest_first_priority, 2 * degree)
    )
    linked_df = shards.join(
        _map_neighbourhood_distances(
            graph, neighbourhoods, select_links, "shard long, links binary"
        ),
        "shard",
    )
    return materialize_table(
        map_rows(linked_df, add_shortcuts, linked_df.schema.toDDL())
    )


def build_neighbour_graph(
    shards: DataFrame, n_nodes: int, degree: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Add ``links`` to materialized ``shards`` (``vectors`` plus ``DimensionGroup`` fields) and report convergence."""
    converged = False
    with ScratchSpace() as scratch:
        graph = scratch.table(_init_random_graph(shards, degree))
        for _ in range(max_iterations):
            with ScratchSpace() as iteration_scratch:
                graph = scratch.replace(
                    graph, _run_descent_iteration(graph, degree, iteration_scratch)
                )
            if (
                converged := (graph.agg(F.sum("changed")).first()[0] or 0)
                <= MIN_CHANGE_RATE * n_nodes * degree
            ):
                break
        return _build_search_graph(graph, shards, degree, scratch), converged
