"""Approximate nearest neighbours by greedy beam search over an NN-descent graph.

Queries traverse the graph in batches. At each step a batch sends its vectors to the shards that hold its
candidate nodes. Each query keeps the nearest nodes seen so far in its beam, then visits the neighbours of
the newly added ones, and stops once the beam no longer changes. Identical vectors are deduplicated in both
the graph and the queries, so duplicates neither fill up a neighbourhood nor repeat a search.
"""

import logging
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from cohortlab.functions.arrays import flatten_lists
from cohortlab.llm.nn_descent import (
    SLOT_BITS,
    DimensionGroup,
    top_k_per_owner,
    build_neighbour_graph,
    get_node_slots,
)
from cohortlab.llm.packing import pack_columns, unpacked
from cohortlab.llm.serving import (
    BLOCKS_SCHEMA,
    Row,
    split_into_blocks,
    map_rows,
    cogroup_with_blocks,
    serve_block_requests,
)
from cohortlab.llm.words import opens_run
from cohortlab.operators.ordering import with_row_numbers
from cohortlab.operators.skew import repartition_across_cores
from cohortlab.workspace import ScratchSpace, materialize_table

log = logging.getLogger(__name__)

DEGREE = 32
MAX_ITERATIONS = 50
# Maximum vector components per shard, and minimum nodes per shard when splitting further to use idle cores.
COMPONENTS_PER_SHARD = 1 << 20
MIN_NODES_PER_SHARD = 1024
# Query batches are sized so that their beams hold at most this many nodes in total.
BEAM_NODES_PER_BATCH = 1 << 15

_ENTRY_POINTS = 32
_COMPONENTS_AT_ONCE = 1 << 16
_WALKS = "batch long, queries array<long>, dimension int, vectors binary, beams binary, wanted binary, n_wanted long"


def default_beam_width(n_nodes: int) -> int:
    """Return a beam width that scales with sqrt(``n_nodes``), as needed to maintain recall on unstructured data."""
    return max(math.isqrt(2 * n_nodes), 256)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the distinct valid ``vec_id`` and ``vector`` pairs, with a hash of the vector as ``key``."""
    all_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    rows = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    rows = rows.where(
        isnotnull("vec_id") & all_finite & exists("vector", lambda value: value != 0)
    )
    return rows.distinct().withColumn("key", xxhash64("vector"))


def _assign_node_ranks(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors and add their ``dimension``, plus a zero-based ``rank`` and ``n_nodes`` per dimension."""
    distinct_df = rows.select(
        "key", size("vector").alias("dimension"), "vector"
    ).dropDuplicates(["dimension", "key"])
    numbered_df = with_row_numbers(
        distinct_df, ["dimension"], ["key"], shiftright("key", 48)
    )
    return numbered_df.select(
        *distinct_df.columns,
        (col("row_no") - 1).alias("rank"),
        col("row_count").alias("n_nodes"),
    )


def _build_dimension_groups(
    nodes: DataFrame, degree: int, components_per_shard: int
) -> DataFrame:
    """Return one ``DimensionGroup`` row per dimension. There are fewer than sqrt(2 * total components) rows."""
    n_nodes = col("n_nodes")
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    shards_by_memory = (
        n_nodes * greatest("dimension", lit(2 * degree)) / components_per_shard
    )
    required_shards = greatest(
        shards_by_memory,
        n_nodes / (1 << SLOT_BITS),
        least(n_nodes / MIN_NODES_PER_SHARD, lit(n_cores)),
    )
    groups_df = nodes.select(
        "dimension", n_nodes, least(ceil(required_shards), n_nodes).alias("n_shards")
    ).distinct()
    return groups_df.withColumn(
        "first_shard",
        F.sum("n_shards").over(Window.orderBy("dimension")) - col("n_shards"),
    )


def _collapse_shard_to_row(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("rank")
    vectors = pa.array([flatten_lists(rows["vector"].combine_chunks()).tobytes()])
    return (
        rows.select(["shard", *DimensionGroup._fields])
        .slice(0, 1)
        .append_column("vectors", vectors)
    )


def _build_search_state(
    queries: np.ndarray, nodes: np.ndarray, beams: list[np.ndarray]
) -> Row:
    """Pack a batch's ``beams`` and the distinct (query, node) candidates not already in them, sorted by node."""
    stride = queries.max(initial=0) + beams[0].max(initial=0) + 1
    pair_keys = np.sort(nodes * stride + queries)
    nodes, queries = np.divmod(
        np.setdiff1d(
            pair_keys[opens_run(pair_keys)], beams[1] * stride + beams[0], True
        ),
        stride,
    )
    return {
        "beams": pack_columns(*beams),
        "wanted": pack_columns(queries, nodes),
        "n_wanted": len(nodes),
    }


def _init_beam_search(queries: pa.Table) -> pa.Table:
    """Seed each query with pseudo-random entry points, including the node for its own vector if that is indexed."""
    queries = queries.sort_by("key")
    group = DimensionGroup.of(queries.slice(0, 1).to_pylist()[0])
    keys = queries["key"].to_numpy()
    entry_ranks = queries["own_rank"].to_numpy()[:, None] + np.arange(_ENTRY_POINTS)
    empty_beams = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    state = {
        "queries": keys,
        "vectors": flatten_lists(queries["vector"].combine_chunks()).tobytes(),
    }
    state |= _build_search_state(
        np.arange(len(keys)).repeat(_ENTRY_POINTS),
        group.nodes(entry_ranks).ravel(),
        empty_beams,
    )
    return pa.table(
        {name: queries[name][:1] for name in ("batch", "dimension")}
        | {k: [v] for k, v in state.items()}
    )


def _run_search_step(
    state_df: DataFrame, graph: DataFrame, width: int, copies: int
) -> DataFrame:
    def build_requests(batch: Row) -> Iterator[Row]:
        (queries, nodes), (beam_queries, _, distances) = unpacked(
            batch["wanted"]
        ), unpacked(batch["beams"])
        vectors = np.frombuffer(batch["vectors"]).reshape(-1, batch["dimension"])
        max_distances = np.zeros(len(vectors))
        np.maximum.at(max_distances, beam_queries, distances)
        max_distances[
            np.bincount(beam_queries, minlength=len(max_distances)) < width
        ] = np.inf
        for block in split_into_blocks(
            batch["batch"], nodes >> SLOT_BITS, [queries, nodes]
        ):
            block_queries = np.unique(unpacked(block["records"])[0])
            yield block | {
                "records": pickle.dumps(
                    (
                        block["records"],
                        vectors[block_queries],
                        max_distances[block_queries],
                    )
                )
            }

    def load_shard(shard: Row) -> tuple[np.ndarray, np.ndarray]:
        vectors = DimensionGroup.of(shard).vectors(shard)
        return vectors, unpacked(shard["links"])[0].reshape(len(vectors), -1)

    def score_candidates(shard: tuple[np.ndarray, np.ndarray], request: bytes) -> bytes:
        """Return the pairs that may enter a beam, their squared distances, and the links of their distinct nodes."""
        (vectors, links), (pairs, query_vectors, max_distances) = shard, pickle.loads(
            request
        )
        queries, nodes = unpacked(pairs)
        query_idx = np.unique(queries, return_inverse=True)[1]
        slots = get_node_slots(nodes)
        chunks = np.array_split(
            np.arange(len(query_idx)),
            math.ceil(len(query_idx) * vectors.shape[1] / _COMPONENTS_AT_ONCE),
        )
        differences = (
            vectors[slots[chunk]] - query_vectors[query_idx[chunk]] for chunk in chunks
        )
        distances = np.concatenate([np.vecdot(diff, diff) for diff in differences])
        selected = np.flatnonzero(distances <= max_distances[query_idx])
        selected = selected[
            top_k_per_owner(
                queries[selected], nodes[selected], distances[selected], width
            )[0]
        ]
        candidates = pack_columns(
            queries[selected], nodes[selected], distances[selected]
        )
        return pickle.dumps(
            (candidates, pack_columns(links[np.unique(slots[selected])].ravel()))
        )

    def update_beams(batch: Row, replies: list[bytes]) -> Iterator[Row]:
        if replies:
            candidates, links = (
                np.hstack(list(map(unpacked, parts)))
                for parts in zip(*map(pickle.loads, replies))
            )
            old_beams = unpacked(batch["beams"])
            candidate_nodes = np.unique(candidates[1])
            queries, nodes, distances = (
                np.append(old, new.astype(old.dtype))
                for old, new in zip(old_beams, candidates)
            )
            top_idx = top_k_per_owner(queries, nodes, distances, width)[0]
            added_idx = top_idx[top_idx >= len(old_beams[0])]
            frontier = links.reshape(max(len(candidate_nodes), 1), -1)[
                np.searchsorted(candidate_nodes, nodes[added_idx])
            ]
            beams = [queries[top_idx], nodes[top_idx], distances[top_idx]]
            batch |= _build_search_state(
                queries[added_idx].repeat(frontier.shape[1]), frontier.ravel(), beams
            )
        yield batch

    replies_df = serve_block_requests(
        graph,
        map_rows(state_df, build_requests, BLOCKS_SCHEMA),
        load_shard,
        score_candidates,
        copies,
    )
    return cogroup_with_blocks(
        state_df, "batch", replies_df, "sender", update_beams, _WALKS
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A search index: the ``graph`` of distinct vectors, their node ids in ``nodes``, and all indexed ``rows``."""

    graph: DataFrame
    kinds: DataFrame
    nodes: DataFrame
    rows: DataFrame
    converged: bool

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = DEGREE,
        max_iterations: int = MAX_ITERATIONS,
        components_per_shard: int = COMPONENTS_PER_SHARD,
    ) -> Self:
        """Build an index from the ``vec_id`` and ``embedding`` columns, with ``degree`` neighbours per node.

        Distance is undefined across dimensions, so each dimension is indexed and searched separately.
        A row is dropped if its id is null, or if its vector is null, empty or zero or has a null or
        non-finite component. Rows are deduplicated on id and vector. An empty index returns no results.
        If the graph has not converged after ``max_iterations``, a warning is logged and ``converged`` is false.
        """
        rows = materialize_table(_select_valid_vectors(embeddings))
        with ScratchSpace() as scratch:
            ranked_df = scratch.table(_assign_node_ranks(rows))
            groups_df = broadcast(
                materialize_table(
                    _build_dimension_groups(ranked_df, degree, components_per_shard)
                )
            )
            shard = col("first_shard") + col("rank") % col("n_shards")
            slot = expr("rank div n_shards")
            assigned_df = (
                ranked_df.drop("n_nodes")
                .join(groups_df, "dimension")
                .withColumn("shard", shard)
            )
            node_id = (shiftleft(shard, SLOT_BITS) + slot).alias("node")
            nodes = materialize_table(assigned_df.select("key", "rank", node_id))
            schema = assigned_df.select("shard", *DimensionGroup._fields).schema.add(
                "vectors", "binary"
            )
            shards = scratch.table(
                repartition_across_cores(assigned_df, "shard")
                .groupBy("shard")
                .applyInArrow(_collapse_shard_to_row, schema)
            )
            graph, converged = build_neighbour_graph(
                shards, nodes.count(), degree, max_iterations
            )
        if not converged:
            log.warning(
                "the neighbour graph still changed after %d iterations, so recall may be low",
                max_iterations,
            )
        return cls(graph, groups_df, nodes, rows, converged)

    def _nearest_nodes(
        self, queries: DataFrame, n_wanted: int, beam_width: int | None
    ) -> DataFrame:
        """Return the top ``n_wanted`` nodes in each query's final beam, including ties at the cutoff."""
        max_nodes, n_shards = self.kinds.agg(
            F.max("n_nodes"), F.sum("n_shards")
        ).first()
        width = max(beam_width or default_beam_width(max_nodes or 0), n_wanted)

        def extract_results(batch: Row) -> Iterator[Row]:
            beam_queries, nodes, distances = unpacked(batch["beams"])
            offsets = np.flatnonzero(opens_run(beam_queries))[1:]
            for query, beam, sq_distances in zip(
                batch["queries"], np.split(nodes, offsets), np.split(distances, offsets)
            ):
                yield {
                    "query": query,
                    "nodes": beam[
                        sq_distances <= sq_distances[:n_wanted][-1] * (1 + 1e-9)
                    ],
                }

        batch_id = xxhash64(
            "dimension", floor(col("rank") / math.ceil(BEAM_NODES_PER_BATCH / width))
        )
        searchable_df = (
            _assign_node_ranks(queries).drop("n_nodes").join(self.kinds, "dimension")
        )
        searchable_df = searchable_df.join(
            self.nodes.select("key", col("rank").alias("own_rank")), "key", "left"
        )
        searchable_df = searchable_df.withColumns(
            {
                "batch": batch_id,
                "own_rank": coalesce("own_rank", pmod("key", "n_nodes")),
            }
        )
        with ScratchSpace() as scratch:
            state_df = scratch.table(
                repartition_across_cores(searchable_df, "batch")
                .groupBy("batch")
                .applyInArrow(_init_beam_search, _WALKS)
            )
            while n_active := state_df.where(col("n_wanted") > 0).count():
                state_df = scratch.replace(
                    state_df,
                    _run_search_step(
                        state_df, self.graph, width, math.ceil(n_active / n_shards)
                    ),
                )
            beams = map_rows(state_df, extract_results, "query long, nodes array<long>")
            return materialize_table(
                beams.select("query", explode("nodes").alias("node"))
            )

    def search(
        self, queries: DataFrame, k: int = 10, beam_width: int | None = None
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest rows as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

        Queries use the same columns and validation rules as ``build``. A query never matches its own id,
        and returns all rows of its dimension if there are fewer than ``k``. The distance is Euclidean,
        computed in double precision from the original vectors, with ties broken by the smaller id. Different
        query vectors that share an id are ranked separately. A larger ``beam_width`` improves recall.
        """
        queries = materialize_table(_select_valid_vectors(queries))
        nodes = self._nearest_nodes(queries, k + 1, beam_width).join(
            self.nodes.drop("rank"), "node"
        )
        # Only the k + 1 smallest ids of a duplicated vector can qualify; Spark prunes the rest in the scan task.
        duplicate_rank = row_number().over(Window.partitionBy("key").orderBy("vec_id"))
        rows = self.rows.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1)
        pairs = (
            queries.toDF("query_id", "query_vector", "query")
            .join(nodes, "query")
            .join(rows, "key")
        )
        squared_diffs = zip_with("query_vector", "vector", lambda a, b: (a - b) ** 2)
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        pairs = pairs.where(col("query_id") != col("vec_id")).withColumn(
            "distance", distance
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "query").orderBy("distance", "vec_id")
        )
        return pairs.select("query_id", rank.alias("rank"), "vec_id", "distance").where(
            col("rank") <= k
        )
