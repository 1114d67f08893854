"""Compute pairwise column correlations at scale as a blocked matrix product.

Columns are split into blocks and rows into chunks. A *tile* is a set of blocks and the block products
that one task computes. Tasks aggregate chunks into a tile's moments, which are then merged in stripes
(fixed-size ranges of pairs). Only pairs that pass the caller's filter are emitted as rows. Memory per
task depends on the tile size, not on the data size.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from cohortlab.functions.arrays import split_batches_by_rows
from cohortlab.functions.pair_moments import (
    compute_block_moments,
    correlation_from_moments,
    compute_moments_for_pairs,
    merge_moments,
    apply_weight,
)
from cohortlab.functions.spooling import map_in_small_batches
from cohortlab.operators.skew import broadcast_if_small

BLOCK_WIDTH = 1024
ROWS_PER_PRODUCT = 2048
PAIRS_PER_STRIPE = 1 << 14

_CHUNK_SCHEMA = "tile int, ids binary, cuts binary, products binary, values binary"
_STRIPE_SCHEMA = "tile int, stripe bigint, pairs binary, moments binary"
_RESULT_SCHEMA = "tile int, left_id int, right_id int, n bigint, r double"


@dataclass(frozen=True)
class Block:
    """A subset of columns for a slice of rows: column ids and values, with NaN for missing values."""

    ids: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Tile:
    """Blocks and the pairs of block indices to multiply. A block multiplied by itself yields each column pair once."""

    blocks: Sequence[Block]
    products: Sequence[tuple[int, int]] = ((0, 1),)


@dataclass(frozen=True)
class PairFilter:
    """Thresholds for keeping a pair: minimum shared rows and minimum absolute correlation, which must be defined."""

    min_rows: int = 2
    min_strength: float = 0.0


def split_into_blocks(ids: np.ndarray, values: np.ndarray, width: int) -> list[Block]:
    return [
        Block(ids[start : start + width], values[:, start : start + width])
        for start in range(0, len(ids), width)
    ]


@dataclass(frozen=True)
class AllPairsTiling:
    """A tiling that covers every pair of ``n_columns`` once, with at most about ``4 * width**2`` pairs per tile.

    For a prime q, the columns are split into q * q blocks, treated as the points of an affine plane. Each
    line is a tile: any two blocks share exactly one, and a block is replicated only to its q + 1 lines.
    Genome-wide data is thus replicated 8 times, compared with 20 for one tile per pair of blocks.
    """

    n_columns: int
    width: int = BLOCK_WIDTH

    @property
    def order(self) -> int:
        primes = (
            q
            for q in itertools.count(2)
            if all(q % divisor for divisor in range(2, math.isqrt(q) + 1))
        )
        return next(
            q
            for q in primes
            if math.comb(self.n_columns, 2) <= 4 * self.width**2 * q * (q + 1)
        )

    def __len__(self) -> int:
        return 1 if self.n_columns <= self.width else self.order * (self.order + 1)

    def tiles(self, ids: np.ndarray, values: np.ndarray) -> Iterator[Tile]:
        if len(self) == 1:
            yield Tile([Block(ids, values)], [(0, 0)])
            return
        q = self.order
        blocks = list(
            map(
                Block, np.array_split(ids, q * q), np.array_split(values, q * q, axis=1)
            )
        )
        for x in range(q):
            yield Tile(
                blocks[x * q : (x + 1) * q],
                list(itertools.combinations_with_replacement(range(q), 2)),
            )
        for slope, offset in itertools.product(range(q), repeat=2):
            line_blocks = [blocks[x * q + (slope * x + offset) % q] for x in range(q)]
            yield Tile(line_blocks, list(itertools.combinations(range(q), 2)))


def build_tile_chunks(
    rows: DataFrame,
    cut: Callable[[pa.RecordBatch], Iterable[Tile]],
    rows_per_slice: int,
    weight: float = 1.0,
) -> DataFrame:
    """Convert ``rows`` to serialized tile chunks, counting each input row as ``weight`` rows.

    ``cut`` splits a slice of rows into tiles and must always return them in the same order.
    """
    to_chunks = functools.partial(_generate_chunks, cut, rows_per_slice)
    return map_in_small_batches(rows, to_chunks, _CHUNK_SCHEMA).withColumn(
        "weight", lit(weight)
    )


def _generate_chunks(
    cut: Callable[[pa.RecordBatch], Iterable[Tile]],
    rows_per_slice: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_rows(batches, rows_per_slice):
        yield from itertools.starmap(_serialize_tile, enumerate(cut(batch)))


def _get_num_salts(chunks: DataFrame, num_tiles: int) -> int:
    """Return the number of salts per tile needed to use every core, since a task processes one tile at a time."""
    return math.ceil(
        chunks.sparkSession.sparkContext.defaultParallelism / max(num_tiles, 1)
    )


def _with_task_id(chunks: DataFrame, num_salts: int) -> DataFrame:
    return chunks.withColumn(
        "task", col("tile") * num_salts + pmod(spark_partition_id(), lit(num_salts))
    )


def correlate_chunks(
    chunks: DataFrame, num_tiles: int, pair_filter: PairFilter
) -> DataFrame:
    """Return ``tile``, ``left_id``, ``right_id``, ``n`` and ``r`` for every pair that passes ``pair_filter``."""

    def aggregate_to_stripes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return itertools.starmap(_build_stripes, _aggregate_chunks(batches))

    def aggregate_to_results(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, _, pairs, moments in _aggregate_chunks(batches):
            yield _build_result_batch(tile, pairs, moments, pair_filter)

    if num_tiles > 1:
        num_salts = _get_num_salts(chunks, num_tiles)
        chunks = (
            _with_task_id(chunks, num_salts)
            .repartitionById(num_tiles * num_salts, "task")
            .sortWithinPartitions("tile", "weight")
        )
        if num_salts == 1:
            return chunks.mapInArrow(aggregate_to_results, _RESULT_SCHEMA)
    return _merge_stripes(
        chunks.mapInArrow(aggregate_to_stripes, _STRIPE_SCHEMA), pair_filter
    )


def correlate_rows(
    rows: DataFrame,
    cut: Callable[[pa.RecordBatch], Iterable[Tile]],
    rows_per_slice: int,
    num_tiles: int,
    pair_filter: PairFilter,
) -> DataFrame:
    """Correlate the rows, equivalent to ``build_tile_chunks`` followed by ``correlate_chunks``.

    A single tile needs no shuffle, so both steps run in one UDF: two would each keep a Python worker on every core.
    """

    def chunk_and_aggregate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.append_column("weight", pa.array([1.0]))
            for chunk in _generate_chunks(cut, rows_per_slice, batches)
        )
        return itertools.starmap(_build_stripes, _aggregate_chunks(chunks))

    if num_tiles > 1:
        return correlate_chunks(
            build_tile_chunks(rows, cut, rows_per_slice), num_tiles, pair_filter
        )
    return _merge_stripes(
        map_in_small_batches(rows, chunk_and_aggregate, _STRIPE_SCHEMA), pair_filter
    )


def correlate_candidate_pairs(
    chunks: DataFrame, pairs: DataFrame, num_tiles: int, pair_filter: PairFilter
) -> DataFrame:
    """Correlate only ``pairs``, which must be a materialized result of ``correlate_chunks`` on the same tiles.

    Each tile's pair list is sorted before its chunks. Chunks of tiles with no candidate pairs are filtered out.
    """

    def aggregate_to_stripes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_rows(batches, 1)
            for row in batch.to_pylist()
        )
        for _, task_rows in itertools.groupby(rows, itemgetter("task")):
            header = next(task_rows)
            candidate_pairs = np.array([header["lefts"], header["rights"]])
            partial_moments = (
                _compute_candidate_moments(chunk, candidate_pairs)
                for chunk in task_rows
            )
            moments = functools.reduce(
                merge_moments, partial_moments, np.zeros((6, candidate_pairs.shape[1]))
            )
            yield _build_stripes(header["tile"], 0, candidate_pairs, moments)

    num_salts = _get_num_salts(chunks, num_tiles)
    sorted_pairs = sort_array(collect_list(struct("left_id", "right_id")))
    pair_lists = pairs.groupBy("tile").agg(
        sorted_pairs["left_id"].alias("lefts"), sorted_pairs["right_id"].alias("rights")
    )
    pair_lists = pair_lists.withColumn(
        "task",
        explode(sequence(col("tile") * num_salts, (col("tile") + 1) * num_salts - 1)),
    )
    candidate_chunks = _with_task_id(chunks, num_salts).join(
        broadcast_if_small(pairs.select("tile").distinct(), num_tiles), "tile"
    )
    combined = pair_lists.unionByName(
        candidate_chunks, allowMissingColumns=True
    ).repartitionById(max(num_tiles, 1) * num_salts, "task")
    ordered = combined.sortWithinPartitions("task", isnull("lefts"))
    return _merge_stripes(
        ordered.mapInArrow(aggregate_to_stripes, _STRIPE_SCHEMA), pair_filter
    )


def _compute_candidate_moments(chunk: dict, pairs: np.ndarray) -> np.ndarray:
    ids = np.frombuffer(chunk["ids"], np.int32)
    used_columns, pair_indices = np.unique(
        np.searchsorted(ids, pairs), return_inverse=True
    )
    return compute_moments_for_pairs(
        np.frombuffer(chunk["values"]).reshape(-1, len(ids))[:, used_columns],
        pair_indices,
    )


def _serialize_tile(number: int, tile: Tile) -> pa.RecordBatch:
    """Serialize a tile as one row, with its blocks concatenated column-wise and their split offsets in ``cuts``."""
    return pa.record_batch(
        {
            "tile": pa.array([number], pa.int32()),
            "ids": [
                np.concatenate([block.ids for block in tile.blocks])
                .astype(np.int32)
                .tobytes()
            ],
            "cuts": [
                np.cumsum(
                    [len(block.ids) for block in tile.blocks[:-1]], dtype=np.int32
                ).tobytes()
            ],
            "products": [np.array(tile.products, np.int32).tobytes()],
            "values": [np.hstack([block.values for block in tile.blocks]).tobytes()],
        }
    )


def _aggregate_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Aggregate consecutive chunks of each tile, yielding (tile id, product index, id pairs, moments) per product."""
    chunks = (
        chunk
        for batch in split_batches_by_rows(batches, 1)
        for chunk in batch.to_pylist()
    )
    for (tile, *layout), tile_group in itertools.groupby(
        chunks, itemgetter("tile", "ids", "cuts", "products")
    ):
        ids, split_offsets, products = (
            np.frombuffer(buffer, np.int32) for buffer in layout
        )
        products, totals = products.reshape(-1, 2), {}
        for weight, weight_group in (
            itertools.groupby(tile_group, itemgetter("weight")) if len(ids) else ()
        ):
            for matrix in _stack_slices(
                np.frombuffer(chunk["values"]).reshape(-1, len(ids))
                for chunk in weight_group
            ):
                for product, moments in enumerate(
                    compute_block_moments(
                        np.split(matrix, split_offsets, axis=1), products
                    )
                ):
                    moments = apply_weight(moments, weight).reshape(6, -1)
                    totals[product] = (
                        merge_moments(totals[product], moments)
                        if product in totals
                        else moments
                    )
        for product, (left, right) in zip(list(totals), products):
            block_ids = np.split(ids, split_offsets)
            pairs = np.stack(
                np.meshgrid(block_ids[left], block_ids[right], indexing="ij")
            ).reshape(2, -1)
            pair_selector = pairs[0] < pairs[1] if left == right else slice(None)
            yield tile, product, pairs[:, pair_selector], totals.pop(product)[
                :, pair_selector
            ]


def _stack_slices(slices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Stack short slices, because merging moments costs as much as multiplying hundreds of rows."""
    buffer = []
    for matrix in slices:
        buffer.append(matrix)
        if sum(map(len, buffer)) >= ROWS_PER_PRODUCT:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def _build_stripes(
    tile: int, product: int, pairs: np.ndarray, moments: np.ndarray
) -> pa.RecordBatch:
    spans = [
        slice(start, start + PAIRS_PER_STRIPE)
        for start in range(0, pairs.shape[1], PAIRS_PER_STRIPE)
    ]
    return pa.record_batch(
        {
            "tile": pa.array([tile] * len(spans), pa.int32()),
            "stripe": np.arange(len(spans)) + (product << 32),
            "pairs": pa.array(
                [pairs[:, span].astype(np.int32).tobytes() for span in spans],
                pa.binary(),
            ),
            "moments": pa.array(
                [moments[:, span].tobytes() for span in spans], pa.binary()
            ),
        }
    )


def _merge_stripes(stripes: DataFrame, pair_filter: PairFilter) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_rows(batches, 1)
            for row in batch.to_pylist()
        )
        for (tile, _, pairs), stripe_rows in itertools.groupby(
            rows, itemgetter("tile", "stripe", "pairs")
        ):
            moments = functools.reduce(
                merge_moments,
                (np.frombuffer(row["moments"]).reshape(6, -1) for row in stripe_rows),
            )
            yield _build_result_batch(
                tile,
                np.frombuffer(pairs, np.int32).reshape(2, -1),
                moments,
                pair_filter,
            )

    ordered = stripes.repartition("tile", "stripe").sortWithinPartitions(
        "tile", "stripe"
    )
    return ordered.mapInArrow(merge_partition, _RESULT_SCHEMA)


def _build_result_batch(
    tile: int, pairs: np.ndarray, moments: np.ndarray, pair_filter: PairFilter
) -> pa.RecordBatch:
    n = moments[0].round().astype(np.int64)
    r = correlation_from_moments(moments)
    mask = (n >= pair_filter.min_rows) & (np.abs(r) >= pair_filter.min_strength)
    columns = [
        np.full(mask.sum(), tile, np.int32),
        pairs[0, mask],
        pairs[1, mask],
        n[mask],
        r[mask],
    ]
    return pa.record_batch(columns, ["tile", "left_id", "right_id", "n", "r"])
