"""Block-based aggregation and joins for small records.

A corpus has several n-grams per word, and the overhead of a Spark row far exceeds the size of an
n-gram. Instead, each task pre-aggregates its records, sorts them by the *shard* of their 64-bit key and
emits one row per shard: a *block* containing a NumPy record array. Spark then shuffles and groups the
blocks. Even a hot key is sent to its shard only once per input batch.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.recfunctions import repack_fields
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cohortlab.llm.words import RaggedArray, opens_run, split_text_batches

BLOCKS = "shard long, records binary"
_BLOCK_BYTES = 128 << 10


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition the keys into equal-width shards. Keys must be uniformly distributed hashes."""
    return (((keys >> 32) * np.uint64(n_shards)) >> 32).view(np.int64)


def pack_records(records: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    """Pack records into blocks by target shard."""
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = np.argsort(shard_ids, kind="stable")
        records = records.take(order)
        shard_ids = shard_ids[order]
    is_block_start = opens_run(shard_ids)
    is_block_start[:: max(1, _BLOCK_BYTES // records.itemsize)] = True
    starts = np.flatnonzero(is_block_start)
    return pa.table(
        {
            "shard": shard_ids[starts],
            "records": RaggedArray(
                records, np.append(starts, len(records))
            ).to_binary(),
        }
    )


def pack_by_key(records: np.ndarray, n_shards: int) -> pa.Table:
    return pack_records(records, get_shard_ids(records["key"], n_shards))


def unpack_records(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Return the records of all blocks as a read-only array."""
    return RaggedArray.of_binary(blocks["records"], dtype).values


def unpack_sorted(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the records sorted by key, regardless of block order. Keys must be unique."""
    records = unpack_records(blocks, dtype)
    return records.take(np.argsort(records["key"], kind="stable"))


def sum_by_key(
    records: np.ndarray, keys: np.ndarray, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``fields`` by key and return the aggregated records and their distinct keys, in ascending key order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(opens_run(keys[order]))
    totals = records.take(order[starts])
    for field in fields:
        totals[field] = np.add.reduceat(records[field][order], starts)
    return totals, keys[order[starts]]


def with_chunk_ids(docs: DataFrame) -> DataFrame:
    """Add a ``chunk`` id that groups rows into a few megabytes of ``text``. Materialize the result before use."""

    def assign_chunk_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in enumerate(
            split_text_batches(batches), TaskContext.get().partitionId() << 32
        ):
            yield batch.append_column(
                "chunk", pa.array(np.full(batch.num_rows, chunk_id))
            )

    return docs.mapInArrow(
        assign_chunk_ids, StructType([*docs.schema, StructField("chunk", LongType())])
    )


def wave_count(spark: SparkSession, n_shards: int, max_waves: int) -> int:
    """Return how many sequential jobs (waves) to split ``n_shards`` tasks into without leaving cores idle.

    Each wave frees its shuffle files before the next starts, trading run time for lower disk usage.
    """
    return max(1, min(max_waves, n_shards // spark.sparkContext.defaultParallelism))


def shard_count(size: int, size_per_shard: int) -> int:
    return max(1, math.ceil(size / size_per_shard))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class ShardedTable:
    """A table of records with a unique ``key``, stored as sharded blocks."""

    blocks: DataFrame
    dtype: np.dtype
    n_shards: int

    def join[State](
        self,
        chunks: DataFrame,
        fields: Sequence[str],
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, State]],
        build_output: Callable[[State, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up ``fields`` for the keys of each ``chunk`` of rows and pass the results to ``build_output``.

        ``extract_keys`` maps a chunk's rows to an array of join keys and arbitrary state, and is called
        twice per chunk. Only distinct keys are shuffled, and only the requested fields are sent back.
        ``build_output`` receives the state and a record array with the same shape as the keys,
        zero-filled for keys missing from the table.
        """
        dtype, n_shards = self.dtype, self.n_shards
        result_dtype = repack_fields(dtype[list(fields)])

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(extract_keys(rows)[0], axis=None)
            keys = keys[opens_run(keys)]
            blocks = pack_records(keys, get_shard_ids(keys, n_shards))
            blocks = blocks.append_column(
                "chunk", pa.repeat(rows["chunk"][0], blocks.num_rows)
            )
            return blocks.append_column("place", pa.array(np.arange(blocks.num_rows)))

        def lookup_keys(requests: pa.Table, blocks: pa.Table) -> pa.Table:
            requested_keys = RaggedArray.of_binary(requests["records"], np.uint64)
            records = unpack_sorted(blocks, dtype)
            results = np.zeros(len(requested_keys.values), result_dtype)
            if len(records):
                keys = records["key"].copy()
                positions = np.searchsorted(keys[:-1], requested_keys.values)
                hits = np.flatnonzero(keys[positions] == requested_keys.values)
                for field in fields:
                    results[field][hits] = records[field][positions[hits]]
            packed_results = RaggedArray(results, requested_keys.bounds).to_binary()
            return requests.select(["chunk", "place"]).append_column(
                "records", packed_results
            )

        def merge_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            keys, state = extract_keys(rows)
            _, rank = np.unique(keys, return_inverse=True)
            return build_output(
                state,
                unpack_records(responses.sort_by("place"), result_dtype).take(
                    rank.reshape(keys.shape)
                ),
            )

        requests = chunks.groupBy("chunk").applyInArrow(
            build_requests, f"{BLOCKS}, chunk long, place long"
        )
        cogrouped = requests.groupBy("shard").cogroup(self.blocks.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            lookup_keys, "chunk long, place long, records binary"
        )
        return (
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(merge_responses, schema)
        )
