"""Utilities for tables that store each shard, such as a transducer or a sorted array, as a single row.

Rows exchange data as *blocks*: many small records packed into one value, sent from a ``sender`` to a ``shard``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.functions.arrays import split_batches_by_rows
from cohortlab.llm.packing import pack_columns
from cohortlab.llm.words import opens_run

BLOCKS_SCHEMA = "sender long, shard long, records binary"

Row = dict


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def first_row(batch: pa.RecordBatch | pa.Table) -> Row:
    """Return the first row as a dict of Python values, with null-free int64 lists as NumPy arrays."""

    def convert(scalar: pa.Scalar):
        values = scalar.values if isinstance(scalar, pa.ListScalar) else None
        return (
            values.to_numpy()
            if isinstance(values, pa.Int64Array) and not values.null_count
            else scalar.as_py()
        )

    return {name: convert(batch[name][0]) for name in batch.column_names}


def map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[Row]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows one at a time, since each row can hold megabytes."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, 1):
            yield pa.RecordBatch.from_pylist(list(func(first_row(batch))), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def split_into_blocks(
    sender: int, shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[Row]:
    """Yield one block per run of equal ``shard_ids``, which give the target shard of each record in ``columns``."""
    for start, stop in pairwise(
        [*np.flatnonzero(opens_run(shard_ids)), len(shard_ids)]
    ):
        yield {
            "sender": sender,
            "shard": shard_ids[start],
            "records": pack_columns(*(col[start:stop] for col in columns)),
        }


def cogroup_with_blocks(
    df: DataFrame,
    row_key: str,
    blocks: DataFrame,
    block_key: str,
    func: Callable[[Row, list[bytes]], Iterable[Row]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row and the blocks whose ``block_key`` column equals the row's ``row_key`` column.

    ``block_key`` is either ``sender`` or ``shard``; blocks are sorted by the other of the two.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(row: pa.Table, group_blocks: pa.Table) -> pa.Table:
        records = group_blocks.sort_by("other_end")["block"].to_pylist()
        return pa.Table.from_pylist(list(func(first_row(row), records)), arrow_schema)

    (sort_key,) = {"sender", "shard"} - {block_key}
    keyed_blocks = blocks.select(block_key, sort_key, "records").toDF(
        "end", "other_end", "block"
    )
    return (
        df.groupBy(row_key)
        .cogroup(keyed_blocks.groupBy("end"))
        .applyInArrow(process_group, schema)
    )


def serve_requests[Shard](
    shards: DataFrame,
    requests: DataFrame,
    load_shard: Callable[[dict], Shard],
    handler: Callable[[Shard, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    n_replicas: int,
    salt: Column,
) -> DataFrame:
    """Route ``requests`` to the row of ``shards`` with the same ``shard`` and return the ``handler`` responses.

    Requests are streamed, so a task holds only one loaded shard and one request batch at a time. Each
    shard has ``n_replicas`` replicas, and its requests are distributed across them by ``salt``. Requests
    for a missing shard are dropped.
    """

    def serve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_slot, shard = None, None
        for batch in batches:
            sort_keys = batch["place"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(opens_run(sort_keys)), batch.num_rows]
            ):
                slot, is_request = divmod(sort_keys[start], 2)
                if not is_request:
                    loaded_slot = slot
                    shard = load_shard(first_row(batch.slice(start)))
                elif slot == loaded_slot:
                    yield handler(shard, batch.slice(start, stop - start))

    def with_routing_keys(df: DataFrame, replica: Column, is_request: int) -> DataFrame:
        slotted_df = df.withColumn("slot", replica).withColumn(
            "slot", F.col("shard") * n_replicas + F.col("slot")
        )
        return slotted_df.withColumn("place", 2 * F.col("slot") + is_request)

    replicas = with_routing_keys(
        shards, explode(sequence(lit(0), lit(n_replicas - 1))), 0
    )
    combined = replicas.unionByName(
        with_routing_keys(requests, pmod(salt, lit(n_replicas)), 1),
        allowMissingColumns=True,
    )
    return (
        combined.repartition("slot")
        .sortWithinPartitions("place")
        .mapInArrow(serve_partition, schema)
    )


def serve_block_requests[Shard](
    shards: DataFrame,
    requests: DataFrame,
    load_shard: Callable[[Row], Shard],
    handler: Callable[[Shard, bytes], bytes],
    n_replicas: int = 1,
) -> DataFrame:
    """Run ``serve_requests`` on blocks, replacing each request's ``records`` with the ``handler`` response."""

    def handle_batch(shard: Shard, blocks: pa.RecordBatch) -> pa.RecordBatch:
        responses = [handler(shard, block.as_py()) for block in blocks["records"]]
        return blocks.select(["sender", "shard"]).append_column(
            "records", pa.array(responses)
        )

    return serve_requests(
        shards,
        requests,
        load_shard,
        handle_batch,
        BLOCKS_SCHEMA,
        n_replicas,
        xxhash64("sender"),
    )
