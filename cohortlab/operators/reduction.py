"""Reduce a DataFrame to one fixed-size summary, such as a gradient, using tree aggregation."""

import functools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cohortlab.functions.arrays import split_batches_by_rows
from cohortlab.functions.spooling import limit_arrow_batch_size

FAN_IN = 32
ROWS_PER_SLICE = 8192


def add_parts(left: tuple, right: tuple) -> tuple:
    """Merge two summaries by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def tree_reduce[Summary](
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add_parts,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> Summary | None:
    """Summarize each slice of rows within its partition and merge the summaries. Return None for empty input.

    This is ``treeAggregate`` over Arrow batches: each merge task, and the driver, receives about ``FAN_IN``
    summaries regardless of the partition count. Summaries must consist of built-in containers and NumPy arrays.
    """

    def merge_and_serialize(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(functools.reduce(merge, summaries, first))]}
            )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            map(summarize, split_batches_by_rows(batches, rows_per_slice))
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(summary.as_buffer())
            for batch in batches
            for summary in batch["summary"]
        )

    limit_arrow_batch_size(rows.sparkSession)
    summaries = rows.mapInArrow(summarize_partition, "summary binary")
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        repartitioned = summaries.withColumn("task", spark_partition_id()).repartition(
            num_partitions, "task"
        )
        summaries = repartitioned.mapInArrow(merge_partition, "summary binary")
    collected = [
        pickle.loads(summary.as_buffer()) for summary in summaries.toArrow()["summary"]
    ]
    return functools.reduce(merge, collected) if collected else None
