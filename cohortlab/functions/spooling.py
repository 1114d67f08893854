"""Helpers for Arrow tasks that read small input batches and spool their output until all input is consumed.

Spark uses one socket for a task's input and output. A task that writes megabytes while input is still
arriving fills the buffers in both directions, which can deadlock the connection.
"""

import functools
import itertools
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Output above this size spills to an anonymous temporary file on the executor's disk.
MAX_SPOOL_MEMORY_BYTES = 4 << 20
MAX_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_spooled_output(func: BatchFunction) -> BatchFunction:
    """Wrap a ``mapInArrow`` function so that its output is buffered until it finishes."""

    @functools.wraps(func)
    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        first_batch = next(results, None)
        if first_batch is None:
            return
        with tempfile.SpooledTemporaryFile(MAX_SPOOL_MEMORY_BYTES) as spool:
            with pa.ipc.new_stream(spool, first_batch.schema) as writer:
                for batch in itertools.chain([first_batch], results):
                    writer.write_batch(batch)
            spool.seek(0)
            yield from pa.ipc.open_stream(spool)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return wrapper


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python tasks to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    By default a batch of long arrays grows with its partition up to 64 MB, and a worker holds memory for
    several batches. Spark reads the setting at execution time, so it cannot be reset after building the plan.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def map_in_small_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to large rows, keeping memory usage independent of partition size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(with_spooled_output(func), schema)
