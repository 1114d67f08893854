"""Checkpoint, materialize and cache intermediate results.

Files are written under the shared directory set in ``spark.checkpoint.dir``, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups limit reader and writer memory when rows contain full texts or long arrays.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
}


def get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if directory is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="cohortlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def create_work_directory(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty subdirectory of the shared directory. It is deleted when the application exits."""
    directory = f"{get_shared_directory(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.create_temp_directory(spark, directory)
    return directory


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that several steps can reuse the result."""
    get_shared_directory(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def switched(spark: SparkSession, setting: str, on: bool) -> Iterator[None]:
    """Temporarily override a boolean session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, on)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def _write_and_read_parquet(rows: DataFrame, directory: str) -> DataFrame:
    with switched(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, on=True):
        rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and clean up the query's shuffle files.

    Unlike a checkpoint, a table gives the planner accurate size statistics. Iterative joins need
    these because size estimates multiply with every join.
    """
    return _write_and_read_parquet(
        rows, create_work_directory(rows.sparkSession, "table")
    )


class ScratchSpace:
    """Manages a job's temporary tables. Each gets its own directory, deleted when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table. See ``materialize_table``."""
        directory = create_work_directory(rows.sparkSession, "scratch")
        table = _write_and_read_parquet(rows, directory)
        self._folders[table] = directory
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on ``table``, then release ``table``. Intended for iterative jobs."""
        new_table = self.table(rows)
        self.release(table)
        return new_table

    def release(self, table: DataFrame) -> None:
        filesystem.delete_directory(table.sparkSession, self._folders.pop(table))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for table in list(self._folders):
            self.release(table)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Unless this is set when the cache is planned, AQE does not coalesce small or empty shuffle partitions.
    with switched(rows.sparkSession, _ADAPTIVE_CACHE_KEY, on=True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def partitioned(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but eager, so that downstream plans reuse the partitioning and avoid another shuffle."""
    with cached(rows):
        rows.count()
        yield rows
