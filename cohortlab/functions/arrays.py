"""Array column helpers: Spark array literals, Arrow/NumPy conversions and batch splitting."""

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build a constant array column from a single JSON literal rather than one literal per element."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Concatenate all lists into a flat NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element returned by ``flatten_lists``."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), matrix.ravel()
    )


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty, zero-copy batches of at most ``max_bytes``. A single row may exceed the limit."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            yield from split_batches_by_bytes(
                split_batches_by_rows([batch], (batch.num_rows + 1) // 2), max_bytes
            )
        elif batch.num_rows:
            yield batch
