"""Build profiles: one row per file, with its genes and their values in parallel arrays.

Each line of an expression file has twelve bytes of data but a file name of about a hundred. Packing
lines into arrays before the first shuffle moves each name once instead of once per gene, and turns
every later per-file operation into a single-row operation.

Packing is a two-phase aggregation. ``combine_locally`` is a map-side combine that reduces a task's input
to *fragments* (partial profiles) without a shuffle, and ``merge_fragments`` merges the fragments of each
key. Both aggregate duplicate genes incrementally, so a file measured a million times is never held in
full: a fragment is no longer than the gene catalogue. ``gene_id`` is ascending in fragments and profiles.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, floor, inline, spark_partition_id
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cohortlab.functions.arrays import (
    flatten_lists,
    split_batches_by_bytes,
    get_parent_indices,
)
from cohortlab.functions.parsing import parse_gene_ids_arrow
from cohortlab.functions.spooling import map_in_small_batches
from cohortlab.operators.skew import find_hot_keys

# Input size per map-side combine, roughly 150,000 lines. Processing it takes about 12 times as much memory.
BYTES_PER_CHUNK = 4 << 20
# A batch can hold thousands of fragments and takes ten times its size in memory to process, so it is sliced.
BYTES_PER_SLICE = 2 << 20
# A file with more lines than this is a hot key. Its fragments are pre-merged in groups of TASKS_PER_MERGE input tasks.
HOT_FILE_LINES = 1 << 22
TASKS_PER_MERGE = 256

_REDUCERS = {"min": np.minimum, "max": np.maximum, "sum": np.add}


@dataclass(frozen=True)
class PackingSpec:
    """The key columns of a profile and the aggregations that reduce a gene's duplicates to one entry.

    A measure is reduced by ``min``, ``max``, ``sum`` or ``tie_break``. ``tie_break`` takes the smallest
    value among the duplicates whose first measure equals its aggregated result.
    """

    keys: tuple[str, ...] = ("file",)
    measures: Mapping[str, str] = field(default_factory=lambda: {"expression": "min"})

    @property
    def arrays(self) -> tuple[str, ...]:
        return ("gene_id", *self.measures)


MIN_PER_FILE_PACKING = PackingSpec()


def combine_locally(
    rows: DataFrame, packing: PackingSpec = MIN_PER_FILE_PACKING
) -> DataFrame:
    """Combine lines or fragments into fewer fragments within each task, dropping entries that contain a null.

    Lines may identify their gene by ``gene_key`` instead of ``gene_id``.
    """

    def combine_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragment_batches = (_runs_to_fragments(batch, packing) for batch in batches)
        chunks = (
            split_batches_by_bytes(batches, BYTES_PER_SLICE)
            if is_packed
            else _coalesce_batches(fragment_batches)
        )
        return (_reduce_by_key(chunk, packing) for chunk in chunks)

    gene_col = col("gene_id" if "gene_id" in rows.columns else "gene_key").alias(
        "gene_id"
    )
    rows = rows.select(*packing.keys, gene_col, *packing.measures)
    is_packed = isinstance(rows.schema["gene_id"].dataType, ArrayType)
    return map_in_small_batches(
        rows, combine_partition, _fragment_schema(rows.schema, packing)
    )


def repartition_fragments(
    get_fragments: Callable[[Column], DataFrame],
    lines: DataFrame,
    packing: PackingSpec,
    details: DataFrame | None = None,
) -> DataFrame:
    """Repartition fragments by key, with a single shuffle for all but the hot files.

    ``get_fragments`` returns the fragments of the files that match a predicate. A hot file has fragments
    from every task that scanned ``lines``, so they are salted and pre-merged across adjacent tasks.
    ``details`` must be unique on the key columns it contains, and is inner-joined in the same shuffle.
    """
    hot_files = (
        find_hot_keys(lines, "file", HOT_FILE_LINES)
        if lines.rdd.getNumPartitions() > TASKS_PER_MERGE
        else []
    )
    fragments = get_fragments(~col("file").isin(hot_files))
    if hot_files:
        salt = floor(spark_partition_id() / TASKS_PER_MERGE)
        salted = get_fragments(col("file").isin(hot_files)).withColumn("_salt", salt)
        premerged = merge_within_partitions(
            salted.repartition(*packing.keys, "_salt").drop("_salt"), packing
        )
        fragments = fragments.unionByName(premerged)
    partition_keys = [
        key for key in packing.keys if details is None or key in details.columns
    ]
    # Spark may split a skewed partition of a join's own shuffle, but never one of an explicit repartition.
    fragments = fragments.repartition(*partition_keys)
    return (
        fragments
        if details is None
        else fragments.join(details.hint("merge"), partition_keys)
    )


def merge_fragments(
    fragments: DataFrame,
    lines: DataFrame,
    packing: PackingSpec = MIN_PER_FILE_PACKING,
    details: DataFrame | None = None,
) -> DataFrame:
    """Merge stored or cached ``fragments`` of ``lines`` into one profile per key, joined with ``details`` if given."""
    return merge_within_partitions(
        repartition_fragments(fragments.where, lines, packing, details), packing
    )


def pack_lines(
    lines: DataFrame,
    to_fragments: Callable[[DataFrame], DataFrame],
    packing: PackingSpec,
    details: DataFrame | None = None,
) -> DataFrame:
    """Build fragments from ``lines`` and merge them like ``merge_fragments``. The hot-file filter is applied at the scan."""
    partitioned = repartition_fragments(
        lambda predicate: to_fragments(lines.where(predicate)), lines, packing, details
    )
    return merge_within_partitions(partitioned, packing)


def merge_within_partitions(fragments: DataFrame, packing: PackingSpec) -> DataFrame:
    """Merge each partition into one fragment per key, streaming through it in key order."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for chunk in split_batches_by_bytes(batches, BYTES_PER_SLICE):
            if pending is not None:
                chunk = pa.concat_batches([pending.cast(chunk.schema), chunk])
            merged = _reduce_by_key(chunk, packing)
            yield merged[:-1]
            pending = merged[-1:]
        if pending is not None:
            yield pending

    ordered = fragments.sortWithinPartitions(*packing.keys)
    return map_in_small_batches(
        ordered, merge_partition, _fragment_schema(fragments.schema, packing)
    )


def explode_profiles(
    profiles: DataFrame, packing: PackingSpec = MIN_PER_FILE_PACKING
) -> DataFrame:
    """Explode to one row per profile and gene, keeping the same columns."""
    other_columns = [name for name in profiles.columns if name not in packing.arrays]
    return profiles.select(*other_columns, inline(arrays_zip(*packing.arrays))).select(
        *profiles.columns
    )


def filter_genes(
    profiles: DataFrame,
    gene_ids: Iterable[int],
    packing: PackingSpec = MIN_PER_FILE_PACKING,
    and_first: bool = False,
) -> DataFrame:
    """Filter every profile to the given genes. This is a semi-join without a shuffle.

    Merging drops empty fragments. ``and_first`` also keeps each row's first gene, so that no file is lost.
    """
    selected_ids = np.fromiter(gene_ids, np.int32)

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_SLICE):
            mask = pc.is_in(
                batch["gene_id"].flatten(), pa.array(selected_ids)
            ).to_numpy(zero_copy_only=False)
            row_indices = get_parent_indices(batch["gene_id"])
            mask[_find_run_starts(row_indices)] |= and_first
            offsets = np.searchsorted(row_indices[mask], np.arange(batch.num_rows + 1))
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in packing.arrays:
                columns[name] = pa.ListArray.from_arrays(
                    offsets, flatten_lists(batch[name])[mask]
                )
            yield pa.record_batch(columns)

    return map_in_small_batches(
        profiles, filter_partition, _fragment_schema(profiles.schema, packing)
    )


def _fragment_schema(schema: StructType, packing: PackingSpec) -> StructType:
    def get_packed_type(column: StructField):
        if column.name == "gene_id":
            return ArrayType(IntegerType())
        if column.name in packing.measures:
            return ArrayType(getattr(column.dataType, "elementType", column.dataType))
        return column.dataType

    return StructType(
        [StructField(column.name, get_packed_type(column)) for column in schema]
    )


def _runs_to_fragments(batch: pa.RecordBatch, packing: PackingSpec) -> pa.RecordBatch:
    """Wrap each run of consecutive lines with the same key as a fragment, without copying them."""
    run_ends = [
        pc.run_end_encode(batch[key]).run_ends.to_numpy() for key in packing.keys
    ]
    offsets = np.unique(np.concatenate([[0], *run_ends]))
    key_columns = {key: batch[key].take(offsets[:-1]) for key in packing.keys}
    return pa.record_batch(
        key_columns
        | {
            name: pa.ListArray.from_arrays(offsets, batch[name])
            for name in packing.arrays
        }
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``BYTES_PER_CHUNK``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _flatten_entries(
    chunk: pa.RecordBatch, packing: PackingSpec
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten fragments into source row indices and arrays of gene ids and measures, dropping entries with a null."""
    columns = {name: chunk[name].flatten() for name in packing.arrays}
    if not pa.types.is_integer(columns["gene_id"].type):
        columns["gene_id"] = parse_gene_ids_arrow(columns["gene_id"])
    valid_entries = pa.record_batch(
        columns | {"_row": get_parent_indices(chunk["gene_id"])}
    ).drop_null()
    return valid_entries["_row"].to_numpy(), {
        name: valid_entries[name].to_numpy() for name in columns
    }


def _factorize_keys(chunk: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Encode each row's key as an integer code, assigned in order of first appearance."""

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    codes = factorize(chunk[keys[0]])
    for key in keys[1:]:
        codes = factorize(pa.array(codes << 32 | factorize(chunk[key])))
    return codes


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def _reduce_by_key(chunk: pa.RecordBatch, packing: PackingSpec) -> pa.RecordBatch:
    """Reduce the chunk to one fragment per key. Extra columns are taken from an arbitrary row of the key."""
    source_rows, entries = _flatten_entries(chunk, packing)
    key_codes = _factorize_keys(chunk, packing.keys)[source_rows]
    group_ids = (key_codes << 32) + entries["gene_id"]
    sort_order = np.argsort(group_ids, kind="stable")
    group_starts = _find_run_starts(group_ids[sort_order])
    first_indices = sort_order[group_starts]

    reduced = {"gene_id": entries["gene_id"][first_indices]}
    primary_measure = next(iter(packing.measures))
    for name, reducer in packing.measures.items():
        values = entries[name][sort_order]
        if reducer == "tie_break":
            primary_results = np.repeat(
                reduced[primary_measure], np.diff(group_starts, append=len(sort_order))
            )
            values = np.where(
                entries[primary_measure][sort_order] == primary_results,
                values,
                values.max(initial=0),
            )
            reducer = "min"
        reduced[name] = _REDUCERS[reducer].reduceat(values, group_starts)

    key_starts = _find_run_starts(key_codes[first_indices])
    offsets = np.r_[key_starts, len(group_starts)]
    key_rows = source_rows[first_indices[key_starts]]
    return pa.record_batch(
        {
            name: (
                pa.ListArray.from_arrays(offsets, reduced[name])
                if name in reduced
                else chunk[name].take(key_rows)
            )
            for name in chunk.schema.names
        }
    )
