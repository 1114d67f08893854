"""Read and write a corpus as binary files of Simple-8b token ids, ordered by document id or by shard.

A folder holds the ``.s8b`` files and ``manifest``, a Parquet table that lists them in order, each with
its shard and starting token offset. The manifest is written last, so a folder without it is incomplete.

All numbers in a file are little-endian. The magic bytes are followed by eight 64-bit header fields
(the numbers of documents, null document ids, token ids, blocks, words and escapes, the bytes per escape,
and the CRC-32 of the body). The body holds 64-bit arrays of the document ids, the indices of null ids,
the documents' token offsets, the blocks' word offsets, their escape offsets and the words, then the escapes.
"""

import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, xxhash64

from cohortlab.llm.documents import select_id_and_text, total_text_bytes, text_or_empty
from cohortlab.llm.shards import shard_count
from cohortlab.llm.simple8b import PackedIds
from cohortlab.llm.tokenizing import Encoder
from cohortlab.llm.words import BATCH_BYTES, RaggedArray, opens_run, split_text_batches
from cohortlab.operators.ordering import with_running_totals
from cohortlab.operators.skew import repartition_across_cores
from cohortlab.sources import filesystem
from cohortlab.sources.filesystem import resolve_arrow_filesystem
from cohortlab.workspace import ScratchSpace

IDS_PER_FILE = 1 << 22
TEXT_BYTES_PER_TASK = 64 << 20
MAGIC = b"TOKS8B02"

_HEADER_FORMAT = "<8s8Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_BATCH = 1 << 20
_TASKS_PER_BUCKET = 1024
_FILE_ENTRIES_SCHEMA = "task long, file string, shard long, n_docs long, n_tokens long"


class TokenFile(NamedTuple):
    """The contents of one token file."""

    doc_ids: pa.Array
    doc_bounds: np.ndarray
    ids: PackedIds

    def to_bytes(self) -> bytes:
        null_idx = np.flatnonzero(self.doc_ids.is_null())
        ids = self.ids
        sections = (
            self.doc_ids.fill_null(0).to_numpy(),
            null_idx,
            self.doc_bounds,
            ids.word_offsets,
            ids.escape_offsets,
        )
        sections = [section.astype("<i8") for section in sections]
        body = b"".join(
            [
                *sections,
                ids.words.astype("<u8"),
                ids.escapes.astype(f"<u{ids.escapes.itemsize}"),
            ]
        )
        counts = (
            len(self.doc_ids),
            len(null_idx),
            ids.n_ids,
            len(ids.word_offsets) - 1,
            len(ids.words),
            len(ids.escapes),
        )
        return (
            struct.pack(
                _HEADER_FORMAT, MAGIC, *counts, ids.escapes.itemsize, zlib.crc32(body)
            )
            + body
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        if len(data) < _HEADER_BYTES or data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        _, *counts, escape_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, data)
        n_docs, n_nulls, n_ids, n_blocks, n_words, n_escapes = counts
        body = memoryview(data)[_HEADER_BYTES:]
        if zlib.crc32(body) != checksum:
            raise ValueError("the token file is damaged")
        ends = np.cumsum(
            [n_docs, n_nulls, n_docs + 1, n_blocks + 1, n_blocks + 1, n_words]
        )
        sections = np.split(np.frombuffer(body, "<i8", ends[-1]), ends[:-1])
        doc_ids, null_idx, bounds, word_offsets, escape_offsets, words = sections
        escapes = np.frombuffer(body, f"<u{escape_bytes}", n_escapes, 8 * ends[-1])
        doc_ids = pa.array(doc_ids, mask=np.isin(np.arange(n_docs), null_idx))
        return cls(
            doc_ids,
            bounds,
            PackedIds(n_ids, word_offsets, escape_offsets, words.view("<u8"), escapes),
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer definition in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _encode_token_files(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, ids_per_file: int
) -> Iterator[TokenFile]:
    """Tokenize batches into files, flushing after the batch that brings a file to at least ``ids_per_file`` ids."""

    def flush(buffer: list[tuple]) -> TokenFile:
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        documents = RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))
        return TokenFile(
            pa.concat_arrays(doc_ids),
            documents.bounds,
            PackedIds.encode(documents.values),
        )

    buffer = []
    for batch in split_text_batches(batches, min(ids_per_file, BATCH_BYTES)):
        ids = encoder.encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"],
                np.insert(ids.values, ids.bounds[1:], end_id),
                ids.lengths + 1,
            )
        )
        if sum(len(ids) for _, ids, _ in buffer) >= ids_per_file:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _publish(uri: str, name: str, content: bytes) -> None:
    """Write to a temporary file, then rename it. Idempotent, since every task attempt writes the same bytes."""
    fs, folder = resolve_arrow_filesystem(uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{name}")


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    shard_slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(opens_run(batch["shard"].to_numpy())), batch.num_rows]
        )
    )
    return itertools.groupby(
        shard_slices, lambda shard_slice: shard_slice["shard"][0].as_py()
    )


def _write_in_order(
    texts: DataFrame,
    sort_cols: Sequence[Column | str],
    folder: str,
    tokenizer: Path | str,
    end_id: int,
    ids_per_file: int,
) -> None:
    spark = texts.sparkSession
    filesystem.create_empty_directory(spark, folder)
    uri = filesystem.to_absolute_uri(spark, folder)
    definition_bc = spark.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoder = Encoder(definition_bc.value)
        file_counter = itertools.count()
        for shard, shard_batches in _group_by_shard(batches):
            for file in _encode_token_files(
                shard_batches, encoder, end_id, ids_per_file
            ):
                name = f"tokens-{partition_id:07d}-{next(file_counter):07d}.s8b"
                _publish(uri, name, file.to_bytes())
                counts = {"n_docs": len(file.doc_ids), "n_tokens": file.ids.n_ids}
                yield pa.RecordBatch.from_pylist(
                    [{"task": partition_id, "file": name, "shard": shard, **counts}]
                )

    total_bytes = total_text_bytes(texts)
    # Larger partitions get more hits in the encoder's per-task word cache.
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        shard_count(total_bytes, min(ids_per_file, BATCH_BYTES)),
    )
    partitioned = texts.repartitionByRange(
        max(min_partitions, shard_count(total_bytes, TEXT_BYTES_PER_TASK)), *sort_cols
    )
    files = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        write_partition, _FILE_ENTRIES_SCHEMA
    )
    with ScratchSpace() as scratch:
        bucket = floor(col("task") / _TASKS_PER_BUCKET)
        files = with_running_totals(
            scratch.table(files), [], ["file"], bucket, {"tokens": col("n_tokens")}
        )
        start = col("running_tokens") - col("n_tokens")
        files.select(
            "file", "shard", start.alias("start"), "n_docs", "n_tokens"
        ).write.parquet(f"{folder}/manifest")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Path | str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new or empty ``folder``.

    ``tokenizer`` is the path of a ``tokenizers`` library definition on the driver. Executors must be
    able to access the folder through a PyArrow filesystem. A null text is treated as empty and yields
    only the end id. Every row is written: rows with the same id are ordered by a hash of their text, and
    null ids sort last. A document is never split across files. Empty input produces an empty manifest.
    """
    texts = select_id_and_text(docs).withColumns(
        {"shard": lit(0), "tie": xxhash64("text")}
    )
    _write_in_order(
        texts,
        [col("doc_id").asc_nulls_last(), "tie"],
        folder,
        tokenizer,
        end_id,
        ids_per_file,
    )


def write_token_shards(
    pieces: DataFrame,
    folder: str,
    tokenizer: Path | str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write the pieces of a data mix like ``write_token_files``, ordered by ``shard``, ``slot`` and ``offset``.

    Each piece is written as a document, and no file spans two shards. The input is scanned three
    times, so pass a materialized table.
    """
    sort_cols = "shard", "slot", "offset"
    texts = pieces.select(col("doc_id").cast("long"), text_or_empty(), *sort_cols)
    _write_in_order(texts, sort_cols, folder, tokenizer, end_id, ids_per_file)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in ``folder``: ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``shard``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, ready for ``numpy.frombuffer``. A corrupt file fails the job.
    """
    uri = filesystem.to_absolute_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                file = TokenFile.from_bytes(stream.read())
            batch_starts = np.flatnonzero(
                opens_run(file.doc_bounds[:-1] // _IDS_PER_BATCH)
            ).tolist()
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(file.doc_ids)], strict=True
            ):
                bounds = file.doc_bounds[start : end + 1]
                ids = RaggedArray(
                    file.ids.decode(bounds[0], bounds[-1], np.dtype("<u4")),
                    bounds - bounds[0],
                )
                columns = [
                    file.doc_ids[start:end],
                    entry["start"] + bounds[:-1],
                    ids.lengths,
                    ids.to_binary(),
                ]
                shards = np.full(end - start, entry["shard"])
                yield pa.record_batch(
                    [*columns, shards], ["doc_id", "start", "n_tokens", "ids", "shard"]
                )

    manifest = spark.read.parquet(filesystem.escape_glob(f"{folder}/manifest"))
    return repartition_across_cores(manifest).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary, shard long"
    )
