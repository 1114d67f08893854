"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that
contains it. As in LSH Ensemble (Zhu et al., 2016), the items are therefore partitioned by size, and
each partition converts the containment threshold into its own Jaccard bound. Documents are scanned
in windows as long as the partition's largest item. Each partition uses enough hash functions that a
contained item collides with at least one window with probability at least ``1 - MISS_PROBABILITY``.
This bound holds regardless of document length or how the item is scattered in the document. Candidates
are verified by computing their exact containment in the whole document.

The corpus is never shuffled: the benchmark is broadcast and indexed in shards of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cohortlab.llm.documents import (
    hash_columns,
    select_id_and_text,
    total_text_bytes,
    text_or_empty,
    anti_join_on_key,
)
from cohortlab.llm.shards import shard_count, union_all
from cohortlab.llm.words import (
    RaggedArray,
    concat_ranges,
    hash_byte_runs,
    mix64,
    hash_shingles,
    to_space_terminated_bytes,
    split_text_batches,
)
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
INDEX_TEXT_BYTES = 16 << 20

# UTF-8 sequence length by lead byte for the punctuation and symbols U+0080 to U+00BF and U+2000 to U+2FFF.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}
_MATCHES_SCHEMA = (
    "doc_id long, key binary, item_key binary, n_shared long, n_item_shingles long"
)


def hash_normalized_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Hash words after lowercasing and removing punctuation, so that reformatted items still match."""
    text_bytes = to_space_terminated_bytes(pc.utf8_lower(texts))
    data = text_bytes.values
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return hash_byte_runs(text_bytes, is_word_byte)


def _compute_minhashes(
    values: np.ndarray, starts: np.ndarray, n_hashes: int
) -> Iterator[np.ndarray]:
    """For each of ``n_hashes`` hash functions, yield the minimum hash of every segment delimited by ``starts``."""
    hashed = np.empty_like(values)
    for multiplier in mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1:
        yield np.minimum.reduceat(np.multiply(values, multiplier, out=hashed), starts)


class _SizePartition(NamedTuple):
    """Items of similar size. ``minima`` has one sorted row per hash function; ``items`` has the matching item indices."""

    window: int
    minima: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, shingle_sets: RaggedArray, item_indices: np.ndarray, min_containment: float
    ) -> Self:
        shingle_sets = shingle_sets.take(item_indices)
        min_size = shingle_sets.lengths.min()
        window = shingle_sets.lengths.max()
        jaccard_bound = min_containment * min_size / (min_size + window)
        n_hashes = math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-jaccard_bound))
        signatures = np.array(
            list(
                _compute_minhashes(
                    shingle_sets.values, shingle_sets.bounds[:-1], n_hashes
                )
            )
        )
        return cls(
            window,
            np.sort(signatures),
            item_indices.astype(np.int32)[np.argsort(signatures)],
        )

    def candidates(self, doc_shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield pairs with a MinHash collision, packed as document index (high 32 bits) and item index (low 32 bits)."""
        n_windows = -(-doc_shingles.lengths // self.window)
        doc_indices = np.repeat(np.arange(doc_shingles.n_rows), n_windows)
        starts = doc_shingles.bounds[doc_indices] + self.window * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        signatures = _compute_minhashes(doc_shingles.values, starts, len(self.minima))
        for window_hashes, item_hashes, item_indices in zip(
            signatures, self.minima, self.items, strict=True
        ):
            match_starts = np.searchsorted(item_hashes[:-1], window_hashes)
            hits = np.flatnonzero(item_hashes[match_starts] == window_hashes)
            counts = (
                np.searchsorted(item_hashes, window_hashes[hits], "right")
                - match_starts[hits]
            )
            yield np.unique(
                np.repeat(doc_indices[hits], counts) << 32
                | item_indices[concat_ranges(match_starts[hits], counts)]
            )


class _MinHashIndex:
    """Index of items with the same shingle width, partitioned so that item sizes differ by at most a factor of two."""

    def __init__(
        self, words: RaggedArray, keys: pa.Array, width: int, min_containment: float
    ):
        self.keys = keys
        self.width = width
        self.min_containment = min_containment
        self.sets = hash_shingles(words, width).distinct()
        size_buckets = np.ceil(np.log2(self.sets.lengths))
        bucket_members = (
            np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
        )
        self.partitions = [
            _SizePartition.of(self.sets, item_indices, min_containment)
            for item_indices in bucket_members
        ]

    def search(self, batch: pa.RecordBatch, words: RaggedArray) -> pa.RecordBatch:
        doc_shingles = hash_shingles(words, self.width)
        pairs = np.unique(
            np.concatenate(
                [
                    candidates
                    for partition in self.partitions
                    for candidates in partition.candidates(doc_shingles)
                ]
            )
        )
        doc_indices = pairs >> 32
        item_indices = pairs & 0xFFFFFFFF
        n_shared = np.zeros(len(pairs), np.int64)
        for doc_index, start, count in zip(
            *np.unique(doc_indices, return_index=True, return_counts=True), strict=True
        ):
            item_shingles = self.sets.take(item_indices[start : start + count])
            n_shared[start : start + count] = item_shingles.sums(
                np.isin(item_shingles.values, doc_shingles.row(doc_index))
            )
        item_sizes = self.sets.lengths[item_indices]
        matches = (
            batch.drop_columns("text")
            .take(doc_indices)
            .append_column("item_key", self.keys.take(item_indices))
        )
        matches = matches.append_column("n_shared", pa.array(n_shared)).append_column(
            "n_item_shingles", pa.array(item_sizes)
        )
        return matches.filter(n_shared / item_sizes >= self.min_containment)


def _search_item_index(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    min_containment: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Broadcast and index a bounded set of ``items``, then search all ``texts`` in a single pass."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = broadcast_items.value["item_key"].combine_chunks()
        item_words = hash_normalized_words(broadcast_items.value["text"])
        widths = np.minimum(item_words.lengths, width)
        rows_by_width = {
            w: np.flatnonzero(widths == w)
            for w in np.unique(widths[widths > 0]).tolist()
        }
        indexes = [
            _MinHashIndex(item_words.take(rows), keys.take(rows), w, min_containment)
            for w, rows in rows_by_width.items()
        ]
        for batch in split_text_batches(batches, 1 << 20):
            words = hash_normalized_words(batch["text"])
            yield from (index.search(batch, words) for index in indexes)

    matches = scratch.table(texts.mapInArrow(search, _MATCHES_SCHEMA))
    broadcast_items.destroy()
    return matches


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    min_containment: float,
    index_bytes: int,
) -> DataFrame:
    if width < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingles need at least one word, and the containment must be above 0 and at most 1"
        )
    texts = select_id_and_text(docs).select(
        "doc_id", hash_columns("doc_id", "text").alias("key"), "text"
    )
    with ScratchSpace() as scratch:
        items = benchmark.select(
            "item_id", hash_columns("text").alias("item_key"), text_or_empty()
        )
        distinct_items = scratch.table(
            items.drop("item_id").dropDuplicates(["item_key"])
        )
        n_shards = shard_count(total_text_bytes(distinct_items), index_bytes)
        shards = (
            distinct_items.where(pmod(xxhash64("item_key"), lit(n_shards)) == shard_id)
            for shard_id in range(n_shards)
        )
        matches = union_all(
            _search_item_index(texts, shard, width, min_containment, scratch)
            for shard in shards
        )
        with_item_ids = matches.join(broadcast_if_small(items.drop("text")), "item_key")
        return materialize_table(with_item_ids.distinct())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) that it contains.

    ``containment`` is the fraction of the item's ``n_item_shingles`` distinct shingles that occur anywhere
    in the document, and is greater than or equal to ``min_containment``. An item shorter than one shingle
    is matched as a single phrase. Documents and items with null text or no words never match.
    Duplicate rows yield their pair once, null ids are preserved, and empty input returns no rows.
    A benchmark larger than ``index_text_bytes`` is sharded, with one pass over the documents per shard.
    """
    matches = _find_matches(
        docs, benchmark, shingle_words, min_containment, index_text_bytes
    )
    containment = col("n_shared") / col("n_item_shingles")
    return matches.select(
        "doc_id",
        "item_id",
        containment.alias("containment"),
        "n_shared",
        "n_item_shingles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` matches, leaving the other rows unchanged."""
    matches = _find_matches(
        docs, benchmark, shingle_words, min_containment, INDEX_TEXT_BYTES
    )
    return anti_join_on_key(
        docs, hash_columns("doc_id", "text"), broadcast_if_small(matches.select("key"))
    )
