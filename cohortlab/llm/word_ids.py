"""Encode texts as sequences of small integer word ids.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with one end token.
Ids are assigned in descending order of frequency, so common words pack into one or two bytes and a
word's count can be looked up from its id: N tokens have fewer than sqrt(2 N) distinct counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from cohortlab.llm.packing import pack_columns, unpacked
from cohortlab.llm.words import RaggedArray, hash_words, split_text_batches
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.workspace import ScratchSpace, materialize_table

UNKNOWN, START = 0, 1
# Words with ids below this are broadcast. Any other word accounts for less than about 1 / COMMON_IDS of all tokens.
COMMON_IDS = 1 << 18
TEXT_BYTES_PER_CHUNK = 8 << 20

_END_HASH = 0
# Hash words in slices of text small enough to fit in the CPU cache.
_CACHED_BYTES = 1 << 18
_CHUNKS = "chunk long, doc_id array<long>, n_tokens long, lengths binary, codes binary, rare array<long>"


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    slices = [
        hash_words(batch["text"])
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], _CACHED_BYTES
        )
    ]
    words = RaggedArray.of_lengths(
        *map(np.concatenate, zip(*((part.values, part.lengths) for part in slices)))
    )
    return RaggedArray.of_lengths(
        np.insert(words.values.view(np.int64), words.bounds[1:], _END_HASH),
        words.lengths + 1,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, TEXT_BYTES_PER_CHUNK):
        counts = pa.array(_hash_tokens(batch["text"]).values).value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _to_single_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def get_token_ids(chunk: dict) -> RaggedArray:
    """Return the token ids of each text in one output row of ``WordIds.encode``."""
    (codes,), (lengths,) = unpacked(chunk["codes"]), unpacked(chunk["lengths"])
    ids = (
        codes
        if chunk["rare"] is None
        else np.append(np.arange(COMMON_IDS), chunk["rare"]).take(codes)
    )
    return RaggedArray.of_lengths(ids, lengths)


class WordCounts(NamedTuple):
    """Run-length encoded word counts: each id in ``[bounds[i], bounds[i + 1])`` occurs ``counts[i]`` times."""

    bounds: np.ndarray
    counts: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ np.diff(self.bounds))

    @property
    def n_types(self) -> int:
        return int(self.bounds[-1] - self.bounds[1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        common_counts = np.repeat(
            self.counts, np.diff(self.bounds.clip(max=COMMON_IDS))
        )
        counts = common_counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(common_counts))
        counts[rare_indices] = self.counts[
            np.searchsorted(self.bounds, ids[rare_indices], "right") - 1
        ]
        return counts

    def spectrum(self, length: int) -> list[int]:
        """Return the number of words with each frequency from 0 to ``length - 1``."""
        return [
            0,
            *(
                int(np.diff(self.bounds)[self.counts == frequency].sum())
                for frequency in range(1, length)
            ),
        ]


@dataclass(frozen=True)
class WordIds:
    """A vocabulary, backed by a materialised ``table`` of each word's hash, ``id`` and ``count``."""

    table: DataFrame

    @classmethod
    def of(cls, texts: DataFrame) -> Self:
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word long, count long"
        )
        with ScratchSpace() as scratch:
            words = scratch.table(
                partial_counts.groupBy("word").agg((-F.sum("count")).alias("rarity"))
            )
            words = scratch.replace(
                words,
                words.withColumn("bucket", range_bucket(words, ["rarity", "word"])),
            )
            numbered = with_row_numbers(words, [], ["rarity", "word"], col("bucket"))
            columns = (
                "word",
                (col("row_no") + START).alias("id"),
                (-col("rarity")).alias("count"),
            )
            return cls(materialize_table(numbered.select(*columns)))

    def counts(self) -> WordCounts:
        count_groups = (
            self.table.groupBy("count")
            .agg(F.max("id").alias("last"))
            .toArrow()
            .sort_by("last")
        )
        return WordCounts(
            np.append([0, START + 1], count_groups["last"].to_numpy() + 1),
            np.append(0, count_groups["count"]),
        )

    def encode(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Encode ``doc_id`` and ``text`` into a table in ``scratch``, one row per ``chunk`` of a few megabytes.

        A common word's code is its id. Codes from ``COMMON_IDS`` up refer to the chunk's ``rare``
        words, whose ids are resolved by a join with the full vocabulary.
        """
        common_words = (
            self.table.where(col("id") < COMMON_IDS)
            .select("word", "id")
            .toArrow()
            .sort_by("id")
        )
        common_words = texts.sparkSession.sparkContext.broadcast(
            common_words["word"].to_numpy()
        )

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_chunk_id = TaskContext.get().partitionId() << 32
            for chunk_id, batch in enumerate(
                split_text_batches(batches, TEXT_BYTES_PER_CHUNK), first_chunk_id
            ):
                tokens = _hash_tokens(batch["text"])
                n_common = len(common_words.value)
                encoded = pa.array(
                    np.append(common_words.value, tokens.values)
                ).dictionary_encode()
                codes = encoded.indices.to_numpy()[n_common:]
                codes = codes + np.where(
                    codes < n_common, START + 1, COMMON_IDS - n_common
                )
                yield pa.record_batch(
                    {
                        "chunk": [chunk_id],
                        "doc_id": _to_single_list(batch["doc_id"]),
                        "n_tokens": [len(codes)],
                        "lengths": [pack_columns(tokens.lengths)],
                        "codes": [pack_columns(codes)],
                        "rare": _to_single_list(encoded.dictionary[n_common:]),
                    }
                )

        with ScratchSpace() as staging:
            chunks = staging.table(
                texts.select("doc_id", "text").mapInArrow(encode_partition, _CHUNKS)
            )
            rare_words = chunks.select(
                "chunk", posexplode("rare").alias("place", "word")
            )
            resolved = rare_words.join(
                self.table.hint("shuffle_hash"), "word", "left"
            ).fillna({"id": UNKNOWN})
            rare_ids = resolved.groupBy("chunk").agg(
                sort_array(collect_list(struct("place", "id")))["id"].alias("rare")
            )
            return scratch.table(
                chunks.drop("rare").join(
                    staging.table(rare_ids).hint("shuffle_hash"), "chunk", "left"
                )
            )
