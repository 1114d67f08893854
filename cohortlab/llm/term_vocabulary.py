"""Per-language vocabularies of frequent terms, stored as minimal transducers, with term counts by source.

A term is a maximal run of ASCII letters and non-ASCII characters, with A to Z lowercased. Its key is
the language, a zero byte and the term, so within a language the key ordinals follow the terms' UTF-8
order. The sorted keys are range-partitioned into shards, and a task builds each shard's transducer.
"""

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, substring_index, xxhash64

from cohortlab.llm.serving import serve_requests
from cohortlab.llm.transducer import ABSENT, Transducer
from cohortlab.llm.words import (
    RaggedArray,
    to_space_terminated_bytes,
    split_text_batches,
)
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.workspace import ScratchSpace

TERMS_PER_SHARD = 1 << 15
MAX_BROADCAST_BYTES = 64 << 20

_SALTS = 16
_IN_TERM = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_COUNTS = "lang string, source string, ordinal long, count long"


class _TermBatch(NamedTuple):
    """A batch's distinct term ``keys``, and each text's term occurrences (``uses``) as indices into ``keys``."""

    keys: pa.Array
    uses: RaggedArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        text = to_space_terminated_bytes(pc.ascii_lower(batch["text"]))
        in_term = _IN_TERM[text.values]
        starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
        terms = (
            RaggedArray.of_lengths(text.values[in_term], ends - starts)
            .to_binary()
            .dictionary_encode()
        )
        occurrences = RaggedArray(
            terms.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, text.bounds),
        )

        langs = batch["lang"].cast(pa.binary()).dictionary_encode()
        n_langs = len(langs.dictionary)
        pairs = pa.array(
            occurrences.values * n_langs + np.repeat(langs.indices, occurrences.lengths)
        ).dictionary_encode()
        term_idx, lang_idx = np.divmod(pairs.dictionary.to_numpy(), n_langs)
        keys = pc.binary_join_element_wise(
            langs.dictionary.take(lang_idx), terms.dictionary.take(term_idx), b"\0"
        )
        return cls(keys, RaggedArray(pairs.indices.to_numpy(), occurrences.bounds))

    def counts_by_source(
        self, batch: pa.RecordBatch, name: str, labels: pa.Array
    ) -> pa.RecordBatch:
        """Return ``lang``, ``source``, the label (as column ``name``) and ``count`` for keys with a non-null label."""
        sources = (
            batch["source"].dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        langs = batch["lang"].dictionary_encode().indices.to_numpy()
        _, first_rows, groups = np.unique(
            sources * batch.num_rows + langs, return_index=True, return_inverse=True
        )
        occurrences = self.uses.where(np.asarray(labels.is_valid())[self.uses.values])
        n_keys = max(len(self.keys), 1)
        pairs, counts = np.unique(
            np.repeat(groups, occurrences.lengths) * n_keys + occurrences.values,
            return_counts=True,
        )
        rows = batch.select(["lang", "source"]).take(first_rows[pairs // n_keys])
        return rows.append_column(name, labels.take(pairs % n_keys)).append_column(
            "count", pa.array(counts)
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        keys, occurrences = _TermBatch.of(batch)
        yield pa.record_batch(
            {
                "key": keys,
                "documents": np.bincount(
                    occurrences.distinct().values, minlength=len(keys)
                ),
            }
        )


def _build_transducer_shard(terms: pa.Table) -> pa.Table:
    terms = terms.sort_by("ordinal")
    transducer = Transducer.of_sorted(terms["key"].to_pylist())
    return terms.slice(0, 1).append_column("table", pa.array([transducer.to_bytes()]))


def _lookup_ordinals(
    transducer: Transducer, first_ordinal: int, keys: pa.Array
) -> pa.Array:
    local_ordinals = transducer.ordinals(RaggedArray.of_binary(keys))
    return pa.array(local_ordinals + first_ordinal, mask=local_ordinals == ABSENT)


@dataclass(frozen=True)
class Vocabulary:
    """``terms`` has ``ordinal``, ``lang`` and ``term``; ``shards`` has each shard's first entry and transducer."""

    terms: DataFrame
    shards: DataFrame
    shard_of_key: Column

    @classmethod
    def of(cls, texts: DataFrame, min_documents: int, scratch: ScratchSpace) -> Self:
        """Collect terms in at least ``min_documents`` rows of their ``lang``. ``lang`` and ``text`` must be non-null."""
        counts = texts.select("lang", "text").mapInArrow(
            _count_document_frequencies, "key binary, documents long"
        )
        totals = counts.groupBy("key").agg(F.sum("documents").alias("documents"))
        frequent_keys = scratch.table(
            totals.where(col("documents") >= min_documents).select(
                col("key").cast("string")
            )
        )
        shard = (
            range_bucket(frequent_keys, ["key"], keys_per_bucket=TERMS_PER_SHARD)
            .cast("long")
            .alias("shard")
        )
        numbered = with_row_numbers(
            frequent_keys.select(shard, "key"), [], ["key"], col("shard")
        )
        numbered = scratch.table(
            numbered.select("shard", "key", (col("row_no") - 1).alias("ordinal"))
        )

        by_shard = numbered.withColumn("key", col("key").cast("binary")).groupBy(
            "shard"
        )
        shards = scratch.table(
            by_shard.applyInArrow(
                _build_transducer_shard,
                "shard long, key binary, ordinal long, table binary",
            )
        )
        term = substring_index("key", "\0", -1)
        lang = left("key", length("key") - length(term) - 1)
        return cls(
            numbered.select("ordinal", lang.alias("lang"), term.alias("term")),
            shards,
            shard,
        )

    def recount(self, texts: DataFrame) -> DataFrame:
        """Return the ``count`` of each ``ordinal`` for every ``lang`` and ``source`` in which it occurs.

        Transducers totalling at most ``MAX_BROADCAST_BYTES`` are broadcast, so only counts of vocabulary
        terms are shuffled. Otherwise, all terms are shuffled to the transducer of their shard.
        """
        total_bytes = (
            self.shards.agg(F.sum(length("table") + length("key"))).first()[0] or 0
        )
        texts = texts.select("lang", "source", "text")
        counts = (
            self._count_at_texts(texts)
            if total_bytes <= MAX_BROADCAST_BYTES
            else self._count_at_shards(texts)
        )
        return counts.groupBy("lang", "source", "ordinal").agg(
            F.sum("count").alias("count")
        )

    def _count_at_texts(self, texts: DataFrame) -> DataFrame:
        rows = sorted(
            (bytes(row.key), row.ordinal, bytes(row.table))
            for row in self.shards.collect()
        )
        shards_bc = texts.sparkSession.sparkContext.broadcast(rows)

        def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = [
                (Transducer.of_bytes(table), ordinal)
                for _, ordinal, table in shards_bc.value
            ]
            for batch in split_text_batches(batches if shards else ()):
                terms = _TermBatch.of(batch)
                order = pc.sort_indices(terms.keys)
                keys = terms.keys.take(order)
                splits = [
                    bisect.bisect_left(keys, row[0], key=pa.BinaryScalar.as_py)
                    for row in shards_bc.value[1:]
                ]
                key_ranges = (
                    keys[start:stop]
                    for start, stop in zip([0, *splits], [*splits, len(keys)])
                )
                ordinals = pa.concat_arrays(
                    [
                        _lookup_ordinals(*shard, shard_keys)
                        for shard, shard_keys in zip(shards, key_ranges)
                    ]
                )
                yield terms.counts_by_source(
                    batch, "ordinal", ordinals.take(pc.sort_indices(order))
                )

        return texts.mapInArrow(count_terms, _COUNTS)

    def _count_at_shards(self, texts: DataFrame) -> DataFrame:
        def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                terms = _TermBatch.of(batch)
                yield terms.counts_by_source(batch, "key", terms.keys.cast(pa.string()))

        def load_shard(shard: dict) -> tuple[Transducer, int]:
            return Transducer.of_bytes(shard["table"]), shard["ordinal"]

        def resolve_ordinals(
            shard: tuple[Transducer, int], rows: pa.RecordBatch
        ) -> pa.RecordBatch:
            counts = rows.select(["lang", "source", "count"])
            return counts.add_column(
                2, "ordinal", _lookup_ordinals(*shard, rows["key"])
            ).drop_null()

        counts = texts.mapInArrow(
            count_terms, "lang string, source string, key string, count long"
        )
        totals = counts.groupBy("lang", "source", "key").agg(
            F.sum("count").alias("count")
        )
        requests = totals.select("*", self.shard_of_key)
        salt = xxhash64("source", "key")
        return serve_requests(
            self.shards.drop("key"),
            requests,
            load_shard,
            resolve_ordinals,
            _COUNTS,
            _SALTS,
            salt,
        )
