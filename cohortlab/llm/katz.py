"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

Let c* be the discounted count, T(h) the count of the context h plus one, and h' that context
without its first word. Then

    P(w | h) = c*(h w) / T(h)            if the model contains h w,
    P(w | h) = backoff(h) * P(w | h')    otherwise.

The backoff weight normalises P(. | h) to exactly 1 over the vocabulary plus one unknown word, which
receives the mass freed by unigram discounting. The extra count in T reserves some probability for
unseen words after a context whose continuations are all too frequent to be discounted.

The corpus is shuffled once, as highest-order n-grams of compact word ids. Lower-order counts are
aggregated from those, and each backoff weight is computed in the shard that stores the context's
continuations. Scoring follows the recursion: every token is looked up in the highest-order table,
and only the misses are looked up in the next lower order.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from cohortlab.llm.documents import select_id_and_text, text_or_empty
from cohortlab.llm.ngram_tables import (
    MISSING,
    LookupResults,
    ShardLayout,
    NGramLookupService,
    SortedNGrams,
    extract_ngrams,
    find_sorted_positions,
    hash_sequences,
    shorten_context,
)
from cohortlab.llm.packing import pack_columns, unpacked
from cohortlab.llm.serving import Row, map_rows
from cohortlab.llm.word_ids import WordCounts, WordIds, get_token_ids
from cohortlab.sources.filesystem import escape_glob
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import ScratchSpace, materialize_table

ORDER = 3
MAX_DISCOUNTED = 5
TOKENS_PER_SHARD = 3 << 19

_SPECTRUM = MAX_DISCOUNTED + 2
_SUMS = "total", "kept", "lower"
_WEIGHTED = (
    "shard long, records binary, log_backoffs binary, context array<long>, "
    + ", ".join(f"{name} array<double>" for name in _SUMS)
)
_PROGRESS = "chunk long, doc_id array<long>, totals binary, pending binary"
_SCORES = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"


def good_turing_discounts(n_grams: list[int]) -> list[float]:
    """Return the discount factor for each count from 0 to ``MAX_DISCOUNTED + 1``, given the counts of counts.

    A count is left undiscounted if its estimate is undefined or outside (0, 1), as on a tiny corpus.
    """
    discounts = [1.0] * (MAX_DISCOUNTED + 2)
    cutoff_ratio = (
        (MAX_DISCOUNTED + 1) * n_grams[MAX_DISCOUNTED + 1] / n_grams[1]
        if n_grams[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED + 1):
        if n_grams[count] and cutoff_ratio < 1:
            ratio = (count + 1) * n_grams[count + 1] / (count * n_grams[count])
            if cutoff_ratio < ratio < 1:
                discounts[count] = (ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


def _log_backoff_weight(
    total: np.ndarray, discounted: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Compute log10 backoff weights from per-context sums of counts, discounted counts and lower-order probabilities."""
    return np.log10((1 - discounted / (total + 1)) / (1 - lower))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide training statistics needed by every task. ``spectra`` holds the counts of counts per n-gram order."""

    words: WordCounts
    spectra: list[list[int]]
    min_count: int

    @property
    def n_tokens(self) -> int:
        return self.words.n_tokens

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        factors = np.array(good_turing_discounts(self.spectra[length - 1]))
        retained_counts = counts if length == 1 else counts * (counts >= self.min_count)
        return (
            retained_counts
            * factors[np.minimum(counts, MAX_DISCOUNTED + 1).astype(np.intp)]
        )

    def word_probabilities(self, ids: np.ndarray) -> np.ndarray:
        frequencies = np.arange(_SPECTRUM)
        counts = self.words.of(ids)
        unknown_mass = (
            1 + (frequencies - self.discounted(1, frequencies)) @ self.spectra[0]
        )
        return np.where(counts > 0, self.discounted(1, counts), unknown_mass) / (
            self.n_tokens + 1
        )


def _count_of_counts(counted: DataFrame) -> list[int]:
    def compute_shard_histogram(shard: Row) -> Iterator[Row]:
        counts = unpacked(shard["records"])[-1]
        yield {"n_grams": np.bincount(counts[counts < _SPECTRUM], minlength=_SPECTRUM)}

    totals = (F.sum(col("n_grams")[frequency]) for frequency in range(_SPECTRUM))
    return [
        total or 0
        for total in map_rows(counted, compute_shard_histogram, "n_grams array<long>")
        .agg(*totals)
        .first()
    ]


class _SplitContexts(NamedTuple):
    """The few contexts whose continuations span multiple shards, with their global totals and log backoff weights."""

    keys: np.ndarray
    totals: np.ndarray
    log_backoffs: np.ndarray

    @classmethod
    def of(cls, ngram_table: DataFrame) -> Self:
        partial_sums = ngram_table.select(inline(arrays_zip("context", *_SUMS)))
        sums = (
            partial_sums.groupBy("context")
            .agg(*(F.sum(name).alias(name) for name in _SUMS))
            .toArrow()
            .sort_by("context")
        )
        keys, totals, discounted, lower = (column.to_numpy() for column in sums.columns)
        return cls(
            keys,
            np.append(totals, 0).astype(np.int64),
            np.append(_log_backoff_weight(totals, discounted, lower), 0),
        )

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram's context. Contexts that are not split map to a trailing zero sentinel."""
        return find_sorted_positions(
            self.keys, hash_sequences(grams[:-1]).view(np.int64)
        )


def _build_lookup_service(
    ngram_table: DataFrame,
    split_contexts: _SplitContexts,
    layout: ShardLayout,
    min_count: int,
    copies: int,
) -> NGramLookupService:
    """Build a service that returns an n-gram's count and context total, or the log backoff weight on a miss."""

    def load_shard(shard: Row) -> tuple:
        ngrams = SortedNGrams(shard["records"])
        global_totals = split_contexts.totals[
            split_contexts.find(ngrams.grams.take(ngrams.first_followers, axis=1))
        ]
        return (
            ngrams,
            np.maximum(ngrams.per_context(ngrams.counts), global_totals),
            unpacked(shard["log_backoffs"])[0],
        )

    def lookup_ngrams(shard: tuple, grams: np.ndarray) -> LookupResults:
        ngrams, totals, log_backoffs = shard
        context_indices, ngram_indices = ngrams.find(grams)
        counts = ngrams.counts[ngram_indices]
        result_backoffs = np.zeros(len(ngram_indices))
        is_hit = (ngram_indices != MISSING) & (counts >= min_count)
        backoff_indices = np.flatnonzero(~is_hit & (context_indices != MISSING))
        result_backoffs[backoff_indices] = log_backoffs[
            context_indices[backoff_indices]
        ]
        return [counts * is_hit, totals[context_indices] * is_hit, result_backoffs]

    return NGramLookupService(
        layout,
        ngram_table.select("shard", "records", "log_backoffs"),
        load_shard,
        lookup_ngrams,
        3,
        copies,
    )


def _with_backoff_weights(
    counted: DataFrame,
    lower_order_table: DataFrame | None,
    layout: ShardLayout,
    statistics: CorpusStatistics,
) -> DataFrame:
    """Materialize each shard with its contexts' log backoff weights. Split contexts store 0 and their partial sums."""

    def add_weights(shard: Row, results: LookupResults | None = None) -> Iterator[Row]:
        ngrams = SortedNGrams(shard["records"])
        length = len(ngrams.grams)
        if results is None:
            lower_probs = statistics.word_probabilities(ngrams.grams[-1])
        else:
            lower_probs = statistics.discounted(length - 1, results[0]) / (
                results[1] + 1
            )
        discounted = statistics.discounted(length, ngrams.counts)
        sums = np.stack(
            [
                ngrams.per_context(values)
                for values in (
                    ngrams.counts,
                    discounted,
                    lower_probs * (discounted > 0),
                )
            ]
        )
        contexts = ngrams.grams.take(ngrams.first_followers, axis=1)
        log_backoffs = _log_backoff_weight(*sums)
        split = layout.place(contexts)[1]
        log_backoffs[split] = 0
        partial_sums = dict(
            zip(_SUMS, sums[:, split]),
            context=hash_sequences(contexts[:-1, split]).view(np.int64),
        )
        yield shard | {"log_backoffs": pack_columns(log_backoffs)} | partial_sums

    def get_lookup_keys(shard: Row) -> np.ndarray:
        return shorten_context(np.stack(unpacked(shard["records"])[:-1]))

    if lower_order_table is None:
        return materialize_table(map_rows(counted, add_weights, _WEIGHTED))
    with ScratchSpace() as scratch:
        service = _build_lookup_service(
            lower_order_table,
            _SplitContexts.of(lower_order_table),
            layout,
            statistics.min_count,
            copies=1,
        )
        return materialize_table(
            service.lookup(
                counted, "shard", get_lookup_keys, add_weights, _WEIGHTED, scratch
            )
        )


class _ScoringState(NamedTuple):
    """Intermediate state of a chunk: running totals per text, and the n-gram and text index of each unscored token."""

    totals: list[np.ndarray]
    grams: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, chunk: Row, statistics: CorpusStatistics) -> Self:
        if "pending" in chunk:
            *grams, text_indices = unpacked(chunk["pending"])
            return cls(unpacked(chunk["totals"]), np.stack(grams), text_indices)
        tokens = get_token_ids(chunk)
        word_counts = statistics.words
        counts = word_counts.of(tokens.values)
        unigram_log_probs = np.log10(
            (counts + 1) / (word_counts.n_tokens + word_counts.n_types + 1)
        )
        totals = [
            tokens.lengths,
            tokens.sums(counts > 0),
            tokens.sums(unigram_log_probs),
            np.zeros(tokens.n_rows),
        ]
        return cls(
            totals, extract_ngrams(tokens, len(statistics.spectra)), tokens.owners()
        )

    def totals_with(self, log_probs: np.ndarray) -> list[np.ndarray]:
        *other_totals, scores = self.totals
        return [
            *other_totals,
            scores + np.bincount(self.owners, log_probs, len(scores)),
        ]


def _run_backoff_step(
    chunks: DataFrame,
    service: NGramLookupService,
    split_contexts: _SplitContexts,
    statistics: CorpusStatistics,
    scratch: ScratchSpace,
) -> DataFrame:
    """Score the tokens whose n-gram is found at this order, and back off to a shorter context for the rest."""

    def get_lookup_keys(chunk: Row) -> np.ndarray:
        if "pending" in chunk:
            return np.stack(unpacked(chunk["pending"])[:-1])
        return extract_ngrams(get_token_ids(chunk), len(statistics.spectra))

    def update_scores(chunk: Row, results: LookupResults) -> Iterator[Row]:
        state, (counts, totals, log_probs) = (
            _ScoringState.of(chunk, statistics),
            results,
        )
        hits = np.flatnonzero(counts)
        misses = np.flatnonzero(counts == 0)
        log_probs[hits] = np.log10(
            statistics.discounted(len(state.grams), counts[hits]) / (totals[hits] + 1)
        )
        missed_grams = state.grams.take(misses, axis=1)
        log_probs[misses] += split_contexts.log_backoffs[
            split_contexts.find(missed_grams)
        ]
        pending = pack_columns(*shorten_context(missed_grams), state.owners[misses])
        yield chunk | {
            "totals": pack_columns(*state.totals_with(log_probs)),
            "pending": pending,
        }

    return service.lookup(
        chunks, "chunk", get_lookup_keys, update_scores, _PROGRESS, scratch
    )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: the vocabulary, plus a table of n-gram counts and backoff weights per order from 2 up."""

    vocabulary: WordIds
    tables: list[DataFrame]
    layout: ShardLayout
    statistics: CorpusStatistics

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        min_count: int = 1,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> Self:
        """Train a model on all n-grams of up to ``order`` tokens in the full ``text`` of each row.

        With ``min_count`` above 1, rarer n-grams of order 2 and up still contribute to the discounts but
        are then pruned, and their mass goes to the backoff, as Katz proposes. This keeps a training text's
        own n-grams from inflating its score. Null text is treated as empty and duplicate rows are each
        counted. A model trained on empty input contains only the unknown word, with probability 1.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        texts = docs.select(lit(None).cast("long").alias("doc_id"), text_or_empty())
        vocabulary = WordIds.of(texts)
        word_counts = vocabulary.counts()

        def extract_highest_order(chunk: Row) -> tuple[np.ndarray, None]:
            return extract_ngrams(get_token_ids(chunk), order), None

        def extract_suffixes(shard: Row) -> tuple[np.ndarray, np.ndarray]:
            *grams, counts = unpacked(shard["records"])
            return shorten_context(np.stack(grams)), counts

        with ScratchSpace() as scratch:
            chunks = vocabulary.encode(texts, scratch)
            layout = ShardLayout.of(
                chunks, order, word_counts.n_tokens, tokens_per_shard
            )
            count_tables = (
                [scratch.replace(chunks, layout.count(chunks, extract_highest_order))]
                if order > 1
                else []
            )
            while len(count_tables) < order - 1:
                count_tables.insert(
                    0, scratch.table(layout.count(count_tables[0], extract_suffixes))
                )
            statistics = CorpusStatistics(
                word_counts,
                [word_counts.spectrum(_SPECTRUM), *map(_count_of_counts, count_tables)],
                min_count,
            )
            tables = []
            for counts in count_tables:
                tables.append(
                    _with_backoff_weights(
                        counts, tables[-1] if tables else None, layout, statistics
                    )
                )
                scratch.release(counts)
        return cls(vocabulary, tables, layout, statistics)

    def save(self, path: str) -> None:
        """Write the model as Parquet under ``path``, which must not already contain a model."""
        for length, table in enumerate([self.vocabulary.table, *self.tables], 1):
            table.write.parquet(f"{path}/{length}-grams", compression="zstd")
        metadata = (
            self.layout.n_shards,
            self.layout.hot.tolist(),
            self.statistics.spectra,
            self.statistics.min_count,
        )
        spark = self.vocabulary.table.sparkSession
        create_local_dataframe(
            spark, [(json.dumps(metadata),)], "facts string"
        ).write.parquet(f"{path}/corpus")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        n_shards, hot_keys, spectra, min_count = json.loads(
            spark.read.parquet(escape_glob(f"{path}/corpus")).first()[0]
        )
        vocabulary_table, *tables = (
            spark.read.parquet(escape_glob(f"{path}/{i + 1}-grams"))
            for i in range(len(spectra))
        )
        statistics = CorpusStatistics(
            WordIds(vocabulary_table).counts(), spectra, min_count
        )
        return cls(
            WordIds(vocabulary_table),
            tables,
            ShardLayout(n_shards, np.array(hot_keys, np.uint64)),
            statistics,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicate rows and null ids. Empty input returns no rows.

        ``score`` is the log10 probability of the full text, with no length limit. ``n_tokens`` counts its words
        plus the end-of-text token, so a null or empty text has one token. ``n_known`` counts the tokens seen in
        training. ``unigram_score`` is a baseline: the log10 probability under add-one smoothed unigrams.
        """
        statistics = self.statistics

        def finalize_scores(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                state = _ScoringState.of(chunk, statistics)
                totals = state.totals_with(
                    np.log10(statistics.word_probabilities(state.grams[0]))
                )
                columns = [pa.array(chunk["doc_id"], pa.int64()), *totals]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "n_known", "unigram_score", "score"]
                )

        with ScratchSpace() as scratch:
            chunks = self.vocabulary.encode(select_id_and_text(docs), scratch)
            n_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
            n_replicas = max(1, n_tokens // (self.layout.n_shards * TOKENS_PER_SHARD))
            for table in reversed(self.tables):
                split_contexts = _SplitContexts.of(table)
                service = _build_lookup_service(
                    table, split_contexts, self.layout, statistics.min_count, n_replicas
                )
                with ScratchSpace() as lookup_scratch:
                    chunks = scratch.replace(
                        chunks,
                        _run_backoff_step(
                            chunks, service, split_contexts, statistics, lookup_scratch
                        ),
                    )
            return materialize_table(chunks.mapInArrow(finalize_scores, _SCORES))
