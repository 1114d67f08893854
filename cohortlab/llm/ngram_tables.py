"""N-gram count tables partitioned by context, and distributed lookups against them.

Each n-gram is a column in an array of word ids: the context in reverse order (most recent word first),
then the next word. The partition key is the shortest prefix of that column that is not *hot*, that is,
too frequent for one shard. All n-grams with the same context are therefore co-located, usually along
with their shorter contexts. Only the few hot contexts are split across shards, by next word.

N-grams are shuffled in compressed blocks and deduplicated within each block. To keep blocks large, a task
writes at most ``FAN_OUT`` blocks per row. With more shards than that, blocks pass through relays, which
merge the blocks for a range of shards and repartition them. This also limits how many times a shard
receives the same n-gram.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cohortlab.llm.packing import pack_columns, unpacked
from cohortlab.llm.serving import (
    BLOCKS_SCHEMA,
    Row,
    ddl_to_arrow_schema,
    split_into_blocks,
    first_row,
    map_rows,
    serve_block_requests,
)
from cohortlab.llm.shards import shard_count, get_shard_ids, union_all, wave_count
from cohortlab.llm.word_ids import START, get_token_ids
from cohortlab.llm.words import GOLDEN_RATIO_64, RaggedArray, mix64, opens_run
from cohortlab.workspace import ScratchSpace

FAN_OUT = 1024
MAX_HOT_CONTEXTS = 1 << 18
MAX_WAVES = 2
MISSING = -1

# A context is hot if it alone would fill this fraction of a shard, estimated from this many sampled occurrences.
_HOT_SHARE, _HOT_SAMPLES = 1 / 4, 32
_ID_BITS = 40

LookupResults = list[np.ndarray]


def extract_ngrams(tokens: RaggedArray, length: int) -> np.ndarray:
    """Return the n-gram ending at each token, padding the beginning of each text with start tokens."""
    ngrams = np.empty((length, len(tokens.values)), np.int64)
    ngrams[-1] = tokens.values
    for lag in range(length - 1):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, tokens.bounds[:-1]] = START
    return ngrams


def shorten_context(ngrams: np.ndarray) -> np.ndarray:
    """Drop the oldest context word from each n-gram."""
    return np.delete(ngrams, -2, axis=0)


def hash_sequences(words: np.ndarray, keys: np.ndarray | int = 0) -> np.ndarray:
    """Hash each column of ``words``, optionally continuing from the prefix hashes in ``keys``."""
    for word in words:
        keys = mix64(word.view(np.uint64) + keys + np.uint64(GOLDEN_RATIO_64))
    return keys


def find_sorted_positions(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or ``MISSING`` if it is absent."""
    idx = np.searchsorted(sorted_values[:-1], values)
    return (
        np.where(sorted_values[idx] == values, idx, MISSING)
        if len(sorted_values)
        else np.full(len(values), MISSING)
    )


class _SortedRuns(NamedTuple):
    """Record indices in lexicographic ``order``, with ``opens`` marking the start of each run of equal records."""

    order: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[np.ndarray]) -> Self:
        """Radix sort the records, packing an index into each sort key as NumPy's sort is far faster than argsort."""
        positions = np.arange(len(columns[0]))
        position_bits = len(positions).bit_length()
        digit_bits, digits, used_bits = (
            63 - position_bits,
            [np.zeros_like(positions)],
            0,
        )
        for column in reversed(columns):
            digits[-1] |= column << used_bits
            used_bits += (width := int(column.max(initial=0)).bit_length())
            while used_bits > digit_bits:
                used_bits -= digit_bits
                digits[-1] &= (1 << digit_bits) - 1
                digits.append(column >> width - used_bits)

        order = positions
        for digit_idx in range(len(digits)):
            keys = digits[digit_idx] << position_bits
            keys |= positions
            keys.sort()
            permutation = keys & (1 << position_bits) - 1
            digits = [
                keys >> position_bits if i == digit_idx else digit.take(permutation)
                for i, digit in enumerate(digits)
            ]
            order = order.take(permutation) if digit_idx else permutation
        return cls(order, np.logical_or.reduce(list(map(opens_run, digits))))

    @property
    def firsts(self) -> np.ndarray:
        return self.order.compress(self.opens)

    def totals(self, counts: np.ndarray | None) -> np.ndarray:
        starts = np.flatnonzero(self.opens)
        if counts is None:
            return np.diff(starts, append=len(self.order))
        return np.add.reduceat(counts[self.order], starts)

    def ranks(self) -> np.ndarray:
        ranks = np.empty_like(self.order)
        ranks[self.order] = np.cumsum(self.opens) - 1
        return ranks


class SortedNGrams:
    """The distinct n-grams of one shard and their counts, stored as a trie of sorted arrays."""

    def __init__(self, records: bytes):
        *ngrams, self.counts = unpacked(records)
        self.grams = np.stack(ngrams)
        self._levels = []
        nodes = np.int64(0)
        for words in ngrams:
            self.context_of = nodes
            keys = nodes << _ID_BITS | words
            is_run_start = opens_run(keys)
            self._levels.append(keys[is_run_start])
            nodes = np.cumsum(is_run_start) - 1
        self.first_followers = np.flatnonzero(opens_run(self.context_of))

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first_followers)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context index and n-gram index of each n-gram. Either may be ``MISSING``."""
        nodes = np.int64(0)
        for keys, words in zip(self._levels[:-1], ngrams):
            nodes = find_sorted_positions(keys, nodes << _ID_BITS | words)
        # Most contexts have a single next word, so check the first one before falling back to binary search.
        ngram_idx = self.first_followers[nodes]
        lookup_keys = nodes << _ID_BITS | ngrams[-1]
        unmatched = np.flatnonzero(self._levels[-1][ngram_idx] != lookup_keys)
        ngram_idx[unmatched] = find_sorted_positions(
            self._levels[-1], lookup_keys[unmatched]
        )
        return nodes, ngram_idx


@dataclass(frozen=True)
class ShardLayout:
    """Partitions n-grams of any length across ``n_shards``. ``hot`` holds the sorted hashes of the hot contexts."""

    n_shards: int
    hot: np.ndarray

    @classmethod
    def of(
        cls, chunks: DataFrame, order: int, n_tokens: int, tokens_per_shard: int
    ) -> Self:
        """Detect hot contexts from a sample of token positions. This affects partitioning only, never the counts."""
        sample_rate = min(1.0, _HOT_SAMPLES / (_HOT_SHARE * tokens_per_shard))

        def sample_contexts(chunk: Row) -> Iterator[Row]:
            ngrams = extract_ngrams(get_token_ids(chunk), order)
            rng = np.random.default_rng(chunk["chunk"])
            n_positions = ngrams.shape[1]
            ngrams = ngrams[
                :,
                rng.choice(
                    n_positions, rng.binomial(n_positions, sample_rate), replace=False
                ),
            ]
            return (
                {"keys": hash_sequences(ngrams[:length]).view(np.int64)}
                for length in range(1, order)
            )

        n_shards = shard_count(n_tokens, tokens_per_shard)
        if n_shards == 1:
            return cls(1, np.empty(0, np.uint64))
        sampled_df = map_rows(chunks, sample_contexts, "keys array<long>").select(
            explode("keys").alias("key")
        )
        hot_df = sampled_df.groupBy("key").count().where(col("count") >= _HOT_SAMPLES)
        keys = (
            hot_df.orderBy(desc("count"), "key")
            .limit(MAX_HOT_CONTEXTS)
            .toArrow()["key"]
        )
        return cls(n_shards, np.sort(keys.to_numpy().view(np.uint64)))

    def place(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard of each n-gram, and the indices of the n-grams whose context is split across shards."""
        keys = hash_sequences(ngrams[:1])
        hot_idx = np.arange(ngrams.shape[1])
        maybe_hot = np.zeros(1 << 16, bool)
        maybe_hot[self.hot.astype(np.uint16)] = True
        for words in ngrams[1:]:
            hot_idx = hot_idx.compress(maybe_hot.take(keys[hot_idx].astype(np.uint16)))
            hot_idx = hot_idx[find_sorted_positions(self.hot, keys[hot_idx]) != MISSING]
            keys[hot_idx] = hash_sequences(words[None, hot_idx], keys[hot_idx])
        return get_shard_ids(keys, self.n_shards), hot_idx

    def hop_ranges(self) -> list[int]:
        """Return the number of shards that a block covers at each shuffle hop."""
        range_sizes = itertools.takewhile(
            lambda size: size < self.n_shards,
            (FAN_OUT**hop for hop in itertools.count(1)),
        )
        return [1, *range_sizes][::-1]

    def count(
        self,
        rows: DataFrame,
        get_ngram_counts: Callable[[Row], tuple[np.ndarray, np.ndarray | None]],
    ) -> DataFrame:
        """Aggregate the n-gram counts of all rows into ``shard`` and ``records`` columns for ``SortedNGrams``."""

        def aggregate_into_blocks(
            ngrams: np.ndarray, counts: np.ndarray | None, range_size: int
        ) -> Iterator[Row]:
            shards = self.place(ngrams)[0] // range_size
            runs = _SortedRuns.of([shards, *ngrams])
            return split_into_blocks(
                0,
                shards[unique_idx := runs.firsts],
                [*ngrams.take(unique_idx, axis=1), runs.totals(counts)],
            )

        def make_merge_fn(range_size: int) -> Callable[[pa.Table], pa.Table]:
            def merge_blocks(blocks: pa.Table) -> pa.Table:
                records = np.hstack(
                    [unpacked(block) for block in blocks["records"].to_pylist()]
                )
                return pa.Table.from_pylist(
                    list(aggregate_into_blocks(records[:-1], records[-1], range_size))
                )

            return merge_blocks

        range_sizes = self.hop_ranges()
        blocks_df = map_rows(
            rows,
            lambda row: aggregate_into_blocks(*get_ngram_counts(row), range_sizes[0]),
            BLOCKS_SCHEMA,
        )
        for range_size, next_range_size in itertools.pairwise([*range_sizes, 1]):
            salted_df = blocks_df.withColumn(
                "relay", pmod(xxhash64("records"), lit(range_size))
            )
            groups = salted_df.repartition(self.n_shards, "shard", "relay").groupBy(
                "shard", "relay"
            )
            blocks_df = groups.applyInArrow(
                make_merge_fn(next_range_size), BLOCKS_SCHEMA
            )
        return blocks_df.drop("sender")


@dataclass(frozen=True)
class NGramLookupService[Shard]:
    """Serves n-gram lookups from materialized ``shards``. A task calls ``load`` on a shard, then ``answer``.

    Results have ``n_answers`` columns, all 0 if the shard is empty. Load is spread over ``copies`` replicas per shard.
    """

    layout: ShardLayout
    shards: DataFrame
    load: Callable[[Row], Shard]
    answer: Callable[[Shard, np.ndarray], LookupResults]
    n_answers: int
    copies: int = 1

    def lookup(
        self,
        rows: DataFrame,
        key: str,
        get_ngrams: Callable[[Row], np.ndarray],
        process_results: Callable[[Row, LookupResults], Iterable[Row]],
        schema: str,
        scratch: ScratchSpace,
        hop: int = 0,
    ) -> DataFrame:
        """Look up the n-grams from ``get_ngrams`` for each row, and pass the row and results to ``process_results``.

        ``rows`` must be materialized and unique on ``key``. Requests carry only a row's distinct n-grams, and
        replies only the results. Shards are queried in waves, each freeing its shuffle files before the next.
        """
        layout = self.layout
        range_size = self.layout.hop_ranges()[hop]
        n_answers = self.n_answers
        n_waves = (
            1 if hop else wave_count(rows.sparkSession, layout.n_shards, MAX_WAVES)
        )
        arrow_schema = ddl_to_arrow_schema(schema)

        def run_wave(wave: int) -> DataFrame:
            def build_requests(row: Row) -> Iterator[Row]:
                ngrams = get_ngrams(row)
                shards = layout.place(ngrams)[0] // range_size
                selected = np.flatnonzero(
                    (np.arange(layout.n_shards) % n_waves == wave)[shards]
                )
                shards = shards[selected]
                ngrams = ngrams.take(selected, axis=1)
                unique_idx = _SortedRuns.of([shards, *ngrams]).firsts
                return split_into_blocks(
                    row[key], shards[unique_idx], ngrams.take(unique_idx, axis=1)
                )

            wave_shards = self.shards.where(
                floor(col("shard") / range_size) % n_waves == wave
            )
            service = NGramLookupService(
                layout, wave_shards, self.load, self.answer, n_answers, self.copies
            )
            requests = map_rows(rows, build_requests, BLOCKS_SCHEMA)
            with ScratchSpace() as relay_scratch:
                replies = (
                    service._served(requests)
                    if range_size == 1
                    else service._relayed(requests, hop, relay_scratch)
                )
                return scratch.table(replies)

        def merge_replies(row_table: pa.Table, replies: pa.Table) -> pa.Table:
            row = first_row(row_table)
            ngrams = get_ngrams(row)
            shards = layout.place(ngrams)[0] // range_size
            runs = _SortedRuns.of([shards, *ngrams])
            unique_idx, ranks = runs.firsts, runs.ranks()
            results = np.zeros((n_answers, len(unique_idx)))
            starts = np.searchsorted(shards[unique_idx], replies["shard"])
            for start, reply in zip(
                starts, map(unpacked, replies["records"].to_pylist())
            ):
                results[:, start : start + len(reply[0])] = reply
            return pa.Table.from_pylist(
                list(process_results(row, [column.take(ranks) for column in results])),
                arrow_schema,
            )

        replies = union_all(map(run_wave, range(n_waves)))
        return (
            rows.groupBy(key)
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(merge_replies, schema)
        )

    def _served(self, requests: DataFrame) -> DataFrame:
        answer = self.answer

        def handle_request(shard: Shard, block: bytes) -> bytes:
            return pack_columns(*answer(shard, np.stack(unpacked(block))))

        return serve_block_requests(
            self.shards, requests, self.load, handle_request, self.copies
        )

    def _relayed(
        self, requests: DataFrame, hop: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Merge the requests at each relay into a single lookup, then split the results back out by sender."""

        def merge_requests(relay: Row) -> np.ndarray:
            return np.hstack([unpacked(block["records"]) for block in relay["blocks"]])

        def split_results(relay: Row, results: LookupResults) -> Iterator[Row]:
            ends = np.cumsum(
                [len(unpacked(block["records"])[0]) for block in relay["blocks"]]
            )
            parts = np.split(np.stack(results), ends[:-1], axis=1)
            return (
                block | {"records": pack_columns(*part)}
                for block, part in zip(relay["blocks"], parts)
            )

        relays_per_range = self.layout.hop_ranges()[hop] * self.copies
        relay_id = col("shard") * relays_per_range + pmod(
            xxhash64("sender"), lit(relays_per_range)
        )
        relays = requests.groupBy(relay_id.alias("relay")).agg(
            collect_list(struct("*")).alias("blocks")
        )
        return self.lookup(
            scratch.table(relays),
            "relay",
            merge_requests,
            split_results,
            BLOCKS_SCHEMA,
            scratch,
            hop + 1,
        )
