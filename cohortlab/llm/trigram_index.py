"""An inverted index of byte trigrams that finds the candidate texts for a regular expression (Cox, 2012).

The index is partitioned by document: a *segment* covers a few megabytes of text and has a posting
list for each trigram in it. Even for frequent trigrams, list length is bounded by the segment size, and
lists are intersected per segment. A to Z are lowercased in both the texts and the queries.

Patterns are parsed with Python's own parser, ``re._parser``, which is not a public API. The tests
pass on CPython 3.13; run them before moving to another version.
"""

import functools
import re
from collections.abc import Iterable, Iterator, Mapping
from re import _constants as syntax
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from cohortlab.llm.documents import text_or_empty
from cohortlab.llm.words import RaggedArray, opens_run, split_text_batches

INDEX_SCHEMA = "segment long, trigram int, postings array<int>, text_keys array<long>"

# Sentinel trigram whose row lists the segment's text keys. Postings are zero-based indices into that list.
_DIRECTORY_TRIGRAM = -1
_MAX_STRINGS = 64


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram as a 24-bit integer or a nested query."""

    needs_all: bool
    terms: tuple

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | int]) -> Query:
    term_groups = (
        term.terms if isinstance(term, Query) and term.needs_all else [term]
        for term in terms
    )
    return Query(
        True, tuple(dict.fromkeys(term for group in term_groups for term in group))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(False, alternatives)


def _to_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _analyze_char_class(members: list) -> set[bytes] | Query:
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    if sum(last - first + 1 for first, last in ranges) > 8:
        return MATCH_ALL
    code_points = (
        code_point for first, last in ranges for code_point in range(first, last + 1)
    )
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_element(opcode, argument) -> set[bytes] | Query:
    """Return the set of strings an element can match if it is small, otherwise a query every match satisfies."""
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_to_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if min_count:
                match_info = _analyze_sequence(list(body) * min(min_count, 3))
                return (
                    match_info if max_count == min_count <= 3 else _to_query(match_info)
                )
            body_info = _analyze_sequence(body)
            return (
                body_info | {b""}
                if max_count == 1 and isinstance(body_info, set)
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | Query:
    strings, conjuncts = {b""}, []
    for element in elements:
        match_info = _analyze_element(*element)
        if isinstance(match_info, Query):
            conjuncts += [strings, match_info]
            strings = {b""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            conjuncts.append(strings)
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of(map(_to_query, [*conjuncts, strings])) if conjuncts else strings


def build_trigram_query(pattern: str) -> Query:
    """Return a query satisfied by every text matching ``pattern`` under ``re.ASCII``; ``MATCH_ALL`` if unconstrained."""
    return _to_query(_analyze_sequence(regex_parser.parse(pattern, re.ASCII)))


def text_key() -> Column:
    """Return the hash that identifies a text in the index. Collisions only add false-positive candidates."""
    return xxhash64(text_or_empty())


def _build_posting_lists(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    text = RaggedArray.of_binary(pc.ascii_lower(texts))
    data = np.pad(text.values, (0, 2)).astype(np.uint32)
    # Sorting each pair as a single 64-bit integer orders by trigram, then by text.
    pairs = np.empty((len(text.values), 2), "<u4")
    pairs[:, 0] = np.repeat(np.arange(text.n_rows, dtype=np.uint32), text.lengths)
    pairs[:, 1] = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    for end_offset in (1, 2):
        pairs[text.bounds[1:][text.lengths >= end_offset] - end_offset, 1] = 1 << 24
    packed_pairs = pairs.view("<u8").ravel()
    packed_pairs.sort()
    rows, trigrams = pairs[opens_run(packed_pairs) & (pairs[:, 1] < 1 << 24)].T.astype(
        np.int32, order="C"
    )
    starts = np.flatnonzero(opens_run(trigrams))
    return trigrams[starts], pa.ListArray.from_arrays(
        np.append(starts, len(rows)), rows
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Index each ``text`` in full, without a shuffle. Materialize the index before searching it."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, batch in enumerate(
            split_text_batches(batches), TaskContext.get().partitionId() << 32
        ):
            trigrams, postings = _build_posting_lists(batch["text"])
            keys = pa.ListArray.from_arrays([0, batch.num_rows], batch["text_key"])
            directory = pa.table(
                {
                    "trigram": pa.array([_DIRECTORY_TRIGRAM], pa.int32()),
                    "text_keys": keys,
                }
            )
            posting_lists = pa.table({"trigram": trigrams, "postings": postings})
            rows = pa.concat_tables(
                [posting_lists, directory], promote_options="default"
            )
            yield from rows.add_column(
                0, "segment", pa.array(np.full(rows.num_rows, segment))
            ).to_batches()

    return docs.select(text_key().alias("text_key"), text_or_empty()).mapInArrow(
        index_partition, INDEX_SCHEMA
    )


def _evaluate_postings(term: Query | int) -> Column:
    if not isinstance(term, Query):
        return coalesce(try_element_at("lists", lit(term)), array().cast("array<int>"))
    operands = array(*map(_evaluate_postings, term.terms))
    combine = array_intersect if term.needs_all else array_union
    initial_value = lit(None).cast("array<int>")
    return aggregate(
        operands,
        initial_value,
        lambda acc, postings: coalesce(combine(acc, postings), postings),
    )


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each ``text_key`` that satisfies any of the ``queries``, with the matching query ids in ``satisfied``."""
    query_trigrams = functools.reduce(
        set.union,
        (query.trigrams() for query in queries.values()),
        {_DIRECTORY_TRIGRAM},
    )
    segments = index.where(col("trigram").isin(sorted(query_trigrams))).groupBy(
        "segment"
    )
    segments = segments.agg(
        map_from_entries(collect_list(struct("trigram", "postings"))).alias("lists"),
        F.first("text_keys", ignorenulls=True).alias("text_keys"),
    )
    hits = [
        struct(
            lit(query_id).alias("query"),
            transform(
                _evaluate_postings(query), lambda row_idx: get("text_keys", row_idx)
            ).alias("keys"),
        )
        for query_id, query in queries.items()
    ]
    candidates = segments.select(inline(array(*hits))).select(
        "query", explode("keys").alias("text_key")
    )
    return candidates.groupBy("text_key").agg(collect_set("query").alias("satisfied"))
