import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlab.llm import divergence, term_vocabulary
from cohortlab.llm.divergence import source_divergence
from cohortlab.llm.transducer import ABSENT, Transducer
from cohortlab.llm.words import RaggedArray
from tests.llm.made_up import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows

KEY_STRATEGY = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=5).map(bytes)


def reference_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + 5) // (total + 5 * len(vocab))
            for term in vocab
        }

    def rank_descending(values: dict[str, int]) -> list[tuple]:
        sorted_keys = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(sorted_keys, 1)]

    result = []
    for lang, source_counts in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        overall = smoothed_distribution(sum(source_counts.values(), Counter()), vocab)
        by_source = {
            source: smoothed_distribution(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in by_source.items():
            l1_distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, q in by_source.items()
                if other != source
            }
            excess = {
                t: p[t] - overall[t]
                for t in vocab
                if source_counts[source][t] and p[t] > overall[t]
            }
            result += [
                (lang, source, "pair", *row) for row in rank_descending(l1_distances)
            ]
            result += [
                (lang, source, "term", *row)
                for row in rank_descending(excess)[:top_terms]
            ]
    return result


ROWS = [
    (i, generate_text(i, 80, lang), lang, f"site{i % 7}")
    for lang in SYLLABLES
    for i in range(40)
] + EDGE_CASE_ROWS
ROWS += [
    (i, f"Zz zé ZÉ z😀 z￿ a_b c9d {'long' * 500}", "a\0a", "tied") for i in range(3)
]
ROWS += [(7, "other " * 50, "a\0a", "É")] * 3 + [
    (8, "rare", "bare", "one"),
    (9, None, "bare", "two"),
]


@given(st.sets(KEY_STRATEGY), st.lists(KEY_STRATEGY))
def test_transducer_is_minimal_and_maps_keys_to_sorted_ordinals(keys, probe_keys):
    keys = sorted(keys)
    transducer = Transducer.of_bytes(Transducer.of_sorted(keys).to_bytes())
    ordinals = transducer.ordinals(
        RaggedArray.of_binary(pa.array(keys + probe_keys, pa.binary()))
    )
    assert ordinals.tolist() == [
        keys.index(key) if key in keys else ABSENT for key in keys + probe_keys
    ]
    prefixes = {key[:end] for key in keys for end in range(len(key) + 1)} | {b""}
    suffix_sets = {
        frozenset(key[len(prefix) :] for key in keys if key.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.accepting) == len(suffix_sets)


@pytest.mark.parametrize("keys", [[b"b", b"a"], [b"a", b"a"], [b"", b""]])
def test_transducer_rejects_unsorted_or_duplicate_keys(keys):
    with pytest.raises(ValueError):
        Transducer.of_sorted(keys)


def test_source_divergence_matches_reference(spark):
    assert_same_rows(
        source_divergence(documents(spark, ROWS), 3, top_terms=6),
        reference_divergence(ROWS, 3, 6),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 30])
def test_result_is_independent_of_shard_tile_and_block_sizes(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(term_vocabulary, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(term_vocabulary, "TERMS_PER_SHARD", 40)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 3)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 100)
    assert_same_rows(
        source_divergence(documents(spark, ROWS), 3), reference_divergence(ROWS, 3, 50)
    )


def test_divergence_is_zero_for_empty_vocabulary(spark):
    rows = [(1, "one", "aa", "x"), (2, "two", "aa", None)]
    expected = [("aa", "x", "pair", "", 0, 1), ("aa", "", "pair", "x", 0, 1)]
    assert_same_rows(source_divergence(documents(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert source_divergence(documents(spark, [])).isEmpty()
