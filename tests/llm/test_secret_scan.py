"""Tests for secret scanning. All credentials in this module are fake."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm.secret_scan import RULES, Rule, find_secrets
from cohortlab.llm.trigram_index import (
    MATCH_ALL,
    Query,
    build_index,
    search_index,
    text_key,
    build_trigram_query,
)
from cohortlab.operators import skew
from cohortlab.workspace import materialize_table
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

SAMPLE_SECRETS = {
    "assign": "Api_Key' :  \"not-a-real-one",
    "access": "AKIA" + "X0" * 8,
    "hex": "0a" * 16,
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nAAAA\n-----END FAKE PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "stripe_key": "sk_test_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "://nobody:nothing@",
}
NEAR_MISSES = [
    "token=1234567",
    "token=secret: 123456789",
    "ſecret=123456789",
    "AKIA" + "X" * 11,
    "a" * 31,
    "A" * 40,
]

REGEX_ATOM_STRATEGY = st.sampled_from(
    [
        "a",
        "B",
        "é",
        "abc",
        "[ab]",
        "[^a]",
        "[a-z]",
        ".",
        r"\b",
        r"\d",
        "(?=ab)",
        "(?!abc)",
    ]
)
REGEX_TEMPLATES = "{0}{1} {0}{1}{0} ({0}|{1}) (?:{0})?{1} (?:{0})+{1} {0}(?:{1}){{2}} (?i:{0}){1} ({0}){{4}}".split()
REGEX_STRATEGY = st.recursive(
    REGEX_ATOM_STRATEGY,
    lambda inner: st.builds(str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner),
    max_leaves=8,
)


def matches_query(query: Query | int, text: str) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def count_spans_by_id(spans_df) -> Counter:
    return Counter((row.doc_id, *map(tuple, row.spans)) for row in spans_df.collect())


@given(REGEX_STRATEGY, st.randoms(use_true_random=True))
@settings(deadline=None, max_examples=300, derandomize=True)
def test_every_regex_match_satisfies_trigram_query(pattern, rng):
    # Keep texts short because nested quantifiers cause exponential backtracking.
    texts = (
        "".join(rng.choices(["a", "A", "b", "B", "é", "abc", "1", " "], k=7))[:7]
        for _ in range(200)
    )
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in texts
        for match in re.finditer(pattern, text, re.ASCII)
    )


def test_trigram_queries_are_selective_when_possible():
    query = build_trigram_query(r"(?i)key[12]\d+(open|shut)")
    assert [
        matches_query(query, text) for text in ("KEY2 shut", "key3 shut", "key1 ajar")
    ] == [True, False, False]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_detects_each_secret_kind_at_code_point_offsets_without_false_positives(spark):
    long_text = EDGE_CASE_ROWS[-2][1]
    rows = [(i, f"é😀 {sample} .") for i, sample in enumerate(SAMPLE_SECRETS.values())]
    expected = [
        (i, (kind, 3, 3 + len(sample)))
        for i, (kind, sample) in enumerate(SAMPLE_SECRETS.items())
    ]
    rows += [(None, f"{long_text}token={SAMPLE_SECRETS['hex']}")] * 2
    end = len(rows[-1][1])
    expected += [(None, ("assign", end - 38, end), ("hex", end - 32, end))] * 2
    clean_rows = [*enumerate(NEAR_MISSES, 100), *EDGE_CASE_ROWS]
    result_df = find_secrets(documents(spark, rows + clean_rows))
    assert count_spans_by_id(result_df) == Counter(
        expected + [row[:1] for row in clean_rows]
    )


def test_materialized_index_supports_new_rules_and_prunes_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rows = [(seed, generate_text(seed, 12)) for seed in range(300)] + [
        (300, "kal"),
        (301, "omi"),
        (302, "k"),
        (303, ""),
    ]
    docs_df = documents(spark, rows)
    rule = Rule("invented", "(kalo|tune)(mi|sa)+")
    index_df = materialize_table(build_index(docs_df))
    query = build_trigram_query(rule.pattern)
    candidates_df = docs_df.select("doc_id", text_key().alias("text_key")).join(
        search_index(index_df, {0: query}), "text_key"
    )
    matching_ids = {doc_id for doc_id, text in rows if matches_query(query, text)}
    assert {row.doc_id for row in candidates_df.collect()} == matching_ids and 10 < len(
        matching_ids
    ) < 150
    expected = (
        (doc_id, *(("invented", *span) for span in rule.spans(text)))
        for doc_id, text in rows
    )
    assert count_spans_by_id(find_secrets(docs_df, [rule], index_df)) == Counter(
        expected
    )


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    assert count_spans_by_id(
        find_secrets(documents(spark, [(1, "a 42")]), [Rule("n", r"\d+")])
    ) == {(1, ("n", 2, 4)): 1}
