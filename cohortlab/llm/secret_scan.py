"""Scan a corpus for credentials using regular expressions and a trigram index.

Each rule runs only on texts that match its trigram query. Rules with no required trigrams, such as
one matching a run of hexadecimal digits, fall back to a full scan.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit

from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    text_key,
    build_trigram_query,
)
from cohortlab.llm.words import split_text_batches
from cohortlab.operators.skew import broadcast_if_small
from cohortlab.workspace import ScratchSpace, materialize_table

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. Patterns use Python regex
    syntax with ASCII-only character classes and case folding.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _with_candidate_rules(
    texts: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Add a ``rules`` column with the indices of the rules that may match each text."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    full_scan_ids = lit(sorted(queries.keys() - indexed_queries.keys())).cast(
        "array<int>"
    )
    if not indexed_queries:
        return texts.withColumn("rules", full_scan_ids)
    with ScratchSpace() as scratch:
        index = scratch.table(build_index(texts)) if index is None else index
        candidates = materialize_table(search_index(index, indexed_queries))
    joined = texts.withColumn("text_key", text_key()).join(
        broadcast_if_small(candidates), "text_key", "left"
    )
    return joined.select(
        "doc_id",
        "text",
        coalesce(concat("satisfied", full_scan_ids), full_scan_ids).alias("rules"),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of all secrets for every row of ``docs``.

    Each span covers a full match, with offsets in code points and an exclusive end. Spans are sorted by
    start, then by rule, and spans from different rules may overlap. Texts are never truncated. Null or
    empty texts have no spans, duplicate rows and null ids are preserved, and empty input returns no rows.
    To try new rules without reindexing, pass a materialized ``build_index`` of the same texts as ``index``.
    """

    def find_spans(text: str, rule_ids: list[int]) -> list[tuple]:
        matches = sorted(
            (start, rule_id, end)
            for rule_id in rule_ids
            for start, end in rules[rule_id].spans(text)
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            spans = list(
                map(find_spans, batch["text"].to_pylist(), batch["rules"].to_pylist())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    candidates = _with_candidate_rules(select_id_and_text(docs), rules, index)
    return candidates.mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind string, start long, end long>>",
    )
