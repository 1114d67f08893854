import re
from collections import Counter

import duckdb
import pytest

from cohortlab.llm.decontamination import drop_contaminated, find_contamination
from cohortlab.llm.statements import BENCHMARK_CONTAMINATION
from cohortlab.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    count_by_columns,
)
from tests.support import assert_same_rows

# The benchmark items are synthetic.
BENCHMARK_ITEMS = [
    (seed, generate_text(seed, size, "bb"))
    for seed, size in enumerate([3, 5, 6, 14, 14, 30, 60, 150, 700])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, "?!"),
    (None, BENCHMARK_ITEMS[3][1]),
    BENCHMARK_ITEMS[5],
]


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS key"
    )


def make_contaminated_rows() -> list[tuple]:
    texts = [
        f"{generate_text(n, n * n)} {apply_random_edits(item, n, n % 3)} {generate_text(n, 9)}"
        for _, item in BENCHMARK_ITEMS
        for n in range(0, 28, 4)
    ]
    words = BENCHMARK_ITEMS[7][1].split()
    texts += [
        f" {generate_text(1, 3000)} ".join(
            " ".join(words[i : i + 30]) for i in range(0, 150, 30)
        ),
        " ".join(BENCHMARK_ITEMS[4][1].split()[:12]),
        " ".join(BENCHMARK_ITEMS[4][1].split()[:11]),
        "“"
        + "”, ".join(
            word.replace("sch", "SCH") for word in BENCHMARK_ITEMS[5][1].split()
        ),
        f"{EDGE_CASE_ROWS[-2][1]} {BENCHMARK_ITEMS[3][1]}",
    ]
    return [
        *enumerate(reversed(texts)),
        (None, BENCHMARK_ITEMS[6][1]),
        (None, BENCHMARK_ITEMS[6][1]),
        *EDGE_CASE_ROWS,
    ]


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None, width: int) -> set[tuple]:
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    matches = []
    for item_id, item in set(items):
        width = min(len(re.findall(r"\w+", item or "")), 5)
        for doc_id, text in {row[:2] for row in docs} if width else ():
            item_shingles = get_shingles(item, width)
            if 5 * (
                n_shared := len(item_shingles & get_shingles(text, width))
            ) >= 4 * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        n_shared / len(item_shingles),
                        n_shared,
                        len(item_shingles),
                    )
                )
    return matches


@pytest.mark.parametrize("index_text_bytes", [10**6, 4000])
def test_find_contamination_matches_brute_force(spark, index_text_bytes):
    docs = documents(spark, make_contaminated_rows())
    items = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    conn = duckdb.connect()
    conn.register("documents", docs.select("doc_id", "text").toArrow())
    conn.register("benchmark", items.toArrow())
    matches = find_contamination(docs, items, index_text_bytes=index_text_bytes)
    assert_same_rows(matches, conn.sql(BENCHMARK_CONTAMINATION).to_arrow_table())
    assert_same_rows(
        matches,
        reference_contamination(
            make_contaminated_rows(), BENCHMARK_ITEMS + EDGE_CASE_ITEMS
        ),
    )
    expected = [
        (0, 3, 1.0),
        (0, None, 1.0),
        (1, 5, 1.0),
        (3, 4, 0.8),
        (4, 7, 130 / 146),
    ]
    assert count_by_columns(
        matches.where("doc_id BETWEEN 0 AND 4"), "doc_id", "item_id", "containment"
    ) == Counter(expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (9006, BENCHMARK_ITEMS[5][1]), (None, BENCHMARK_ITEMS[6][1])],
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert clean_docs.dtypes == docs.dtypes and count_by_columns(
        clean_docs, "doc_id", "text", "lang", "source"
    ) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
