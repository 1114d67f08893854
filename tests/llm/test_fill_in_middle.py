import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit, unhex

from cohortlab.llm.fill_in_middle import FillInMiddle, Sentinels
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}
# Synthetic texts, including some with full or partial sentinel tokens.
TEXTS = [
    "\n",
    "\n\n",
    "a\n",
    "\nb",
    "a\r\nb c\n😀\né",
    "<P>",
    "a\n<M>\n",
    "<S\n>",
    "a<\nS>\n<M\n<",
    "ÿ\nÿ",
]
TEXTS += [generate_text(seed, 30, "cc").replace(" д", "\n") for seed in range(20)]
ROWS = (
    [(doc_id, TEXTS[doc_id % len(TEXTS)]) for doc_id in range(-30, 210)]
    + EDGE_CASE_ROWS[:-1]
    + [(1, "ka\n" * 200_000)]
)


def reference_fim_example(
    doc_id: int | None, text: str | None, settings: FillInMiddle
) -> tuple:
    text, sentinels = text or "", settings.sentinels
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or random_values[2] % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form, context = (
        ("spm", context[::-1])
        if random_values[3] % 100 < settings.spm_percent
        else ("psm", context)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, sentinels.middle, middle]),
    )


@pytest.mark.parametrize(
    "settings",
    [
        FillInMiddle(seed=7, percent=100),
        FillInMiddle(unit="word", percent=70, spm_percent=20),
        FillInMiddle(
            unit="character", sentinels=Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
        ),
    ],
    ids=UNIT_PATTERNS,
)
def test_transform_matches_reference_and_round_trips(spark, settings):
    examples_df = settings.transform(documents(spark, ROWS))
    expected = [reference_fim_example(*row[:2], settings) for row in ROWS]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(examples_df, expected)
    restored_df = examples_df.select(
        "doc_id", settings.restored(col("text"), col("form")).alias("text")
    )
    assert_same_rows(restored_df, [(row[0], row[1] or "") for row in ROWS])


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert_same_rows(
        FillInMiddle().transform(docs_df),
        [reference_fim_example(0, "a�b", FillInMiddle())],
    )


def test_handles_empty_input_and_does_not_shuffle(spark):
    examples_df = FillInMiddle().transform(documents(spark, []))
    assert (
        examples_df.isEmpty()
        and "Exchange"
        not in examples_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "page"},
        {"percent": 101},
        {"sentinels": Sentinels("<P>", "<P>")},
        {"sentinels": Sentinels("#p#")},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        FillInMiddle(**settings)
