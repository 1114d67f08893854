import itertools
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import language
from cohortlab.llm.language import SWITCH_PENALTY, LanguageIdentifier, viterbi
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    count_by_columns,
)
from tests.support import collect_tuples


def make_corpus(seeds: range, n_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed, lang in zip(seeds, itertools.cycle(SYLLABLES))
    ]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.train(
        documents(spark, make_corpus(range(60), 50) + EDGE_CASE_ROWS)
    )


def test_viterbi_matches_exhaustive_search():
    offsets = np.array([0, 3, 3, 9, 10, 15])
    scores = np.random.default_rng(0).normal(size=(15, 3))
    labels = viterbi(scores, offsets, switch_penalty=0.8)
    for start, stop in itertools.pairwise(offsets):
        path_scores = {
            path: scores[range(start, stop), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in itertools.product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_identifies_short_held_out_texts(spark, identifier):
    held_out = make_corpus(range(100, 250), 3)
    predictions_df = identifier.identify(
        documents(spark, [row[:2] for row in held_out])
    )
    assert count_by_columns(predictions_df, "doc_id", "lang") == Counter(
        (doc_id, lang) for doc_id, _, lang in held_out
    )


def test_spans_split_on_language_switches_but_ignore_single_loanword(spark, identifier):
    parts = [
        generate_text(1, 12, "bb"),
        f"{generate_text(2, 25)} ungver {generate_text(3, 25)}".upper(),
        generate_text(4, 1, "cc"),
    ]
    text = "😀 " + ", 42. ".join(parts) + "!"
    prediction = identifier.identify(documents(spark, [(1, text)])).first()
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip(parts, ["bb", "aa", "cc"]))
    assert prediction.lang == "aa"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, text))
    )


def test_falls_back_to_script_for_unseen_ngrams(spark, identifier):
    predictions = identifier.identify(
        documents(spark, [(1, "щ"), (2, "漢字かな")])
    ).collect()
    assert (
        predictions[0].lang == "cc"
        and predictions[1].lang in SYLLABLES
        and predictions[1].score < 0.9
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (1, "́")]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    assert [row.lang == "und" for row in predictions] == [
        not any(map(str.isalpha, row[1] or "")) for row in rows
    ]
    assert all(
        0 < row.score <= 1 if row.lang != "und" else row.score == 0
        for row in predictions
    )


def test_handles_empty_input(spark, identifier):
    assert identifier.identify(documents(spark, [])).isEmpty()
    assert (
        LanguageIdentifier.train(documents(spark, []))
        .identify(documents(spark, [(1, "ka")]))
        .first()
        .lang
        == "und"
    )


def reference_language_spans(training_rows: list[tuple], text: str) -> list[tuple]:
    """Return the language spans of a Latin-script text, using string n-gram counts and exhaustive search."""

    def extract_ngrams(word: str) -> list[tuple]:
        return [
            (size, f"{word} "[max(end - size, 0) : end])
            for end in range(1, len(word) + 2)
            for size in range(1, 5)
        ]

    counts = {lang: Counter() for lang in sorted({row[2] for row in training_rows})}
    for _, example, lang in training_rows:
        counts[lang].update(
            ngram for word in example.split() for ngram in extract_ngrams(word)
        )

    def score_word(word: str, lang: str) -> float:
        frequencies = [
            {
                name: lang_counts[ngram] / lang_counts.total()
                for name, lang_counts in counts.items()
            }
            for ngram in extract_ngrams(word)
        ]
        pooled = [
            0.98 * sum(by_lang.values()) / len(counts) + 0.02 / 2**17
            for by_lang in frequencies
        ]
        return (
            sum(
                math.log(0.98 * by_lang[lang] + 0.02 * mean)
                for by_lang, mean in zip(frequencies, pooled)
            )
            / 4
        )

    words = list(re.finditer(r"\w+", text))
    scores = [{lang: score_word(word[0], lang) for lang in counts} for word in words]

    def score_path(labels: tuple) -> float:
        emission_score = sum(
            max(by_lang[lang] - max(by_lang.values()), -8)
            for by_lang, lang in zip(scores, labels)
        )
        return emission_score - SWITCH_PENALTY * sum(
            a != b for a, b in itertools.pairwise(labels)
        )

    best_path = max(itertools.product(counts, repeat=len(words)), key=score_path)
    runs = (
        list(run)
        for _, run in itertools.groupby(zip(best_path, words), lambda pair: pair[0])
    )
    return [(run[0][1].start(), run[-1][1].end(), run[0][0]) for run in runs]


@pytest.mark.parametrize("languages_per_group", [128, 1])
def test_spans_match_reference_and_ties_break_alphabetically(
    spark, monkeypatch, languages_per_group
):
    monkeypatch.setattr(language, "LANGUAGES_PER_GROUP", languages_per_group)
    lang_by_label = {"aa": "aa", "bb": "bb", "bb again": "bb"}
    training_rows = [
        (seed, generate_text(seed, 200, lang), label)
        for label, lang in lang_by_label.items()
        for seed in range(5)
    ]
    texts = [
        f"{generate_text(i, i % 5 + 1)} {generate_text(i, i % 3 + 1, 'bb')} {generate_text(-i, i % 2)}"
        for i in range(30)
    ]
    predictions_df = LanguageIdentifier.train(documents(spark, training_rows)).identify(
        documents(spark, list(enumerate(texts)))
    )
    expected = [reference_language_spans(training_rows, text) for text in texts]
    assert {len(spans) for spans in expected} == {1, 2}
    assert sorted(collect_tuples(predictions_df.select("doc_id", "spans"))) == list(
        enumerate(expected)
    )


def test_scales_to_600_languages(spark):
    def generate_language_sample(lang: int, seed: int, n_words: int) -> str:
        syllables = [
            "".join(random.Random(8 * lang + i).sample(string.ascii_lowercase, 3))
            for i in range(8)
        ]
        return " ".join(
            "".join(random.Random(seed + i).choices(syllables, k=2))
            for i in range(n_words)
        )

    identifier = LanguageIdentifier.train(
        documents(
            spark,
            [(i, generate_language_sample(i, 0, 60), f"l{i}") for i in range(600)],
        )
    )
    rows = [
        (
            i,
            f"{generate_language_sample(i, 100, 12)} {generate_language_sample(599 - i, 200, 5)}",
        )
        for i in range(0, 600, 7)
    ] + EDGE_CASE_ROWS[:4]
    predictions = {
        row.doc_id: row for row in identifier.identify(documents(spark, rows)).collect()
    }
    assert all(
        predictions[doc_id][1:] == ("und", 0, []) for doc_id, *_ in EDGE_CASE_ROWS[:4]
    )
    for i in range(0, 600, 7):
        assert predictions[i].lang == f"l{i}" and 0.5 < predictions[i].score <= 1
        assert [span.lang for span in predictions[i].spans] == [f"l{i}", f"l{599 - i}"]
