import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlab.llm import katz, ngram_tables, word_ids
from cohortlab.llm.katz import KatzModel, good_turing_discounts
from cohortlab.llm.ngram_tables import SortedNGrams
from cohortlab.llm.packing import pack_columns, unpacked
from tests.llm.made_up import EDGE_CASE_ROWS, documents, words_of
from tests.support import assert_same_rows

START, END = 0, 1


def chatter(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str], order: int, min_count: int):
        self.order, counts = order, Counter()
        for text in texts:
            counts.update(
                ngram[-length:]
                for ngram in self.grams(text)
                for length in range(1, order + 1)
            )
        self.spectrum = Counter((len(ngram), count) for ngram, count in counts.items())
        self.counts = counts
        self.totals = Counter()
        self.kept = defaultdict(dict)
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            if len(ngram) == 1 or count >= min_count:
                self.kept[ngram[:-1]][ngram[-1]] = count * self.discount(
                    len(ngram), count
                )
        self.backoff = functools.cache(self.backoff)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *words_of(text), END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discount(self, length: int, count: int) -> float:
        correction = 6 * self.spectrum[length, 6] / self.spectrum[length, 1]
        good_turing_count = (
            (count + 1)
            * self.spectrum[length, count + 1]
            / self.spectrum[length, count]
        )
        factor = (
            (good_turing_count / count - correction) / (1 - correction)
            if correction < 1
            else 1
        )
        return factor if count <= 5 and 0 < factor < 1 else 1

    def backoff(self, context: tuple) -> float:
        leftover_mass = 1 - sum(self.kept[context].values()) / (
            self.totals[context] + 1
        )
        return leftover_mass / (
            1
            - sum(
                self.probability(context[1:], word)
                for word in self.kept[context]
                if context
            )
        )

    def probability(self, context: tuple, word) -> float:
        if word in self.kept[context]:
            return self.kept[context][word] / (self.totals[context] + 1)
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id: int | None, text: str | None, *_) -> tuple:
        ngrams = self.grams(text)
        unigram_counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        add_one_log_prob = sum(
            math.log10((count + 1) / (self.totals[()] + len(self.kept[()]) + 1))
            for count in unigram_counts
        )
        katz_log_prob = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            doc_id,
            len(ngrams),
            sum(map(bool, unigram_counts)),
            add_one_log_prob,
            katz_log_prob,
        )


TRAINING_ROWS = [(seed, chatter(seed)) for seed in range(400)] + EDGE_CASE_ROWS[:10]
SCORING_ROWS = [(seed, chatter(seed)) for seed in range(380, 450)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def trigrams(spark) -> KatzModel:
    """Train a trigram model with a count cutoff, using many chunks, rare words and shards, in two waves."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_tables, "MAX_WAVES", 2)
        patch.setattr(word_ids, "COMMON_IDS", 20)
        patch.setattr(word_ids, "TEXT_BYTES_PER_CHUNK", 5000)
        return KatzModel.train(
            documents(spark, TRAINING_ROWS), min_count=2, tokens_per_shard=450
        )


def test_discounts_match_hand_computed_values():
    assert good_turing_discounts([0, 120, 40, 20, 12, 10, 5]) == pytest.approx(
        [1, 5 / 9, 2 / 3, 11 / 15, 1, 7 / 15, 1]
    )
    assert good_turing_discounts([0] * 7) == [1] * 7


def test_reloaded_model_matches_reference_when_scoring_in_multiple_waves(
    spark, trigrams, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_tables, "MAX_WAVES", 2)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 1000)
    trigrams.save(str(tmp_path))
    reference = ReferenceKatzModel(
        [row[1] for row in TRAINING_ROWS], order=3, min_count=2
    )
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        documents(spark, SCORING_ROWS)
    )
    assert_same_rows(scores_df, [reference.row(*row) for row in SCORING_ROWS])


def test_splits_frequent_contexts_to_avoid_shard_skew(trigrams):
    shards = trigrams.tables[0].collect()
    counts_by_shard = [SortedNGrams(shard.records).counts for shard in shards]
    assert len(shards) == trigrams.layout.n_shards and sum(
        bool(shard.context) for shard in shards
    ) == len(shards)
    assert max(map(len, counts_by_shard)) < 2 * np.mean(list(map(len, counts_by_shard)))


def test_scores_match_reference_when_shard_count_exceeds_fan_out(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "FAN_OUT", 2)
    model = KatzModel.train(documents(spark, TRAINING_ROWS), tokens_per_shard=1700)
    reference = ReferenceKatzModel(
        [row[1] for row in TRAINING_ROWS], order=3, min_count=1
    )
    assert model.layout.n_shards == 5
    assert_same_rows(
        model.score(documents(spark, SCORING_ROWS[:75])),
        [reference.row(*row) for row in SCORING_ROWS[:75]],
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**63 - 1),
            st.integers(0, 300),
            st.just(0),
            st.floats(allow_nan=False),
        )
    )
)
def test_pack_columns_round_trips(rows):
    columns = [
        np.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate([int, int, int, float])
    ]
    assert list(zip(*unpacked(pack_columns(*columns)))) == rows


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference_without_count_cutoff(spark, order):
    model = KatzModel.train(documents(spark, TRAINING_ROWS), order)
    reference = ReferenceKatzModel(
        [row[1] for row in TRAINING_ROWS], order, min_count=1
    )
    assert_same_rows(
        model.score(documents(spark, SCORING_ROWS[:75])),
        [reference.row(*row) for row in SCORING_ROWS[:75]],
    )


@pytest.mark.parametrize(
    "context",
    [(START, START), ("w1", "w1"), ("w2", "w9"), ("new", "w1"), ("w1", "new")],
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKatzModel(
        [row[1] for row in TRAINING_ROWS], order=3, min_count=2
    )
    assert sum(
        reference.probability(context, word)
        for word in [*reference.kept[()], "unknown"]
    ) == pytest.approx(1, 1e-12)


def test_handles_empty_input(spark, trigrams):
    assert trigrams.score(documents(spark, [])).isEmpty()
    empty_model = KatzModel.train(documents(spark, []))
    assert_same_rows(
        empty_model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
