"""Language identification for texts that may switch between languages.

A word is a run of letters of one script. Its script narrows the candidates to the languages that
are written in it, its character n-grams give it a score for each of them, and the Viterbi algorithm
finds the labelling of all words with the best total score less a penalty for every switch.

The model is a table with a row per language. Languages compete in groups, one pass over the texts
for each: those that win any word of a text stay its *rivals*, and meet the next group with their scores.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    struct,
    when,
)

from cohortlab.functions.arrays import flatten_lists, get_parent_indices
from cohortlab.llm.documents import select_id_and_text, text_or_empty
from cohortlab.llm.words import (
    GOLDEN_RATIO_64,
    RaggedArray,
    opens_run,
    to_space_terminated_bytes,
    split_text_batches,
)
from cohortlab.operators.ordering import range_bucket, with_row_numbers
from cohortlab.workspace import ScratchSpace, materialize_table

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# So many languages, of half a megabyte each, are broadcast and scored together.
LANGUAGES_PER_GROUP = 128

# The Unicode blocks of the common scripts, first and last code point. Other letters form one more script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MARK = 0x80
_LONGEST_NGRAM = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_BATCH_BYTES = 2 << 20
_SCORES_PER_BATCH = 16 << 20
# A language is written in a script that has this share of its letters.
_MIN_SCRIPT_SHARE = 0.02
# The weight of all languages' pooled n-grams in each language's own.
_SMOOTHING = 0.02
# No single word, such as a name, speaks more strongly against a language of its script.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED = -1e4
_N_FEATURES = _N_BUCKETS + _N_SCRIPTS + 1
_UNDECIDED = "doc_id long, text string, rivals array<string>, rival_scores binary"
_LABELLED = "doc_id long, lang string, score double, spans array<struct<start long, end long, lang string>>"


def _build_script_table() -> np.ndarray:
    """For every code point, the number of its script from 1, plus ``_MARK`` for a mark, or 0 outside words."""
    scripts = np.full(sys.maxunicode + 1, _N_SCRIPTS - 1, np.uint8)
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = number
    categories = "".join(map(unicodedata.category, map(chr, range(len(scripts)))))
    kinds = np.frombuffer(categories.encode(), "S1")[::2]
    return np.select(
        [kinds == b"L", kinds == b"M"], [scripts, scripts | _MARK], np.uint8(0)
    )


class _WordBatch(NamedTuple):
    """The words of a batch of texts. ``spelling`` has a row per word: its characters, then any gap as one 0."""

    starts: RaggedArray
    ends: np.ndarray
    scripts: np.ndarray
    n_letters: np.ndarray
    spelling: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, script_table: np.ndarray) -> Self:
        lowered = pc.utf8_lower(texts)
        points = np.frombuffer(
            to_space_terminated_bytes(lowered)
            .values.tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        text_bounds = RaggedArray.of_lengths(
            points, pc.utf8_length(lowered).to_numpy() + 1
        ).bounds
        classes = script_table[points]
        scripts = classes & (_MARK - 1)
        opens = opens_run(scripts)
        edges = np.flatnonzero(opens)
        is_word = scripts[edges[:-1]] > 0
        starts = edges[:-1][is_word]
        ends = edges[1:][is_word]
        inside = scripts > 0
        spelled = inside.copy()
        spelled[ends] = True
        spelling = RaggedArray.of_lengths(
            (points * inside)[spelled], ends - starts + ~inside[ends]
        )
        marks = np.bincount(
            np.searchsorted(ends, np.flatnonzero(classes >= _MARK), "right"),
            minlength=len(ends),
        )
        bounds = np.searchsorted(starts, text_bounds)
        origin = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            RaggedArray(starts - origin, bounds),
            ends - origin,
            scripts[starts],
            ends - starts - marks,
            spelling,
        )

    def ngram_buckets(self) -> Iterator[np.ndarray]:
        """For each length, the hashed n-gram that ends at every character and stays within its word."""
        characters = self.spelling.values
        history = np.zeros(len(characters), np.uint32)
        for length in range(1, _LONGEST_NGRAM + 1):
            hashes = (history + characters + np.uint32(length << 24)) * np.uint32(
                GOLDEN_RATIO_64 >> 32
            )
            yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
            history[1:] = hashes[:-1] ^ (hashes[:-1] >> 15)
            history[self.spelling.bounds[:-1]] = 0


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """The best label of every word, given a row of ``scores`` per word and the ``bounds`` of the texts.

    The words are laid out by position, longest text first, so that one step serves all texts.
    """
    texts = RaggedArray(scores, bounds)
    places = texts.places()
    widths = np.bincount(places)
    offsets = np.cumsum(widths) - widths
    rank = np.argsort(np.argsort(-texts.lengths, kind="stable"))
    slots = offsets[places] + rank[texts.owners()]
    best = np.empty(scores.shape, scores.dtype)
    best[slots] = scores
    steps = list(
        zip(
            offsets[:-1].tolist(),
            offsets[1:].tolist(),
            widths[1:].tolist(),
            strict=True,
        )
    )
    for before, here, width in steps:
        earlier = best[before : before + width]
        earlier -= earlier.max(axis=1, keepdims=True)
        best[here : here + width] += np.maximum(earlier, -switch_penalty)

    labels = best.argmax(axis=1)
    stays = (best >= -switch_penalty).ravel()
    row_starts = np.arange(len(best)) * best.shape[1]
    for before, here, width in reversed(steps):
        following = labels[here : here + width]
        stayed = stays[row_starts[before : before + width] + following]
        np.copyto(labels[before : before + width], following, where=stayed)
    return labels[slots]


def _count_features(examples: DataFrame, script_table: np.ndarray) -> DataFrame:
    """Per language, the count of each n-gram bucket, then of the letters in each script, then of the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = np.zeros(_N_FEATURES, np.int64)
                for part in split_text_batches(
                    [batch.filter(pc.equal(batch["lang"], language))], _BATCH_BYTES
                ):
                    words = _WordBatch.of(part["text"], script_table)
                    for buckets in words.ngram_buckets():
                        counts += np.bincount(buckets, minlength=len(counts))
                    np.add.at(counts[_N_BUCKETS:], words.scripts, words.n_letters)
                    counts[-1] += part.num_rows
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(seen)),
                        "feature": seen,
                        "n": counts[seen],
                    }
                )

    partial = examples.mapInArrow(count, "lang string, feature long, n long")
    return partial.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class _LanguageGroup(NamedTuple):
    """Some languages in the order of their names, with the log frequency of every n-gram bucket in each."""

    names: list[str]
    log_priors: np.ndarray
    log_frequencies: np.ndarray
    candidates_by_script: np.ndarray

    def word_scores(self, words: _WordBatch) -> np.ndarray:
        """Each word's log-likelihood in each language, or minus infinity where its script excludes that."""
        candidates = self.candidates_by_script[words.scripts]
        buckets = list(words.ngram_buckets())
        scores = np.zeros(candidates.shape, np.float32)
        for language in np.flatnonzero(candidates.any(axis=0)):
            per_character = sum(
                self.log_frequencies[language].take(of_length) for of_length in buckets
            )
            scores[:, language] = (
                np.add.reduceat(per_character, words.spelling.bounds[:-1])
                / _LONGEST_NGRAM
            )
        return np.where(candidates, scores, -np.inf)


class _CandidateLabelling:
    """A batch of texts labelled with the best of their rivals and of one group.

    Each text has its own columns: first its rivals, padded to the most in the batch, then the group.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        group: _LanguageGroup,
        script_table: np.ndarray,
        switch_penalty: float,
    ):
        self.batch = batch
        self.words = _WordBatch.of(batch["text"], script_table)
        texts = self.words.starts
        n_rivals = pc.list_value_length(batch["rivals"]).to_numpy()
        padding = ((0, 0), (n_rivals.max(), 0))

        def for_every_text(values: np.ndarray, filler) -> np.ndarray:
            return np.pad(
                np.tile(values, (texts.n_rows, 1)), padding, constant_values=filler
            )

        self.names = for_every_text(np.array(group.names, object), UNDETERMINED)
        self.priors = for_every_text(group.log_priors.astype(np.float32), 0)
        self.likelihoods = np.pad(
            group.word_scores(self.words), padding, constant_values=-np.inf
        )
        for row in np.flatnonzero(n_rivals):
            own = slice(*texts.bounds[row : row + 2])
            rivals = slice(n_rivals[row])
            carried = np.frombuffer(
                batch["rival_scores"][row].as_buffer(), np.float32
            ).reshape(-1, n_rivals[row])
            self.names[row, rivals] = batch["rivals"][row].as_py()
            self.priors[row, rivals], self.likelihoods[own, rivals] = (
                carried[0],
                carried[1:],
            )

        best = self.likelihoods.max(
            axis=1, keepdims=True, initial=np.finfo(np.float32).min
        )
        relative = np.maximum(self.likelihoods - best, -_MAX_WORD_EVIDENCE)
        self.scores = np.where(
            np.isfinite(self.likelihoods), relative, np.float32(_EXCLUDED)
        )
        self.scores[texts.places() == 0] += self.priors[texts.lengths > 0]
        self.labels = viterbi(self.scores, texts.bounds, switch_penalty)
        self.cells = texts.owners() * self.names.shape[1] + self.labels

    def undecided(self) -> pa.RecordBatch:
        """The texts with the languages that won any of their words, and those languages' priors and word scores."""
        won = (
            np.bincount(self.cells, minlength=self.names.size).reshape(self.names.shape)
            > 0
        )
        by_text = np.split(self.likelihoods, self.words.starts.bounds[1:-1])
        scores = [
            np.vstack([prior, own])[:, kept].tobytes()
            for prior, own, kept in zip(self.priors, by_text, won)
        ]
        rivals = pa.array(
            [list(names[kept]) for names, kept in zip(self.names, won)],
            pa.list_(pa.string()),
        )
        texts = self.batch.select(["doc_id", "text"])
        return texts.append_column("rivals", rivals).append_column(
            "rival_scores", pa.array(scores)
        )

    def labelled(self) -> pa.RecordBatch:
        words = self.words
        texts = self.words.starts
        rows = np.arange(self.batch.num_rows)
        letters = np.bincount(self.cells, words.n_letters, self.names.size).reshape(
            self.names.shape
        )
        winners = letters.argmax(axis=1)
        n_letters = letters.sum(axis=1)

        won = self.labels == winners[texts.owners()]
        evidence = np.column_stack(
            [texts.sums(of_language * won) for of_language in self.scores.T]
        )
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        certainty = odds[rows, winners] / odds.sum(axis=1)

        opens = opens_run(self.cells)
        first = np.flatnonzero(opens)
        last = np.flatnonzero(np.roll(opens, -1))
        fields = [
            texts.values[first],
            words.ends[last],
            pa.array(self.names.ravel()[self.cells[first]], pa.string()),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.record_batch(
            {
                "doc_id": self.batch["doc_id"],
                "lang": pa.array(
                    np.where(n_letters > 0, self.names[rows, winners], UNDETERMINED),
                    pa.string(),
                ),
                "score": certainty * letters.max(axis=1) / n_letters.clip(1),
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(first, texts.bounds), spans
                ),
            }
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """``table`` has each ``lang`` with its ``number`` by name, and its ``features`` with their ``shares``.

    An n-gram bucket has its share of the language's n-grams, a script that of its letters, and the last
    feature holds the number of texts. The table may be written and read like any other.
    """

    table: DataFrame

    @classmethod
    def train(cls, docs: DataFrame) -> Self:
        """Learn any number of languages from every whole ``text`` whose ``lang`` is not null.

        A repeated row counts each time. Without any labelled row, the only language is ``und``.
        """
        examples = docs.select(col("lang").cast("string"), text_or_empty()).dropna(
            subset="lang"
        )
        feature, n = col("feature"), col("n")

        def share_among(first: int, end: int) -> Column:
            return n / F.sum(when(feature.between(first, end - 1), n)).over(
                Window.partitionBy("lang")
            )

        share = when(feature < _N_BUCKETS, share_among(0, _N_BUCKETS))
        share = share.when(
            feature < _N_FEATURES - 1, share_among(_N_BUCKETS, _N_FEATURES - 1)
        ).otherwise(n)
        entries = collect_list(struct(feature, "share"))
        per_language = (
            _count_features(examples, _build_script_table())
            .withColumn("share", share)
            .groupBy("lang")
        )
        with ScratchSpace() as scratch:
            table = scratch.table(
                per_language.agg(
                    entries.feature.alias("features"), entries.share.alias("shares")
                )
            )
            numbered = with_row_numbers(
                table.select("lang"), [], ["lang"], range_bucket(table, ["lang"])
            )
            return cls(
                materialize_table(
                    table.join(
                        numbered.select("lang", col("row_no").alias("number")), "lang"
                    )
                )
            )

    def _groups(self) -> Iterator[tuple[_LanguageGroup, bool]]:
        """Each group, and whether it is the last. What all languages have in common has a fixed size."""
        n_languages = self.table.count()
        totals = np.zeros(_N_FEATURES)
        largest = np.zeros(_N_FEATURES)
        entries = self.table.select(inline(arrays_zip("features", "shares"))).groupBy(
            "features"
        )
        features, *found = (
            entries.agg(F.sum("shares"), F.max("shares")).toArrow().columns
        )
        totals[features], largest[features] = found
        pooled = (1 - _SMOOTHING) * totals[:_N_BUCKETS] / max(
            n_languages, 1
        ) + _SMOOTHING / _N_BUCKETS
        unwritten = largest[_N_BUCKETS:-1] <= _MIN_SCRIPT_SHARE

        for first in range(0, max(n_languages, 1), LANGUAGES_PER_GROUP):
            rows = self.table.where(
                col("number").between(first + 1, first + LANGUAGES_PER_GROUP)
            )
            rows = rows.toArrow().sort_by("number")
            features = rows["features"].combine_chunks()
            values = rows["shares"].combine_chunks()
            shares = np.zeros((max(rows.num_rows, 1), _N_FEATURES))
            shares[get_parent_indices(features), flatten_lists(features)] = (
                flatten_lists(values)
            )
            ngrams, letters, texts = np.split(shares, [_N_BUCKETS, -1], axis=1)
            log_frequencies = np.array(
                [
                    np.log((1 - _SMOOTHING) * own + _SMOOTHING * pooled)
                    for own in ngrams
                ],
                "f4",
            )
            candidates = ((letters > _MIN_SCRIPT_SHARE) | unwritten).T
            names = rows["lang"].to_pylist() or [UNDETERMINED]
            group = _LanguageGroup(
                names, np.log(texts.ravel().clip(1)), log_frequencies, candidates
            )
            yield group, first + LANGUAGES_PER_GROUP >= n_languages

    def identify(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """For every row of ``docs``, from its whole ``text`` alone: ``doc_id``, ``lang``, ``score`` and ``spans``.

        ``spans`` are the stretches in one language, in code points with the end excluded. ``lang`` is
        the language of most letters, the first by name in a tie. ``score``, from 0 to 1, is its share
        of the letters times its posterior probability there. A script that no language was seen in
        excludes none. A null text, or one without a letter, is ``und`` with the score 0. Repeated
        rows and null ids are labelled like any other row, and an empty table gives no rows.
        """
        context = docs.sparkSession.sparkContext
        script_table = _build_script_table()

        def contested(
            texts: DataFrame, group: _LanguageGroup, is_last: bool
        ) -> DataFrame:
            shared = context.broadcast((tuple(group), script_table))
            batch_bytes = min(_BATCH_BYTES, _SCORES_PER_BATCH // len(group.names))

            def contest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in split_text_batches(batches, batch_bytes):
                    result = _CandidateLabelling(
                        batch,
                        _LanguageGroup(*shared.value[0]),
                        shared.value[1],
                        switch_penalty,
                    )
                    yield result.labelled() if is_last else result.undecided()

            return texts.mapInArrow(contest, _LABELLED if is_last else _UNDECIDED)

        texts = select_id_and_text(docs).withColumn(
            "rivals", array().cast("array<string>")
        )
        with ScratchSpace() as scratch:
            for number, (group, is_last) in enumerate(self._groups()):
                result = contested(texts, group, is_last)
                if not is_last:
                    texts = (
                        scratch.replace(texts, result)
                        if number
                        else scratch.table(result)
                    )
            return materialize_table(result) if number else result
