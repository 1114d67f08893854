"""Language-agnostic text statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.words import (
    RaggedArray,
    hash_byte_runs,
    is_space,
    opens_run,
    hash_shingles,
    to_space_terminated_bytes,
)

# ASCII character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "vowels": "aeiouAEIOU",
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_ends": "\n",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
FEATURES = ("log_words", "words_per_byte", *CHARACTER_CLASSES, *WORD_FEATURES)

# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_SMOOTHING_BYTES = 24
_SMOOTHING_WORDS = 4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text, computed over the full text."""
    text_bytes = to_space_terminated_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes.row(index), minlength=256)
            for index in range(text_bytes.n_rows)
        ]
    )
    char_counts = [
        histograms[:, list(chars.encode())].sum(axis=1)
        for chars in CHARACTER_CLASSES.values()
    ]

    lowercased = to_space_terminated_bytes(pc.ascii_lower(texts))
    in_word = ~is_space(lowercased.values)
    words = hash_byte_runs(lowercased, in_word)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    is_letter = (lowercased.values - np.uint8(ord("a")) < 26) | (
        lowercased.values >= 0x80
    )
    word_counts = [
        words.sums(ends - starts <= 3),
        words.sums(ends - starts >= 20),
        words.sums(~np.logical_or.reduceat(is_letter, starts)),
        words.sums(~opens_run(words.values) & (words.places() > 0)),
        _count_duplicates(words),
        _count_duplicates(hash_shingles(words, 3)),
    ]
    byte_ratios = (
        np.column_stack([words.lengths, *char_counts])
        / (text_bytes.lengths + _SMOOTHING_BYTES)[:, None]
    )
    word_ratios = (
        np.column_stack(word_counts) / (words.lengths + _SMOOTHING_WORDS)[:, None]
    )
    return np.column_stack([np.log1p(words.lengths), byte_ratios, word_ratios])


def _count_duplicates(rows: RaggedArray) -> np.ndarray:
    return rows.lengths - rows.distinct().lengths
