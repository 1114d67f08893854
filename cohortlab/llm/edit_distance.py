"""Exact, vectorized edit distance threshold checks for batches of string pairs.

Character counts give a lower bound, and a greedy alignment of long strings gives an upper bound. The
remaining pairs use banded dynamic programming (Ukkonen, 1985), which computes only the diagonals of the
distance matrix reachable within the edit limit. The limit starts small and grows each round. Distances
never decrease along a diagonal, so most pairs terminate long before their last row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cohortlab.llm.words import RaggedArray, to_code_points, split_text_batches

_FIRST_LIMIT, _LIMIT_GROWTH = 24, 64
_ROWS_PER_STEP = 48
_CELLS_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 12
_LONG, _MARK = 512, 16
# When most pairs are dissimilar, the banded check exits early, so greedy alignment only pays off for very long strings.
_VERY_LONG = 4096
_KINDS = 128


def _encode_characters(points: np.ndarray, padding: int) -> np.ndarray:
    """Map code points to dense codes starting at 1, in the smallest dtype that fits, and zero-pad both ends."""
    is_used = np.zeros(int(points.max(initial=0)) + 1, bool)
    is_used[points] = True
    codes = np.cumsum(is_used)
    return np.pad(codes.astype(np.min_scalar_type(codes[-1])).take(points), padding)


def _columns(
    points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return ``count`` characters from offset ``first``, one column per string.

    Out-of-range positions are zeroed. Padding both strings identically does not increase their distance.
    """
    columns = sliding_window_view(points, count)[starts + first].T.copy()
    positions = np.arange(count, dtype="i4")[:, None]
    columns *= (positions >= (-first).astype("i4")) & (
        positions < (lengths - first).astype("i4")
    )
    return columns


def _check_banded_distance(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's edit distance is within its limit, using banded dynamic programming.

    In ``starts`` and ``lengths``, row 0 describes the shorter string of each pair and row 1 the longer.
    Odd and even diagonals are updated alternately, since each needs only the other's latest distances.
    Distances above the largest limit are clamped, so the costs for most lines of text fit in a byte.
    """
    length_diffs = lengths[1] - lengths[0]
    band_offsets = (limits - length_diffs + 3) // 4
    half_width = int((band_offsets + (limits + length_diffs) // 4).max()) + 1
    costs = np.abs(
        np.arange(2 * half_width, dtype="i4")[:, None] - 2 * band_offsets.astype("i4")
    )
    max_cost = int(limits.max()) + 1
    cost_dtype = np.min_scalar_type(max_cost + _ROWS_PER_STEP + 1)
    within_limit = np.zeros(len(limits), bool)
    pairs = np.arange(len(limits))
    row = 0
    while len(pairs):
        costs = np.minimum(costs, max_cost).astype(cost_dtype, copy=False)
        window_size = half_width + _ROWS_PER_STEP
        even = costs[0::2].copy()
        odd = costs[1::2].copy()
        shorter = _columns(
            points,
            starts[0, pairs],
            lengths[0, pairs],
            row - half_width + band_offsets[pairs],
            window_size,
        )[::-1].copy()
        longer = _columns(
            points,
            starts[1, pairs],
            lengths[1, pairs],
            row - band_offsets[pairs],
            window_size,
        )
        for step in range(_ROWS_PER_STEP):
            chars = longer[step : step + half_width]
            offset = _ROWS_PER_STEP - step
            _update_diagonal_costs(
                odd,
                shorter[offset : offset + half_width] != chars,
                even + 1,
                slice(None, -1),
                slice(1, None),
            )
            _update_diagonal_costs(
                even,
                shorter[offset - 1 : offset - 1 + half_width] != chars,
                odd + 1,
                slice(1, None),
                slice(None, -1),
            )
        costs[0::2], costs[1::2], row = even, odd, row + _ROWS_PER_STEP

        lower_bounds = costs[
            (length_diffs + 2 * band_offsets)[pairs], np.arange(len(pairs))
        ]
        remaining_rows = (lengths[0] + (length_diffs + 1) // 2 - row)[pairs].clip(0)
        within_limit[pairs] = lower_bounds + remaining_rows <= limits[pairs]
        is_undecided = ~within_limit[pairs] & (lower_bounds <= limits[pairs])
        pairs = pairs[is_undecided]
        costs = costs.compress(is_undecided, axis=1)
    return within_limit


def _update_diagonal_costs(
    costs: np.ndarray,
    mismatches: np.ndarray,
    indel_costs: np.ndarray,
    target: slice,
    neighbours: slice,
) -> None:
    costs += mismatches.view(np.uint8)
    np.minimum(costs, indel_costs, out=costs)
    np.minimum(costs[target], indel_costs[neighbours], out=costs[target])


def _distance_lower_bound(texts: RaggedArray, rows: np.ndarray) -> np.ndarray:
    """Return a character-count lower bound on the distance between the two texts in each column of ``rows``."""
    counts = np.bincount(
        texts.owners() * _KINDS + (texts.values & _KINDS - 1),
        minlength=texts.n_rows * _KINDS,
    )
    counts = counts.astype("i4").reshape(-1, _KINDS)
    unmatched = np.abs(np.subtract(*texts.lengths[rows]))
    for start in range(0, rows.shape[1], _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        unmatched[batch] += np.abs(np.subtract(*counts[rows[:, batch]])).sum(
            axis=1, dtype="i4"
        )
    return unmatched // 2


def _common_affix_lengths(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix. ``one`` must be the shorter string."""
    prefix_length = int(np.append(one != other[: len(one)], True).argmax())
    return prefix_length, int(
        np.append(
            one[prefix_length:][::-1] != other[::-1][: len(one) - prefix_length], True
        ).argmax()
    )


def _aligns_greedily(one: str, other: str, max_edits: int) -> bool:
    """Return whether a greedy alignment needs at most ``max_edits`` edits.

    Fixed-length substrings of ``one`` are matched in ``other``, and everything between matches counts as edited.
    """
    one_pos = other_pos = 0
    for start in range(0, len(one) - _MARK, _MARK):
        match_pos = other.find(
            one[start : start + _MARK],
            other_pos,
            other_pos + 2 * (start - one_pos + _MARK),
        )
        if match_pos >= 0:
            max_edits -= max(start - one_pos, match_pos - other_pos)
            one_pos = start + _MARK
            other_pos = match_pos + _MARK
        if start - one_pos > max_edits:
            return False
    return max(len(one) - one_pos, len(other) - other_pos) <= max_edits


def are_within_edit_distance(
    one: pa.Array, other: pa.Array, max_edits: np.ndarray
) -> np.ndarray:
    return _rows_within_edit_distance(
        pa.concat_arrays([one, other]),
        np.arange(2 * len(one)).reshape(2, -1),
        max_edits,
        _LONG,
    )


def _rows_within_edit_distance(
    strings: pa.Array,
    rows: np.ndarray,
    max_edits: np.ndarray,
    greedy_length_threshold: int,
) -> np.ndarray:
    texts = to_code_points(strings)
    rows = np.where(texts.lengths[rows[0]] <= texts.lengths[rows[1]], rows, rows[::-1])
    starts = texts.bounds[rows]
    lengths = texts.lengths[rows]
    within_limit = lengths[1] <= max_edits
    previous_limit = -1
    limit = _FIRST_LIMIT
    padding = int(max_edits[~within_limit].max(initial=0)) + 2 * _ROWS_PER_STEP
    encoded_chars = _encode_characters(texts.values, padding)
    is_candidate = _distance_lower_bound(texts, rows) <= max_edits
    for pair in np.flatnonzero(is_candidate & (lengths[0] > greedy_length_threshold)):
        within_limit[pair] |= _aligns_greedily(
            *(strings[row].as_py() for row in rows[:, pair]), int(max_edits[pair])
        )
        if not within_limit[pair]:
            prefix_length, suffix_length = _common_affix_lengths(
                *map(texts.row, rows[:, pair])
            )
            starts[:, pair] += prefix_length
            lengths[:, pair] -= prefix_length + suffix_length
    while previous_limit < max_edits.max(initial=0):
        limits = np.minimum(max_edits, limit)
        pairs = np.flatnonzero(
            is_candidate
            & ~within_limit
            & (max_edits > previous_limit)
            & (lengths[1] - lengths[0] <= limits)
        )
        pairs = pairs[np.lexsort((-lengths[0, pairs], -limits[pairs]))]
        while len(pairs):
            batch, pairs = np.split(
                pairs, [_CELLS_AT_ONCE // (limits[pairs[0]] + 1) + 1]
            )
            within_limit[batch] = _check_banded_distance(
                encoded_chars,
                padding + starts[:, batch],
                lengths[:, batch],
                limits[batch],
            )
        previous_limit = limit
        limit = limit * _LIMIT_GROWTH
    return within_limit


def max_edit_distance(longer_lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest distance that meets ``min_similarity``, where similarity is ``1 - distance / longer_lengths``."""
    return (longer_lengths * (1 - min_similarity) + 5e-7).astype(np.int64)


def are_similar_rows(
    texts: pa.Array, rows: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return whether the two ``texts`` in each column of ``rows`` are similar. Each text is decoded only once."""
    is_used = np.bincount(rows.ravel(), minlength=len(texts)) > 0
    texts = texts.filter(is_used)
    rows = (np.cumsum(is_used) - 1)[rows]
    max_edits = max_edit_distance(
        pc.utf8_length(texts).to_numpy()[rows].max(axis=0), min_similarity
    )
    return _rows_within_edit_distance(texts, rows, max_edits, _VERY_LONG)


def similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep rows whose ``text`` and ``other`` have an edit similarity of at least ``min_similarity``, and drop both columns."""
    text_columns = ["text", "other"]

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = [batch[name] for name in text_columns]
            max_edits = max_edit_distance(
                np.maximum(*map(pc.utf8_length, texts)), min_similarity
            )
            yield batch.drop_columns(text_columns).filter(
                are_within_edit_distance(*texts, max_edits)
            )

    # Sort by length, since the longest string in a batch determines its number of iterations.
    return pairs.sortWithinPartitions(octet_length("text")).mapInArrow(
        filter_batches, pairs.drop(*text_columns).schema
    )
