"""Words and shingles of a batch of texts as flat NumPy arrays, for use inside tasks.

Words and shingles are represented by 64-bit hashes, which are taken to be free of collisions.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
    ) -> Self:
        """A read-only view of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), self.n_rows, [None, offsets, data]
        ).cast(pa.binary())

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(np.zeros(self.n_rows, np.int64), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """The total per row of ``amounts``, of which there is one for each value."""
        filled = np.flatnonzero(self.lengths)
        totals = np.zeros(self.n_rows, np.result_type(amounts.dtype, np.int64))
        totals[filled] = np.add.reduceat(
            amounts, self.bounds[filled], dtype=totals.dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> Self:
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        starts = self.bounds[rows]
        lengths = self.bounds[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def distinct(self) -> Self:
        """Each row as a sorted set."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        first = opens_run(values)
        first[self.bounds[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.bounds).where(first)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of each pair, one after another."""
    numbers = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers


def opens_run(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches whose ``text`` exceeds ``max_bytes`` by one text at most."""
    for batch in batches:
        filled = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        for start, stop in pairwise(
            [*np.flatnonzero(opens_run(filled // max_bytes)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def to_code_points(texts: pa.Array) -> RaggedArray:
    points = RaggedArray.of_binary(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray.of_lengths(
        np.frombuffer(points, "<i4"), pc.utf8_length(texts).to_numpy()
    )


def to_space_terminated_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The UTF-8 bytes of each text and one space, so that no word runs on into the next text."""
    return RaggedArray.of_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_byte_runs(text: RaggedArray, inside: np.ndarray) -> RaggedArray:
    """The hash of every longest run of bytes that are ``inside``. No text may end in such a byte."""
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2].copy(), edges[1::2]
    lengths = ends - starts
    # Element i holds the eight bytes from i on, so most words are read in one step.
    octets = np.ndarray(len(text.values), "<u8", np.pad(text.values, (0, 8)), strides=1)
    hashes = mix64(
        octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    step = concat_ranges(np.ones(len(longer), np.int64), further)
    at = np.repeat(starts[longer], further) + 8 * step
    rest = (
        octets[at]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[longer], further) - at, 8)]
    )
    hashes[longer] += np.add.reduceat(
        mix64(mix64(rest) + step.view(np.uint64)), np.cumsum(further) - further
    )
    return RaggedArray(mix64(hashes), np.searchsorted(starts, text.bounds))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The words between ASCII white space, with A to Z in lower case."""
    text = to_space_terminated_bytes(pc.ascii_lower(texts))
    return hash_byte_runs(text, ~is_space(text.values))


def position_multiplier(place: int) -> np.uint64:
    """The factor of the word ``place`` steps before the last one in the hash of a word sequence."""
    return np.uint64(pow(GOLDEN_RATIO_64, place, 1 << 64))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """The hash of every ``width`` consecutive words, in order. A shorter row is one shingle as a whole."""
    places = words.places()
    hashes = words.values.copy()
    for back in range(1, width):
        earlier = words.values[:-back] * position_multiplier(back)
        earlier[places[back:] < back] = 0
        hashes[back:] += earlier
    complete = places >= width - 1
    complete[words.bounds[1:][words.lengths > 0] - 1] = True
    return RaggedArray(mix64(hashes), words.bounds).where(complete)
