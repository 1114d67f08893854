"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes and a block index.

The top four bits of each 64-bit word are a selector that gives the number of codes packed into the
other 60 bits. An id's code is the id plus one. A rare large id would force its neighbours into wide
slots, so it is encoded as 0 and stored in a separate *escape* list. Every block of ``BLOCK_IDS`` ids
starts a new word, and the block offsets allow any range to be decoded independently.
"""

from typing import NamedTuple, Self

import numpy as np

BLOCK_IDS = 1024
CODE_BITS = 15

# Number of codes per word and their bit width, indexed by selector.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_PAYLOAD_BITS = 60


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each position in each block, return the selector that packs the most codes starting there."""
    selectors = np.full(codes.shape, len(SLOTS) - 1, np.uint8)
    window_max = codes
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-extra_slots], window_max[:, extra_slots:]
        )
        selectors[:, : window_max.shape[1]] -= window_max < (1 << WIDTHS[selector])
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word. Vectorized across blocks, one word per iteration."""
    slots = np.array(SLOTS)
    flat_selectors = selectors.ravel()
    is_start = np.zeros(len(flat_selectors), bool)
    cursors = np.arange(0, len(flat_selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors += slots[flat_selectors[cursors]]
        cursors = cursors[cursors % BLOCK_IDS > 0]
    return np.flatnonzero(is_start)


class PackedIds(NamedTuple):
    """Simple-8b encoded ids. Each offset array has one entry per block plus a final end offset."""

    n_ids: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray, code_bits: int = CODE_BITS) -> Self:
        """Pack unsigned integers, escaping any whose code needs more than ``code_bits`` bits (at most 60)."""
        if not 1 <= code_bits <= _PAYLOAD_BITS:
            raise ValueError(f"code_bits must be between 1 and {_PAYLOAD_BITS}")
        max_code = (1 << code_bits) - 1
        block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
        escape_idx = np.flatnonzero(ids >= max_code)
        codes = np.ones(block_starts[-1], np.min_scalar_type(max_code))
        codes[: len(ids)] += ids.astype(codes.dtype)
        codes[escape_idx] = 0

        best_selectors = _choose_selectors(codes.reshape(-1, BLOCK_IDS))
        starts = _find_word_starts(best_selectors)
        selectors = best_selectors.ravel()[starts]
        words = np.empty(len(starts), np.uint64)
        for selector in np.flatnonzero(np.bincount(selectors)).tolist():
            word_idx = np.flatnonzero(selectors == selector)
            code_starts = starts[word_idx]
            packed = np.full(len(word_idx), selector << _PAYLOAD_BITS, np.uint64)
            for slot in range(SLOTS[selector]):
                packed |= codes[slot:][code_starts].astype(np.uint64) << (
                    slot * WIDTHS[selector]
                )
            words[word_idx] = packed
        escapes = ids[escape_idx].astype(np.min_scalar_type(ids.max(initial=0)))
        return cls(
            len(ids),
            starts.searchsorted(block_starts),
            escape_idx.searchsorted(block_starts),
            words,
            escapes,
        )

    def decode(
        self, start: int = 0, stop: int | None = None, dtype: np.dtype = np.uint32
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        first_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        words = self.words[
            self.word_offsets[first_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        counts = np.array(SLOTS)[selectors]
        starts = np.cumsum(counts) - counts
        codes = np.empty((end_block - first_block) * BLOCK_IDS, dtype)
        for selector in np.flatnonzero(np.bincount(selectors)).tolist():
            word_idx = np.flatnonzero(selectors == selector)
            code_starts = starts[word_idx]
            packed = words[word_idx]
            width = WIDTHS[selector]
            for slot in range(SLOTS[selector]):
                codes[slot:][code_starts] = (packed >> (slot * width)) & (
                    (1 << width) - 1
                )
        escape_idx = np.flatnonzero(codes == 0)
        codes -= 1
        codes[escape_idx] = self.escapes[
            self.escape_offsets[first_block] : self.escape_offsets[end_block]
        ]
        return codes[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]
