"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once per task."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortlab.llm.words import RaggedArray

MAX_CACHE_SIZE = 1 << 21
_PIECES_PER_CALL = 256


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain = definition["normalizer"] is None and all(
        token["special"] for token in definition["added_tokens"]
    )
    return (
        is_plain
        and definition["model"]["type"] == "BPE"
        and not any(
            definition["model"].get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _find_piece_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return offsets that byte-level BPE never merges across: an ASCII letter followed by an ASCII non-letter."""
    is_letter = (texts.values | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (texts.values[1:] < 0x80)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts exactly as the library does, adding no special tokens and treating any in the input as text.

    For byte-level BPE, texts are split where the tokenizer would split them anyway, and the ids of up to
    ``max_remembered`` pieces are cached. Any other tokenizer receives the unsplit texts.
    """

    def __init__(self, definition: str, max_remembered: int = MAX_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._in_pieces = _is_plain_byte_level_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._max_remembered = max_remembered
        self._known = pa.array([], pa.binary())
        self._known_ids = self._encode_each([])

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        # Encode one text per call so the library stays on the task's own core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
        )

    def _encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Encode many pieces per call, joined only at safe boundaries, then split the ids by byte length."""
        joined = RaggedArray(pieces.values, pieces.bounds[[0, -1]])
        is_split = ~np.isin(pieces.bounds, _find_piece_boundaries(joined))
        is_split[::_PIECES_PER_CALL] = is_split[-1] = True
        data = pieces.values.tobytes()
        ids = self._encode_each(
            [
                data[start:stop].decode()
                for start, stop in pairwise(pieces.bounds[is_split])
            ]
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), pieces.bounds, "right"),
        )

    def _remember(self, unique_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``unique_pieces``, and return the cache index of every piece."""
        if len(self._known) > self._max_remembered:
            # Frequent pieces tend to appear early, so evict the newest entries.
            n_retained = self._max_remembered // 2
            self._known, self._known_ids = self._known[
                :n_retained
            ], self._known_ids.take(np.arange(n_retained))
        match_idx = pc.index_in(self._known, unique_pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        cached_ids = self._known_ids
        new_ids = self._encode_pieces(RaggedArray.of_binary(unique_pieces.take(misses)))
        self._known = pa.concat_arrays([self._known, unique_pieces.take(misses)])
        bounds = np.append(
            cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]
        )
        self._known_ids = RaggedArray(
            np.append(cached_ids.values, new_ids.values), bounds
        )
        return cache_idx

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncation."""
        if not self._in_pieces:
            return self._encode_each(texts.to_pylist())
        text = RaggedArray.of_binary(texts)
        boundaries = _find_piece_boundaries(text)
        pieces = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        cache_idx = self._remember(pieces.dictionary)
        ids = self._known_ids.take(cache_idx).take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, text.bounds)]
        )
