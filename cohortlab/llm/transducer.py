"""A minimal acyclic finite-state transducer that maps each byte string in a set to its index in sorted order.

Keys share states for common prefixes and suffixes, so a vocabulary takes only a few bytes per term.
It is built in one pass over the sorted keys (Daciuk et al., 2000). Each arc outputs the number of
keys it skips, and the outputs along a key's path sum to its ordinal (Lucchesi and
Kowaltowski, 1993).
"""

import io
import os
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from cohortlab.llm.words import RaggedArray

ABSENT = -1


class _UnfrozenState:
    """A state on the most recent key's path, to which later keys may still add arcs."""

    def __init__(self) -> None:
        self.accepts = False
        self.arcs: list[tuple[int, int]] = []


class Transducer(NamedTuple):
    """``arcs`` holds ``256 * state + byte`` in ascending order. The last state is the start state."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of_sorted(cls, keys: Iterable[bytes]) -> Self:
        """Build a transducer from keys in strictly ascending order."""
        state_ids: dict[tuple, int] = {}
        path, prev_key = [_UnfrozenState()], b""

        def freeze_suffix(prefix_len: int) -> None:
            while len(path) > prefix_len + 1:
                state = path.pop()
                state_id = state_ids.setdefault(
                    (state.accepts, *state.arcs), len(state_ids)
                )
                path[-1].arcs.append((prev_key[len(path) - 1], state_id))

        for key in keys:
            if key <= prev_key and path[-1].accepts:
                raise ValueError("the keys must be sorted and distinct")
            prefix_len = len(os.path.commonprefix([prev_key, key]))
            freeze_suffix(prefix_len)
            path.extend(_UnfrozenState() for _ in key[prefix_len:])
            path[-1].accepts, prev_key = True, key
        freeze_suffix(0)
        return cls._of_states([*state_ids, (path[0].accepts, *path[0].arcs)])

    @classmethod
    def _of_states(cls, states: list[tuple]) -> Self:
        """Build the arrays from states in reverse topological order (each state after all of its targets)."""
        rows, n_keys = [], []
        for state, (accepts, *arcs) in enumerate(states):
            n_skipped = int(accepts)
            for byte, target in arcs:
                rows.append((state << 8 | byte, target, n_skipped))
                n_skipped += n_keys[target]
            n_keys.append(n_skipped)
        arcs, targets, outputs = np.array(rows, np.int64).reshape(-1, 3).T
        accepting = np.array([state[0] for state in states])
        return cls(
            arcs.copy(), targets.astype(np.uint32), outputs.astype(np.uint32), accepting
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def of_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def ordinals(self, keys: RaggedArray) -> np.ndarray:
        """Return each key's zero-based ordinal, or ``ABSENT``. Vectorized across keys, one byte per iteration."""
        result = np.full(keys.n_rows, ABSENT)
        rows = np.arange(keys.n_rows)
        offsets = keys.bounds[:-1]
        states = np.full(keys.n_rows, len(self.accepting) - 1)
        totals = np.zeros(keys.n_rows, np.int64)
        while len(rows):
            at_end = offsets == keys.bounds[rows + 1]
            accepted = at_end & self.accepting[states]
            result[rows[accepted]] = totals[accepted]

            active = np.flatnonzero(~at_end)
            arc_keys = states[active] << 8 | keys.values[offsets[active]]
            arc_idx = np.searchsorted(self.arcs, arc_keys)
            has_arc = (
                self.arcs.take(arc_idx, mode="clip") == arc_keys
                if len(self.arcs)
                else np.zeros(len(arc_idx), bool)
            )
            active = active[has_arc]
            arc_idx = arc_idx[has_arc]
            rows, offsets = rows[active], offsets[active] + 1
            states = self.targets[arc_idx].astype(np.int64)
            totals = totals[active] + self.outputs[arc_idx]
        return result
