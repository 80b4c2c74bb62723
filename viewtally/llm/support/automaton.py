"""Run a left-to-right state machine over large amounts of text, caching its transitions."""

from collections.abc import Callable, Hashable

import numpy as np

_CODE_BITS = 21
_STATE_BITS = 20
_SLOTS_PER_STATE = 8
_LANES = 4096
_EMPTY = -1
# Knuth's multiplicative hashing constant for 64 bits, as a signed integer.
_GOLDEN_RATIO = -0x61C8864680B583EB

# Maps a state and a character to the next state and an output from -128 to 127.
TransitionFn = Callable[[Hashable, str], tuple[Hashable, int]]


class LazyAutomaton:
    """An automaton that caches ``transition_fn`` results in a hash table with vectorized lookups.

    The cache is cleared when it reaches ``max_states`` states or the table is half full.
    """

    def __init__(
        self, initial_state: Hashable, transition_fn: TransitionFn, max_states: int
    ):
        if max_states + 2 * _LANES > 1 << _STATE_BITS:
            raise ValueError("too many states to number")
        self._start = initial_state
        self._advance = transition_fn
        self._max_states = max_states
        self._slot_bits = (_SLOTS_PER_STATE * (max_states + _LANES)).bit_length()
        self._outputs = np.empty(1 << _STATE_BITS, np.int8)
        self._forget()

    def run(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the output for each code point, resetting the state at each offset in ``starts``.

        Segments are processed in lockstep, so many short segments perform best.
        """
        outputs = np.empty(len(code_points), np.int8)
        all_ends = np.r_[starts[1:], len(code_points)]
        for i in range(0, len(starts), _LANES):
            positions = starts[i : i + _LANES]
            ends = all_ends[i : i + _LANES]
            state_ids = np.full(len(positions), self._number(self._start, 0))
            while len(positions):
                state_ids = self._following(
                    self._with_room(state_ids) << _CODE_BITS | code_points[positions]
                )
                outputs[positions] = self._outputs[state_ids]
                positions = positions + 1
                if not (active := positions < ends).all():
                    positions = positions[active]
                    ends = ends[active]
                    state_ids = state_ids[active]
        return outputs

    def _following(self, keys: np.ndarray) -> np.ndarray:
        """Return the next state id for each key by linear probing. Entries pack both key and id."""
        table = self._table
        slots = (keys * _GOLDEN_RATIO >> (64 - self._slot_bits)) & (len(table) - 1)
        entries = table[slots]
        pending = np.flatnonzero(entries >> _STATE_BITS != keys)
        while len(pending):
            misses = pending[table[slots[pending]] == _EMPTY]
            for slot, key in dict(
                zip(slots[misses].tolist(), keys[misses].tolist())
            ).items():
                state_id, code_point = divmod(key, 1 << _CODE_BITS)
                next_id = self._number(
                    *self._advance(self._states[state_id], chr(code_point))
                )
                table[slot] = key << _STATE_BITS | next_id
                self._entries += 1
            entries[pending] = table[slots[pending]]
            pending = pending[entries[pending] >> _STATE_BITS != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(table)
        return entries & ((1 << _STATE_BITS) - 1)

    def _number(self, state: Hashable, output: int) -> int:
        state_id = self._numbers.setdefault((state, output), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._outputs[state_id] = output
        return state_id

    def _with_room(self, state_ids: np.ndarray) -> np.ndarray:
        """Make room for one transition per state and return the possibly reassigned state ids."""
        if len(self._states) < self._max_states and 2 * self._entries < len(
            self._table
        ):
            return state_ids
        active_states = [self._states[state_id] for state_id in state_ids]
        self._forget()
        return np.array([self._number(state, 0) for state in active_states])

    def _forget(self) -> None:
        self._table = np.full(1 << self._slot_bits, _EMPTY)
        self._entries, self._numbers, self._states = 0, {}, []
