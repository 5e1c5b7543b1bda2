"""Byte-pair encoding as a lazily determinized finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This defines a
nondeterministic transducer that either extends the current token or hypothesizes a token boundary. A
hypothesis is valid if the merges allow that token after the previous one. A deterministic state is the
set of active hypotheses, each with its pending tokens. Tokens are emitted once all hypotheses agree on
them, so lookahead is bounded by the vocabulary rather than the input length. Input after such a boundary
is encoded independently of what precedes it, so states do not need to track emitted tokens.

The full automaton is far too large to build, but any given text visits only a small part of it.
Transitions are therefore computed from the merges on first use and cached in a lookup table.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

# An empty sentinel for the last confirmed boundary, the pending tokens, and the next token's prefix.
_Hypothesis = tuple[bytes, ...]
_State = tuple[_Hypothesis, ...]

_START: _State = ((b"", b""),)
_END_OF_INPUT = 256
_NUM_SYMBOLS = 257


class BpeTransducer:
    """BPE encoder that merges the adjacent pair with the lowest-ranked concatenation first, leftmost on ties.

    The caches are cleared and rebuilt on reaching `max_transitions`, which does not affect the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 300_000):
        self._ranks = ranks
        self._prefixes = {
            token[:end]: token[:end]
            for token in ranks
            for end in range(1, len(token) + 1)
        }
        self._max_transitions = max_transitions
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._number(_START)

    @property
    def states_built(self) -> int:
        return len(self._states)

    def encode(self, piece: bytes) -> list[int]:
        transitions = self._transitions
        state_id = 0
        token_ids = []
        for symbol in (*piece, _END_OF_INPUT):
            state_id, emitted = transitions.get(
                state_id + symbol
            ) or self._add_transition(state_id, symbol)
            token_ids += emitted
        return token_ids

    def _add_transition(
        self, state_id: int, symbol: int
    ) -> tuple[int, tuple[int, ...]]:
        state = self._states[state_id // _NUM_SYMBOLS]
        if len(self._transitions) >= self._max_transitions:
            for cache in (
                self._states,
                self._numbers,
                self._transitions,
                self._neighbours,
            ):
                cache.clear()
            self._number(_START)
            state_id = self._number(state)
        next_state, emitted = self._step(state, symbol)
        transition = self._number(next_state), tuple(
            self._ranks[token] for token in emitted if token
        )
        self._transitions[state_id + symbol] = transition
        return transition

    def _number(self, state: _State) -> int:
        """Get or assign the state's ID, which is its row offset in the transition table."""
        state_id = self._numbers.setdefault(state, len(self._states) * _NUM_SYMBOLS)
        if len(self._numbers) > len(self._states):
            self._states.append(state)
        return state_id

    def _step(self, state: _State, symbol: int) -> tuple[_State, tuple[bytes, ...]]:
        # The bytes read so far have a unique encoding, so exactly one hypothesis can end a token here.
        complete = next(hyp for hyp in state if self._may_follow(hyp[-2], hyp[-1]))
        if symbol == _END_OF_INPUT:
            return _START, complete[1:]
        byte = bytes([symbol])
        active = [
            (*hyp[:-1], prefix)
            for hyp in state
            if (prefix := self._prefixes.get(hyp[-1] + byte))
        ]
        if complete[-1]:
            active.append((*complete, byte))
        n_common, min_pending = 0, min(map(len, active)) - 2
        while n_common < min_pending and all(
            hyp[n_common + 1] == active[0][n_common + 1] for hyp in active
        ):
            n_common += 1
        return (
            tuple((b"", *hyp[n_common + 1 :]) for hyp in active),
            active[0][1 : n_common + 1],
        )

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        if right and right not in self._ranks:
            return False
        if (is_valid := self._neighbours.get((left, right))) is None:
            expected = [token for token in (left, right) if token]
            is_valid = self._neighbours[left, right] = (
                self._merged(left + right) == expected
            )
        return is_valid

    def _merged(self, content: bytes) -> list[bytes]:
        """Apply BPE merges one at a time. The input is never longer than two tokens."""
        parts = [bytes([byte]) for byte in content]
        while merges := [
            (rank, index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (rank := self._ranks.get(left + right)) is not None
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts
