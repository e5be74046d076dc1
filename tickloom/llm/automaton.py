"""Compile regular expressions into a single minimal DFA over bytes.

Patterns are ASCII and may use literals, classes, groups, alternation, repetition and `(?i:...)`.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Delimits texts in a buffer: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR_BYTE = b"\xff"

_LANE_BYTES = 128
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


class _NFABuilder:
    """Builds an NFA from parsed patterns. State 0 is the start state."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free_moves: list[list[int]] = [[]]
        self.moves: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)

    def state(self, *sources: int) -> int:
        """Add a state with an epsilon transition from each of `sources` and return its id."""
        for source in sources:
            self.free_moves[source].append(len(self.free_moves))
        self.free_moves.append([])
        return len(self.free_moves) - 1

    def add(self, pattern: _parser.SubPattern, state: int, flags: int) -> int:
        """Append a parsed pattern at `state` and return its end state."""
        for opcode, argument in (
            reversed(pattern.data) if self.backwards else pattern.data
        ):
            if opcode in _SINGLE_BYTE_OPCODES:
                atom = _parser.SubPattern(pattern.state, [(opcode, argument)])
                matches = _compiler.compile(atom, flags).match
                byte_mask = np.array(
                    [bool(matches(bytes([b]))) for b in range(255)] + [False]
                )
                source, state = state, self.state()
                self.moves[source].append((byte_mask, state))
            elif opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, subpattern = argument
                state = self.add(subpattern, state, (flags | add_flags) & ~del_flags)
            elif opcode is _parser.BRANCH:
                state = self.state(
                    *[self.add(branch, state, flags) for branch in argument[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*argument, state, flags)
            else:
                raise ValueError(f"an automaton cannot express {opcode}")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(body, state, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self.state(state)
            self.free_moves[self.add(body, loop, flags)].append(loop)
            return self.state(loop)
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self.add(body, exits[-1], flags))
        return self.state(*exits)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of `states`."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)


class Automaton(NamedTuple):
    """A DFA with start state 0 and transition table `transitions[state, byte]`.

    Bit `i` of `accepts[state]` is set if `state` is an accepting state for pattern `i`.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of `data`.

        The scan is vectorised over short lanes, each speculatively starting in state 0. The start
        of each lane is then rescanned until the states converge, which usually takes a few bytes.
        """
        table = self.transitions.ravel()
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, table.dtype)
        current = np.zeros(lanes.shape[1], table.dtype)
        for step, column in enumerate(lanes):
            states[step] = current = table.take(current * 256 + column)
        states = states.T.ravel()[: len(data)]

        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(positions):
            corrected = table[states[positions - 1] * 256 + data[positions]]
            changed = corrected != states[positions]
            states[positions] = corrected
            positions = positions[changed & (positions + 1 < len(data))] + 1
        return states


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into one DFA using subset construction and minimisation.

    Matches are anchored at the first byte. With `search_backwards`, the DFA instead scans a text in
    reverse and accepts at every byte where a match starts.
    """
    if len(patterns) > 63:
        raise ValueError("an automaton holds at most 63 patterns")
    nfa = _NFABuilder(search_backwards)
    parsed = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
    final_states = [nfa.add(tree, nfa.state(0), tree.state.flags) for tree in parsed]
    nfa.moves[0].append((np.full(256, search_backwards), 0))

    # Bytes with identical transitions form an equivalence class, so test only one per class.
    byte_masks = np.array([mask for moves in nfa.moves.values() for mask, _ in moves])
    _, class_bytes, class_ids = np.unique(
        byte_masks, axis=1, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    state_ids, rows = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        targets = [
            nfa.closure(dest for mask, dest in moves if mask[byte])
            for byte in class_bytes
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        rows.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, final in enumerate(final_states) if final in s)
        for s in subsets
    ]
    transitions, accepts = _minimise_dfa(np.array(rows), np.array(accepts))
    compact_accepts = accepts.astype(np.min_scalar_type(2 ** len(patterns) - 1))
    return Automaton(
        np.ascontiguousarray(transitions[:, class_ids], np.int32), compact_accepts
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using partition refinement."""
    blocks, num_blocks = accepts, 0
    while True:
        signatures = np.column_stack((blocks, blocks[transitions]))
        _, first, inverse = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        representatives, blocks = np.unique(first[inverse], return_inverse=True)
        if len(representatives) == num_blocks:
            return blocks[transitions[representatives]], accepts[representatives]
        num_blocks = len(representatives)
