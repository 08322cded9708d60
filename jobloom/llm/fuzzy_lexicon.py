"""Fuzzy term matching by intersecting a word's Levenshtein automaton with a lexicon trie.

Each state of the product automaton holds the trie nodes reachable from the input so far, with their minimum edit
distances. States and transitions are built lazily and cached. All words in a batch advance one character per step, and
most reach the dead state within a few steps (Schulz and Mihov, "Fast string correction with Levenshtein automata").
"""

import itertools
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import code_points, dictionary_encode

_DEAD, _START = 0, 1
_NUM_CODE_POINTS = 0x110000
_UNKNOWN_CODE_POINT = _NUM_CODE_POINTS - 1

State = frozenset[tuple[int, int]]


class FuzzyLexicon:
    """Matches words against ``terms``, allowing each term its ``max_edits`` insertions, deletions or substitutions."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._max_edits = max_edits
        self._children: list[dict[int, int]] = [{}]
        self._edits_below = [max(max_edits, default=0)]
        self._term_at: dict[int, int] = {}
        self._letters = np.full(_NUM_CODE_POINTS, _UNKNOWN_CODE_POINT, np.int32)
        for term_id, term in enumerate(terms):
            self._add(term_id, term)

        self._states: list[State] = [frozenset(), self._closure([(0, 0)])]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._accepted = [self._nearest_term(state) for state in self._states]
        self._transitions: dict[int, int] = {}

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (lowest on ties) and edit distance, or -1 for both if unmatched."""
        chars, offsets = code_points(words)
        lengths = np.diff(offsets)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        for position in itertools.count():
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
            if not len(active):
                break
            key_indices, transition_keys = dictionary_encode(
                states[active] * _NUM_CODE_POINTS
                + self._letters[chars[offsets[active] + position]]
            )
            states[active] = np.array(
                [self._follow(key) for key in transition_keys.to_numpy().tolist()]
            )[key_indices]
        state_indices, final_states = dictionary_encode(states)
        edits, term_ids = (
            np.array([self._accepted[state] for state in final_states.to_numpy()], int)
            .reshape(-1, 2)[state_indices]
            .T
        )
        return term_ids, edits

    def _add(self, term_id: int, term: str) -> None:
        node = 0
        for char in map(ord, term):
            self._letters[char] = char
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._edits_below.append(0)
            self._edits_below[node] = max(
                self._edits_below[node], self._max_edits[term_id]
            )
        self._term_at.setdefault(node, term_id)

    def _follow(self, key: int) -> int:
        if key not in self._transitions:
            state_id, char = divmod(key, _NUM_CODE_POINTS)
            reachable = []
            for node, edits in self._states[state_id]:
                reachable.append((node, edits + 1))
                reachable.extend(
                    (child, edits + (label != char))
                    for label, child in self._children[node].items()
                )
            state = self._closure(reachable)
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
                self._accepted.append(self._nearest_term(state))
            self._transitions[key] = self._numbers[state]
        return self._transitions[key]

    def _closure(self, reachable: Iterable[tuple[int, int]]) -> State:
        """Add nodes reachable by deleting term characters, and prune nodes that exceed their subtree's edit limit."""
        min_edits: dict[int, int] = {}
        pending = list(reachable)
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                if edits < self._edits_below[node]:
                    pending.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return frozenset(min_edits.items())

    def _nearest_term(self, state: State) -> tuple[int, int]:
        candidates = (
            (edits, self._term_at[node])
            for node, edits in state
            if node in self._term_at
        )
        return min(
            (
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._max_edits[term_id]
            ),
            default=(-1, -1),
        )
