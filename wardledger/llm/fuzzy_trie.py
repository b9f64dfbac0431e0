"""Fuzzy matching of words against a lexicon, in time that depends on word length rather than lexicon size."""

from collections.abc import Mapping
from typing import NamedTuple

MAX_CACHED_STATES = 40_000


class Match(NamedTuple):
    """A term and its Levenshtein distance from the query word."""

    edits: int
    term: str


class FuzzyTrie:
    """A trie of terms intersected with Levenshtein automata.

    Each state maps the trie nodes still within their edit limit to the edit distance between the input so far and the
    node's prefix. States and transitions are built lazily and cached, so a word costs one dictionary lookup per
    character, and most words are rejected after a few characters.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._reach = [max(max_edits_by_term.values(), default=0)]
        self._ends: dict[int, tuple[str, int]] = {}
        for term, max_edits in max_edits_by_term.items():
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], max_edits)
            self._ends[node] = (term, max_edits)
        self._forget()

    def nearest(self, word: str) -> Match | None:
        """Return the closest term that is within its edit limit of ``word``, breaking ties lexicographically."""
        if len(self._moves) > MAX_CACHED_STATES:
            self._forget()
        transitions, state = self._moves, 1
        for char in word:
            try:
                state = transitions[state][char]
            except KeyError:
                transitions[state][char] = state = self._step(state, char)
            if not state:
                return None
        return self._matches[state]

    def _forget(self) -> None:
        """Reset the cache to two states: the dead state (0) and the start state (1)."""
        self._numbers: dict[tuple[int, ...], int] = {}
        self._positions: list[tuple[int, ...]] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[Match | None] = []
        self._state([])
        self._state([(0, 0)])

    def _step(self, state: int, char: str) -> int:
        """Return the next state after consuming ``char`` as an insertion, a match or a substitution."""
        candidates, state_key = [], self._positions[state]
        for node, edits in zip(state_key[::2], state_key[1::2], strict=True):
            if edits < self._reach[node]:
                candidates.append((node, edits + 1))
                candidates += [
                    (child, edits + (label != char))
                    for label, child in self._children[node].items()
                ]
            elif char in self._children[node]:
                candidates.append((self._children[node][char], edits))
        return self._state(candidates)

    def _state(self, candidates: list[tuple[int, int]]) -> int:
        """Get or create the state ID for these ``(node, edits)`` pairs and all pairs reachable by deletions."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                if edits < self._reach[node]:
                    candidates += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state_key = tuple(
            value for position in sorted(min_edits.items()) for value in position
        )
        if state_key not in self._numbers:
            terminals = (
                (edits, *self._ends[node])
                for node, edits in min_edits.items()
                if node in self._ends
            )
            matches = [
                Match(edits, term)
                for edits, term, max_edits in terminals
                if edits <= max_edits
            ]
            self._numbers[state_key] = len(self._moves)
            self._positions.append(state_key)
            self._moves.append({})
            self._matches.append(min(matches, default=None))
        return self._numbers[state_key]
