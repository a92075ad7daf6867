"""A generalised suffix automaton that compactly indexes all substrings of multiple sequences."""

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

_ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Parallel lists of each state's transitions, suffix link and longest substring length."""

    moves: list[dict[Hashable, int]]
    link: list[int]
    longest: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Iterable[Hashable]]) -> "SuffixAutomaton":
        """Build an automaton from ``sequences``, adding at most two states per token."""
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = automaton._append(state, token)
        return automaton

    def matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest indexed substring ending at each token.

        Matches shorter than ``min_length`` are skipped.
        """
        transitions, suffix_links, max_lengths = self
        state = length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if state := transitions[state].get(token, _ROOT):
                length += 1
                if length >= min_length:
                    yield end, state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of this state's longest substring."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _append(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._solid_move(last_state, token)
        new_state = self._add({}, _ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_move(state, token)
        return new_state

    def _solid_move(self, state: int, token: Hashable) -> int:
        """Return the transition's target, cloning it first if it also covers longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
