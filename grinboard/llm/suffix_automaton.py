"""The generalised suffix automaton (Blumer et al. 1985) of multiple token sequences.

It accepts exactly the substrings of the sequences, and has at most two states per token. A state
represents the substrings with the same end positions: its longest string, plus every suffix of that
string that is longer than the longest string of the state's suffix link.
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [ROOT]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.moves[state].get(token, ROOT)
            length = length + 1 if state != ROOT else 0
            yield state, length

    def windows(self, sequence: Iterable[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window of tokens over an already indexed sequence."""
        state = ROOT
        for num_tokens, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if num_tokens >= window_size:
                yield state

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if self.moves[state][token] != new_state:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``token``."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
