"""A suffix automaton over word sequences, grown one sequence at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Knows every run of words of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def match_lengths(self, words: Iterable) -> Iterator[int]:
        """For each word, how many words up to it form a run that is known."""
        state, length = 0, 0
        steps, link, longest = self.next, self.link, self.length
        for word in words:
            while state and word not in steps[state]:
                state = link[state]
                length = longest[state]
            state = steps[state].get(word, 0)
            length = length + 1 if state else 0
            yield length

    def add(self, words: Iterable) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _split(self, state: int, word: object, after: int) -> int:
        """The state for the run of ``state`` and ``word`` alone, parted from longer runs if need be."""
        if self.length[after] == self.length[state] + 1:
            return after
        self.next.append(dict(self.next[after]))
        self.link.append(self.link[after])
        self.length.append(self.length[state] + 1)
        copy = self.link[after] = len(self.next) - 1
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: object) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier sequence has this run as well
            return self._split(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new
