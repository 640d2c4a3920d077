"""Suffix automaton over words: every run of words of the texts added to it, in space linear in their length."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """State 0 is the empty run.  A state stands for runs that end at the same places of the texts.

    `longest` is the length of its longest run, and `shorter` the state of the longest run at its
    end that also ends elsewhere.
    """

    def __init__(self) -> None:
        self.after: list[dict[Hashable, int]] = [{}]
        self.longest = [0]
        self.shorter = [-1]

    def _new(self, longest: int, shorter: int, after: dict[Hashable, int]) -> int:
        self.after.append(after)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.after) - 1

    def _exact(self, state: int, word: Hashable) -> int:
        """The state whose longest run is that of `state` and `word`; split off where longer runs share its state."""
        target = self.after[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._new(self.longest[state] + 1, self.shorter[target], dict(self.after[target]))
        self.shorter[target] = part
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = part
            state = self.shorter[state]
        return part

    def add(self, words: Sequence[Hashable]) -> None:
        """Adds a text.  No run reaches from one text into the next."""
        last = 0
        for word in words:
            if word in self.after[last]:
                last = self._exact(last, word)
                continue
            state, last = last, self._new(self.longest[last] + 1, 0, {})
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = last
                state = self.shorter[state]
            if state >= 0:
                self.shorter[last] = self._exact(state, word)

    def spans(self, words: Sequence[Hashable], least: int) -> list[tuple[int, int]]:
        """(first word, length) of each stretch of at least `least` words that some text holds and that no neighbour extends."""
        found, state, length = [], 0, 0
        for at, word in enumerate(words):
            if word not in self.after[state]:
                if length >= least:
                    found.append((at - length, length))
                while state and word not in self.after[state]:
                    state = self.shorter[state]
                    length = self.longest[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
        if length >= least:
            found.append((len(words) - length, length))
        return found
