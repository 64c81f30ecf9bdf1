"""Suffix automata over sequences of words."""

from __future__ import annotations

from collections.abc import Iterator


class SuffixAutomaton:
    """Recognises every run of words inside the sequences added to it.

    Each such run is a path from state 0. A state's ``links`` entry leads to the state of the longest
    shorter ending of its run, which is where a match goes on when the next word does not fit.
    """

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def redirect(self, at: int, word: bytes, old: int | None, new: int) -> int:
        """Lead ``word`` to ``new`` from ``at`` and its shorter endings, as long as it leads to ``old``."""
        while at >= 0 and self.steps[at].get(word) == old:
            self.steps[at][word] = new
            at = self.links[at]
        return at

    def exact(self, at: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is that of ``at`` and ``word``, split off if needed."""
        there, length = self.steps[at][word], self.lengths[at] + 1
        if self.lengths[there] == length:
            return there
        shorter = self.state(dict(self.steps[there]), self.links[there], length)
        self.links[there] = shorter
        self.redirect(at, word, there, shorter)
        return shorter

    def add(self, words: list[bytes]) -> None:
        at = 0
        for word in words:
            if word in self.steps[at]:
                at = self.exact(at, word)
                continue
            new = self.state({}, 0, self.lengths[at] + 1)
            at = self.redirect(at, word, None, new)
            if at >= 0:
                self.links[new] = self.exact(at, word)
            at = new

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """For each word, how many words up to it make the longest run that was added."""
        at = matched = 0
        for word in words:
            while at and word not in self.steps[at]:
                at = self.links[at]
                matched = self.lengths[at]
            if word in self.steps[at]:
                at = self.steps[at][word]
                matched += 1
            yield matched
