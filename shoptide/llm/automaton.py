"""A generalised suffix automaton over the words of many short texts.

Every run of words that occurs in some item is a path from the start state, so a
document streamed through the automaton always knows the longest run ending at
the current word that also occurs in an item.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

#: Slots that tell which pairs of words can follow each other in an item.
_PAIR_SLOTS = 1 << 20


class ItemAutomaton:
    """Finds where windows of items occur in documents.

    A window is ``size`` consecutive words of an item; an item of fewer words is one
    window.  ``items`` gives an id and the words of each item.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], size: int):
        self.size = size
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        self.words: dict[bytes, int] = {}
        numbered = [(name, [self.words.setdefault(w, len(self.words) + 1) for w in words])
                    for name, words in items if words]
        for _, words in numbered:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._mark(numbered)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _extend(self, state: int, word: int) -> int:
        """The state of the run of ``state`` with ``word`` after it, added if new."""
        known = self._next[state].get(word)
        if known is not None:
            return self._exact(state, word, known)
        new = self._state(self._length[state] + 1, 0, {})
        at = state
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = new
            at = self._link[at]
        if at >= 0:
            self._link[new] = self._exact(at, word, self._next[at][word])
        return new

    def _exact(self, state: int, word: int, target: int) -> int:
        """A state whose longest run is that of ``state`` plus ``word``: ``target``, or a part split off it."""
        if self._length[target] == self._length[state] + 1:
            return target
        part = self._state(self._length[state] + 1, self._link[target], dict(self._next[target]))
        self._link[target] = part
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def _mark(self, numbered: list[tuple[str | None, list[int]]]) -> None:
        """Notes which items have which windows, and for each state the windows that end with it."""
        length, link, size = self._length, self._link, self.size
        self._owners: dict[int, set[str | None]] = {}
        #: The state of the last ``size`` words, and the nearest state that is a whole short item.
        self._window = [-1] * len(length)
        self._short = [-1] * len(length)
        whole = set()
        for name, words in numbered:
            if len(words) < size:
                state = 0
                for word in words:
                    state = self._next[state][word]
                whole.add(state)
                self._owners.setdefault(state, set()).add(name)
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            above = link[state]
            if length[state] >= size:
                self._window[state] = self._window[above] if length[above] >= size else state
            self._short[state] = state if state in whole else self._short[above] if above > 0 else -1
        pairs = [np.zeros(0, np.int64)]
        for name, words in numbered:
            pairs.append(self._pair(np.array(words, np.int64)))
            state = 0
            for i, word in enumerate(words):
                state = self._next[state][word]
                if i + 1 >= size:
                    self._owners.setdefault(self._window[state], set()).add(name)
        self._follows = np.zeros(_PAIR_SLOTS, bool)
        self._follows[np.concatenate(pairs)] = True
        self._shortest = min([size, *(len(words) for _, words in numbered)])

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 1_000_003 + words[1:]) % _PAIR_SLOTS

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Ranges of words (start, end) inside an occurrence of a window, and the items of those windows."""
        if len(words) < self._shortest or not self.words:
            return [], set()
        get = self.words.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        # Runs of words that can follow each other in an item; no window crosses their borders.
        joined = np.zeros(len(ids) + 1, bool)
        joined[1:-1] = (ids[:-1] > 0) & (ids[1:] > 0) & self._follows[self._pair(ids)]
        borders = np.flatnonzero(~joined)
        long_enough = np.flatnonzero(np.diff(borders) >= self._shortest)
        ranges: list[tuple[int, int]] = []
        states: set[int] = set()
        for start, end in zip(borders[long_enough].tolist(), borders[long_enough + 1].tolist(), strict=True):
            self._walk(ids[start:end].tolist(), start, ranges, states)
        return merged(ranges), set().union(*(self._owners[s] for s in states))

    def _walk(self, ids: list[int], start: int, ranges: list[tuple[int, int]], states: set[int]) -> None:
        """Streams a run of words through the automaton, tracking the longest match."""
        follow, link, length = self._next, self._link, self._length
        state = matched = 0
        for end, word in enumerate(ids, start + 1):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = follow[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= self.size:
                states.add(self._window[state])
                ranges.append((end - self.size, end))
            # A whole item is the longest run of its state, so it must be matched in full.
            short = self._short[state if matched == length[state] else link[state]]
            if short > 0 and matched < self.size:
                ranges.append((end - length[short], end))
            while short > 0:
                states.add(short)
                short = self._short[link[short]]


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
