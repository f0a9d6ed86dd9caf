"""Ways to find, among the spans of one shard, the runs that occur more than once.

A matcher gets the spans' units one after another, where each span begins (with the
end), the document of each and how often each span occurs. It tells for every unit
whether a repeated run of ``size`` units starts there within its span.
"""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All stretches of the sequences added so far, as the smallest automaton that reads them."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, unit: int) -> int:
        """The state for exactly what ``before`` reads and then ``unit``, cut out of a wider one if need be."""
        after = self.next[before][unit]
        if self.length[after] == self.length[before] + 1:
            return after
        exact = self._state(self.length[before] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = exact
        while before >= 0 and self.next[before].get(unit) == after:
            self.next[before][unit] = exact
            before = self.link[before]
        return exact

    def add(self, sequence: list[int]) -> None:
        last = 0
        for unit in sequence:
            if unit in self.next[last]:
                last = self._split(last, unit)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and unit not in self.next[last]:
                self.next[last][unit] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._split(last, unit)
            last = new

    def matching_lengths(self, sequence: list[int]) -> list[int]:
        """For each place, how many units up to it stand together somewhere in what was added."""
        state, length, out = 0, 0, []
        for unit in sequence:
            while state and unit not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if unit in self.next[state]:
                state = self.next[state][unit]
                length += 1
            out.append(length)
        return out


def found_in_earlier(units: np.ndarray, bounds: np.ndarray, doc: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """Runs that a document with a smaller id has, too: spans stream past the automaton of all earlier ones."""
    found = np.zeros(len(units), bool)
    automaton, waiting = SuffixAutomaton(), []
    current = None
    for i in np.argsort(doc, kind="stable"):
        if doc[i] != current:
            for sequence in waiting:
                automaton.add(sequence)
            current, waiting = doc[i], []
        sequence = units[bounds[i] : bounds[i + 1]].tolist()
        lengths = np.array(automaton.matching_lengths(sequence))
        found[bounds[i] : bounds[i + 1] - size + 1] = lengths[size - 1 :] >= size
        waiting.append(sequence)
    return found


def prefix_classes(data: np.ndarray, depth: int) -> np.ndarray:
    """A number for each place, equal where the ``depth`` bytes from there are equal.

    The suffix array is refined by Larsson and Sadakane's method: suffixes sorted by
    their first ``h`` bytes are sorted by ``2h`` using the ranks ``h`` places on, and
    suffixes that already stand alone are left out of further rounds. Neighbours that
    still share a rank have a common prefix of ``depth`` bytes.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes, known = np.argsort(keys), 8
    starts = np.flatnonzero(np.append(True, np.diff(keys[suffixes]) != 0))
    rank = np.empty(n + depth, np.int64)
    rank[n:] = -1
    rank[suffixes] = np.repeat(starts, np.diff(np.append(starts, n)))
    tied = np.repeat(np.diff(np.append(starts, n)) > 1, np.diff(np.append(starts, n))).nonzero()[0]
    while known < depth and len(tied):
        step = min(known, depth - known)
        at = suffixes[tied]
        key = (rank[at] << 32) | (rank[at + step] + 1)
        order = np.argsort(key)
        at, key = at[order], key[order]
        suffixes[tied] = at
        edge = np.flatnonzero(np.append(True, np.diff(key) != 0))
        size = np.diff(np.append(edge, len(key)))
        rank[at] = np.repeat(tied[edge], size)
        tied = tied[np.repeat(size > 1, size)]
        known += step
    return rank[:n]


def found_elsewhere(units: np.ndarray, bounds: np.ndarray, doc: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """Runs that start at any other place, too, by the shard's suffix array."""
    classes = prefix_classes(units, size)
    length = np.diff(bounds)
    start = (np.arange(len(units)) - np.repeat(bounds[:-1], length)) <= np.repeat(length - size, length)
    count = np.bincount(classes[start], np.repeat(times, length)[start], len(units))
    return start & (count[classes] > 1)
