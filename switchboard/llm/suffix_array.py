"""Suffix arrays over the words of a slice of texts, and searches of many suffixes at once."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The places of all suffixes in `words`, ordered by their first `depth` words or more.

    ``words`` are hashes; ``first`` says where each text begins (texts + 1 entries). An end mark follows each
    text, so no match runs across two texts.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, depth: int):
        texts = len(first) - 1
        self.vocabulary, ids = np.unique(words, return_inverse=True)
        self.place = np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(first))  # of each word among marks
        row = np.zeros(len(words) + texts, dtype=np.uint64)
        row[self.place] = 2 * ids.astype(np.uint64) + 2  # odd numbers are left for words that are not here
        self.bits = max(1, int(2 * len(self.vocabulary) + 3).bit_length())
        self.width = 63 // self.bits
        self.keys = self.packed(row)
        self.order = np.argsort(self.keys)
        self._refine(depth)

    def packed(self, row: np.ndarray) -> np.ndarray:
        """At each place, the next `width` words in one number that orders as they do."""
        padded = np.concatenate([row, np.zeros(self.width - 1, dtype=np.uint64)])
        out = np.zeros(len(row), dtype=np.uint64)
        for k in range(self.width):
            out = (out << np.uint64(self.bits)) | padded[k : k + len(row)]
        return out

    def _refine(self, depth: int) -> None:
        """Sort suffixes that agree so far by the rank of what follows, which doubles the depth each time."""
        count, known = len(self.order), self.width
        rank = np.zeros(count + 1, dtype=np.uint64)
        edge = np.ones(count, dtype=bool)
        edge[1:] = self.keys[self.order[1:]] != self.keys[self.order[:-1]]
        rank[self.order] = np.maximum.accumulate(np.where(edge, np.arange(count), 0)).astype(np.uint64) + np.uint64(1)
        while known < depth:
            tied = ~edge
            tied[:-1] |= ~edge[1:]
            spots = np.flatnonzero(tied)
            if not len(spots):
                return
            suffixes = self.order[spots]
            both = (rank[suffixes] << np.uint64(32)) | rank[np.minimum(suffixes + known, count)]
            turn = np.argsort(both)
            both, suffixes = both[turn], suffixes[turn]
            self.order[spots] = suffixes
            new = np.ones(len(spots), dtype=bool)
            new[1:] = both[1:] != both[:-1]
            edge[spots] = new
            rank[suffixes] = spots[np.maximum.accumulate(np.where(new, np.arange(len(spots)), 0))].astype(np.uint64) + np.uint64(1)
            known *= 2

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run words[start:start + length], the range of suffixes in the array that begin with it."""
        spot = np.searchsorted(self.vocabulary, words)
        here = np.append(self.vocabulary, np.uint64(0))[spot] == words
        here &= spot < len(self.vocabulary)
        keys = self.packed(np.where(here, 2 * spot + 2, 2 * spot + 1).astype(np.uint64))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order), np.int64)
        for step in range(0, int(lengths.max(initial=0)), self.width):
            # The last words of a run are compared together with some before them, or without what follows them.
            active = np.flatnonzero((lengths > step) & (low < high))
            if not len(active):
                break
            back = np.minimum(step, np.maximum(lengths[active] - self.width, 0))
            cut = (np.maximum(self.width - lengths[active], 0) * self.bits).astype(np.uint64)
            wanted = keys[starts[active] + back] >> cut
            bounds = []
            for right in (False, True):
                a, b = low[active], high[active]
                while (a < b).any():
                    middle = (a + b) >> 1
                    at = self.order[np.minimum(middle, len(self.order) - 1)] + back
                    found = np.where(at < len(self.keys), self.keys[np.minimum(at, len(self.keys) - 1)], 0) >> cut
                    less = (found <= wanted) if right else (found < wanted)
                    open_ = a < b
                    a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
                bounds.append(a)
            low[active], high[active] = bounds
        return low, high
