"""A logarithmic family of suffix arrays: finds text that was seen before, batch by batch.

Texts arrive in batches. Each batch gets a suffix array over its own bytes, which is merge-scanned
against the arrays of earlier batches for strings of at least ``depth`` common bytes. It then joins
the family: arrays of about equal size are merged into one of twice the size, so there are only
logarithmically many, and a suffix takes part in logarithmically many merges.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Suffixes whose first bytes are laid out for comparison at once.
SCAN_ROWS = 1 << 16


class SuffixArray:
    """Sorted suffixes of one text, distinct in their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.text, self.starts, self.depth = text, starts, depth

    def prefixes(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The first bytes of the suffixes from ``begin`` to ``end``, as comparable strings."""
        return prefixes(self.text, self.starts[begin:end], self.depth)


def prefixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``depth`` bytes from each start. A closing 1 keeps NumPy from dropping zero bytes."""
    out = np.ones((len(starts), depth + 1), np.uint8)
    if len(starts):
        out[:, :depth] = np.lib.stride_tricks.sliding_window_view(text, depth)[starts]
    return out.view(f"S{depth + 1}").ravel()


class SuffixFamily:
    """Suffix arrays of all batches so far, each at least twice as large as the next."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Add a batch; tell for each of its starts whether the string there was seen before.

        ``starts`` are in order of arrival: of equal strings in the batch the first one is new.
        """
        strings = prefixes(text, starts, self.depth)
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        new = np.ones(len(order), bool)
        new[1:] = strings[1:] != strings[:-1]
        for level in self.levels:
            new[new] = ~self.scan(level, strings[new])
        seen = np.ones(len(order), bool)
        seen[order[new]] = False
        self.insert(SuffixArray(text, starts[order[new]], self.depth))
        return seen

    def scan(self, level: SuffixArray, strings: np.ndarray) -> np.ndarray:
        """Which of the sorted ``strings`` are in the level, going through both side by side."""
        found = np.zeros(len(strings), bool)
        at = 0
        for begin in range(0, len(level.starts), SCAN_ROWS):
            part = level.prefixes(begin, begin + SCAN_ROWS)
            until = int(np.searchsorted(strings, part[-1], "right"))
            here = strings[at:until]
            found[at:until] = part[np.searchsorted(part, here)] == here
            at = until
        return found

    def insert(self, array: SuffixArray) -> None:
        """Put an array into the family, merging it with those that are not much larger."""
        if not len(array.starts):
            return
        while self.levels and len(self.levels[-1].starts) < 2 * len(array.starts):
            array = self.merge(self.levels.pop(), array)
        self.levels.append(array)

    def merge(self, a: SuffixArray, b: SuffixArray) -> SuffixArray:
        """One array of both. They share no string, so only the places of ``b`` in ``a`` matter."""
        places = np.empty(len(b.starts), np.int64)
        strings, at = b.prefixes(), 0
        for begin in range(0, len(a.starts), SCAN_ROWS):
            part = a.prefixes(begin, begin + SCAN_ROWS)
            until = int(np.searchsorted(strings, part[-1], "right"))
            places[at:until] = begin + np.searchsorted(part, strings[at:until])
            at = until
        places[at:] = len(a.starts)
        starts = np.insert(a.starts, places, b.starts + len(a.text))
        return SuffixArray(np.concatenate([a.text, b.text]), starts, self.depth)
