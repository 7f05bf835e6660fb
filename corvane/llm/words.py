"""Words of many texts at once, as arrays.

``PLAIN`` words are runs of ASCII digits, ASCII letters and characters beyond
ASCII, with ``A`` to ``Z`` as ``a`` to ``z``.  ``SPACED`` words are whatever
stands between white space (space and the characters from tab to carriage
return), ``SPACED_LOWER`` the same with ``A`` to ``Z`` in lower case.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from corvane.llm.text import SubstringHashes, TextSlice

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER_CASE = {c: c + 32 for c in range(65, 91)}


class WordRule:
    """Which bytes belong to words, and how they are written."""

    def __init__(self, word_bytes: list[range], lower: bool):
        self.inside = np.zeros(256, bool)
        for span in word_bytes:
            self.inside[span.start:span.stop] = True
        self.written = np.arange(256, dtype=np.uint8)
        if lower:
            self.written[65:91] += 32


PLAIN = WordRule([range(48, 58), range(65, 91), range(97, 123), range(128, 256)], lower=True)
SPACED = WordRule([range(0, 9), range(14, 32), range(33, 256)], lower=False)
SPACED_LOWER = WordRule([range(0, 9), range(14, 32), range(33, 256)], lower=True)


@dataclass
class Words:
    """Words of all texts of a slice in order; word ``w`` is
    ``data[start[w]:end[w]]`` and text i has the words from ``first[i]`` to
    ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive) with single spaces."""
        return b" ".join(self.data[a:b].tobytes()
                         for a, b in zip(self.start[first:last], self.end[first:last]))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``length`` words that lie
        within one text."""
        n = len(self.start) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[:n] == text[length - 1:])
        return at, SubstringHashes(self.hashes).every(length)[at]


def lowered(text: str) -> str:
    return text.translate(_UPPER_CASE)


def words_of(texts: TextSlice, rule: WordRule = PLAIN) -> Words:
    data = rule.written[texts.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = rule.inside[texts.data]
    change = inside[1:] != inside[:-1]
    change[texts.offsets] |= inside[texts.offsets] | inside[texts.offsets + 1]
    # Two words that touch at the seam of two texts share one change; the
    # byte there both ends a word and starts one.
    at = np.flatnonzero(change)
    start = at[inside[at + 1]]
    end = at[inside[at]]
    return Words(data, start, end, np.searchsorted(start, texts.offsets),
                 SubstringHashes.of_bytes(data)(start, end))
