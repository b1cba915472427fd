"""Words of UTF-8 texts: runs of characters other than the six ASCII white spaces.

``bytes.split`` and ``bytes.lower`` use exactly these white spaces and exactly
A-Z, so texts are handled as bytes and never decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: The same words as a pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that span about ``size`` bytes each, so a
    very long document never becomes one very long list."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size) if start + size < len(text) else None
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def overlapping_runs(text: bytes, keep: int, size: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first word, words) of runs that each begin with the last
    ``keep`` words of the run before, so no window of ``keep + 1`` words is cut.

    Every run has more than ``keep`` words; only a text that has no more gives one
    run of them all.
    """
    start, words = 0, []
    for run in word_runs(text, size):
        words += run
        if len(words) > keep:
            yield start, words
            start += len(words) - keep
            words = words[len(words) - keep:]
    if words and not start:
        yield start, words
