"""A bounded cache for worker processes, which live on from task to task."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Values computed once for each distinct key, in about twice ``size`` bytes.

    ``compute`` gets the keys that are missing, all at once.  When the newer
    generation is full it becomes the older one, and keys used again move back.
    """

    ENTRY = 200  # bytes that a short key and its value take

    def __init__(self, compute: Callable[[list], Iterable], size: int = 120 << 20):
        self.compute, self.size, self.held = compute, size, 0
        self.newer: dict = {}
        self.older: dict = {}

    def of(self, keys: list) -> dict:
        """A dict that holds a value for each of ``keys``."""
        if self.held > self.size:
            self.newer, self.older, self.held = {}, self.newer, 0
        missing = set(keys).difference(self.newer)
        self.held += sum(map(len, missing)) + self.ENTRY * len(missing)
        if self.older:
            known = [k for k in missing if k in self.older]
            for key in known:
                self.newer[key] = self.older[key]
            missing.difference_update(known)
        if missing:
            todo = sorted(missing)
            self.newer.update(zip(todo, self.compute(todo), strict=True))
        return self.newer
