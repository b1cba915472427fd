"""BK-trees over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class BKTree:
    """A BK-tree: each node's children are keyed by their Hamming distance to it.

    By the triangle inequality a fingerprint within ``radius`` of a query at
    distance ``d`` from a node lies under a child whose key is ``d - radius`` to
    ``d + radius``, so a search follows only those edges.  Building and searching
    handle all fingerprints that reach a node at once.
    """

    def __init__(self, prints: np.ndarray):
        """``prints``: distinct fingerprints as unsigned 64-bit integers."""
        self.prints = prints
        self.children: dict[int, dict[int, int]] = {}
        below = [np.arange(len(prints))] if len(prints) else []
        while below:
            members = below.pop()
            node, rest = int(members[0]), members[1:]
            far = np.bitwise_count(prints[rest] ^ prints[node])
            edges = self.children[node] = {}
            for distance in np.unique(far).tolist():
                child = rest[far == distance]
                edges[distance] = int(child[0])
                below.append(child)

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, indexes of the queries within ``radius`` of it) for every node
        that has any."""
        visits = [(0, np.arange(len(queries)))] if len(self.prints) and len(queries) else []
        while visits:
            node, asking = visits.pop()
            far = np.bitwise_count(queries[asking] ^ self.prints[node]).astype(np.int64)
            if (found := asking[far <= radius]).size:
                yield node, found
            for distance, child in self.children[node].items():
                if (follow := asking[np.abs(far - distance) <= radius]).size:
                    visits.append((child, follow))
