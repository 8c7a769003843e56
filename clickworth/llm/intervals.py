"""Repeated substrings of a block of bytes, from its Burrows-Wheeler transform.

The rotations of the block are sorted, and neighbours in that order are told apart by
increasing length of their common prefix: two neighbours that begin with the same byte
share ``l + 1`` bytes as long as nothing between the places of their tails is cut at ``l``.
The transform gives the places of all tails, so each length takes one pass over what is
still uncut, and the expansion stops at the length asked for.  What stays together then
are the intervals of equal substrings of that length.
"""

from __future__ import annotations

import numpy as np


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``text`` in order of their first ``depth`` bytes (or more)."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(text, -i)
    order = np.argsort(key)
    length = 8
    while True:
        ranked = key[order]
        new = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if length >= depth or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = new
        key = rank << np.uint64(32) | np.roll(rank, -length)
        order = order[np.argsort(key[order], kind="stable")]  # nearly sorted already
        length *= 2


def repeated_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in ``text`` (read as a ring), and for each the number of its group of equal ``length``-byte strings.

    Groups are contiguous and in ascending order of their number.
    """
    order = sorted_rotations(text, length + 1)
    transform = text[order - 1]
    tails = np.argsort(transform, kind="stable")  # place of each rotation's tail
    first = transform[tails]
    cut = np.concatenate([[True], first[1:] != first[:-1]])
    together = np.flatnonzero(~cut)
    low, high = tails[together - 1], tails[together]
    fresh = cut.astype(np.int32)
    for level in range(1, length):
        before = np.cumsum(fresh, dtype=np.int32)
        parted = together[before[low] != before[high]]
        if not len(parted):
            break
        fresh[:] = 0
        fresh[parted] = 1
        cut[parted] = True
        if level % 8 == 0:  # what is cut may stay in the lists: it is only cut again
            stay = ~cut[together]
            together, low, high = together[stay], low[stay], high[stay]
    return order, np.cumsum(cut)
