"""A run-compressed Burrows-Wheeler index that tells how far each suffix of a collection matches another one.

In the sorted order of all suffixes, the longest match of a suffix elsewhere is
with a neighbour.  Where a suffix and its neighbour are preceded by the same
byte, the transform continues a run, and the match is one shorter than that of
the suffix that starts a byte earlier.  So lengths are computed at the ends of
runs only; repetitive collections have few.  All others follow by streaming
along the text.
"""

from __future__ import annotations

import numpy as np

from voltscope.llm.text_arrays import common_prefix, running_hash


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions ordered by the text from there to its member's end; ``ends`` holds that end for each position.

    Prefix doubling: ranks by seven bytes, then by twice as many each round.
    Equal suffixes keep the order of their members.
    """
    n = len(data)
    places = np.arange(n)
    key = np.zeros(n, np.int64)
    for i in range(7):
        at = places + i
        inside = at < ends
        key = key << 9 | np.where(inside, data[np.minimum(at, n - 1)].astype(np.int64) + 1, 0)
    width, distinct = 7, 0
    while True:
        order = np.argsort(key)
        ordered = key[order]
        ranks = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if ranks[-1] in (distinct, n):
            return order if ranks[-1] == n else np.argsort(key, kind="stable")
        distinct = ranks[-1]
        rank = np.empty(n, np.int64)
        rank[order] = ranks
        at = places + width
        key = rank * (n + 1) + np.where(at < ends, rank[np.minimum(at, n - 1)], 0)
        width *= 2


def longest_matches(members: list[bytes]) -> np.ndarray:
    """For every byte of the joined members, how far the text from there to its member's end matches another place."""
    data = np.frombuffer(b"".join(members), np.uint8)
    n = len(data)
    if n < 2:
        return np.zeros(n, np.int64)
    sizes = np.array([len(m) for m in members])
    ends = np.repeat(np.cumsum(sizes), sizes)
    first = np.zeros(n, bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    order = suffix_order(data, ends)
    before = np.where(first, -1, np.concatenate([[-1], data[:-1].astype(np.int64)]))[order]
    # Boundary j lies between the suffixes of rank j and j + 1; a member's start always ends a run.
    cut = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    left, right = order[cut], order[cut + 1]
    sampled = common_prefix(running_hash(data), left, right, np.minimum(ends[left] - left, ends[right] - right))

    def streamed(places: np.ndarray, outermost: int) -> np.ndarray:
        """Carry the lengths sampled at ``places`` on to the bytes after them."""
        reach = np.full(n, -1)
        reach[places] = places + sampled
        reach[outermost] = outermost
        last = np.maximum.accumulate(np.where(reach >= 0, np.arange(n), 0))
        return reach[last] - np.arange(n)

    return np.maximum(np.maximum(streamed(right, order[0]), streamed(left, order[-1])), 0)
