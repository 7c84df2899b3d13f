"""Byte-pair merging of one piece of text with a heap and a linked list."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

#: How the supported vocabularies split text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_POSITION = (1 << 32) - 1


def merge_pairs(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merges adjacent symbols in place, lowest rank first, leftmost on ties.

    `pairs` maps left << 32 | right to the symbol made of both, whose number is
    also the rank. Swallowed symbols become -1. Returns the number of merges.
    Takes n log n steps for n symbols.
    """
    n, made = len(symbols), pairs.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [new << 32 | i for i in range(n - 1)
            if (new := made(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        i, new = entry & _POSITION, entry >> 32
        j = after[i]
        if symbols[i] < 0 or j >= n or made(symbols[i] << 32 | symbols[j]) != new:
            continue  # one of the two has been merged with something else
        symbols[i], symbols[j] = new, -1
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := made(new << 32 | symbols[k])) is not None:
                heappush(heap, pair << 32 | i)
        if (h := before[i]) >= 0 and (pair := made(symbols[h] << 32 | new)) is not None:
            heappush(heap, pair << 32 | h)
    return merges
