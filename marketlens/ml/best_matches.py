"""Finds the vectors with the largest inner products exactly, without scoring all pairs.

Near vectors lie in one leaf, and a leaf's smallest and largest values per axis
bound what any of its vectors can score. Leaves that can't reach the best
scores found so far are left out.
"""

from __future__ import annotations

import numpy as np

#: Vectors of one leaf, and queries answered together.
LEAF, QUERIES_AT_ONCE = 128, 256
#: Leaves scored in the first step and in a later one, which take twice as many each time.
FIRST_LEAVES, MOST_LEAVES = 8, 64


def near_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which every `leaf` vectors are near each other: halves along the widest axis."""
    order, parts = np.arange(len(vectors)), [(0, len(vectors))]
    while parts:
        low, high = parts.pop()
        if high - low > leaf:
            own = vectors[order[low:high]]
            middle = leaf * (-(-(high - low) // leaf) // 2)
            halves = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], middle)
            order[low:high] = order[low:high][halves]
            parts += [(low, low + middle), (low + middle, high)]
    return order


def best_matches(queries: np.ndarray, vectors: np.ndarray, k: int, barred: tuple[np.ndarray, np.ndarray]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the `k` best vectors of each query, in any order.

    `barred` are pairs (query, vector) that don't count. Where fewer than `k` vectors are left,
    scores are -inf. Which of equal scores come in at the end is open.
    """
    found = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf, np.float32)
    if not len(vectors):
        return found
    order = near_order(vectors, LEAF)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    vectors = vectors[order]
    borders = np.arange(0, len(vectors), LEAF)
    low, high = np.minimum.reduceat(vectors, borders), np.maximum.reduceat(vectors, borders)
    # Sums are rounded, so bounds get some room.
    room = 4e-6 * np.linalg.norm(vectors, axis=1).max()

    alike = near_order(queries, QUERIES_AT_ONCE)
    turn = np.empty(len(alike), np.int64)
    turn[alike] = np.arange(len(alike))
    by_turn = np.argsort(turn[barred[0]])
    barred_turn, barred_place = turn[barred[0]][by_turn], place[barred[1]][by_turn]
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        rows = alike[first:first + QUERIES_AT_ONCE]
        own = slice(*np.searchsorted(barred_turn, [first, first + len(rows)]))
        numbers, scores = _search(queries[rows], vectors, low, high, room, k,
                                  barred_turn[own] - first, barred_place[own])
        found[0][rows], found[1][rows] = order[numbers], scores
    return found


def _search(queries, vectors, low, high, room, k, barred_query, barred_place):
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += room * np.linalg.norm(queries, axis=1)[:, None]
    promise = bounds.max(axis=0)
    numbers, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf, np.float32)
    unseen, step = np.ones(len(low), bool), FIRST_LEAVES
    column = np.full(len(low), -1)
    while True:
        least = scores.min(axis=1, keepdims=True)
        leaves = np.flatnonzero(unseen & (bounds > least).any(axis=0))
        if not len(leaves):
            return numbers, scores
        if len(leaves) > step:
            leaves = leaves[np.argpartition(-promise[leaves], step)[:step]]
        unseen[leaves] = False
        at = np.add.outer(leaves * LEAF, np.arange(LEAF)).ravel()
        new = queries @ vectors[np.minimum(at, len(vectors) - 1)].T
        new[:, at >= len(vectors)] = -np.inf
        column[:] = -1
        column[leaves] = np.arange(len(leaves)) * LEAF
        here = column[barred_place // LEAF] >= 0
        new[barred_query[here], column[barred_place[here] // LEAF] + barred_place[here] % LEAF] = -np.inf
        useful = np.flatnonzero((new > least).any(axis=0))
        scores = np.hstack([scores, new[:, useful]])
        numbers = np.hstack([numbers, np.broadcast_to(at[useful], (len(queries), len(useful)))])
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        scores, numbers = np.take_along_axis(scores, best, 1), np.take_along_axis(numbers, best, 1)
        step = min(2 * step, MOST_LEAVES)
