"""Weighted min-wise signatures from hashed darts.

Every element owns a strip as wide as its weight, and darts fall on it at a rate of
one per unit of width and time. Where and when they fall follows from hashes of the
element alone, so two sets see the same darts wherever both have weight. Each dart
hits one of ``k`` coordinates, and a set keeps the earliest dart of each: two sets
agree on a coordinate with the probability of their weighted Jaccard similarity.
Darts are only followed until about k ln k + 2k have fallen on the whole set, so the
work is in proportion to the elements plus that number, not to their product.
"""

from __future__ import annotations

import math

import numpy as np

from fieldkit.llm.words import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """The (sets, k) dart ids of ``sets`` weighted sets; 0 throughout for an empty set.

    ``elements`` are distinct 64-bit hashes within each set, ``owner`` the set of each.
    """
    out = np.zeros((sets, k), "u8")
    total = np.bincount(owner, weights=weights, minlength=sets)
    todo, darts = np.flatnonzero(total > 0), k * math.log(k) + 2 * k
    while len(todo):
        until = np.zeros(sets)
        until[todo] = darts / total[todo]
        mine = until[owner] > 0
        out[todo] = _earliest(elements[mine], weights[mine], owner[mine], until, sets, k)[todo]
        todo, darts = todo[(out[todo] == 0).any(axis=1)], 2 * darts
    return out


def _earliest(elements, weights, owner, until, sets, k):
    # Strips are cut into cells of width one; the last may be narrower.
    cells = np.ceil(weights).astype("i8")
    element = np.repeat(np.arange(len(elements)), cells)
    number = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    state = mixed(elements[element] + number.astype("u8") * _STEP)
    width = np.minimum(weights[element] - number, 1.0)
    base, end = owner[element] * k, until[owner[element]]
    time = np.zeros(len(element))
    first, kept = np.full(sets * k, np.inf), np.zeros(sets * k, "u8")
    while len(state):
        state = mixed(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype("f8") + 0.5) / 2 ** 53)
        on = time <= end
        state, time, width, base, end = state[on], time[on], width[on], base[on], end[on]
        dart = mixed(state ^ _STEP) | np.uint64(1)
        slot = base + ((dart >> np.uint64(32)) % np.uint64(k)).astype("i8")
        hit = ((dart & np.uint64(0xFFFFFFFF)).astype("f8") / 2 ** 32) < width
        slot, when, dart = slot[hit], time[hit], dart[hit]
        np.minimum.at(first, slot, when)
        best = first[slot] == when
        kept[slot[best]] = dart[best]
    return kept.reshape(sets, k)
