"""Deep-shallow sorting of equally long byte strings, eight bytes at a time.

The shallow phase is a multikey sort: strings are split by their first word, each
part by the next, down to a fixed depth. Parts that still hold several strings have
long common prefixes, and comparing those again would waste the work. The deep phase
treats each as a blind trie: it finds the word where a part first branches, skips all
before it, and splits the part there only. A part that branches nowhere is a set of
equal strings and is done without being compared pair by pair.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 2


def as_words(strings: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of big-endian words, padded with zeros, so that word order is byte order."""
    n, size = strings.shape
    padded = np.zeros((n, -(-size // 8) * 8), "u1")
    padded[:, :size] = strings
    return padded.view(">u8").astype("u8")


def _split(order: np.ndarray, part: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``order`` within their ``part`` by ``word`` and number the finer parts."""
    sort = np.lexsort((word, part))
    order, part, word = order[sort], part[sort], word[sort]
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (word[1:] != word[:-1])
    return order, np.cumsum(new) - 1


def sorted_groups(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and a number per place that is shared by equal strings."""
    n, depth = words.shape
    order, part = np.arange(n), np.zeros(n, "i8")
    for level in range(min(SHALLOW_WORDS, depth)):
        order, part = _split(order, part, words[order, level])
    open_ = np.ones(n, bool)
    while open_.any() and depth > SHALLOW_WORDS:
        at = np.flatnonzero(open_)
        heads = np.flatnonzero(np.diff(part[at], prepend=-1))
        sizes = np.diff(np.append(heads, len(at)))
        branch = np.full(len(heads), depth)
        many = sizes > 1
        for level in range(depth - 1, SHALLOW_WORDS - 1, -1):
            word = words[order[at], level]
            differs = np.maximum.reduceat(word, heads) != np.minimum.reduceat(word, heads)
            branch[differs & many] = level
        level = np.repeat(branch, sizes)
        open_[at[level == depth]] = False
        at, level = at[level < depth], level[level < depth]
        if not len(at):
            break
        finer, piece = _split(order[at], part[at], words[order[at], level])
        order[at] = finer
        # Parts keep their place; finer ones are numbered between them.
        step = np.zeros(n, "i8")
        new = np.flatnonzero(np.diff(piece, prepend=-1))
        step[at[new]] = 1
        old = np.ones(n, bool)
        old[1:] = part[1:] != part[:-1]
        part = np.cumsum(old | (step > 0)) - 1
    return order, part
