"""Hashed words and word runs of many texts at a time."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_EDGES = string.punctuation + "«»“”‘’„…–—¿¡"


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Word numbers of all texts in a row, each text's edges among them, and the words.

    Words stand between white space, in lower case and without marks at their ends;
    what consists of marks alone is no word.
    """
    split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    coded = split.values.dictionary_encode()
    raw = [w.strip(_EDGES).lower() for w in coded.dictionary.to_pylist()]
    codes, names = pd.factorize(np.array(raw, object)) if raw else (np.zeros(0, "i8"), np.zeros(0, object))
    at = codes[coded.indices.to_numpy()] if raw else np.zeros(0, "i8")
    empty = np.flatnonzero(names == "")
    edges = split.offsets.to_numpy()
    if len(empty):
        real = at != empty[0]
        edges = np.concatenate([[0], np.cumsum(real)])[edges]
        at = at[real]
    return at, edges, list(names)


def word_hashes(names: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(names, object), categorize=False) if names else np.zeros(0, "u8")


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the number of the text each is from.

    A text of fewer words has one run of all of them; one without words has none.
    """
    at, edges, names = words_of(texts)
    hashed = np.concatenate([word_hashes(names)[at], np.zeros(size, "u8")])
    counts = np.diff(edges)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(at)) - edges[:-1][owner]
    left = counts[owner] - place
    run = np.zeros(len(at), "u8")
    for i in range(size):
        run = mixed(run + np.where(left > i, hashed[i: i + len(at)], np.uint64(0)) + np.uint64(i + 1))
    whole = (left >= size) | (place == 0)
    return run[whole], owner[whole]
