"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

Byte-level vocabularies split a text at every space and line break that stands
alone between two other characters, and before a full stop or comma that follows no
other mark, so the ids of a text are those of its chunks in a row. A slice of texts
is cut into chunks at once, each different chunk is encoded once, and the ids are
laid out by chunk number. Texts with white space beside white space, or with a stop
or comma after another mark, are encoded whole.
"""

from __future__ import annotations

import ctypes
import os
import string
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000
#: The C library's numbers for two settings of its allocator, and their value in bytes.
MMAP_THRESHOLD, TRIM_THRESHOLD, LARGE_BLOCK = -3, -1, 4_000_000
#: Chunks held at most in each of two halves.
KEPT_CHUNKS = 120_000
#: Cut off the word before them, where they follow no other mark.
MARKS = (".", ",")
#: Characters cut into chunks at a time.
SLICE_CHARS = 8_000_000


class TextEncoder:
    """``encode(texts)`` gives each text's ids as an array of unsigned 32-bit integers."""

    def __init__(self, path: str, kept: int = KEPT_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        # A chunk of letters alone is one unit for the vocabulary's own split rule,
        # so cutting at spaces is enough and spares the pattern search. The vocabulary
        # writes bytes as characters: printable ones as they are, the rest from 256 on.
        self.usual, self.letters = self.whole.pre_tokenizer, pre_tokenizers.Split("Ġ", "merged_with_next")
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
        self.byte_names = {b: 256 + i for i, b in enumerate(hidden)}
        size = self.whole.get_vocab_size()
        self.spaced = np.array([(self.whole.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.breaks = np.zeros(size, bool)
        self.breaks[self.direct("\n")] = True
        self.kept = kept
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        give_back()  # what reading the file took

    def direct(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _apart(self, chunks: list[str], before: str, opens: np.ndarray, letters: bool = False) -> list[bytes]:
        """Ids of each chunk after the character ``before``, from one call; ``opens`` marks the ids that start with it."""
        if not chunks:
            return []
        text = before + before.join(chunks)
        if letters:
            text = text.encode().decode("latin-1").translate(self.byte_names)
            self.whole.pre_tokenizer = self.letters
        ids = self.direct(text)
        if letters:
            self.whole.pre_tokenizer = self.usual
        edges = [*(np.flatnonzero(opens[ids]) * 4).tolist(), 4 * len(ids)]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    def _learn(self, unseen: list[str]) -> None:
        """Ids of new chunks; those that start with a line break, stop or comma have no space before them."""
        cores, heads, marked, other, ends = {}, [], [], [], set()
        for w in unseen:
            core = w.rstrip(string.punctuation)
            if w[:1] in MARKS and w and not w[-1].isspace():
                marked.append(w)
            elif core.isalpha():
                cores[w] = core
                ends.add(w[len(core):])
            elif len(w) > 1 and w[0] == "\n" and not w[1].isspace() and not w[-1].isspace():
                heads.append(w)
            elif not w or w[0].isspace() or w[-1].isspace():
                self.chunks[w] = b""
            else:
                other.append(w)
        new = list(set(cores.values()).difference(self.chunks))
        self.chunks.update(zip(new, self._apart(new, " ", self.spaced, letters=True), strict=True))
        self.chunks.update(zip(other, self._apart(other, " ", self.spaced), strict=True))
        self.chunks.update(zip(heads, self._apart([w[1:] for w in heads], "\n", self.breaks), strict=True))
        self.chunks.update(zip(marked, (x[4:] for x in self._apart(marked, "\n", self.breaks)), strict=True))
        tails = sorted(ends - {""})
        ids = dict(zip(tails, (x[4:] for x in self._apart(tails, "\n", self.breaks)), strict=True))
        self.chunks.update({w: self.chunks[core] + ids[w[len(core):]] for w, core in cores.items() if w != core})

    def _slice(self, texts: list[str]) -> list[np.ndarray]:
        lines = pc.replace_substring(pa.array(["\n" + t for t in texts], pa.large_string()), "\n", " \n")
        for mark in MARKS:
            lines = pc.replace_substring(lines, mark, " " + mark)
        split = pc.split_pattern(lines, " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = list(map(self.chunks.get, words))
        unseen = [w for w, x in zip(words, found, strict=True) if x is None]
        if unseen:
            again = self.older.keys() & unseen
            self.chunks.update(zip(again, map(self.older.__getitem__, again), strict=True))
            self._learn([w for w in unseen if w not in again] if again else unseen)
            found = list(map(self.chunks.__getitem__, words))
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        n = sizes[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        laid = ids[np.repeat((starts[at] - ends[:-1]).astype("i4"), n) + np.arange(ends[-1], dtype="i4")]
        offsets = split.offsets.to_numpy()
        # The first chunk of a text is the empty one before its own added line break.
        marked = pc.is_in(pc.utf8_slice_codeunits(coded.dictionary, 0, 1), pa.array(MARKS, pa.large_string())).to_numpy(zero_copy_only=False)
        ended = pc.utf8_is_alnum(pc.utf8_slice_codeunits(coded.dictionary, -1)).to_numpy(zero_copy_only=False)
        odd = n == 0
        odd[1:] |= marked[at[1:]] & ~ended[at[:-1]]
        odd = np.concatenate([[0], np.cumsum(odd)])
        plain = odd[offsets[1:]] - odd[offsets[:-1] + 1] == 0
        return [laid[ends[a] + 1: ends[b]] if ok else self.direct(t)
                for t, a, b, ok in zip(texts, offsets[:-1], offsets[1:], plain, strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for a, b in slices([len(t) for t in texts], SLICE_CHARS):
            out += self._slice(texts[a:b])
            if len(self.chunks) > self.kept:
                # Chunks seen again move over from the older half; the others go with it.
                self.older, self.chunks = self.chunks, {}
        return out


def slices(sizes: list[int], most: int):
    """Cut ``range(len(sizes))`` into runs whose sizes sum to about ``most``."""
    start, total = 0, 0
    for i, n in enumerate(sizes):
        total += n
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def few_rows_a_batch(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that sends workers ``BATCH_ROWS`` rows at a time unless it is set otherwise.

    Texts are long, and Spark's usual 10,000 rows of them fill a worker and the
    executor's buffers."""
    spark = docs.sparkSession
    if spark.conf.get(BATCH_CONF, None) in (None, "10000"):
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))
    return docs


def text_slices(batch: pa.RecordBatch, most: int = SLICE_CHARS):
    """Slices of a batch with about ``most`` bytes of text each, and their texts; a null text is empty."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
    for a, b in slices(sizes, most):
        part = batch.slice(a, b - a)
        yield part, [t or "" for t in part["text"].to_pylist()]
    give_back()


def give_back() -> None:
    """Return freed memory to the system: workers live on, idle, beside the next tasks.

    From the first call on, the C library also returns every large block as soon as it
    is freed, instead of keeping it for the next one."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.mallopt(MMAP_THRESHOLD, LARGE_BLOCK)
        library.mallopt(TRIM_THRESHOLD, LARGE_BLOCK)
        library.malloc_trim(0)


def worker_encoder(path: str) -> TextEncoder:
    """The encoder that this worker process keeps from task to task."""
    kept = sys.modules.setdefault("_fieldkit_worker", types.ModuleType("_fieldkit_worker")).__dict__
    if path not in kept:
        kept[path] = TextEncoder(path)
    return kept[path]
