"""Training sequences of several context sizes, packed without padding.

Each document's ids (an end id last) are routed to the smallest context size that
holds them; documents beyond the longest context first fill whole windows. Sizes
are packed from the longest down: a piece opens a sequence, whole pieces of
shorter sizes fill its gap, largest first, and a last piece is cut to close it.
What a task has left at its end closes sequences of falling powers of two, so no
sequence holds padding. Sequences of one size are then dealt into step groups of
equal token counts whose attention costs (the pieces' squared lengths) are even.

Packing needs no shuffle: every task packs the documents it reads, a few million
ids at a time, and hands unfinished pieces on to its next ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.token_ids import few_rows_a_batch, text_slices, worker_encoder

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 17
#: Text encoded and packed at a time.
SLICE_BYTES = 8_000_000

Piece = tuple[int, int, int]  # document, first id, number of ids


class Shelves:
    """Pieces waiting for a sequence, by the smallest context size that holds them."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = tuple(sorted(contexts, reverse=True))
        self.waiting: dict[int, list[Piece]] = {c: [] for c in self.contexts}
        self.ids = dict.fromkeys(self.contexts, 0)

    def add(self, piece: Piece) -> None:
        if piece[2]:
            size = min(c for c in self.contexts if c >= piece[2])
            self.waiting[size].append(piece)
            self.ids[size] += piece[2]

    def take(self, size: int) -> Piece:
        piece = self.waiting[size].pop()
        self.ids[size] -= piece[2]
        return piece

    def fill(self, gap: int, below: int) -> list[Piece]:
        """Pieces from sizes up to ``below`` that add up to ``gap`` ids, or to all that there is."""
        found = []
        while gap:
            open_ = [c for c in self.contexts if c <= below and self.waiting[c]]
            if not open_:
                break
            size = next((c for c in open_ if c <= gap), open_[-1])
            doc, start, n = self.take(size)
            used = min(n, gap)
            found.append((doc, start, used))
            self.add((doc, start + used, n - used))
            gap -= used
        return found

    def sequences(self) -> Iterator[tuple[int, list[Piece]]]:
        """Full sequences; what fills none stays on the shelves."""
        for size in self.contexts:
            while self.waiting[size] and sum(self.ids[c] for c in self.contexts if c <= size) >= size:
                first = self.take(size)
                rest = self.fill(size - first[2], size // 2) if size > self.contexts[-1] else []
                missing = size - first[2] - sum(p[2] for p in rest)
                yield size, [first, *rest, *self.fill(missing, size)]

    def last(self) -> Iterator[tuple[int, list[Piece]]]:
        """The remaining pieces, as sequences of falling powers of two."""
        left = sum(self.ids.values())
        while left:
            size = min(1 << (left.bit_length() - 1), self.contexts[0])
            yield size, self.fill(size, self.contexts[0])
            left -= size


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A step number per sequence: one context size each, equal token counts, even attention cost."""
    sizes = np.array([s for s, _ in sequences], "i8")
    cost = np.array([sum(p[2] ** 2 for p in pieces) for _, pieces in sequences], "i8")
    steps, made = np.zeros(len(sizes), "i8"), 0
    for size in np.unique(sizes)[::-1]:
        mine = np.flatnonzero(sizes == size)
        mine = mine[np.argsort(-cost[mine], kind="stable")]
        groups = -(-len(mine) * int(size) // step_tokens)
        turn, place = np.divmod(np.arange(len(mine)), groups)
        steps[mine] = made + np.where(turn % 2 == 0, place, groups - 1 - place)
        made += groups
    return steps


def pack(docs: DataFrame, tokenizer: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text).

    doc_id, start (ids of the document before the piece), length, ids_crc32 (of the
    piece's ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id,
    offset (of the piece in its sequence), context (the sequence's size) and step.
    A null or empty text is one piece with the end id; repeated rows and null ids are
    packed like any other; other columns are ignored.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, context int, step long")

    def run(batches):
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shelves, kept, number = Shelves(contexts), {}, 0
        sequence = step = TaskContext.get().partitionId() << 40

        def rows(full):
            nonlocal sequence, step
            if not full:
                return
            groups, out = step_groups(full), []
            for i, (size, pieces) in enumerate(full):
                offset = 0
                for doc, start, n in pieces:
                    doc_id, ids = kept[doc]
                    out.append((doc_id, start, n, zlib.crc32(ids[4 * start: 4 * (start + n)]), len(ids) // 4,
                                sequence + i, offset, size, step + int(groups[i])))
                    offset += n
            sequence, step = sequence + len(full), step + int(groups.max()) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in batches:
            for part, texts in text_slices(batch, SLICE_BYTES):
                full = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                    kept[number] = (doc_id, memoryview(ids.astype("<u4").tobytes() + end))
                    n, start = len(ids) + 1, 0
                    while n - start >= shelves.contexts[0]:
                        full.append((shelves.contexts[0], [(number, start, shelves.contexts[0])]))
                        start += shelves.contexts[0]
                    shelves.add((number, start, n - start))
                    number += 1
                yield from rows(full + list(shelves.sequences()))
                waiting = {p[0] for pieces in shelves.waiting.values() for p in pieces}
                kept = {k: v for k, v in kept.items() if k in waiting}
        yield from rows(list(shelves.last()))

    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int32() if part.endswith(" int") else pa.int64() for part in schema.split(", ")]
    return few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
