"""Exact removal of text that an earlier document already has, wherever it lies.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. A suffix array over every position would find these
strings; this one is sparse. Of all 16-byte grams in a string the one with the least
hash is its anchor, and equal strings have equal anchors at equal places, so it is
enough to compare the surroundings of anchors:

1. Every task lists its anchors with a hash of all bytes that a string around them can
   reach. They are shuffled by gram. Where these surroundings are equal, all but the
   earliest document's are covered.
2. Where a gram has several different surroundings, the earliest document's are read
   again and put into suffix order, and so are the strings within them. A string is
   covered if an earlier document has it.
3. The covered spans go back to their documents, which are cut.

Documents equal to an earlier one are settled beforehand: nothing of them is left.

Anchors travel as packed arrays, a few per task and shuffle partition.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.line_dedup import small_side
from fieldkit.llm.suffix_sort import as_words, sorted_groups
from fieldkit.llm.token_ids import few_rows_a_batch, slices, text_slices
from fieldkit.llm.words import mixed
from fieldkit.session import write_table

LENGTH = 50
GRAM = 16
REACH = LENGTH - GRAM
SLICE_BYTES = 1_000_000
#: Anchors whose surroundings are compared at a time.
SLICE_ANCHORS = 50_000


def _running(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` of every ``size`` neighbouring values, by doubling."""
    span = 1
    while span * 2 <= size:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - (size - span)], values[size - span:]) if size > span else values


def gram_hashes(data: bytes) -> np.ndarray:
    """A non-zero hash of the ``GRAM`` bytes at every place."""
    n = len(data) - GRAM + 1
    low, high = np.ndarray(n, "<u8", data, 0, (1,)), np.ndarray(n, "<u8", data, 8, (1,))
    return mixed(low * np.uint64(0x9E3779B97F4A7C15) ^ (high + np.uint64(0x632BE59BD9B4E019))) | np.uint64(1)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, text number, place and hash of the surroundings of the anchors of every string in ``texts``."""
    long = [i for i, t in enumerate(texts) if len(t) >= LENGTH]
    if not long:
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8")
    data = b"".join([texts[i] for i in long])
    sizes = np.array([len(texts[i]) for i in long])
    ends = np.cumsum(sizes)
    hashes = gram_hashes(data)
    least = _running(hashes, REACH + 1, np.minimum)
    # No string crosses from one text to the next.
    for end in ends[:-1]:
        least[max(end - LENGTH + 1, 0): end] = 0
    around = np.concatenate([np.zeros(REACH, "u8"), least, np.zeros(REACH, "u8")])
    at = np.flatnonzero(_running(around, REACH + 1, np.maximum) == hashes)
    owner = np.searchsorted(ends, at, side="right")
    start, end = (ends - sizes)[owner], ends[owner]
    # Grams that together cover what lies around the anchor, moved inward at a text's ends.
    around = np.minimum(at - start, REACH).astype("u8") * np.uint64(LENGTH + 1) + np.minimum(end - at, LENGTH).astype("u8")
    for shift in (*range(-REACH, 0, GRAM), *range(GRAM, REACH, GRAM), REACH):
        around = mixed(around + hashes[np.clip(at + shift, start, end - GRAM)])
    return hashes[at], np.array(long)[owner], at - start, around


def _packed(parts: int, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per partition with the arrays of the keys that belong there."""
    part = (keys >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = np.flatnonzero(np.diff(edges))
    cut = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), *(pa.array([v[edges[r]: edges[r + 1]].tobytes() for r in rows], pa.binary()) for v in cut.values())],
        ["part", *cut])


def _gathered(batches, types: dict[str, str]):
    """The arrays of one partition at a time, put together again."""
    held, where = {k: [] for k in types}, None
    for batch in batches:
        for i, part in enumerate(batch["part"].to_pylist()):
            if part != where and where is not None:
                yield {k: np.frombuffer(b"".join(v), types[k]) for k, v in held.items()}
                held = {k: [] for k in types}
            where = part
            for k in types:
                held[k].append(batch[k][i].as_py())
    if where is not None:
        yield {k: np.frombuffer(b"".join(v), types[k]) for k, v in held.items()}


def _texts(batches):
    """Slices of bounded size, and their texts as bytes."""
    for batch in batches:
        for part, texts in text_slices(batch, SLICE_BYTES):
            yield part, [t.encode("utf-8", "surrogatepass") for t in texts]


def _by_id(ids: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The different ids, and the packed values of each."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    heads = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return pa.array(ids[heads], pa.int64()), pa.array([x.tobytes() for x in np.split(values, heads[1:])], pa.binary())


def shared_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id with either spans that an earlier document has (``spans``), or anchors whose strings need comparing (``at``)."""

    def listed(batches):
        for batch, texts in _texts(batches):
            keys, owner, at, around = anchors(texts)
            # 48 bits of the gram's hash are enough beside all 64 of its surroundings', which alone say that text is equal.
            yield _packed(parts, keys, {"low": keys.astype("u4"), "high": (keys >> np.uint64(48)).astype("u2"), "around": around,
                                        "ids": np.array(batch["doc_id"].to_pylist(), "i8")[owner], "at": at.astype("u4")})

    def met(batches):
        for a in _gathered(batches, {"low": "u4", "high": "u2", "around": "u8", "ids": "i8", "at": "u4"}):
            keys = a["low"].astype("u8") | a["high"].astype("u8") << np.uint64(32)
            order = np.lexsort((a["around"], keys))
            keys, around, ids, at = keys[order], a["around"][order], a["ids"][order], a["at"][order].astype("i8")
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
            heads = np.flatnonzero(new_key | np.concatenate([[True], around[1:] != around[:-1]]))
            sizes = np.diff(np.append(heads, len(keys)))
            first = np.minimum.reduceat(ids, heads)
            tops = np.flatnonzero(new_key[heads])
            several = np.minimum.reduceat(first, tops) != np.maximum.reduceat(first, tops)
            several = np.repeat(np.repeat(several, np.diff(np.append(tops, len(heads)))), sizes)
            later = ids > np.repeat(first, sizes)
            if later.any():
                spans = np.column_stack([np.maximum(at[later] - REACH, 0), at[later] + LENGTH]).astype("u4")
                found = _by_id(ids[later], spans)
                yield pa.RecordBatch.from_arrays([*found, pa.nulls(len(found[0]), pa.binary())], ["doc_id", "spans", "at"])
            open_ = several & ~later
            if open_.any():
                found = _by_id(ids[open_], at[open_].astype("u4"))
                yield pa.RecordBatch.from_arrays([found[0], pa.nulls(len(found[0]), pa.binary()), found[1]], ["doc_id", "spans", "at"])

    grams = docs.mapInArrow(listed, "part int, low binary, high binary, around binary, ids binary, at binary").repartition(parts, "part")
    return grams.sortWithinPartitions("part").mapInArrow(met, "doc_id long, spans binary, at binary")


def _repeated_windows(keys: np.ndarray, context: np.ndarray, before: np.ndarray, after: np.ndarray,
                      owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bytes before the anchor of every string that a smaller ``owner`` has around the same gram.

    Equal strings have their anchor at the same place, so one place at a time is compared."""
    rows, lefts = [], []
    for left in range(REACH + 1):
        fits = np.flatnonzero((before >= left) & (after >= LENGTH - left))
        if not len(fits):
            continue
        order, group = sorted_groups(np.column_stack([keys[fits], as_words(context[fits, REACH - left: REACH - left + LENGTH])]))
        who = owner[fits[order]]
        earliest = np.minimum.reduceat(who, np.flatnonzero(np.diff(group, prepend=-1)))
        old = fits[order[who > earliest[group]]]
        rows.append(old)
        lefts.append(np.full(len(old), left))
    return (np.concatenate(rows), np.concatenate(lefts)) if rows else (np.zeros(0, "i8"), np.zeros(0, "i8"))


def by_gram(a: dict[str, np.ndarray], most: int = SLICE_ANCHORS):
    """The anchors of one partition in slices of about ``most``; those of one gram stay together."""
    order = np.argsort(a["keys"], kind="stable")
    keys = a["keys"][order]
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for low, high in slices(np.diff(edges).tolist(), most):
        mine = order[edges[low]: edges[high]]
        yield {k: v.reshape(len(keys), -1)[mine].reshape(-1) for k, v in a.items()}


def covered(a: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, start, end) of spans that an earlier document has, among the surroundings of one partition's anchors."""
    context = a["context"].reshape(-1, REACH + LENGTH)
    before, after, ids, at = (a[k].astype("i8") for k in ("before", "after", "ids", "at"))
    # The gram and how far the text reaches are part of what must be equal.
    shape = (before * 64 + after).astype("u8")
    words = np.column_stack([a["keys"], as_words(context), shape])
    order, group = sorted_groups(words)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.minimum.reduceat(ids[order], heads)
    whole = np.zeros(len(ids), bool)
    whole[order] = ids[order] > first[group]
    spans = [(ids[whole], (at - before)[whole], (at + after)[whole])]
    # Different surroundings of one gram: one row each, of the earliest document.
    rest = order[ids[order] == first[group]]
    group_of = np.zeros(len(ids), "i8")
    group_of[order] = group
    one = order[heads]
    same = a["keys"][one]
    lone = np.ones(len(one), bool)
    lone[1:] &= same[1:] != same[:-1]
    lone[:-1] &= same[1:] != same[:-1]
    some = np.flatnonzero(~lone)
    r, l = _repeated_windows(same[some], context[one[some]], before[one[some]], after[one[some]], first[some])
    if len(r):
        # Runs of strings that follow each other become one span before the anchor.
        order = np.lexsort((l, r))
        r, l = r[order], l[order]
        new = np.ones(len(r), bool)
        new[1:] = (r[1:] != r[:-1]) | (l[1:] != l[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(r)) - 1
        classes, near, far = some[r[begin]], l[begin], l[end]
        # The span holds for every anchor of the earliest document with these surroundings.
        members = rest[np.argsort(group_of[rest], kind="stable")]
        edges = np.searchsorted(group_of[members], np.append(classes, 0))[:-1], np.searchsorted(group_of[members], classes, side="right")
        n = edges[1] - edges[0]
        who = members[np.repeat(edges[0], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        spans.append((ids[who], at[who] - np.repeat(far, n), at[who] - np.repeat(near, n) + LENGTH))
    return tuple(np.concatenate(c) for c in zip(*spans, strict=True))


def per_document(rows: DataFrame, column: str, reduced) -> DataFrame:
    """One row per document with its packed values put together and ``reduced``, to be broadcast if small."""

    def run(batches):
        for batch in batches:
            values = [reduced(b"".join(x)).astype("u4").tobytes() for x in batch[column].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.binary())], ["doc_id", column])

    whole = rows.groupBy("doc_id").agg(F.collect_list(column).alias(column)).mapInArrow(run, f"doc_id long, {column} binary")
    return small_side(write_table(whole, rows.sparkSession, "text_places"), column)


def covered_spans(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id and its maximal spans as packed (start, end) pairs of byte places."""
    shared = write_table(shared_anchors(docs, parts), docs.sparkSession, "shared_anchors")
    marked = per_document(shared.where("at is not null").select("doc_id", "at"), "at", lambda at: np.unique(np.frombuffer(at, "u4")))

    def surroundings(batches):
        for batch, texts in _texts(batches):
            places = [np.frombuffer(x, "u4").astype("i8") for x in batch["at"].to_pylist()]
            places = [p[p + GRAM <= len(t)] for p, t in zip(places, texts, strict=True)]
            n = np.array([len(p) for p in places])
            owner, at = np.repeat(np.arange(len(texts)), n), np.concatenate(places)
            sizes = np.array([len(t) for t in texts])
            pad = bytes(LENGTH)
            data = pad + pad.join(texts) + pad
            start = np.cumsum(sizes + LENGTH) - sizes
            place = start[owner] + at
            context = np.frombuffer(data, "u1")[place[:, None] + np.arange(-REACH, LENGTH)]
            keys = gram_hashes(data)[place]
            yield _packed(parts, keys, {
                "keys": keys, "ids": np.array(batch["doc_id"].to_pylist(), "i8")[owner], "at": at.astype("u4"), "context": context,
                "before": np.minimum(at, REACH).astype("u1"), "after": np.minimum(sizes[owner] - at, LENGTH).astype("u1")})

    def spans(batches):
        kinds = {"keys": "u8", "ids": "i8", "at": "u4", "context": "u1", "before": "u1", "after": "u1"}
        for a in (part for whole in _gathered(batches, kinds) for part in by_gram(whole)):
            ids, start, end = covered(a)
            if len(ids):
                yield pa.RecordBatch.from_arrays([*_by_id(ids, np.column_stack([start, end]).astype("u4"))], ["doc_id", "spans"])

    near = docs.join(marked, "doc_id").mapInArrow(
        surroundings, "part int, keys binary, ids binary, at binary, context binary, before binary, after binary")
    inner = near.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(spans, "doc_id long, spans binary")
    found = shared.where("spans is not null").select("doc_id", "spans").union(inner)
    return per_document(found, "spans", lambda spans: merged(np.frombuffer(spans, "u4").reshape(-1, 2)))


def whole_copies(docs: DataFrame) -> DataFrame:
    """doc_id and n_bytes of documents of at least ``LENGTH`` bytes that equal one with a smaller id."""
    rows = docs.select("doc_id", F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(7), "text").alias("b"))
    rows = write_table(rows.where(F.col("n_bytes") >= LENGTH), docs.sparkSession, "text_hashes")
    firsts = rows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    return rows.join(firsts, ["a", "b"]).where("doc_id > first").select("doc_id", "n_bytes").distinct()


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) as maximal runs in order; touching ones are one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    heads = np.flatnonzero(new)
    return np.column_stack([spans[heads, 0], reach[np.append(heads[1:], len(spans)) - 1]])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without text that an earlier one has.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the bytes
    left, which can start or end within a character) and kept_sha256. Null texts count
    as empty and rows without an id keep their text. Rows that repeat an id are read as
    one document whose texts lose the spans of both; if they equal an earlier document,
    one row stands for them. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text")
    copies = write_table(whole_copies(docs), docs.sparkSession, "whole_copies")
    known = small_side(copies.select(F.col("doc_id").alias("_copy"), F.col("n_bytes").alias("_bytes")))
    # A repeated id can belong to a copy and to another text; only the copy is settled.
    docs = docs.join(known, (F.col("doc_id") == F.col("_copy")) & (F.octet_length("text") == F.col("_bytes")), "left_anti")
    gone = covered_spans(docs.where(F.col("doc_id").isNotNull()), parts)
    settled = copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                            F.lit(b"").alias("kept"), F.sha2(F.lit(b""), 256).alias("kept_sha256"))

    def cut(batches):
        for batch, texts in _texts(batches):
            rows = []
            for text, packed in zip(texts, batch["spans"].to_pylist(), strict=True):
                runs = np.zeros((0, 2), "i8")
                if packed:
                    runs = np.minimum(np.frombuffer(packed, "u4").reshape(-1, 2).astype("i8"), len(text))
                    runs = runs[runs[:, 0] < runs[:, 1]]
                edges = [0, *runs.reshape(-1).tolist(), len(text)]
                kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                rows.append((len(text), len(text) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()), strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    rest = docs.join(gone, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return rest.union(settled)
