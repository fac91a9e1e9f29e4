"""Classes of equal and near-equal documents.

A document is the weighted set of its five-word runs. Dart signatures of these sets
are cut into bands; documents that agree on a whole band meet in a group, and there
whole signatures are compared. Equal texts are first reduced to one, so a group
holds different texts only, and groups with the same members are compared once.
Where signatures leave doubt, the sets themselves decide; only the sets of documents
in doubt are made for that, in a second pass.
Within a group a document is compared with those it is not yet connected to, the
most typical document first, so a large group of near copies takes a few passes
and no list of all its pairs. Links join into classes across groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.components import components
from fieldkit.llm.dart_minhash import signatures
from fieldkit.llm.line_dedup import small_side
from fieldkit.llm.token_ids import few_rows_a_batch, give_back, text_slices
from fieldkit.llm.words import mixed, shingles
from fieldkit.session import write_table

WORDS = 5
SIMILARITY = 0.8
#: Coordinates of a signature. The estimated similarity has a standard error of 0.02 at 0.8.
COORDINATES = 400
#: Bands and rows per band: two documents of similarity 0.8 miss each other once in 14,000 times.
BANDS, ROWS = 24, 5
#: Four standard errors: estimates this close to the wanted similarity are settled by the sets.
DOUBT = 0.08
SLICE_BYTES = 1_000_000
#: Documents compared at a time; a larger group is cut into blocks, and every two blocks are compared.
GROUP_ROWS = 50_000


def runs_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word runs of all texts, sorted within each text, the text of each, and where a new run starts."""
    runs, owner = shingles(texts, WORDS)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    return runs, owner, np.flatnonzero(np.diff(runs, prepend=0).astype(bool) | (np.diff(owner, prepend=-1) != 0))


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, text digest, band keys and signature; documents without words have no keys."""

    def run(batches):
        for batch in batches:
            for part, texts in text_slices(batch, SLICE_BYTES):
                ids, n = part["doc_id"].to_pylist(), len(texts)
                runs, owner, new = runs_of(texts)
                weights = np.diff(np.append(new, len(runs))).astype("f8")
                darts = signatures(runs[new], weights, owner[new], n, COORDINATES)
                keys = np.zeros((n, BANDS), "u8")
                for row in range(ROWS):
                    keys = mixed(keys + darts[:, row: BANDS * ROWS: ROWS] + np.arange(BANDS, dtype="u8"))
                small = (darts >> np.uint64(40)).astype("u1")
                digests = [hashlib.blake2b((t or f"\0{d}").encode("utf-8", "surrogatepass"), digest_size=16).digest()
                           for d, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array([k if d[0] else [] for k, d in zip(keys.astype("i8").tolist(), darts, strict=True)], pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in small], pa.binary()),
                ], ["doc_id", "digest", "keys", "signature"])

    return few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull()).mapInArrow(
        run, "doc_id long, digest binary, keys array<long>, signature binary")


def run_sets(docs: DataFrame) -> DataFrame:
    """doc_id and ``elements``, the sorted set of the text's word runs as 32 bits of each one's hash.

    The n-th occurrence of a run is an element of its own, so plain sets stand for weighted ones."""

    def run(batches):
        for batch in batches:
            for part, texts in text_slices(batch, SLICE_BYTES):
                runs, owner, new = runs_of(texts)
                again = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
                elements = (mixed(runs + again.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("u4")
                edges = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(
                    [np.sort(elements[i:j]).tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], ["doc_id", "elements"])

    return few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, elements binary")


def similarity_of(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / max(len(both) - shared, 1)


def group_links(rows: np.ndarray, least: float, classes: np.ndarray, sets: list[bytes] | None = None,
                doubt: float = DOUBT) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Links that connect each class of near documents, the class of each row, and the rows still in doubt.

    ``classes`` are those known before. Without ``sets``, only clear signatures link, and
    a row is in doubt if its signature leaves open whether it belongs to another class."""
    n = len(rows)
    classes, links, doubtful = classes.copy(), [], np.zeros(n, bool)
    order = np.arange(n)
    if n > 8:
        usual = np.array([np.bincount(column).argmax() for column in rows.T], "u1")
        order = np.argsort(-(rows == usual).sum(axis=1), kind="stable")
    for at in order:
        apart = np.flatnonzero(classes != classes[at])
        if not len(apart):
            break
        agree = (rows[apart] == rows[at]).mean(axis=1)
        agree = (agree - 1 / 256) / (1 - 1 / 256)
        near = apart[agree >= least + doubt]
        open_ = apart[(agree >= least - doubt) & (agree < least + doubt)]
        if sets:
            mine, linked = np.frombuffer(sets[at], "u4"), set(classes[near].tolist())
            settled = []
            for x in open_.tolist():
                if classes[x] not in linked and similarity_of(mine, np.frombuffer(sets[x], "u4")) >= least:
                    linked.add(classes[x])
                    settled.append(x)
            near = np.concatenate([near, np.array(settled, near.dtype)])
        elif len(open_):
            doubtful[open_] = doubtful[at] = True
        if len(near):
            joined, first = np.unique(classes[near], return_index=True)
            links += [(at, x) for x in near[first]]
            classes[np.isin(classes, joined)] = classes[at]
    return links, classes, doubtful & (classes != classes[0]).any()


def in_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` (group, n, doc_id) with groups of over ``GROUP_ROWS`` documents as one group for every two of their blocks."""
    blocks = F.ceil(F.col("n") * 2 / GROUP_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda i: i != mine)
    pairs = F.when(blocks <= 2, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda i: F.least(i, mine).cast("long") * blocks + F.greatest(i, mine)))
    return groups.select("group", "doc_id", F.explode(pairs).alias("pair")).select(F.xxhash64("group", "pair").alias("group"), "doc_id")


def links(groups: DataFrame, least: float) -> DataFrame:
    """Links (a, b) among the documents of each group (group, doc_id, signature, and known and elements if there are any).

    Where there are no elements, a document in doubt is a row too: a, the class found
    for it in its group as b, and the group."""
    exact = "elements" in groups.columns

    def run(batches):
        found, held, where = [], [], None

        def close():
            if len(held) > 1:
                ids, rows, known, sets = zip(*held, strict=True)
                classes = np.unique(known, return_inverse=True)[1] if exact else np.arange(len(ids))
                pairs, classes, doubtful = group_links(
                    np.frombuffer(b"".join(rows), "u1").reshape(len(ids), -1), least, classes, sets if exact else None)
                found.extend((ids[a], ids[b], None) for a, b in pairs)
                found.extend((ids[a], int(classes[a]), where) for a in np.flatnonzero(doubtful))
            held.clear()

        def batch_of():
            made = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b", "group"])
            found.clear()
            return made

        for batch in batches:
            for group, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != where:
                    close()
                    where = group
                held.append(row)
            if found:
                yield batch_of()
            give_back()
        close()
        if found:
            yield batch_of()

    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = groups.select("group", "doc_id", "signature", *(
        F.col(c) if exact else F.lit(None).cast(t).alias(c) for c, t in (("known", "long"), ("elements", "binary"))))
    return rows.repartition(parts, "group").sortWithinPartitions("group", "doc_id").mapInArrow(run, "a long, b long, group long")


def near_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every document: the least doc_id among its near copies.

    Equal texts share a class. Null and empty texts, and texts without near copies,
    are classes of their own. Rows without an id are left out; a repeated id is one
    document. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = write_table(signed(docs), spark, "signatures")
    texts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "keys", "signature")).alias("first"))
    texts = write_table(texts.select("digest", "first.*"), spark, "signatures")
    key = Window.partitionBy("key")
    met = texts.select("doc_id", F.explode("keys").alias("key")).withColumns({
        "n": F.count("doc_id").over(key), "members": F.bit_xor(F.xxhash64("doc_id")).over(key),
    }).where("n > 1").select(F.xxhash64("n", "members").alias("group"), "n", "doc_id").distinct()
    signatures_ = texts.select("doc_id", "signature")
    clear = write_table(links(in_blocks(met).join(signatures_, "doc_id"), similarity), spark, "near_links")
    doubtful = clear.where("group is not null").select("group", F.col("a").alias("doc_id"), F.col("b").alias("known"))
    # Texts are shuffled only if the documents in doubt are too many to broadcast.
    asked = small_side(write_table(doubtful.select(F.col("doc_id").alias("_asked")).distinct(), spark, "doubtful"))
    sets = write_table(run_sets(docs.join(asked, F.col("doc_id") == F.col("_asked"), "left_semi")), spark, "run_sets")
    settled = links(doubtful.join(signatures_, "doc_id").join(sets, "doc_id"), similarity)
    classes = components(clear.where("group is null").union(settled).select("a", "b"))
    named = texts.select("digest", F.col("doc_id").alias("id")).join(classes, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("class_id"))
    # One id can carry several texts; their classes are then one.
    return rows.select("doc_id", "digest").join(named, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller doc_id.

    Rows without an id stay.
    """
    copies = near_classes(docs, similarity).where("doc_id <> class_id").select(F.col("doc_id").alias("_copy"))
    copies = small_side(write_table(copies, docs.sparkSession, "copies"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
