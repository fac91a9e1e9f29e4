"""Documents that hold passages of a benchmark, word for word or rephrased.

Benchmark passages are weighted by TF-IDF, with document counts from the whole corpus.
Singular value decompositions give every block of passages a latent space of its own,
wide enough for nearly all of each passage's weight, so a passage is found as well in a
large benchmark as in a small one. Every document is read as overlapping windows of words;
windows whose cosine with a passage is high enough are candidates. Long passages are
searched for in parts, since a window can't be much like all of one. A candidate is a
leak if the longest common subsequence covers most of the passage's words, and the
words that carry its answer are there too: those of the ``answer`` column if the
benchmark has one with words in it, else the passage's rarest.

The benchmark is a fixed query set that every task holds. Documents are cut into word
numbers once; all later passes read these.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.line_dedup import small_side
from fieldkit.llm.token_ids import few_rows_a_batch, give_back, slices, text_slices
from fieldkit.llm.words import words_of
from fieldkit.session import write_table

WINDOW = 64
#: Passages that share a latent space, and the least part of its squared length that each keeps there.
BLOCK = 200
KEPT = 0.95
#: Bytes of latent spaces that a task holds; the documents are read once for each such part of the benchmark.
SPACE_BYTES = 64_000_000
COSINE = 0.25
#: Least share of a passage's words, in order, and of its answer words.
SHARED, ANSWERED = 0.7, 0.6
ANSWER_WORDS = 5
#: About as many passages as every task can hold; a larger benchmark is searched for in so many at a time.
MOST_ITEMS = 100_000
#: Words of a passage that are searched for at once.
PART_WORDS = 2 * WINDOW
SLICE_BYTES = 2_000_000
#: Words whose vectors are summed at a time; so few stay in a processor's cache.
GATHERED = 1 << 11
#: Words this common (in e^-1 of all documents or more) are left out of the cosine, not of later checks.
LEAST_IDF = 1.0


class Benchmark:
    """Word numbers (from 1; 0 is a word of neither) of every passage and answer."""

    def __init__(self, ids: list[int], texts: list[str], answers: list[str | None]):
        at, edges, names = words_of([*texts, *(a or "" for a in answers)])
        self.ids, self.numbers = ids, {w: i + 1 for i, w in enumerate(names)}
        words = [at[a:b] + 1 for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.words, self.answers = words[:len(texts)], words[len(texts):]


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", "text", answer.alias("answer")).collect()
    return Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows], [r["answer"] for r in rows])


def numbered(docs: DataFrame, bench: Benchmark) -> DataFrame:
    """doc_id and its words as 32-bit numbers of the benchmark's vocabulary."""
    numbers = bench.numbers

    def run(batches):
        for batch in batches:
            for part, texts in text_slices(batch, SLICE_BYTES):
                at, edges, names = words_of(texts)
                codes = np.array([numbers.get(w, 0) for w in names] or [0], "<u4")[at]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"],
                    pa.array([codes[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                ], ["doc_id", "words"])

    return few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull()).mapInArrow(run, "doc_id long, words binary")


def _codes(batch) -> list[np.ndarray]:
    return [np.frombuffer(w, "<u4") for w in batch["words"].to_pylist()]


def inverse_frequency(rows: DataFrame, size: int) -> np.ndarray:
    """log(documents / documents with the word) of every word number; that of a word seen once for other words."""

    def run(batches):
        total, docs = np.zeros(size + 1, "i8"), 0
        for batch in batches:
            for words in _codes(batch):
                seen = np.zeros(size + 1, bool)
                seen[words] = True
                total += seen
                docs += 1
        total[0] = docs
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["word", "n"])

    found = rows.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(size + 1)
    counts[found["word"].to_numpy("i8")] = np.maximum(found["n"].to_numpy("f8"), 1)
    idf = np.log((counts[0] + 1) / counts)
    idf[0] = math.log(counts[0] + 1) / 2
    return idf


class LatentSpace:
    """The leading singular vectors of the TF-IDF matrix of some passages, and these passages in it."""

    def __init__(self, passages: list[np.ndarray], idf: np.ndarray):
        owner = np.repeat(np.arange(len(passages)), [len(w) for w in passages])
        words = np.concatenate(passages)
        size = np.sqrt(np.bincount(owner, idf[words] ** 2, len(passages)))
        owner, words = owner[idf[words] >= LEAST_IDF], words[idf[words] >= LEAST_IDF]
        names, at = np.unique(words, return_inverse=True)
        weights = np.zeros((len(passages), len(names)))
        np.add.at(weights, (owner, at), idf[words] / np.maximum(size, 1e-9)[owner])
        values, left = np.linalg.eigh(weights @ weights.T)
        values, left = np.maximum(values[::-1], 0), left[:, ::-1]
        kept = np.cumsum(left ** 2 * values, axis=1)
        rank = 1 + int((kept < KEPT * kept[:, -1:]).any(axis=0).sum())
        vectors = weights.T @ (left[:, :rank] / np.sqrt(np.maximum(values[:rank], 1e-12)))
        self.passages = (weights @ vectors).astype("f4")
        #: Row of ``vectors`` of every word number; row 0 is that of words without weight here.
        self.rows = np.zeros(len(idf), "i4")
        self.rows[names] = np.arange(1, len(names) + 1)
        self.vectors = np.concatenate([np.zeros((1, rank)), vectors * idf[names][:, None]]).astype("f4")


def common_words(passage: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, all passage words in one bit vector."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    state = full
    for w in words.tolist():
        if w in places:
            both = state & places[w]
            state = ((state + both) | (state - both)) & full
    return len(passage) - state.bit_count()


def window_vectors(words: np.ndarray, edges: np.ndarray, space: LatentSpace, idf: np.ndarray):
    """Text, first word and unit-length latent vector of the half-overlapping windows of each text."""
    half = WINDOW // 2
    counts = np.diff(edges)
    halves = np.maximum(-(-counts // half), 1)
    first = np.cumsum(halves) - halves
    owner = np.repeat(np.arange(len(counts)), counts)
    block = first[owner] + (np.arange(len(words)) - edges[:-1][owner]) // half
    size = np.bincount(block, weights=idf[words] ** 2, minlength=halves.sum())
    sums = np.zeros((halves.sum(), space.vectors.shape[1]), "f4")
    rows = space.rows[words]
    told = np.flatnonzero(rows)
    for a in range(0, len(told), GATHERED):
        part = told[a: a + GATHERED]
        heads = np.flatnonzero(np.diff(block[part], prepend=-1))
        sums[block[part[heads]]] += np.add.reduceat(space.vectors[rows[part]], heads)
    # A text's last half joins the one before it; a lone half is a window.
    text = np.repeat(np.arange(len(counts)), halves)
    place = np.arange(len(text)) - first[text]
    starts = np.flatnonzero((place < halves[text] - 1) | (halves[text] == 1))
    follow = np.minimum(starts + 1, len(text) - 1)
    paired = halves[text[starts]] > 1
    vectors = sums[starts]
    vectors[paired] += sums[follow[paired]]
    norm = np.sqrt(size[starts] + size[follow] * paired)
    vectors /= np.maximum(norm, 1e-9).astype("f4")[:, None]
    return text[starts], place[starts] * half, vectors


def in_parts(passage: np.ndarray) -> list[np.ndarray]:
    """The passage in equal parts of at most ``PART_WORDS`` words."""
    return np.array_split(passage, max(1, -(-len(passage) // PART_WORDS)))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine and shared (part of the passage's words found in order) of every leak.

    Null and empty texts and passages match nothing, rows without a doc_id are left
    out, a repeated id is reported once per passage, and other columns are ignored.
    """
    turns = -(-benchmark.count() // MOST_ITEMS)
    if turns <= 1:
        return _leaks(docs, benchmark)
    benchmark = benchmark.dropDuplicates()
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns))
    return reduce(DataFrame.union, (write_table(_leaks(docs, benchmark.where(turn == i)), docs.sparkSession, "benchmark_leaks") for i in range(turns))).groupBy(
        "doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("shared").alias("shared"))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    bench = read_benchmark(benchmark)
    schema = "doc_id long, item_id long, cosine double, shared double"
    if not bench.ids:
        return spark.createDataFrame([], schema)
    rows = write_table(numbered(docs, bench), spark, "benchmark_words")
    idf = inverse_frequency(rows, len(bench.numbers))
    keys = [a if len(a) else w[np.argsort(-idf[w], kind="stable")[:ANSWER_WORDS]]
            for a, w in zip(bench.answers, bench.words, strict=True)]
    items, ids = bench.words, bench.ids
    parts = [(item, part) for item, words in enumerate(items) for part in in_parts(words)]
    item_of = np.array([item for item, _ in parts])

    def search(low: int, spaces: list[LatentSpace]) -> DataFrame:
        """Leaks of the passages whose parts from number ``low`` on ``spaces`` hold."""
        def run(batches):
            for batch in batches:
                texts, doc_ids = _codes(batch), batch["doc_id"].to_pylist()
                for a, b in slices([len(t) for t in texts], 200_000):
                    words = np.concatenate(texts[a:b]).astype("i8")
                    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts[a:b]])])
                    out = []
                    for number, space in enumerate(spaces):
                        owner, start, vectors = window_vectors(words, edges, space, idf)
                        cosine = vectors @ space.passages.T
                        alike: dict[tuple[int, int], list[tuple[float, int]]] = {}
                        for w, p in zip(*np.nonzero(cosine >= COSINE), strict=True):
                            key = (int(owner[w]), int(item_of[low + number * BLOCK + p]))
                            alike.setdefault(key, []).append((min(float(cosine[w, p]), 1.0), int(start[w])))
                        for (text, item), windows in alike.items():
                            n = len(items[item])
                            # The window most like the passage may only share its words; the others are read too.
                            for near_by, at in sorted(set(windows), reverse=True):
                                near = texts[a + text][max(at - n, 0): at + WINDOW + n]
                                shared = common_words(items[item], near) / n
                                if shared >= SHARED and np.isin(keys[item], near).mean() >= ANSWERED:
                                    out.append((doc_ids[a + text], ids[item], near_by, shared))
                                    break
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["doc_id", "item_id", "cosine", "shared"])
                give_back()

        return rows.mapInArrow(run, schema)

    found, spaces, first = [], [], 0
    for low in range(0, len(parts), BLOCK):
        spaces.append(LatentSpace([part for _, part in parts[low: low + BLOCK]], idf))
        if sum(s.vectors.nbytes + s.rows.nbytes for s in spaces) >= SPACE_BYTES:
            found.append(write_table(search(first, spaces), spark, "benchmark_leaks"))
            spaces, first = [], low + BLOCK
    if spaces:
        found.append(search(first, spaces))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("shared").alias("shared"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows without an id stay."""
    found = leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    found = small_side(write_table(found, docs.sparkSession, "leaks"))
    return docs.join(found, docs["doc_id"] == found["_leak"], "left_anti")
