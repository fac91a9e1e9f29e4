"""Phrases that occur more often than their parts suggest, counted over a whole corpus.

Corpora repeat themselves: copied documents, licence lines, templates. So texts are
first cut into chunks by prefix-free parsing. A chunk ends wherever two neighbouring
tokens have a certain hash, and the next one starts with the same two tokens, so equal
passages give equal chunks wherever they stand. Each different chunk is kept once, with
its frequency, and phrases are counted inside the different chunks, weighted by it. A
phrase belongs to the chunk that holds it from before its last two tokens, so none in
the overlap of two chunks counts twice.

Phrases of up to three words then take two passes over the chunks. The first counts
hashed word pairs; those frequent enough set bits of a filter of fixed size. The second
counts words, pairs in the filter and triples of two such pairs, by their text. False
hits of the filter only cost time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.token_ids import few_rows_a_batch, give_back, slices
from fieldkit.llm.words import mixed
from fieldkit.session import write_table

#: Ends a piece of text; phrases don't cross it.
BREAK = b"\n"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")
OVERLAP = 2
#: One pair of tokens in so many ends a chunk.
CHUNK_TOKENS = 64
#: Bits of the filter of frequent pairs: 32 MB, whatever the corpus.
FILTER_BITS = 1 << 28
SLICE_BYTES = 4_000_000
UNKNOWN_LANG = "und"


class Tokens:
    """Words and breaks of many texts in a row: ``names[codes]``; text i is ``edges[i]`` to ``edges[i + 1]``."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, b" ")
        coded = split.values.dictionary_encode()
        self.names, self.codes = coded.dictionary, coded.indices.to_numpy()
        real = pc.not_equal(self.names, b"").to_numpy(zero_copy_only=False)[self.codes]
        self.edges = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        self.codes = self.codes[real]
        self.is_word = pc.not_equal(self.names, BREAK).to_numpy(zero_copy_only=False)[self.codes]
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.edges))

    def hashes(self) -> np.ndarray:
        return pd.util.hash_array(np.array(self.names.to_pylist(), object), categorize=False)[self.codes]

    def inside(self) -> np.ndarray:
        """Whether a token stands before the last two of its text, which the next chunk has too."""
        return np.arange(len(self.codes)) < self.edges[1:][self.owner] - OVERLAP


def pair_hashes(hashes: np.ndarray, lang: str) -> np.ndarray:
    """A hash of every token with the next one; the last token stands alone."""
    seed = pd.util.hash_array(np.array([lang], object))[0]
    return mixed(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)) + seed)


def chunks_of(texts: list[bytes], langs: pa.Array) -> pa.Table:
    """The different chunks of some texts: lang, chunk, its own words and its frequency."""
    marked = [t.translate(PLAIN).replace(BREAK, b" \n ") + b" \n \n" for t in texts]
    tokens = Tokens(pa.array(marked, pa.binary()))
    starts = (pair_hashes(tokens.hashes(), "") % np.uint64(CHUNK_TOKENS) == 0)
    starts[tokens.edges[:-1]] = True
    starts = np.flatnonzero(starts & tokens.inside())
    if not len(starts):
        return pa.table({"lang": pa.array([], pa.string()), "chunk": pa.array([], pa.binary()),
                         "words": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    owner = tokens.owner[starts]
    last = np.append(owner[1:] != owner[:-1], True)
    ends = np.where(last, tokens.edges[1:][owner] - OVERLAP, np.append(starts[1:], 0))
    sizes = ends - starts + OVERLAP
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    words = np.concatenate([[0], np.cumsum(tokens.is_word)])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.names.take(pa.array(tokens.codes[at]))), b" ")
    found = pa.table({"lang": langs.take(pa.array(owner)), "chunk": joined, "words": words[ends] - words[starts]})
    counted = found.group_by(["lang", "chunk"], use_threads=False).aggregate([("words", "min"), ("words", "count")])
    return counted.rename_columns(["lang", "chunk", "words", "n"])


def parsed(docs: DataFrame) -> DataFrame:
    """The different chunks of all texts by lang, as a written table: lang, chunk, words and n."""

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in slices([len(t) for t in texts], SLICE_BYTES):
                yield from chunks_of(texts[a:b], batch["lang"].slice(a, b - a)).cast(layout).to_batches()
            give_back()

    layout = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("words", pa.int64()), ("n", pa.int64())])
    rows = few_rows_a_batch(docs).select("text", F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"))
    chunks = rows.mapInArrow(run, "lang string, chunk binary, words long, n long")
    return write_table(chunks.groupBy("lang", "chunk").agg(F.min("words").alias("words"), F.sum("n").alias("n")), docs.sparkSession, "chunks")


def _by_lang(batches) -> Iterator[tuple[str, Tokens, np.ndarray]]:
    """The tokens of chunks of one language at a time, and each token's weight (0 where the next chunk counts it)."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            mine = batch.filter(pc.equal(langs.indices, code))
            for a, b in slices(pc.binary_length(mine["chunk"]).to_pylist(), SLICE_BYTES):
                tokens = Tokens(mine["chunk"].slice(a, b - a))
                yield lang, tokens, np.where(tokens.inside(), mine["n"].slice(a, b - a).to_numpy()[tokens.owner], 0)
        give_back()


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different key's first place, its total weight, and the number of every key."""
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(first), "i8")
    np.add.at(total, number, weights)
    return first, total, number


def frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, set for every pair of words seen ``least`` times or more in its lang."""

    def run(batches):
        for lang, tokens, weight in _by_lang(batches):
            pair = tokens.is_word & np.append(tokens.is_word[1:], False) & (weight > 0)
            keys = pair_hashes(tokens.hashes(), lang)[pair].view("i8")
            first, total, _ = summed(keys, weight[pair])
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(total)], ["pair", "n"])

    pairs = chunks.select("lang", "chunk", "n").mapInArrow(run, "pair long, n long")
    often = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("pair", F.lit(FILTER_BITS))
    # The driver gets one row for every 64 bits at most.
    words = often.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, "i8")
    found[words["at"].to_numpy()] = words["bits"].to_numpy()
    return found


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and n of all words and phrases of two and three words seen ``least`` times or more."""
    spark = chunks.sparkSession
    pairs = spark.sparkContext.broadcast(frequent_pairs(chunks, least))

    def run(batches):
        for lang, tokens, weight in _by_lang(batches):
            codes, counted = tokens.codes.astype("i8"), tokens.is_word & (weight > 0)
            bits = (pair_hashes(tokens.hashes(), lang) % np.uint64(FILTER_BITS)).astype("i8")
            known = (pairs.value[bits >> 6] >> (bits & 63) & 1).astype(bool)
            known &= tokens.is_word & np.append(tokens.is_word[1:], False)
            texts = lambda at, size: pc.binary_join_element_wise(
                *(tokens.names.take(pa.array(codes[at + i])) for i in range(size)), b" ")

            at = np.flatnonzero(counted)
            first, total, _ = summed(codes[at], weight[at])
            found = [(1, texts(at[first], 1), total)]
            # A pair in the overlap is numbered too, since a triple may end with it.
            at = np.flatnonzero(known)
            first, total, number = summed(codes[at] << 32 | codes[at + 1], weight[at]) if len(at) else (at, at, at)
            found.append((2, texts(at[first], 2), total))
            follows = np.flatnonzero((np.diff(at) == 1) & (weight[at[:-1]] > 0)) if len(at) else at
            at, number = at[follows], number[follows]
            first, total, _ = summed(number << 32 | codes[at + 2], weight[at]) if len(at) else (at, at, at)
            found.append((3, texts(at[first], 3), total))
            for size, phrases, n in found:
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), pa.array([size] * len(n), pa.int32()),
                    pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"]).filter(pa.array(n > 0))

    grams = chunks.select("lang", "chunk", "n").mapInArrow(run, "lang string, phrase string, size int, n long")
    counts = grams.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return write_table(counts, spark, "phrases")


def _whole(count: str) -> Column:
    return F.col(count).cast("decimal(13,0)")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how closely they hold together.

    Words are lower-cased in A to Z and stand between spaces and tabs; phrases don't
    cross line breaks or ``. , ; : ! ?``. A phrase seen ``a`` times, cut in two parts
    seen ``l`` and ``r`` times, scores ``floor(1000000 a a / (l r))`` at its weakest
    cut. Phrases seen fewer than ``least`` times are left out, and so are pairs of which
    ``covered_percent`` or more lie in one longer phrase.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score.
    A null text is empty, a null lang counts as ``und``, repeated rows count again, and
    other columns are ignored.
    """
    chunks = parsed(docs)
    counts = phrase_counts(chunks, least)
    phrases = counts.where(F.col("size") > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("before"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("after"))
    left = counts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "before"]).join(right, ["lang", "after"]).withColumns({
        "over": _whole("a") * _whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": _whole("l") * _whole("r"),
    }).groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.col("size") == 3).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    # The best of every share of a language first, so no task sorts all its phrases.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


#: The same result from a plain count of every phrase.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS ws FROM pieces
), starts AS (
  SELECT lang, ws, unnest(range(1, len(ws) + 1)) AS i FROM words
), grams AS MATERIALIZED (
  SELECT lang, ws[i] AS phrase, 1 AS size, count(*) AS n FROM starts GROUP BY ALL
  UNION ALL
  SELECT lang, ws[i] || ' ' || ws[i + 1], 2, count(*) FROM starts WHERE i < len(ws) GROUP BY ALL HAVING count(*) >= 10
  UNION ALL
  SELECT lang, ws[i] || ' ' || ws[i + 1] || ' ' || ws[i + 2], 3, count(*) FROM starts WHERE i + 1 < len(ws) GROUP BY ALL HAVING count(*) >= 10
), cut AS (
  SELECT lang, phrase, n AS a, unnest(range(1, size)) AS k, string_split(phrase, ' ') AS ws FROM grams WHERE size > 1 AND n >= 10
), parts AS (
  SELECT lang, phrase, a, k, array_to_string(ws[:k], ' ') AS before, array_to_string(ws[k + 1 :], ' ') AS after FROM cut
), weakest AS (
  SELECT parts.*, l.n AS l, r.n AS r, ((1000000::HUGEINT * a * a) // (l.n::HUGEINT * r.n))::BIGINT AS score
  FROM parts JOIN grams l ON l.lang = parts.lang AND l.phrase = before JOIN grams r ON r.lang = parts.lang AND r.phrase = after
  QUALIFY row_number() OVER (PARTITION BY parts.lang, parts.phrase ORDER BY score, k) = 1
), longer AS (
  SELECT lang, inner_phrase, max(a) AS a
  FROM (SELECT lang, a, unnest([before, after]) AS inner_phrase FROM parts) GROUP BY ALL
), kept AS (
  SELECT w.* FROM weakest w LEFT JOIN longer c ON c.lang = w.lang AND c.inner_phrase = w.phrase WHERE c.a IS NULL OR 100 * c.a < 50 * w.a
), totals AS (
  SELECT lang, sum(n)::BIGINT AS n FROM grams WHERE size = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, totals.n AS n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
