"""Text quality as perplexity under a language model of trusted text.

The model predicts each byte from the ones before it, by interpolated modified
Kneser-Ney smoothing: the longest order uses counts, shorter ones count in how many
contexts a gram occurs, and three discounts per order and language pass weight down.
Counts come from all trusted texts; totals, discounts and shorter orders are joined to
them in shards of grams, so no task or driver holds the counts as a whole.

Words with digits or signs, such as addresses, codes and numbers, are not prose and do
not count. For scoring, each language's probabilities are packed and sent to the blocks of that
language's documents. The limit above which a document is rejected is a quantile of
the perplexity of trusted documents that the model has not seen, per language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.line_dedup import small_side
from fieldkit.llm.token_ids import few_rows_a_batch, text_slices
from fieldkit.session import write_table

ORDER = 5
#: One in so many trusted documents sets the limits and is not trained on.
HELD_OUT = 5
QUANTILE = 0.99
#: Text of so many bytes at its language's usual perplexity is added to a document before
#: it is compared with the limit, so a few odd words don't condemn a short one.
USUAL_BYTES = 200
#: Bytes of text that are scored together with one copy of their language's model.
BLOCK_BYTES = 24_000_000
SLICE_BYTES = 1_000_000


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The byte run of length ``ORDER`` that ends in each byte, as an integer, and the edges of each text.

    Line breaks stand before the first byte.
    """
    before = b"\n" * (ORDER - 1)
    data = b"".join([before + t for t in texts]) + bytes(8)
    sizes = np.array([len(t) for t in texts], "i8")
    edges = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(edges[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    runs = np.ndarray(len(data) - 8, ">u8", data, 0, (1,))
    return (runs[at] >> np.uint64(64 - 8 * ORDER)).astype("i8"), edges


def in_prose(texts: list[bytes]) -> np.ndarray:
    """Whether each byte belongs to a word without digits and signs of addresses or codes."""
    data = np.frombuffer(b"".join([b" " + t for t in texts]), "u1")
    space = data <= 32
    word = np.cumsum(space)
    coded = ((data >= 48) & (data <= 57)) | (data == 64) | (data == 61)
    odd = np.zeros(len(data) + 1, bool)
    odd[word[coded]] = True
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]) if texts else np.zeros(0, "i8")
    return np.delete(~odd[word], starts)


def _sliced(batch):
    for part, texts in text_slices(batch, SLICE_BYTES):
        yield part, [t.encode("utf-8", "surrogatepass") for t in texts]


def gram_counts(texts: DataFrame) -> DataFrame:
    """lang, gram and n over all ``texts`` (lang, text); each task sends its own sums."""

    def summed(parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse, weights=counts).astype("i8")

    def run(batches):
        held: dict[str, list] = {}
        for batch in batches:
            for part, texts_ in _sliced(batch):
                langs = part["lang"].to_pylist()
                for lang in set(langs):
                    found, _ = grams([t for t, x in zip(texts_, langs, strict=True) if x == lang])
                    mine = held.setdefault(lang, [])
                    mine.append(np.unique(found, return_counts=True))
                    if len(mine) > 8:
                        held[lang] = [summed(mine)]
        for lang, parts in held.items():
            keys, counts = summed(parts)
            for i in range(0, len(keys), 100_000):
                k, n = keys[i: i + 100_000], counts[i: i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(k), pa.string()), pa.array(k), pa.array(n)], ["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """The discounts of grams seen once, twice and more often, per language."""
    seen = counts.groupBy("lang").agg(*(F.count(F.when(F.col("n") == i, 1)).alias(f"t{i}") for i in range(1, 5)))
    share = F.col("t1") / F.greatest(F.col("t1") + 2 * F.col("t2"), F.lit(1))

    def discount(i: int) -> Column:
        # Few counts can make an estimate fall outside its range.
        value = i - (i + 1) * share * F.col(f"t{i + 1}") / F.greatest(F.col(f"t{i}"), F.lit(1))
        return F.when(F.col(f"t{i}") == 0, 0.5 * i).otherwise(F.greatest(F.lit(0.1), F.least(value, F.lit(i - 0.05))))

    return seen.select("lang", *(discount(i).alias(f"d{i}") for i in (1, 2, 3)))


def model(texts: DataFrame) -> DataFrame:
    """lang, size, gram, kind and value: log probability ('p') of every seen gram of up to
    ``ORDER`` bytes, and log weight that a context passes down ('down'), at the size of its grams."""
    spark = texts.sparkSession
    counts = {ORDER: write_table(gram_counts(texts), spark, "gram_counts")}
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(2 ** (8 * size) - 1)).alias("gram")
        counts[size] = write_table(counts[size + 1].groupBy("lang", shorter).agg(F.count("n").alias("n")), spark, "gram_counts")
    lower, parts = None, []
    for size in range(1, ORDER + 1):
        off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        # One row per language.
        seen = counts[size].join(F.broadcast(_discounts(counts[size])), "lang").select(
            "lang", "gram", "n", off.alias("off"), F.shiftright("gram", 8).alias("context"))
        context = seen.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("passed"))
        context = write_table(context, spark, "gram_contexts")
        found = seen.join(context, ["lang", "context"])
        if lower is None:
            below = F.lit(1 / 256)
        else:
            shorter = F.col("gram").bitwiseAND(F.lit(2 ** (8 * (size - 1)) - 1))
            found = found.withColumn("shorter", shorter).join(
                lower.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("below")), ["lang", "shorter"])
            below = F.col("below")
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("passed") / F.col("total") * below
        lower = write_table(found.select("lang", "gram", p.alias("p")), spark, "gram_chances")
        parts.append(lower.select("lang", F.lit(size).alias("size"), "gram", F.lit("p").alias("kind"), F.log("p").alias("value")))
        parts.append(context.select("lang", F.lit(size).alias("size"), F.col("context").alias("gram"), F.lit("down").alias("kind"),
                                    F.log(F.col("passed") / F.col("total")).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def packed(rows: DataFrame) -> DataFrame:
    """The model with the grams of each batch, language, size and kind as two arrays."""

    def run(batches):
        for batch in batches:
            for (lang, size, kind), part in batch.to_pandas().groupby(["lang", "size", "kind"]):
                yield pa.RecordBatch.from_pylist([{"lang": lang, "size": size, "kind": kind, "grams": part["gram"].to_numpy("i8").tobytes(),
                                                   "chances": part["value"].to_numpy("f4").tobytes()}], schema=layout)

    layout = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("kind", pa.string()), ("grams", pa.binary()), ("chances", pa.binary())])
    return rows.mapInArrow(run, "lang string, size int, kind string, grams binary, chances binary")


class Scorer:
    """Log probabilities from the packed rows of one language's model."""

    def __init__(self, rows: list[tuple[int, str, bytes, bytes]]):
        self.tables = {}
        for size in range(1, ORDER + 1):
            for kind in ("p", "down"):
                mine = [r for r in rows if r[:2] == (size, kind)]
                keys = np.frombuffer(b"".join(r[2] for r in mine), "i8")
                order = np.argsort(keys)
                self.tables[size, kind] = keys[order], np.frombuffer(b"".join(r[3] for r in mine), "f4")[order]

    def _find(self, size: int, kind: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables[size, kind]
        if not len(known):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return values[at], known[at] == keys

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each gram; unseen grams fall back to shorter ones."""
        different, inverse = np.unique(keys, return_inverse=True)
        total = np.zeros(len(different))
        left = np.arange(len(different))
        for size in range(ORDER, 0, -1):
            now = different[left] & (2 ** (8 * size) - 1)
            value, seen = self._find(size, "p", now)
            total[left[seen]] += value[seen]
            left, now = left[~seen], now[~seen]
            passed, known = self._find(size, "down", now >> 8)
            total[left] += np.where(known, passed, 0)
        total[left] += np.log(1 / 256)
        return total[inverse]


def perplexities(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """doc_id, lang, n_bytes and perplexity of ``docs`` (doc_id, lang, text) under the model ``rows``."""
    spark = docs.sparkSession
    sizes = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    blocks = sizes.select("lang", (F.floor(F.coalesce("bytes", F.lit(0)) / BLOCK_BYTES) + 1).cast("int").alias("blocks"))
    blocks = F.broadcast(write_table(blocks, spark, "language_blocks"))  # one row per language
    tables = write_table(packed(rows), spark, "language_model").join(blocks, "lang", "left").select(
        "lang", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"), F.lit(False).alias("is_text"),
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "size", "kind", "grams", "chances")
    texts = docs.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("doc_id", "text"), "blocks").cast("int").alias("block"), F.lit(True).alias("is_text"), "doc_id", "text",
        F.lit(None).cast("int").alias("size"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("binary").alias("grams"), F.lit(None).cast("binary").alias("chances"))

    def run(batches):
        where, table, scorer = None, [], None
        for batch in batches:
            rows_ = list(zip(*(batch[c].to_pylist() for c in ("lang", "block", "is_text")), strict=True))
            start = 0
            while start < len(rows_):
                end = start
                while end < len(rows_) and rows_[end] == rows_[start]:
                    end += 1
                part, (lang, block, is_text) = batch.slice(start, end - start), rows_[start]
                start = end
                if (lang, block) != where:
                    where, table, scorer = (lang, block), [], None
                if not is_text:
                    table += zip(*(part[c].to_pylist() for c in ("size", "kind", "grams", "chances")), strict=True)
                    continue
                scorer = scorer or Scorer(table)
                for piece, texts_ in _sliced(part):
                    keys, edges = grams(texts_)
                    prose = in_prose(texts_)
                    sums = np.concatenate([[0], np.cumsum(scorer.score(keys) * prose)])
                    counted = np.concatenate([[0], np.cumsum(prose)])
                    size, n = np.diff(edges), counted[edges[1:]] - counted[edges[:-1]]
                    value = np.exp(-(sums[edges[1:]] - sums[edges[:-1]]) / np.maximum(n, 1))
                    yield pa.RecordBatch.from_arrays([
                        piece["doc_id"], pa.array([lang] * len(texts_), pa.string()), pa.array(size),
                        pa.array(value, mask=n == 0)], ["doc_id", "lang", "n_bytes", "perplexity"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = tables.union(texts).repartition(parts, "lang", "block").sortWithinPartitions("lang", "block", "is_text")
    return together.mapInArrow(run, "doc_id long, lang string, n_bytes long, perplexity double")


def judged(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """doc_id, lang, n_bytes, perplexity, limit and keep for every document with an id.

    ``labels`` (doc_id, quality, toxic) name trusted documents: quality 1 and not toxic.
    A null language is one of its own. Null and empty texts have no perplexity and are
    not kept. A language without held-out trusted documents has no limit and loses
    nothing else. Repeated rows are judged each; other columns are ignored.
    """
    docs = few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), "text").where(F.col("doc_id").isNotNull())
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(F.col("doc_id").cast("long")).distinct()
    good = small_side(write_table(good, docs.sparkSession, "trusted"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    rows = model(docs.join(good, "doc_id", "left_semi").where(~held))
    scores = write_table(perplexities(docs, rows), docs.sparkSession, "perplexities")
    unseen = scores.join(good, "doc_id", "left_semi").where(held)
    usual = F.broadcast(unseen.groupBy("lang").agg(F.percentile_approx("perplexity", 0.5, 100_000).alias("usual")))  # one row per language
    steady = F.exp((F.log("perplexity") * F.col("n_bytes") + F.log("usual") * USUAL_BYTES) / (F.col("n_bytes") + USUAL_BYTES))
    limits = unseen.join(usual, "lang").groupBy("lang").agg(
        F.first("usual").alias("usual"), F.percentile_approx(steady, quantile, 100_000).alias("limit"))
    keep = F.col("perplexity").isNotNull() & (F.col("limit").isNull() | (steady <= F.col("limit")))
    return scores.join(F.broadcast(limits), "lang", "left").withColumn("keep", keep).select(
        "doc_id", "lang", "n_bytes", "perplexity", "limit", "keep")


def kept(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that ``judged`` rejects; rows without an id stay."""
    gone = judged(docs, labels).where(~F.col("keep")).select(F.col("doc_id").alias("_gone")).distinct()
    gone = small_side(write_table(gone, docs.sparkSession, "rejected"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
