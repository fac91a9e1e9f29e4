"""Corpus jobs: documents, normalised sentences, words, vocabularies, word
pieces, id sequences and language-model packing.

Sentences keep their (file_id, doc_idx, sent_idx) key through every stage;
regrouping by that key is bounded by one sentence, and anything spanning a
whole file (blocks, lanes) is positioned by distributed running counts, never
by collecting a file into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import tokens
from fieldkit.operators.ranks import row_index, running_totals
from fieldkit.sources import text as text_src
from fieldkit.sources.impressions import strip_ws
from fieldkit.sources.tables import read_table

SENT = ["file_id", "doc_idx", "sent_idx"]


def corpus_documents(spark: SparkSession, base: str) -> DataFrame:
    return text_src.corpus_documents(read_table(spark, base, "corpus_lines"))


def corpus_normalize(spark, base):
    docs = corpus_documents(spark, base)
    return tokens.normalize(docs, "text", "norm").select(*SENT, F.col("norm").alias("text"))


def words_of(sentences: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per word with its 0-based position."""
    return sentences.select(*keys, F.posexplode(tokens.split_words(F.col(text))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def corpus_words(spark, base):
    return words_of(corpus_normalize(spark, base), SENT)


def pieces_of(words: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    """One row per word piece: keys, pos, piece_idx, piece, piece_id."""
    table = tokens.wordpiece_table(words, vocab)
    joined = words.join(table, "word")
    return joined.select(*keys, "pos", F.posexplode("pieces").alias("piece_idx", "p")).select(
        *keys, "pos", F.col("piece_idx").cast("int").alias("piece_idx"),
        F.col("p.piece").alias("piece"), F.col("p.piece_id").alias("piece_id"))


def corpus_wordpieces(spark, base):
    vocab = read_table(spark, base, "vocab")
    return pieces_of(corpus_words(spark, base), vocab, SENT)


def corpus_subwords(spark, base):
    """One row per byte-pair subword of every corpus word: position of the word, of the subword, and its text."""
    words = corpus_words(spark, base)
    table = tokens.subword_table(words, read_table(spark, base, "bpe_merges"))
    return words.join(table, "word").select(*SENT, "pos", F.posexplode("subwords").alias("subword_idx", "subword"))


def sentence_ids(spark, base):
    """Word-piece ids of every normalised sentence, and the vocabulary."""
    vocab = read_table(spark, base, "vocab")
    ids = tokens.piece_ids(tokens.split_words(F.coalesce("text", F.lit(""))), vocab)
    return corpus_normalize(spark, base).select(*SENT, ids.alias("ids")), vocab


def _sequences(spark, base):
    """[CLS] ids [SEP] of every sentence with its count of unknown words; one without words has the marks alone."""
    sents, vocab = sentence_ids(spark, base)
    marks = tokens.special_ids(vocab)
    return sents.select(
        *SENT, F.concat(F.array(F.lit(marks["[CLS]"])), "ids", F.array(F.lit(marks["[SEP]"]))).alias("ids"),
        F.size(F.filter("ids", lambda i: i == marks["[UNK]"])).alias("n_unknown")), vocab


def corpus_to_ids(spark, base):
    seqs, _ = _sequences(spark, base)
    return seqs


def corpus_from_ids(spark, base, skip_special: bool = True):
    seqs, vocab = _sequences(spark, base)
    exploded = seqs.select(*SENT, F.posexplode("ids").alias("i", "id"))
    # The vocabulary is a fixed lookup table; adaptive execution broadcasts it.
    named = exploded.join(vocab.select("id", "token"), "id", "left")
    if skip_special:
        named = named.where(~F.col("token").isin("[PAD]", "[CLS]", "[SEP]", "[MASK]"))
    grouped = named.groupBy(*SENT).agg(F.array_sort(F.collect_list(F.struct("i", "token"))).alias("_t"))
    text = F.replace(F.array_join(F.transform("_t", lambda t: t["token"]), " "), F.lit(" ##"), F.lit(""))
    out = seqs.select(*SENT).join(grouped.select(*SENT, text.alias("text")), SENT, "left")
    return out.select(*SENT, F.coalesce("text", F.lit("")).alias("text"))


def corpus_token_counts(spark, base):
    seqs, vocab = _sequences(spark, base)
    counts = seqs.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
    return vocab.select("id", "token").join(counts, "id", "left").select(
        "id", "token", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"))


def vocab_build(spark, base, min_freq: int = 1, max_size: int | None = None):
    """Specials first, then words by falling count, ties by first occurrence."""
    words = corpus_words(spark, base)
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct(*SENT, "pos")).alias("_first"),
    ).where(F.col("count") >= min_freq).where(~F.col("word").isin(tokens.SPECIALS))
    ranked = row_index(counts, [F.col("count").desc(), F.col("_first")], "_r")
    if max_size is not None:
        ranked = ranked.where(F.col("_r") < max_size - len(tokens.SPECIALS))
    words_part = ranked.select(F.col("word").alias("token"), (F.col("_r") + len(tokens.SPECIALS)).cast("int").alias("id"), "count")
    specials = spark.createDataFrame([(t, i, 0) for i, t in enumerate(tokens.SPECIALS)], "token string, id int, count bigint")
    return specials.unionByName(words_part)


def vocab_extend(spark, base):
    vocab = read_table(spark, base, "vocab")
    examples = read_table(spark, base, "text_examples")
    kws = examples.select(F.explode(F.split("keywords", "_")).alias("k")).select(F.lower(strip_ws(F.col("k"))).alias("token"))
    new = kws.where(F.col("token") != "").distinct().join(vocab.select("token"), "token", "left_anti")
    top = vocab.agg(F.max("id")).first()[0]
    ranked = row_index(new, [F.col("token")], "_r")
    added = ranked.select("token", (F.col("_r") + F.lit(top + 1)).cast("int").alias("id"), F.lit(True).alias("added"))
    return vocab.select("token", "id", F.lit(False).alias("added")).unionByName(added)


# ---------------------------------------------------------------- sequence cutting and packing

def split_long(seqs: DataFrame, keys: list[str], cls_id: int, sep_id: int, max_len: int = 512) -> DataFrame:
    """Sequences over ``max_len`` become chunks of max_len - 2 ids, each wrapped in [CLS] ... [SEP]."""
    step = max_len - 2
    n = F.size("ids")
    n_chunks = F.when(n <= max_len, 1).otherwise(F.ceil(n / F.lit(step)).cast("int"))
    exploded = seqs.select(*keys, "ids", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk"))
    piece = F.slice("ids", F.col("chunk") * step + 1, step)
    wrapped = F.when(F.element_at(piece, 1) == cls_id, piece).otherwise(F.concat(F.array(F.lit(cls_id)), piece))
    wrapped = F.when(F.element_at(wrapped, -1) == sep_id, wrapped).otherwise(F.concat(wrapped, F.array(F.lit(sep_id))))
    whole = F.size("ids") <= max_len
    return exploded.select(*keys, F.col("chunk").cast("int"), F.when(whole, F.col("ids")).otherwise(wrapped).alias("ids"))


def split_long_sequences(spark, base, max_len: int = 512):
    seqs, vocab = _sequences(spark, base)
    sp = tokens.special_ids(vocab)
    return split_long(seqs, SENT, sp["[CLS]"], sp["[SEP]"], max_len)


def filter_sequences(spark, base, min_len: int = 11, max_unknown_share: float = 0.5):
    seqs, vocab = _sequences(spark, base)
    sp = tokens.special_ids(vocab)
    chunks = split_long(seqs, SENT, sp["[CLS]"], sp["[SEP]"], 512)
    unk = F.size(F.filter("ids", lambda i: i == sp["[UNK]"]))
    return chunks.where((F.size("ids") > min_len) & (unk < F.lit(max_unknown_share) * F.size("ids")))


def _filled_sentences(spark, base):
    sents, vocab = sentence_ids(spark, base)
    return sents.where(F.size("ids") > 0), vocab


def pack_blocks(spark, base, block_size: int = 512):
    """Per file, piece ids in order cut into blocks of block_size - 2, remainder dropped, wrapped.

    Positions come from running totals of sentence lengths, and a sentence is
    sliced where it crosses the edge of a block."""
    sents, vocab = _filled_sentences(spark, base)
    sp = tokens.special_ids(vocab)
    inner = block_size - 2
    placed = running_totals(sents, ["file_id"], [F.col("doc_idx"), F.col("sent_idx")], {"at": F.size("ids")})
    last = F.floor((F.col("at") + F.size("ids") - 1) / inner)
    cut = placed.select("file_id", "at", "ids", F.explode(F.sequence(F.floor(F.col("at") / inner), last)).alias("block"))
    start = F.greatest(F.col("block") * inner - F.col("at"), F.lit(0)).cast("int")
    end = F.least((F.col("block") + 1) * inner - F.col("at"), F.size("ids")).cast("int")
    parts = cut.select("file_id", F.col("block").cast("int").alias("block"), "at", F.slice("ids", start + 1, end - start).alias("part"))
    blocks = parts.groupBy("file_id", "block").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "part"))), lambda p: p["part"])).alias("ids")).where(F.size("ids") == inner)
    return blocks.select("file_id", "block", F.concat(F.array(F.lit(sp["[CLS]"])), "ids", F.array(F.lit(sp["[SEP]"]))).alias("ids"))


def pack_lanes(spark, base, bsz: int = 16, bptt: int = 128):
    """All piece ids in corpus order laid into ``bsz`` equal lanes; windows of
    ``bptt`` positions with targets shifted by one.

    Sentences are sliced where they cross the edge of a lane or window."""
    sents, _ = _filled_sentences(spark, base)
    placed = running_totals(sents, [], [F.col(c) for c in SENT], {"at": F.size("ids")})
    total = placed.agg(F.sum(F.size("ids"))).first()[0] or 0
    n = total // bsz
    if n < 2:
        return spark.createDataFrame([], "lane int, window int, inputs array<int>, targets array<int>")
    at, end = F.col("at"), F.col("at") + F.size("ids")
    lanes = placed.where(at < bsz * n).select(
        "at", "ids", F.explode(F.sequence(F.floor(at / n), F.floor((F.least(end, F.lit(bsz * n)) - 1) / n))).alias("lane"))
    start = F.col("lane") * n
    lanes = lanes.select("lane", "ids", (start - at).alias("skip"), F.greatest(at - start, F.lit(0)).alias("first"),
                         (F.least(end - start, F.lit(n)) - 1).alias("last"))
    # The id at the edge of two windows is the last target of one and the first input of the next.
    cut = lanes.withColumn("window", F.explode(F.sequence(
        F.floor(F.greatest(F.col("first") - 1, F.lit(0)) / bptt), F.least(F.floor(F.col("last") / bptt), F.lit((n - 2) // bptt)))))
    first = F.greatest("first", F.col("window") * bptt)
    last = F.least("last", (F.col("window") + 1) * bptt)
    parts = cut.select(F.col("lane").cast("int").alias("lane"), F.col("window").cast("int").alias("window"), first.alias("l"),
                       F.slice("ids", (first + F.col("skip") + 1).cast("int"), (last - first + 1).cast("int")).alias("part"))
    whole = parts.groupBy("lane", "window").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("l", "part"))), lambda p: p["part"])).alias("ids"))
    return whole.select("lane", "window", F.slice("ids", F.lit(1), F.size("ids") - 1).alias("inputs"),
                        F.slice("ids", F.lit(2), F.size("ids") - 1).alias("targets"))


def pack_sentences(spark, base, max_len: int = 128):
    """Greedy packing of each document's sentences up to max_len - 2 pieces; the
    last sequence is kept only if more than half full."""
    budget = max_len - 2
    sents = _filled_sentences(spark, base)[0].where(F.size("ids") < budget)
    docs = sents.groupBy("file_id", "doc_idx").agg(F.array_sort(F.collect_list(F.struct("sent_idx", "ids"))).alias("_s"))
    init = F.struct(F.array().cast("array<struct<ids:array<int>,n:int>>").alias("done"),
                    F.array().cast("array<int>").alias("cur"), F.lit(0).alias("n"))

    def step(acc, s):
        fits = F.size(acc["cur"]) + F.size(s["ids"]) <= budget
        started = F.size(acc["cur"]) > 0
        return F.when(fits | ~started, F.struct(
            acc["done"].alias("done"), F.concat(acc["cur"], s["ids"]).alias("cur"), (acc["n"] + 1).alias("n"))
        ).otherwise(F.struct(
            F.concat(acc["done"], F.array(F.struct(acc["cur"].alias("ids"), acc["n"].alias("n")))).alias("done"),
            s["ids"].alias("cur"), F.lit(1).alias("n")))

    def finish(acc):
        keep_last = F.size(acc["cur"]) > budget // 2
        return F.when(keep_last, F.concat(acc["done"], F.array(F.struct(acc["cur"].alias("ids"), acc["n"].alias("n"))))).otherwise(acc["done"])

    packed = docs.select("file_id", "doc_idx", F.aggregate("_s", init, step, finish).alias("_q"))
    return packed.select("file_id", "doc_idx", F.posexplode("_q").alias("seq", "q")).select(
        "file_id", "doc_idx", F.col("seq").cast("int"), F.col("q.ids").alias("ids"), F.col("q.n").cast("int").alias("n_sentences"))


def scan_text_lines(spark, base):
    return text_src.text_lines(read_table(spark, base, "corpus_lines"))
