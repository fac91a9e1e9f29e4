"""Tagged-token jobs: clean sentences, B/I/O spans, span text round trips,
entity scores and tagging examples. A sentence is the unit of every
regrouping, so no group grows with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import tokens
from fieldkit.sources import text as text_src
from fieldkit.sources.tables import read_table

TAG_IDS = ["O", "B-LOC", "I-LOC", "B-ORG", "I-ORG", "B-PRD", "I-PRD"]
IGNORE = -100


def tagged_sentences(spark: SparkSession, base: str) -> DataFrame:
    return text_src.tagged_sentences(read_table(spark, base, "tagged_tokens"))


def _sentence_positions(spark, base) -> DataFrame:
    """Sentences with token positions kept (the position of each kept token in the input)."""
    tokens_df = read_table(spark, base, "tagged_tokens").where(F.col("word") != "-DOCSTART-").select(
        "sent_id", "pos", "word", F.coalesce(F.col("tag"), F.lit("O")).alias("tag"), "pred_tag")
    grouped = tokens_df.groupBy("sent_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "tag", "pred_tag"))).alias("_t"))
    return grouped


def _spans(grouped: DataFrame, tag_field: str) -> DataFrame:
    def step(acc, t):
        tag, word, pos = t[tag_field], t["word"], t["pos"]
        last = F.element_at(acc, -1)
        has_last = F.size(acc) > 0
        kind = F.when(tag == "O", F.lit("o")).otherwise(F.regexp_replace(tag, "^..", ""))
        # A dropped tag in between ends a span.
        extend = has_last & (last["end"] == pos) & (((tag == "O") & (last["type"] == "o")) | (tag.startswith("I-") & (last["type"] == kind)))
        extended = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            last["start"].alias("start"), (pos + 1).alias("end"), last["type"].alias("type"),
            F.concat(last["words"], F.array(word)).alias("words"))))
        opened = F.concat(acc, F.array(F.struct(pos.alias("start"), (pos + 1).alias("end"), kind.alias("type"),
                                                F.array(word).alias("words"))))
        return F.when(extend, extended).when(tag.startswith("I-"), acc).otherwise(opened)

    empty = F.array().cast("array<struct<start:int,end:int,type:string,words:array<string>>>")
    spans = grouped.select("sent_id", F.explode(F.aggregate("_t", empty, step)).alias("s"))
    return spans.select("sent_id", F.col("s.start").alias("start"), F.col("s.end").alias("end"),
                        F.col("s.type").alias("type"), F.array_join("s.words", "_").alias("text"))


def tags_to_spans(spark, base):
    return _spans(_sentence_positions(spark, base), "pred_tag")


def entity_f1(spark, base):
    grouped = _sentence_positions(spark, base)
    gold = _spans(grouped, "tag").where(F.col("type") != "o").select("sent_id", "text", "type").distinct()
    pred = _spans(grouped, "pred_tag").where(F.col("type") != "o").select("sent_id", "text", "type").distinct()
    tp = gold.join(pred, ["sent_id", "text", "type"]).count()
    n_gold, n_pred = gold.count(), pred.count()
    p = tp / n_pred if n_pred else 0.0
    r = tp / n_gold if n_gold else 0.0
    f1 = 2 * p * r / (p + r) if (p + r) else 0.0
    return spark.createDataFrame([(n_gold, n_pred, tp, p, r, f1)],
                                 "n_gold bigint, n_pred bigint, tp bigint, precision double, recall double, f1 double")


def spans_to_tags(spark, base):
    """Round trip of span text: each sentence's gold spans are written as
    ``w1_w2/type`` segments separated by two spaces, then parsed back into one
    B, I or O tag per token (type 'o' gives O)."""
    spans = _spans(_sentence_positions(spark, base), "tag")
    lines = spans.groupBy("sent_id").agg(F.array_sort(F.collect_list(F.struct("start", "text", "type"))).alias("_s")).select(
        "sent_id", F.array_join(F.transform("_s", lambda s: F.concat(s["text"], F.lit("/"), F.lower(s["type"]))), "  ").alias("line"))
    segments = lines.select("sent_id", F.posexplode(F.split("line", "  ")).alias("seg_idx", "seg"))
    parts = segments.select("sent_id", "seg_idx",
                            F.regexp_extract("seg", r"^(.*)/([^/]*)$", 1).alias("text"),
                            F.regexp_extract("seg", r"^(.*)/([^/]*)$", 2).alias("type"))
    words = parts.select("sent_id", "seg_idx", "type", F.posexplode(F.split("text", "_")).alias("i", "word"))
    tag = F.when(F.col("type") == "o", F.lit("O")).when(F.col("i") == 0, F.concat(F.lit("B-"), F.upper("type"))).otherwise(
        F.concat(F.lit("I-"), F.upper("type")))
    from pyspark.sql import Window

    w = Window.partitionBy("sent_id").orderBy("seg_idx", "i")
    return words.select("sent_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "word", tag.alias("tag"))


def examples_tagging(spark, base, max_len: int = 128):
    """Word pieces with the tag id on each word's first piece and -100 elsewhere."""
    vocab = read_table(spark, base, "vocab")
    sp = tokens.special_ids(vocab)
    grouped = _sentence_positions(spark, base)
    words = grouped.select("sent_id", F.posexplode("_t").alias("wpos", "t")).select(
        "sent_id", F.col("wpos").cast("int").alias("wpos"), F.col("t.word").alias("raw"), F.col("t.tag").alias("tag"))
    normed = tokens.normalize(words, "raw", "word")
    table = tokens.wordpiece_table(normed.where(F.col("word") != ""), vocab)
    j = normed.join(table, "word", "left")
    pieces = F.coalesce(F.transform("pieces", lambda p: p["piece_id"]), F.array(F.lit(sp["[UNK]"])))
    j = j.withColumn("_ids", pieces)
    tag_ids = F.array(*[F.lit(t) for t in TAG_IDS])
    j = j.withColumn("_tag", (F.array_position(tag_ids, F.col("tag")) - 1).cast("int"))
    sent = j.groupBy("sent_id").agg(F.array_sort(F.collect_list(F.struct("wpos", "_ids", "_tag"))).alias("_w"))
    budget = max_len - 2

    def step(acc, w):
        fits = acc["open"] & (F.size(acc["ids"]) + F.size(w["_ids"]) <= budget)
        labels = F.concat(F.array(w["_tag"]), F.array_repeat(F.lit(IGNORE), F.size(w["_ids"]) - 1))
        return F.when(fits, F.struct(F.concat(acc["ids"], w["_ids"]).alias("ids"),
                                     F.concat(acc["labels"], labels).alias("labels"), F.lit(True).alias("open"))
                      ).otherwise(F.struct(acc["ids"].alias("ids"), acc["labels"].alias("labels"), F.lit(False).alias("open")))

    init = F.struct(F.array().cast("array<int>").alias("ids"), F.array().cast("array<int>").alias("labels"), F.lit(True).alias("open"))
    folded = sent.select("sent_id", F.aggregate("_w", init, step).alias("_f"))
    ids = F.concat(F.array(F.lit(sp["[CLS]"])), F.col("_f.ids"), F.array(F.lit(sp["[SEP]"])))
    labels = F.concat(F.array(F.lit(IGNORE)), F.col("_f.labels"), F.array(F.lit(IGNORE)))
    pad_n = F.lit(max_len) - F.size(ids)
    return folded.select(
        "sent_id",
        F.concat(ids, F.array_repeat(F.lit(sp["[PAD]"]), pad_n)).alias("input_ids"),
        F.concat(labels, F.array_repeat(F.lit(IGNORE), pad_n)).alias("label_ids"),
    )
