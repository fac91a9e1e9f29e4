"""Question-answering jobs: flattening, answer alignment, windows over long
contexts, and exact-match / token-F1 scoring with the no-answer threshold.

A question's context is one paragraph, so per-question arrays (words, pieces,
windows) are bounded by a paragraph. Word pieces are computed once per
paragraph, not once per question, and joined to the questions on the
paragraph key.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import tokens
from fieldkit.operators.ranks import running_totals
from fieldkit.plans.corpus import pieces_of, words_of
from fieldkit.session import write_table
from fieldkit.sources.tables import read_table

log = logging.getLogger(__name__)

PARAGRAPH = ["article_id", "paragraph_idx"]
# Words of a context and of an answer stand between any Unicode white space.
CONTEXT_SPACE = r"(?U)\s"
CONTEXT_WORD = r"(?U)\S+"
# The ASCII punctuation characters removed before answers are compared.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MAX_LEN = 384
DOC_STRIDE = 128
MAX_QUERY = 64


def questions(articles: DataFrame) -> DataFrame:
    """One row per question with its paragraph's context and all gold answers."""
    paragraphs = articles.select(
        "article_id", "title", F.posexplode("paragraphs").alias("paragraph_idx", "p"))
    qs = paragraphs.select(
        "article_id", "title", F.col("paragraph_idx").cast("int").alias("paragraph_idx"),
        F.col("p.context").alias("context"), F.explode("p.qas").alias("q"))
    answers = F.coalesce(F.col("q.answers"), F.array().cast("array<struct<text:string,answer_start:int>>"))
    return qs.select(
        F.col("q.id").alias("qid"), "article_id", "title", "paragraph_idx", "context",
        F.col("q.question").alias("question"),
        F.coalesce(F.col("q.is_impossible"), F.lit(False)).alias("is_impossible"),
        F.transform(answers, lambda a: a["text"]).alias("answers"),
        F.transform(answers, lambda a: a["answer_start"]).alias("answer_starts"),
    )


def qa_questions(spark: SparkSession, base: str) -> DataFrame:
    return questions(read_table(spark, base, "qa_articles"))


# ---------------------------------------------------------------- answer alignment

def _word_of_char(context: Column, offset: Column) -> Column:
    """Index of the context word holding character ``offset`` (0-based);
    white space belongs to the word before it, leading white space to -1."""
    prefix = F.substring(context, F.lit(1), offset + 1)
    return F.size(F.regexp_extract_all(prefix, F.lit(CONTEXT_WORD), 0)) - 1


def aligned_answers(qs: DataFrame) -> DataFrame:
    """Answerable questions with their first answer mapped to word indices and
    a ``found`` flag: whether those words contain the answer text."""
    first = qs.where(~F.col("is_impossible") & (F.size("answers") > 0)).select(
        "qid", "context", F.col("answers")[0].alias("answer"), F.col("answer_starts")[0].alias("start"))
    n_chars = F.length("context")
    last = F.least(F.col("start") + F.length("answer") - 1, n_chars - 1)
    words = F.filter(F.split("context", CONTEXT_SPACE + "+"), lambda w: w != "")
    staged = first.select(
        "qid", "answer", words.alias("words"),
        F.when((F.col("start") >= 0) & (F.col("start") < n_chars), _word_of_char(F.col("context"), F.col("start")))
        .alias("start_word"),
        _word_of_char(F.col("context"), last).alias("end_word"),
    )
    span = F.array_join(F.slice("words", F.col("start_word") + 1, F.col("end_word") - F.col("start_word") + 1), " ")
    cleaned = F.array_join(F.filter(F.split(F.col("answer"), r"(?U)\s+"), lambda w: w != ""), " ")
    found = (
        F.col("start_word").isNotNull() & (F.col("start_word") >= 0) & (F.col("end_word") >= F.col("start_word"))
        & (F.instr(span, cleaned) > 0)
    )
    return staged.select("qid", F.col("start_word").cast("int"), F.col("end_word").cast("int"),
                         F.coalesce(found, F.lit(False)).alias("found"))


def qa_align_answers(spark, base):
    """Kept answers as word spans; the number dropped is logged from the written table."""
    table = write_table(aligned_answers(qa_questions(spark, base)), spark, "qa_aligned_answers")
    dropped = table.where(~F.col("found")).count()
    log.warning("qa_align_answers: %d answers not found in their context were dropped", dropped)
    return table.where(F.col("found")).select("qid", "start_word", "end_word")


# ---------------------------------------------------------------- windows

def _piece_ids(texts: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    """keys, ids: word-piece ids of the normalised text (empty list for no text)."""
    norm = tokens.normalize(texts, "text", "norm").select(*keys, F.col("norm").alias("text"))
    pieces = pieces_of(words_of(norm, keys), vocab, keys)
    grouped = pieces.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "piece_idx", "piece_id"))).alias("_p"))
    return texts.select(*keys).join(grouped, keys, "left").select(
        *keys, F.coalesce(F.transform("_p", lambda p: p["piece_id"]), F.array().cast("array<int>")).alias("ids"))


def windows(qs: DataFrame, vocab: DataFrame, max_len: int = MAX_LEN, stride: int = DOC_STRIDE,
            max_query: int = MAX_QUERY) -> DataFrame:
    """One row per question and window of its context pieces."""
    specials = tokens.special_ids(vocab)
    ctx = _piece_ids(qs.select(*PARAGRAPH, F.col("context").alias("text")).dropDuplicates(PARAGRAPH), PARAGRAPH, vocab)
    qids = _piece_ids(qs.select("qid", F.col("question").alias("text")), ["qid"], vocab)
    q = qs.select("qid", *PARAGRAPH).join(qids, "qid").join(ctx.withColumnRenamed("ids", "ctx"), PARAGRAPH)
    q = q.select("qid", F.slice("ids", 1, max_query).alias("q_ids"), "ctx")
    room = F.lit(max_len - 3) - F.size("q_ids")
    n_ctx = F.size("ctx")
    extra = F.greatest(F.lit(0), F.ceil((n_ctx - room) / F.lit(stride)).cast("int"))
    per = q.select("qid", "q_ids", "ctx", room.alias("room"), F.explode(F.sequence(F.lit(0), extra)).alias("window"))
    start = F.col("window") * stride
    length = F.least(F.size("ctx") - start, F.col("room"))
    body = F.concat(F.array(F.lit(specials["[CLS]"])), F.col("q_ids"), F.array(F.lit(specials["[SEP]"])),
                    F.slice("ctx", start + 1, length), F.array(F.lit(specials["[SEP]"])))
    padded = F.concat(body, F.array_repeat(F.lit(specials["[PAD]"]), F.lit(max_len) - F.size(body)))
    return per.select("qid", F.col("window").cast("int"), start.cast("int").alias("doc_start"),
                      length.cast("int").alias("doc_length"), padded.alias("input_ids"))


def qa_windows(spark, base):
    return windows(qa_questions(spark, base), read_table(spark, base, "vocab"))


def max_context(wins: DataFrame) -> DataFrame:
    """Best window of every covered context piece: the most context on its
    shorter side plus a hundredth of the window length; ties to the earlier window."""
    per_token = wins.select(
        "qid", "window", "doc_start", "doc_length",
        F.explode(F.sequence(F.col("doc_start"), F.col("doc_start") + F.col("doc_length") - 1)).alias("token_pos"),
    ).where(F.col("doc_length") > 0)
    score = (F.least(F.col("token_pos") - F.col("doc_start"), F.col("doc_start") + F.col("doc_length") - 1
                     - F.col("token_pos")) + F.lit(0.01) * F.col("doc_length"))
    best = per_token.groupBy("qid", "token_pos").agg(
        F.max(F.struct(score.alias("s"), (-F.col("window")).alias("w"))).alias("b"))
    return best.select("qid", F.col("token_pos").cast("int"), (-F.col("b.w")).cast("int").alias("best_window"))


def qa_max_context(spark, base):
    return max_context(qa_windows(spark, base).drop("input_ids"))


# ---------------------------------------------------------------- scoring

def normalize_answer(c: Column) -> Column:
    """Lower-case, drop ASCII punctuation and the words a, an, the, fold white space."""
    t = F.translate(F.lower(c), ASCII_PUNCTUATION, "")
    t = F.regexp_replace(t, r"(?U)\b(a|an|the)\b", " ")
    return F.array_join(F.filter(F.split(t, r"(?U)\s+"), lambda w: w != ""), " ")


def _tokens(c: Column) -> Column:
    return F.filter(F.split(c, " "), lambda w: w != "")


def token_f1(pred: Column, gold: Column) -> Column:
    """Bag-of-tokens F1 of two normalised strings; 1 if both are empty, 0 if one is."""
    p, g = _tokens(pred), _tokens(gold)
    same = F.aggregate(
        F.array_distinct(p), F.lit(0),
        lambda acc, t: acc + F.least(F.size(F.filter(p, lambda x: x == t)), F.size(F.filter(g, lambda x: x == t))))
    precision = same / F.size(p)
    recall = same / F.size(g)
    return (F.when((F.size(p) == 0) | (F.size(g) == 0), (F.size(p) == F.size(g)).cast("double"))
            .when(same == 0, F.lit(0.0))
            .otherwise(2 * precision * recall / (precision + recall)))


def unique_predictions(preds: DataFrame) -> DataFrame:
    """Prediction rows once; a question with two different predictions stops the job."""
    distinct = preds.dropDuplicates()
    per_q = distinct.groupBy("qid").agg(
        F.count(F.lit(1)).alias("_n"), F.first("prediction").alias("prediction"), F.first("null_prob").alias("null_prob"))
    return per_q.select(
        "qid",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("conflicting predictions for question "), F.col("qid"))))
        .otherwise(F.col("prediction")).cast("string").alias("prediction"),
        "null_prob")


def question_scores(qs: DataFrame, preds: DataFrame) -> DataFrame:
    """Per scored question: qid, has_ans, exact, f1, null_prob, answered."""
    golds_raw = F.transform("answers", lambda a: normalize_answer(a))
    golds = F.filter(golds_raw, lambda g: g != "")
    joined = qs.select("qid", "answers").join(unique_predictions(preds), "qid")
    staged = joined.select(
        "qid", "null_prob",
        (F.size("answers") > 0).alias("has_ans"),
        (F.col("prediction") != "").alias("answered"),
        F.when(F.size(golds) > 0, golds).otherwise(F.array(F.lit(""))).alias("golds"),
        normalize_answer(F.col("prediction")).alias("pred"),
    )
    return staged.select(
        "qid", "null_prob", "has_ans", "answered",
        F.exists("golds", lambda g: g == F.col("pred")).cast("double").alias("exact"),
        F.array_max(F.transform("golds", lambda g: token_f1(F.col("pred"), g))).alias("f1"),
    )


def by_scope(scored: DataFrame) -> DataFrame:
    """Means of the questions' scores over all, those with gold answers and those without."""
    scope = F.explode(F.array(F.lit("all"), F.when(F.col("has_ans"), "has_ans").otherwise("no_ans")))
    return scored.select(scope.alias("scope"), "exact", "f1").groupBy("scope").agg(
        F.count(F.lit(1)).alias("total"),
        (100.0 * F.avg("exact")).alias("exact"),
        (100.0 * F.avg("f1")).alias("f1"))


def qa_metric(spark, base):
    return by_scope(question_scores(qa_questions(spark, base), read_table(spark, base, "qa_predictions")))


def best_thresholds(scored: DataFrame) -> DataFrame:
    """The no-answer threshold maximising each measure: walk questions by
    rising null_prob (ties by qid), keep the first strict maximum of the
    running score that starts at the number of unanswerable questions."""
    diffs = scored.select(
        "qid", "null_prob", "has_ans",
        *[F.when(F.col("has_ans"), F.col(m)).when(F.col("answered"), F.lit(-1.0)).otherwise(F.lit(0.0)).alias(f"d_{m}")
          for m in ("exact", "f1")])
    walked = running_totals(diffs, [], [F.col("null_prob"), F.col("qid")],
                            {"b_exact": F.col("d_exact"), "b_f1": F.col("d_f1")})
    base = walked.select(
        "null_prob", "qid", "has_ans",
        *[(F.col(f"b_{m}") + F.col(f"d_{m}")).alias(f"run_{m}") for m in ("exact", "f1")])
    # One row of scalars: the question count, the starting score and each maximum.
    totals = base.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.col("has_ans"), 1).otherwise(0)).alias("start"),
        *[F.max(f"run_{m}").alias(f"max_{m}") for m in ("exact", "f1")]).first()
    spark = scored.sparkSession
    rows = []
    for m in ("exact", "f1"):
        best = max(float(totals[f"max_{m}"] or 0.0), 0.0)
        thresh = 0.0
        if best > 0:
            first = base.where(F.col(f"run_{m}") == F.lit(totals[f"max_{m}"])).agg(
                F.min(F.struct("null_prob", "qid")).alias("f")).first()["f"]
            thresh = float(first["null_prob"])
        n = int(totals["n"] or 0)
        rows.append((m, 100.0 * (int(totals["start"] or 0) + best) / n if n else None, thresh))
    return spark.createDataFrame(rows, "measure string, best_score double, best_thresh double")


def qa_threshold(spark, base):
    scored = question_scores(qa_questions(spark, base), read_table(spark, base, "qa_predictions"))
    return best_thresholds(scored)
