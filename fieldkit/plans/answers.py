"""Answers of a question-answering model: from logits over windows to text, and their scores.

A window offers its highest start and end logits; every valid pair of them is a
candidate row, so a question costs a few hundred rows, whatever the length of its
context. Candidates become text through the places of their word pieces in the
original context, found once a paragraph.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fieldkit.operators import tokens
from fieldkit.plans import qa
from fieldkit.plans.corpus import words_of
from fieldkit.session import write_table
from fieldkit.sources.tables import read_table

MAX_LEN = 128
DOC_STRIDE = 32
N_BEST = 20
MAX_ANSWER_PIECES = 30


@lru_cache(maxsize=100_000)
def _letters(char: str) -> int:
    return tokens.letters_left(char)


def _places(contexts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    """First and last character of every piece, from the number of normalised letters each covers."""
    first, last = [], []
    for context, letters in zip(contexts, sizes, strict=True):
        at = np.array([i for i, char in enumerate(context) for _ in range(_letters(char))], "i4")
        ends = np.cumsum(letters)
        first.append(at[ends - letters])
        last.append(at[ends - 1])
    return pd.DataFrame({"first": first, "last": last})


def piece_places(contexts: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    """keys, context and ``places``: where each word piece of the context starts and ends in it.

    An unknown word is one piece that covers the whole word."""
    norm = tokens.normalize(contexts, "context", "norm")
    words = words_of(norm, keys, "norm")
    covers = F.transform("pieces", lambda p: F.when(p["piece"] == "[UNK]", F.length("word")).otherwise(
        F.length(p["piece"]) - F.when(p["piece"].startswith("##") & (p["piece"] != "##"), 2).otherwise(0)))
    sizes = words.join(tokens.wordpiece_table(words, vocab), "word").select(*keys, "pos", covers.alias("covers"))
    grouped = sizes.groupBy(*keys).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "covers"))), lambda w: w["covers"])).alias("sizes"))
    places = pandas_udf(_places, "first array<int>, last array<int>")
    found = contexts.join(grouped, keys).select(*keys, "context", places("context", "sizes").alias("at"))
    return found.select(*keys, "context", F.arrays_zip("at.first", "at.last").cast("array<struct<first:int, last:int>>").alias("places"))


def _highest(logits: str, n: int) -> Column:
    """The n highest logits as (fall, at, logit); ties to the lower position."""
    placed = F.transform(logits, lambda x, i: F.struct((0.0 - x).alias("fall"), i.alias("at"), x.alias("logit")))
    return F.slice(F.array_sort(placed), 1, n)


def spans(windows: DataFrame, logits: DataFrame, sep_id: int, n_best: int = N_BEST,
          max_pieces: int = MAX_ANSWER_PIECES) -> DataFrame:
    """Every valid span that a window offers: qid, window, first and last context piece, and the two logits.

    A span counts only in the window that shows most of the context around its start."""
    seen = windows.join(logits, ["qid", "window"]).select(
        "qid", "window", "doc_start", "doc_length", F.array_position("input_ids", sep_id).cast("int").alias("shift"),
        _highest("start_logits", n_best).alias("starts"), _highest("end_logits", n_best).alias("ends"))
    in_context = lambda p: (p["at"] >= F.col("shift")) & (p["at"] < F.col("shift") + F.col("doc_length"))
    starts = seen.withColumn("ends", F.filter("ends", in_context)).select(
        "*", F.explode(F.filter("starts", in_context)).alias("start")).withColumn(
        "token_pos", F.col("start.at") - F.col("shift") + F.col("doc_start"))
    best = qa.max_context(windows.drop("input_ids")).withColumnRenamed("best_window", "window")
    pairs = starts.join(best, ["qid", "token_pos", "window"]).select(
        "qid", "window", "doc_start", "shift", "start", F.explode(F.filter("ends", lambda e: (
            e["at"] >= F.col("start.at")) & (e["at"] < F.col("start.at") + max_pieces))).alias("end"))
    place = F.col("doc_start") - F.col("shift")
    return pairs.select("qid", "window", (F.col("start.at") + place).alias("first"), (F.col("end.at") + place).alias("last"),
                        F.col("start.logit").alias("start_logit"), F.col("end.logit").alias("end_logit"))


def answer_candidates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The questions, every question's null score, and its distinct answers with the rank order of their best span."""
    questions, vocab = qa.qa_questions(spark, base), read_table(spark, base, "vocab")
    logits = read_table(spark, base, "qa_window_logits").dropDuplicates(["qid", "window"])
    nulls = logits.groupBy("qid").agg(F.min(F.element_at("start_logits", 1) + F.element_at("end_logits", 1)).alias("null_score"))
    asked = questions.join(nulls.select("qid"), "qid", "left_semi")
    windows = qa.windows(asked, vocab, MAX_LEN, DOC_STRIDE)
    found = spans(windows, logits, tokens.special_ids(vocab)["[SEP]"])
    contexts = asked.select(*qa.PARAGRAPH, "context").dropDuplicates(qa.PARAGRAPH)
    placed = asked.select("qid", *qa.PARAGRAPH).join(piece_places(contexts, qa.PARAGRAPH, vocab), qa.PARAGRAPH)
    first, last = F.expr("places[first].first"), F.expr("places[last].last")
    order = F.struct((0.0 - F.col("start_logit") - F.col("end_logit")).alias("fall"), "window",
                     (0.0 - F.col("start_logit")).alias("start_fall"), "first", "last")
    texts = found.join(placed, "qid").select("qid", F.substring(F.col("context"), first + 1, last - first + 1).alias("answer"), order.alias("order"))
    return questions, nulls, texts.groupBy("qid", "answer").agg(F.min("order").alias("order"))


def final_answers(nulls: DataFrame, candidates: DataFrame) -> DataFrame:
    """The text of each question's best span, or '' where none is valid or no answer scores higher."""
    best = candidates.groupBy("qid").agg(F.min(F.struct("order", "answer")).alias("best"))
    score = 0.0 - F.col("best.order.fall")
    return nulls.join(best, "qid", "left").select(
        "qid", F.when(score >= F.col("null_score"), F.col("best.answer")).otherwise("").alias("prediction"),
        score.alias("span_score"), "null_score")


def qa_best_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each question's best answer span across its windows, or no answer."""
    _, nulls, candidates = answer_candidates(spark, base)
    return final_answers(nulls, candidates)


def likely_answers(nulls: DataFrame, candidates: DataFrame, n_best: int = N_BEST) -> DataFrame:
    """Each question's best distinct answers, no answer ('') among them, with their shares of the exponential scores."""
    scored = candidates.select("qid", "answer", (0.0 - F.col("order.fall")).alias("score"), "order").unionByName(
        nulls.select("qid", F.lit("").alias("answer"), F.col("null_score").alias("score")), allowMissingColumns=True)
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("qid").orderBy(F.desc("score"), F.asc_nulls_last("order")))).where(F.col("rank") <= n_best)
    every = Window.partitionBy("qid")
    share = F.exp(F.col("score") - F.max("score").over(every))
    return ranked.withColumn("share", share).select("qid", "rank", "answer", "score", (F.col("share") / F.sum("share").over(every)).alias("probability"))


def qa_evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    """Exact match and F1 of a model's answers, overall and by answerable or not.

    Also writes each question's answer with the lead of its null score over its best
    span (``qa_answers``) and its most likely answers (``qa_likely_answers``)."""
    questions, nulls, candidates = answer_candidates(spark, base)
    candidates = write_table(candidates, spark, "qa_candidates")
    answers = write_table(final_answers(nulls, candidates).withColumn(
        "null_lead", F.col("null_score") - F.col("span_score")), spark, "qa_answers")
    write_table(likely_answers(nulls, candidates), spark, "qa_likely_answers")
    return qa.by_scope(qa.question_scores(questions, answers.select("qid", "prediction", F.lit(None).cast("double").alias("null_prob"))))
