"""Set-valued and language-model metrics over the text tables.

metric_multilabel_f1 scores a keyword tagger: an example's gold labels are
its keywords, its predicted labels the known keywords that occur as words of
its title or body. metric_perplexity scores a unigram language model with
add-one smoothing, fitted on the training documents of the corpus and evaluated
on held-out documents chosen by a seeded hash of the document key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.hashing import uniform
from fieldkit.operators import tokens
from fieldkit.plans import corpus
from fieldkit.sources.impressions import strip_ws
from fieldkit.sources.tables import read_table

SEED = 42
HELD_OUT_SHARE = 0.2


def label_sets_f1(pairs: DataFrame) -> DataFrame:
    """Micro and macro F1 from rows (example, label, gold, predicted).

    Macro averages the per-label F1 over every label that is gold or predicted somewhere."""
    per_label = pairs.groupBy("label").agg(
        F.sum((F.col("gold") & F.col("predicted")).cast("long")).alias("tp"),
        F.sum((~F.col("gold") & F.col("predicted")).cast("long")).alias("fp"),
        F.sum((F.col("gold") & ~F.col("predicted")).cast("long")).alias("fn"))
    f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(F.lit(0.0))
    return per_label.agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"), F.avg(f1).alias("macro_f1"),
    ).select(
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("micro_precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("micro_recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).alias("micro_f1"),
        "macro_f1")


def metric_multilabel_f1(spark: SparkSession, base: str) -> DataFrame:
    ex = read_table(spark, base, "text_examples").dropDuplicates(["guid"]).where(F.col("keywords").isNotNull())
    gold = ex.select("guid", F.explode(F.split("keywords", "_")).alias("k")).select(
        "guid", F.lower(strip_ws(F.col("k"))).alias("label")).where(F.col("label") != "").distinct()
    known = gold.select("label").distinct()
    text = F.concat_ws(" ", F.coalesce("text_a", F.lit("")), F.coalesce("text_b", F.lit("")))
    words = tokens.normalize(ex.select("guid", text.alias("t")), "t", "norm").select(
        "guid", F.explode(tokens.split_words(F.col("norm"))).alias("label")).distinct()
    predicted = words.join(known, "label")
    pairs = gold.withColumn("gold", F.lit(True)).join(
        predicted.withColumn("predicted", F.lit(True)), ["guid", "label"], "full_outer").select(
        "guid", "label", F.coalesce("gold", F.lit(False)).alias("gold"),
        F.coalesce("predicted", F.lit(False)).alias("predicted"))
    n = ex.count()
    return label_sets_f1(pairs).select(F.lit(n).cast("long").alias("n_examples"), "*")


def metric_perplexity(spark: SparkSession, base: str, held_out: float = HELD_OUT_SHARE) -> DataFrame:
    words = corpus.corpus_words(spark, base).withColumn(
        "held_out", uniform(SEED, F.col("file_id"), F.col("doc_idx")) < F.lit(held_out))
    train = words.where(~F.col("held_out"))
    counts = train.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    # Two scalars: training tokens and the vocabulary size (training words plus one for unseen words).
    totals = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).first()
    n, v = float(totals["n"] or 0), float((totals["v"] or 0) + 1)
    test = words.where(F.col("held_out")).join(counts, "word", "left")
    loss = -F.log((F.coalesce(F.col("c"), F.lit(0)) + 1) / F.lit(n + v))
    return test.agg(F.count(F.lit(1)).alias("n_tokens"), F.avg(loss).alias("mean_loss")).select(
        "n_tokens", "mean_loss", F.exp("mean_loss").alias("perplexity"))
