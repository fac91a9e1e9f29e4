"""Jobs over text files: typed records, stories and their summaries, reading tests, and a text classifier."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import tokens
from fieldkit.operators.ranks import running_totals
from fieldkit.plans.corpus import pieces_of, words_of
from fieldkit.session import output_dir
from fieldkit.sources import files
from fieldkit.sources.tables import read_table

log = logging.getLogger(__name__)

RECORD = "id bigint, text string, labels array<string>, rating double, author struct<name:string,age:int>"
ITEM = {"item_id": ("id", "bigint"), "name": ("title", "string"), "price": ("price", "double"), "note": ("note", "string")}
BLOCK = 512
CHOICE_LENGTH = 256


def _files(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    return files.under(read_table(spark, base, "raw_files"), pattern)


def scan_tagged(spark, base):
    return files.tagged_sentences(_files(spark, base, "^tagged/"))


def scan_json(spark, base):
    return files.json_records(_files(spark, base, "^json/"), RECORD)


def scan_csv(spark, base):
    return files.csv_records(_files(spark, base, r"^csv/.*\.csv$"), ITEM)


def scan_labelled_dirs(spark, base):
    return files.labelled_texts(_files(spark, base, "^labelled/"))


def scan_stories(spark, base):
    return files.story_sentences(_files(spark, base, r"^stories/.*\.story$"))


def scan_multiple_choice(spark, base):
    return files.choice_questions(_files(spark, base, r"^choices/.*\.txt$"))


# ---------------------------------------------------------------- classifier

def text_pipeline(text: str = "text", label: str = "label") -> Pipeline:
    """Hashed word counts, weighted by rarity, into a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="target", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol=text, outputCol="words", pattern=r"(?U)\W+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 16),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="target", regParam=0.01),
    ])


def fit_and_reload(rows: DataFrame, name: str) -> PipelineModel:
    """Fit on ``rows`` (text, label), save the model and load it back, without its label step."""
    path = f"{output_dir(rows.sparkSession)}/{name}/{uuid.uuid4().hex}"
    model = text_pipeline().fit(rows)
    model.write().save(path)
    return PipelineModel(PipelineModel.load(path).stages[1:])


def text_folders_classify(spark, base):
    """Label the texts of the test folder with a classifier of the train folder's; logs its accuracy."""
    texts = scan_labelled_dirs(spark, base)
    model = fit_and_reload(texts.where("split = 'train'"), "text_folders_model")
    found = model.transform(texts.where("split = 'test'")).select(
        "file_id", "label", vector_to_array("probability")[1].alias("p_pos"))
    found = found.withColumn("prediction", F.when(F.col("p_pos") > 0.5, "pos").otherwise("neg"))
    right = found.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    log.warning("text_folders_classify: %s of the test texts are labelled right", right)
    return found


def score_batches(spark, base):
    """Class probabilities (negative, neutral, positive) of every text example under a saved classifier."""
    rows = read_table(spark, base, "text_examples").dropDuplicates(["guid"]).select(
        "guid", "split", F.concat_ws(" ", "text_a", "text_b").alias("text"), F.lower(F.trim("label")).alias("label"))
    known = rows.where((F.col("split") == "train") & F.col("label").isin("negative", "neutral", "positive"))
    model = fit_and_reload(known, "text_examples_model")
    return model.transform(rows.drop("label")).select("guid", vector_to_array("probability").alias("probs"))


# ---------------------------------------------------------------- summaries

def rouge(pairs: DataFrame, sizes: tuple[int, ...] = (1, 2)) -> DataFrame:
    """n, examples and mean precision, recall and f1 of shared word n-grams of ``pairs`` (id, summary, reference)."""
    def grams(text: str, name: str) -> DataFrame:
        words = pairs.select("id", F.filter(F.split(F.lower(text), r"(?U)\W+"), lambda w: w != "").alias("w"))

        def runs(n: int) -> DataFrame:
            starts = F.when(F.size("w") >= n, F.sequence(F.lit(1), F.size("w") - n + 1))
            return words.select("id", F.lit(n).alias("n"), F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, n), " "))).alias("gram"))

        each = [runs(n) for n in sizes]
        whole = each[0]
        for part in each[1:]:
            whole = whole.union(part)
        return whole.groupBy("id", "n", "gram").agg(F.count(F.lit(1)).alias(name))

    both = grams("summary", "said").join(grams("reference", "meant"), ["id", "n", "gram"], "full_outer").fillna(0, ["said", "meant"])
    sums = both.groupBy("id", "n").agg(F.sum(F.least("said", "meant")).alias("shared"), F.sum("said").alias("said"), F.sum("meant").alias("meant"))
    sums = pairs.select("id").withColumn("n", F.explode(F.array(*map(F.lit, sizes)))).join(sums, ["id", "n"], "left")

    def share(top: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(top, whole), F.lit(0.0))

    return sums.groupBy("n").agg(
        F.count("id").alias("examples"), F.avg(share(F.col("shared"), F.col("said"))).alias("precision"),
        F.avg(share(F.col("shared"), F.col("meant"))).alias("recall"),
        F.avg(share(2 * F.col("shared"), F.col("said") + F.col("meant"))).alias("f1"))


def metric_rouge_n(spark, base):
    """ROUGE-1 and ROUGE-2 of the model's summaries against the highlights of their stories."""
    highlights = scan_stories(spark, base).where("part = 'highlight'").groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("sent_no", "sentence"))).alias("s"))
    summaries = read_table(spark, base, "story_summaries").dropDuplicates(["file_id"])
    return rouge(summaries.join(highlights, "file_id").select(
        F.col("file_id").alias("id"), "summary", F.array_join("s.sentence", " ").alias("reference")))


def _piece_lists(texts: DataFrame, keys: list[str], vocab: DataFrame) -> DataFrame:
    """keys and the word-piece ids of ``text``; texts without words have an empty list."""
    plain = tokens.normalize(texts, "text", "norm").select(*keys, F.col("norm").alias("text"))
    pieces = pieces_of(words_of(plain, keys), vocab, keys).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "piece_idx", "piece_id"))).alias("p"))
    return texts.select(*keys).join(pieces, keys, "left").select(
        *keys, F.coalesce(F.col("p.piece_id"), F.array().cast("array<int>")).alias("ids"))


def examples_summary(spark, base, block: int = BLOCK):
    """file_id, input_ids and segment_ids: a story's first sentences, each between its own marks, in one
    block; segments alternate between sentences, and the last one is cut to fit."""
    vocab = read_table(spark, base, "vocab")
    marks = tokens.special_ids(vocab)
    article = scan_stories(spark, base).where("part = 'article'").select("file_id", "sent_no", F.col("sentence").alias("text"))
    wrapped = _piece_lists(article, ["file_id", "sent_no"], vocab).withColumn(
        "ids", F.concat(F.array(F.lit(marks["[CLS]"])), "ids", F.array(F.lit(marks["[SEP]"]))))
    placed = running_totals(wrapped, ["file_id"], [F.col("sent_no")], {"before": F.size("ids")}).where(F.col("before") < block)
    stories = placed.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("sent_no", "ids"))).alias("s"))
    segments = F.flatten(F.transform("s", lambda x: F.transform(x["ids"], lambda _: F.pmod(x["sent_no"] - 1, F.lit(2)))))

    def fitted(values: Column, pad: int) -> Column:
        return F.slice(F.concat(values, F.array_repeat(F.lit(pad), block)), 1, block)

    return stories.select("file_id", fitted(F.flatten("s.ids"), marks["[PAD]"]).alias("input_ids"), fitted(segments, 0).alias("segment_ids"))


def examples_multiple_choice(spark, base, length: int = CHOICE_LENGTH):
    """file_id, question_no, answer, input_ids and segment_ids with one list per option.

    An option follows its question, or fills the question's gap; the context before
    them is cut where the pair would not fit."""
    vocab = read_table(spark, base, "vocab")
    marks = tokens.special_ids(vocab)
    asked = scan_multiple_choice(spark, base)
    keys = ["file_id", "question_no", "option"]
    each = asked.select("file_id", "question_no", "question", F.posexplode("options").alias("option", "text"))
    gap = F.instr("question", "_") > 0
    filled = F.when(gap, F.regexp_replace("question", F.lit("_+"), F.regexp_replace("text", r"([\\$])", r"\\$1"))).otherwise(
        F.concat_ws(" ", "question", "text"))
    second = _piece_lists(each.select(*keys, filled.alias("text")), keys, vocab).withColumnRenamed("ids", "b")
    first = _piece_lists(asked.select("file_id", F.col("context").alias("text")).distinct(), ["file_id"], vocab).withColumnRenamed("ids", "a")
    pairs = second.join(first, "file_id").withColumn("b", F.slice("b", 1, length - 3))
    pairs = pairs.withColumn("a", F.slice("a", 1, F.lit(length - 3) - F.size("b")))
    cls_, sep = F.array(F.lit(marks["[CLS]"])), F.array(F.lit(marks["[SEP]"]))
    ids = F.concat(cls_, "a", sep, "b", sep)
    parts = F.concat(F.array_repeat(F.lit(0), F.size("a") + 2), F.array_repeat(F.lit(1), F.size("b") + 1))
    rows = pairs.select(*keys, F.slice(F.concat(ids, F.array_repeat(F.lit(marks["[PAD]"]), length)), 1, length).alias("ids"),
                        F.slice(F.concat(parts, F.array_repeat(F.lit(0), length)), 1, length).alias("parts"))
    whole = rows.groupBy("file_id", "question_no").agg(F.array_sort(F.collect_list(F.struct("option", "ids", "parts"))).alias("o"))
    return asked.select("file_id", "question_no", "answer").join(whole, ["file_id", "question_no"]).select(
        "file_id", "question_no", "answer", F.col("o.ids").alias("input_ids"), F.col("o.parts").alias("segment_ids"))
