"""Labelled-text jobs: clean examples, label ids, length ordering and
batching, encoded classification examples, and scoring of class predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.hashing import uniform
from fieldkit.operators import tokens
from fieldkit.operators.ranks import row_index
from fieldkit.plans.corpus import pieces_of, words_of
from fieldkit.session import table_path, write_table
from fieldkit.sources import text as text_src
from fieldkit.sources.impressions import strip_ws
from fieldkit.sources.tables import read_table

SEED = 42
CLASS_NAMES = ["negative", "neutral", "positive"]


def _examples(spark, base, write_quarantine: bool = False):
    raw = read_table(spark, base, "text_examples")
    text_src.require_unique(raw.dropDuplicates(), "guid")
    good, quarantine = text_src.labelled_examples(raw)
    if write_quarantine:
        write_table(quarantine, spark, "text_examples_quarantine")
    return good


def labelled_text_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean examples with class ids; train/dev rows without a known label are quarantined."""
    good = _examples(spark, base, write_quarantine=True)
    return write_table(good.select("guid", "split", "text_a", "text_b", "keywords", "label_id"), spark, "text_examples_clean")


def encode_labels(spark, base):
    raw = read_table(spark, base, "text_examples").dropDuplicates()
    labels = raw.select(F.lower(strip_ws(F.col("label"))).alias("label")).where(F.col("label").isNotNull())
    from fieldkit.operators.encode import label_ids

    return label_ids(labels, "label")


def _distinct_guids(spark, base):
    raw = read_table(spark, base, "text_examples").dropDuplicates()
    return raw.groupBy("guid").agg(F.min("text_a").alias("text_a"))


def _n_words(c: Column) -> Column:
    t = strip_ws(c)
    return F.when((t == "") | t.isNull(), F.lit(0)).otherwise(F.size(F.split(t, r"(?U)\s+"))).cast("int")


def sort_by_length(spark, base):
    rows = _distinct_guids(spark, base).withColumn("n_words", _n_words(F.col("text_a")))
    indexed = row_index(rows, [F.col("guid")], "original_idx")
    ranked = row_index(indexed, [F.col("n_words").desc(), F.col("original_idx")], "rank")
    return ranked.select("guid", "n_words", "original_idx", "rank")


def batch_by_length(spark, base, batch_size: int = 32, first_edge: int = 3, step: int = 4):
    """Length buckets (edges 3, 7, 11, ...), full random batches per bucket,
    leftovers pooled in bucket order and cut into batches."""
    rows = _distinct_guids(spark, base).withColumn("n_words", _n_words(F.col("text_a")))
    bucket = F.when(F.col("n_words") < first_edge, 0).otherwise(F.floor((F.col("n_words") - first_edge) / step) + 1)
    rows = rows.withColumn("bucket", bucket.cast("int")).withColumn("_u", uniform(SEED, "guid"))
    indexed = row_index(rows, [F.col("bucket"), F.col("_u"), F.col("guid")], "_g")
    sizes = sorted((int(r["bucket"]), int(r["n"]), int(r["start"])) for r in
                   indexed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("_g").alias("start")).collect())
    # One row per bucket on the driver: full batches and leftover offsets per bucket.
    full_before, left_before, total_full = {}, {}, 0
    left_running = 0
    for b, n, _ in sizes:
        full_before[b] = total_full
        left_before[b] = left_running
        total_full += n // batch_size
        left_running += n - (n // batch_size) * batch_size
    table = indexed.sparkSession.createDataFrame(
        [(b, start, n // batch_size, full_before[b], left_before[b]) for b, n, start in sizes],
        "bucket int, _start long, _full long, _full_before long, _left_before long")
    j = indexed.join(F.broadcast(table), "bucket")
    p = F.col("_g") - F.col("_start")
    is_full = p < F.col("_full") * batch_size
    full_id = F.col("_full_before") + F.floor(p / batch_size)
    left_rank = F.col("_left_before") + (p - F.col("_full") * batch_size)
    left_id = F.lit(total_full) + F.floor(left_rank / batch_size)
    return j.select("guid", "bucket", F.when(is_full, full_id).otherwise(left_id).cast("long").alias("batch_id"),
                    is_full.alias("full"))


# ---------------------------------------------------------------- encoded examples

def encode_texts(df: DataFrame, keys: list[str], text: str, vocab: DataFrame) -> DataFrame:
    """(keys..., ids): word-piece ids of a text without marks; empty for an empty text."""
    normalised = tokens.normalize(df.select(*keys, text), text, "_norm")
    pieces = pieces_of(words_of(normalised, keys, "_norm"), vocab, keys)
    grouped = pieces.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "piece_idx", "piece_id"))).alias("_p"))
    out = df.select(*keys).join(grouped, keys, "left")
    return out.select(*keys, F.coalesce(F.transform("_p", lambda p: p["piece_id"]), F.array().cast("array<int>")).alias("ids"))


def pad(ids: Column, length: int, pad_id: int) -> Column:
    return F.concat(ids, F.array_repeat(F.lit(pad_id), F.greatest(F.lit(0), F.lit(length) - F.size(ids))))


def pair_examples(examples: DataFrame, vocab: DataFrame, max_len: int = 128) -> DataFrame:
    """[CLS] A [SEP] B [SEP] with longest-first truncation, padded, with mask and segments."""
    sp = tokens.special_ids(vocab)
    a = encode_texts(examples.where(F.col("text_a").isNotNull()), ["guid"], "text_a", vocab).withColumnRenamed("ids", "a")
    b = encode_texts(examples.where(F.col("text_b").isNotNull()), ["guid"], "text_b", vocab).withColumnRenamed("ids", "b")
    j = examples.select("guid", "label_id", F.col("text_b").isNotNull().alias("_pair")).join(a, "guid", "left").join(b, "guid", "left")
    j = j.withColumn("a", F.coalesce("a", F.array().cast("array<int>")))
    budget = F.when(F.col("_pair"), F.lit(max_len - 3)).otherwise(F.lit(max_len - 2))
    la, lb = F.size("a"), F.when(F.col("_pair"), F.size(F.coalesce("b", F.array().cast("array<int>")))).otherwise(F.lit(0))
    a_keep = F.least(la, F.greatest(F.ceil(budget / 2), budget - lb))
    b_keep = F.least(lb, budget - a_keep)
    j = j.withColumn("_ak", a_keep.cast("int")).withColumn("_bk", b_keep.cast("int"))
    first = F.concat(F.array(F.lit(sp["[CLS]"])), F.slice("a", 1, F.col("_ak")), F.array(F.lit(sp["[SEP]"])))
    second = F.when(F.col("_pair"), F.concat(F.slice(F.coalesce("b", F.array().cast("array<int>")), 1, F.col("_bk")),
                                               F.array(F.lit(sp["[SEP]"])))).otherwise(F.array().cast("array<int>"))
    j = j.withColumn("_first", first).withColumn("_second", second)
    n_real = F.size("_first") + F.size("_second")
    return j.select(
        "guid",
        pad(F.concat("_first", "_second"), max_len, sp["[PAD]"]).alias("input_ids"),
        pad(F.array_repeat(F.lit(1), n_real), max_len, 0).alias("input_mask"),
        pad(F.concat(F.array_repeat(F.lit(0), F.size("_first")), F.array_repeat(F.lit(1), F.size("_second"))), max_len, 0).alias("segment_ids"),
        "label_id",
    )


def examples_pair(spark, base):
    vocab = read_table(spark, base, "vocab")
    out = pair_examples(_examples(spark, base), vocab)
    return write_table(out, spark, "examples_pair")


def examples_keyword(spark, base, max_len: int = 128):
    """[CLS] A [SEP] c1 [SEP] ... ck [SEP] B [SEP]; overflow cuts B, then whole keywords from the last, then A."""
    vocab = read_table(spark, base, "vocab")
    sp = tokens.special_ids(vocab)
    ex = _examples(spark, base)
    a = encode_texts(ex, ["guid"], "text_a", vocab).withColumnRenamed("ids", "a")
    b = encode_texts(ex.where(F.col("text_b").isNotNull()), ["guid"], "text_b", vocab).withColumnRenamed("ids", "b")
    kw_rows = ex.select("guid", F.posexplode("keywords").alias("k", "kw"))
    kw = encode_texts(kw_rows, ["guid", "k"], "kw", vocab)
    kws = kw.groupBy("guid").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("_k")).select(
        "guid", F.transform("_k", lambda x: x["ids"]).alias("kw"))
    j = ex.select("guid", "label_id").join(a, "guid", "left").join(b, "guid", "left").join(kws, "guid", "left")
    empty = F.array().cast("array<int>")
    j = j.select("guid", "label_id", F.coalesce("a", empty).alias("a"), F.coalesce("b", empty).alias("b"),
                 F.coalesce("kw", F.array().cast("array<array<int>>")).alias("kw"))
    la, lb = F.size("a"), F.size("b")
    kw_total = F.aggregate("kw", F.lit(0), lambda acc, k: acc + F.size(k) + 1)
    total = F.lit(2) + la + kw_total + F.when(lb > 0, lb + 1).otherwise(0)
    j = j.withColumn("_over", total - F.lit(max_len))
    # Cut B first; if B empties, its [SEP] goes too.
    b_keep = F.when(F.col("_over") <= 0, lb).when(F.col("_over") < lb, lb - F.col("_over")).otherwise(0)
    b_saved = F.when(lb == 0, 0).when(b_keep > 0, lb - b_keep).otherwise(lb + 1)
    j = j.withColumn("_bk", b_keep.cast("int")).withColumn("_over2", F.col("_over") - b_saved)
    # Then whole keywords from the last while overflow remains.
    drop = F.aggregate(
        F.reverse(F.transform("kw", lambda k: F.size(k) + 1)),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("s")),
        lambda acc, n: F.when(acc["s"] < F.col("_over2"), F.struct((acc["d"] + 1).alias("d"), (acc["s"] + n).alias("s"))).otherwise(acc),
    )
    j = j.withColumn("_drop", drop)
    kept_kw = F.slice("kw", 1, F.size("kw") - F.col("_drop.d"))
    over3 = F.greatest(F.lit(0), F.col("_over2") - F.col("_drop.s"))
    a_keep = F.greatest(F.lit(0), la - over3)
    sep = F.array(F.lit(sp["[SEP]"]))
    first = F.concat(F.array(F.lit(sp["[CLS]"])), F.slice("a", 1, a_keep), sep,
                     F.flatten(F.transform(kept_kw, lambda k: F.concat(k, sep))))
    second = F.when(F.col("_bk") > 0, F.concat(F.slice("b", 1, F.col("_bk")), sep)).otherwise(empty)
    j = j.withColumn("_first", first).withColumn("_second", second)
    n_real = F.size("_first") + F.size("_second")
    return j.select(
        "guid",
        pad(F.concat("_first", "_second"), max_len, sp["[PAD]"]).alias("input_ids"),
        pad(F.array_repeat(F.lit(1), n_real), max_len, 0).alias("input_mask"),
        pad(F.concat(F.array_repeat(F.lit(0), F.size("_first")), F.array_repeat(F.lit(1), F.size("_second"))), max_len, 0).alias("segment_ids"),
        "label_id",
    )


def write_shards(spark, base, k: int = 10):
    """Encoded examples in guid order dealt round-robin into k shard folders."""
    vocab = read_table(spark, base, "vocab")
    enc = pair_examples(_examples(spark, base), vocab)
    indexed = row_index(enc, [F.col("guid")], "_p")
    out = indexed.select("guid", F.pmod(F.col("_p"), F.lit(k)).cast("int").alias("shard"), "input_ids")
    return write_table(out, spark, "example_shards", partition_by=["shard"]).select("guid", "shard", "input_ids")


# ---------------------------------------------------------------- predictions

def averaged_predictions(scores: DataFrame) -> DataFrame:
    """Mean class probabilities over an example's distinct repeats, and the best class."""
    distinct = scores.dropDuplicates(["guid", "repeat_no"])
    cells = distinct.select("guid", "repeat_no", F.posexplode("probs").alias("k", "p"))
    means = cells.groupBy("guid", "k").agg(F.avg("p").alias("p"))
    grouped = means.groupBy("guid").agg(F.array_sort(F.collect_list(F.struct("k", "p"))).alias("_m"))
    reps = distinct.groupBy("guid").agg(F.count(F.lit(1)).cast("int").alias("n_repeats"))
    probs = F.transform("_m", lambda m: m["p"])
    out = grouped.join(reps, "guid").select("guid", "n_repeats", probs.alias("probs"))
    return out.withColumn("pred_id", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))


def text_pred_average(spark, base):
    return averaged_predictions(read_table(spark, base, "text_scores"))


def _joined(spark, base):
    preds = averaged_predictions(read_table(spark, base, "text_scores"))
    labels = _examples(spark, base).where(F.col("label_id").isNotNull()).select("guid", "label_id")
    return preds.join(labels, "guid")


def text_confusion(spark, base):
    return _joined(spark, base).groupBy("label_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))


def text_accuracy(spark, base):
    j = _joined(spark, base)
    return j.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("pred_id") == F.col("label_id"), 1).otherwise(0)).cast("long").alias("correct")).select(
        "n", F.coalesce("correct", F.lit(0)).alias("correct"),
        F.when(F.col("n") > 0, F.coalesce("correct", F.lit(0)) / F.col("n")).alias("accuracy"))


def _safe(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def text_prf1(spark, base, n_classes: int = 3):
    j = _joined(spark, base)
    aggs = []
    for c in range(n_classes):
        aggs += [
            F.sum(F.when((F.col("pred_id") == c) & (F.col("label_id") == c), 1).otherwise(0)).alias(f"tp{c}"),
            F.sum(F.when(F.col("pred_id") == c, 1).otherwise(0)).alias(f"pp{c}"),
            F.sum(F.when(F.col("label_id") == c, 1).otherwise(0)).alias(f"ap{c}"),
        ]
    r = j.agg(*aggs).first()
    rows = []

    def prf(tp, pp, ap):
        p = tp / pp if pp else 0.0
        rc = tp / ap if ap else 0.0
        f = 2 * p * rc / (p + rc) if (p + rc) else 0.0
        return p, rc, f

    per = [prf(r[f"tp{c}"] or 0, r[f"pp{c}"] or 0, r[f"ap{c}"] or 0) for c in range(n_classes)]
    for c in range(n_classes):
        rows.append((str(c), *per[c]))
    tp = sum(r[f"tp{c}"] or 0 for c in range(n_classes))
    pp = sum(r[f"pp{c}"] or 0 for c in range(n_classes))
    ap = sum(r[f"ap{c}"] or 0 for c in range(n_classes))
    rows.append(("micro", *prf(tp, pp, ap)))
    rows.append(("macro", *[sum(x[i] for x in per) / n_classes for i in range(3)]))
    return spark.createDataFrame(rows, "scope string, precision double, recall double, f1 double")


def text_matthews(spark, base, n_classes: int = 3):
    j = _joined(spark, base)
    aggs = [F.count(F.lit(1)).alias("s"), F.sum(F.when(F.col("pred_id") == F.col("label_id"), 1).otherwise(0)).alias("c")]
    for k in range(n_classes):
        aggs += [F.sum(F.when(F.col("label_id") == k, 1).otherwise(0)).alias(f"t{k}"),
                 F.sum(F.when(F.col("pred_id") == k, 1).otherwise(0)).alias(f"p{k}")]
    r = j.agg(*aggs).first()
    s, c = float(r["s"] or 0), float(r["c"] or 0)
    t = [float(r[f"t{k}"] or 0) for k in range(n_classes)]
    p = [float(r[f"p{k}"] or 0) for k in range(n_classes)]
    num = c * s - sum(pk * tk for pk, tk in zip(p, t))
    den = ((s * s - sum(x * x for x in p)) * (s * s - sum(x * x for x in t))) ** 0.5
    mcc = num / den if den else 0.0
    return spark.createDataFrame([(int(s), mcc)], "n bigint, mcc double")


def text_class_losses(spark, base, gamma: float = 0.15, weights=(0.3, 0.3, 0.3)):
    """Cross-entropy, focal and hinge losses of averaged probabilities, and their weighted sum."""
    j = _joined(spark, base)
    clipped = F.transform("probs", lambda p: F.least(F.greatest(p, F.lit(1e-10)), F.lit(1.0)))
    j = j.withColumn("_p", clipped).withColumn("_q", F.element_at("_p", F.col("label_id") + 1))
    ce = -F.log("_q")
    focal = -F.pow(F.lit(1.0) - F.col("_q"), F.lit(gamma)) * F.log("_q")
    hinge_terms = F.transform("_p", lambda p, k: F.greatest(
        F.lit(0.0), F.lit(1.0) - F.when(k == F.col("label_id"), 1.0).otherwise(-1.0) * F.log(p)))
    hinge = F.aggregate(hinge_terms, F.lit(0.0), lambda a, x: a + x) / F.size("_p")
    out = j.agg(F.count(F.lit(1)).alias("n"), F.avg(ce).alias("ce"), F.avg(focal).alias("focal"), F.avg(hinge).alias("hinge"))
    return out.withColumn("total", F.lit(weights[0]) * F.col("ce") + F.lit(weights[1]) * F.col("focal") + F.lit(weights[2]) * F.col("hinge"))


def predict_top_k(spark, base, k: int = 5):
    preds = averaged_predictions(read_table(spark, base, "text_scores"))
    cells = preds.select("guid", F.posexplode("probs").alias("class_id", "prob"))
    # Rank within an example: classes ahead of this one (higher probability, or equal and lower id).
    mine = F.struct((-F.col("prob")).alias("np"), F.col("class_id").alias("c"))
    per = preds.select("guid", F.transform("probs", lambda p, i: F.struct((-p).alias("np"), i.alias("c"))).alias("_all"))
    j = cells.join(per, "guid").withColumn("_mine", mine)
    rank = F.size(F.filter("_all", lambda s: (s["np"] < F.col("_mine.np")) | ((s["np"] == F.col("_mine.np")) & (s["c"] < F.col("_mine.c"))))) + 1
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    out = j.select("guid", rank.cast("int").alias("rank"), F.col("class_id").cast("int"),
                   F.element_at(names, F.col("class_id") + 1).alias("label"), "prob")
    return out.where(F.col("rank") <= k)


def write_predictions(spark, base):
    """Averaged probabilities written as tab-separated files with a header, and returned."""
    preds = averaged_predictions(read_table(spark, base, "text_scores"))
    out = preds.select("guid", *[F.element_at("probs", i + 1).alias(f"p_{n}") for i, n in enumerate(CLASS_NAMES)])
    path = table_path(spark, "text_predictions_tsv")
    out.write.option("header", True).option("sep", "\t").csv(path)
    schema = "guid string, " + ", ".join(f"p_{n} double" for n in CLASS_NAMES)
    return spark.read.option("header", True).option("sep", "\t").schema(schema).csv(path)
