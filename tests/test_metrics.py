import math

import pytest

from fieldkit.plans import corpus, metrics


def test_label_set_f1_matches_hand_count(spark):
    gold = {"e1": {"a", "b"}, "e2": {"b"}, "e3": {"c"}}
    pred = {"e1": {"a"}, "e2": {"b", "c"}, "e3": set()}
    rows = []
    for e in gold:
        for lab in gold[e] | pred[e]:
            rows.append((e, lab, lab in gold[e], lab in pred[e]))
    df = spark.createDataFrame(rows, "guid string, label string, gold boolean, predicted boolean")
    got = metrics.label_sets_f1(df).first()
    tp, fp, fn = 2, 1, 2
    assert got["micro_f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    # Per label: a 1.0, b 2/3 (one hit, one miss), c 0.0.
    assert got["macro_f1"] == pytest.approx((1 + 2 / 3 + 0) / 3)


def test_perplexity_matches_direct_count(spark, tiny):
    got = metrics.metric_perplexity(spark, tiny).first()
    words = corpus.corpus_words(spark, tiny)
    from fieldkit.functions.hashing import uniform
    from pyspark.sql import functions as F
    rows = words.select("word", (uniform(metrics.SEED, F.col("file_id"), F.col("doc_idx")) < metrics.HELD_OUT_SHARE).alias("h")).collect()
    train = [r["word"] for r in rows if not r["h"]]
    test = [r["word"] for r in rows if r["h"]]
    counts = {}
    for w in train:
        counts[w] = counts.get(w, 0) + 1
    denom = len(train) + len(counts) + 1
    mean = sum(-math.log((counts.get(w, 0) + 1) / denom) for w in test) / len(test)
    assert got["n_tokens"] == len(test)
    assert got["perplexity"] == pytest.approx(math.exp(mean), rel=1e-9)
