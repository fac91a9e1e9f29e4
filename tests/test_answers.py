import itertools
import math
import tracemalloc
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldkit.operators import tokens
from fieldkit.plans import answers, qa
from fieldkit.sources.tables import read_table


def letters(text):
    """Normalised letters of a text, without spaces."""
    kept = "".join(" " if c in "\t\n\r" else c for c in text if c in "\t\n\r" or unicodedata.category(c) not in ("Cc", "Cf") and c != "�")
    folded = unicodedata.normalize("NFD", kept.lower())
    return "".join(c for c in folded if unicodedata.category(c) not in ("Mn", "Zs"))


def plain_answer(context, windows, logits, tree, words, sep):
    """The best span of one question from every pair of positions of every window."""
    covered = [(len(w) if p == "[UNK]" else len(p) - 2 * (p.startswith("##") and p != "##")) for w in words for p in tree.pieces(w)]
    ends = list(itertools.accumulate(covered))
    score_at = lambda t, w: min(t - w["doc_start"], w["doc_start"] + w["doc_length"] - 1 - t) + 0.01 * w["doc_length"]
    found = []
    for w in windows:
        if w["window"] not in logits:
            continue
        starts, stops = logits[w["window"]]
        shift = w["input_ids"].index(sep) + 1
        top = lambda xs: sorted(range(len(xs)), key=lambda i: (-xs[i], i))[:20]
        for s, e in itertools.product(top(starts), top(stops)):
            if shift <= s <= e < min(s + 30, shift + w["doc_length"]):
                t = s - shift + w["doc_start"]
                holding = [v for v in windows if v["doc_start"] <= t < v["doc_start"] + v["doc_length"]]
                if max(holding, key=lambda v: (score_at(t, v), -v["window"]))["window"] == w["window"]:
                    found.append((-starts[s] - stops[e], w["window"], -starts[s], t, e - shift + w["doc_start"]))
    null = min(a[0] + b[0] for a, b in logits.values())
    if not found:
        return "", None, null
    fall, _, _, first, last = min(found)
    if null > -fall:
        return "", -fall, null
    # The shortest stretch of the context that holds these letters, from its start.
    upto = [len(letters(context[: i + 1])) for i in range(len(context))]
    begin = next(i for i, n in enumerate(upto) if n > ends[first] - covered[first])
    end = next(i for i, n in enumerate(upto) if n >= ends[last])
    return context[begin: end + 1], -fall, null


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_best_spans_equal_a_search_of_all_pairs(spark, folder, request):
    base = request.getfixturevalue(folder)
    vocab = read_table(spark, base, "vocab")
    tree, sep = tokens.PieceTree([r["token"] for r in vocab.collect()]), tokens.special_ids(vocab)["[SEP]"]
    questions = qa.qa_questions(spark, base)
    normal = tokens.normalize(questions.select("qid", "context"), "context", "norm").select("qid", "context", tokens.split_words(F.col("norm")).alias("words"))
    contexts = {r["qid"]: r for r in normal.collect()}
    windows = {}
    for r in qa.windows(questions, vocab, 128, 32).orderBy("qid", "window").collect():
        windows.setdefault(r["qid"], []).append(r)
    logits = {}
    for r in read_table(spark, base, "qa_window_logits").collect():
        logits.setdefault(r["qid"], {})[r["window"]] = (r["start_logits"], r["end_logits"])
    got = {r["qid"]: (r["prediction"], r["span_score"], r["null_score"]) for r in answers.qa_best_spans(spark, base).collect()}
    want = {q: plain_answer(contexts[q]["context"], windows[q], logits[q], tree, contexts[q]["words"], sep) for q in logits}
    assert got == want
    assert len({p for p, _, _ in want.values()}) > 5


def test_answers_keep_the_original_text(spark):
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate([*tokens.SPECIALS, "cafe", "au", "##x", "!"])], "token string, id int")
    context = "Le CAFÉ​   aux́! 한국"
    rows = spark.createDataFrame([(1, context)], "k int, context string")
    places = answers.piece_places(rows, ["k"], vocab).first()["places"]
    assert [context[p["first"]: p["last"] + 1] for p in places] == ["Le", "CAFÉ", "au", "x", "!", "한국"]


def test_evaluation(spark, odd):
    got = {r["scope"]: r for r in answers.qa_evaluate_model(spark, odd).collect()}
    assert got["all"]["total"] == got["has_ans"]["total"] + got["no_ans"]["total"]
    mean = sum(got[s]["f1"] * got[s]["total"] for s in ("has_ans", "no_ans")) / got["all"]["total"]
    assert math.isclose(got["all"]["f1"], mean)
    _, nulls, candidates = answers.answer_candidates(spark, odd)
    likely = answers.likely_answers(nulls, candidates).groupBy("qid").agg(
        F.sum("probability").alias("p"), F.max("rank").alias("n"), F.countDistinct("answer").alias("d")).collect()
    assert len(likely) == nulls.count() and all(math.isclose(r["p"], 1) and r["n"] == r["d"] <= 20 for r in likely)


def test_places_of_many_contexts_take_little_memory():
    # Contexts made up for the test: 2,000 of 150 words with five letters each.
    contexts, sizes = pd.Series(["words " * 150] * 2000), pd.Series([np.full(150, 5, "i4")] * 2000)
    tracemalloc.start()
    places = answers._places(contexts, sizes)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(places["first"][7][:3]) == [0, 6, 12] and list(places["last"][7][:3]) == [4, 10, 16]
    assert most < 10e6
