"""Jobs over rows with missing labels, odd tags and odd white space, against plain Python."""

import math
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from fieldkit.operators.encode import polynomial_basis
from fieldkit.plans import clicklog, numeric, qa, tagging


@pytest.fixture(scope="module")
def clicks(odd):
    """Current impressions as dictionaries."""
    rows = duckdb.sql(f"""SELECT imp_id, lower(trim(ad_category)) AS category, site_id, bid_price, label, split
        FROM '{odd}/impressions.parquet' QUALIFY row_number() OVER (PARTITION BY imp_id ORDER BY loaded_at DESC) = 1""").fetchall()
    names = ("imp_id", "category", "site", "bid", "label", "split")
    found = [dict(zip(names, r, strict=True)) for r in rows]
    for r in found:
        r["category"] = r["category"] or None
    assert any(r["label"] is None for r in found if r["split"] == "train")
    return found


def mean(labels):
    known = [x for x in labels if x is not None]
    return sum(known) / len(known) if known else None


def test_smoothed_target_uses_the_mean_of_known_labels(spark, odd, clicks):
    fit = [r for r in clicks if r["split"] == "train"]
    prior, levels = mean([r["label"] for r in fit]), defaultdict(list)
    for r in fit:
        levels[r["category"]].append(r["label"])
    got = {r["imp_id"]: r["enc"] for r in clicklog.encode_target(spark, odd).collect()}
    for r in clicks:
        labels = levels.get(r["category"], []) if r["category"] else []
        m = mean(labels)
        w = 1 / (1 + math.exp(1 - len(labels)))
        assert got[r["imp_id"]] == pytest.approx(prior if m is None else w * m + (1 - w) * prior, abs=1e-9)


def test_out_of_fold_target_uses_the_mean_of_known_labels(spark, odd, clicks):
    by_id = {r["imp_id"]: r for r in clicks}
    got = clicklog.encode_target_oof(spark, odd).collect()
    for row in got[:: len(got) // 60]:
        outside = [by_id[g["imp_id"]] for g in got if g["fold"] != row["fold"]]
        labels = [r["label"] for r in outside if r["site"] == by_id[row["imp_id"]]["site"]]
        prior, m, n = mean([r["label"] for r in outside]), mean(labels), len(labels)
        b = 1 / (1 + math.exp(min(n - 2, 700)))
        assert row["enc"] == pytest.approx(prior if m is None else b * prior + (1 - b) * m, abs=1e-9)


def test_leave_one_out_encodes_every_row(spark, odd, clicks):
    fit = [r for r in clicks if r["split"] == "train" and r["label"] is not None]
    got = {r["imp_id"]: r["enc"] for r in clicklog.encode_leave_one_out(spark, odd).collect()}
    assert all(x is not None for x in got.values())
    level = max({r["category"] for r in fit if r["category"]}, key=lambda c: sum(r["category"] == c for r in fit))
    labels = [r["label"] for r in fit if r["category"] == level]
    for r in clicks:
        if r["category"] == level:
            own = r["split"] == "train" and r["label"] is not None
            expected = (sum(labels) - r["label"]) / (len(labels) - 1) if own else mean(labels)
            assert got[r["imp_id"]] == pytest.approx(expected, abs=1e-9)


def entropy(labels):
    p = sum(labels) / len(labels)
    return -sum(len(labels) * q * math.log2(q) for q in (p, 1 - p) if q)


def test_first_tree_bin_is_the_best_cut_of_labelled_rows(spark, odd, clicks):
    rows = sorted((r["bid"], r["label"]) for r in clicks if r["split"] == "train" and r["label"] is not None)
    least = 0.05 * len(rows)
    cuts = [(a + b) / 2 for (a, _), (b, _) in zip(rows, rows[1:], strict=False) if a != b]
    sides = {c: ([y for x, y in rows if x < c], [y for x, y in rows if x >= c]) for c in cuts[:: max(1, len(cuts) // 300)]}
    best = min(entropy(a) + entropy(b) for a, b in sides.values() if min(len(a), len(b)) >= least)
    found = [r["lower"] for r in numeric.bin_tree_entropy(spark, odd).orderBy("bin").collect()][1:]
    assert found
    reached = min(entropy([y for x, y in rows if x < c]) + entropy([y for x, y in rows if x >= c]) for c in found)
    assert reached <= best + 1e-9


def test_missing_labels_are_no_class(spark, odd):
    found = numeric.reduce_discriminant(spark, odd)
    assert found.columns == ["imp_id", "label", "ld_1"]
    assert {r["bid_class"] for r in numeric.bin_tree_class(spark, odd).select("bid_class").distinct().collect()} <= {0, 1, None}


def test_spans_end_at_dropped_tags(spark, odd):
    sentences = defaultdict(dict)
    for sent, pos, word, tag in duckdb.sql(f"SELECT sent_id, pos, word, pred_tag FROM '{odd}/tagged_tokens.parquet' WHERE word <> '-DOCSTART-'").fetchall():
        sentences[sent][pos] = (word, tag)
    expected = set()
    for sent, tokens in sentences.items():
        run = None
        for pos in [*sorted(tokens), math.inf]:
            word, tag = tokens.get(pos, ("", "end"))
            goes_on = run and run[1] == pos and (tag == "O" == run[3] or tag == f"I-{run[2]}")
            if goes_on:
                run = (run[0], pos + 1, *run[2:4], [*run[4], word])
                continue
            if run:
                expected.add((sent, run[0], run[1], run[2], "_".join(run[4])))
            run = (pos, pos + 1, "o" if tag == "O" else tag[2:], tag, [word]) if tag == "O" or tag.startswith("B-") else None
    got = {tuple(r) for r in tagging.tags_to_spans(spark, odd).select("sent_id", "start", "end", "type", "text").collect()}
    assert got == expected


def test_answers_are_found_between_any_white_space(spark, odd):
    space = re.compile(r"\s+")
    expected = {}
    for row in qa.qa_questions(spark, odd).collect():
        if row["is_impossible"] or not row["answers"]:
            continue
        context, answer, start = row["context"], row["answers"][0], row["answer_starts"][0]
        if not 0 <= start < len(context):
            continue
        word_at = lambda i, text=context: len([w for w in space.split(text[: i + 1]) if w]) - 1
        first, last = word_at(start), word_at(min(start + len(answer), len(context)) - 1)
        words = [w for w in space.split(context) if w]
        if 0 <= first <= last and " ".join(w for w in space.split(answer) if w) in " ".join(words[first: last + 1]):
            expected[row["qid"]] = (first, last)
    got = {r["qid"]: (r["start_word"], r["end_word"]) for r in qa.qa_align_answers(spark, odd).collect()}
    assert got == expected


def test_polynomial_contrasts_stay_orthonormal_for_many_levels():
    for k in (2, 5, 40, 200):
        basis = polynomial_basis(k)
        assert basis.shape == (k, k - 1)
        assert abs(basis.T @ basis - np.eye(k - 1)).max() < 1e-9 and abs(basis.sum(axis=0)).max() < 1e-9
        assert (basis[-1] > -1e-9).all()
