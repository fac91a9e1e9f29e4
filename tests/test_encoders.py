"""Category encoders against their formulas in plain Python, over rows made up for the test."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkit.operators import encode

#: (id, level, label, fitted on, fold)
ROWS = [(i, level, (i * 7 // 3) % 2, i % 4 != 3, i % 5) for i, level in enumerate(
    ["b", "a", "b", None, "c", "a", "a", "only elsewhere", "b", "c", "", "a", None, "b", "b", "a", "d", "a", "b", "c"])]
FIT = [r for r in ROWS if r[3]]
PRIOR = fmean(r[2] for r in FIT)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, level string, label int, fit boolean, fold int")


def encoded(df, name="enc"):
    return {r["id"]: r[name] for r in df.collect()}


def labels(level, rows=FIT):
    return [r[2] for r in rows if r[1] == level and level is not None]


def same(found, expected):
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == pytest.approx(value, abs=1e-9), key


def test_codes_follow_first_appearance(rows):
    codes = encode.first_appearance_codes(rows.where("fit AND level IS NOT NULL"), "level", ["id"])
    found = encoded(encode.ordinal(rows, codes, "level"), "code")
    order = list(dict.fromkeys(r[1] for r in FIT if r[1] is not None))
    assert {i: found[i] for i, level, *_ in ROWS if level} == {
        i: order.index(level) + 1 if level in order else -1 for i, level, *_ in ROWS if level}


def test_codes_as_indicators_digits_and_contrasts(spark):
    k = 5
    code = F.col("code")
    found = spark.createDataFrame([(c,) for c in (-1, 1, 2, 3, 4, 5)], "code int").select(
        "code", encode.one_hot(code, k).alias("hot"), encode.base_n_digits(code, k, 2).alias("bits"), encode.base_n_digits(code, k, 3).alias("thirds"),
        encode.helmert(code, k).alias("helmert"), encode.sum_contrast(code, k).alias("sums"), encode.backward_difference(code, k).alias("steps")).collect()
    for row in found:
        c = row["code"]
        assert list(row["hot"]) == [int(c == i) for i in range(1, k + 1)]
        assert "".join(str(int(d)) for d in row["bits"]) == f"{max(c, 0):03b}"
        assert [int(d) for d in row["thirds"]] == list(divmod(max(c, 0), 3))
        if c > 0:
            assert row["helmert"] == [-1 if c <= j else j if c == j + 1 else 0 for j in range(1, k)]
            assert row["sums"] == [-1 if c == k else int(c == j) for j in range(1, k)]
            assert row["steps"] == pytest.approx([(j - k) / k if c <= j else j / k for j in range(1, k)])


def test_polynomial_contrasts_are_orthonormal_and_rise_in_degree():
    for k in (2, 3, 7, 30):
        basis = encode.polynomial_basis(k)
        assert np.allclose(basis.T @ basis, np.eye(k - 1)) and np.allclose(basis.sum(axis=0), 0)
        for degree in range(1, min(k, 6)):
            fitted = np.polyval(np.polyfit(np.arange(k), basis[:, degree - 1], degree), np.arange(k))
            assert np.allclose(fitted, basis[:, degree - 1])


def test_target_means_are_smoothed(rows):
    def smoothed(level):
        y = labels(level)
        weight = 1 / (1 + math.exp(-(len(y) - 1)))
        return weight * fmean(y) + (1 - weight) * PRIOR if y else PRIOR

    same(encoded(encode.target_smoothed(rows, rows.where("fit"), "level", "label")), {r[0]: smoothed(r[1]) for r in ROWS})
    same(encoded(encode.m_estimate(rows, rows.where("fit"), "level", "label", 2.5)),
         {r[0]: (sum(labels(r[1])) + 2.5 * PRIOR) / (len(labels(r[1])) + 2.5) for r in ROWS})


def test_own_label_is_left_out(rows):
    def left_out(i, level, label, fit, _):
        y = labels(level)
        if fit and level is not None:
            return (sum(y) - label) / (len(y) - 1) if len(y) > 1 else PRIOR
        return fmean(y) if y else PRIOR

    same(encoded(encode.leave_one_out(rows, F.col("fit"), "level", "label")), {r[0]: left_out(*r) for r in ROWS})


def test_only_earlier_labels_count(rows):
    found = encoded(encode.ordered_target(rows, F.col("fit"), "level", "label", [F.col("id")]))
    for i, level, *_ in FIT:
        if level is not None:
            y = labels(level, [r for r in FIT if r[0] < i])
            assert found[i] == pytest.approx((sum(y) + PRIOR) / (len(y) + 1))


def test_weight_of_evidence(rows):
    total, n = sum(r[2] for r in FIT if r[1] is not None), sum(r[1] is not None for r in FIT)
    all_total, all_n = sum(r[2] for r in FIT), len(FIT)

    def evidence(level, total, n):
        y = labels(level)
        return math.log((sum(y) + 1) / (total + 2) / ((len(y) - sum(y) + 1) / (n - total + 2))) if y else 0.0

    found = encoded(encode.woe(rows, rows.where("fit"), "level", "label"), "woe")
    assert (total, n) != (all_total, all_n)
    same(found, {r[0]: evidence(r[1], all_total, all_n) for r in ROWS})


def test_labels_of_the_own_fold_are_not_used(rows):
    known = [r for r in ROWS if r[1] is not None]

    def blended(level, fold):
        others = [r for r in known if r[4] != fold]
        y, prior = labels(level, others), fmean(r[2] for r in others)
        weight = 1 / (1 + math.exp(len(y) - 2))
        return weight * prior + (1 - weight) * fmean(y) if y else prior

    found = encode.target_out_of_fold(rows.where("level IS NOT NULL"), "level", "label")
    same(encoded(found), {r[0]: blended(r[1], r[4]) for r in known})
    found = encode.target_out_of_fold_apply(rows.where("level IS NOT NULL"), rows.where("level IS NOT NULL").drop("label", "fold"), "level", "label")
    same(encoded(found), {r[0]: fmean(blended(r[1], fold) for fold in range(5)) for r in known})
