from statistics import NormalDist

import numpy as np
import pytest

from fieldkit.operators import scale
from fieldkit.plans import numeric


def test_power_exponent_is_found_far_from_one(spark):
    z = np.random.default_rng(0).normal(1.0, 0.05, 800)
    values = spark.createDataFrame([(float(v),) for v in z ** (1 / 9)], "v double")

    def likelihood(power):
        x = z ** (1 / 9)
        return (power - 1) * np.log(x).sum() - len(x) / 2 * np.log(((x ** power - 1) / power).var())

    grid = np.arange(5.5, 15, 0.01)
    assert scale.box_cox_fit(values, "v") == pytest.approx(grid[np.argmax([likelihood(p) for p in grid])], abs=0.02)


#: Made up, with ties, negative values, zero and a missing value.
VALUES = [3.0, -1.5, 0.0, 8.25, 3.0, 3.0, 100.0, -7.0, 2.5, None]


def test_scaled_values_follow_their_formulas(spark):
    df = spark.createDataFrame(list(enumerate(VALUES)), "id long, v double")
    x = np.array(VALUES[:-1])
    low, middle, high = np.percentile(x, [25, 50, 75])
    place = [(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x]
    ranks = np.lexsort((np.arange(len(x)), x)).argsort()
    normal = NormalDist().inv_cdf
    expected = {
        "min_max": (scale.min_max(df, "v", "out"), (x - x.min()) / np.ptp(x)),
        "max_abs": (scale.max_abs(df, "v", "out"), x / 100),
        "standard": (scale.standard(df, "v", "out"), (x - x.mean()) / x.std()),
        "robust": (scale.robust(df, "v", "out"), (x - middle) / (high - low)),
        "inverse_cdf": (scale.inverse_cdf(df, "v", "out"), [normal(p / (len(x) + 1)) for p in place]),
    }
    for name, (found, values) in expected.items():
        found = {r["id"]: r["out"] for r in found.collect()}
        assert [found[i] for i in range(len(x))] == pytest.approx(list(values), abs=1e-6), name
        assert found.get(len(x)) is None, name
    found = {r["id"]: r["out"] for r in scale.rank_gauss(df.dropna(), "v", "id", "out").collect()}
    inner = [normal((1 + (1 - 1e-9) * (2 * r / (len(x) - 1) - 1)) / 2) / 2 ** 0.5 for r in ranks]
    assert [found[i] for i in range(len(x))] == pytest.approx(inner, abs=1e-5)


def test_rows_are_divided_by_their_norm(spark):
    df = spark.createDataFrame([(3.0, -4.0), (0.0, 0.0)], "a double, b double")
    for norm, size in (("l2", 5), ("l1", 7), ("max", 4)):
        found = [tuple(r) for r in df.select(*scale.row_norm([df.a, df.b], norm)).collect()]
        assert found[0] == pytest.approx((3 / size, -4 / size)) and found[1] == (0, 0)


def test_variances_of_all_exponents_come_from_one_pass(spark):
    x = np.random.default_rng(4).normal(0.5, 2.0, 3000)
    values = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double").repartition(5)
    powers = [-1.5, 0.0, 0.7, 2.0, 3.0]

    def bent(p):
        up = np.log1p(abs(x)) if p == 0 else ((abs(x) + 1) ** p - 1) / p
        down = np.log1p(abs(x)) if p == 2 else ((abs(x) + 1) ** (2 - p) - 1) / (2 - p)
        return np.where(x >= 0, up, -down)

    got = scale.transformed_variances(values, "v", scale._yeo_johnson_values, powers)
    assert got == pytest.approx([bent(p).var() for p in powers], rel=1e-10)


def test_box_cox_variances_allow_a_zero_exponent(spark):
    x = np.random.default_rng(5).lognormal(10, 1, 2000)
    values = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(3)
    got = scale.transformed_variances(values, "v", scale._box_cox_values, [0.0, 0.25])
    assert got == pytest.approx([np.log(x).var(), ((x ** 0.25 - 1) / 0.25).var()], rel=1e-10)


def test_power_transforms_clean_the_log_once(spark, tiny):
    for query in (numeric.scale_box_cox, numeric.scale_yeo_johnson, numeric.scale_box_cox_1p):
        # Picking the current rows again would show as a window.
        assert "Window" not in query(spark, tiny)._jdf.queryExecution().toString()
