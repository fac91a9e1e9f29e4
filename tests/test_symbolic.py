import math
from random import Random

import numpy as np
from pyspark.sql import functions as F

from fieldkit.operators import symbolic
from fieldkit.plans import formulas


def plain(f, row):
    """The value of a formula for one row, by definition."""
    if not isinstance(f, tuple):
        return row[f] if isinstance(f, str) else f
    a, *rest = (plain(x, row) for x in f[1:])
    b = rest[0] if rest else None
    return {"add": lambda: a + b, "sub": lambda: a - b, "mul": lambda: a * b, "div": lambda: a / b if abs(b) > 0.001 else 1.0,
            "max": lambda: max(a, b), "min": lambda: min(a, b), "log": lambda: math.log(abs(a)) if abs(a) > 0.001 else 0.0,
            "sqrt": lambda: math.sqrt(abs(a)), "abs": lambda: abs(a), "neg": lambda: -a}[f[0]]()


def table(spark, n=400):
    rng = np.random.default_rng(3)
    x, y, z = rng.uniform(-3, 3, n), rng.uniform(0.5, 9, n), rng.normal(size=n)
    return spark.createDataFrame([(float(a), float(b), float(c), float(a * np.log(b))) for a, b, c in zip(x, y, z)], "x double, y double, z double, target double")


def test_formulas_and_correlations_by_definition(spark):
    rows, draw = table(spark), Random(1)
    made = [symbolic.grown(draw, ["x", "y", "z"], 4) for _ in range(25)] + ["x", ("div", "x", 0.0), ("log", 0.0)]
    data = rows.collect()
    want = []
    for f in made:
        values = [plain(f, r) for r in data]
        want.append(0.0 if np.std(values) < 1e-12 else abs(np.corrcoef(values, [r["target"] for r in data])[0, 1]))
    assert np.allclose(symbolic.fitness(rows, made, "target"), want, atol=1e-9)


def test_a_planted_formula_is_found(spark):
    rows = table(spark).cache()
    found = symbolic.evolved(rows, ["x", "y", "z"], "target")
    assert found[0][1] > 0.97 > max(r for f, r in found if f in ("x", "y", "z")), symbolic.written(found[0][0])
    assert found == symbolic.evolved(rows, ["x", "y", "z"], "target")
    assert symbolic.unlike(rows, ["x", ("neg", "x"), ("add", "x", 1.0), "y"], 2) == ["x", "y"]


def test_features_of_every_impression(spark, tiny):
    got = formulas.symbolic_features(spark, tiny, population=20, generations=2)
    assert got.columns == ["imp_id", *(f"symbolic_component_{i}" for i in range(10))]
    missing = sum(F.col(c).isNull().cast("int") for c in got.columns)
    assert got.count() == got.select("imp_id").distinct().count() > 500 and got.where(missing > 0).count() == 0
