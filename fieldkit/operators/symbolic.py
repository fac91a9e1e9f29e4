"""Formulas over numeric columns, evolved until they correlate with a target.

A formula is a column name, a number, or a tuple of a function's name and its
arguments. A generation is scored by one aggregate over the rows, so only one number a
formula reaches the driver, and the search costs as many passes over the table as there
are generations, however many rows it has.
"""

from __future__ import annotations

import math
from random import Random

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Formula = str | float | tuple

#: Below this size, divisors and arguments of logarithms count as none.
NEAR_ZERO = 0.001
FUNCTIONS = {
    "add": (2, lambda a, b: a + b),
    "sub": (2, lambda a, b: a - b),
    "mul": (2, lambda a, b: a * b),
    "div": (2, lambda a, b: F.when(F.abs(b) > NEAR_ZERO, a / b).otherwise(1.0)),
    "max": (2, F.greatest),
    "min": (2, F.least),
    "log": (1, lambda a: F.when(F.abs(a) > NEAR_ZERO, F.log(F.abs(a))).otherwise(0.0)),
    "sqrt": (1, lambda a: F.sqrt(F.abs(a))),
    "abs": (1, F.abs),
    "neg": (1, lambda a: -a),
}
DEEPEST = 4


def column(formula: Formula) -> Column:
    """The formula as an expression over the rows' columns."""
    if isinstance(formula, tuple):
        return FUNCTIONS[formula[0]][1](*map(column, formula[1:]))
    return F.col(formula) if isinstance(formula, str) else F.lit(float(formula))


def written(formula: Formula) -> str:
    if isinstance(formula, tuple):
        return f"{formula[0]}({', '.join(map(written, formula[1:]))})"
    return formula if isinstance(formula, str) else f"{formula:.3g}"


def parts(formula: Formula) -> list[Formula]:
    """The formula and everything inside it."""
    return [formula, *(p for arg in formula[1:] for p in parts(arg))] if isinstance(formula, tuple) else [formula]


def depth(formula: Formula) -> int:
    return 1 + max(map(depth, formula[1:])) if isinstance(formula, tuple) else 0


def grown(draw: Random, names: list[str], deepest: int) -> Formula:
    """A random formula."""
    if deepest == 0 or draw.random() < 0.2:
        return draw.choice(names) if draw.random() < 0.85 else round(draw.uniform(-1, 1), 3)
    name = draw.choice(list(FUNCTIONS))
    return (name, *(grown(draw, names, deepest - 1) for _ in range(FUNCTIONS[name][0])))


def replaced(formula: Formula, draw: Random, new: Formula) -> Formula:
    """The formula with one part, drawn at random, replaced by ``new``."""
    at = draw.randrange(len(parts(formula)))
    if at == 0:
        return new
    args, at = list(formula[1:]), at - 1
    for i, arg in enumerate(args):
        if at < len(parts(arg)):
            args[i] = replaced(arg, draw, new)
            break
        at -= len(parts(arg))
    return (formula[0], *args)


def fitness(rows: DataFrame, formulas: list[Formula], target: str) -> list[float]:
    """Each formula's absolute correlation with the target; 0 where it has none."""
    y = F.col(target).cast("double")
    values = [column(f).cast("double") for f in formulas]
    spread, *found = rows.agg(F.stddev_pop(y), *[F.struct(
        F.covar_pop(x, y).alias("shared"), F.stddev_pop(x).alias("spread"), F.max(F.abs(x)).alias("size")) for x in values]).first()

    def correlation(shared, own, size) -> float:
        # What varies by rounding alone is constant.
        varies = spread and own and math.isfinite(own) and own > 1e-9 * size
        return min(1.0, abs(shared / own / spread)) if varies and math.isfinite(shared) else 0.0

    return [correlation(*x) for x in found]


def evolved(rows: DataFrame, names: list[str], target: str, population: int = 80, generations: int = 8,
            parsimony: float = 0.0005, seed: int = 42) -> list[tuple[Formula, float]]:
    """Formulas with their correlations, best first.

    Parents are the best of a few drawn formulas. Children take a part from a second
    parent or a new one, and ``parsimony`` is the price of every part."""
    draw = Random(seed)
    known: dict[Formula, float] = {}
    current: list[Formula] = [*names, *(grown(draw, names, draw.randint(1, DEEPEST - 1)) for _ in range(population - len(names)))]
    worth = lambda f: known[f] - parsimony * len(parts(f))
    for _ in range(generations):
        new = list(dict.fromkeys(f for f in current if f not in known))
        if new:
            known.update(zip(new, fitness(rows, new, target), strict=True))
        best = sorted(known, key=worth, reverse=True)[:population]
        parent = lambda best=best: max(draw.sample(best, min(5, len(best))), key=worth)
        current = []
        while len(current) < population:
            part = draw.choice(parts(parent())) if draw.random() < 0.7 else grown(draw, names, 2)
            child = replaced(parent(), draw, part)
            current.append(child if depth(child) <= DEEPEST else part)
    return sorted(((f, r) for f, r in known.items()), key=lambda x: worth(x[0]), reverse=True)


def unlike(rows: DataFrame, formulas: list[Formula], n: int, most: float = 0.98) -> list[Formula]:
    """The first ``n`` formulas, in order, of which no two correlate by more than ``most``; others fill up."""
    names = [f"f{i}" for i in range(len(formulas))]
    values = rows.select([column(f).cast("double").alias(c) for f, c in zip(formulas, names, strict=True)])
    matrix = Correlation.corr(VectorAssembler(inputCols=names, outputCol="all").transform(values), "all").first()[0].toArray()
    chosen: list[int] = []
    for i in range(len(formulas)):
        if all(not abs(matrix[i, j]) > most for j in chosen):
            chosen.append(i)
    rest = [i for i in range(len(formulas)) if i not in chosen]
    return [formulas[i] for i in sorted((chosen + rest)[:n])]
