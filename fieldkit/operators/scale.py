"""Numeric scaling and power transforms.

Fitting collects a few scalars (extremes, moments, exact percentiles, a power
exponent) with aggregate jobs; applying them is a projection, so the transform
also works on a stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.functions.stats import erfinv_from_halves, norm_ppf
from fieldkit.operators.ranks import percentiles, row_index, running_totals


def _nonzero(x):
    return 1.0 if x is None or x == 0 else x


def min_max(df: DataFrame, col: str, name: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    r = df.agg(F.min(col).alias("a"), F.max(col).alias("b")).first()
    a, b = r["a"], r["b"]
    span = _nonzero(None if a is None else b - a)
    return df.withColumn(name, (F.col(col) - F.lit(a)) / F.lit(span) * F.lit(hi - lo) + F.lit(lo))


def max_abs(df: DataFrame, col: str, name: str) -> DataFrame:
    m = df.agg(F.max(F.abs(col))).first()[0]
    return df.withColumn(name, F.col(col) / F.lit(float(_nonzero(m))))


def standard(df: DataFrame, col: str, name: str) -> DataFrame:
    r = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    return df.withColumn(name, (F.col(col) - F.lit(r["m"])) / F.lit(float(_nonzero(r["s"]))))


def robust(df: DataFrame, col: str, name: str, q=(0.25, 0.75)) -> DataFrame:
    lo, med, hi = percentiles(df, col, [q[0], 0.5, q[1]])
    if med is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    return df.withColumn(name, (F.col(col) - F.lit(med)) / F.lit(float(_nonzero(hi - lo))))


def row_norm(cols: list[Column], norm: str = "l2") -> list[Column]:
    """Each element divided by the row vector's l2, l1 or max norm (zero norm counts as 1)."""
    if norm == "l2":
        n = F.sqrt(sum((c * c for c in cols), F.lit(0.0)))
    elif norm == "l1":
        n = sum((F.abs(c) for c in cols), F.lit(0.0))
    elif norm == "max":
        n = F.greatest(*[F.abs(c) for c in cols])
    else:
        raise ValueError(f"unknown norm {norm!r}")
    n = F.when(n == 0, F.lit(1.0)).otherwise(n)
    return [c / n for c in cols]


def rank_gauss(df: DataFrame, col: str, key: str, name: str, eps: float = 1e-9) -> DataFrame:
    """erfinv((1 - eps)(2r/(N-1) - 1)) of the 0-based rank r by (col, key)."""
    indexed = row_index(df, [F.col(col), F.col(key)], "_r")
    n = indexed.count()
    if n <= 1:
        return indexed.withColumn(name, F.lit(0.0)).drop("_r")
    frac = F.col("_r").cast("double") / F.lit(float(n - 1))
    # (1 + y)/2 and (1 - y)/2 for y = (1-eps)(2 frac - 1), written without cancellation.
    lower = (F.lit(eps) + F.lit(1.0 - eps) * F.lit(2.0) * frac) / F.lit(2.0)
    upper = (F.lit(eps) + F.lit(1.0 - eps) * F.lit(2.0) * (F.lit(1.0) - frac)) / F.lit(2.0)
    return indexed.withColumn(name, erfinv_from_halves(lower, upper)).drop("_r")


def inverse_cdf(df: DataFrame, col: str, name: str) -> DataFrame:
    """Standard normal quantile of mid-rank/(N+1); equal values share the mid-rank."""
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    before = running_totals(values, [], [F.col(col)], {"_less": F.col("_c")})
    n = int(df.where(F.col(col).isNotNull()).count())
    mid = before.select(col, (F.col("_less") + (F.col("_c") + F.lit(1)) / F.lit(2.0)).alias("_mid"))
    p = F.col("_mid") / F.lit(float(n + 1))
    tail = F.least(p, (F.lit(float(n + 1)) - F.col("_mid")) / F.lit(float(n + 1)))
    table = mid.select(col, norm_ppf(p, tail).alias(name))
    return df.join(table, col, "left")


# ---------------------------------------------------------------- power transforms

def _box_cox(x: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)


def _yeo_johnson(x: Column, lam: float) -> Column:
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + F.lit(1.0), F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
    neg = (-F.log1p(-x)) if abs(lam - 2.0) < 1e-12 else -(F.pow(F.lit(1.0) - x, F.lit(2.0 - lam)) - F.lit(1.0)) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _box_cox_values(x: np.ndarray, lam: float) -> np.ndarray:
    return np.log(x) if abs(lam) < 1e-12 else (np.power(x, lam) - 1.0) / lam


def _yeo_johnson_values(x: np.ndarray, lam: float) -> np.ndarray:
    """The Box-Cox transform of 1 + x, mirrored with the exponent 2 - lam for negative values."""
    below = x < 0
    if not below.any():
        return _box_cox_values(x + 1.0, lam)
    out = np.empty(len(x))
    out[~below] = _box_cox_values(x[~below] + 1.0, lam)
    out[below] = -_box_cox_values(1.0 - x[below], 2.0 - lam)
    return out


def _joined_moments(a: tuple, b: tuple) -> tuple:
    """Count, means and sums of squared deviations of two sets of values put together."""
    n = a[0] + b[0]
    apart = b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + apart * apart * (a[0] * b[0] / n)


def transformed_variances(values: DataFrame, col: str, transform: Callable[[np.ndarray, float], np.ndarray],
                          grid: list[float]) -> list[float]:
    """Population variance of the non-null values under ``transform`` with each exponent of ``grid``, in one pass.

    A partition sends one row of moments."""

    def moments(batches):
        total = None
        for batch in batches:
            x = batch[0].to_numpy(zero_copy_only=False)
            if not len(x):
                continue
            with np.errstate(all="ignore"):
                means, squares = np.empty(len(grid)), np.empty(len(grid))
                for i, lam in enumerate(grid):
                    t = transform(x, lam)
                    means[i] = t.mean()
                    t -= means[i]
                    squares[i] = t @ t
                part = len(x), means, squares
                total = part if total is None else _joined_moments(total, part)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"n": [total[0]], "means": [total[1]], "squares": [total[2]]})

    present = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    total = None
    with np.errstate(all="ignore"):
        for r in present.mapInArrow(moments, "n long, means array<double>, squares array<double>").collect():
            part = r["n"], np.array(r["means"]), np.array(r["squares"])
            total = part if total is None else _joined_moments(total, part)
        return [math.nan] * len(grid) if total is None else (total[2] / total[0]).tolist()


def _llf_search(values: DataFrame, col: str, transform, jacobian_sum: float, n: int,
                lo: float = -5.0, hi: float = 5.0, points: int = 41, rounds: int = 7) -> float:
    """Maximise (lam - 1)*J - (n/2) ln var_pop(t_lam(x)) by grid refinement.

    Each round is one pass scoring ``points`` exponents at once. The
    grid first moves outward until the best one lies inside it, then narrows
    around that.
    """
    best, left = None, rounds
    while left:
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
        scored = [((lam - 1.0) * jacobian_sum - 0.5 * n * math.log(v), lam)
                  for lam, v in zip(grid, transformed_variances(values, col, transform, grid), strict=True)
                  if v > 0 and not math.isinf(v)]
        if not scored:
            break
        score, best = max(scored)
        if left == rounds and best in (scored[0][1], scored[-1][1]) and best in (grid[0], grid[-1]):
            lo, hi = best - (hi - lo) / 2, best + (hi - lo) / 2
            continue
        step, left = (hi - lo) / (points - 1), left - 1
        lo, hi = best - step, best + step
    return 0.0 if best is None else best


def box_cox_fit(values: DataFrame, col: str) -> float:
    """Maximum-likelihood Box-Cox exponent over positive values."""
    fit = values.where(F.col(col) > 0).select(col).persist()
    r = fit.agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(col)).alias("j")).first()
    lam = _llf_search(fit, col, _box_cox_values, float(r["j"] or 0.0), int(r["n"]))
    fit.unpersist()
    return lam


def yeo_johnson_fit(values: DataFrame, col: str) -> float:
    fit = values.where(F.col(col).isNotNull()).select(col).persist()
    r = fit.agg(F.count(F.lit(1)).alias("n"), F.sum(F.signum(col) * F.log1p(F.abs(col))).alias("j")).first()
    lam = _llf_search(fit, col, _yeo_johnson_values, float(r["j"] or 0.0), int(r["n"]))
    fit.unpersist()
    return lam


def _standardised(df, expr_col: Column, fit_filter: Column, name: str) -> DataFrame:
    staged = df.withColumn("_t", expr_col)
    r = staged.where(fit_filter).agg(F.avg("_t").alias("m"), F.stddev_pop("_t").alias("s")).first()
    out = (F.col("_t") - F.lit(r["m"])) / F.lit(float(_nonzero(r["s"])))
    return staged.withColumn(name, F.when(fit_filter, out)).drop("_t")


def box_cox(df: DataFrame, col: str, name: str) -> DataFrame:
    """Box-Cox with the maximum-likelihood exponent, standardised over the fit values (x > 0)."""
    lam = box_cox_fit(df, col)
    positive = F.col(col).isNotNull() & (F.col(col) > 0)
    return _standardised(df, F.when(positive, _box_cox(F.col(col), lam)), positive, name)


def yeo_johnson(df: DataFrame, col: str, name: str) -> DataFrame:
    lam = yeo_johnson_fit(df, col)
    present = F.col(col).isNotNull()
    return _standardised(df, _yeo_johnson(F.col(col), lam), present, name)


def box_cox_grid(df: DataFrame, col: str, lo: float = -2.0, hi: float = 5.0, points: int = 100) -> float:
    """The best of ``points`` evenly spaced exponents in [lo, hi] by the Box-Cox likelihood."""
    fit = df.where(F.col(col) > 0).select(col)
    r = fit.agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(col)).alias("j")).first()
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    best = max(
        ((lam - 1.0) * float(r["j"]) - 0.5 * int(r["n"]) * math.log(v), lam)
        for lam, v in zip(grid, transformed_variances(fit, col, _box_cox_values, grid), strict=True) if v > 0
    )
    return best[1]


def box_cox_apply(x: Column, lam: float) -> Column:
    return _box_cox(x, lam)


def box_cox_inverse(t: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return F.exp(t)
    return F.pow(t * F.lit(lam) + F.lit(1.0), F.lit(1.0 / lam))
