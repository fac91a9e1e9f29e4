"""Data profiling, missing values and outliers.

Per-column reports are one row per column, built from a single wide aggregate
or from per-(column, value) counts, so their cost is one pass over the table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fieldkit.functions.stats import kolmogorov_sf, norm_cdf, norm_ppf
from fieldkit.operators.ranks import percentiles, row_index, running_totals


def is_missing(df: DataFrame, col: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(col).isNull() | F.isnan(F.col(col))
    return F.col(col).isNull()


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN with NULL in the floating-point columns among ``cols``."""
    out = df
    for c in cols:
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            out = out.withColumn(c, F.when(F.isnan(c), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return out


def missing_count(df: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [is_missing(df, c).cast("int") for c in cols])


def missing_per_column(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: missing count and share of rows."""
    spark = df.sparkSession
    r = df.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(is_missing(df, c).cast("long")).alias(c) for c in cols]).first()
    n = int(r["_n"])
    rows = [(c, int(r[c] or 0), (int(r[c] or 0) / n) if n else None) for c in cols]
    return spark.createDataFrame(rows, "column string, missing bigint, share double")


def missing_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per pattern of present ('1') and missing ('0') fields."""
    pattern = F.concat(*[F.when(is_missing(df, c), "0").otherwise("1") for c in cols])
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn(
        "n_missing", (F.length("pattern") - F.length(F.regexp_replace("pattern", "0", ""))).cast("int"))


def prune_missing(df: DataFrame, cols: list[str], limit: float = 0.2) -> tuple[DataFrame, list[str]]:
    """Drop rows with more than ``limit`` of ``cols`` missing, then the columns
    more than ``limit`` missing over the kept rows."""
    kept_rows = df.where(missing_count(df, cols) <= F.lit(limit * len(cols)))
    r = kept_rows.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(is_missing(kept_rows, c).cast("long")).alias(c) for c in cols]).first()
    n = int(r["_n"])
    kept_cols = [c for c in cols if n == 0 or (int(r[c] or 0) / n) <= limit]
    return kept_rows, kept_cols


def five_point_kinds(df: DataFrame, cols: list[str]) -> list[tuple[str, str, int]]:
    """A column is continuous when its 0/25/50/75/100th percentiles are five distinct numbers."""
    out = []
    for c in cols:
        edges = percentiles(df, c, [0.0, 0.25, 0.5, 0.75, 1.0])
        distinct = len({e for e in edges if e is not None})
        out.append((c, "continuous" if distinct == 5 else "discrete", distinct))
    return out


def invariant_columns(df: DataFrame, cols: list[str]) -> list[tuple[str, bool]]:
    clean = nan_to_null(df, cols)
    r = clean.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return [(c, r[f"lo_{c}"] is None or r[f"lo_{c}"] == r[f"hi_{c}"]) for c in cols]


def ks_statistics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov gaps to N(0,1) and U(0,1) per column.

    Values are counted per (column, value); rows strictly below each value come
    from ``running_totals``. At a value v the empirical function jumps from
    below/N to (below + count)/N, so the gap is the larger of both sides
    against F(v).
    """
    stack = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])
    stack = stack.where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = stack.groupBy("column", "v").agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, ["column"], [F.col("v")], {"below": F.col("c")})
    totals = counts.groupBy("column").agg(F.sum("c").alias("n"))
    j = cum.join(totals, "column")
    lo = F.col("below") / F.col("n")
    hi = (F.col("below") + F.col("c")) / F.col("n")

    def gap(cdf):
        return F.greatest(F.abs(hi - cdf), F.abs(lo - cdf))

    unif = F.least(F.greatest(F.col("v"), F.lit(0.0)), F.lit(1.0))
    return j.groupBy("column").agg(
        F.first("n").alias("n"), F.max(gap(norm_cdf(F.col("v")))).alias("d_norm"), F.max(gap(unif)).alias("d_unif"))


def distribution_report(df: DataFrame, cols: list[str]) -> DataFrame:
    spark = df.sparkSession
    rows = []
    for r in ks_statistics(df, cols).collect():
        n = float(r["n"])
        p_norm = kolmogorov_sf(math.sqrt(n) * r["d_norm"])
        p_unif = kolmogorov_sf(math.sqrt(n) * r["d_unif"])
        if p_norm < 0.05 and p_unif < 0.05:
            kind = "others"
        else:
            kind = "norm" if p_norm >= p_unif else "unif"
        rows.append((r["column"], float(r["d_norm"]), float(r["d_unif"]), p_norm, p_unif, kind))
    return spark.createDataFrame(rows, "column string, d_norm double, d_unif double, p_norm double, p_unif double, kind string")


# ---------------------------------------------------------------- outliers

def _normal_fit(indexed: DataFrame, col: str, n: int, flim=(0.1, 0.9)):
    """Least-squares line of sorted values on normal scores over flim."""
    q = (F.col("_i") + F.lit(1)).cast("double") / F.lit(float(n + 1))
    staged = indexed.withColumn("_q", q).withColumn("_x", norm_ppf(q))
    central = (F.col("_q") >= F.lit(flim[0])) & (F.col("_q") <= F.lit(flim[1]))
    fit = staged.where(central).agg(
        F.regr_intercept(F.col(col), F.col("_x")).alias("mu"), F.regr_slope(F.col(col), F.col("_x")).alias("sigma")
    ).first()
    return staged, float(fit["mu"]), float(fit["sigma"])


def fitted_limits(df: DataFrame, col: str, key: str, name: str, rho=(1.0, 1.0), flim=(0.1, 0.9)) -> DataFrame:
    """Flag values outside mu + sigma*z(rho/N) and mu + sigma*z(1 - rho/N)."""
    present = df.where(F.col(col).isNotNull())
    n = present.count()
    indexed = row_index(present, [F.col(col), F.col(key)], "_i")
    _, mu, sigma = _normal_fit(indexed, col, n, flim)
    from statistics import NormalDist

    nd = NormalDist()
    lower = mu + sigma * nd.inv_cdf(rho[0] / n)
    upper = mu + sigma * nd.inv_cdf(1.0 - rho[1] / n)
    flag = F.when(F.col(col).isNull(), F.lit(None)).when((F.col(col) < lower) | (F.col(col) > upper), 1).otherwise(0)
    return df.withColumn(name, flag.cast("int"))


def residual_runs(df: DataFrame, col: str, key: str, name: str, alpha=(0.05, 0.05), flim=(0.1, 0.9)) -> DataFrame:
    """Flag the unbroken runs of extreme residuals at either end of the sorted values."""
    present = df.where(F.col(col).isNotNull())
    n = present.count()
    indexed = row_index(present, [F.col(col), F.col(key)], "_i")
    staged, mu, sigma = _normal_fit(indexed, col, n, flim)
    staged = staged.withColumn("_e", F.col(col) - (F.lit(mu) + F.lit(sigma) * F.col("_x")))
    central = (F.col("_q") >= F.lit(flim[0])) & (F.col("_q") <= F.lit(flim[1]))
    s = float(staged.where(central).agg(F.stddev_pop("_e")).first()[0])
    from statistics import NormalDist

    lim_hi = NormalDist().inv_cdf(1.0 - alpha[1]) * s
    lim_lo = NormalDist().inv_cdf(1.0 - alpha[0]) * s
    top_ok = (F.col("_q") > F.lit(flim[1])) & (F.col("_e") > F.lit(lim_hi))
    bot_ok = (F.col("_q") < F.lit(flim[0])) & (F.col("_e") < F.lit(-lim_lo))
    b = staged.agg(
        F.max(F.when(~top_ok, F.col("_i"))).alias("top_break"),
        F.min(F.when(~bot_ok, F.col("_i"))).alias("bot_break"),
    ).first()
    top_break = -1 if b["top_break"] is None else int(b["top_break"])
    bot_break = n if b["bot_break"] is None else int(b["bot_break"])
    flags = staged.select(key, F.when((F.col("_i") > top_break) | (F.col("_i") < bot_break), 1).otherwise(0).alias(name))
    return df.join(flags, key, "left")


def extreme_flags(df: DataFrame, col: str, name: str, opposite: bool = False) -> DataFrame:
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.avg(col).alias("mu")).first()
    if r["mu"] is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    pick_min = (r["hi"] - r["mu"]) < (r["mu"] - r["lo"])
    if opposite:
        pick_min = not pick_min
    extreme = r["lo"] if pick_min else r["hi"]
    flag = F.when(F.col(col).isNull(), F.lit(None)).when(F.col(col) == F.lit(extreme), 1).otherwise(0)
    return df.withColumn(name, flag.cast("int"))
