"""Category encoders: ordinal codes, contrasts, hashing and target statistics.

Every encoder is a fit (a small per-level table: one row per category level,
or per level and fold) and a transform (a left join of that table onto the
rows). Levels are compared null-safely, so NULL can be a level of its own.
Level tables hold one row per level, so adaptive execution broadcasts them
after measuring their size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.functions.hashing import md5_mod, normal_draw
from fieldkit.operators.groups import join_back
from fieldkit.operators.ranks import running_totals


# ---------------------------------------------------------------- ordinal codes

def first_appearance_codes(fit: DataFrame, level: str, order: list[str]) -> DataFrame:
    """Codes 1..K by each level's first appearance in ``order``.

    The per-level minimum is a partial aggregate; the numbering window runs
    over the K level rows only.
    """
    firsts = fit.groupBy(level).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    return firsts.select(level, F.row_number().over(Window.orderBy("_first")).cast("int").alias("code"))


def ordinal(rows: DataFrame, codes: DataFrame, level: str, unseen: int = -1) -> DataFrame:
    out = join_back(rows, codes, [level])
    return out.withColumn("code", F.coalesce(F.col("code"), F.lit(unseen)).cast("int"))


def one_hot(code: Column, k: int) -> Column:
    """K indicators; position i-1 is 1 for code i; all zeros for an unseen level."""
    return F.array(*[F.when(code == F.lit(i), 1).otherwise(0) for i in range(1, k + 1)]) if k else F.array().cast("array<int>")


def n_digits(k: int, base: int) -> int:
    """Fewest base-``base`` digits that can write ``k`` (at least one)."""
    d = 1
    while base ** d <= k:
        d += 1
    return d


def base_n_digits(code: Column, k: int, base: int = 2) -> Column:
    """Digits of the code, most significant first; an unseen level (code < 1) gives zeros."""
    nd = n_digits(k, base)
    valid = code >= F.lit(1)
    digits = [
        F.when(valid, F.pmod(F.floor(code / F.lit(base ** (nd - 1 - j))), F.lit(base))).otherwise(0).cast("int")
        for j in range(nd)
    ]
    return F.array(*digits)


def helmert(code: Column, k: int) -> Column:
    """Value j of K-1: -1 if code <= j, j if code = j + 1, else 0."""
    vals = [F.when(code < 1, 0.0).when(code <= j, -1.0).when(code == j + 1, float(j)).otherwise(0.0) for j in range(1, k)]
    return F.array(*vals).cast("array<double>") if vals else F.array().cast("array<double>")


def sum_contrast(code: Column, k: int) -> Column:
    """Value j of K-1: 1 if code = j, -1 if code = K, else 0."""
    vals = [F.when(code < 1, 0.0).when(code == j, 1.0).when(code == k, -1.0).otherwise(0.0) for j in range(1, k)]
    return F.array(*vals).cast("array<double>") if vals else F.array().cast("array<double>")


def backward_difference(code: Column, k: int) -> Column:
    """Value j of K-1: (j - K)/K if code <= j, else j/K."""
    vals = [F.when(code < 1, 0.0).when(code <= j, (j - k) / k).otherwise(j / k) for j in range(1, k)]
    return F.array(*vals).cast("array<double>") if vals else F.array().cast("array<double>")


def polynomial_basis(k: int) -> np.ndarray:
    """K x (K-1) orthonormal polynomial contrasts over the points 1..K.

    Columns are degree 1..K-1, each with zero sum and unit length, mutually
    orthogonal, leading coefficient positive. Each degree follows from the one
    before by multiplying with the centred points and taking out all lower
    degrees, twice, which stays accurate for hundreds of levels.
    """
    if k < 2:
        return np.zeros((k, 0))
    x = np.arange(1, k + 1, dtype=float)
    x = x - x.mean()
    basis = np.full((k, 1), 1 / np.sqrt(k))
    for _ in range(1, k):
        column = x * basis[:, -1]
        for _ in range(2):
            column = column - basis @ (basis.T @ column)
        basis = np.column_stack([basis, column / np.linalg.norm(column)])
    return basis[:, 1:]


def polynomial_table(spark: SparkSession, k: int) -> DataFrame:
    basis = polynomial_basis(k)
    rows = [(i + 1, [float(v) for v in basis[i]]) for i in range(k)]
    return spark.createDataFrame(rows, "code int, contrast array<double>")


# ---------------------------------------------------------------- hashing

def hash_buckets(values: list[Column], n: int = 8) -> Column:
    """Per bucket, how many of the non-null values hash (MD5 mod n) into it."""
    buckets = [md5_mod(v, n) for v in values]
    return F.array(*[
        sum((F.when(b == F.lit(i), 1).otherwise(0) for b in buckets), F.lit(0)).cast("int") for i in range(n)
    ])


# ---------------------------------------------------------------- target statistics

def level_stats(fit: DataFrame, level: str, target: str) -> DataFrame:
    """Rows, label sum and mean label per level; rows without a label count only as rows."""
    return fit.groupBy(level).agg(F.count(F.lit(1)).alias("_n"), F.sum(target).cast("double").alias("_s"), F.avg(target).alias("_m"))


def prior(fit: DataFrame, target: str) -> float:
    return float(fit.agg(F.avg(target)).first()[0])


def _apply(rows, table, level, value_col, default, name, null_level_default=True):
    out = join_back(rows, table, [level])
    value = F.col(value_col)
    if null_level_default:
        value = F.when(F.col(level).isNull(), F.lit(None)).otherwise(value)
    return out.withColumn(name, F.coalesce(value, F.lit(default)))


def target_smoothed(rows, fit, level, target, name="enc", min_samples_leaf=1, smoothing=1.0):
    """w*m + (1-w)*p with w = sigmoid((n - leaf)/smoothing); NULL and unseen levels get p."""
    p = prior(fit, target)
    st = level_stats(fit, level, target)
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_n") - F.lit(min_samples_leaf)) / F.lit(smoothing)))
    st = st.withColumn("_enc", F.coalesce(w * F.col("_m") + (F.lit(1.0) - w) * F.lit(p), F.lit(p)))
    return _apply(rows, st.select(level, "_enc"), level, "_enc", p, name).drop("_enc")


def m_estimate(rows, fit, level, target, m=1.0, name="enc"):
    """(s + m*p)/(n + m); NULL and unseen levels get p."""
    p = prior(fit, target)
    st = level_stats(fit, level, target).withColumn("_enc", (F.col("_s") + F.lit(m * p)) / (F.col("_n") + F.lit(m)))
    return _apply(rows, st.select(level, "_enc"), level, "_enc", p, name).drop("_enc")


def james_stein(rows, fit, level, target, name="enc"):
    """Independent model: (1-B)*m + B*p, B = v/(v + t2), v the variance of the
    level mean (sample variance / n, 0 for one row), t2 the population
    variance of the level means over non-null levels."""
    p = prior(fit, target)
    st = (
        fit.where(F.col(level).isNotNull()).groupBy(level)
        .agg(F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_m"), F.var_samp(target).alias("_vs"))
        .withColumn("_v", F.when(F.col("_n") <= 1, 0.0).otherwise(F.col("_vs") / F.col("_n")))
    )
    t2 = st.agg(F.var_pop("_m")).first()[0]
    t2 = 0.0 if t2 is None else float(t2)
    denom = F.col("_v") + F.lit(t2)
    b = F.when(denom == 0, 0.0).otherwise(F.col("_v") / denom)
    st = st.withColumn("_enc", (F.lit(1.0) - b) * F.col("_m") + b * F.lit(p))
    return _apply(rows, st.select(level, "_enc"), level, "_enc", p, name).drop("_enc")


def leave_one_out(rows, fit_flag: Column, level, target, name="enc"):
    """Fit rows: (s - y)/(n - 1), p when n = 1; other rows: s/n; NULL and unseen levels: p.

    Only labelled rows are counted, and an unlabelled fit row is encoded like other rows."""
    fit = rows.where(fit_flag)
    p = prior(fit, target)
    st = level_stats(fit.where(F.col(target).isNotNull()), level, target).drop("_m")
    out = join_back(rows.withColumn("_is_fit", fit_flag), st, [level])
    own = F.col(target).cast("double")
    enc = (
        F.when(F.col(level).isNull() | F.col("_n").isNull(), F.lit(p))
        .when(F.col("_is_fit") & own.isNotNull() & (F.col("_n") <= 1), F.lit(p))
        .when(F.col("_is_fit") & own.isNotNull(), (F.col("_s") - own) / (F.col("_n") - 1))
        .otherwise(F.col("_s") / F.col("_n"))
    )
    return out.withColumn(name, enc).drop("_n", "_s", "_is_fit")


def woe(rows, fit, level, target, reg=1.0, name="woe"):
    """ln(((s + r)/(T + 2r)) / ((n - s + r)/(N - T + 2r))); NULL and unseen levels get 0."""
    tot = fit.agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("t")).first()
    big_n, big_t = float(tot["n"]), float(tot["t"] or 0)
    st = level_stats(fit, level, target).withColumn(
        "_enc",
        F.log(((F.col("_s") + reg) / F.lit(big_t + 2 * reg)) / ((F.col("_n") - F.col("_s") + reg) / F.lit(big_n - big_t + 2 * reg))),
    )
    return _apply(rows, st.select(level, "_enc"), level, "_enc", 0.0, name).drop("_enc")


def ordered_target(rows, fit_flag: Column, level, target, order: list, a=1.0, name="enc"):
    """Fit rows: (sum of earlier fit labels of the level + a*p)/(earlier count + a);
    other rows: (s + a*p)/(n + a) over all fit rows of the level. NULL is a level.

    Earlier-row sums come from ``running_totals``, which spreads a hot level
    over many tasks instead of one window partition.
    """
    flagged = rows.withColumn("_is_fit", fit_flag)
    fit = flagged.where("_is_fit")
    p = prior(fit, target)
    earlier = running_totals(fit, [level], order, {"_cnt": F.lit(1), "_sum": F.col(target).cast("double")})
    fit_enc = earlier.withColumn(name, (F.col("_sum") + F.lit(a * p)) / (F.col("_cnt") + F.lit(a))).drop("_cnt", "_sum")
    st = level_stats(fit, level, target)
    others = join_back(flagged.where(~F.col("_is_fit")), st, [level]).withColumn(
        name, (F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(a * p)) / (F.coalesce(F.col("_n"), F.lit(0)) + F.lit(a))
    ).drop("_n", "_s", "_m")
    return fit_enc.unionByName(others).drop("_is_fit")


def noisy_target(rows, fit, level, target, noise_level=0.0, seed=42, key="imp_id", name="enc"):
    """The smoothed target mean, times (1 + noise_level * z) with z a seeded normal draw per row."""
    out = target_smoothed(rows, fit, level, target, name="_base")
    if noise_level:
        enc = F.col("_base") * (F.lit(1.0) + F.lit(noise_level) * normal_draw(seed, key))
    else:
        enc = F.col("_base")
    return out.withColumn(name, enc).drop("_base")


def _oof_blend(n: Column, m: Column, p: Column, k: float = 2.0, f: float = 1.0) -> Column:
    b = F.lit(1.0) / (F.lit(1.0) + F.exp((n - F.lit(k)) / F.lit(f)))
    return F.when(n == 0, p).otherwise(b * p + (F.lit(1.0) - b) * m)


def out_of_fold_table(fit: DataFrame, level: str, target: str, fold: str, k: int = 5) -> DataFrame:
    """Per (level, fold f): n and the mean label outside f, and the prior p_f of all rows outside f.

    One aggregate by (level, fold); totals minus the own fold, so each fold's
    table costs nothing extra. The grid covers every fold for every level."""
    # _c counts labels, of which there can be fewer than rows.
    lf = fit.groupBy(level, fold).agg(F.count(F.lit(1)).alias("_nf"), F.count(target).alias("_cf"),
                                      F.coalesce(F.sum(target), F.lit(0)).cast("double").alias("_sf"))
    lt = lf.groupBy(level).agg(F.sum("_nf").alias("_nt"), F.sum("_cf").alias("_ct"), F.sum("_sf").alias("_st"))
    ft = fit.groupBy(fold).agg(F.count(target).alias("_fn"), F.sum(target).cast("double").alias("_fs"))
    tot = fit.agg(F.count(target).alias("n"), F.sum(target).cast("double").alias("s")).first()
    spark = fit.sparkSession
    folds = spark.range(k).select(F.col("id").cast("int").alias(fold))
    fold_prior = folds.join(ft, fold, "left").select(
        fold,
        ((F.lit(float(tot["s"] or 0)) - F.coalesce("_fs", F.lit(0.0)))
         / (F.lit(float(tot["n"])) - F.coalesce("_fn", F.lit(0)))).alias("_pf"),
    )
    # Each level row repeated for the k fold numbers, then matched to its fold's prior.
    grid = lt.withColumn(fold, F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).join(F.broadcast(fold_prior), fold)
    grid = join_back(grid, lf, [level, fold])
    return grid.select(
        level, fold, "_pf",
        (F.col("_nt") - F.coalesce("_nf", F.lit(0))).alias("_n_out"),
        F.try_divide(F.col("_st") - F.coalesce("_sf", F.lit(0.0)), F.col("_ct") - F.coalesce("_cf", F.lit(0))).alias("_m_out"),
    )


def target_out_of_fold(rows_with_fold: DataFrame, level: str, target: str, fold: str = "fold", name="enc", k: int = 5):
    """b*p_f + (1-b)*m with n, m and p_f all from the other folds; b = 1/(1+exp(n-2))."""
    table = out_of_fold_table(rows_with_fold, level, target, fold, k)
    table = table.withColumn(name, _oof_blend(F.col("_n_out"), F.coalesce("_m_out", "_pf"), F.col("_pf")))
    return join_back(rows_with_fold, table.select(level, fold, name), [level, fold])


def target_out_of_fold_apply(fit_with_fold: DataFrame, rows: DataFrame, level: str, target: str,
                             fold: str = "fold", name="enc", k: int = 5):
    """Mean over the k fold encodings; a level unseen outside fold f gets p_f."""
    table = out_of_fold_table(fit_with_fold, level, target, fold, k)
    table = table.withColumn("_e", _oof_blend(F.col("_n_out"), F.coalesce("_m_out", "_pf"), F.col("_pf")))
    per_level = table.groupBy(level).agg(F.avg("_e").alias("_enc"))
    tot = fit_with_fold.agg(F.count(target).alias("n"), F.sum(target).cast("double").alias("s")).first()
    priors = fit_with_fold.groupBy(fold).agg(F.count(target).alias("fn"), F.sum(target).cast("double").alias("fs")).collect()
    by_fold = {int(r[fold]): (int(r["fn"]), float(r["fs"] or 0)) for r in priors}
    pfs = []
    for f in range(k):
        fn, fs = by_fold.get(f, (0, 0.0))
        pfs.append((float(tot["s"] or 0) - fs) / (float(tot["n"]) - fn))
    unseen = sum(pfs) / k
    out = join_back(rows, per_level, [level])
    return out.withColumn(name, F.coalesce(F.col("_enc"), F.lit(unseen))).drop("_enc")


def target_out_of_fold_multiclass(rows_with_fold: DataFrame, level: str, cls: str, classes: list[str],
                                  fold: str = "fold", name="enc", k: int = 5):
    """One value per class c: b*p_c + (1-b)*m_c, m_c the share of class c among
    the level's rows outside the fold, p_c its share among all rows outside it."""
    indicators = {f"_y{i}": F.when(F.col(cls) == F.lit(c), 1).otherwise(0) for i, c in enumerate(classes)}
    staged = rows_with_fold.withColumns(indicators)
    lf = staged.groupBy(level, fold).agg(F.count(F.lit(1)).alias("_nf"), *[F.sum(n).alias(f"_sf{n}") for n in indicators])
    lt = lf.groupBy(level).agg(F.sum("_nf").alias("_nt"), *[F.sum(f"_sf{n}").alias(f"_st{n}") for n in indicators])
    ft = staged.groupBy(fold).agg(F.count(F.lit(1)).alias("_fn"), *[F.sum(n).alias(f"_fs{n}") for n in indicators])
    tot = staged.agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in indicators]).first()
    spark = rows_with_fold.sparkSession
    folds = spark.range(k).select(F.col("id").cast("int").alias(fold)).join(ft, fold, "left")
    fold_prior = folds.select(fold, *[
        ((F.lit(float(tot[n] or 0)) - F.coalesce(f"_fs{n}", F.lit(0))) / (F.lit(float(tot["n"])) - F.coalesce("_fn", F.lit(0)))).alias(f"_p{n}")
        for n in indicators
    ])
    grid = lt.withColumn(fold, F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).join(F.broadcast(fold_prior), fold)
    grid = join_back(grid, lf, [level, fold])
    n_out = F.col("_nt") - F.coalesce("_nf", F.lit(0))
    values = [
        _oof_blend(n_out, (F.col(f"_st{n}") - F.coalesce(f"_sf{n}", F.lit(0))) / n_out, F.col(f"_p{n}"))
        for n in indicators
    ]
    table = grid.select(level, fold, F.array(*values).alias(name))
    return join_back(rows_with_fold, table, [level, fold])


# ---------------------------------------------------------------- labels

def label_ids(labelled: DataFrame, label: str) -> DataFrame:
    """Classes sorted in binary string order get ids 0, 1, ...; weight N / class rows."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        label,
        (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label_id"),
        "n_rows",
        (total / F.col("n_rows")).cast("double").alias("weight"),
    )

