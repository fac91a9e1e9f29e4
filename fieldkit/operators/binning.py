"""Discretisers: equal width, equal frequency, 1-D k-means and supervised trees.

Fitting works on summaries (extremes, exact percentiles, per-value counts);
the bin of a row is then a projection against a handful of edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.operators.ranks import count_at_most, percentiles, running_totals


def uniform_bins(df: DataFrame, col: str, name: str, n_bins: int = 5) -> DataFrame:
    """floor((x - lo)/width), 0-based, the maximum in the last bin; 0 when width is 0."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    if lo is None or hi == lo:
        return df.withColumn(name, F.when(F.col(col).isNotNull(), F.lit(0)))
    width = (hi - lo) / n_bins
    b = F.floor((F.col(col) - F.lit(lo)) / F.lit(width))
    return df.withColumn(name, F.least(F.greatest(b, F.lit(0)), F.lit(n_bins - 1)).cast("int"))


def quantile_edges(df: DataFrame, col: str, n_bins: int = 5) -> list[float]:
    """Distinct inner edges at the 1/n .. (n-1)/n percentiles (linear interpolation)."""
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = percentiles(df, col, probs)
    return sorted({e for e in edges if e is not None})


def quantile_bins(df: DataFrame, col: str, name: str, n_bins: int = 5) -> DataFrame:
    return df.withColumn(name, count_at_most(F.col(col), quantile_edges(df, col, n_bins)))


def kmeans_centres(df: DataFrame, col: str, n_bins: int = 5) -> list[float]:
    """Lloyd's rounds in one dimension from the midpoints of equal-width bins.

    Rows are first reduced to (value, count) and cached, so each round is an
    aggregate over distinct values. Clusters are ranges of values, so when two
    rounds give every cluster as many rows, no assignment has changed.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).persist()
    r = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = float(r["lo"]), float(r["hi"])
    width = (hi - lo) / n_bins
    centres = [lo + width * (i + 0.5) for i in range(n_bins)]
    x = F.col(col).cast("double")
    sizes = None
    while True:
        dist = [F.abs(x - F.lit(c)) for c in centres]
        assign = F.lit(n_bins - 1)
        # Nearest centre, ties to the lower index: test from the last index down.
        best = dist[n_bins - 1]
        for i in range(n_bins - 2, -1, -1):
            closer = dist[i] <= best
            assign = F.when(closer, F.lit(i)).otherwise(assign)
            best = F.when(closer, dist[i]).otherwise(best)
        sums = values.withColumn("_a", assign).groupBy("_a").agg(
            F.sum(x * F.col("_n")).alias("s"), F.sum("_n").alias("n")).collect()
        moved = list(centres)
        for row in sums:
            moved[int(row["_a"])] = float(row["s"]) / float(row["n"])
        centres = moved
        before, sizes = sizes, {int(row["_a"]): row["n"] for row in sums}
        if sizes == before:
            break
    values.unpersist()
    return sorted(centres)


def kmeans_bins(df: DataFrame, col: str, name: str, n_bins: int = 5) -> DataFrame:
    centres = kmeans_centres(df, col, n_bins)
    edges = [(a + b) / 2.0 for a, b in zip(centres, centres[1:])]
    return df.withColumn(name, count_at_most(F.col(col), edges))


# ---------------------------------------------------------------- supervised bins

def _entropy(pos: float, n: float) -> float:
    if n <= 0:
        return 0.0
    out = 0.0
    for c in (pos, n - pos):
        if c > 0:
            q = c / n
            out -= q * math.log2(q)
    return out


def entropy_tree_thresholds(df: DataFrame, col: str, target: str, max_leaves: int = 6,
                            min_share: float = 0.05) -> list[float]:
    """Best-first binary splits of ``col`` that most reduce count-weighted label entropy.

    Candidate thresholds lie midway between adjacent distinct values. Each
    round scores every candidate of every leaf in one aggregate over the
    (value, rows, positives) table with running totals; a child must hold at
    least ``min_share`` of all rows. Rows without a label take no part.
    """
    counts = df.where(F.col(col).isNotNull() & F.col(target).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(target).cast("double")).alias("_p"))
    cum = running_totals(counts, [], [F.col(col)], {"_bn": F.col("_n"), "_bp": F.col("_p")})
    # The next distinct value is the least of all above: the greatest negative one before it from the top.
    nxt = running_totals(cum, [], [F.col(col).desc()], {"_above": -F.col(col)}, how="max").withColumn("_next", -F.col("_above"))
    table = nxt.select(
        F.col(col).cast("double").alias("v"), F.col("_next").cast("double").alias("nv"),
        (F.col("_bn") + F.col("_n")).alias("n_le"), (F.col("_bp") + F.col("_p")).alias("p_le"),
    ).where(F.col("nv").isNotNull()).persist()
    tot = counts.agg(F.sum("_n").alias("n"), F.sum("_p").alias("p")).first()
    total_n, total_p = float(tot["n"]), float(tot["p"] or 0.0)
    min_rows = min_share * total_n
    # Leaves as (low threshold or -inf, high threshold or +inf, rows and positives below low).
    thresholds: list[float] = []

    def leaf_bounds():
        edges = [-math.inf] + sorted(thresholds) + [math.inf]
        return list(zip(edges, edges[1:]))

    def cum_at(t):
        if t == -math.inf:
            return 0.0, 0.0
        if t == math.inf:
            return total_n, total_p
        r = table.where(F.col("v") < F.lit(t)).agg(F.max("n_le").alias("n"), F.max("p_le").alias("p")).first()
        return float(r["n"] or 0.0), float(r["p"] or 0.0)

    while len(thresholds) + 1 < max_leaves:
        candidates = []
        for lo, hi in leaf_bounds():
            base_n, base_p = cum_at(lo)
            top_n, top_p = cum_at(hi)
            leaf_n, leaf_p = top_n - base_n, top_p - base_p
            if leaf_n < 2 * min_rows:
                continue
            ln = F.col("n_le") - F.lit(base_n)
            lp = F.col("p_le") - F.lit(base_p)
            rn = F.lit(leaf_n) - ln
            rp = F.lit(leaf_p) - lp

            def h(pos, n):
                def term(c):
                    q = c / n
                    return F.when(c > 0, -q * F.log2(q)).otherwise(F.lit(0.0))
                return term(pos) + term(n - pos)

            weighted = ln * h(lp, ln) + rn * h(rp, rn)
            mid = (F.col("v") + F.col("nv")) / F.lit(2.0)
            inside = (mid > F.lit(lo)) & (mid < F.lit(hi)) & (ln >= F.lit(min_rows)) & (rn >= F.lit(min_rows))
            best = table.where(inside).select(mid.alias("t"), weighted.alias("w")).orderBy("w", "t").limit(1).collect()
            if best:
                gain = leaf_n * _entropy(leaf_p, leaf_n) - float(best[0]["w"])
                candidates.append((gain, -float(best[0]["t"]), float(best[0]["t"])))
        if not candidates:
            break
        gain, _, t = max(candidates)
        if gain <= 0:
            break
        thresholds.append(t)
    table.unpersist()
    return sorted(thresholds)
