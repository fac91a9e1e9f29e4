"""Group-statistic features: aggregate per key, then join back to every row.

Aggregation runs partial-then-final, so a hot key (one site holding a tenth of
all rows) is pre-combined in every map task before the shuffle. The join back
is an ordinary equi-join: adaptive execution measures the aggregated side and
broadcasts it when small, and otherwise splits skewed partitions of the row
side. NULL keys are levels of their own (null-safe join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.operators.ranks import group_percentile


def join_back(rows: DataFrame, stats: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Left-join per-key statistics onto rows; NULL keys match NULL keys."""
    renamed = stats
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    out = rows.join(renamed, cond, how)
    return out.drop(*[f"_k_{k}" for k in keys])


def attach(rows: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Every row gains its group's aggregates, named by the dict keys."""
    stats = rows.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return join_back(rows, stats, keys)


def min_max(rows, keys, value, lo="min", hi="max"):
    return attach(rows, keys, {lo: F.min(value), hi: F.max(value)})


def mean(rows, keys, value, name):
    return attach(rows, keys, {name: F.avg(value)})


def std_var(rows, keys, value, std_name, var_name):
    """Sample (n - 1) standard deviation and variance; null for one row."""
    return attach(rows, keys, {std_name: F.stddev_samp(value), var_name: F.var_samp(value)})


def skew(rows, keys, value, name):
    """Population skewness m3 / m2^1.5; null when m2 is 0."""
    return attach(rows, keys, {name: F.skewness(value)})


def kurtosis(rows, keys, value, name):
    """Population excess kurtosis m4 / m2^2 - 3; null when m2 is 0."""
    return attach(rows, keys, {name: F.kurtosis(value)})


def median(rows, keys, value, name):
    """Exact median, the mean of the two middle values for an even count."""
    return join_back(rows, group_percentile(rows, keys, value, 0.5, name), keys)


def mode(rows, keys, value, name):
    """Most frequent non-null value; ties go to the smallest value."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(name)
    )
    return join_back(rows, best, keys)


def entropy(rows, keys, value, name):
    """-sum q log2 q over the shares q of each non-null value; null if none."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # The window runs over (group, value) counts, a handful of rows per group.
    shares = counts.withColumn("_q", F.col("_n") / F.sum("_n").over(Window.partitionBy(*keys)))
    ent = shares.groupBy(*keys).agg((F.lit(0.0) - F.sum(F.col("_q") * F.log2("_q"))).alias(name))
    return join_back(rows, ent, keys)


def size_frequency(rows, keys, size_name, freq_name):
    """Rows per group and their share of all rows."""
    total = rows.count()
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_name))
    stats = stats.withColumn(freq_name, F.col(size_name) / F.lit(float(total)))
    return join_back(rows, stats, keys)


def multi(rows: DataFrame, specs: list[tuple[list[str], str, Column]]) -> DataFrame:
    """Several statistics, each (keys, output name, aggregate) read from the
    original rows. Specs sharing a key set share one aggregate and one join."""
    by_keys: dict[tuple, dict[str, Column]] = {}
    for keys, name, agg in specs:
        by_keys.setdefault(tuple(keys), {})[name] = agg
    out = rows
    for keys, aggs in by_keys.items():
        stats = rows.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
        out = join_back(out, stats, list(keys))
    return out
