"""Exact ranks, running positions and order statistics without a one-partition window.

A window with no PARTITION BY sorts the whole table in one task. These helpers
get the same exact answers from distributed steps:

* ``row_index`` sorts with a range exchange (balanced even when values tie,
  since the tiebreak keys enter the range bounds), checkpoints the sorted
  partitions to the shared checkpoint folder, counts rows per partition (one
  small row per partition), and adds each partition's offset.
* ``order_statistics`` finds the k-th smallest values from approximate
  quantile edges, counts per edge bucket, and an exact pass over only the
  buckets that hold the wanted ranks.
* ``group_percentile`` counts rows per (group, value) first, so a hot group
  costs one row per distinct value, not one per row.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.session import checkpoint_dir

_LOCAL_BITS = 33


def row_index(df: DataFrame, order: list, name: str = "row_idx") -> DataFrame:
    """Add ``name``, the exact 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition: a proven bound, so the broadcast is safe.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")


def running_totals(df: DataFrame, keys: list[str], order: list, values: dict[str, Column],
                   how: str | dict[str, str] = "sum") -> DataFrame:
    """Exclusive running sums (or maxima) within ``keys`` in ``order``: over rows strictly before.

    One range-partitioned sort over (keys, order) spreads even a hot key over
    many partitions. Each partition reduces its own rows per key; the offset of
    a (partition, key) pair reduces that key over earlier partitions (a window
    over one row per partition and key); a window inside each (partition, key)
    adds the local running part. ``values`` maps output names to columns; a
    column of ones gives the count of earlier rows. ``how`` is "sum" or "max",
    for all values or per name. Sums of nothing are 0; maxima of nothing are NULL.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ops = {n: (how if isinstance(how, str) else how.get(n, "sum")) for n in values}
    reducer = {"sum": F.sum, "max": F.max}
    staged = df.withColumns({f"_v_{n}": c for n, c in values.items()})
    ordered = staged.orderBy(*[F.col(k) for k in keys], *order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    part = tagged.groupBy("_pid", *keys).agg(*[reducer[ops[n]](f"_v_{n}").alias(f"_p_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = part.select("_pid", *keys, *[reducer[ops[n]](f"_p_{n}").over(earlier).alias(f"_o_{n}") for n in values])
    renamed = offs
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    cond = tagged["_pid"] == renamed["_pid"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(renamed[f"_k_{k}"])
    joined = tagged.join(renamed, cond, "left").drop(renamed["_pid"]).drop(*[f"_k_{k}" for k in keys])
    local = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for n in values:
        inside = reducer[ops[n]](f"_v_{n}").over(local)
        if ops[n] == "sum":
            cols[n] = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.coalesce(inside, F.lit(0))
        else:
            cols[n] = F.greatest(F.col(f"_o_{n}"), inside)
    out = joined.withColumns(cols)
    return out.drop("_pid", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def _bucket_edges(values: DataFrame, col: str, buckets: int) -> list[float]:
    grid = [i / buckets for i in range(1, buckets)]
    edges = values.approxQuantile(col, grid, 1.0 / (4 * buckets))
    return sorted({float(e) for e in edges if e is not None and not math.isnan(e)})


def order_statistics(df: DataFrame, col: str, ranks: list[int], buckets: int = 512) -> dict[int, float]:
    """Exact values at the given 0-based ascending ranks of the non-null ``col``.

    Only bounded summaries reach the driver: the bucket edges, one count per
    bucket and one row per wanted rank.
    """
    if not ranks:
        return {}
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    edges = _bucket_edges(values, "v", buckets)
    splits = [-math.inf] + edges + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b", handleInvalid="keep").transform(values)
    counts = sorted((int(r["b"]), int(r["n"])) for r in bucketed.groupBy("b").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for b, n in counts:
        offsets[b] = (running, n)
        running += n
    wanted: dict[int, list[tuple[int, int]]] = {}
    for k in sorted(set(ranks)):
        for b, (start, n) in offsets.items():
            if start <= k < start + n:
                wanted.setdefault(b, []).append((k, k - start))
                break
    if not wanted:
        return {}
    inner = (
        bucketed.where(F.col("b").isin(list(wanted)))
        .groupBy("b", "v").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    inner = inner.withColumn("upto", F.sum("n").over(w)).withColumn("before", F.col("upto") - F.col("n"))
    conds = None
    for b, items in wanted.items():
        for _, local in items:
            c = (F.col("b") == F.lit(float(b))) & (F.col("before") <= local) & (F.col("upto") > local)
            conds = c if conds is None else (conds | c)
    found = inner.where(conds).select("b", "v", "before", "upto").collect()
    out: dict[int, float] = {}
    for b, items in wanted.items():
        for k, local in items:
            for r in found:
                if int(r["b"]) == b and r["before"] <= local < r["upto"]:
                    out[k] = float(r["v"])
    return out


def count_non_null(df: DataFrame, col: str) -> int:
    x = F.col(col).cast("double")
    return int(df.select(F.count(F.when(x.isNotNull() & ~F.isnan(x), F.lit(1))).alias("n")).first()["n"])


def percentiles(df: DataFrame, col: str, probs: list[float], n: int | None = None) -> list[float | None]:
    """Exact percentiles with linear interpolation between order statistics
    (position (n - 1) * p, 0-based), over non-null, non-NaN values."""
    if n is None:
        n = count_non_null(df, col)
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * p for p in probs]
    needed = set()
    for h in positions:
        lo = int(math.floor(h))
        needed.add(lo)
        needed.add(min(lo + 1, n - 1))
    # About a million rows a bucket at most, since each is sorted by one task.
    stats = order_statistics(df, col, sorted(needed), max(512, -(-n // 1_000_000)))
    result = []
    for h in positions:
        lo = int(math.floor(h))
        hi = min(lo + 1, n - 1)
        result.append(stats[lo] + (h - lo) * (stats[hi] - stats[lo]))
    return result


def group_percentile(df: DataFrame, keys: list[str], col: str, p: float, name: str) -> DataFrame:
    """Exact per-group percentile with linear interpolation, one row per group.

    Rows are first counted per (group, value); running totals over these spread
    even a group with most of the rows over many tasks.
    """
    vc = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).groupBy(*keys, col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = vc.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.sum("_n").alias("_total"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    vc = (
        running_totals(vc, keys, [F.col(col)], {"_before": F.col("_n")}).join(totals, same)
        .withColumn("_upto", F.col("_before") + F.col("_n"))
        .withColumn("_h", (F.col("_total") - 1).cast("double") * F.lit(p))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_total") - 1))
    )
    lo_val = F.max(F.when((F.col("_before") <= F.col("_lo")) & (F.col("_upto") > F.col("_lo")), F.col(col)))
    hi_val = F.max(F.when((F.col("_before") <= F.col("_hi")) & (F.col("_upto") > F.col("_hi")), F.col(col)))
    agg = vc.groupBy(*keys).agg(
        lo_val.cast("double").alias("_lv"), hi_val.cast("double").alias("_hv"),
        F.first("_h").alias("_h"), F.first("_lo").alias("_lo"),
    )
    return agg.select(
        *keys, (F.col("_lv") + (F.col("_h") - F.col("_lo")) * (F.col("_hv") - F.col("_lv"))).alias(name)
    )


def count_at_most(value: Column, edges: list[float]) -> Column:
    """How many of the (few, fixed) ``edges`` are at most ``value``; null stays null."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(value >= F.lit(e), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None)).otherwise(total).cast("int")
