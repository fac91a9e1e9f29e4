"""Field-aware sparse rows: parsing, feature counts, coordinates and the
embedding-table stages of click models (lookup, pooling, interactions).

Embedding tables here are derived from the data by a seeded hash of each
feature id, so every run of a job is reproducible; a trained table with the
same (feature, vector) layout can be passed to the operators instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.functions.hashing import uniform
from fieldkit.session import write_table
from fieldkit.sources import text as text_src
from fieldkit.sources.tables import read_table

EMBED_DIM = 8
SEED = 42
# Pooling holds a vector for every field of a task's lines in memory.
LINES_PER_TASK = 20_000


def _parsed(spark, base):
    return text_src.parse_field_sparse(read_table(spark, base, "ffm_lines"))


def ffm_parse(spark: SparkSession, base: str) -> DataFrame:
    """Accepted lines as (line_no, label, features, impression); malformed lines written to a quarantine."""
    good, bad = _parsed(spark, base)
    write_table(bad, spark, "ffm_quarantine")
    return write_table(good, spark, "ffm_parsed")


def ffm_feature_counts(spark, base):
    good, _ = _parsed(spark, base)
    triples = good.select("line_no", F.explode("features").alias("t")).select("line_no", F.col("t.feature").alias("feature"))
    return triples.groupBy("feature").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("line_no").alias("lines"))


def coordinates(parsed: DataFrame) -> DataFrame:
    """One row per triple with its slot among the line's triples of the same field."""
    exploded = parsed.select("line_no", F.posexplode("features").alias("i", "t"))
    w = Window.partitionBy("line_no", F.col("t.field")).orderBy("i")
    return exploded.select(
        "line_no", F.col("t.field").alias("field"), (F.row_number().over(w) - 1).cast("int").alias("slot"),
        F.col("t.feature").alias("feature"), F.col("t.value").alias("value"))


def sparse_coordinates(spark, base):
    good, _ = _parsed(spark, base)
    return coordinates(good)


def hashed_embeddings(features: DataFrame, dim: int = EMBED_DIM, seed: int = SEED, scale: float = 0.1) -> DataFrame:
    """A reproducible (feature, vector) table: entries uniform in [-scale, scale) from a hash of (seed, feature, d)."""
    return features.select("feature").distinct().select(
        "feature", F.array(*[(uniform(seed, "feature", F.lit(d)) * 2.0 - 1.0) * scale for d in range(dim)]).alias("vector"))


def lines_together(lines: DataFrame) -> DataFrame:
    """``lines`` placed by number, about ``LINES_PER_TASK`` to a task however many there are.

    Steps that group by line then need no further shuffle, and their memory doesn't grow with the table."""
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))
    return lines.repartition(tasks, "line_no")


def _weighted(spark, base):
    good, _ = _parsed(spark, base)
    # Read twice, for the feature table and for the values, and parsed once.
    lines = write_table(good.select("line_no", "features"), spark, "sparse_lines")
    # Feature tables can be large. A written one has a known size, so it is broadcast if small;
    # else both sides are plain shuffles, and AQE splits the rows of a very common feature.
    table = write_table(hashed_embeddings(coordinates(lines)), spark, "feature_vectors")
    coords = coordinates(lines_together(lines))
    return coords.join(table, "feature").withColumn("v", F.transform("vector", lambda x: x * F.col("value")))


def embed_lookup_pool(spark, base):
    """Mean of value-weighted feature vectors per (line, field)."""
    means = [F.avg(F.col("v")[d]).alias(f"x{d}") for d in range(EMBED_DIM)]
    pooled = _weighted(spark, base).groupBy("line_no", "field").agg(*means)
    return pooled.select("line_no", "field", F.array(*[f"x{d}" for d in range(EMBED_DIM)]).alias("pooled"))


def interact_second_order(spark, base):
    """Factorisation-machine pairwise term per row: 0.5 * ((sum v)^2 - sum v^2) per dimension, and its total."""
    x = [F.col("v")[d] for d in range(EMBED_DIM)]
    per_line = _weighted(spark, base).groupBy("line_no").agg(
        *[(0.5 * (F.sum(c) * F.sum(c) - F.sum(c * c))).alias(f"x{d}") for d, c in enumerate(x)])
    vec = F.array(*[f"x{d}" for d in range(EMBED_DIM)])
    return per_line.select("line_no", vec.alias("interaction"), F.aggregate(vec, F.lit(0.0), lambda a, x: a + x).alias("fm_term"))


def interact_pairwise(spark, base):
    """Inner product of the pooled field vectors for every field pair i < j of each row."""
    pooled = embed_lookup_pool(spark, base)
    grouped = pooled.groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("field", "pooled"))).alias("_f"))
    pairs = grouped.select("line_no", F.posexplode("_f").alias("i", "a"), "_f").select(
        "line_no", "a", F.explode(F.slice("_f", F.col("i") + 2, F.size("_f"))).alias("b"))
    dot = F.aggregate(F.zip_with("a.pooled", "b.pooled", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return pairs.select("line_no", F.col("a.field").alias("field_i"), F.col("b.field").alias("field_j"), dot.alias("product"))
