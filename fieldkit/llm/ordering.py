"""Documents in ascending key order, dealt into ranges that tasks can stream through."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = -(2 ** 62)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range(df: DataFrame, key: str, name: str = "_range") -> DataFrame:
    """Add ``name``, a range number that never falls as the integer ``key`` rises.

    The driver gets one edge per shuffle partition, from a scan of the key
    column alone. A null key sorts before every other.
    """
    parts = shuffle_partitions(df)
    place = F.coalesce(F.col(key), F.lit(_FIRST)).cast("double")
    grid = [i / parts for i in range(1, parts)]
    edges = df.select(place.alias("k")).approxQuantile("k", grid, 1 / (4 * parts)) if grid else []
    splits = [float("-inf"), *sorted({0.0, *edges}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_place", outputCol=name).transform(df.withColumn("_place", place))
    return cut.withColumn(name, F.col(name).cast("int")).drop("_place")


def in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows of one ``_range`` together in one task, sorted by ``_range`` and ``order``."""
    return df.repartition(shuffle_partitions(df), "_range").sortWithinPartitions("_range", *order)
