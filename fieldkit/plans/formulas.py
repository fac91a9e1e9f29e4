"""Evolved formulas as click features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import symbolic
from fieldkit.plans.models import DENSE, model_rows
from fieldkit.session import write_table

COMPONENTS = 10


def symbolic_features(spark: SparkSession, base: str, population: int = 80, generations: int = 8) -> DataFrame:
    """Ten formulas over age, income, bid and hour that go with clicks, for every current impression.

    They are evolved on labelled training rows; missing values count as the training
    mean. The formulas and their correlations are written as ``symbolic_formulas``."""
    inputs = [*DENSE, "hour"]
    rows = model_rows(spark, base).withColumn("hour", F.hour("event_time").cast("double"))
    rows = write_table(rows.select("imp_id", "split", "label", *inputs), spark, "symbolic_inputs")
    train = rows.where("split = 'train' and label is not null")
    means = train.agg(*[F.avg(c).alias(c) for c in inputs]).first().asDict()
    known = {c: m or 0.0 for c, m in means.items()}
    found = symbolic.evolved(train.fillna(known), inputs, "label", population, generations)
    best = symbolic.unlike(train.fillna(known), [f for f, r in found if r > 0][: 3 * COMPONENTS] or inputs, COMPONENTS)
    strength = dict(found)
    write_table(spark.createDataFrame([(f"symbolic_component_{i}", symbolic.written(f), strength.get(f)) for i, f in enumerate(best)],
                                      "feature string, formula string, correlation double"), spark, "symbolic_formulas")
    return rows.fillna(known).select("imp_id", *[symbolic.column(f).cast("double").alias(f"symbolic_component_{i}") for i, f in enumerate(best)])
