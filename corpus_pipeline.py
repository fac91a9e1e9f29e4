"""From raw documents to packed training sequences, one written table per stage.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, folder)"

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the folder with the other tables, and all but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm import decontamination, line_dedup, near_dedup, packing, quality
from fieldkit.llm.queries import tokenizer_path
from fieldkit.session import write_table
from fieldkit.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under trusted text is within their language's limit."""
    return quality.kept(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with nothing else go."""
    # Columns named like the two counts that this step adds are set aside.
    aside = {c: f"_{c}_before" for c in ("n_lines", "n_removed") if c in docs.columns}
    cut = line_dedup.without_repeats(docs.withColumnsRenamed(aside))
    left = cut.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return near_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    return packing.pack(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("quality", drop_poor_text),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), spark, f"pipeline_{name}")
    return docs
