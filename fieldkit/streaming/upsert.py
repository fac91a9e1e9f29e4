"""Keyed upsert of a stream into a versioned Parquet table.

The target is split into hash buckets of the key. A bucket is a short list of
runs, each the newest row per key of one or more batches. A micro-batch writes
its rows as a new run and takes in the bucket's earlier runs that aren't at
least twice as large. Runs therefore at least double in size from new to old:
a bucket has few of them, and a row is written again about once per doubling
of the table, not with every batch. Readers keep the row with the greatest
version column per key over all runs. A small manifest per batch lists the runs
that make up each bucket it changed.

Restarts are safe: a batch reads only runs of earlier batches, and
writes its own run and manifest with overwrite, so a batch replayed
after a failure (Structured Streaming replays the last uncommitted batch
with the same input) produces the same files again. No watermark is set, so
rows that arrive days late are merged like any other.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKETS = 16
# ``v`` is the batch that wrote the run, ``size`` the rows that went into it. Readers merge runs by ``key`` and ``version``.
MANIFEST = "batch long, bucket int, v long, size long, key string, version string"


def newest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the greatest ``version`` (ties are copies of one row)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _manifest(spark: SparkSession, target: str, before: int | None = None) -> dict[int, list]:
    """The runs of every bucket from old to new, by the last manifest that names it, of batches before ``before``."""
    try:
        m = spark.read.schema(MANIFEST).parquet(f"{target}/manifest")
    except AnalysisException as missing:
        # Only a table that was never written is empty; one that can't be read is an error.
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        m = m.where(F.col("batch") < before)
    last = m.groupBy("bucket").agg(F.max("batch").alias("batch"))
    runs = defaultdict(list)
    # A few rows per bucket.
    for r in sorted(m.join(last, ["bucket", "batch"]).collect(), key=lambda r: r["v"]):
        runs[r["bucket"]].append(r)
    return runs


def _run_path(target: str, run) -> str:
    return f"{target}/data/v={run['v']}/bucket={run['bucket']}"


def merge_batch(batch: DataFrame, batch_id: int, target: str, key: str, version: str, schema: str,
                buckets: int = BUCKETS) -> None:
    spark = batch.sparkSession
    columns = batch.columns
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # At most ``buckets`` rows.
    sizes = {r["bucket"]: r["count"] for r in batch.groupBy(bucket.alias("bucket")).count().collect()}
    if not sizes:
        return
    runs = _manifest(spark, target, before=batch_id)
    manifest, taken = [], []
    for b, size in sorted(sizes.items()):
        kept = list(runs.get(b, []))
        # A run of unknown size is the whole bucket of a table written before sizes were.
        while kept and (kept[-1]["size"] or 0) < 2 * size:
            taken.append(kept.pop())
            size += taken[-1]["size"] or 0
        manifest += [(b, r["v"], r["size"], key, version) for r in kept] + [(b, batch_id, size, key, version)]
    rows = batch
    if taken:
        rows = spark.read.schema(schema).parquet(*[_run_path(target, r) for r in taken]).select(columns).unionByName(batch)
    newest = newest_per_key(rows, key, version).withColumn("bucket", bucket)
    newest.write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/data/v={batch_id}")
    (spark.createDataFrame(manifest, "bucket int, v long, size long, key string, version string")
     .coalesce(1).write.mode("overwrite").parquet(f"{target}/manifest/batch={batch_id}"))


def upsert_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str, key: str,
                  version: str, files_per_batch: int = 1, buckets: int = BUCKETS,
                  available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files under ``source`` into ``target``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_batch(df, bid, target, key, version, schema, buckets)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_target(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The current table: the newest row per key over the runs of every bucket."""
    buckets = _manifest(spark, target)
    runs = [r for found in buckets.values() for r in found]
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[_run_path(target, r) for r in runs])
    if len(runs) == len(buckets):
        return rows
    return newest_per_key(rows, runs[-1]["key"], runs[-1]["version"])
