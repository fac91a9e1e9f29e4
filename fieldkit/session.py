"""Spark session settings and the shared folders a job writes to.

Jobs in this library never choose a machine-local folder on a cluster: the
checkpoint folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), and written tables go to ``spark.fieldkit.outputDir``
or, when that is unset, to a ``tables`` folder inside the checkpoint folder.
Only a ``local[...]`` master (tests, laptops) gets a fresh temporary folder
when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.fieldkit.outputDir"


def build_session(master: str = "local[*]", app: str = "fieldkit", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for this library: AQE with skew-join splitting and
    runtime broadcast of small, measured join sides, UTC time, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the SparkContext or ``spark.checkpoint.dir``. When neither is set
    and the master is local, a fresh temporary folder is made; on a cluster the
    setting is required, since executors cannot share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldkit-ckpt-", dir="/tmp"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tables"


def table_path(spark: SparkSession, name: str) -> str:
    """A new folder under the output root for one run of one job."""
    return f"{output_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the output root and return it read back.

    Reading the written files back cuts the lineage, so later stages and lost
    executors restart from the table, not from the raw inputs.
    """
    path = table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
