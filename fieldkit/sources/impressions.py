"""The click log: current rows, value cleaning and entry checks.

The log holds exact resends (copies) and corrections (same ``imp_id``, later
``loaded_at``). The current row of an impression is the one with the greatest
``loaded_at``; copies of it are identical, so any of them will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.sources.tables import read_table

COLUMNS = ["imp_id", "user_id", "site_id", "ad_category", "device", "event_time", "loaded_at",
           "age", "income", "bid_price", "label", "split"]


def read_impressions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "impressions")


def current_rows(raw: DataFrame, key: str = "imp_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the greatest ``version``.

    A shuffle on the key; the row-number filter lets Spark keep only the top
    row per key within each map task before the exchange.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_impressions(spark: SparkSession, base: str) -> DataFrame:
    return current_rows(read_impressions(spark, base))


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_category(c: Column) -> Column:
    """Trimmed, lower-cased category; empty becomes null."""
    v = F.lower(strip_ws(c))
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def income_value(c: Column = None) -> Column:
    """Income with NaN read as null."""
    c = F.col("income") if c is None else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def age_value(c: Column = None) -> Column:
    """Age with values outside 0..120 read as null."""
    c = F.col("age") if c is None else c
    return F.when((c < 0) | (c > 120), F.lit(None).cast("int")).otherwise(c)


def clean_values(df: DataFrame) -> DataFrame:
    """Normalise values on entry: category, income NaN and impossible ages."""
    return df.select(
        "imp_id", "user_id", "site_id",
        clean_category(F.col("ad_category")).alias("ad_category"),
        "device", "event_time", "loaded_at",
        age_value().alias("age"),
        income_value().alias("income"),
        "bid_price", "label", "split",
    )


def latest_impressions(raw: DataFrame) -> DataFrame:
    """Current, cleaned impressions: the base table of the feature jobs."""
    return clean_values(current_rows(raw))


QUARANTINE_CHECKS = [
    ("age_range", lambda: F.col("age").isNotNull() & ((F.col("age") < 0) | (F.col("age") > 120))),
    ("income_nan", lambda: F.isnan(F.col("income"))),
    ("income_negative", lambda: F.col("income") < 0),
    ("category_empty", lambda: F.col("ad_category").isNotNull() & (strip_ws(F.col("ad_category")) == "")),
    ("late", lambda: F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 24 HOURS")),
]


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct failing input row and failed check: imp_id, loaded_at, reason."""
    distinct_rows = raw.dropDuplicates()
    reasons = F.array(*[F.when(check(), F.lit(name)) for name, check in QUARANTINE_CHECKS])
    failed = distinct_rows.select("imp_id", "loaded_at", F.explode(F.array_compact(reasons)).alias("reason"))
    # Two distinct rows may share (imp_id, loaded_at) only if they differ elsewhere;
    # the report keys on (imp_id, loaded_at, reason).
    return failed.dropDuplicates(["imp_id", "loaded_at", "reason"])


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())
