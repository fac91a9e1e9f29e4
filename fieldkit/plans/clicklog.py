"""Click-log jobs: base tables, group statistics and category encodings.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
input Parquet tables, and returns a DataFrame. Jobs that produce a table for
later stages write it under the output root and return it read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import encode, groups
from fieldkit.operators.ranks import count_at_most, percentiles, running_totals
from fieldkit.operators.split import k_fold, stratified_folds
from fieldkit.session import write_table
from fieldkit.sources.impressions import (
    clean_category, current_impressions, income_value, latest_impressions, quarantine_rows,
    read_impressions, strip_ws,
)

SEED = 42
ORDER = ["event_time", "imp_id"]


def impressions_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current, cleaned row per impression, written as the base feature table."""
    return write_table(latest_impressions(read_impressions(spark, base)), spark, "impressions_latest")


def impressions_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct impression rows failing an entry check, with the check's name."""
    return write_table(quarantine_rows(read_impressions(spark, base)), spark, "impressions_quarantine")


def training_table_build(spark: SparkSession, base: str) -> DataFrame:
    """Leakage-free click training table.

    Current training rows get a fold (random permutation, sizes within one),
    per-user bid mean and sample deviation, an out-of-fold encoding of the
    cleaned category (n, m and p all from the other folds) and a bid quintile
    from exact interpolated percentiles.
    """
    train = (
        current_impressions(spark, base).where(F.col("split") == "train")
        .select("imp_id", "user_id", "bid_price", "label", clean_category(F.col("ad_category")).alias("level"))
    )
    folded = k_fold(train, "imp_id", 5, SEED)
    stats = groups.attach(folded, ["user_id"], {
        "user_mean_bid": F.avg("bid_price"), "user_std_bid": F.stddev_samp("bid_price"),
    })
    enc = encode.target_out_of_fold(stats, "level", "label", "fold", name="cat_oof")
    edges = percentiles(folded, "bid_price", [0.2, 0.4, 0.6, 0.8])
    out = enc.select(
        "imp_id", "fold", "label", "user_mean_bid", "user_std_bid", "cat_oof",
        count_at_most(F.col("bid_price"), edges).alias("bid_quintile"),
    )
    return write_table(out, spark, "training_table")


def test_table_build(spark: SparkSession, base: str) -> DataFrame:
    """Current test impressions with the training table's features, all learned from training rows.

    The category encoding averages the five fold encodings, and a user without
    training rows has no bid statistics."""
    rows = current_impressions(spark, base).select(
        "imp_id", "user_id", "bid_price", "label", "split", clean_category(F.col("ad_category")).alias("level"))
    train = k_fold(rows.where(F.col("split") == "train"), "imp_id", 5, SEED)
    test = rows.where(F.col("split") == "test").select("imp_id", "user_id", "bid_price", "level")
    users = train.groupBy("user_id").agg(F.avg("bid_price").alias("user_mean_bid"), F.stddev_samp("bid_price").alias("user_std_bid"))
    encoded = encode.target_out_of_fold_apply(train, test, "level", "label", name="cat_oof")
    edges = percentiles(train, "bid_price", [0.2, 0.4, 0.6, 0.8])
    out = groups.join_back(encoded, users, ["user_id"]).select(
        "imp_id", "user_mean_bid", "user_std_bid", "cat_oof", count_at_most(F.col("bid_price"), edges).alias("bid_quintile"))
    return write_table(out, spark, "test_table")


def split_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per column, how far the test impressions differ from the training impressions.

    Numbers: the largest gap between the splits' distribution functions. Levels:
    half the summed difference of their shares, with null as a level."""
    rows = latest_impressions(read_impressions(spark, base))
    numbers, levels = ["age", "income", "bid_price"], ["site_id", "device", "ad_category"]
    long = rows.select("split", F.explode(F.array(*(
        F.struct(F.lit(c).alias("column"), F.lit(c in numbers).alias("is_number"), F.col(c).cast("double").alias("x") if c in numbers
                 else F.lit(None).cast("double").alias("x"), F.col(c).cast("string").alias("level")) for c in numbers + levels))).alias("v")).select("split", "v.*")

    def of(name: str, what: Column) -> Column:
        return F.count(F.when((F.col("split") == name) & what, 1))

    every, known = F.lit(True), F.col("level").isNotNull()
    sizes = long.groupBy("column").agg(*(of(s, w).alias(f"{s}_{n}") for s in ("train", "test") for n, w in (("all", every), ("known", known))))
    counts = long.groupBy("column", "is_number", "x", "level").agg(of("train", every).alias("a"), of("test", every).alias("b"))
    shares = counts.where(~F.col("is_number")).join(sizes, "column").groupBy("column").agg(
        (F.sum(F.abs(F.try_divide("a", "train_all") - F.try_divide("b", "test_all"))) / 2).alias("distance"))
    values = counts.where(F.col("is_number") & known).groupBy("column", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    below = running_totals(values, ["column"], [F.col("x")], {"ta": F.col("a"), "tb": F.col("b")})
    gap = F.abs(F.try_divide(F.col("ta") + F.col("a"), "train_known") - F.try_divide(F.col("tb") + F.col("b"), "test_known"))
    gaps = below.join(sizes, "column").groupBy("column").agg(F.max(gap).alias("distance"))
    return sizes.join(shares.union(gaps), "column", "left").select(
        "column", "distance", *((1 - F.try_divide(f"{s}_known", f"{s}_all")).alias(f"{s}_missing") for s in ("train", "test")))


# ---------------------------------------------------------------- group statistics

def _cur(spark, base):
    return current_impressions(spark, base)


def group_min_max(spark, base):
    rows = _cur(spark, base).select("imp_id", "user_id", "bid_price")
    return groups.min_max(rows, ["user_id"], "bid_price", "min_bid", "max_bid").select("imp_id", "user_id", "min_bid", "max_bid")


def group_mean(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", income_value().alias("income"))
    return groups.mean(rows, ["site_id"], "income", "site_mean_income").select("imp_id", "site_id", "site_mean_income")


def group_median(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", "bid_price")
    return groups.median(rows, ["site_id"], "bid_price", "site_median_bid").select("imp_id", "site_id", "site_median_bid")


def group_mode(spark, base):
    rows = _cur(spark, base).select("imp_id", "user_id", "device")
    return groups.mode(rows, ["user_id"], "device", "user_mode_device").select("imp_id", "user_id", "user_mode_device")


def group_entropy(spark, base):
    rows = _cur(spark, base).select("imp_id", "user_id", clean_category(F.col("ad_category")).alias("cat"))
    return groups.entropy(rows, ["user_id"], "cat", "user_cat_entropy").select("imp_id", "user_id", "user_cat_entropy")


def group_std_var(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", "bid_price")
    return groups.std_var(rows, ["site_id"], "bid_price", "site_std_bid", "site_var_bid").select(
        "imp_id", "site_id", "site_std_bid", "site_var_bid")


def group_skew(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", "bid_price")
    return groups.skew(rows, ["site_id"], "bid_price", "site_skew_bid").select("imp_id", "site_id", "site_skew_bid")


def group_kurtosis(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", "bid_price")
    return groups.kurtosis(rows, ["site_id"], "bid_price", "site_kurt_bid").select("imp_id", "site_id", "site_kurt_bid")


def group_size_frequency(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id")
    return groups.size_frequency(rows, ["site_id"], "site_size", "site_freq").select("imp_id", "site_id", "site_size", "site_freq")


def group_features_multi(spark, base):
    rows = _cur(spark, base).select("imp_id", "user_id", "site_id", "device", "age", "bid_price")
    out = groups.multi(rows, [
        (["site_id", "device"], "site_device_mean_bid", F.avg("bid_price")),
        (["user_id"], "user_max_age", F.max("age")),
        (["site_id", "device"], "site_device_count", F.count(F.lit(1))),
        (["user_id", "site_id"], "user_site_mean_bid", F.avg("bid_price")),
    ])
    return out.select("imp_id", "site_device_mean_bid", "user_max_age", "site_device_count", "user_site_mean_bid")


# ---------------------------------------------------------------- encoders

def _levels(spark, base, empty_is_null: bool = True):
    cur = _cur(spark, base)
    level = clean_category(F.col("ad_category")) if empty_is_null else F.lower(strip_ws(F.col("ad_category")))
    return cur.withColumn("level", level)


def _coded(spark, base):
    rows = _levels(spark, base)
    fit = rows.where(F.col("split") == "train")
    codes = encode.first_appearance_codes(fit, "level", ORDER)
    k = codes.count()
    return encode.ordinal(rows.select("imp_id", "level"), codes, "level"), k


def encode_ordinal(spark, base):
    coded, _ = _coded(spark, base)
    return coded.select("imp_id", "code")


def encode_one_hot(spark, base):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.one_hot(F.col("code"), k).alias("onehot"))


def encode_binary(spark, base):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.base_n_digits(F.col("code"), k, 2).alias("bits"))


def encode_base_n(spark, base, n: int = 2):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.base_n_digits(F.col("code"), k, n).alias("digits"))


def encode_helmert(spark, base):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.helmert(F.col("code"), k).alias("contrast"))


def encode_sum(spark, base):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.sum_contrast(F.col("code"), k).alias("contrast"))


def encode_backward_difference(spark, base):
    coded, k = _coded(spark, base)
    return coded.select("imp_id", encode.backward_difference(F.col("code"), k).alias("contrast"))


def encode_polynomial(spark, base):
    coded, k = _coded(spark, base)
    table = encode.polynomial_table(spark, k)
    # K rows, one per code: a size known before the join.
    out = coded.join(F.broadcast(table), "code", "left")
    zeros = F.array_repeat(F.lit(0.0), k - 1) if k > 1 else F.array().cast("array<double>")
    return out.select("imp_id", F.coalesce(F.col("contrast"), zeros).alias("contrast"))


def encode_hash(spark, base, n: int = 8):
    rows = _cur(spark, base)
    return rows.select("imp_id", encode.hash_buckets([F.col("device"), F.col("ad_category")], n).alias("buckets"))


def _fit_split(spark, base, empty_is_null=True):
    rows = _levels(spark, base, empty_is_null).select("imp_id", "level", "label", "split", "event_time")
    return rows, rows.where(F.col("split") == "train")


def encode_target(spark, base):
    rows, fit = _fit_split(spark, base)
    return encode.target_smoothed(rows, fit, "level", "label").select("imp_id", "enc")


def encode_m_estimate(spark, base):
    rows, fit = _fit_split(spark, base)
    return encode.m_estimate(rows, fit, "level", "label", 1.0).select("imp_id", "enc")


def encode_james_stein(spark, base):
    rows, fit = _fit_split(spark, base)
    return encode.james_stein(rows, fit, "level", "label").select("imp_id", "enc")


def encode_leave_one_out(spark, base):
    rows, _ = _fit_split(spark, base)
    return encode.leave_one_out(rows, F.col("split") == "train", "level", "label").select("imp_id", "enc")


def encode_ordered_target(spark, base):
    rows, _ = _fit_split(spark, base, empty_is_null=False)
    out = encode.ordered_target(rows, F.col("split") == "train", "level", "label", [F.col("event_time"), F.col("imp_id")])
    return out.select("imp_id", "enc")


def encode_woe(spark, base):
    rows, fit = _fit_split(spark, base)
    return encode.woe(rows, fit, "level", "label").select("imp_id", "woe")


def encode_target_noisy(spark, base, noise_level: float = 0.0):
    rows, _ = _fit_split(spark, base)
    fit = rows.where(F.col("label").isNotNull())
    return encode.noisy_target(rows, fit, "level", "label", noise_level, SEED).select("imp_id", "enc")


def _train_folds(spark, base):
    train = _cur(spark, base).where(F.col("split") == "train").select("imp_id", "site_id", "label")
    return k_fold(train, "imp_id", 5, SEED)


def encode_target_oof(spark, base):
    folded = _train_folds(spark, base)
    return encode.target_out_of_fold(folded, "site_id", "label", "fold").select("imp_id", "fold", "enc")


def encode_target_oof_apply(spark, base):
    folded = _train_folds(spark, base)
    test = _cur(spark, base).where(F.col("split") == "test").select("imp_id", "site_id")
    return encode.target_out_of_fold_apply(folded, test, "site_id", "label").select("imp_id", "enc")


DEVICE_CLASSES = ["desktop", "mobile", "tablet", "tv"]


def encode_target_oof_multiclass(spark, base):
    rows = (
        _levels(spark, base, empty_is_null=False).where(F.col("device").isNotNull())
        .select("imp_id", "level", "device")
    )
    classes = sorted(r[0] for r in rows.select("device").distinct().collect())
    from fieldkit.functions.hashing import uniform

    staged = rows.withColumn("_u", uniform(SEED, "imp_id"))
    # Within each class, a random order; folds are contiguous runs of it.
    folded = stratified_folds(staged, "device", [F.col("_u"), F.col("imp_id")], 5).drop("_u")
    out = encode.target_out_of_fold_multiclass(folded, "level", "device", classes, "fold")
    return out.select("imp_id", "fold", "enc")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the input tables registered as views under their own
# names; the tests compare each job above with its statement.

CURRENT_IMPRESSIONS_CTE = """
cur AS (
    SELECT * FROM impressions
    QUALIFY row_number() OVER (PARTITION BY imp_id ORDER BY loaded_at DESC) = 1
)"""

LATEST_IMPRESSIONS_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, user_id, site_id,
       nullif(lower(regexp_replace(ad_category, '^\\s+|\\s+$', '', 'g')), '') AS ad_category,
       device, event_time, loaded_at,
       CASE WHEN age < 0 OR age > 120 THEN NULL ELSE age END AS age,
       CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
       bid_price, label, split
FROM cur
"""

USER_BID_RANGE_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, user_id,
       min(bid_price) OVER (PARTITION BY user_id) AS min_bid,
       max(bid_price) OVER (PARTITION BY user_id) AS max_bid
FROM cur
"""

SITE_MEAN_INCOME_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, site_id,
       avg(CASE WHEN isnan(income) THEN NULL ELSE income END) OVER (PARTITION BY site_id) AS site_mean_income
FROM cur
"""

SITE_MEDIAN_BID_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, site_id, median(bid_price) OVER (PARTITION BY site_id) AS site_median_bid
FROM cur
"""

USER_MODE_DEVICE_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE},
counts AS (SELECT user_id, device, count(*) AS n FROM cur WHERE device IS NOT NULL GROUP BY user_id, device),
best AS (
    SELECT user_id, device AS user_mode_device FROM counts
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device ASC) = 1
)
SELECT imp_id, cur.user_id, user_mode_device FROM cur LEFT JOIN best ON cur.user_id = best.user_id
"""

USER_CATEGORY_ENTROPY_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE},
cats AS (
    SELECT imp_id, user_id, nullif(lower(regexp_replace(ad_category, '^\\s+|\\s+$', '', 'g')), '') AS cat FROM cur
),
counts AS (SELECT user_id, cat, count(*) AS n FROM cats WHERE cat IS NOT NULL GROUP BY user_id, cat),
ent AS (
    SELECT user_id, 0.0 - sum((n / t) * log2(n / t)) AS user_cat_entropy
    FROM (SELECT *, sum(n) OVER (PARTITION BY user_id) AS t FROM counts) GROUP BY user_id
)
SELECT imp_id, cats.user_id, user_cat_entropy FROM cats LEFT JOIN ent ON cats.user_id = ent.user_id
"""

SITE_BID_SPREAD_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, site_id,
       stddev_samp(bid_price) OVER (PARTITION BY site_id) AS site_std_bid,
       var_samp(bid_price) OVER (PARTITION BY site_id) AS site_var_bid
FROM cur
"""

_SITE_BID_MOMENTS_CTE = f"""
WITH {CURRENT_IMPRESSIONS_CTE},
centred AS (SELECT imp_id, site_id, bid_price - avg(bid_price) OVER (PARTITION BY site_id) AS d FROM cur),
moments AS (
    SELECT imp_id, site_id,
           avg(d * d) OVER (PARTITION BY site_id) AS m2,
           avg(d * d * d) OVER (PARTITION BY site_id) AS m3,
           avg(d * d * d * d) OVER (PARTITION BY site_id) AS m4
    FROM centred
)"""

SITE_BID_SKEW_SQL = _SITE_BID_MOMENTS_CTE + """
SELECT imp_id, site_id, CASE WHEN m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS site_skew_bid FROM moments
"""

SITE_BID_KURTOSIS_SQL = _SITE_BID_MOMENTS_CTE + """
SELECT imp_id, site_id, CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS site_kurt_bid FROM moments
"""

SITE_SIZE_FREQUENCY_SQL = f"""
WITH {CURRENT_IMPRESSIONS_CTE}
SELECT imp_id, site_id,
       count(*) OVER (PARTITION BY site_id) AS site_size,
       count(*) OVER (PARTITION BY site_id) / count(*) OVER () AS site_freq
FROM cur
"""
