"""Click-log jobs on numeric columns: scaling, binning, profiling, missing
values, outliers, splits and projections."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldkit.operators import binning, quality, reduce as reduce_ops, scale, split
from fieldkit.operators.groups import join_back
from fieldkit.operators.ranks import count_at_most
from fieldkit.session import write_table
from fieldkit.sources.impressions import COLUMNS, current_impressions, income_value, read_impressions

SEED = 42
ORDER = ["event_time", "imp_id"]


def _cur(spark, base):
    return current_impressions(spark, base)


def _train(spark, base):
    return _cur(spark, base).where(F.col("split") == "train")


# ---------------------------------------------------------------- scaling

def scale_min_max(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return scale.min_max(rows, "bid_price", "bid_minmax").select("imp_id", "bid_minmax")


def scale_max_abs(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return scale.max_abs(rows, "income", "income_maxabs").select("imp_id", "income_maxabs")


def scale_row_norm(spark, base, norm: str = "l2"):
    rows = _cur(spark, base)
    age, bid = scale.row_norm([F.col("age").cast("double"), F.col("bid_price")], norm)
    missing = F.col("age").isNull()
    return rows.select("imp_id", F.when(~missing, age).alias("age_n"), F.when(~missing, bid).alias("bid_n"))


def scale_robust(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return scale.robust(rows, "income", "income_robust").select("imp_id", "income_robust")


def scale_standard(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return scale.standard(rows, "bid_price", "bid_std").select("imp_id", "bid_std")


def scale_log_exp(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"), "bid_price")
    return rows.select(
        "imp_id",
        F.when(F.col("income") > 0, F.log(F.col("income"))).alias("income_log"),
        F.exp("bid_price").alias("bid_exp"),
    )


def _written(rows):
    """``rows`` as a written table: fitting a transform reads them several times, the log is cleaned once."""
    return write_table(rows, rows.sparkSession, "scale_rows")


def scale_box_cox(spark, base):
    rows = _written(_cur(spark, base).select("imp_id", income_value().alias("income")))
    return scale.box_cox(rows, "income", "income_bc").select("imp_id", "income_bc")


def scale_yeo_johnson(spark, base):
    rows = _written(_cur(spark, base).select("imp_id", "bid_price"))
    return scale.yeo_johnson(rows, "bid_price", "bid_yj").select("imp_id", "bid_yj")


def scale_box_cox_1p(spark, base):
    """Box-Cox of 1 + bid with the best of 100 exponents in [-2, 5], and the inverse back to bid."""
    rows = _written(_cur(spark, base).select("imp_id", "bid_price")).withColumn("_y", F.col("bid_price") + F.lit(1.0))
    lam = scale.box_cox_grid(rows, "_y")
    t = scale.box_cox_apply(F.col("_y"), lam)
    out = rows.withColumn("bid_bc1p", t)
    return out.select(
        "imp_id", F.lit(lam).alias("lambda"), "bid_bc1p",
        (scale.box_cox_inverse(F.col("bid_bc1p"), lam) - F.lit(1.0)).alias("bid_restored"),
    )


def scale_rank_gauss(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return scale.rank_gauss(rows, "bid_price", "imp_id", "bid_rg").select("imp_id", "bid_rg")


def scale_inverse_cdf(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return scale.inverse_cdf(rows, "income", "income_icdf").select("imp_id", "income_icdf")


# ---------------------------------------------------------------- binning

def bin_uniform(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return binning.uniform_bins(rows, "bid_price", "bid_bin", 5).select("imp_id", "bid_bin")


def bin_quantile(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return binning.quantile_bins(rows, "income", "income_bin", 5).select("imp_id", "income_bin")


def bin_kmeans(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return binning.kmeans_bins(rows, "bid_price", "bid_bin", 5).select("imp_id", "bid_bin")


def bin_tree_entropy(spark, base):
    rows = _train(spark, base).select("imp_id", "bid_price", "label")
    thresholds = binning.entropy_tree_thresholds(rows, "bid_price", "label", 6, 0.05)
    r = rows.agg(F.min("bid_price").alias("lo"), F.max("bid_price").alias("hi")).first()
    bounds = [float(r["lo"])] + thresholds + [float(r["hi"]) + 0.1]
    binned = rows.withColumn("bin", F.when(F.col("bid_price").isNull(), F.lit(-999)).otherwise(count_at_most(F.col("bid_price"), thresholds)))
    stats = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("long").alias("clicks"))
    edges = spark.createDataFrame([(i, bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)], "bin int, lower double, upper double")
    return edges.join(stats, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"))


def bin_tree_class(spark, base, n_bins: int = 5):
    """Bins of bid price from an entropy tree fitted on the labelled training
    rows; every current row gets its leaf and the leaf's majority class."""
    fit = _train(spark, base).select("imp_id", "bid_price", "label").where(F.col("label").isNotNull())
    thresholds = binning.entropy_tree_thresholds(fit, "bid_price", "label", n_bins, 0.0)
    leaf = count_at_most(F.col("bid_price"), thresholds)
    counts = fit.withColumn("leaf", leaf).groupBy("leaf", "label").agg(F.count(F.lit(1)).alias("_n"))
    majority = counts.groupBy("leaf").agg(F.min_by("label", F.struct(-F.col("_n"), F.col("label"))).alias("bid_class"))
    rows = _cur(spark, base).select("imp_id", "bid_price").withColumn("leaf", leaf)
    return join_back(rows, majority, ["leaf"]).select("imp_id", F.col("leaf").alias("bid_leaf"), "bid_class")


AUTO_COLUMNS = ["age", "income", "bid_price"]


def bin_auto(spark, base):
    rows = _cur(spark, base).select("imp_id", "age", income_value().alias("income"), "bid_price")
    kinds = quality.five_point_kinds(rows, AUTO_COLUMNS)
    parts = []
    for col, kind, _ in kinds:
        if kind != "continuous":
            continue
        edges = binning.quantile_edges(rows, col, 5)
        parts.append(rows.select("imp_id", F.lit(col).alias("column"), count_at_most(F.col(col).cast("double"), edges).alias("bin")))
    if not parts:
        return spark.createDataFrame([], "imp_id bigint, column string, bin int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- profiling and missing values

PROFILE_COLUMNS = ["user_id", "site_id", "age", "income", "bid_price", "label"]


def profile_feature_types(spark, base):
    rows = quality.nan_to_null(_cur(spark, base), PROFILE_COLUMNS)
    return spark.createDataFrame(quality.five_point_kinds(rows, PROFILE_COLUMNS), "column string, kind string, distinct_edges int")


def profile_distribution(spark, base):
    rows = _cur(spark, base)
    return quality.distribution_report(rows, ["age", "income", "bid_price"])


def drop_invariant(spark, base):
    rows = _cur(spark, base)
    return spark.createDataFrame(quality.invariant_columns(rows, PROFILE_COLUMNS), "column string, invariant boolean")


def check_unique_key(spark, base, fail: bool = False):
    """Keys held by more than one stored row, with their row and distinct-row counts.

    With ``fail=True`` the job raises when any key repeats."""
    raw = read_impressions(spark, base)
    report = raw.groupBy("imp_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in COLUMNS])).alias("n_distinct"),
    ).where(F.col("n_rows") > 1)
    if fail:
        bad = report.limit(1).count()
        if bad:
            raise ValueError("imp_id is not unique in impressions")
    return report


def missing_per_row(spark, base):
    rows = _cur(spark, base)
    return rows.select("imp_id", quality.missing_count(rows, COLUMNS).cast("int").alias("missing_count"))


def missing_per_column(spark, base):
    return quality.missing_per_column(read_impressions(spark, base), COLUMNS)


def missing_patterns(spark, base):
    rows = _cur(spark, base)
    return quality.missing_patterns(rows, ["ad_category", "device", "age", "income", "label"])


PRUNE_COLUMNS = ["ad_category", "device", "age", "income"]


def missing_prune(spark, base):
    rows = _cur(spark, base)
    kept_rows, kept_cols = quality.prune_missing(rows, PRUNE_COLUMNS, 0.2)
    return kept_rows.select("imp_id", F.array(*[F.lit(c) for c in kept_cols]).cast("array<string>").alias("kept"))


# ---------------------------------------------------------------- outliers

def outlier_fitted_limits(spark, base):
    rows = _cur(spark, base).select("imp_id", "bid_price")
    return quality.fitted_limits(rows, "bid_price", "imp_id", "bid_outlier").select("imp_id", "bid_outlier")


def outlier_residual_run(spark, base):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return quality.residual_runs(rows, "income", "imp_id", "income_outlier").select("imp_id", "income_outlier")


def outlier_extreme(spark, base, opposite: bool = False):
    rows = _cur(spark, base).select("imp_id", income_value().alias("income"))
    return quality.extreme_flags(rows, "income", "income_extreme", opposite).select("imp_id", "income_extreme")


# ---------------------------------------------------------------- layout and splits

def assemble_features(spark, base):
    rows = _train(spark, base)
    return rows.select(
        "imp_id", "label",
        F.array(F.col("age").cast("double"), income_value(), F.col("bid_price")).alias("dense"),
        F.array(F.col("site_id"), F.col("user_id")).alias("sparse"),
    )


def split_k_fold(spark, base, k: int = 5):
    rows = _train(spark, base).select("imp_id")
    return split.k_fold(rows, "imp_id", k, SEED).select("imp_id", "fold")


def split_stratified(spark, base, k: int = 5):
    rows = _train(spark, base).select("imp_id", "label", "event_time")
    return split.stratified_folds(rows, "label", ORDER, k).select("imp_id", "label", "fold")


def split_holdout(spark, base):
    rows = _train(spark, base).select("imp_id", "event_time")
    return split.ordered_holdout(rows, ORDER, 0.2).select("imp_id", "part")


def shuffle_rows(spark, base):
    rows = _cur(spark, base).select("imp_id")
    return split.shuffle_positions(rows, "imp_id", SEED).select("imp_id", "position")


def union_splits(spark, base):
    raw = read_impressions(spark, base)
    return split.union_distinct(raw.where(F.col("split") == "train"), raw.where(F.col("split") == "test")).select(*COLUMNS)


def restore_splits(spark, base):
    rows = _cur(spark, base).select("imp_id", "site_id", "split")
    counts = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("site_count"))
    features = join_back(rows, counts, ["site_id"]).select("imp_id", "site_count")
    parts = []
    for name in ("train", "test"):
        own = rows.where(F.col("split") == name).select("imp_id", "split")
        parts.append(split.restore_by_id(features, own, "imp_id"))
    return parts[0].unionByName(parts[1]).select("imp_id", "split", "site_count")


# ---------------------------------------------------------------- projections

PCA_COLUMNS = ["age", "income", "bid_price"]


def _pca_rows(spark, base):
    rows = _cur(spark, base).select("imp_id", F.col("age").cast("double").alias("age"), "income", "bid_price")
    return rows.where(F.col("age").isNotNull() & F.col("income").isNotNull() & ~F.isnan("income") & F.col("bid_price").isNotNull())


def reduce_pca(spark, base):
    rows = _pca_rows(spark, base)
    model = reduce_ops.fit_pca(rows, PCA_COLUMNS)
    return reduce_ops.project(rows, model, 2, "pca_").select("imp_id", "pca_1", "pca_2")


def pca_explained_variance(spark, base):
    rows = _pca_rows(spark, base)
    model = reduce_ops.fit_pca(rows, PCA_COLUMNS)
    total = float(sum(model.eigenvalues))
    data = [(i + 1, float(v), float(v) / total if total else None) for i, v in enumerate(model.eigenvalues)]
    return spark.createDataFrame(data, "component int, variance double, share double")


def reduce_discriminant(spark, base):
    """Fisher discriminant direction of (age, income, bid) for the click label,
    fitted on the labelled training rows; every complete row is projected."""
    rows = _pca_rows(spark, base).join(_train(spark, base).select("imp_id", "label"), "imp_id")
    fit = rows.where(F.col("label").isNotNull())
    model = reduce_ops.fit_discriminant(fit, PCA_COLUMNS, "label")
    return reduce_ops.project(rows, model, model.n_components, "ld_").select("imp_id", "label", *[f"ld_{i + 1}" for i in range(model.n_components)])
