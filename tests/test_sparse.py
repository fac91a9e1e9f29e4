import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkit.plans import sparse


@pytest.fixture(scope="module")
def weighted(spark):
    """Two lines with two fields; one field holds two features."""
    rng = np.random.default_rng(7)
    rows = [(n, f, rng.normal(0, 1, sparse.EMBED_DIM).tolist()) for n, f in [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1)]]
    return rows, spark.createDataFrame(rows, "line_no long, field int, v array<double>")


def _rows_once_each(df):
    # Vectors are summed whole, not as one row per component.
    assert "Generate" not in df._jdf.queryExecution().toString()
    return df.collect()


def test_pooled_vectors_are_means(spark, weighted, monkeypatch):
    rows, df = weighted
    monkeypatch.setattr(sparse, "_weighted", lambda spark, base: df)
    got = {(r["line_no"], r["field"]): r["pooled"] for r in _rows_once_each(sparse.embed_lookup_pool(spark, ""))}
    assert set(got) == {(1, 0), (1, 1), (2, 0), (2, 1)}
    for (n, f), pooled in got.items():
        np.testing.assert_allclose(pooled, np.mean([v for a, b, v in rows if (a, b) == (n, f)], axis=0))


def test_second_order_term_sums_all_pairs(spark, weighted, monkeypatch):
    rows, df = weighted
    monkeypatch.setattr(sparse, "_weighted", lambda spark, base: df)
    for r in _rows_once_each(sparse.interact_second_order(spark, "")):
        v = [np.array(x) for n, _, x in rows if n == r["line_no"]]
        pairs = sum(a * b for i, a in enumerate(v) for b in v[i + 1:])
        np.testing.assert_allclose(r["interaction"], pairs, atol=1e-12)
        assert r["fm_term"] == pytest.approx(pairs.sum())


def test_pairs_of_fields_are_multiplied(spark, weighted, monkeypatch):
    rows, df = weighted
    monkeypatch.setattr(sparse, "_weighted", lambda spark, base: df)
    got = {(r["line_no"], r["field_i"], r["field_j"]): r["product"] for r in sparse.interact_pairwise(spark, "").collect()}
    assert set(got) == {(1, 0, 1), (2, 0, 1)}
    mean = {(n, f): np.mean([v for a, b, v in rows if (a, b) == (n, f)], axis=0) for n in (1, 2) for f in (0, 1)}
    for (n, i, j), product in got.items():
        assert product == pytest.approx(mean[n, i] @ mean[n, j])


def test_a_task_pools_a_bounded_number_of_lines(spark, tiny, monkeypatch):
    monkeypatch.setattr(sparse, "LINES_PER_TASK", 5, raising=False)
    products = sparse.interact_pairwise(spark, tiny).select("line_no", F.spark_partition_id().alias("task")).distinct().toPandas()
    assert products.line_no.is_unique
    assert products.task.value_counts().max() < 20 < len(products)
