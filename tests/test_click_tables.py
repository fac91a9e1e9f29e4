import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldkit.operators.tokens import merged_pairs
from fieldkit.plans import clicklog


def test_drift_matches_a_direct_comparison(spark, odd):
    rows = clicklog.latest_impressions(clicklog.read_impressions(spark, odd)).collect()
    sides = {s: [r for r in rows if r["split"] == s] for s in ("train", "test")}
    got = {r["column"]: r for r in clicklog.split_drift(spark, odd).collect()}
    assert set(got) == {"age", "income", "bid_price", "site_id", "device", "ad_category"}
    for column, r in got.items():
        a, b = ([x[column] for x in sides[s]] for s in ("train", "test"))
        if column in ("age", "income", "bid_price"):
            x, y = (np.sort([float(v) for v in side if v is not None]) for side in (a, b))
            at = np.concatenate([x, y])
            expected = abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        else:
            x, y = Counter(a), Counter(b)
            expected = sum(abs(x[v] / len(a) - y[v] / len(b)) for v in x | y) / 2
        assert r["distance"] == pytest.approx(expected, abs=1e-9)
        assert r["train_missing"] == pytest.approx(sum(v is None for v in a) / len(a))
        assert r["test_missing"] == pytest.approx(sum(v is None for v in b) / len(b))


def test_test_rows_get_features_of_training_rows(spark, odd):
    rows = clicklog.current_impressions(spark, odd).collect()
    train, test = ([r for r in rows if r["split"] == s] for s in ("train", "test"))
    bids = defaultdict(list)
    for r in train:
        bids[r["user_id"]].append(r["bid_price"])
    edges = np.percentile([r["bid_price"] for r in train], [20, 40, 60, 80])
    got = {r["imp_id"]: r for r in clicklog.test_table_build(spark, odd).collect()}
    assert set(got) == {r["imp_id"] for r in test}
    for r in test:
        found, mine = got[r["imp_id"]], bids.get(r["user_id"], [])
        assert (found["user_mean_bid"] is None) == (not mine) and (found["user_std_bid"] is None) == (len(mine) < 2)
        assert not mine or math.isclose(found["user_mean_bid"], np.mean(mine), abs_tol=1e-9)
        assert len(mine) < 2 or math.isclose(found["user_std_bid"], np.std(mine, ddof=1), abs_tol=1e-9)
        assert found["bid_quintile"] == (edges <= r["bid_price"]).sum() and 0 <= found["cat_oof"] <= 1


def test_byte_pairs_merge_by_rank():
    ranks = {("l", "o"): 0, ("lo", "w"): 1, ("e", "r"): 2, ("a", "a"): 3}
    assert merged_pairs("lower", ranks) == ["low", "er"]
    assert merged_pairs("aaaaa", ranks) == ["aa", "aa", "a"]
    assert merged_pairs("x", ranks) == ["x"] and merged_pairs("", ranks) == []
