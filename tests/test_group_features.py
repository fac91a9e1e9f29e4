import pytest

from fieldkit.plans import clicklog
from oracle import check_job

CASES = [
    ("impressions_latest", clicklog.impressions_latest, clicklog.LATEST_IMPRESSIONS_SQL),
    ("group_min_max", clicklog.group_min_max, clicklog.USER_BID_RANGE_SQL),
    ("group_mean", clicklog.group_mean, clicklog.SITE_MEAN_INCOME_SQL),
    ("group_median", clicklog.group_median, clicklog.SITE_MEDIAN_BID_SQL),
    ("group_mode", clicklog.group_mode, clicklog.USER_MODE_DEVICE_SQL),
    ("group_entropy", clicklog.group_entropy, clicklog.USER_CATEGORY_ENTROPY_SQL),
    ("group_std_var", clicklog.group_std_var, clicklog.SITE_BID_SPREAD_SQL),
    ("group_skew", clicklog.group_skew, clicklog.SITE_BID_SKEW_SQL),
    ("group_kurtosis", clicklog.group_kurtosis, clicklog.SITE_BID_KURTOSIS_SQL),
    ("group_size_frequency", clicklog.group_size_frequency, clicklog.SITE_SIZE_FREQUENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_matches_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    check_job(spark, base, job, sql, ["imp_id"], rtol=1e-6, atol=1e-9)
