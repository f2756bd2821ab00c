import numpy as np

from reelhouse import jobs
from reelhouse.plans.silver import silver_rows
from reelhouse.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from reelhouse.sources.tables import FeedTables


def _silver(spark, folder):
    t = FeedTables(spark, folder)
    return silver_rows(t.catalog_rows, t.snapshot_files).toPandas()


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = _silver(spark, folder)
    got = {r.column_name: r for r in jobs.profile_numeric_approx(spark, folder).collect()}
    for c in NUMERIC_COLUMNS:
        values = np.sort(exact[c].dropna().astype(float).to_numpy())
        n = len(values)
        assert got[c]["count"] == n
        for p, q in ((0.25, got[c].q25), (0.5, got[c].q50), (0.75, got[c].q75)):
            assert q in set(values)
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, p, q)


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = _silver(spark, folder)
    got = {r.column_name: r for r in jobs.profile_distinct_approx(spark, folder).collect()}
    assert set(got) == set(TEXT_COLUMNS)
    for c in TEXT_COLUMNS:
        want = exact[c].dropna().nunique()
        assert got[c].rows == len(exact)
        assert abs(got[c].approx_distinct - want) <= 0.05 * want, (c, got[c].approx_distinct, want)
