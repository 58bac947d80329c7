"""Summary reports and geometry queries against reference SQL."""

import pytest

from gridpulse.plans import reports as r
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (r.daily_grid_activity, r.DAILY_GRID_ACTIVITY_SQL, ["date", "grid_id"]),
    (r.usage_summary, r.USAGE_SUMMARY_SQL, ["level", "date", "grid_id"]),
    (r.usage_kpis, r.USAGE_KPIS_SQL, None),
    (r.hourly_trend, r.HOURLY_TREND_SQL, ["hour"]),
    (r.dashboard_summary, r.DASHBOARD_SUMMARY_SQL, None),
    (r.network_summary, r.NETWORK_SUMMARY_SQL, None),
    (r.history_summary, r.HISTORY_SUMMARY_SQL, ["grid_id"]),
    (r.describe_columns, r.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    (r.grid_activity, r.GRID_ACTIVITY_SQL, ["grid_id", "timestamp"]),
    (r.series_gaps, r.SERIES_GAPS_SQL, ["grid_id"]),
    (r.grid_dimension, r.GRID_DIMENSION_QUERY_SQL, ["grid_id"]),
    (r.centroid_distance, r.CENTROID_DISTANCE_SQL, ["grid_id_a", "grid_id_b"]),
    (r.unmatched_grids, r.UNMATCHED_GRIDS_SQL, ["grid_id"]),
    (r.idle_grids, r.IDLE_GRIDS_SQL, ["grid_id"]),
    (r.neighbor_comparison, r.NEIGHBOR_COMPARISON_SQL, ["grid_id"]),
    (r.enrichment_coverage, r.ENRICHMENT_COVERAGE_SQL, None),
    (r.daily_grid_summary, r.DAILY_GRID_SUMMARY_SQL, ["date", "grid_id"]),
    (r.country_footprint, r.COUNTRY_FOOTPRINT_SQL, ["countrycode", "grid_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key, json_cols=("geometry",), rel=1e-8)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import numpy as np

    got = {row["column_name"]: row for row in r.approx_activity_quantiles(spark, sf001).collect()}
    h = connect(sf001).execute(f"WITH h AS ({r.with_views('SELECT * FROM h')}) SELECT * FROM h").df()
    for col, row in got.items():
        values = np.sort(h[col].dropna().to_numpy())
        n = len(values)
        assert row["count"] == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95"), (0.99, "q99")]:
            lo = np.searchsorted(values, row[name], side="left")
            hi = np.searchsorted(values, row[name], side="right")
            target = p * n
            assert lo - max(1, 0.001 * n) <= target <= hi + max(1, 0.001 * n), (col, name)
