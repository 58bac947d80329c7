"""Anomaly scoring, its reports and the rule alerts against reference SQL."""

import pytest

from gridpulse.plans import anomaly as a
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (a.scores, a.ANOMALY_SCORES_SQL, ["grid_id", "feature_timestamp"], ()),
    (a.anomaly_summary, a.ANOMALY_SUMMARY_SQL, ["direction"], ()),
    (a.rising_grids, a.RISING_GRIDS_SQL, ["rank"], ()),
    (a.top_anomalies_per_grid, a.TOP_ANOMALIES_PER_GRID_SQL, ["grid_id", "rank"], ()),
    (a.latest_per_grid, a.LATEST_PER_GRID_SQL, ["grid_id"], ()),
    (a.daily_median_rule, a.DAILY_MEDIAN_RULE_SQL, ["grid_id", "timestamp"], ()),
    (a.threshold_sensitivity, a.THRESHOLD_SENSITIVITY_SQL, ["cutoff"], ()),
    (a.incremental_anomaly_scoring, a.INCREMENTAL_ANOMALY_SCORING_SQL, ["grid_id", "feature_timestamp"], ()),
    (a.rule_alerts_job, a.RULE_ALERTS_SQL, ["grid_id", "timestamp", "alert_type"], ()),
    (a.alert_summary, a.ALERT_SUMMARY_SQL, ["alert_type"], ()),
]


@pytest.mark.parametrize("fn,sql,key,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, ignore, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key, ignore=ignore, rel=1e-8)


def test_scoring_job_upsert_is_idempotent(spark, sf0001, scratch):
    table = f"{scratch}/scores"
    first = a.anomaly_scoring_job(spark, sf0001, table=table)
    n = first.count()
    again = a.anomaly_scoring_job(spark, sf0001, table=table)
    assert again.count() == n
    assert again.select("grid_id", "feature_timestamp").distinct().count() == n


def test_incremental_scoring_keeps_old_rows(spark, sf001, scratch):
    table = f"{scratch}/inc"
    out = a.incremental_anomaly_scoring(spark, sf001, table=table)
    keys = out.select("grid_id", "feature_timestamp")
    assert keys.distinct().count() == out.count()
    full = a.scores(spark, sf001)
    assert out.count() == full.count()
    # A third run with no new data changes nothing.
    before = sorted(map(tuple, out.collect()))
    a.run_incremental_scoring(spark, a.cell_hour_table(spark, sf001), table)
    after = sorted(map(tuple, spark.read.parquet(table).select(*out.columns).collect()))
    assert before == after


def test_approx_baseline_rank_error(spark, sf001):
    import numpy as np

    got = a.approx_anomaly_baseline(spark, sf001).toPandas()
    h = connect(sf001).execute(a.with_views("SELECT grid_id, timestamp, hour, total_activity FROM h")).df()
    merged = got.merge(h, left_on=["grid_id", "feature_timestamp"], right_on=["grid_id", "timestamp"])
    for (_, _), grp in merged.groupby(["grid_id", "hour"]):
        vals = np.sort(grp["total_activity"].to_numpy())
        n = len(vals)
        b = grp["baseline_value"].iloc[0]
        assert (grp["baseline_value"] == b).all()
        pos = np.searchsorted(vals, b)
        assert vals[min(pos, n - 1)] == b
        assert abs(pos - (n - 1) / 2) <= max(1, int(np.ceil(0.01 * n))) + 1
