"""Features and next-hour risk against reference SQL, plus leakage and training checks."""

import pytest

from gridpulse.plans import features as fp
from gridpulse.plans import risk as rp
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (fp.rolling_features_6, fp.ROLLING_FEATURES_6_SQL, ["grid_id", "timestamp"], ()),
    (fp.feature_refresh, fp.FEATURE_REFRESH_SQL, ["grid_id"], ("created_at",)),
    (fp.features_as_of, fp.FEATURES_AS_OF_SQL, ["grid_id"], ()),
    (fp.feature_freshness, fp.FEATURE_FRESHNESS_SQL, ["grid_id"], ()),
    (fp.rolling_features_24, fp.ROLLING_FEATURES_24_SQL, ["grid_id", "timestamp"], ()),
    (fp.rolling_feature_table, fp.ROLLING_FEATURE_TABLE_SQL, ["grid_id", "feature_timestamp"], ()),
    (fp.feature_correlation, fp.FEATURE_CORRELATION_SQL, ["feature"], ()),
    (fp.leakage_audit, fp.LEAKAGE_AUDIT_SQL, None, ()),
    (rp.risk_batch_scoring_job, rp.RISK_BATCH_SCORING_SQL, ["grid_id", "feature_timestamp"], ()),
    (rp.align_next_hour, rp.ALIGN_NEXT_HOUR_SQL, ["grid_id", "timestamp"], ()),
    (rp.model_vs_rule, rp.MODEL_VS_RULE_SQL, ["category"], ()),
    (rp.signal_agreement, rp.SIGNAL_AGREEMENT_SQL, ["model", "anomaly", "rule"], ()),
    (rp.risk_attention_report, rp.RISK_ATTENTION_REPORT_SQL, ["rank"], ()),
    (rp.model_catalog, rp.MODEL_CATALOG_SQL, ["model_version"], ()),
    (rp.predict_risk, rp.PREDICT_RISK_SQL, ["request_id"], ()),
]


@pytest.mark.parametrize("fn,sql,key,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, ignore, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key, ignore=ignore, rel=1e-7, abs_tol=1e-7)


def test_leaky_features_are_caught(spark, sf001):
    from gridpulse.operators import features as f
    from gridpulse.plans.common import cell_hour_table

    h = cell_hour_table(spark, sf001)
    assert f.leakage_audit(h).count() == 0
    assert f.leakage_audit(h, features=f.look_ahead_features).count() > 0


def test_trailing_snapshot_equals_as_of(spark, sf001):
    """The per-row trailing snapshot at a cell's last row <= t equals features_as_of(t)."""
    import datetime as dt

    from pyspark.sql import functions as F

    from gridpulse.operators import features as f
    from gridpulse.plans.common import cell_hour_table

    h = cell_hour_table(spark, sf001)
    t = dt.datetime(2026, 3, 4, 7)
    want = {r.grid_id: r for r in f.features_as_of(h, as_of=t).collect()}
    trail = f.trailing_snapshot(h).where(F.col("timestamp") <= F.lit(t))
    last = trail.groupBy("grid_id").agg(F.max_by(F.struct(*f.SNAPSHOT_FEATURES), "timestamp").alias("s")).collect()
    assert len(last) == len(want)
    for row in last:
        w = want[row.grid_id]
        for c in f.SNAPSHOT_FEATURES:
            assert row.s[c] == pytest.approx(w[c], rel=1e-9, abs=1e-12), c
