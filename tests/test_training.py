"""Model training: Spark's fit equals an independent Newton solution of the same objective."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.operators import features, risk
from gridpulse.plans import risk as rp
from gridpulse.plans.common import cell_hour_table
from gridpulse.sources.store import latest_release, read_release, write_release
from gridpulse.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_matches, connect


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Minimise 0.5 |w|^2 + sum log-loss with an unpenalised intercept (last entry)."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xb @ w)))
        grad = xb.T @ (p - y) + reg @ w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


@pytest.mark.parametrize("version", ["v2", "v1"])
def test_fit_matches_newton(spark, sf001, scratch, version):
    h = cell_hour_table(spark, sf001)
    if version == "v2":
        split, feats, q = risk.chronological_split(risk.training_rows(h)), features.ROLLING6_FEATURES, 0.95
        coefs = rp.risk_model_training(spark, sf001, out=scratch)
    else:
        split, feats, q = risk.split_rows_v1(h), features.SNAPSHOT_FEATURES, 0.90
        coefs = rp.risk_training_v1(spark, sf001, out=scratch)
        # The dates come from all cell-hours, whether their features are complete or not.
        dates = sorted(r.date for r in h.select("date").distinct().collect())
        assert {(r.date, r.split) for r in split.select("date", "split").distinct().collect()} <= {
            *((d, "train") for d in dates[:6]), (dates[6], "test")
        }
    train = split.where(F.col("split") == "train").toPandas()
    thr = np.quantile(train["next_total_activity"].to_numpy(), q)
    x = train[list(feats)].to_numpy(dtype=float)
    y = (train["next_total_activity"].to_numpy() > thr).astype(float)
    want = newton_logistic(x, y)
    got = {r.term: r.coefficient for r in coefs.collect()}
    assert list(got) == [*feats, "intercept"]
    for term, w in zip([*feats, "intercept"], want):
        assert got[term] == pytest.approx(w, rel=1e-3, abs=1e-6), term
    meta = spark.read.text(f"{scratch}/metadata").collect()[0][0]
    assert '"label_threshold"' in meta
    ev = spark.read.parquet(f"{scratch}/evaluation").collect()[0]
    evaluated = ev.tn + ev.fp + ev.fn + ev.tp
    assert evaluated == split.where(F.col("split") == "test").count() > 0


def test_overlapping_split_fails(spark):
    import datetime as dt

    rows = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "train"), (dt.date(2026, 3, 2), "test")], "date date, split string"
    )
    with pytest.raises(ValueError):
        risk.check_no_overlap(rows)


def test_release_makes_one_active_model_and_scores_with_it(spark, sf001, scratch):
    terms = rp.model_release(spark, sf001, work=scratch).toPandas()
    stored = read_release(spark, f"{scratch}/model_registry")
    before = read_table(spark, sf001, "model_registry")
    states = {r.model_version: r.status for r in stored.collect()}
    assert states == {"lr_v1": "retired", "lr_v2": "retired", "lr_v3": "failed", "lr_v4": "active"}
    kept = [c for c in before.columns if c != "status"]
    assert before.select(kept).exceptAll(stored.select(kept)).count() == 0
    assert set(terms["model_version"]) == {"lr_v1", "lr_v2", "lr_v4"}
    trained = {r.term: r.coefficient for r in rp.risk_model_training(spark, sf001).collect()}
    new = terms[terms["model_version"] == "lr_v4"].set_index("term")["coefficient"].to_dict()
    assert list(new) == list(trained)
    assert new == pytest.approx(trained, rel=1e-3)
    scored = spark.read.parquet(f"{scratch}/network_risk_scores")
    assert [r.model_version for r in scored.select("model_version").distinct().collect()] == ["lr_v4"]
    # The version exists now, so a second release of it fails and changes nothing.
    with pytest.raises(ValueError):
        rp.model_release(spark, sf001, work=scratch)
    assert latest_release(spark, f"{scratch}/model_registry") == 2


def test_failed_training_leaves_the_registry(spark, sf001, scratch):
    write_release(read_table(spark, sf001, "model_registry"), f"{scratch}/registry")
    nothing = cell_hour_table(spark, sf001).limit(0)
    with pytest.raises(ValueError):
        rp.run_model_release(spark, nothing, f"{scratch}/registry", scratch, "lr_v9")
    assert latest_release(spark, f"{scratch}/registry") == 1


def test_unfinished_release_is_not_read(spark, scratch):
    write_release(spark.range(1), f"{scratch}/t")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/release-000002")
    assert read_release(spark, f"{scratch}/t").count() == 1


def test_unknown_version_is_an_error(spark, sf001):
    assert rp.model_catalog(spark, sf001, "lr_v2").count() == 1
    for missing in ("lr_v3", "LR_V2 ", "v9"):
        with pytest.raises(KeyError):
            rp.model_catalog(spark, sf001, missing)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_reference_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(rp.model_backtest(spark, root), connect(root), rp.MODEL_BACKTEST_SQL, key=["model_version"])


def test_backtest_of_history_too_short_for_features_is_zero(spark, sf001):
    found = risk.model_backtest(cell_hour_table(spark, sf001).limit(0), read_table(spark, sf001, "model_registry")).collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)] * 2
