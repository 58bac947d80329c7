"""Forecasts: better than repeating the day before, and blind to the hours they are tested on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.forecast import activity_forecast, forecast_day
from gridpulse.plans import reports
from gridpulse.plans.common import cell_hour_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_beats_the_day_before(spark, folder, scratch):
    root = f"{data_root()}/{folder}"
    found = reports.activity_forecast(spark, root, scratch).toPandas()
    h = cell_hour_table(spark, root).toPandas()
    latest = h["timestamp"].max()
    for backtest, first in ((True, latest - dt.timedelta(hours=23)), (False, latest + dt.timedelta(hours=1))):
        part = found[found["backtest"] == backtest]
        cells = h[h["timestamp"] < first]["grid_id"].nunique()
        assert len(part) == 24 * cells == len(part.drop_duplicates(["grid_id", "timestamp"]))
        assert part["timestamp"].min() == first and part["timestamp"].max() == first + dt.timedelta(hours=23)
    assert found["forecast"].notna().all() and (found["forecast"] >= 0).all()
    values = h.set_index(["grid_id", "timestamp"])["total_activity"]
    test = found[found["backtest"] & found["actual"].notna()].copy()
    test["before"] = values.reindex(zip(test["grid_id"], test["timestamp"] - dt.timedelta(hours=24))).to_numpy()
    test = test.dropna(subset=["before"])
    ours, repeated = (test["forecast"] - test["actual"]).abs().sum(), (test["before"] - test["actual"]).abs().sum()
    assert ours <= 0.8 * repeated
    [stored] = spark.read.parquet(f"{scratch}/errors").collect()
    assert (stored.rows, stored.forecast_error, stored.day_before_error) == (len(test), pytest.approx(ours), pytest.approx(repeated))


def test_last_day_does_not_change_its_own_forecast(spark, sf001):
    h = cell_hour_table(spark, sf001).checkpoint()
    latest = h.agg(F.max("timestamp")).first()[0]
    last_day = F.col("timestamp") > F.lit(latest) - F.expr("INTERVAL 24 HOURS")
    changed = h.withColumn("total_activity", F.when(last_day, F.lit(1e6)).otherwise(F.col("total_activity")))

    def tests(df):
        return sorted((r.grid_id, r.timestamp, round(r.forecast, 6)) for r in activity_forecast(df, latest).where("backtest").collect())

    assert tests(h) == tests(changed)


def test_silent_and_single_row_cells_have_a_forecast(spark):
    # Made up: cell 1 has one row, cell 2 only zeros, cell 3 appears too late.
    start = dt.datetime(2026, 3, 4)
    rows = [(1, start - dt.timedelta(hours=30), 18, 6.0), (3, start, 0, 9.0)]
    rows += [(2, start - dt.timedelta(hours=k), (24 - k) % 24, 0.0) for k in range(1, 25)]
    h = spark.createDataFrame(rows, "grid_id int, timestamp timestamp_ntz, hour int, total_activity double")
    got = {(r.grid_id, r.timestamp.hour): r.forecast for r in forecast_day(h, start).collect()}
    assert got == {(c, k): v for c, v in ((1, 6.0), (2, 0.0)) for k in range(24)}
