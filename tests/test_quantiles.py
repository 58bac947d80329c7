"""Exact percentiles: ties, groups and independence of planner settings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_equals_numpy_with_mostly_equal_values(spark, reuse):
    rows = spark.range(20_000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 5 == 0, F.hash("id") / 1e6).otherwise(0.0).alias("v")
    )
    held = rows.toPandas()
    probs = [0.0, 0.05, 0.25, 0.9, 0.999, 1.0]
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        grouped = {(row.g, row.p): row.value for row in exact_percentiles(rows, "v", probs, ["g"]).collect()}
        whole = {row.p: (row.n, row.value) for row in exact_percentiles(rows, "v", probs).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert len(grouped) == 18
    for (group, p), value in grouped.items():
        assert value == pytest.approx(np.quantile(held.v[held.g == group], p))
    assert whole == {p: (20_000, pytest.approx(np.quantile(held.v, p))) for p in probs}


def test_null_values_and_small_groups(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), ("c", 1.0), ("c", 2.0)], "g string, v double")
    got = {(row.g, row.n, row.value) for row in exact_percentiles(rows, "v", [0.5], ["g"]).collect()}
    assert got == {("a", 1, 1.0), ("c", 2, 1.5)}
