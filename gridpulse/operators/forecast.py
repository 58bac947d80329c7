"""Hourly activity forecasts per cell, with a test on the last known day.

A forecast is the cell's latest daily level times the usual shape of a day.
The shape is half the cell's own and half that of the whole network: a cell has
only a few days behind each hour, and one burst among them would otherwise
come back every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.columns import as_timestamp

#: Days of history behind a forecast: each weekday once.
HISTORY_DAYS = 7


def forecast_day(h: DataFrame, start: dt.datetime) -> DataFrame:
    """Expected total activity of every known cell for the 24 hours from ``start`` on.

    Only rows before ``start`` are read; cells without one have no forecast.
    ``forecast`` is never NULL or negative.
    """
    back = F.timestamp_diff("HOUR", F.col("timestamp"), as_timestamp(start)) - 1
    seen = h.where(F.col("timestamp") < as_timestamp(start)).select(
        "grid_id", "hour", "total_activity", F.floor(back / 24).alias("_day")
    )
    # Cells that went silent long ago keep the level of their last day with rows.
    days = seen.groupBy("grid_id", "_day").agg(F.avg("total_activity").alias("_mean"))
    level = days.groupBy("grid_id").agg(F.min_by("_mean", "_day").alias("_level"))

    recent = seen.where(F.col("_day") < HISTORY_DAYS).join(days, ["grid_id", "_day"])
    shapes = recent.select("grid_id", "hour", F.try_divide("total_activity", "_mean").alias("_shape"))
    own = shapes.groupBy("grid_id", "hour").agg(F.percentile("_shape", 0.5).alias("_own"))
    # A sketch of bounded size per hour of day, whatever the number of cells.
    network = shapes.groupBy("hour").agg(F.percentile_approx("_shape", 0.5).alias("_network"))

    ahead = F.explode(F.sequence(as_timestamp(start), as_timestamp(start + dt.timedelta(hours=23)), F.expr("INTERVAL 1 HOUR")))
    wanted = level.select("grid_id", "_level", ahead.alias("timestamp")).withColumn("hour", F.hour("timestamp"))
    joined = wanted.join(F.broadcast(network), "hour", "left").join(own, ["grid_id", "hour"], "left")
    usual = F.coalesce(F.col("_network"), F.lit(1.0))
    shape = (F.coalesce(F.col("_own"), usual) + usual) / 2
    return joined.select("grid_id", "timestamp", (F.col("_level") * shape).alias("forecast"))


def activity_forecast(h: DataFrame, latest: dt.datetime) -> DataFrame:
    """Forecasts of the 24 hours after ``latest`` and, as a test, of the 24 hours ending with it.

    The test sees no row of the hours it forecasts.
    """
    hour = dt.timedelta(hours=1)
    test = forecast_day(h, latest - 23 * hour).withColumn("backtest", F.lit(True))
    live = forecast_day(h, latest + hour).withColumn("backtest", F.lit(False))
    known = h.select("grid_id", "timestamp", F.col("total_activity").alias("actual"))
    return test.unionByName(live).join(known, ["grid_id", "timestamp"], "left").select(
        "grid_id", "timestamp", "backtest", "forecast", "actual"
    )


def forecast_errors(forecasts: DataFrame, h: DataFrame) -> DataFrame:
    """Summed absolute error of the test, beside that of repeating the value of 24 hours earlier."""
    before = h.select("grid_id", (F.col("timestamp") + F.expr("INTERVAL 24 HOURS")).alias("timestamp"), F.col("total_activity").alias("_before"))
    judged = forecasts.where(F.col("backtest") & F.col("actual").isNotNull()).join(before, ["grid_id", "timestamp"])

    def error(guess: str):
        return F.coalesce(F.sum(F.abs(F.col(guess) - F.col("actual"))), F.lit(0.0))

    return judged.agg(
        F.count(F.lit(1)).alias("rows"), error("forecast").alias("forecast_error"), error("_before").alias("day_before_error")
    )
