"""The cell-hour panel: one row per cell and hour, summed over country codes.

This is the central table of the library (called ``h`` in docstrings).  The
rollup is a hash aggregate keyed on ``(grid_id, timestamp)`` with a partial
(map-side) aggregation before the shuffle, so a cell whose raw rows are heavily
skewed still ships at most one partial row per task and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, floor_hour
from gridpulse.operators.clean import clean

#: Columns of the cell-hour table, in order.
CELL_HOUR_COLUMNS = (
    "grid_id",
    "timestamp",
    "date",
    "hour",
    *MEASURES,
    "total_sms",
    "total_calls",
    "total_activity",
    "internet_share",
)

KPI_COLUMNS = ("total_sms", "total_calls", "total_activity", "internet_share")


def activity_kpis(df: DataFrame) -> DataFrame:
    """Totals and the internet share of a row with the five measures."""
    total = F.col("sms_in") + F.col("sms_out") + F.col("call_in") + F.col("call_out") + F.col("internet_activity")
    return df.withColumns(
        {
            "total_sms": F.col("sms_in") + F.col("sms_out"),
            "total_calls": F.col("call_in") + F.col("call_out"),
            "total_activity": total,
        }
    ).withColumn(
        "internet_share",
        F.when(
            F.col("total_activity") > 0, F.try_divide(F.col("internet_activity"), F.col("total_activity"))
        ).otherwise(F.lit(0.0)),
    )


def time_features(df: DataFrame, ts: str = "timestamp", weekday_names: bool = False) -> DataFrame:
    """Calendar date, hour of day and weekday (Sunday = 1, or the English name)."""
    weekday: Column = F.date_format(ts, "EEEE") if weekday_names else F.dayofweek(ts)
    return df.withColumns({"date": F.to_date(ts), "hour": F.hour(ts), "day_of_week": weekday})


def grid_hour_rollup(curated: DataFrame) -> DataFrame:
    """Sum the measures of cleaned rows per cell and hour; derive date, hour and KPIs.

    Timestamps are floored to the hour first, so rows stamped minutes past the
    hour land in their hour instead of forming extra keys.
    """
    summed = curated.groupBy(F.col("grid_id"), floor_hour("timestamp").alias("timestamp")).agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    return time_features(activity_kpis(summed)).select(*CELL_HOUR_COLUMNS)


def cell_hours(raw: DataFrame) -> DataFrame:
    """Raw activity to the cell-hour table: quarantine, fill, roll up."""
    return grid_hour_rollup(clean(raw))
