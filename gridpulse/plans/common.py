"""Shared inputs of the jobs: the cell-hour table and the cell dimension from a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import as_timestamp, floor_literal_hour, to_datetime
from gridpulse.operators.geo import grid_dimension
from gridpulse.operators.rollup import cell_hours
from gridpulse.session import shared_dir
from gridpulse.sources.tables import read_table


def raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_raw")


def cell_hour_table(spark: SparkSession, root: str, until: dt.datetime | None = None) -> DataFrame:
    """The cell-hour table built from ``activity_raw`` under ``root``.

    ``until`` (an hour) keeps cell-hours up to and including it.  The bound is
    applied to the raw ``datetime`` (``datetime < until + 1 hour``), which is
    equivalent after flooring and is pushed down to the Parquet scan.
    """
    source = raw(spark, root)
    if until is not None:
        source = source.where(F.col("datetime") < as_timestamp(until + dt.timedelta(hours=1)))
    return cell_hours(source)


def latest_hour(spark: SparkSession, root: str) -> dt.datetime | None:
    """The latest hour of the cell-hour table (None when it is empty).

    ``max`` over the rollup's grouping key needs no shuffle: each task sends
    one partial value, and only that one value reaches the driver.
    """
    return cell_hour_table(spark, root).agg(F.max("timestamp")).first()[0]


def one_hour(spark: SparkSession, root: str, as_of=None) -> tuple[DataFrame, dt.datetime | None]:
    """The cell-hour rows of one hour and that hour: ``as_of`` floored, or the latest hour.

    The hour is applied to the raw scan as a literal ``datetime`` range, which
    Parquet uses to skip row groups and files of other hours, so only that
    hour's raw rows are read beyond the scan for the latest hour.  The hour is
    None (and the rows empty) when the table has no rows.
    """
    hour = floor_literal_hour(to_datetime(as_of)) if as_of is not None else latest_hour(spark, root)
    source = raw(spark, root)
    if hour is None:
        return cell_hours(source.limit(0)), None
    in_hour = (F.col("datetime") >= as_timestamp(hour)) & (
        F.col("datetime") < as_timestamp(hour + dt.timedelta(hours=1))
    )
    return cell_hours(source.where(in_hour)), hour


def one_day(spark: SparkSession, root: str, date=None) -> tuple[DataFrame, dt.date | None]:
    """The cell-hour rows of one date and that date: ``date``, or the latest date.

    As :func:`one_hour`, the date reaches the raw scan as a literal range.
    """
    if date is not None:
        day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    else:
        latest = latest_hour(spark, root)
        day = None if latest is None else latest.date()
    source = raw(spark, root)
    if day is None:
        return cell_hours(source.limit(0)), None
    start = dt.datetime(day.year, day.month, day.day)
    in_day = (F.col("datetime") >= as_timestamp(start)) & (
        F.col("datetime") < as_timestamp(start + dt.timedelta(days=1))
    )
    return cell_hours(source.where(in_day)), day


def materialized_cell_hours(spark: SparkSession, root: str) -> DataFrame:
    """The cell-hour table computed once and written to the shared checkpoint folder.

    Reports that join several views of the table (scores, features, risk,
    latest activity) read this copy instead of rolling raw activity up again
    in each branch; the copy is about a sixth of the raw volume, and losing an
    executor afterwards never sends a task back to the raw files.
    """
    return checkpointed(spark, cell_hour_table(spark, root))


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder (lineage cut)."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def dimension(spark: SparkSession, root: str) -> DataFrame:
    return grid_dimension(read_table(spark, root, "grid_features"))


def cell_hours_sql(source: str = "activity_raw") -> str:
    """DuckDB SQL of the cell-hour table over a raw relation (reference statement for tests)."""
    return _CELL_HOURS_TEMPLATE.replace("activity_raw", source)


_CELL_HOURS_TEMPLATE = """
SELECT grid_id, timestamp, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
       sms_in, sms_out, call_in, call_out, internet_activity,
       sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
       sms_in + sms_out + call_in + call_out + internet_activity AS total_activity,
       CASE WHEN sms_in + sms_out + call_in + call_out + internet_activity > 0
            THEN internet_activity / (sms_in + sms_out + call_in + call_out + internet_activity)
            ELSE 0 END AS internet_share
FROM (
  SELECT CellID AS grid_id, date_trunc('hour', datetime) AS timestamp,
         sum(coalesce(CASE WHEN isnan(smsin) THEN NULL ELSE smsin END, 0)) AS sms_in,
         sum(coalesce(CASE WHEN isnan(smsout) THEN NULL ELSE smsout END, 0)) AS sms_out,
         sum(coalesce(CASE WHEN isnan(callin) THEN NULL ELSE callin END, 0)) AS call_in,
         sum(coalesce(CASE WHEN isnan(callout) THEN NULL ELSE callout END, 0)) AS call_out,
         sum(coalesce(CASE WHEN isnan(internet) THEN NULL ELSE internet END, 0)) AS internet_activity
  FROM activity_raw
  WHERE CellID IS NOT NULL AND datetime IS NOT NULL
    AND NOT (coalesce(smsin < 0, false) OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false)
             OR coalesce(callout < 0, false) OR coalesce(internet < 0, false))
  GROUP BY 1, 2
)
"""

#: The cell-hour table over ``activity_raw``, composed into other reference statements.
CELL_HOURS_SQL = cell_hours_sql()

#: DuckDB SQL of the cell dimension over ``grid_features``.
GRID_DIMENSION_SQL = """
WITH picked AS (
  SELECT properties.cellId AS grid_id, arg_min(geometry, id) AS geometry
  FROM grid_features WHERE properties.cellId IS NOT NULL GROUP BY 1
), ring AS (
  SELECT grid_id, geometry,
         CASE WHEN geometry IS NOT NULL AND geometry.type = 'Polygon'
                   AND coalesce(len(geometry.coordinates) > 0, false)
                   AND coalesce(len(geometry.coordinates[1]) > 0, false)
              THEN geometry.coordinates[1] END AS r
  FROM picked
), pts AS (
  SELECT grid_id, geometry,
         CASE WHEN len(r) > 1 AND r[1] = r[len(r)] THEN r[1:len(r) - 1] ELSE r END AS p
  FROM ring
)
SELECT grid_id,
       list_avg(list_transform(p, lambda x: x[1])) AS centroid_lon,
       list_avg(list_transform(p, lambda x: x[2])) AS centroid_lat,
       CASE WHEN geometry IS NULL THEN NULL ELSE CAST(to_json(geometry) AS VARCHAR) END AS geometry
FROM pts
"""


def with_views(body: str) -> str:
    """Prefix a reference statement with the cell-hour and dimension views."""
    return f"WITH h AS ({CELL_HOURS_SQL}), dim AS ({GRID_DIMENSION_SQL})\n{body}"
