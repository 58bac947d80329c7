"""Summary reports over a table folder, with their reference statements (DuckDB)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import RAW_MEASURES
from gridpulse.operators import forecast, geo, reports
from gridpulse.operators.clean import clean
from gridpulse.plans.common import cell_hour_table, checkpointed, dimension, materialized_cell_hours, one_hour, with_views
from gridpulse.session import new_work_dir
from gridpulse.sources.tables import read_table


def daily_grid_activity(spark: SparkSession, root: str) -> DataFrame:
    """Total activity per cell and calendar date."""
    return reports.daily_grid_activity(cell_hour_table(spark, root))


def usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """SMS, call and total sums by date and by cell."""
    return reports.usage_summary(cell_hour_table(spark, root))


def usage_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline usage numbers in one row."""
    return reports.usage_kpis(cell_hour_table(spark, root))


def hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total activity by hour of day with the peak hour flagged."""
    return reports.hourly_trend(cell_hour_table(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard header."""
    return reports.dashboard_summary(cell_hour_table(spark, root))


def network_summary(spark: SparkSession, root: str, from_dt=None, to_dt=None, as_of=None) -> DataFrame:
    """Network totals, peak hour and top cell over a time range."""
    return reports.network_summary(cell_hour_table(spark, root), from_dt=from_dt, to_dt=to_dt, as_of=as_of)


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the cell-hour table the geometry join covers: rows, matched and unmatched cells, coverage %."""
    return geo.enrichment_coverage(cell_hour_table(spark, root), geo.polygon_geometry(read_table(spark, root, "grid_features")))


def daily_grid_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and date: totals, mean and peak hour, and the dominant service."""
    return reports.daily_grid_summary(cell_hour_table(spark, root))


def activity_forecast(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every cell's next 24 hours, and the last 24 known hours as a test of the method.

    ``<work>/errors`` holds the test's error and that of repeating the day before.
    """
    work = work or new_work_dir(spark, "forecast")
    h = materialized_cell_hours(spark, root)
    latest = h.agg(F.max("timestamp")).first()[0] or dt.datetime(1970, 1, 1)  # without rows any hour gives an empty result
    found = checkpointed(spark, forecast.activity_forecast(h, latest))
    forecast.forecast_errors(found, h).write.mode("overwrite").parquet(f"{work}/errors")
    return found


def country_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Where the callers of each country gather, by cell."""
    return reports.country_footprint(clean(read_table(spark, root, "activity_raw")))


def history_summary(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Summary of each cell's last 24 rows with a trend word."""
    return reports.history_summary(cell_hour_table(spark, root), n=n)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the main measures."""
    return reports.describe_columns(cell_hour_table(spark, root))


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of the main measures."""
    return reports.approx_quantiles(cell_hour_table(spark, root))


def grid_activity(spark: SparkSession, root: str, grid_ids=None, as_of=None, from_dt=None, to_dt=None,
                  date=None, hour=None) -> DataFrame:
    """Recent hourly series of every known cell (default: the last 24 rows)."""
    return reports.grid_activity(
        cell_hour_table(spark, root), dimension(spark, root), grid_ids=grid_ids, as_of=as_of,
        from_dt=from_dt, to_dt=to_dt, date=date, hour=hour,
    )


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Steps other than one hour in each cell's series."""
    return reports.series_gaps(cell_hour_table(spark, root))


def grid_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The cell dimension: polygon text and centroid per cell."""
    return dimension(spark, root)


def centroid_distance(spark: SparkSession, root: str) -> DataFrame:
    """Centroid distances of every east and north neighbour pair."""
    return geo.centroid_distance(dimension(spark, root))


def unmatched_grids(spark: SparkSession, root: str) -> DataFrame:
    """Active cells without a feature in the geometry file."""
    return geo.unmatched_grids(cell_hour_table(spark, root), read_table(spark, root, "grid_features"))


def idle_grids(spark: SparkSession, root: str) -> DataFrame:
    """Known cells that never show activity."""
    return geo.idle_grids(read_table(spark, root, "grid_features"), cell_hour_table(spark, root))


def neighbor_comparison(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each cell against the mean of its lattice neighbours at the latest hour."""
    return geo.neighbor_comparison(one_hour(spark, root, as_of)[0])


DAILY_GRID_ACTIVITY_SQL = with_views(
    "SELECT date, grid_id, sum(total_activity) AS daily_activity, count(*) AS hours FROM h GROUP BY 1, 2"
)

USAGE_SUMMARY_SQL = with_views(
    """SELECT 'date' AS level, date, NULL::INTEGER AS grid_id, sum(total_sms) AS total_sms,
       sum(total_calls) AS total_calls, sum(total_activity) AS total_activity, count(*) AS rows FROM h GROUP BY date
UNION ALL
SELECT 'cell', NULL::DATE, grid_id, sum(total_sms), sum(total_calls), sum(total_activity), count(*) FROM h GROUP BY grid_id"""
)

USAGE_KPIS_SQL = with_views(
    """, hours AS (SELECT hour, sum(total_activity) AS t FROM h GROUP BY 1),
cells AS (SELECT grid_id, sum(total_activity) AS t FROM h GROUP BY 1)
SELECT (SELECT sum(t) FROM hours) AS grand_total, (SELECT avg(t) FROM hours) AS mean_hourly_total,
       (SELECT hour FROM hours ORDER BY t DESC, hour LIMIT 1) AS busiest_hour,
       (SELECT max(t) FROM hours) AS busiest_hour_total,
       (SELECT grid_id FROM cells ORDER BY t DESC, grid_id LIMIT 1) AS busiest_grid_id,
       (SELECT max(t) FROM cells) AS busiest_grid_total"""
)

HOURLY_TREND_SQL = with_views(
    """, per_hour AS (SELECT hour, sum(total_activity) AS total_activity, count(*) AS cell_hours FROM h GROUP BY 1)
SELECT hour, total_activity, cell_hours,
       row_number() OVER (ORDER BY total_activity DESC, hour) = 1 AS is_peak FROM per_hour"""
)

DASHBOARD_SUMMARY_SQL = with_views(
    """SELECT count(*) AS rows, count(DISTINCT grid_id) AS grids, sum(total_sms) AS total_sms,
       sum(total_calls) AS total_calls, sum(total_activity) AS total_activity FROM h"""
)

NETWORK_SUMMARY_SQL = with_views(
    """, hours AS (SELECT hour, sum(total_activity) AS t FROM h GROUP BY 1),
cells AS (SELECT grid_id, sum(total_activity) AS t FROM h GROUP BY 1)
SELECT (SELECT min(timestamp) FROM h) AS from_ts, (SELECT max(timestamp) FROM h) AS to_ts,
       (SELECT sum(total_activity) FROM h) AS total_activity, (SELECT count(DISTINCT grid_id) FROM h) AS active_grids,
       (SELECT hour FROM hours ORDER BY t DESC, hour LIMIT 1) AS peak_hour,
       (SELECT max(t) FROM hours) AS peak_hour_activity,
       (SELECT grid_id FROM cells ORDER BY t DESC, grid_id LIMIT 1) AS top_grid_id,
       (SELECT max(t) FROM cells) AS top_grid_activity"""
)

HISTORY_SUMMARY_SQL = with_views(
    """, recent AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) AS rn FROM h
), agg AS (
  SELECT grid_id, count(*) AS rows, avg(total_activity) AS mean_activity, max(total_activity) AS peak_activity,
         min(total_activity) AS min_activity, max(CASE WHEN rn = 1 THEN total_activity END) AS latest_activity,
         max(total_sms) AS peak_sms, max(total_calls) AS peak_calls, max(internet_activity) AS peak_internet
  FROM recent WHERE rn <= 24 GROUP BY grid_id
)
SELECT grid_id, rows, mean_activity, peak_activity, min_activity, latest_activity,
       round(latest_activity - mean_activity, 2) AS latest_minus_mean, peak_sms, peak_calls, peak_internet,
       CASE WHEN abs(latest_activity - mean_activity) < 0.2 * mean_activity THEN 'Stable'
            WHEN latest_activity > mean_activity THEN 'Spiking' ELSE 'Dropping' END AS trend
FROM agg"""
)

_DESCRIBE_ONE = """SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM h"""

DESCRIBE_COLUMNS_SQL = with_views(
    "\nUNION ALL\n".join(_DESCRIBE_ONE.format(c=c) for c in reports.DESCRIBED)
)

GRID_ACTIVITY_SQL = with_views(
    """, recent AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) AS rn
  FROM h WHERE grid_id IN (SELECT grid_id FROM dim)
)
SELECT grid_id, timestamp, sms_in, sms_out, call_in, call_out, internet_activity,
       total_sms, total_calls, total_activity, internet_share FROM recent WHERE rn <= 24"""
)

SERIES_GAPS_SQL = with_views(
    """, steps AS (
  SELECT grid_id, timestamp,
         epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY grid_id ORDER BY timestamp)) AS step FROM h
)
SELECT grid_id, count(*) AS rows, count(*) FILTER (WHERE step IS NOT NULL AND step <> 3600) AS gaps,
       CAST(floor(max(step) / 3600) AS BIGINT) AS max_step_hours, min(timestamp) AS first_hour,
       max(timestamp) AS last_hour FROM steps GROUP BY grid_id"""
)

GRID_DIMENSION_QUERY_SQL = with_views("SELECT grid_id, centroid_lon, centroid_lat, geometry FROM dim")

CENTROID_DISTANCE_SQL = with_views(
    """, located AS (SELECT * FROM dim WHERE centroid_lon IS NOT NULL AND centroid_lat IS NOT NULL)
SELECT a.grid_id AS grid_id_a, b.grid_id AS grid_id_b,
       CASE WHEN b.grid_id = a.grid_id + 1 THEN 'EAST' ELSE 'NORTH' END AS direction,
       sqrt((a.centroid_lon - b.centroid_lon) ^ 2 + (a.centroid_lat - b.centroid_lat) ^ 2) AS distance_deg
FROM located a JOIN located b
  ON (b.grid_id = a.grid_id + 1 AND floor((a.grid_id - 1) / 100) = floor((b.grid_id - 1) / 100))
  OR b.grid_id = a.grid_id + 100"""
)

UNMATCHED_GRIDS_SQL = with_views(
    """SELECT grid_id, count(*) AS active_hours, sum(total_activity) AS total_activity FROM h
WHERE grid_id NOT IN (SELECT properties.cellId FROM grid_features WHERE properties.cellId IS NOT NULL)
GROUP BY grid_id"""
)

IDLE_GRIDS_SQL = with_views(
    """SELECT properties.cellId AS grid_id, count(*) AS feature_count FROM grid_features
WHERE properties.cellId IS NOT NULL AND properties.cellId NOT IN (SELECT grid_id FROM h)
GROUP BY 1"""
)

NEIGHBOR_COMPARISON_SQL = with_views(
    """, cur AS (SELECT grid_id, timestamp, total_activity FROM h WHERE timestamp = (SELECT max(timestamp) FROM h)),
pairs AS (
  SELECT c.grid_id, n.total_activity AS nt FROM cur c JOIN cur n
    ON (n.grid_id IN (c.grid_id - 1, c.grid_id + 1) AND floor((n.grid_id - 1) / 100) = floor((c.grid_id - 1) / 100))
    OR (n.grid_id = c.grid_id - 100 AND n.grid_id >= 1) OR n.grid_id = c.grid_id + 100
), agg AS (SELECT grid_id, count(*) AS cnt, avg(nt) AS m FROM pairs GROUP BY 1)
SELECT cur.grid_id, cur.timestamp, cur.total_activity, CAST(coalesce(cnt, 0) AS INTEGER) AS neighbor_count,
       coalesce(m, 0) AS neighbor_mean, cur.total_activity - coalesce(m, 0) AS difference
FROM cur LEFT JOIN agg USING (grid_id)"""
)

ENRICHMENT_COVERAGE_SQL = with_views(
    """, c AS (
  SELECT h.grid_id, count(*) AS rows,
         bool_or(d.grid_id IS NOT NULL) AS matched
  FROM h LEFT JOIN (SELECT grid_id FROM dim WHERE json_extract_string(geometry, '$.type') = 'Polygon') d USING (grid_id)
  GROUP BY 1
)
SELECT sum(rows) AS rows_before, sum(rows) AS rows_after, count(*) AS distinct_grids,
       count(*) FILTER (WHERE matched) AS matched_grids, count(*) FILTER (WHERE NOT matched) AS unmatched_grids,
       coalesce(100.0 * count(*) FILTER (WHERE matched) / nullif(count(*), 0), 0.0) AS coverage_pct
FROM c"""
)

DAILY_GRID_SUMMARY_SQL = with_views(
    """, d AS (
  SELECT date, grid_id, sum(total_activity) AS daily_total_activity, avg(total_activity) AS avg_hourly_activity,
         sum(total_sms) AS total_sms, sum(total_calls) AS total_calls, sum(internet_activity) AS total_internet
  FROM h GROUP BY 1, 2
), p AS (
  SELECT date, grid_id, hour AS peak_hour, total_activity AS peak_hour_activity FROM h
  QUALIFY row_number() OVER (PARTITION BY date, grid_id ORDER BY total_activity DESC, hour) = 1
)
SELECT date, grid_id, daily_total_activity, peak_hour, peak_hour_activity, avg_hourly_activity, total_sms, total_calls,
       total_internet,
       CASE WHEN total_internet >= total_calls AND total_internet >= total_sms THEN 'INTERNET'
            WHEN total_calls >= total_sms THEN 'CALLS' ELSE 'SMS' END AS dominant_service
FROM d JOIN p USING (date, grid_id)"""
)

_KEPT_ACTIVITY = " + ".join(f"coalesce(CASE WHEN isnan({m}) THEN NULL ELSE {m} END, 0)" for m in RAW_MEASURES)

COUNTRY_FOOTPRINT_SQL = f"""
WITH a AS (
  SELECT countrycode, CellID AS grid_id, sum({_KEPT_ACTIVITY}) AS activity FROM activity_raw
  WHERE CellID IS NOT NULL AND datetime IS NOT NULL AND NOT ({" OR ".join(f"coalesce({m} < 0, false)" for m in RAW_MEASURES)})
  GROUP BY 1, 2
)
SELECT countrycode, grid_id, activity, activity / sum(activity) OVER (PARTITION BY countrycode) AS country_share,
       activity / sum(activity) OVER (PARTITION BY countrycode)
         / (sum(activity) OVER (PARTITION BY grid_id) / (SELECT sum(activity) FROM a)) AS concentration
FROM a WHERE activity > 0
"""
