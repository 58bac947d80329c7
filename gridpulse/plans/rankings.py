"""Ranking reports over a table folder: hotspots, alerts and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import ranking
from gridpulse.operators.geo import cells_within_radius
from gridpulse.plans.common import cell_hour_table, dimension, one_day, one_hour, with_views


def hotspots(spark: SparkSession, root: str, as_of=None, severity=None, k: int = 10) -> DataFrame:
    """Cells at the latest (or a given) hour ranked by total activity with severity bands."""
    h, hour = one_hour(spark, root, as_of)
    return ranking.hotspots(h, as_of=hour, severity=severity, k=k)


def hotspots_within_radius(
    spark: SparkSession, root: str, lon: float = 10.85, lat: float = 44.515, radius_km: float = 2.0, as_of=None
) -> DataFrame:
    """Cells around a point (degrees) ranked by activity at the latest hour."""
    near = cells_within_radius(dimension(spark, root), lon, lat, radius_km)
    h, hour = one_hour(spark, root, as_of)
    return ranking.hotspots_within_radius(h, near, as_of=hour)


def threshold_alerts(spark: SparkSession, root: str, as_of=None, severity=None, k: int = 20) -> DataFrame:
    """Threshold alerts (total activity >= 300) at the latest (or a given) hour."""
    h, hour = one_hour(spark, root, as_of)
    return ranking.threshold_alerts(h, as_of=hour, severity=severity, k=k)


def top_per_severity(spark: SparkSession, root: str, cap: int = 150) -> DataFrame:
    """Dashboard lists: top cells per severity band of hotspots and alerts at the latest hour."""
    h, hour = one_hour(spark, root)
    return ranking.top_per_severity(h, cap=cap, as_of=hour)


def attention_list(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Alerts plus hotspots of unalerted cells at the latest hour, busiest first."""
    h, hour = one_hour(spark, root)
    return ranking.attention_list(h, k=k, as_of=hour)


def map_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity colour of every cell polygon at the latest hour."""
    h, hour = one_hour(spark, root)
    return ranking.map_severity(dimension(spark, root), h, as_of=hour)


def top_grids(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The cells with the largest all-time activity, with centroids."""
    return ranking.top_grids(cell_hour_table(spark, root), dimension(spark, root), k=k)


def top_grids_on_date(spark: SparkSession, root: str, date=None, k: int = 10) -> DataFrame:
    """The busiest cells of one date (default: the latest), with geometry."""
    h, day = one_day(spark, root, date)
    return ranking.top_grids_on_date(h, dimension(spark, root), date=day, k=k)


def internet_heavy_windows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The hours with the most internet activity across all cells."""
    return ranking.internet_heavy_windows(cell_hour_table(spark, root), k=k)


# Reference statements (DuckDB) for the rankings above, used by the tests.

_HOT_SEVERITY = (
    "CASE WHEN total_activity >= 2000 THEN 'CRITICAL' WHEN total_activity >= 1000 THEN 'HIGH' "
    "WHEN total_activity >= 500 THEN 'MEDIUM' ELSE 'LOW' END"
)
_ALERT_TYPE = (
    "CASE WHEN total_activity >= 2000 THEN 'HIGH_ACTIVITY' WHEN total_activity >= 1000 THEN 'HIGH_ACTIVITY' "
    "WHEN internet_activity >= 500 AND internet_share > 0.85 THEN 'INTERNET_SURGE' "
    "WHEN total_activity >= 500 THEN 'ACTIVITY_SPIKE' ELSE 'ELEVATED_ACTIVITY' END"
)
_ALERT_SEVERITY = (
    "CASE WHEN total_activity >= 2000 THEN 'CRITICAL' WHEN total_activity >= 1000 THEN 'HIGH' "
    "WHEN internet_activity >= 500 AND internet_share > 0.85 THEN 'MEDIUM' "
    "WHEN total_activity >= 500 THEN 'LOW' ELSE 'INFO' END"
)
_HOT_REASON = (
    "CASE WHEN total_activity >= 2000 THEN 'Total activity is at least 2000 in this hour' "
    "WHEN total_activity >= 1000 THEN 'Total activity is at least 1000 in this hour' "
    "WHEN total_activity >= 500 THEN 'Total activity is at least 500 in this hour' "
    "ELSE 'Total activity is below 500 in this hour' END"
)
_ALERT_REASON = (
    f"'Threshold alert ' || {_ALERT_TYPE} || ' (' || {_ALERT_SEVERITY} || ') '"
    " || 'for total activity of at least 300 in this hour'"
)
_LATEST = "cur AS (SELECT * FROM h WHERE timestamp = (SELECT max(timestamp) FROM h))"

HOTSPOTS_SQL = with_views(
    f""", {_LATEST}
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank,
       grid_id, timestamp, total_activity, total_sms AS sms_activity, total_calls AS call_activity,
       internet_activity, {_HOT_SEVERITY} AS severity, {_HOT_REASON} AS reason,
       NULL::DOUBLE AS risk_score, NULL::VARCHAR AS risk_level, NULL::VARCHAR AS model_version
FROM cur ORDER BY total_activity DESC, grid_id LIMIT 10"""
)

THRESHOLD_ALERTS_SQL = with_views(
    f""", {_LATEST}
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank,
       grid_id, timestamp, {_ALERT_TYPE} AS alert_type, {_ALERT_SEVERITY} AS severity, total_activity,
       total_sms AS sms_activity, total_calls AS call_activity, internet_activity, {_ALERT_REASON} AS reason,
       NULL::DOUBLE AS risk_score, NULL::VARCHAR AS risk_level, NULL::VARCHAR AS model_version
FROM cur WHERE total_activity >= 300 ORDER BY total_activity DESC, grid_id LIMIT 20"""
)

TOP_PER_SEVERITY_SQL = with_views(
    f""", {_LATEST}, both_lists AS (
  SELECT 'HOTSPOT' AS source, {_HOT_SEVERITY} AS severity, grid_id, total_activity FROM cur
  UNION ALL
  SELECT 'ALERT', {_ALERT_SEVERITY}, grid_id, total_activity FROM cur WHERE total_activity >= 300
)
SELECT source, severity, rank, grid_id, total_activity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source, severity ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank
  FROM both_lists) WHERE rank <= 150"""
)

ATTENTION_LIST_SQL = with_views(
    f""", {_LATEST}, alerts AS (
  SELECT grid_id, 'ALERT' AS source, {_ALERT_TYPE} AS status, {_ALERT_SEVERITY} AS severity, total_activity
  FROM cur WHERE total_activity >= 300
), hot AS (
  SELECT grid_id, 'HOTSPOT' AS source, 'HOTSPOT' AS status, {_HOT_SEVERITY} AS severity, total_activity
  FROM cur WHERE grid_id NOT IN (SELECT grid_id FROM alerts)
), u AS (SELECT * FROM alerts UNION ALL SELECT * FROM hot)
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank,
       grid_id, source, status, severity, total_activity
FROM u ORDER BY total_activity DESC, grid_id LIMIT 20"""
)

MAP_SEVERITY_SQL = with_views(
    f""", {_LATEST}, per_cell AS (
  SELECT grid_id, CASE WHEN total_activity >= 300 THEN {_ALERT_SEVERITY} END AS a, {_HOT_SEVERITY} AS s FROM cur
)
SELECT dim.grid_id,
       ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'][least(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'], a),
                                                     list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'], s))] AS severity,
       CASE WHEN a IS NOT NULL THEN 'Alert' WHEN s IS NOT NULL THEN 'Hotspot' END AS source
FROM dim LEFT JOIN per_cell USING (grid_id)"""
)

TOP_GRIDS_SQL = with_views(
    """, sums AS (SELECT grid_id, sum(total_activity) AS total_activity FROM h GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank,
       grid_id, total_activity, centroid_lon, centroid_lat
FROM sums JOIN dim USING (grid_id) ORDER BY total_activity DESC, grid_id LIMIT 10"""
)

TOP_GRIDS_ON_DATE_SQL = with_views(
    """, sums AS (
  SELECT date, grid_id, sum(total_activity) AS daily_activity FROM h
  WHERE date = (SELECT max(date) FROM h) GROUP BY 1, 2
), best AS (
  SELECT CAST(row_number() OVER (ORDER BY daily_activity DESC, grid_id) AS INTEGER) AS rank, *
  FROM sums ORDER BY daily_activity DESC, grid_id LIMIT 10
)
SELECT rank, date, grid_id, daily_activity, geometry, centroid_lon, centroid_lat
FROM best LEFT JOIN dim USING (grid_id)"""
)

INTERNET_HEAVY_WINDOWS_SQL = with_views(
    """, per_hour AS (
  SELECT timestamp, sum(internet_activity) AS internet_activity, avg(internet_share) AS avg_internet_share,
         count(*) AS grids FROM h GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY internet_activity DESC, timestamp) AS INTEGER) AS rank,
       strftime(timestamp, '%Y%m%d%H') AS time_key, timestamp, internet_activity, avg_internet_share, grids
FROM per_hour ORDER BY internet_activity DESC, timestamp LIMIT 10"""
)

# The straight line between both points on the unit sphere, independent of the haversine formula of the job.
HOTSPOTS_WITHIN_RADIUS_SQL = with_views(
    f""", near AS (
  SELECT grid_id, 2 * 6371.0 * asin(sqrt(
           power(cos(radians(44.515)) * cos(radians(10.85)) - cos(radians(centroid_lat)) * cos(radians(centroid_lon)), 2)
           + power(cos(radians(44.515)) * sin(radians(10.85)) - cos(radians(centroid_lat)) * sin(radians(centroid_lon)), 2)
           + power(sin(radians(44.515)) - sin(radians(centroid_lat)), 2)) / 2) AS distance_km
  FROM dim WHERE centroid_lon IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, grid_id) AS INTEGER) AS rank, grid_id, timestamp, distance_km,
       total_activity, {_HOT_SEVERITY} AS severity
FROM h JOIN near USING (grid_id) WHERE distance_km <= 2 AND timestamp = (SELECT max(timestamp) FROM h)"""
)
