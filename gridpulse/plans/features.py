"""Feature jobs and reports over a table folder, with reference statements (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.functions.columns import floor_literal_hour, to_datetime
from gridpulse.operators import features
from gridpulse.plans.common import cell_hour_table, materialized_cell_hours, with_views
from gridpulse.session import new_work_dir
from gridpulse.sources.store import merge_table


def feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot row per cell (lazy, not stored)."""
    return features.feature_refresh(cell_hour_table(spark, root))


def run_feature_refresh(spark: SparkSession, h: DataFrame, table: str) -> DataFrame:
    """Compute the snapshot and replace the stored feature table in full."""
    merge_table(spark, features.feature_refresh(h), table, ["grid_id"], mode="replace")
    return spark.read.parquet(table)


def feature_refresh(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Refresh the stored per-cell feature snapshot and return it."""
    table = table or f"{new_work_dir(spark, 'features')}/grid_features_snapshot"
    return run_feature_refresh(spark, cell_hour_table(spark, root), table)


def features_as_of(spark: SparkSession, root: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Each cell's snapshot from its rows up to a point in time."""
    # Rows after the cutoff never matter, so the cutoff also bounds the raw scan.
    until = floor_literal_hour(to_datetime(as_of))
    return features.features_as_of(cell_hour_table(spark, root, until=until), as_of=as_of)


def feature_freshness(spark: SparkSession, root: str, now=features.DEFAULT_NOW) -> DataFrame:
    """Age of each stored feature row and whether it is fresh."""
    return features.feature_freshness(feature_snapshot(spark, root), now=now)


def rolling_features_24(spark: SparkSession, root: str) -> DataFrame:
    """First-generation rolling features at every cell-hour."""
    return features.rolling_features_24(cell_hour_table(spark, root))


def rolling_features_6(spark: SparkSession, root: str) -> DataFrame:
    """Second-generation rolling features (6-row windows) at every cell-hour, with the next row's total."""
    return features.rolling_features_6(cell_hour_table(spark, root))


def run_rolling_feature_table(spark: SparkSession, h: DataFrame, table: str) -> DataFrame:
    """Replace the stored table in full; ``<table>_report`` tells each cell's rows and the gaps they cross."""
    features.rolling_table_report(h).write.mode("overwrite").parquet(f"{table}_report")
    merge_table(spark, features.rolling_feature_table(h), table, ["grid_id", "feature_timestamp"], mode="replace")
    return spark.read.parquet(table)


def rolling_feature_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the second-generation feature table and return it."""
    table = table or f"{new_work_dir(spark, 'rolling')}/network_feature_table"
    return run_rolling_feature_table(spark, materialized_cell_hours(spark, root), table)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each rolling 6-row feature with next-hour activity."""
    from gridpulse.operators.risk import training_rows

    return features.feature_correlation(training_rows(cell_hour_table(spark, root)))


def leakage_audit(spark: SparkSession, root: str, cutoff=features.DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Feature values that change when rows after the cutoff are removed (empty when sound).

    ``<work>/checked`` holds the number of rows and cells checked.
    """
    work = work or new_work_dir(spark, "leakage")
    # The full and the cut history are two views of one stored cell-hour table.
    h = materialized_cell_hours(spark, root)
    features.leakage_report(h, cutoff).write.mode("overwrite").parquet(f"{work}/checked")
    return features.leakage_audit(h, cutoff=cutoff)


_SNAPSHOT_SQL = """, recent AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) AS rn,
         count(*) OVER (PARTITION BY grid_id) AS total_rows FROM {src}
), r AS (SELECT *, least(total_rows, 24) AS n FROM recent WHERE rn <= 24),
snap AS (
  SELECT grid_id, CAST(count(*) AS INTEGER) AS rows, max(timestamp) AS last_ts, avg(total_activity) AS avg_activity,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE
           (avg(total_activity) FILTER (WHERE n - rn + 1 > n // 2) - avg(total_activity) FILTER (WHERE n - rn + 1 <= n // 2))
           / (avg(total_activity) FILTER (WHERE n - rn + 1 <= n // 2) + 1e-5) END AS activity_growth,
         CAST(count(*) FILTER (WHERE total_activity > 0) AS INTEGER) AS active_hours,
         max(total_activity) / (avg(total_activity) + 1e-5) AS peak_ratio,
         stddev_pop(total_activity) / (avg(total_activity) + 1e-5) AS variability,
         CASE WHEN sum(total_activity) = 0 THEN 0.0 ELSE sum(internet_activity) / (sum(total_activity) + 1e-5) END
           AS internet_share
  FROM r GROUP BY grid_id
)"""

FEATURE_REFRESH_SQL = with_views(
    _SNAPSHOT_SQL.format(src="h")
    + """
SELECT grid_id, (SELECT max(timestamp) FROM h) AS feature_timestamp, avg_activity, activity_growth, active_hours,
       peak_ratio, variability, internet_share,
       CASE WHEN rows >= 20 THEN 'VALID' ELSE 'PARTIAL' END AS data_quality_status,
       NULL::TIMESTAMP AS created_at
FROM snap"""
)

FEATURES_AS_OF_SQL = with_views(
    ", cut AS (SELECT * FROM h WHERE timestamp <= TIMESTAMP '2026-03-05 12:00:00')"
    + _SNAPSHOT_SQL.format(src="cut")
    + """
SELECT grid_id, last_ts AS feature_timestamp, rows, avg_activity, activity_growth, active_hours, peak_ratio,
       variability, internet_share, 0.0 AS freshness_hours, rows >= 20 AS is_fresh
FROM snap"""
)

FEATURE_FRESHNESS_SQL = with_views(
    _SNAPSHOT_SQL.format(src="h")
    + """
SELECT grid_id, (SELECT max(timestamp) FROM h) AS feature_timestamp,
       CASE WHEN rows >= 20 THEN 'VALID' ELSE 'PARTIAL' END AS data_quality_status,
       round((epoch(TIMESTAMP '2026-03-11 00:00:00') - epoch((SELECT max(timestamp) FROM h))) / 3600.0, 2) AS age_hours,
       rows >= 20 AS is_fresh
FROM snap"""
)

ROLLING_FEATURES_24_SQL = with_views(
    """, w AS (
  SELECT grid_id, timestamp, total_activity, internet_activity,
         row_number() OVER s AS rn,
         avg(total_activity) OVER f AS a, count(*) FILTER (WHERE total_activity > 0) OVER f AS act,
         max(total_activity) OVER f AS mx, stddev_samp(total_activity) OVER f AS sd
  FROM h WINDOW s AS (PARTITION BY grid_id ORDER BY timestamp),
                f AS (PARTITION BY grid_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), v AS (
  SELECT grid_id, timestamp, total_activity, internet_activity,
         CASE WHEN rn >= 24 THEN a END AS avg_activity, CASE WHEN rn >= 24 THEN CAST(act AS INTEGER) END AS active_hours,
         CASE WHEN rn >= 24 THEN mx END AS mx, CASE WHEN rn >= 24 THEN sd END AS variability FROM w
), g AS (SELECT *, lag(avg_activity, 24) OVER (PARTITION BY grid_id ORDER BY timestamp) AS back FROM v)
SELECT grid_id, timestamp, avg_activity,
       CASE WHEN back IS NULL OR back = 0 THEN NULL ELSE (avg_activity - back) / back END AS activity_growth,
       active_hours, CASE WHEN avg_activity = 0 THEN NULL ELSE mx / avg_activity END AS peak_ratio, variability,
       CASE WHEN total_activity = 0 THEN NULL ELSE internet_activity / total_activity END AS internet_share
FROM g"""
)

ROLLING6_SQL = """, w6 AS (
  SELECT grid_id, timestamp, total_activity, row_number() OVER s AS row_number,
         lead(total_activity) OVER s AS next_total_activity,
         avg(total_activity) OVER f AS a, count(*) FILTER (WHERE total_activity > 0) OVER f AS act,
         max(total_activity) OVER f AS mx, coalesce(stddev_samp(total_activity) OVER f, 0) AS sd,
         avg(internet_share) OVER f AS isa
  FROM h WINDOW s AS (PARTITION BY grid_id ORDER BY timestamp),
                f AS (PARTITION BY grid_id ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), v6 AS (
  SELECT grid_id, timestamp, row_number, next_total_activity,
         CASE WHEN row_number >= 6 THEN a END AS avg_activity,
         CASE WHEN row_number >= 6 THEN CAST(act AS INTEGER) END AS active_hours,
         CASE WHEN row_number >= 6 THEN mx END AS mx, CASE WHEN row_number >= 6 THEN sd END AS variability,
         CASE WHEN row_number >= 6 THEN isa END AS internet_share_avg FROM w6
), rolling6 AS (
  SELECT grid_id, timestamp, row_number, avg_activity,
         avg_activity - lag(avg_activity, 6) OVER (PARTITION BY grid_id ORDER BY timestamp) AS activity_growth,
         active_hours, CASE WHEN avg_activity = 0 THEN NULL ELSE mx / avg_activity END AS peak_ratio,
         variability, internet_share_avg, next_total_activity
  FROM v6
)"""

ROLLING_FEATURES_6_SQL = with_views(
    ROLLING6_SQL
    + """
SELECT grid_id, timestamp, row_number, avg_activity, activity_growth, active_hours, peak_ratio, variability,
       internet_share_avg, next_total_activity
FROM rolling6"""
)

ROLLING_FEATURE_TABLE_SQL = with_views(
    ROLLING6_SQL
    + """
SELECT grid_id, timestamp AS feature_timestamp, avg_activity, activity_growth, active_hours, peak_ratio, variability,
       internet_share_avg, next_total_activity
FROM rolling6 WHERE row_number >= 12 AND next_total_activity IS NOT NULL"""
)

FEATURE_CORRELATION_SQL = with_views(
    ROLLING6_SQL
    + """, t AS (
  SELECT * FROM rolling6 WHERE row_number >= 12 AND next_total_activity IS NOT NULL
    AND avg_activity IS NOT NULL AND activity_growth IS NOT NULL AND active_hours IS NOT NULL
    AND peak_ratio IS NOT NULL AND variability IS NOT NULL AND internet_share_avg IS NOT NULL
), c AS (
  SELECT 'avg_activity' AS feature, CASE WHEN var_pop(avg_activity) > 0 THEN corr(avg_activity, next_total_activity) END AS correlation FROM t
  UNION ALL SELECT 'activity_growth', CASE WHEN var_pop(activity_growth) > 0 THEN corr(activity_growth, next_total_activity) END FROM t
  UNION ALL SELECT 'active_hours', CASE WHEN var_pop(active_hours) > 0 THEN corr(active_hours, next_total_activity) END FROM t
  UNION ALL SELECT 'peak_ratio', CASE WHEN var_pop(peak_ratio) > 0 THEN corr(peak_ratio, next_total_activity) END FROM t
  UNION ALL SELECT 'variability', CASE WHEN var_pop(variability) > 0 THEN corr(variability, next_total_activity) END FROM t
  UNION ALL SELECT 'internet_share_avg', CASE WHEN var_pop(internet_share_avg) > 0 THEN corr(internet_share_avg, next_total_activity) END FROM t
)
SELECT feature, correlation, CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c"""
)

LEAKAGE_AUDIT_SQL = """
SELECT NULL::INTEGER AS grid_id, NULL::TIMESTAMP AS timestamp, NULL::VARCHAR AS feature,
       NULL::DOUBLE AS full_value, NULL::DOUBLE AS cut_value WHERE false
"""
