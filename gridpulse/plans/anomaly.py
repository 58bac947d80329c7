"""Anomaly scoring jobs and reports, plus the within-day rule alerts, over a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import alerts, anomaly, zones
from gridpulse.operators.rollup import cell_hours
from gridpulse.plans.common import (
    CELL_HOURS_SQL,
    cell_hour_table,
    cell_hours_sql,
    checkpointed,
    materialized_cell_hours,
    raw,
    with_views,
)
from gridpulse.session import new_work_dir
from gridpulse.sources.files import file_date
from gridpulse.sources.store import export_csv, merge_table

SCORE_KEYS = ["grid_id", "feature_timestamp"]


def scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly scores of every cell-hour (lazy, not stored)."""
    return anomaly.score_anomalies(cell_hour_table(spark, root))


def run_anomaly_scoring(spark: SparkSession, h: DataFrame, table: str) -> DataFrame:
    """Score ``h`` and upsert the score table at ``table``; returns the stored table.

    The table is partitioned by the score's date, so a run that scores a few
    new days reads and rewrites only those days.
    """
    scored = anomaly.score_anomalies(h).withColumn("score_date", F.to_date("feature_timestamp"))
    merge_table(spark, scored, table, SCORE_KEYS, mode="upsert", partition_by="score_date")
    return spark.read.parquet(table).select(*anomaly.SCORE_COLUMNS)


def anomaly_scoring_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Score all cell-hours against their hour-of-day median and upsert the score table."""
    table = table or f"{new_work_dir(spark, 'anomaly')}/network_anomaly_scores"
    stored = run_anomaly_scoring(spark, cell_hour_table(spark, root), table)
    return stored.select(*anomaly.SCORE_COLUMNS)


def run_incremental_scoring(spark: SparkSession, h: DataFrame, table: str) -> dict:
    """Append scores of keys not stored yet; baselines use all of ``h``; stored rows stay."""
    from gridpulse.sources.store import table_exists

    if not table_exists(spark, table):
        anomaly.score_anomalies(h).write.mode("overwrite").parquet(table)
        return {"appended": "all"}
    existing = spark.read.parquet(table)
    fresh = anomaly.score_new_rows(h, existing)
    fresh.select(*existing.columns).write.mode("append").parquet(table)
    return {"appended": "new keys"}


def incremental_anomaly_scoring(spark: SparkSession, root: str, first_dates=("2026-03-02", "2026-03-05"),
                                table: str | None = None) -> DataFrame:
    """Two scoring runs: files of the first dates, then everything; earlier scores stay unchanged."""
    table = table or f"{new_work_dir(spark, 'incremental')}/network_anomaly_scores"
    lo, hi = (dt.date.fromisoformat(d) for d in first_dates)
    source = raw(spark, root)
    early = source.where(file_date().between(F.lit(lo), F.lit(hi)))
    run_incremental_scoring(spark, cell_hours(early), table)
    run_incremental_scoring(spark, cell_hours(source), table)
    return spark.read.parquet(table).select(*anomaly.SCORE_COLUMNS)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, shares and score ranges by direction."""
    return anomaly.anomaly_summary(scores(spark, root))


def rising_grids(spark: SparkSession, root: str, as_of=None, direction="HIGH", k: int = 10) -> DataFrame:
    """The highest anomaly scores up to a point in time."""
    return anomaly.rising_grids(scores(spark, root), as_of=as_of, direction=direction, k=k)


def top_anomalies_per_grid(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each cell's three highest scores."""
    return anomaly.top_anomalies_per_grid(scores(spark, root), k=k)


def latest_per_grid(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each cell's most recent score row."""
    return anomaly.latest_per_grid(scores(spark, root).drop("reason"), as_of=as_of)


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Effect of lowering the high-anomaly cutoff from 50 to 40."""
    # Both cutoffs, their agreement and their top lists read the same scores.
    return anomaly.threshold_sensitivity(anomaly.score_anomalies(materialized_cell_hours(spark, root)))


def approx_anomaly_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly scores with an approximate hour-of-day median."""
    return anomaly.approx_score_anomalies(cell_hour_table(spark, root))


def daily_median_rule(spark: SparkSession, root: str) -> DataFrame:
    """Cell-hours at 1.5 x or more of the cell's median that date."""
    return alerts.daily_median_rule(cell_hour_table(spark, root))


def rule_alerts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag high, drop and spike hours of active cells and export them as one CSV file below ``out``.

    Beside it, ``<out>_summary`` holds the alerts by type with the alerted share
    of all cell-hours, and ``<out>_top_cells`` the ten cells with the most alerts.
    """
    out = out or f"{new_work_dir(spark, 'rule-alerts')}/rule_alerts_csv"
    # The floor, the alert rules and the summary read the cell-hour table; the alerts are
    # computed once, since the export and the reports write them and the caller reads them.
    h = materialized_cell_hours(spark, root)
    found = checkpointed(spark, alerts.rule_alerts(h))
    export_csv(found.orderBy("grid_id", "timestamp", "alert_type"), out)
    alerts.alert_summary(found, h).write.mode("overwrite").parquet(f"{out}_summary")
    alerts.top_alerted_grids(found).write.mode("overwrite").parquet(f"{out}_top_cells")
    return found


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts by type, with the alerted share of all cell-hours."""
    h = materialized_cell_hours(spark, root)
    return alerts.alert_summary(checkpointed(spark, alerts.rule_alerts(h)), h)


def top_alerted_grids(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The cells with the most rule alerts, with their alerts by type."""
    return alerts.top_alerted_grids(alerts.rule_alerts(materialized_cell_hours(spark, root)), k)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive alert hours of each cell as incidents with start, end, length and peak."""
    return alerts.alert_incidents(alerts.rule_alerts(materialized_cell_hours(spark, root)))


def anomaly_zones(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring cells with a HIGH anomaly in the same hour, joined into zones."""
    # The runs of cells are read for the links and for the sums, so the scores are stored once.
    return zones.anomaly_zones(checkpointed(spark, scores(spark, root).where(F.col("direction") == "HIGH")))


def cell_outages(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which normally active cells fell silent, missing rows included."""
    return zones.cell_outages(materialized_cell_hours(spark, root))


_SCORES_CTE = """, based AS (
  SELECT grid_id, timestamp AS feature_timestamp, total_activity AS current_value,
         quantile_cont(total_activity, 0.5) OVER (PARTITION BY grid_id, hour) AS baseline_value FROM h
), s AS (
  SELECT *, current_value - baseline_value AS deviation,
         CASE WHEN baseline_value = 0 THEN NULL ELSE (current_value - baseline_value) / baseline_value * 100 END AS anomaly_score
  FROM based
), scores AS (
  SELECT *, CASE WHEN anomaly_score >= 50 THEN 'HIGH' WHEN anomaly_score <= -50 THEN 'LOW' ELSE 'NORMAL' END AS direction
  FROM s
), scored AS (
  SELECT *, direction <> 'NORMAL' AS anomaly_flag FROM scores
)"""

_REASON_SQL = """CASE WHEN anomaly_score IS NULL
            THEN printf('NORMAL: no baseline to compare with (current %.2f)', round(current_value::DECIMAL(38,6), 2)::DOUBLE)
            ELSE printf('%s: activity deviates %.1f%% from its hour-of-day median (current %.2f, baseline %.2f)',
                        direction, round(abs(anomaly_score)::DECIMAL(38,6), 1)::DOUBLE,
                        round(current_value::DECIMAL(38,6), 2)::DOUBLE, round(baseline_value::DECIMAL(38,6), 2)::DOUBLE)
       END"""

ANOMALY_SCORES_SQL = with_views(
    _SCORES_CTE
    + f"""
SELECT grid_id, feature_timestamp, current_value, baseline_value, deviation, anomaly_score, direction, anomaly_flag,
       {_REASON_SQL} AS reason FROM scored"""
)

ANOMALY_SUMMARY_SQL = with_views(
    _SCORES_CTE
    + """
SELECT direction, count(*) AS rows, count(*) / (SELECT count(*) FROM scored) AS share, avg(anomaly_score) AS mean_score,
       min(anomaly_score) AS min_score, max(anomaly_score) AS max_score, count(*) FILTER (WHERE anomaly_flag) AS flagged,
       count(DISTINCT grid_id) AS grids, count(DISTINCT feature_timestamp) AS hours
FROM scored GROUP BY direction"""
)

RISING_GRIDS_SQL = with_views(
    _SCORES_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, grid_id, feature_timestamp) AS INTEGER) AS rank,
       grid_id, feature_timestamp, direction, coalesce(current_value, 0) AS current_activity,
       coalesce(baseline_value, 0) AS baseline_activity, coalesce(deviation, 0) AS absolute_delta,
       coalesce(anomaly_score, 0) AS pct_increase
FROM scored WHERE direction = 'HIGH' ORDER BY anomaly_score DESC NULLS LAST, grid_id, feature_timestamp LIMIT 10"""
)

TOP_ANOMALIES_PER_GRID_SQL = with_views(
    _SCORES_CTE
    + """
SELECT grid_id, rank, feature_timestamp, anomaly_score, direction FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY grid_id ORDER BY anomaly_score DESC, feature_timestamp) AS INTEGER) AS rank
  FROM scored WHERE anomaly_score IS NOT NULL) WHERE rank <= 3"""
)

LATEST_PER_GRID_SQL = with_views(
    _SCORES_CTE
    + """
SELECT grid_id, feature_timestamp, current_value, baseline_value, deviation, anomaly_score, direction, anomaly_flag
FROM scored QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY feature_timestamp DESC) = 1"""
)

DAILY_MEDIAN_RULE_SQL = with_views(
    """, m AS (SELECT grid_id, timestamp, total_activity,
              quantile_cont(total_activity, 0.5) OVER (PARTITION BY grid_id, date) AS daily_median FROM h)
SELECT *, total_activity >= 1.5 * daily_median AS rule_flag FROM m"""
)

THRESHOLD_SENSITIVITY_SQL = with_views(
    _SCORES_CTE
    + """, cuts AS (SELECT * FROM (VALUES (50.0), (40.0)) t(cutoff)),
cur AS (SELECT * FROM scored WHERE feature_timestamp = (SELECT max(timestamp) FROM h)),
per AS (
  SELECT c.cutoff,
         (SELECT count(*) FROM scored WHERE anomaly_score >= c.cutoff) AS flagged_all,
         (SELECT count(*) FROM cur WHERE anomaly_score >= c.cutoff) AS flagged_latest,
         (SELECT count(*) FROM cur WHERE coalesce(anomaly_score >= c.cutoff, false) AND current_value >= 300) AS both_active,
         (SELECT count(*) FROM cur WHERE NOT coalesce(anomaly_score >= c.cutoff, false) AND current_value < 300) AS both_normal,
         (SELECT count(*) FROM cur WHERE NOT coalesce(anomaly_score >= c.cutoff, false) AND current_value >= 300) AS rule_only,
         (SELECT count(*) FROM cur WHERE coalesce(anomaly_score >= c.cutoff, false) AND current_value < 300) AS anomaly_only,
         (SELECT count(*) FROM cur) AS cells
  FROM cuts c
), tops AS (
  SELECT c.cutoff, grid_id, row_number() OVER (PARTITION BY c.cutoff ORDER BY anomaly_score DESC, grid_id) AS r
  FROM cuts c JOIN cur ON cur.anomaly_score >= c.cutoff
), ret AS (
  SELECT t.cutoff, count(*) AS n FROM tops t
  WHERE t.r <= 20 AND t.grid_id IN (SELECT grid_id FROM tops WHERE cutoff = 50.0 AND r <= 20) GROUP BY 1
)
SELECT CAST(per.cutoff AS DOUBLE) AS cutoff, per.flagged_all, per.flagged_latest,
       CASE WHEN b.ref_all = 0 THEN NULL ELSE 100.0 * (per.flagged_all - b.ref_all) / b.ref_all END AS change_all_pct,
       CASE WHEN b.ref_latest = 0 THEN NULL ELSE 100.0 * (per.flagged_latest - b.ref_latest) / b.ref_latest END AS change_latest_pct,
       both_active, both_normal, rule_only, anomaly_only,
       CASE WHEN cells > 0 THEN 100.0 * (both_active + both_normal) / cells END AS agreement_pct,
       CAST(coalesce(ret.n, 0) AS INTEGER) AS top20_retained
FROM per CROSS JOIN (SELECT flagged_all AS ref_all, flagged_latest AS ref_latest FROM per WHERE cutoff = 50.0) b
LEFT JOIN ret ON ret.cutoff = per.cutoff"""
)

def _r2(col: str) -> str:
    return f"round({col}::DECIMAL(38,6), 2)::DOUBLE"


RULE_ALERTS_SQL = with_views(
    f""", daily AS (SELECT date, grid_id, sum(total_activity) AS d FROM h GROUP BY 1, 2),
fl AS (SELECT date, quantile_cont(d, 0.25) AS f FROM daily GROUP BY 1),
elig AS (SELECT daily.date, daily.grid_id FROM daily JOIN fl USING (date) WHERE d >= f),
r AS (SELECT h.* FROM h JOIN elig USING (date, grid_id)),
b AS (
  SELECT r.grid_id, r.timestamp, r.total_activity,
         (SELECT quantile_cont(o.total_activity, 0.5) FROM r o
           WHERE o.grid_id = r.grid_id AND o.date = r.date AND o.timestamp <> r.timestamp) AS baseline_activity,
         lag(r.total_activity) OVER (PARTITION BY r.grid_id, r.date ORDER BY r.timestamp) AS prev
  FROM r
)
SELECT grid_id, timestamp, 'HIGH_ACTIVITY' AS alert_type, total_activity AS current_activity, baseline_activity,
       printf('Activity %.2f is at least %.1f times the day''s other-hours median %.2f', {_r2("total_activity")}, 1.5,
              {_r2("baseline_activity")}) AS reason
FROM b WHERE total_activity >= 1.5 * baseline_activity
UNION ALL
SELECT grid_id, timestamp, 'ACTIVITY_DROP', total_activity, baseline_activity,
       printf('Activity %.2f is at most %.1f times the day''s other-hours median %.2f', {_r2("total_activity")}, 0.5,
              {_r2("baseline_activity")})
FROM b WHERE total_activity <= 0.5 * baseline_activity
UNION ALL
SELECT grid_id, timestamp, 'ACTIVITY_SPIKE', total_activity, baseline_activity,
       printf('Activity %.2f is at least %.1f times the previous hour''s %.2f', {_r2("total_activity")}, 1.5, {_r2("prev")})
FROM b WHERE prev IS NOT NULL AND total_activity >= 1.5 * prev"""
)


def _scores_sql(h: str) -> str:
    return _SCORES_CTE.replace("FROM h\n", f"FROM {h}\n").lstrip(", ")


INCREMENTAL_ANOMALY_SCORING_SQL = f"""
WITH early_raw AS (
  SELECT * FROM activity_raw
  WHERE CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.csv$', 1) AS DATE)
        BETWEEN DATE '2026-03-02' AND DATE '2026-03-05'
), h1 AS ({cell_hours_sql("early_raw")}), h AS ({cell_hours_sql()}),
run1 AS (
  WITH {_scores_sql("h1")}
  SELECT grid_id, feature_timestamp, current_value, baseline_value, deviation, anomaly_score, direction, anomaly_flag,
         {_REASON_SQL} AS reason
  FROM scored
), run2 AS (
  WITH {_scores_sql("h")}
  SELECT grid_id, feature_timestamp, current_value, baseline_value, deviation, anomaly_score, direction, anomaly_flag,
         {_REASON_SQL} AS reason
  FROM scored
)
SELECT * FROM run1
UNION ALL
SELECT * FROM run2 WHERE (grid_id, feature_timestamp) NOT IN (SELECT (grid_id, feature_timestamp) FROM run1)
"""

ALERT_SUMMARY_SQL = f"""
WITH a AS ({RULE_ALERTS_SQL}),
t AS (SELECT alert_type, count(*) AS alerts FROM a GROUP BY 1),
s AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT grid_id, timestamp FROM a)) AS alerted_cell_hours,
             (SELECT count(*) FROM ({CELL_HOURS_SQL})) AS cell_hours)
SELECT alert_type, alerts, alerted_cell_hours, cell_hours,
       CASE WHEN cell_hours = 0 THEN NULL ELSE alerted_cell_hours / cell_hours END AS alerted_share
FROM t, s
"""

TOP_ALERTED_GRIDS_SQL = f"""
WITH a AS ({RULE_ALERTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, grid_id) AS INTEGER) AS rank, grid_id, count(*) AS alerts,
       count(*) FILTER (WHERE alert_type = 'HIGH_ACTIVITY') AS high_alerts,
       count(*) FILTER (WHERE alert_type = 'ACTIVITY_DROP') AS drop_alerts,
       count(*) FILTER (WHERE alert_type = 'ACTIVITY_SPIKE') AS spike_alerts, count(DISTINCT timestamp) AS alerted_hours
FROM a GROUP BY grid_id ORDER BY alerts DESC, grid_id LIMIT 10
"""

# Hours less their position in the cell's list of alert hours are equal exactly within a run.
ALERT_INCIDENTS_SQL = f"""
WITH a AS ({RULE_ALERTS_SQL}),
hrs AS (
  SELECT grid_id, timestamp, timestamp - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY grid_id ORDER BY timestamp) AS run
  FROM (SELECT DISTINCT grid_id, timestamp FROM a)
)
SELECT grid_id, min(timestamp) AS start_hour, max(timestamp) AS end_hour, count(DISTINCT timestamp) AS hours,
       count(*) AS alerts, list_sort(list(DISTINCT alert_type)) AS alert_types, max(current_activity) AS peak_activity
FROM a JOIN hrs USING (grid_id, timestamp) GROUP BY grid_id, run
"""

# Every cell of an hour spreads its smallest known cell to its neighbours until nothing changes.
ANOMALY_ZONES_SQL = "WITH RECURSIVE " + with_views(
    _SCORES_CTE
    + """, hi AS (SELECT * FROM scored WHERE direction = 'HIGH'),
reach AS (
  SELECT feature_timestamp, grid_id, grid_id AS seen FROM hi
  UNION
  SELECT r.feature_timestamp, r.grid_id, n.grid_id FROM reach r JOIN hi n
    ON n.feature_timestamp = r.feature_timestamp AND (abs(n.grid_id - r.seen) = 100
       OR (abs(n.grid_id - r.seen) = 1 AND (n.grid_id - 1) // 100 = (r.seen - 1) // 100))
), z AS (SELECT feature_timestamp, grid_id, min(seen) AS zone_id FROM reach GROUP BY 1, 2)
SELECT feature_timestamp, zone_id, count(*) AS cells, sum(current_value) AS total_activity, max(anomaly_score) AS max_score
FROM hi JOIN z USING (feature_timestamp, grid_id) GROUP BY 1, 2"""
).removeprefix("WITH ")

# Every cell at every hour of the span, silent ones included.
CELL_OUTAGES_SQL = with_views(
    """, hrs AS (SELECT unnest(generate_series((SELECT min(timestamp) FROM h), (SELECT max(timestamp) FROM h), INTERVAL 1 HOUR)) AS timestamp),
b AS (SELECT grid_id, hour, quantile_cont(total_activity, 0.5) AS base FROM h GROUP BY 1, 2),
every AS (
  SELECT c.grid_id, hrs.timestamp, coalesce(b.base, 0) AS base, coalesce(h.total_activity, 0) = 0 AS silent
  FROM (SELECT DISTINCT grid_id FROM h) c CROSS JOIN hrs
  LEFT JOIN h ON h.grid_id = c.grid_id AND h.timestamp = hrs.timestamp
  LEFT JOIN b ON b.grid_id = c.grid_id AND b.hour = hour(hrs.timestamp)
), s AS (
  SELECT *, timestamp - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY grid_id ORDER BY timestamp) AS run FROM every WHERE silent
), o AS (
  SELECT grid_id, min(timestamp) AS start_hour, max(timestamp) AS end_hour, count(*) AS hours, sum(base) AS expected_activity
  FROM s GROUP BY grid_id, run
)
SELECT grid_id, start_hour, end_hour, hours, expected_activity,
       (SELECT count(*) FROM every e WHERE e.silent AND e.timestamp = o.start_hour) AS silent_cells,
       end_hour = (SELECT max(timestamp) FROM h) AS ongoing
FROM o WHERE expected_activity > 0"""
)
