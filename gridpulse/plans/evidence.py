"""Evidence reports per cell over a table folder, with reference statements (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import anomaly, evidence, features, quality, ranking, reports
from gridpulse.plans.anomaly import _SCORES_CTE
from gridpulse.plans.common import cell_hour_table, dimension, materialized_cell_hours, with_views
from gridpulse.plans.features import _SNAPSHOT_SQL
from gridpulse.plans.risk import _BATCH_SQL, grid_only_requests, predict_risk_for, risk_scores
from gridpulse.sources.tables import read_table


def _latest_scores(h: DataFrame) -> DataFrame:
    return anomaly.latest_per_grid(anomaly.score_anomalies(h).drop("reason"))


def grid_evidence(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stored features with the latest anomaly score at or before the feature time."""
    h = materialized_cell_hours(spark, root)
    return evidence.grid_evidence(features.feature_refresh(h), anomaly.score_anomalies(h), as_of=as_of)


def attention_package(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top-scored cells of the latest scored hour with activity, features and risk."""
    h = materialized_cell_hours(spark, root)
    return evidence.attention_package(
        anomaly.score_anomalies(h), h, features.feature_refresh(h), risk_scores(spark, root, h), k=k
    )


def evidence_severity(spark: SparkSession, root: str) -> DataFrame:
    """Grade of each known cell's anomaly evidence."""
    return evidence.evidence_severity(dimension(spark, root), _latest_scores(cell_hour_table(spark, root)))


def _cell_predictions(spark: SparkSession, root: str, h: DataFrame) -> DataFrame:
    return predict_risk_for(spark, root, grid_only_requests(h), h)


def review_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rule alert, model risk and anomaly direction per cell, with disagreements named."""
    h = materialized_cell_hours(spark, root)
    alerts = ranking.with_alert_columns(ranking.rows_at_hour(h))
    return evidence.review_anomalies(h, alerts, _cell_predictions(spark, root, h), _latest_scores(h))


def explain_grids(spark: SparkSession, root: str) -> DataFrame:
    """One explanation row per active cell."""
    h = materialized_cell_hours(spark, root)
    return evidence.explain_grids(
        h, dimension(spark, root), features.feature_refresh(h), _latest_scores(h), _cell_predictions(spark, root, h)
    )


def investigation_brief(spark: SparkSession, root: str) -> DataFrame:
    """Investigation verdict per known cell, naming missing evidence sources."""
    h = materialized_cell_hours(spark, root)
    health = quality.load_health_status(h, read_table(spark, root, "ingestion_log"))
    return evidence.investigation_brief(
        dimension(spark, root), reports.history_summary(h), features.feature_refresh(h), _latest_scores(h), health
    )


_LATEST_SCORES = _SCORES_CTE + """, latest AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY feature_timestamp DESC) = 1
)"""

_FEATS = _SNAPSHOT_SQL.format(src="h") + """, cellfeats AS (
  SELECT grid_id, (SELECT max(timestamp) FROM h) AS feature_timestamp, avg_activity, activity_growth, active_hours,
         peak_ratio, variability, internet_share,
         CASE WHEN rows >= 20 THEN 'VALID' ELSE 'PARTIAL' END AS data_quality_status FROM snap
)"""

# Risk level of a request carrying only the cell id: stored snapshot features, default model.
_CELL_RISK = """, dmodel AS (
  SELECT * FROM model_registry WHERE status = 'active' AND coefficients IS NOT NULL AND intercept IS NOT NULL
    AND len(coefficients) = len(features) LIMIT 1
), cell_p AS (
  SELECT f.grid_id, 1 / (1 + exp(-(m.intercept + list_sum(list_transform(range(1, 7), lambda i: m.coefficients[i] *
           [f.avg_activity, f.activity_growth, f.active_hours, f.peak_ratio, f.variability, f.internet_share][i]))))) AS p
  FROM cellfeats f CROSS JOIN dmodel m WHERE f.grid_id IN (SELECT grid_id FROM dim)
), cell_risk AS (
  SELECT grid_id, CASE WHEN p >= 0.75 THEN 'CRITICAL' WHEN p >= 0.5 THEN 'HIGH' WHEN p >= 0.25 THEN 'MEDIUM'
                       ELSE 'LOW' END AS risk_level FROM cell_p
)"""

GRID_EVIDENCE_SQL = with_views(
    _SCORES_CTE
    + _FEATS
    + """, best AS (
  SELECT f.grid_id, s.feature_timestamp AS score_timestamp, s.anomaly_score, s.direction, s.anomaly_flag
  FROM cellfeats f JOIN scored s ON s.grid_id = f.grid_id AND s.feature_timestamp <= f.feature_timestamp
  QUALIFY row_number() OVER (PARTITION BY f.grid_id ORDER BY s.feature_timestamp DESC) = 1
)
SELECT f.grid_id, f.feature_timestamp, avg_activity, activity_growth, active_hours, peak_ratio, variability,
       internet_share, data_quality_status, score_timestamp, anomaly_score, direction,
       CASE WHEN anomaly_flag THEN [direction] ELSE []::VARCHAR[] END AS alert_directions
FROM cellfeats f JOIN best b USING (grid_id)"""
)

ATTENTION_PACKAGE_SQL = with_views(
    _BATCH_SQL.replace("), model AS (", "), model AS (", 1)
    + _SCORES_CTE
    + _FEATS
    + """, top AS (
  SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, grid_id) AS INTEGER) AS rank, grid_id,
         feature_timestamp, anomaly_score, direction
  FROM scored WHERE feature_timestamp = (SELECT max(feature_timestamp) FROM scored)
  ORDER BY anomaly_score DESC NULLS LAST, grid_id LIMIT 10
), act AS (
  SELECT t.grid_id, h.timestamp AS activity_timestamp, h.total_activity, h.internet_share
  FROM top t JOIN h ON h.grid_id = t.grid_id AND h.timestamp <= t.feature_timestamp
  QUALIFY row_number() OVER (PARTITION BY t.grid_id ORDER BY h.timestamp DESC) = 1
), rk AS (
  SELECT grid_id, risk_score, risk_level FROM risk_levels
  QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY feature_timestamp DESC) = 1
)
SELECT t.rank, t.grid_id, t.feature_timestamp, t.anomaly_score, t.direction, a.activity_timestamp, a.total_activity,
       a.internet_share, f.avg_activity, f.activity_growth, f.peak_ratio, f.data_quality_status, r.risk_score, r.risk_level
FROM top t LEFT JOIN act a USING (grid_id) LEFT JOIN cellfeats f USING (grid_id) LEFT JOIN rk r USING (grid_id)"""
)

EVIDENCE_SEVERITY_SQL = with_views(
    _LATEST_SCORES
    + """
SELECT d.grid_id, l.feature_timestamp, l.direction, l.anomaly_score,
       CASE WHEN l.direction IS NULL OR l.anomaly_score IS NULL THEN 'UNDETERMINED' WHEN l.direction = 'NORMAL' THEN 'NORMAL'
            WHEN abs(l.anomaly_score) >= 100 THEN 'HIGH' ELSE 'ATTENTION' END AS evidence_severity
FROM dim d LEFT JOIN latest l USING (grid_id)"""
)

_ALERT_TYPE_SQL = (
    "CASE WHEN total_activity >= 2000 THEN 'HIGH_ACTIVITY' WHEN total_activity >= 1000 THEN 'HIGH_ACTIVITY' "
    "WHEN internet_activity >= 500 AND internet_share > 0.85 THEN 'INTERNET_SURGE' "
    "WHEN total_activity >= 500 THEN 'ACTIVITY_SPIKE' ELSE 'ELEVATED_ACTIVITY' END"
)

REVIEW_ANOMALIES_SQL = with_views(
    _LATEST_SCORES
    + _FEATS
    + _CELL_RISK
    + f""", al AS (
  SELECT grid_id, {_ALERT_TYPE_SQL} AS alert_type FROM h
  WHERE timestamp = (SELECT max(timestamp) FROM h) AND total_activity >= 300
), base AS (
  SELECT c.grid_id, al.alert_type, cr.risk_level, coalesce(l.direction, 'NORMAL') AS anomaly_direction,
         coalesce(cr.risk_level IN ('MEDIUM', 'HIGH', 'CRITICAL'), false) AS elevated
  FROM (SELECT DISTINCT grid_id FROM h) c LEFT JOIN al USING (grid_id) LEFT JOIN cell_risk cr USING (grid_id)
  LEFT JOIN latest l USING (grid_id)
)
SELECT grid_id, alert_type, risk_level, anomaly_direction,
       CASE WHEN elevated AND anomaly_direction IN ('HIGH', 'LOW') THEN 'AGREEMENT (ELEVATED)'
            WHEN NOT elevated AND anomaly_direction NOT IN ('HIGH', 'LOW') AND alert_type IS NULL THEN 'AGREEMENT (NORMAL)'
            ELSE 'PARTIAL DISAGREEMENT' END AS verdict,
       list_filter([CASE WHEN anomaly_direction IN ('HIGH', 'LOW') AND NOT elevated THEN 'ANOMALY_WITHOUT_MODEL' END,
                    CASE WHEN alert_type IS NOT NULL AND NOT elevated THEN 'ALERT_WITHOUT_MODEL' END,
                    CASE WHEN elevated AND anomaly_direction NOT IN ('HIGH', 'LOW') THEN 'MODEL_WITHOUT_ANOMALY' END],
                   lambda x: x IS NOT NULL) AS discrepancies
FROM base"""
)

EXPLAIN_GRIDS_SQL = with_views(
    _LATEST_SCORES
    + _FEATS
    + _CELL_RISK
    + """, newest AS (
  SELECT grid_id, timestamp AS latest_timestamp, total_activity AS latest_activity FROM h
  QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) = 1
)
SELECT n.grid_id, d.centroid_lon, d.centroid_lat, n.latest_timestamp, n.latest_activity, f.avg_activity,
       f.activity_growth, l.direction, l.anomaly_score, cr.risk_level,
       CASE WHEN cr.risk_level = 'CRITICAL' THEN 'CRITICAL'
            WHEN cr.risk_level = 'HIGH' OR l.direction = 'HIGH' THEN 'ELEVATED' ELSE 'NORMAL' END AS status,
       coalesce(f.activity_growth > 1.5, false) AS growth_note
FROM newest n LEFT JOIN dim d USING (grid_id) LEFT JOIN cellfeats f USING (grid_id) LEFT JOIN latest l USING (grid_id)
LEFT JOIN cell_risk cr USING (grid_id)"""
)

INVESTIGATION_BRIEF_SQL = with_views(
    _LATEST_SCORES
    + _FEATS
    + """, hist AS (
  SELECT grid_id, max(CASE WHEN rn = 1 THEN total_activity END) AS latest_activity FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) AS rn FROM h) GROUP BY grid_id
), health AS (
  SELECT CASE WHEN (SELECT count(*) FROM h) = 0 THEN 'UNHEALTHY'
              WHEN (SELECT count(*) FROM ingestion_log WHERE upper(trim(status)) = 'INVALID') > 0 THEN 'DEGRADED'
              ELSE 'HEALTHY' END AS health
), b AS (
  SELECT d.grid_id, (SELECT health FROM health) AS health, l.direction, l.anomaly_score, hi.latest_activity,
         list_filter([CASE WHEN d.centroid_lon IS NULL THEN 'location' END,
                      CASE WHEN hi.grid_id IS NULL THEN 'activity' END,
                      CASE WHEN f.grid_id IS NULL THEN 'features' END,
                      CASE WHEN l.direction IS NULL OR l.anomaly_score IS NULL THEN 'anomaly' END],
                     lambda x: x IS NOT NULL) AS missing_sources
  FROM dim d LEFT JOIN hist hi USING (grid_id) LEFT JOIN cellfeats f USING (grid_id) LEFT JOIN latest l USING (grid_id)
)
SELECT grid_id, health, direction, anomaly_score, latest_activity, missing_sources,
       CASE WHEN health = 'HEALTHY' AND direction = 'HIGH' THEN 'HIGH'
            WHEN len(missing_sources) > 0 OR health <> 'HEALTHY' OR direction = 'LOW' THEN 'ATTENTION'
            ELSE 'NORMAL' END AS level
FROM b"""
)
