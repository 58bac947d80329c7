"""Risk-model jobs and reports over a table folder, with reference statements (DuckDB)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpulse.functions.columns import as_timestamp
from gridpulse.operators import alerts, anomaly, features, risk
from gridpulse.plans.common import cell_hour_table, checkpointed, dimension, materialized_cell_hours, with_views
from gridpulse.plans.features import ROLLING6_SQL, _SNAPSHOT_SQL
from gridpulse.session import new_work_dir
from gridpulse.sources.store import latest_release, merge_table, read_release, write_release
from gridpulse.sources.tables import read_table

RISK_KEYS = ["grid_id", "feature_timestamp"]


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def risk_scores(spark: SparkSession, root: str, h: DataFrame | None = None) -> DataFrame:
    """Batch risk scores of every complete rolling feature row (lazy, not stored)."""
    h = h if h is not None else cell_hour_table(spark, root)
    return risk.score_risk_batch(features.rolling_feature_table(h), registry(spark, root))


def run_risk_batch_scoring(spark: SparkSession, h: DataFrame, reg: DataFrame, table: str) -> dict:
    """Score, upsert the risk table by (grid_id, feature_timestamp), report counts per level."""
    scored = risk.score_risk_batch(features.rolling_feature_table(h), reg)
    # Partitioned by the scored hour's date: a run over new days rewrites only those days.
    dated = scored.withColumn("risk_date", F.to_date(risk.risk_timestamp()))
    merge_table(spark, dated, table, RISK_KEYS, mode="upsert", partition_by="risk_date")
    stored = spark.read.parquet(table)
    levels = {r["risk_level"]: r["rows"] for r in risk.risk_level_counts(stored).collect()}
    return {"table": table, "levels": levels}


def risk_batch_scoring_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Score all complete rolling feature rows with the active model and upsert the risk table."""
    table = table or f"{new_work_dir(spark, 'risk')}/network_risk_scores"
    run_risk_batch_scoring(spark, cell_hour_table(spark, root), registry(spark, root), table)
    return spark.read.parquet(table).select("grid_id", "feature_timestamp", "risk_score", "risk_level", "model_version")


def align_next_hour(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction with the next clock hour's activity and rule flag."""
    h = cell_hour_table(spark, root)
    return risk.align_next_hour(risk_scores(spark, root, h), alerts.daily_median_rule(h))


def model_vs_rule(spark: SparkSession, root: str) -> DataFrame:
    """Model high-risk calls against the daily-median rule one hour later."""
    return risk.model_vs_rule(align_next_hour(spark, root))


def signal_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each combination of model, anomaly and rule signals."""
    h = cell_hour_table(spark, root)
    aligned = risk.align_next_hour(risk_scores(spark, root, h), alerts.daily_median_rule(h))
    return risk.signal_agreement(aligned, anomaly.score_anomalies(h))


def risk_attention_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty highest-risk cell-hours with a reason."""
    return risk.risk_attention_report(risk_scores(spark, root), k=k)


def model_catalog(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Models that can serve predictions, or the one named ``version`` (``KeyError`` when there is none)."""
    models = registry(spark, root)
    return risk.model_catalog(models if version is None else risk.require_version(models, version))


def predict_risk_for(spark: SparkSession, root: str, requests: DataFrame, h: DataFrame | None = None) -> DataFrame:
    """Answer the given risk requests against the tables under ``root``."""
    # Snapshot, trailing features and anomaly scores all read the cell-hour table.
    h = h if h is not None else materialized_cell_hours(spark, root)
    snap = features.feature_refresh(h)
    # Past features are built only for cells that a request asks about at a past time.
    past = requests.where(F.col("as_of").isNotNull()).select("grid_id").distinct()
    trailing = features.trailing_snapshot(h.join(past, "grid_id", "left_semi"))
    latest = anomaly.latest_per_grid(anomaly.score_anomalies(h).drop("reason"))
    return risk.predict_risk(requests, dimension(spark, root), registry(spark, root), snap, trailing, latest)


def predict_risk(spark: SparkSession, root: str) -> DataFrame:
    """Answer every stored next-hour risk request."""
    return predict_risk_for(spark, root, read_table(spark, root, "risk_requests"))


def grid_only_requests(h: DataFrame) -> DataFrame:
    """One request per cell of ``h`` carrying only the cell id."""
    cells = h.select("grid_id").distinct()
    return cells.select(
        F.col("grid_id").cast("bigint").alias("request_id"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        "grid_id",
        F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("timestamp_ntz").alias("as_of"),
        *[F.lit(None).cast("int" if c == "active_hours" else "double").alias(c) for c in features.SNAPSHOT_FEATURES],
    )


def train_model(spark: SparkSession, split: DataFrame, feats, q: float, version: str, family: str, out: str) -> Row:
    """Fit, evaluate and save one model; returns its registry row.

    ``split`` holds complete rows marked train or test.  Below ``out`` are
    stored: the fitted ``model``, its ``metadata``, the ``evaluation`` on the
    test date (confusion matrix, accuracy, precision, recall) and the
    ``coefficients`` ranked by magnitude.
    """
    risk.check_no_overlap(split)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    threshold = risk.label_threshold(train, q)
    train_l = risk.add_label(train, threshold).cache()
    test_l = risk.add_label(test, threshold)
    model = risk.fit_logistic(train_l, feats)
    coefs = risk.coefficient_table(spark, model, feats)
    metrics = risk.evaluate_classifier(risk.predict_with(model, test_l))
    model.write().overwrite().save(f"{out}/model")
    meta = {
        "model_version": version,
        "model_type": "logistic_regression",
        "feature_family": family,
        "features": list(feats),
        "label_threshold": threshold.collect()[0]["threshold"],
        "threshold_percentile": int(round(q * 100)),
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        f"{out}/metadata"
    )
    metrics.write.mode("overwrite").parquet(f"{out}/evaluation")
    risk.ranked_coefficients(coefs).write.mode("overwrite").parquet(f"{out}/coefficients")
    train_l.unpersist()
    fitted = model.stages[-1]
    weights = {"coefficients": [float(c) for c in fitted.coefficients.toArray()], "intercept": float(fitted.intercept)}
    return Row(**meta, **weights, trained_at=dt.datetime.now(), status="active")


def fitted_terms(spark: SparkSession, model: Row) -> DataFrame:
    """One row per term of a trained model: the features in order, then the intercept."""
    terms = [*zip(model["features"], model["coefficients"]), ("intercept", model["intercept"])]
    return spark.createDataFrame(terms, "term string, coefficient double")


def _train_rolling_6(spark: SparkSession, h: DataFrame, version: str, out: str) -> Row:
    # The split, the threshold, the fit and the evaluation all read these rows.
    rows = checkpointed(spark, risk.training_rows(h))
    return train_model(spark, risk.chronological_split(rows), features.ROLLING6_FEATURES, 0.95, version, "rolling_6", out)


def risk_model_training(spark: SparkSession, root: str, out: str | None = None, version: str = "lr_v2") -> DataFrame:
    """Train the 6-row rolling model on the first six dates, evaluate on the seventh and save it."""
    out = out or new_work_dir(spark, "train-v2")
    return fitted_terms(spark, _train_rolling_6(spark, cell_hour_table(spark, root), version, out))


def risk_training_v1(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the first-generation model on 24-row features with a 90th-percentile label."""
    out = out or new_work_dir(spark, "train-v1")
    split = checkpointed(spark, risk.split_rows_v1(cell_hour_table(spark, root)))
    return fitted_terms(spark, train_model(spark, split, features.SNAPSHOT_FEATURES, 0.90, "lr_v1", "snapshot_24", out))


def run_model_release(spark: SparkSession, h: DataFrame, registry_path: str, work: str, version: str) -> dict:
    """Train a model on ``h``, make it the active version of the stored registry and score with it.

    The registry below ``registry_path`` is a series of releases.  The new one
    is written only after training and evaluation have succeeded, and takes
    effect in one step, so readers always find exactly one active model.
    Scoring reads the model back from the registry.
    """
    risk.check_new_version(read_release(spark, registry_path), version)
    model = _train_rolling_6(spark, h, version, f"{work}/training-{version}")
    before = read_release(spark, registry_path)
    columns = [f for f in before.schema.fields if f.name != "trained_at"]
    row = spark.createDataFrame([tuple(model[f.name] for f in columns)], StructType(columns))
    row = row.withColumn("trained_at", as_timestamp(model["trained_at"]))
    release = write_release(risk.with_new_model(before, row), registry_path)
    scored = run_risk_batch_scoring(spark, h, read_release(spark, registry_path), f"{work}/network_risk_scores")
    evaluation = spark.read.parquet(f"{work}/training-{version}/evaluation").first().asDict()
    return {"release": release, "evaluation": evaluation, "levels": scored["levels"]}


def model_release(spark: SparkSession, root: str, version: str = "lr_v4", work: str | None = None) -> DataFrame:
    """Train the second-generation model, release it as the active version and list every version's terms.

    ``work`` keeps the registry's releases, the evaluation and the risk scores;
    its first release is the registry under ``root``.
    """
    work = work or new_work_dir(spark, "release")
    path = f"{work}/model_registry"
    if latest_release(spark, path) is None:
        write_release(registry(spark, root), path)
    run_model_release(spark, materialized_cell_hours(spark, root), path, work, version)
    return risk.model_terms(read_release(spark, path))


def model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well every servable model would have foretold high next-hour activity over the stored history."""
    return risk.model_backtest(materialized_cell_hours(spark, root), registry(spark, root))


def approx_label_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th-percentile label threshold of the training rows with class balance."""
    rows = risk.chronological_split(risk.training_rows(cell_hour_table(spark, root)))
    return risk.approx_label_threshold(rows.where(F.col("split") == "train"))


_BATCH_SQL = ROLLING6_SQL + """, model AS (
  SELECT * FROM model_registry WHERE status = 'active' AND coefficients IS NOT NULL AND intercept IS NOT NULL
), feats AS (
  SELECT * FROM rolling6 WHERE row_number >= 12 AND next_total_activity IS NOT NULL
    AND avg_activity IS NOT NULL AND activity_growth IS NOT NULL AND active_hours IS NOT NULL
    AND peak_ratio IS NOT NULL AND variability IS NOT NULL AND internet_share_avg IS NOT NULL
), z AS (
  SELECT f.grid_id, f.timestamp, m.model_version,
         m.intercept + list_sum(list_transform(range(1, len(m.features) + 1), lambda i: m.coefficients[i] *
           CASE m.features[i] WHEN 'avg_activity' THEN f.avg_activity WHEN 'activity_growth' THEN f.activity_growth
             WHEN 'active_hours' THEN f.active_hours WHEN 'peak_ratio' THEN f.peak_ratio
             WHEN 'variability' THEN f.variability WHEN 'internet_share_avg' THEN f.internet_share_avg END)) AS z
  FROM feats f CROSS JOIN model m
), risk AS (
  SELECT grid_id, timestamp, CAST(strftime(timestamp, '%Y%m%d%H') AS BIGINT) AS feature_timestamp,
         100.0 / (1 + exp(-z)) AS risk_score, model_version FROM z
), risk_levels AS (
  SELECT *, CASE WHEN risk_score <= 30 THEN 'LOW' WHEN risk_score <= 70 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
  FROM risk
)"""

RISK_BATCH_SCORING_SQL = with_views(
    _BATCH_SQL + "\nSELECT grid_id, feature_timestamp, risk_score, risk_level, model_version FROM risk_levels"
)

_ALIGN_SQL = _BATCH_SQL + """, rule AS (
  SELECT grid_id, timestamp, total_activity,
         total_activity >= 1.5 * quantile_cont(total_activity, 0.5) OVER (PARTITION BY grid_id, date) AS rule_flag FROM h
), aligned AS (
  SELECT r.grid_id, r.timestamp, r.risk_score, r.risk_score >= 50 AS predicted_high,
         n.total_activity AS next_total_activity, n.rule_flag AS next_rule_flag
  FROM risk_levels r JOIN rule n ON n.grid_id = r.grid_id AND n.timestamp = r.timestamp + INTERVAL 1 HOUR
)"""

ALIGN_NEXT_HOUR_SQL = with_views(_ALIGN_SQL + "\nSELECT * FROM aligned")

MODEL_VS_RULE_SQL = with_views(
    _ALIGN_SQL
    + """
SELECT CASE WHEN predicted_high = next_rule_flag THEN 'AGREE' WHEN predicted_high THEN 'ML_ONLY' ELSE 'RULE_ONLY' END AS category,
       count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM aligned) AS pct
FROM aligned GROUP BY 1"""
)

SIGNAL_AGREEMENT_SQL = with_views(
    _ALIGN_SQL
    + """, sc AS (
  SELECT grid_id, timestamp, total_activity,
         quantile_cont(total_activity, 0.5) OVER (PARTITION BY grid_id, hour) AS b FROM h
), s2 AS (
  SELECT grid_id, timestamp, CASE WHEN b = 0 THEN NULL ELSE (total_activity - b) / b * 100 END AS anomaly_score FROM sc
), s3 AS (
  SELECT *, coalesce(anomaly_score >= 50 OR anomaly_score <= -50, false) AS anomaly_flag FROM s2
), j AS (SELECT a.*, s3.anomaly_flag, s3.anomaly_score FROM aligned a JOIN s3 USING (grid_id, timestamp))
SELECT predicted_high AS model, anomaly_flag AS anomaly, next_rule_flag AS rule, count(*) AS rows,
       count(*) / (SELECT count(*) FROM j) AS share, avg(risk_score) AS mean_risk_score,
       avg(anomaly_score) AS mean_anomaly_score
FROM j GROUP BY 1, 2, 3"""
)

RISK_ATTENTION_REPORT_SQL = with_views(
    _BATCH_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, grid_id, feature_timestamp) AS INTEGER) AS rank,
       grid_id, feature_timestamp, risk_score, risk_level, model_version,
       CASE WHEN risk_level = 'HIGH' THEN 'Model expects next-hour activity above the high-activity threshold'
            WHEN risk_level = 'MEDIUM' THEN 'Model sees a moderate chance of high next-hour activity'
            ELSE 'Model expects ordinary next-hour activity' END AS reason
FROM risk_levels ORDER BY risk_score DESC, grid_id, feature_timestamp LIMIT 20"""
)

MODEL_CATALOG_SQL = """
SELECT model_version, model_type, feature_family, CAST(len(features) AS INTEGER) AS feature_count, label_threshold,
       trained_at, status = 'active' AS is_default
FROM model_registry
WHERE coefficients IS NOT NULL AND intercept IS NOT NULL AND len(coefficients) = len(features)
"""

PREDICT_RISK_SQL = with_views(
    _SNAPSHOT_SQL.format(src="h")
    + """, req AS (SELECT *, date_trunc('hour', as_of) AS at FROM risk_requests),
asof_rows AS (
  SELECT q.request_id, h.*, row_number() OVER (PARTITION BY q.request_id ORDER BY h.timestamp DESC) AS rn2
  FROM req q JOIN h ON h.grid_id = q.grid_id AND h.timestamp <= q.at WHERE q.at IS NOT NULL
), ar AS (SELECT *, least(count(*) OVER (PARTITION BY request_id), 24) AS n FROM asof_rows WHERE rn2 <= 24),
asof_f AS (
  SELECT request_id, avg(total_activity) AS avg_activity,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE
           (avg(total_activity) FILTER (WHERE n - rn2 + 1 > n // 2) - avg(total_activity) FILTER (WHERE n - rn2 + 1 <= n // 2))
           / (avg(total_activity) FILTER (WHERE n - rn2 + 1 <= n // 2) + 1e-5) END AS activity_growth,
         count(*) FILTER (WHERE total_activity > 0) AS active_hours,
         max(total_activity) / (avg(total_activity) + 1e-5) AS peak_ratio,
         stddev_pop(total_activity) / (avg(total_activity) + 1e-5) AS variability,
         CASE WHEN sum(total_activity) = 0 THEN 0.0 ELSE sum(internet_activity) / (sum(total_activity) + 1e-5) END AS internet_share
  FROM ar GROUP BY request_id
), models AS (
  SELECT * FROM model_registry WHERE coefficients IS NOT NULL AND intercept IS NOT NULL AND len(coefficients) = len(features)
), dflt AS (SELECT model_version FROM models WHERE status = 'active' LIMIT 1),
res AS (
  SELECT q.request_id, q.grid_id, coalesce(q.model_version, (SELECT model_version FROM dflt)) AS version,
         (coalesce(q.avg_activity < 0, false) OR coalesce(q.peak_ratio < 0, false) OR coalesce(q.variability < 0, false)
          OR coalesce(q.active_hours < 0 OR q.active_hours > 24, false)
          OR coalesce(q.internet_share < 0 OR q.internet_share > 1, false)) AS invalid,
         q.grid_id IN (SELECT grid_id FROM dim) AS known,
         [coalesce(q.avg_activity, CASE WHEN q.at IS NOT NULL THEN a.avg_activity ELSE s.avg_activity END),
          coalesce(q.activity_growth, CASE WHEN q.at IS NOT NULL THEN a.activity_growth ELSE s.activity_growth END),
          coalesce(q.active_hours, CASE WHEN q.at IS NOT NULL THEN a.active_hours ELSE s.active_hours END),
          coalesce(q.peak_ratio, CASE WHEN q.at IS NOT NULL THEN a.peak_ratio ELSE s.peak_ratio END),
          coalesce(q.variability, CASE WHEN q.at IS NOT NULL THEN a.variability ELSE s.variability END),
          coalesce(q.internet_share, CASE WHEN q.at IS NOT NULL THEN a.internet_share ELSE s.internet_share END)]::DOUBLE[] AS v
  FROM req q LEFT JOIN asof_f a USING (request_id) LEFT JOIN snap s ON s.grid_id = q.grid_id
), latest_dir AS (
  SELECT grid_id, CASE WHEN b = 0 THEN 'NORMAL' WHEN (total_activity - b) / b * 100 >= 50 THEN 'HIGH'
                       WHEN (total_activity - b) / b * 100 <= -50 THEN 'LOW' ELSE 'NORMAL' END AS direction
  FROM (SELECT grid_id, timestamp, total_activity,
               quantile_cont(total_activity, 0.5) OVER (PARTITION BY grid_id, hour) AS b FROM h)
  QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY timestamp DESC) = 1
), scored AS (
  SELECT r.*, m.coefficients, m.intercept, m.features,
         CASE WHEN r.invalid THEN 'INVALID_REQUEST' WHEN NOT coalesce(r.known, false) THEN 'UNKNOWN_GRID'
              WHEN m.coefficients IS NULL THEN 'UNKNOWN_MODEL'
              WHEN list_count(r.v) < 6 THEN 'NO_FEATURES' END AS error
  FROM res r LEFT JOIN models m ON m.model_version = r.version
)
SELECT request_id, grid_id, CASE WHEN error IS NULL THEN version END AS model_version,
       CASE WHEN error IS NULL THEN 1 / (1 + exp(-(intercept + list_sum(list_transform(range(1, 7), lambda i: coefficients[i] * v[i]))))) END AS risk_score,
       CASE WHEN error IS NULL THEN
         CASE WHEN 1 / (1 + exp(-(intercept + list_sum(list_transform(range(1, 7), lambda i: coefficients[i] * v[i]))))) >= 0.75 THEN 'CRITICAL'
              WHEN 1 / (1 + exp(-(intercept + list_sum(list_transform(range(1, 7), lambda i: coefficients[i] * v[i]))))) >= 0.5 THEN 'HIGH'
              WHEN 1 / (1 + exp(-(intercept + list_sum(list_transform(range(1, 7), lambda i: coefficients[i] * v[i]))))) >= 0.25 THEN 'MEDIUM'
              ELSE 'LOW' END END AS risk_level,
       error,
       CASE WHEN error IS NULL THEN 'largest weight: ' || features[list_position(list_transform(coefficients, lambda c: abs(c)),
                                                                   list_max(list_transform(coefficients, lambda c: abs(c))))]
            || '; ' || coalesce('latest anomaly: ' || ld.direction, 'no anomaly score on record') END AS note
FROM scored LEFT JOIN latest_dir ld USING (grid_id)"""
)

# Snapshot features of every cell-hour from a frame that ends with it (halves by position in the frame).
MODEL_BACKTEST_SQL = with_views(
    ROLLING6_SQL
    + """, f24 AS (
  SELECT grid_id, timestamp, list(total_activity) OVER f AS v, sum(internet_activity) OVER f AS net
  FROM h WINDOW f AS (PARTITION BY grid_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), s24 AS (
  SELECT grid_id, timestamp, len(v) AS n, list_avg(v) AS m, list_avg(v[:len(v) // 2]) AS early, list_avg(v[len(v) // 2 + 1:]) AS late,
         len(list_filter(v, lambda x: x > 0)) AS active, list_max(v) AS mx, list_stddev_pop(v) AS sd, list_sum(v) AS total, net
  FROM f24
), rows AS (
  SELECT r.*, {'avg_activity': m, 'activity_growth': CASE WHEN n = 1 THEN 0 ELSE (late - early) / (early + 1e-5) END,
               'active_hours': active, 'peak_ratio': mx / (m + 1e-5), 'variability': sd / (m + 1e-5),
               'internet_share': CASE WHEN total = 0 THEN 0 ELSE net / (total + 1e-5) END} AS s
  FROM rolling6 r JOIN s24 USING (grid_id, timestamp) WHERE row_number >= 12 AND next_total_activity IS NOT NULL
), models AS (
  SELECT * FROM model_registry WHERE coefficients IS NOT NULL AND intercept IS NOT NULL AND len(coefficients) = len(features)
    AND label_threshold IS NOT NULL
), x AS (
  SELECT m.model_version, m.label_threshold, next_total_activity, m.coefficients AS c, m.intercept,
         list_transform(m.features, lambda f: CASE WHEN m.feature_family = 'rolling_6' THEN
           CASE f WHEN 'avg_activity' THEN r.avg_activity WHEN 'activity_growth' THEN r.activity_growth WHEN 'active_hours' THEN r.active_hours
                  WHEN 'peak_ratio' THEN r.peak_ratio WHEN 'variability' THEN r.variability WHEN 'internet_share_avg' THEN r.internet_share_avg END
           ELSE CASE f WHEN 'avg_activity' THEN s.avg_activity WHEN 'activity_growth' THEN s.activity_growth
                  WHEN 'active_hours' THEN s.active_hours WHEN 'peak_ratio' THEN s.peak_ratio WHEN 'variability' THEN s.variability
                  WHEN 'internet_share' THEN s.internet_share END END) AS v
  FROM rows r CROSS JOIN models m
), p AS (
  SELECT model_version, next_total_activity > label_threshold AS y,
         100 / (1 + exp(-(intercept + list_sum(list_transform(range(1, len(c) + 1), lambda i: c[i] * v[i]))))) >= 50 AS p
  FROM x WHERE list_count(v) = len(c)
), k AS (
  SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE p AND y) AS tp, count(*) FILTER (WHERE p AND NOT y) AS fp,
         count(*) FILTER (WHERE NOT p AND y) AS fn, count(*) FILTER (WHERE NOT p AND NOT y) AS tn FROM p GROUP BY 1
)
SELECT model_version, rows, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce((tp + fn) / nullif(rows, 0), 0) AS base_rate
FROM k"""
)
