"""Per-cell evidence: as-of joins of features, scores, activity and risk, and verdicts.

Each report has one row per cell.  Latest-row lookups are ``max_by`` partial
aggregates per cell, and the few top-k packages join only their k cells, so no
report gathers a cell's history into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.columns import as_timestamp, to_datetime
from gridpulse.operators.ranking import check_k, top_k


def grid_evidence(feats: DataFrame, scores: DataFrame, as_of=None) -> DataFrame:
    """Each feature row with the cell's latest score at or before the feature time (inner)."""
    if as_of is not None:
        at = as_timestamp(to_datetime(as_of))
        feats = feats.where(F.col("feature_timestamp") <= at)
        scores = scores.where(F.col("feature_timestamp") <= at)
    stamps = feats.select("grid_id", F.col("feature_timestamp").alias("_ft"))
    cand = scores.select(
        "grid_id",
        F.col("feature_timestamp").alias("score_timestamp"),
        "anomaly_score",
        "direction",
        "anomaly_flag",
    ).join(stamps, "grid_id")
    best = (
        cand.where(F.col("score_timestamp") <= F.col("_ft"))
        .groupBy("grid_id", "_ft")
        .agg(F.max_by(F.struct("score_timestamp", "anomaly_score", "direction", "anomaly_flag"), "score_timestamp").alias("s"))
    )
    out = feats.join(best.withColumnRenamed("_ft", "feature_timestamp"), ["grid_id", "feature_timestamp"])
    return out.select(
        "grid_id",
        "feature_timestamp",
        "avg_activity",
        "activity_growth",
        "active_hours",
        "peak_ratio",
        "variability",
        "internet_share",
        "data_quality_status",
        F.col("s.score_timestamp").alias("score_timestamp"),
        F.col("s.anomaly_score").alias("anomaly_score"),
        F.col("s.direction").alias("direction"),
        F.when(F.col("s.anomaly_flag"), F.array(F.col("s.direction")))
        .otherwise(F.array().cast("array<string>"))
        .alias("alert_directions"),
    )


def attention_package(scores: DataFrame, h: DataFrame, feats: DataFrame, risk: DataFrame, k: int = 10) -> DataFrame:
    """Top k scores at the latest scored hour, each with latest activity, features and risk."""
    check_k(k)
    latest = scores.agg(F.max("feature_timestamp").alias("_t"))
    at = scores.join(F.broadcast(latest), F.col("feature_timestamp") == F.col("_t"))
    order = [F.col("anomaly_score").desc_nulls_last(), F.col("grid_id").asc()]
    top = top_k(at.select("grid_id", "feature_timestamp", "anomaly_score", "direction"), order, k)
    # The package has k rows by construction, so it is broadcast to the lookups.
    cells = F.broadcast(top.select("grid_id", F.col("feature_timestamp").alias("_t")))
    act = (
        h.join(cells, "grid_id")
        .where(F.col("timestamp") <= F.col("_t"))
        .groupBy("grid_id")
        .agg(F.max_by(F.struct("timestamp", "total_activity", "internet_share"), "timestamp").alias("a"))
    )
    rk = (
        risk.join(cells.select("grid_id"), "grid_id")
        .groupBy("grid_id")
        .agg(F.max_by(F.struct("risk_score", "risk_level"), "feature_timestamp").alias("r"))
    )
    f = feats.select("grid_id", "avg_activity", "activity_growth", "peak_ratio", "data_quality_status")
    out = top.join(act, "grid_id", "left").join(f, "grid_id", "left").join(rk, "grid_id", "left")
    return out.select(
        "rank",
        "grid_id",
        "feature_timestamp",
        "anomaly_score",
        "direction",
        F.col("a.timestamp").alias("activity_timestamp"),
        F.col("a.total_activity").alias("total_activity"),
        F.col("a.internet_share").alias("internet_share"),
        "avg_activity",
        "activity_growth",
        "peak_ratio",
        "data_quality_status",
        F.col("r.risk_score").alias("risk_score"),
        F.col("r.risk_level").alias("risk_level"),
    )


def severity_of_evidence(direction: Column, score: Column) -> Column:
    """UNDETERMINED without direction or score; NORMAL; HIGH when |score| >= 100; else ATTENTION."""
    return (
        F.when(direction.isNull() | score.isNull(), "UNDETERMINED")
        .when(direction == "NORMAL", "NORMAL")
        .when(F.abs(score) >= 100, "HIGH")
        .otherwise("ATTENTION")
    )


def evidence_severity(dim: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Grade every known cell's latest anomaly evidence."""
    s = latest_scores.select("grid_id", "feature_timestamp", "direction", "anomaly_score")
    out = dim.select("grid_id").join(s, "grid_id", "left")
    return out.select(
        "grid_id",
        "feature_timestamp",
        "direction",
        "anomaly_score",
        severity_of_evidence(F.col("direction"), F.col("anomaly_score")).alias("evidence_severity"),
    )


ELEVATED_LEVELS = ("MEDIUM", "HIGH", "CRITICAL")


def review_anomalies(cells: DataFrame, alerts_at_latest: DataFrame, predictions: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Per cell: rule alert, model risk and anomaly direction, and where they disagree."""
    a = alerts_at_latest.select("grid_id", "alert_type")
    p = predictions.select("grid_id", "risk_level")
    s = latest_scores.select("grid_id", F.col("direction").alias("_dir"))
    out = cells.select("grid_id").distinct().join(a, "grid_id", "left").join(p, "grid_id", "left").join(s, "grid_id", "left")
    direction = F.coalesce(F.col("_dir"), F.lit("NORMAL"))
    elevated = F.coalesce(F.col("risk_level").isin(*ELEVATED_LEVELS), F.lit(False))
    anomalous = direction.isin("HIGH", "LOW")
    alerted = F.col("alert_type").isNotNull()
    verdict = (
        F.when(elevated & anomalous, "AGREEMENT (ELEVATED)")
        .when(~elevated & ~anomalous & ~alerted, "AGREEMENT (NORMAL)")
        .otherwise("PARTIAL DISAGREEMENT")
    )
    disc = F.array_compact(
        F.array(
            F.when(anomalous & ~elevated, F.lit("ANOMALY_WITHOUT_MODEL")),
            F.when(alerted & ~elevated, F.lit("ALERT_WITHOUT_MODEL")),
            F.when(elevated & ~anomalous, F.lit("MODEL_WITHOUT_ANOMALY")),
        )
    )
    return out.select(
        "grid_id",
        "alert_type",
        "risk_level",
        direction.alias("anomaly_direction"),
        verdict.alias("verdict"),
        disc.alias("discrepancies"),
    )


def explain_grids(h: DataFrame, dim: DataFrame, feats: DataFrame, latest_scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """One explanation row per active cell with an overall status and a growth note."""
    newest = h.groupBy("grid_id").agg(F.max_by(F.struct("timestamp", "total_activity"), "timestamp").alias("n"))
    out = (
        newest.join(dim.select("grid_id", "centroid_lon", "centroid_lat"), "grid_id", "left")
        .join(feats.select("grid_id", "avg_activity", "activity_growth"), "grid_id", "left")
        .join(latest_scores.select("grid_id", "direction", "anomaly_score"), "grid_id", "left")
        .join(predictions.select("grid_id", "risk_level"), "grid_id", "left")
    )
    status = (
        F.when(F.col("risk_level") == "CRITICAL", "CRITICAL")
        .when((F.col("risk_level") == "HIGH") | (F.col("direction") == "HIGH"), "ELEVATED")
        .otherwise("NORMAL")
    )
    return out.select(
        "grid_id",
        "centroid_lon",
        "centroid_lat",
        F.col("n.timestamp").alias("latest_timestamp"),
        F.col("n.total_activity").alias("latest_activity"),
        "avg_activity",
        "activity_growth",
        "direction",
        "anomaly_score",
        "risk_level",
        status.alias("status"),
        F.coalesce(F.col("activity_growth") > 1.5, F.lit(False)).alias("growth_note"),
    )


def investigation_brief(dim: DataFrame, history: DataFrame, feats: DataFrame, latest_scores: DataFrame, health: DataFrame) -> DataFrame:
    """Per known cell: verdict from load health and the evidence sources, naming missing ones."""
    hs = history.select("grid_id", F.lit(True).alias("_activity"), "latest_activity")
    fs = feats.select("grid_id", F.lit(True).alias("_features"))
    sc = latest_scores.select("grid_id", "direction", "anomaly_score")
    hl = F.broadcast(health.select(F.col("status").alias("health")))
    out = (
        dim.select("grid_id", "centroid_lon")
        .join(hs, "grid_id", "left")
        .join(fs, "grid_id", "left")
        .join(sc, "grid_id", "left")
        .crossJoin(hl)
    )
    has_anomaly = F.col("direction").isNotNull() & F.col("anomaly_score").isNotNull()
    missing = F.array_compact(
        F.array(
            F.when(F.col("centroid_lon").isNull(), F.lit("location")),
            F.when(F.col("_activity").isNull(), F.lit("activity")),
            F.when(F.col("_features").isNull(), F.lit("features")),
            F.when(~has_anomaly, F.lit("anomaly")),
        )
    )
    level = (
        F.when((F.col("health") == "HEALTHY") & (F.col("direction") == "HIGH"), "HIGH")
        .when(
            (F.size(missing) > 0) | (F.col("health") != "HEALTHY") | (F.col("direction") == "LOW"),
            "ATTENTION",
        )
        .otherwise("NORMAL")
    )
    return out.select(
        "grid_id",
        "health",
        "direction",
        "anomaly_score",
        "latest_activity",
        missing.alias("missing_sources"),
        level.alias("level"),
    )
