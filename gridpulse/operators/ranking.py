"""Rankings at one hour and over all time: hotspots, threshold alerts and top-k lists.

Global top-k uses ``orderBy().limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge.  Ranks are numbered afterwards over the k rows alone.
Per-group top-k uses ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import (
    ALERT_MIN_TOTAL,
    alert_ladder,
    alert_reason,
    as_timestamp,
    floor_literal_hour,
    hotspot_reason,
    hotspot_severity,
    normalized_text,
    severity_from_rank,
    severity_rank,
    time_key,
)


def check_k(k: int) -> int:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return k


def rows_at_hour(h: DataFrame, as_of=None) -> DataFrame:
    """Cell-hour rows at exactly ``as_of`` floored to the hour, or at the latest hour.

    A literal hour is pushed down to the scan.  The latest hour is a scalar
    subquery: its ``max`` over the grouping key needs no shuffle (one partial
    value per task), and the equality on the grouping key is pushed below the
    rollup aggregate, so only the rows of that one hour are shuffled.
    """
    if as_of is not None:
        return h.where(F.col("timestamp") == as_timestamp(floor_literal_hour(as_of)))
    return h.where(F.col("timestamp") == h.agg(F.max("timestamp")).scalar())


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank column in front."""
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def with_hotspot_columns(rows: DataFrame) -> DataFrame:
    sev = hotspot_severity(F.col("total_activity"))
    return rows.withColumn("severity", sev).withColumn("reason", hotspot_reason(F.col("severity")))


def with_alert_columns(rows: DataFrame) -> DataFrame:
    ladder = alert_ladder(F.col("total_activity"), F.col("internet_activity"), F.col("internet_share"))
    return (
        rows.where(F.col("total_activity") >= ALERT_MIN_TOTAL)
        .withColumn("_alert", ladder)
        .withColumn("alert_type", F.col("_alert.alert_type"))
        .withColumn("severity", F.col("_alert.severity"))
        .drop("_alert")
        .withColumn("reason", alert_reason(F.col("alert_type"), F.col("severity")))
    )


def severity_filter(rows: DataFrame, severity: str | None) -> DataFrame:
    if severity is None:
        return rows
    return rows.where(F.col("severity") == normalized_text(F.lit(severity)))


def _null_risk(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "risk_score": F.lit(None).cast("double"),
            "risk_level": F.lit(None).cast("string"),
            "model_version": F.lit(None).cast("string"),
        }
    )


def rank_order() -> list[Column]:
    """Busiest first, ties to the smaller cell id."""
    return [F.col("total_activity").desc(), F.col("grid_id").asc()]


def hotspots(h: DataFrame, as_of=None, severity: str | None = None, k: int = 10) -> DataFrame:
    """Cells at one hour ranked by total activity, each with a severity band."""
    check_k(k)
    rows = severity_filter(with_hotspot_columns(rows_at_hour(h, as_of)), severity)
    shaped = _null_risk(
        rows.select(
            "grid_id",
            "timestamp",
            "total_activity",
            F.col("total_sms").alias("sms_activity"),
            F.col("total_calls").alias("call_activity"),
            "internet_activity",
            "severity",
            "reason",
        )
    )
    return top_k(shaped, rank_order(), k)


def hotspots_within_radius(h: DataFrame, near: DataFrame, as_of=None) -> DataFrame:
    """Every cell of ``near`` that has a row at one hour, busiest first, with its distance and severity.

    There is no limit, but one row per nearby cell remains, so a single sort
    numbers them.
    """
    rows = with_hotspot_columns(rows_at_hour(h, as_of)).join(near, "grid_id")
    rank = F.row_number().over(Window.orderBy(*rank_order())).cast("int")
    return rows.select(rank.alias("rank"), "grid_id", "timestamp", "distance_km", "total_activity", "severity")


def threshold_alerts(h: DataFrame, as_of=None, severity: str | None = None, k: int = 20) -> DataFrame:
    """Cells at one hour with total activity of at least 300, typed by the alert ladder."""
    check_k(k)
    rows = severity_filter(with_alert_columns(rows_at_hour(h, as_of)), severity)
    shaped = _null_risk(
        rows.select(
            "grid_id",
            "timestamp",
            "alert_type",
            "severity",
            "total_activity",
            F.col("total_sms").alias("sms_activity"),
            F.col("total_calls").alias("call_activity"),
            "internet_activity",
            "reason",
        )
    )
    return top_k(shaped, rank_order(), k)


def top_per_severity(h: DataFrame, cap: int = 150, as_of=None) -> DataFrame:
    """Top cells within each band of hotspots and of threshold alerts at one hour."""
    check_k(cap)
    at = rows_at_hour(h, as_of)
    hot = with_hotspot_columns(at).select(F.lit("HOTSPOT").alias("source"), "severity", "grid_id", "total_activity")
    alerts = with_alert_columns(at).select(F.lit("ALERT").alias("source"), "severity", "grid_id", "total_activity")
    both = hot.unionByName(alerts)
    w = Window.partitionBy("source", "severity").orderBy(*rank_order())
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= cap)
    return ranked.select("source", "severity", "rank", "grid_id", "total_activity")


def attention_list(h: DataFrame, k: int = 20, as_of=None) -> DataFrame:
    """All threshold alerts plus hotspots of cells without an alert, busiest first.

    At one hour a cell has at most one row, and a row raises an alert exactly
    when its total reaches the alert threshold, so "hotspots of cells without
    an alert" are the rows below that threshold: no join is needed.
    """
    check_k(k)
    at = rows_at_hour(h, as_of)
    is_alert = F.col("total_activity") >= ALERT_MIN_TOTAL
    ladder = alert_ladder(F.col("total_activity"), F.col("internet_activity"), F.col("internet_share"))
    rows = at.select(
        "grid_id",
        F.when(is_alert, "ALERT").otherwise("HOTSPOT").alias("source"),
        F.when(is_alert, ladder["alert_type"]).otherwise("HOTSPOT").alias("status"),
        F.when(is_alert, ladder["severity"]).otherwise(hotspot_severity(F.col("total_activity"))).alias("severity"),
        "total_activity",
    )
    return top_k(rows, rank_order(), k)


def map_severity(dim: DataFrame, h: DataFrame, as_of=None) -> DataFrame:
    """Every cell polygon coloured by the worse of its alert and hotspot severity."""
    at = rows_at_hour(h, as_of)
    ladder = alert_ladder(F.col("total_activity"), F.col("internet_activity"), F.col("internet_share"))
    per_cell = at.select(
        "grid_id",
        F.when(F.col("total_activity") >= ALERT_MIN_TOTAL, ladder["severity"]).alias("alert_severity"),
        hotspot_severity(F.col("total_activity")).alias("hotspot_severity"),
    )
    joined = dim.select("grid_id").join(per_cell, "grid_id", "left")
    worst = F.least(severity_rank(F.col("alert_severity")), severity_rank(F.col("hotspot_severity")))
    return joined.select(
        "grid_id",
        severity_from_rank(worst).alias("severity"),
        F.when(F.col("alert_severity").isNotNull(), "Alert")
        .when(F.col("hotspot_severity").isNotNull(), "Hotspot")
        .alias("source"),
    )


def top_grids(h: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Cells with the largest all-time total activity, with their centroids."""
    check_k(k)
    sums = h.groupBy("grid_id").agg(F.sum("total_activity").alias("total_activity"))
    located = sums.join(dim.select("grid_id", "centroid_lon", "centroid_lat"), "grid_id")
    return top_k(located.select("grid_id", "total_activity", "centroid_lon", "centroid_lat"), rank_order(), k)


def top_grids_on_date(h: DataFrame, dim: DataFrame, date=None, k: int = 10) -> DataFrame:
    """The busiest cells on one date (default: the latest date), with geometry."""
    check_k(k)
    if date is not None:
        day = h.where(F.col("date") == F.lit(date).cast("date"))
    else:
        # A scalar subquery on the grouping key: only the latest date's rows are rolled up.
        day = h.where(F.col("date") == h.agg(F.max("date")).scalar())
    sums = day.groupBy("date", "grid_id").agg(F.sum("total_activity").alias("daily_activity"))
    order = [F.col("daily_activity").desc(), F.col("grid_id").asc()]
    best = top_k(sums.select("date", "grid_id", "daily_activity"), order, k)
    out = best.join(dim.select("grid_id", "geometry", "centroid_lon", "centroid_lat"), "grid_id", "left")
    return out.select("rank", "date", "grid_id", "daily_activity", "geometry", "centroid_lon", "centroid_lat")


def internet_heavy_windows(h: DataFrame, k: int = 10) -> DataFrame:
    """Hours with the largest summed internet activity, with the mean internet share."""
    check_k(k)
    per_hour = h.groupBy("timestamp").agg(
        F.sum("internet_activity").alias("internet_activity"),
        F.avg("internet_share").alias("avg_internet_share"),
        F.count(F.lit(1)).alias("grids"),
    )
    shaped = per_hour.select(
        time_key("timestamp").alias("time_key"),
        "timestamp",
        "internet_activity",
        "avg_internet_share",
        "grids",
    )
    return top_k(shaped, [F.col("internet_activity").desc(), F.col("timestamp").asc()], k)
