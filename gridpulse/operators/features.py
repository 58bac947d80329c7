"""Per-cell features for explanations and next-hour risk models.

Three families share column names but not formulas:

* snapshot (``feature_refresh``, ``features_as_of``): one row per cell over its
  last n <= 24 rows, with a small epsilon in every divisor;
* rolling 24 (first-generation models): every cell-hour over 24 rows;
* rolling 6 (second-generation models): every cell-hour over 6 rows, with the
  next row's total as target.

Frames count rows, not hours, so a gap stretches the window.  Every window is
partitioned by cell and ordered by time, so all of them share one shuffle and
one sort; a cell has at most one row per hour, which bounds each partition by
the time span covered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import EPSILON, as_timestamp, floor_literal_hour, to_datetime

SNAPSHOT_FEATURES = ("avg_activity", "activity_growth", "active_hours", "peak_ratio", "variability", "internet_share")
ROLLING6_FEATURES = (
    "avg_activity",
    "activity_growth",
    "active_hours",
    "peak_ratio",
    "variability",
    "internet_share_avg",
)


def _series() -> Window:
    return Window.partitionBy("grid_id").orderBy("timestamp")


def snapshot(h: DataFrame, n: int = 24) -> DataFrame:
    """Snapshot features of each cell's last ``n`` rows (``rows``, ``last_ts`` included)."""
    newest_first = Window.partitionBy("grid_id").orderBy(F.col("timestamp").desc())
    recent = h.withColumn("_recent", F.row_number().over(newest_first)).where(F.col("_recent") <= n)
    recent = recent.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("grid_id")))
    # Chronological index = n - _recent + 1; the earlier half is the first n div 2 rows.
    earlier = (F.col("_n") - F.col("_recent") + 1) <= F.floor(F.col("_n") / 2)
    t = F.col("total_activity")
    agg = recent.groupBy("grid_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.avg(t).alias("_mean"),
        F.avg(F.when(earlier, t)).alias("_early"),
        F.avg(F.when(~earlier, t)).alias("_late"),
        F.count_if(t > 0).cast("int").alias("active_hours"),
        F.max(t).alias("_max"),
        F.stddev_pop(t).alias("_sd"),
        F.sum(t).alias("_sum"),
        F.sum("internet_activity").alias("_internet"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "grid_id",
        "rows",
        "last_ts",
        F.col("_mean").alias("avg_activity"),
        F.when(F.col("rows") == 1, F.lit(0.0))
        .otherwise((F.col("_late") - F.col("_early")) / (F.col("_early") + EPSILON))
        .alias("activity_growth"),
        "active_hours",
        (F.col("_max") / (F.col("_mean") + EPSILON)).alias("peak_ratio"),
        (F.col("_sd") / (F.col("_mean") + EPSILON)).alias("variability"),
        F.when(F.col("_sum") == 0, F.lit(0.0))
        .otherwise(F.col("_internet") / (F.col("_sum") + EPSILON))
        .alias("internet_share"),
    )


def feature_refresh(h: DataFrame, created_at: dt.datetime | None = None, n: int = 24, valid_rows: int = 20) -> DataFrame:
    """One snapshot row per cell, stamped with the latest hour of the whole table."""
    snap = snapshot(h, n)
    latest = h.agg(F.max("timestamp").alias("feature_timestamp"))
    created = as_timestamp(created_at) if created_at else F.localtimestamp()
    out = snap.crossJoin(F.broadcast(latest))
    return out.select(
        "grid_id",
        "feature_timestamp",
        *SNAPSHOT_FEATURES,
        F.when(F.col("rows") >= valid_rows, "VALID").otherwise("PARTIAL").alias("data_quality_status"),
        created.alias("created_at"),
    )


DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 12, 0)


def features_as_of(h: DataFrame, as_of=DEFAULT_AS_OF, n: int = 24, fresh_rows: int = 20) -> DataFrame:
    """Snapshot features from each cell's rows up to ``as_of`` (floored to the hour).

    Stamped with the cell's own latest kept hour; later rows never matter.
    """
    cut = floor_literal_hour(to_datetime(as_of))
    snap = snapshot(h.where(F.col("timestamp") <= as_timestamp(cut)), n)
    return snap.select(
        "grid_id",
        F.col("last_ts").alias("feature_timestamp"),
        "rows",
        *SNAPSHOT_FEATURES,
        F.lit(0.0).alias("freshness_hours"),
        (F.col("rows") >= fresh_rows).alias("is_fresh"),
    )


def trailing_snapshot(h: DataFrame, n: int = 24) -> DataFrame:
    """Snapshot features as of every cell-hour, over that row and up to n - 1 before it.

    Equals :func:`features_as_of` evaluated at each row's own hour, computed
    for all rows with bounded frames instead of one filter per point in time.
    """
    w = _series()
    frame = w.rowsBetween(-(n - 1), 0)
    t = F.col("total_activity")
    vals = F.collect_list(t).over(frame)
    based = h.select(
        "grid_id",
        "timestamp",
        vals.alias("_v"),
        F.sum("internet_activity").over(frame).alias("_internet"),
    )
    k = F.size("_v")
    half = F.floor(k / 2).cast("int")
    total = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x)
    mean = total / k
    early = F.try_divide(F.aggregate(F.slice("_v", 1, F.greatest(half, F.lit(1))), F.lit(0.0), lambda a, x: a + x), half)
    late = F.aggregate(F.slice("_v", half + 1, k - half), F.lit(0.0), lambda a, x: a + x) / (k - half)
    sq = F.aggregate("_v", F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / k
    return based.select(
        "grid_id",
        "timestamp",
        k.cast("int").alias("rows"),
        mean.alias("avg_activity"),
        F.when(k == 1, F.lit(0.0)).otherwise((late - early) / (early + EPSILON)).alias("activity_growth"),
        F.size(F.filter("_v", lambda x: x > 0)).cast("int").alias("active_hours"),
        (F.array_max("_v") / (mean + EPSILON)).alias("peak_ratio"),
        (F.sqrt(sq) / (mean + EPSILON)).alias("variability"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("_internet") / (total + EPSILON)).alias("internet_share"),
    )


DEFAULT_NOW = dt.datetime(2026, 3, 11, 0, 0)


def feature_freshness(features: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Age of each stored feature row in hours (2 decimals); fresh means status VALID."""
    at = as_timestamp(to_datetime(now))
    age = F.timestamp_diff("SECOND", F.col("feature_timestamp"), at) / 3600.0
    return features.select(
        "grid_id",
        "feature_timestamp",
        "data_quality_status",
        F.round(age, 2).alias("age_hours"),
        (F.col("data_quality_status") == "VALID").alias("is_fresh"),
    )


def rolling_features_24(h: DataFrame, with_next: bool = False) -> DataFrame:
    """First-generation features at every cell-hour over the row and 23 before it.

    ``with_next`` adds the next row's total (the training target).
    """
    w = _series()
    frame = w.rowsBetween(-23, 0)
    t = F.col("total_activity")
    full = F.row_number().over(w) >= 24
    stats = h.select(
        "grid_id",
        "timestamp",
        "total_activity",
        "internet_activity",
        F.lead(t).over(w).alias("next_total_activity"),
        F.when(full, F.avg(t).over(frame)).alias("avg_activity"),
        F.when(full, F.count_if(t > 0).over(frame)).cast("int").alias("active_hours"),
        F.when(full, F.max(t).over(frame)).alias("_max"),
        F.when(full, F.stddev_samp(t).over(frame)).alias("variability"),
    )
    back = F.lag("avg_activity", 24).over(w)
    extra = ["next_total_activity"] if with_next else []
    return stats.select(
        "grid_id",
        "timestamp",
        "avg_activity",
        F.try_divide(F.col("avg_activity") - back, back).alias("activity_growth"),
        "active_hours",
        F.try_divide(F.col("_max"), F.col("avg_activity")).alias("peak_ratio"),
        "variability",
        F.try_divide(F.col("internet_activity"), F.col("total_activity")).alias("internet_share"),
        *extra,
    )


def rolling_features_6(h: DataFrame, *also: str) -> DataFrame:
    """Second-generation features at every cell-hour, NULL until 6 rows exist.

    Also carries the 1-based row number, the next row's total and the columns ``also`` of ``h``.
    """
    w = _series()
    frame = w.rowsBetween(-5, 0)
    t = F.col("total_activity")
    full = F.row_number().over(w) >= 6
    stats = h.select(
        "grid_id",
        "timestamp",
        F.row_number().over(w).alias("row_number"),
        F.lead(t).over(w).alias("next_total_activity"),
        F.when(full, F.avg(t).over(frame)).alias("avg_activity"),
        F.when(full, F.count_if(t > 0).over(frame)).cast("int").alias("active_hours"),
        F.when(full, F.max(t).over(frame)).alias("_max"),
        F.when(full, F.coalesce(F.stddev_samp(t).over(frame), F.lit(0.0))).alias("variability"),
        F.when(full, F.avg("internet_share").over(frame)).alias("internet_share_avg"),
        *also,
    )
    return stats.select(
        "grid_id",
        "timestamp",
        "row_number",
        "avg_activity",
        (F.col("avg_activity") - F.lag("avg_activity", 6).over(w)).alias("activity_growth"),
        "active_hours",
        F.try_divide(F.col("_max"), F.col("avg_activity")).alias("peak_ratio"),
        "variability",
        "internet_share_avg",
        "next_total_activity",
        *also,
    )


def rolling_feature_table(h: DataFrame, min_row: int = 12) -> DataFrame:
    """The stored second-generation table: rows numbered >= 12 that have a next row."""
    feats = rolling_features_6(h)
    kept = feats.where((F.col("row_number") >= min_row) & F.col("next_total_activity").isNotNull())
    return kept.select(
        "grid_id", F.col("timestamp").alias("feature_timestamp"), *ROLLING6_FEATURES, "next_total_activity"
    )


def rolling_table_report(h: DataFrame) -> DataFrame:
    """Per cell: rows in the table and the gaps (steps other than one hour) its rows cross."""
    w = _series()
    step = F.timestamp_diff("SECOND", F.lag("timestamp").over(w), F.col("timestamp"))
    per = h.select("grid_id", step.alias("_s"))
    return per.groupBy("grid_id").agg(
        F.greatest(F.count(F.lit(1)) - 12, F.lit(0)).alias("table_rows"),
        F.count_if(F.col("_s").isNotNull() & (F.col("_s") != 3600)).alias("gaps_crossed"),
    )


def feature_correlation(table: DataFrame, features=ROLLING6_FEATURES, target: str = "next_total_activity") -> DataFrame:
    """Pearson correlation of each feature with the target; NULL for a constant column."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        # Spark's corr divides by zero under ANSI mode for a constant column,
        # so Pearson's r is formed from its parts with a guarded division.
        aggs += [
            F.try_divide(F.covar_pop(x, F.col(target)), F.stddev_pop(x) * F.stddev_pop(target)).alias(f"{f}__r"),
            F.var_pop(x).alias(f"{f}__v"),
        ]
    aggs.append(F.var_pop(target).alias("_tv"))
    wide = table.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.when((F.col(f"{f}__v") > 0) & (F.col("_tv") > 0), F.col(f"{f}__r")).alias("correlation"),
                )
                for f in features
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.feature", "r.correlation")
    # Six rows only, so a single-partition window is fine.
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def leakage_audit(
    h: DataFrame,
    cutoff=DEFAULT_AS_OF,
    features: Callable[[DataFrame], DataFrame] = rolling_features_6,
    names=ROLLING6_FEATURES,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Feature values at or before ``cutoff`` that change when later rows are removed.

    Empty for features that use no future rows.
    """
    at = as_timestamp(to_datetime(cutoff))
    full = features(h).where(F.col("timestamp") <= at)
    cut = features(h.where(F.col("timestamp") <= at))
    a = full.select("grid_id", "timestamp", *[F.col(n).cast("double").alias(f"f_{n}") for n in names])
    b = cut.select("grid_id", "timestamp", *[F.col(n).cast("double").alias(f"c_{n}") for n in names])
    joined = a.join(b, ["grid_id", "timestamp"], "full")
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("feature"), F.col(f"f_{n}").alias("full_value"), F.col(f"c_{n}").alias("cut_value"))
                for n in names
            ]
        )
    )
    long = joined.select("grid_id", "timestamp", pairs.alias("p")).select("grid_id", "timestamp", "p.*")
    x, y = F.col("full_value"), F.col("cut_value")
    differs = (x.isNull() != y.isNull()) | (
        x.isNotNull() & y.isNotNull() & (F.abs(x - y) > rel_tol * F.greatest(F.abs(x), F.abs(y)))
    )
    return long.where(differs)


def leakage_report(h: DataFrame, cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Rows and cells checked by :func:`leakage_audit`."""
    at = as_timestamp(to_datetime(cutoff))
    return h.where(F.col("timestamp") <= at).agg(
        F.count(F.lit(1)).alias("rows_checked"), F.countDistinct("grid_id").alias("cells_checked")
    )


def look_ahead_features(h: DataFrame) -> DataFrame:
    """A deliberately leaky variant (frame reaches one row ahead), to prove the audit works."""
    w = _series()
    frame = w.rowsBetween(-5, 1)
    t = F.col("total_activity")
    return h.select(
        "grid_id",
        "timestamp",
        F.avg(t).over(frame).alias("avg_activity"),
        F.lit(0.0).alias("activity_growth"),
        F.count_if(t > 0).over(frame).cast("int").alias("active_hours"),
        (F.max(t).over(frame) / F.avg(t).over(frame)).alias("peak_ratio"),
        F.coalesce(F.stddev_samp(t).over(frame), F.lit(0.0)).alias("variability"),
        F.avg("internet_share").over(frame).alias("internet_share_avg"),
    )
