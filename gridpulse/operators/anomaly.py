"""Anomaly scores of cell-hours against the cell's median for that hour of day.

The baseline is a window aggregate partitioned by (cell, hour of day), so the
table is shuffled once and each group holds one value per date of history:
its size is bounded by the time span, however skewed the raw rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import as_timestamp, floor_literal_hour, normalized_text, to_datetime

SCORE_COLUMNS = (
    "grid_id",
    "feature_timestamp",
    "current_value",
    "baseline_value",
    "deviation",
    "anomaly_score",
    "direction",
    "anomaly_flag",
    "reason",
)


def baseline(h: DataFrame, keys=("grid_id", "hour"), value: str = "total_activity", statistic: str = "median") -> DataFrame:
    """Per-key baseline of ``value``: exact interpolated median, or mean."""
    if statistic == "median":
        stat = F.percentile(F.col(value), 0.5)
    elif statistic == "mean":
        stat = F.avg(F.col(value))
    else:
        raise ValueError(f"unknown baseline statistic {statistic!r}; use 'median' or 'mean'")
    return h.groupBy(*keys).agg(stat.alias("baseline_value"))


def direction_of(score: Column, high: float = 50.0, low: float = -50.0) -> Column:
    return F.when(score >= high, "HIGH").when(score <= low, "LOW").otherwise("NORMAL")


def fixed(x: Column, digits: int) -> Column:
    """Round half up on the decimal value (float noise beyond 6 places removed first)."""
    return F.round(x.try_cast("decimal(38,6)"), digits).cast("double")


def score_reason(direction: Column, score: Column, current: Column, base: Column) -> Column:
    """One sentence with the direction, |score| to 1 decimal and both values to 2."""
    return F.when(
        score.isNull(),
        F.format_string("NORMAL: no baseline to compare with (current %.2f)", fixed(current, 2)),
    ).otherwise(
        F.format_string(
            "%s: activity deviates %.1f%% from its hour-of-day median (current %.2f, baseline %.2f)",
            direction,
            fixed(F.abs(score), 1),
            fixed(current, 2),
            fixed(base, 2),
        )
    )


def finish_scores(df: DataFrame, high: float = 50.0, low: float = -50.0, with_reason: bool = True) -> DataFrame:
    """From ``current_value`` and ``baseline_value`` to deviation, score, direction and flag."""
    dev = F.col("current_value") - F.col("baseline_value")
    score = F.try_divide(F.col("deviation"), F.col("baseline_value")) * 100
    out = df.withColumn("deviation", dev).withColumn("anomaly_score", score)
    out = out.withColumn("direction", direction_of(F.col("anomaly_score"), high, low)).withColumn(
        "anomaly_flag", F.col("direction") != "NORMAL"
    )
    cols = list(SCORE_COLUMNS)
    if with_reason:
        out = out.withColumn(
            "reason",
            score_reason(F.col("direction"), F.col("anomaly_score"), F.col("current_value"), F.col("baseline_value")),
        )
    else:
        cols.remove("reason")
    return out.select(*cols)


def score_anomalies(h: DataFrame, value: str = "total_activity", high: float = 50.0, low: float = -50.0) -> DataFrame:
    """Score every cell-hour against the exact median of its (cell, hour of day) group.

    The row itself and later rows are part of its baseline.
    """
    w = Window.partitionBy("grid_id", "hour")
    based = h.select(
        "grid_id",
        F.col("timestamp").alias("feature_timestamp"),
        F.col(value).alias("current_value"),
        F.percentile(F.col(value), 0.5).over(w).alias("baseline_value"),
    )
    return finish_scores(based, high, low)


def approx_score_anomalies(h: DataFrame, value: str = "total_activity", accuracy: int = 10_000) -> DataFrame:
    """As :func:`score_anomalies` with an approximate median (bounded sketch per group)."""
    w = Window.partitionBy("grid_id", "hour")
    based = h.select(
        "grid_id",
        F.col("timestamp").alias("feature_timestamp"),
        F.col(value).alias("current_value"),
        F.percentile_approx(F.col(value), 0.5, accuracy).over(w).alias("baseline_value"),
    )
    return finish_scores(based, with_reason=False)


def score_new_rows(h: DataFrame, existing: DataFrame) -> DataFrame:
    """Scores of keys not yet in ``existing``; baselines still come from all of ``h``."""
    scored = score_anomalies(h)
    done = existing.select("grid_id", "feature_timestamp")
    return scored.join(done, ["grid_id", "feature_timestamp"], "left_anti")


def anomaly_summary(scores: DataFrame) -> DataFrame:
    """Counts, shares, score range and coverage per direction."""
    per = scores.groupBy("direction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
        F.count_if(F.col("anomaly_flag")).alias("flagged"),
        F.countDistinct("grid_id").alias("grids"),
        F.countDistinct("feature_timestamp").alias("hours"),
    )
    # At most three directions, so the share window is tiny.
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return per.select(
        "direction", "rows", share.alias("share"), "mean_score", "min_score", "max_score", "flagged", "grids", "hours"
    )


def latest_per_grid(df: DataFrame, ts: str = "feature_timestamp", as_of=None) -> DataFrame:
    """Each cell's row with the largest ``ts`` at or before ``as_of`` (not floored).

    A partial aggregate of ``max_by(struct, ts)`` per cell: no sort, and a cell
    with many rows is reduced map-side.
    """
    rows = df
    if as_of is not None:
        rows = rows.where(F.col(ts) <= as_timestamp(to_datetime(as_of)))
    others = [c for c in df.columns if c != "grid_id"]
    picked = rows.groupBy("grid_id").agg(F.max_by(F.struct(*others), F.col(ts)).alias("_row"))
    return picked.select("grid_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def rising_grids(scores: DataFrame, as_of=None, direction: str | None = "HIGH", k: int = 10) -> DataFrame:
    """The highest scores up to ``as_of`` (floored) for a direction; cells may repeat."""
    from gridpulse.operators.ranking import check_k, top_k

    check_k(k)
    rows = scores
    if as_of is not None:
        rows = rows.where(
            F.col("feature_timestamp") <= as_timestamp(floor_literal_hour(to_datetime(as_of)))
        )
    if direction is None or not direction.strip():
        rows = rows.where(F.col("direction") != "LOW")
    else:
        rows = rows.where(F.col("direction") == normalized_text(F.lit(direction)))
    shaped = rows.select(
        "grid_id",
        "feature_timestamp",
        "direction",
        F.coalesce("current_value", F.lit(0.0)).alias("current_activity"),
        F.coalesce("baseline_value", F.lit(0.0)).alias("baseline_activity"),
        F.coalesce("deviation", F.lit(0.0)).alias("absolute_delta"),
        F.coalesce("anomaly_score", F.lit(0.0)).alias("pct_increase"),
        F.col("anomaly_score").alias("_score"),
    )
    order = [F.col("_score").desc_nulls_last(), F.col("grid_id").asc(), F.col("feature_timestamp").asc()]
    return top_k(shaped, order, k).drop("_score")


def top_anomalies_per_grid(scores: DataFrame, k: int = 3) -> DataFrame:
    """Each cell's k highest non-null scores (per-cell WindowGroupLimit)."""
    w = Window.partitionBy("grid_id").orderBy(F.col("anomaly_score").desc(), F.col("feature_timestamp").asc())
    ranked = (
        scores.where(F.col("anomaly_score").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )
    return ranked.select("grid_id", "rank", "feature_timestamp", "anomaly_score", "direction")


def threshold_sensitivity(scores: DataFrame, cutoffs=(50.0, 40.0), rule_total: float = 300.0, top: int = 20) -> DataFrame:
    """How flagged volume, rule agreement and the top list change with the high cutoff.

    The first cutoff is the reference for the change percentages and the
    retained top list.
    """
    base = float(cutoffs[0])
    cut_df = scores.sparkSession.createDataFrame([(float(c),) for c in cutoffs], "cutoff double")
    latest = scores.agg(F.max("feature_timestamp").alias("_t"))
    at = scores.join(F.broadcast(latest), F.col("feature_timestamp") == F.col("_t")).select(
        "grid_id", "anomaly_score", "current_value"
    )
    # Overall flagged counts: one pass, one count per cutoff.
    overall = scores.agg(
        *[F.count_if(F.col("anomaly_score") >= float(c)).alias(f"c{i}") for i, c in enumerate(cutoffs)]
    )
    overall_long = overall.select(
        F.explode(
            F.array(*[F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"c{i}").alias("flagged_all")) for i, c in enumerate(cutoffs)])
        ).alias("r")
    ).select("r.*")
    # Latest hour: one row per cell, crossed with the small list of cutoffs.
    at_c = at.crossJoin(F.broadcast(cut_df)).withColumns(
        {
            "_flag": F.coalesce(F.col("anomaly_score") >= F.col("cutoff"), F.lit(False)),
            "_rule": F.col("current_value") >= rule_total,
        }
    )
    latest_counts = at_c.groupBy("cutoff").agg(
        F.count_if(F.col("_flag")).alias("flagged_latest"),
        F.count_if(F.col("_flag") & F.col("_rule")).alias("both_active"),
        F.count_if(~F.col("_flag") & ~F.col("_rule")).alias("both_normal"),
        F.count_if(~F.col("_flag") & F.col("_rule")).alias("rule_only"),
        F.count_if(F.col("_flag") & ~F.col("_rule")).alias("anomaly_only"),
        F.count(F.lit(1)).alias("_cells"),
    )
    w = Window.partitionBy("cutoff").orderBy(F.col("anomaly_score").desc(), F.col("grid_id").asc())
    tops = at_c.where(F.col("_flag")).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    ref = tops.where(F.col("cutoff") == base).select("grid_id")
    retained = tops.join(ref, "grid_id", "left_semi").groupBy("cutoff").agg(
        F.count(F.lit(1)).cast("int").alias("top20_retained")
    )
    out = cut_df.join(overall_long, "cutoff", "left").join(latest_counts, "cutoff", "left").join(retained, "cutoff", "left")
    ref_vals = out.where(F.col("cutoff") == base).select(
        F.col("flagged_all").alias("_ref_all"), F.col("flagged_latest").alias("_ref_latest")
    )
    out = out.crossJoin(F.broadcast(ref_vals))

    def change(v: str, r: str) -> Column:
        return F.try_divide(100.0 * (F.col(v) - F.col(r)), F.col(r))

    return out.select(
        "cutoff",
        F.coalesce("flagged_all", F.lit(0)).cast("bigint").alias("flagged_all"),
        F.coalesce("flagged_latest", F.lit(0)).cast("bigint").alias("flagged_latest"),
        change("flagged_all", "_ref_all").alias("change_all_pct"),
        change("flagged_latest", "_ref_latest").alias("change_latest_pct"),
        F.coalesce("both_active", F.lit(0)).cast("bigint").alias("both_active"),
        F.coalesce("both_normal", F.lit(0)).cast("bigint").alias("both_normal"),
        F.coalesce("rule_only", F.lit(0)).cast("bigint").alias("rule_only"),
        F.coalesce("anomaly_only", F.lit(0)).cast("bigint").alias("anomaly_only"),
        F.try_divide(100.0 * (F.col("both_active") + F.col("both_normal")), F.col("_cells")).alias("agreement_pct"),
        F.coalesce("top20_retained", F.lit(0)).cast("int").alias("top20_retained"),
    )
