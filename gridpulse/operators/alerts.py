"""Within-day rule alerts: daily-median rule, high, drop and spike rules.

All baselines are per (cell, date), a group of at most 24 rows, so windows
and sorted lists over it stay small whatever the data volume.  The activity
floor is a percentile over all cells of a date; it uses the distributed exact
percentile, so no task holds a whole date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.anomaly import fixed
from gridpulse.operators.quantiles import exact_percentiles
from gridpulse.operators.ranking import check_k, top_k
from gridpulse.session import shared_dir


def daily_median_rule(h: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Flag cell-hours whose total reaches ``ratio`` x the cell's median that date (row included)."""
    w = Window.partitionBy("grid_id", "date")
    med = F.percentile(F.col("total_activity"), 0.5).over(w)
    out = h.select("grid_id", "timestamp", "total_activity", med.alias("daily_median"))
    return out.withColumn("rule_flag", F.col("total_activity") >= ratio * F.col("daily_median"))


def activity_floor(h: DataFrame, q: float = 0.25) -> DataFrame:
    """Per date, the interpolated ``q`` quantile of per-cell daily totals, and each cell's eligibility."""
    shared_dir(h.sparkSession)
    # Stored once: a second summation could add in another order and move a total across its own floor.
    daily = h.groupBy("date", "grid_id").agg(F.sum("total_activity").alias("daily_total")).checkpoint()
    floor = exact_percentiles(daily, "daily_total", [q], by=["date"]).select("date", F.col("value").alias("floor"))
    return daily.join(floor, "date").withColumn("eligible", F.col("daily_total") >= F.col("floor"))


def leave_one_out_median(values: Column, position: Column) -> Column:
    """Median of a sorted array without the element at 0-based ``position``.

    With n values left after removal m = n - 1: the median averages elements
    (m - 1) div 2 and m div 2 of the remainder, where element i of the
    remainder is ``values[i + (i >= position ? 1 : 0)]``.  NULL when m = 0.
    """
    m = F.size(values) - 1

    def rest(i: Column) -> Column:
        return F.get(values, i + F.when(i >= position, 1).otherwise(0))

    lo = F.floor((m - 1) / 2).cast("int")
    hi = F.floor(m / 2).cast("int")
    return F.when(m >= 1, (rest(lo) + rest(hi)) / 2)


def rule_alerts(h: DataFrame, high_ratio: float = 1.5, drop_ratio: float = 0.5, spike_ratio: float = 1.5,
                floor_q: float = 0.25) -> DataFrame:
    """HIGH_ACTIVITY, ACTIVITY_DROP and ACTIVITY_SPIKE rows of eligible cells, one per rule fired."""
    eligible = activity_floor(h, floor_q).where("eligible").select("date", "grid_id")
    rows = h.join(eligible, ["date", "grid_id"], "left_semi")
    day = Window.partitionBy("grid_id", "date")
    ordered = day.orderBy("timestamp")
    with_ctx = rows.select(
        "grid_id",
        "timestamp",
        "total_activity",
        F.array_sort(F.collect_list("total_activity").over(day)).alias("_sorted"),
        F.lag("total_activity").over(ordered).alias("_prev"),
    )
    # Position of this row's value in the sorted day (any copy of an equal value will do).
    pos = (F.array_position(F.col("_sorted"), F.col("total_activity")) - 1).cast("int")
    based = with_ctx.withColumn("baseline_activity", leave_one_out_median(F.col("_sorted"), pos))
    t, b, p = F.col("total_activity"), F.col("baseline_activity"), F.col("_prev")
    t2, b2, p2 = fixed(t, 2), fixed(b, 2), fixed(p, 2)

    def fired(kind: str, cond: Column, reason: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(kind).alias("alert_type"), reason.alias("reason")))

    rules = F.array_compact(
        F.array(
            fired(
                "HIGH_ACTIVITY",
                t >= high_ratio * b,
                F.format_string("Activity %.2f is at least %.1f times the day's other-hours median %.2f", t2, F.lit(high_ratio), b2),
            ),
            fired(
                "ACTIVITY_DROP",
                t <= drop_ratio * b,
                F.format_string("Activity %.2f is at most %.1f times the day's other-hours median %.2f", t2, F.lit(drop_ratio), b2),
            ),
            fired(
                "ACTIVITY_SPIKE",
                p.isNotNull() & (t >= spike_ratio * p),
                F.format_string("Activity %.2f is at least %.1f times the previous hour's %.2f", t2, F.lit(spike_ratio), p2),
            ),
        )
    )
    exploded = based.select("grid_id", "timestamp", "total_activity", "baseline_activity", F.explode(rules).alias("r"))
    return exploded.select(
        "grid_id",
        "timestamp",
        F.col("r.alert_type").alias("alert_type"),
        F.col("total_activity").alias("current_activity"),
        "baseline_activity",
        F.col("r.reason").alias("reason"),
    )


def alert_summary(alerts: DataFrame, h: DataFrame) -> DataFrame:
    """Alerts by type, each row with the alerted share of all cell-hours."""
    by_type = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("alerts"))
    alerted = alerts.select("grid_id", "timestamp").distinct().agg(F.count(F.lit(1)).alias("alerted_cell_hours"))
    share = alerted.crossJoin(h.agg(F.count(F.lit(1)).alias("cell_hours"))).withColumn(
        "alerted_share", F.try_divide(F.col("alerted_cell_hours"), F.col("cell_hours"))
    )
    return by_type.crossJoin(share).select("alert_type", "alerts", "alerted_cell_hours", "cell_hours", "alerted_share")


def top_alerted_grids(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The cells with the most alerts, by type, ties to the smaller cell id."""
    check_k(k)

    def of_type(kind: str) -> Column:
        return F.count_if(F.col("alert_type") == kind)

    per_cell = alerts.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        of_type("HIGH_ACTIVITY").alias("high_alerts"),
        of_type("ACTIVITY_DROP").alias("drop_alerts"),
        of_type("ACTIVITY_SPIKE").alias("spike_alerts"),
        F.count_distinct("timestamp").alias("alerted_hours"),
    )
    return top_k(per_cell, [F.col("alerts").desc(), F.col("grid_id").asc()], k)


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive alert hours of one cell, across midnight, as incidents.

    Several alerts may share an hour.  An alert opens an incident when the
    cell's previous alert lies more than an hour back; the running count of
    openings numbers the incidents, so one shuffle by cell serves both steps.
    """
    series = Window.partitionBy("grid_id").orderBy("timestamp")
    before = F.lag("timestamp").over(series)
    opens = F.when(before.isNull() | (F.timestamp_diff("SECOND", before, F.col("timestamp")) > 3600), 1).otherwise(0)
    # Alerts of one hour are peers of the default range frame, so they get the same number.
    numbered = alerts.withColumn("_opens", opens).withColumn("_incident", F.sum("_opens").over(series))
    return numbered.groupBy("grid_id", "_incident").agg(
        F.min("timestamp").alias("start_hour"),
        F.max("timestamp").alias("end_hour"),
        (F.timestamp_diff("HOUR", F.min("timestamp"), F.max("timestamp")) + 1).alias("hours"),
        F.count(F.lit(1)).alias("alerts"),
        F.array_sort(F.collect_set("alert_type")).alias("alert_types"),
        F.max("current_activity").alias("peak_activity"),
    ).drop("_incident")
