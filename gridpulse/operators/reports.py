"""Summaries of the cell-hour table: daily, per cell, per hour of day and per range.

Several reports need sums at two grains (hour of day and cell).  They use one
``GROUPING SETS`` aggregate, so the table is scanned and shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.columns import MEASURES, as_timestamp, floor_literal_hour, to_datetime
from gridpulse.operators.quantiles import exact_percentiles
from gridpulse.operators.rollup import KPI_COLUMNS

#: Measures described by :func:`describe_columns` and the quantile reports.
DESCRIBED = ("total_activity", "internet_activity", "total_sms", "total_calls", "internet_share")


def daily_grid_activity(h: DataFrame) -> DataFrame:
    """Total activity and hours per cell and calendar date."""
    return h.groupBy("date", "grid_id").agg(
        F.sum("total_activity").alias("daily_activity"), F.count(F.lit(1)).alias("hours")
    )


def usage_summary(h: DataFrame) -> DataFrame:
    """SMS, call and total sums by date and by cell, in one table with a level column."""
    sums = h.groupingSets([["date"], ["grid_id"]], "date", "grid_id").agg(
        F.sum("total_sms").alias("total_sms"),
        F.sum("total_calls").alias("total_calls"),
        F.sum("total_activity").alias("total_activity"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id is 1 when grid_id is rolled up (date level), 2 when date is.
    return sums.select(
        F.when(F.col("_gid") == 1, "date").otherwise("cell").alias("level"),
        "date",
        "grid_id",
        "total_sms",
        "total_calls",
        "total_activity",
        "rows",
    )


def _hour_and_cell_sums(h: DataFrame) -> DataFrame:
    """Sums by hour of day (``_gid`` 1) and by cell (``_gid`` 2) in one aggregate."""
    return h.groupingSets([["hour"], ["grid_id"]], "hour", "grid_id").agg(
        F.sum("total_activity").alias("total"), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")
    )


def usage_kpis(h: DataFrame) -> DataFrame:
    """Grand total, mean hour-of-day total, busiest hour of day and busiest cell."""
    sums = _hour_and_cell_sums(h)
    by_hour = F.col("_gid") == 1
    by_cell = F.col("_gid") == 2
    return sums.agg(
        F.sum(F.when(by_hour, F.col("total"))).alias("grand_total"),
        F.avg(F.when(by_hour, F.col("total"))).alias("mean_hourly_total"),
        F.max_by(F.col("hour"), F.when(by_hour, F.struct(F.col("total"), -F.col("hour")))).alias("busiest_hour"),
        F.max(F.when(by_hour, F.col("total"))).alias("busiest_hour_total"),
        F.max_by(F.col("grid_id"), F.when(by_cell, F.struct(F.col("total"), -F.col("grid_id")))).alias(
            "busiest_grid_id"
        ),
        F.max(F.when(by_cell, F.col("total"))).alias("busiest_grid_total"),
    )


def hourly_trend(h: DataFrame) -> DataFrame:
    """Total activity and cell-hours by hour of day; the peak hour is flagged.

    The window runs over at most 24 aggregated rows.
    """
    per_hour = h.groupBy("hour").agg(
        F.sum("total_activity").alias("total_activity"), F.count(F.lit(1)).alias("cell_hours")
    )
    w = Window.orderBy(F.col("total_activity").desc(), F.col("hour").asc())
    return per_hour.withColumn("is_peak", F.row_number().over(w) == 1).select(
        "hour", "total_activity", "cell_hours", "is_peak"
    )


def dashboard_summary(h: DataFrame) -> DataFrame:
    """One-row header: cell-hour rows, distinct cells and grand totals."""
    return h.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("grid_id").alias("grids"),
        F.sum("total_sms").alias("total_sms"),
        F.sum("total_calls").alias("total_calls"),
        F.sum("total_activity").alias("total_activity"),
    )


def network_summary(h: DataFrame, from_dt=None, to_dt=None, as_of=None) -> DataFrame:
    """Total, active cells, peak hour of day and top cell over an inclusive time range.

    Bounds are not floored.  A missing end takes the first or last timestamp of
    the table; ``as_of`` means from the start up to ``as_of``.  An empty or
    inverted range gives no row.
    """
    if as_of is not None and (from_dt is not None or to_dt is not None):
        raise ValueError("as_of cannot be combined with from_dt or to_dt")
    lo, hi = to_datetime(from_dt), to_datetime(as_of if as_of is not None else to_dt)
    rows = h
    if lo is not None:
        rows = rows.where(F.col("timestamp") >= as_timestamp(lo))
    if hi is not None:
        rows = rows.where(F.col("timestamp") <= as_timestamp(hi))
    sums = rows.groupingSets([["hour"], ["grid_id"]], "hour", "grid_id").agg(
        F.sum("total_activity").alias("total"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.grouping_id().alias("_gid"),
    )
    by_hour = F.col("_gid") == 1
    by_cell = F.col("_gid") == 2
    # Range ends that were not given come from the data (earliest/latest overall).
    bounds = h.agg(F.min("timestamp").alias("_min"), F.max("timestamp").alias("_max"))
    out = sums.agg(
        F.sum(F.when(by_hour, F.col("total"))).alias("total_activity"),
        F.count(F.when(by_cell, F.lit(1))).alias("active_grids"),
        F.max_by(F.col("hour"), F.when(by_hour, F.struct(F.col("total"), -F.col("hour")))).alias("peak_hour"),
        F.max(F.when(by_hour, F.col("total"))).alias("peak_hour_activity"),
        F.max_by(F.col("grid_id"), F.when(by_cell, F.struct(F.col("total"), -F.col("grid_id")))).alias("top_grid_id"),
        F.max(F.when(by_cell, F.col("total"))).alias("top_grid_activity"),
    ).crossJoin(F.broadcast(bounds))
    from_ts = as_timestamp(lo) if lo is not None else F.col("_min")
    to_ts = as_timestamp(hi) if hi is not None else F.col("_max")
    out = out.withColumns({"from_ts": from_ts, "to_ts": to_ts})
    return out.where((F.col("active_grids") > 0) & (F.col("from_ts") <= F.col("to_ts"))).select(
        "from_ts",
        "to_ts",
        "total_activity",
        "active_grids",
        "peak_hour",
        "peak_hour_activity",
        "top_grid_id",
        "top_grid_activity",
    )


def last_rows(h: DataFrame, n: int = 24) -> DataFrame:
    """Each cell's last ``n`` rows by timestamp, with ``_recent`` = 1 for the newest.

    Planned as a per-cell ``WindowGroupLimit``: rows beyond n are dropped on
    the map side before the shuffle.
    """
    w = Window.partitionBy("grid_id").orderBy(F.col("timestamp").desc())
    return h.withColumn("_recent", F.row_number().over(w)).where(F.col("_recent") <= n)


def history_summary(h: DataFrame, n: int = 24) -> DataFrame:
    """Count, mean, peak, minimum and latest of each cell's last n rows, with a trend word."""
    recent = last_rows(h, n)
    agg = recent.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("total_activity").alias("mean_activity"),
        F.max("total_activity").alias("peak_activity"),
        F.min("total_activity").alias("min_activity"),
        F.max_by("total_activity", "timestamp").alias("latest_activity"),
        F.max("total_sms").alias("peak_sms"),
        F.max("total_calls").alias("peak_calls"),
        F.max("internet_activity").alias("peak_internet"),
    )
    gap = F.col("latest_activity") - F.col("mean_activity")
    trend = (
        F.when(F.abs(gap) < 0.2 * F.col("mean_activity"), "Stable")
        .when(F.col("latest_activity") > F.col("mean_activity"), "Spiking")
        .otherwise("Dropping")
    )
    return agg.select(
        "grid_id",
        "rows",
        "mean_activity",
        "peak_activity",
        "min_activity",
        "latest_activity",
        F.round(gap, 2).alias("latest_minus_mean"),
        "peak_sms",
        "peak_calls",
        "peak_internet",
        trend.alias("trend"),
    )


def _long_measures(h: DataFrame, columns=DESCRIBED) -> DataFrame:
    return h.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("m")
    ).select("m.column_name", "m.v")


def describe_columns(h: DataFrame, columns=DESCRIBED) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per measure.

    Moments come from one partial aggregate; quartiles from
    :func:`exact_percentiles`, which never holds a column in one task.
    """
    long = _long_measures(h, columns)
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_percentiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return moments.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q1", "median", "q3", "max"
    )


def approx_quantiles(h: DataFrame, columns=DESCRIBED, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and tail percentiles of the main measures.

    ``percentile_approx`` keeps a bounded sketch per group, so this scales to
    any input; a rank error of at most ``n / accuracy`` is guaranteed.
    """
    long = _long_measures(h, columns)
    probs = [0.25, 0.5, 0.75, 0.95, 0.99]
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.percentile_approx("v", probs, accuracy).alias("_q"),
    )
    names = ["q25", "q50", "q75", "q95", "q99"]
    return agg.select("column_name", "count", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def grid_activity(
    h: DataFrame,
    known: DataFrame,
    grid_ids=None,
    as_of=None,
    from_dt=None,
    to_dt=None,
    date=None,
    hour: int | None = None,
    n: int = 24,
) -> DataFrame:
    """Hourly series of known cells: the last n rows, all rows up to ``as_of``, or a range.

    ``known`` lists the known cell ids (the cell dimension); unknown cells give
    nothing.  Bounds are floored to the hour; a range needs both ends and
    cannot be combined with ``as_of``.  ``date`` and ``hour`` further restrict
    the chosen rows.
    """
    if (from_dt is None) != (to_dt is None):
        raise ValueError("a time range needs both from_dt and to_dt")
    if as_of is not None and from_dt is not None:
        raise ValueError("as_of cannot be combined with a time range")
    if hour is not None and not 0 <= hour <= 23:
        raise ValueError("hour must lie in 0-23")
    cells = known.select("grid_id").distinct()
    if grid_ids is not None:
        cells = cells.where(F.col("grid_id").isin(list(grid_ids)))
    rows = h.join(cells, "grid_id", "left_semi")
    if from_dt is not None:
        lo, hi = floor_literal_hour(to_datetime(from_dt)), floor_literal_hour(to_datetime(to_dt))
        rows = rows.where(F.col("timestamp").between(as_timestamp(lo), as_timestamp(hi)))
    elif as_of is not None:
        rows = rows.where(F.col("timestamp") <= as_timestamp(floor_literal_hour(to_datetime(as_of))))
    else:
        rows = last_rows(rows, n).drop("_recent")
    if date is not None:
        rows = rows.where(F.col("date") == F.lit(date).cast("date"))
    if hour is not None:
        rows = rows.where(F.col("hour") == hour)
    return rows.select("grid_id", "timestamp", *MEASURES, *KPI_COLUMNS)


def series_gaps(h: DataFrame) -> DataFrame:
    """Per cell: rows, steps other than one hour, the longest step, first and last hour."""
    w = Window.partitionBy("grid_id").orderBy("timestamp")
    step = F.timestamp_diff("SECOND", F.lag("timestamp").over(w), F.col("timestamp"))
    stepped = h.select("grid_id", "timestamp", step.alias("_step"))
    return stepped.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_step").isNotNull() & (F.col("_step") != 3600)).alias("gaps"),
        F.max(F.floor(F.col("_step") / 3600)).cast("bigint").alias("max_step_hours"),
        F.min("timestamp").alias("first_hour"),
        F.max("timestamp").alias("last_hour"),
    )


def daily_grid_summary(h: DataFrame) -> DataFrame:
    """Per cell and date: totals, mean and peak hour, and the service with the largest sum.

    The mean covers the hours the cell has.  Equal peaks go to the earliest
    hour, equal services to the first of INTERNET, CALLS and SMS.
    """
    # The smallest (-total, hour) is the largest total at its earliest hour.
    peak = F.min(F.struct((-F.col("total_activity")).alias("t"), F.col("hour").alias("hour")))
    per = h.groupBy("date", "grid_id").agg(
        F.sum("total_activity").alias("daily_total_activity"),
        peak.alias("_peak"),
        F.avg("total_activity").alias("avg_hourly_activity"),
        F.sum("total_sms").alias("total_sms"),
        F.sum("total_calls").alias("total_calls"),
        F.sum("internet_activity").alias("total_internet"),
    )
    largest = F.greatest("total_internet", "total_calls", "total_sms")
    return per.select(
        "date",
        "grid_id",
        "daily_total_activity",
        F.col("_peak.hour").alias("peak_hour"),
        (-F.col("_peak.t")).alias("peak_hour_activity"),
        "avg_hourly_activity",
        "total_sms",
        "total_calls",
        "total_internet",
        F.when(F.col("total_internet") == largest, "INTERNET").when(F.col("total_calls") == largest, "CALLS").otherwise("SMS").alias(
            "dominant_service"
        ),
    )


def country_footprint(kept: DataFrame) -> DataFrame:
    """Activity per country code and cell, and how over-represented the country is there.

    ``kept`` are cleaned raw rows.  ``concentration`` compares the country's
    share of its own activity in the cell with the cell's share of all
    activity; 1 means as common there as everywhere.
    """
    total = reduce(lambda a, b: a + b, [F.col(m) for m in MEASURES])
    pairs = kept.groupBy(F.col("country_code").alias("countrycode"), "grid_id").agg(F.sum(total).alias("activity"))
    active = pairs.where(F.col("activity") > 0)
    # The pairs are small beside the raw rows; codes and cells are summed from them.
    codes = active.groupBy(F.col("countrycode").alias("_code")).agg(F.sum("activity").alias("_code_total"))
    cells = active.groupBy("grid_id").agg(F.sum("activity").alias("_cell_total"))
    network = active.agg(F.sum("activity").alias("_network_total"))
    joined = active.join(codes, F.col("countrycode").eqNullSafe(F.col("_code"))).join(cells, "grid_id").crossJoin(F.broadcast(network))
    share = F.col("activity") / F.col("_code_total")
    return joined.select(
        "countrycode",
        "grid_id",
        "activity",
        share.alias("country_share"),
        (share / (F.col("_cell_total") / F.col("_network_total"))).alias("concentration"),
    )
