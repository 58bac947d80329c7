"""Events in space and time: zones of neighbouring anomalous cells and outages of single cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.operators.anomaly import baseline
from gridpulse.operators.components import connected_components
from gridpulse.operators.geo import LATTICE_WIDTH


def anomaly_zones(scores: DataFrame, width: int = LATTICE_WIDTH) -> DataFrame:
    """Join lattice neighbours with a HIGH score in the same hour into zones, one row per hour and zone.

    Neighbours within a lattice row are joined first: consecutive cells form a
    run, found by one window over at most ``width`` cells.  Only runs that touch
    in the rows above and below remain to be linked, so the components are
    searched in a graph much smaller than the cells.
    """
    hour, cell = F.col("feature_timestamp"), F.col("grid_id")
    high = scores.where(F.col("direction") == "HIGH").withColumn("_row", F.floor((cell - 1) / width))
    # Inside a run the cell id and its position grow alike, so their difference marks the run.
    position = F.row_number().over(Window.partitionBy("feature_timestamp", "_row").orderBy("grid_id"))
    marked = high.withColumn("_mark", cell - position)
    start = F.min("grid_id").over(Window.partitionBy("feature_timestamp", "_row", "_mark"))
    runs = marked.select(
        "feature_timestamp", "grid_id", "current_value", "anomaly_score", F.struct(hour.alias("hour"), start.alias("cell")).alias("_run")
    )
    below = runs.select("feature_timestamp", "grid_id", F.col("_run").alias("a"))
    above = runs.select("feature_timestamp", (cell - width).cast("int").alias("grid_id"), F.col("_run").alias("b"))
    links = below.join(above, ["feature_timestamp", "grid_id"]).select("a", "b")
    # The smallest run of a zone starts with the zone's smallest cell.
    zones = connected_components(links).select(F.col("node").alias("_run"), F.col("component.cell").alias("_zone"))
    per_run = runs.groupBy("feature_timestamp", "_run").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("current_value").alias("total_activity"), F.max("anomaly_score").alias("max_score")
    )
    return (
        per_run.join(zones, "_run", "left")
        .groupBy("feature_timestamp", F.coalesce("_zone", "_run.cell").alias("zone_id"))
        .agg(*[f(c).alias(c) for f, c in ((F.sum, "cells"), (F.sum, "total_activity"), (F.max, "max_score"))])
    )


def cell_outages(h: DataFrame) -> DataFrame:
    """Runs of silent hours of normally active cells, missing rows included.

    A silent hour has no row or no activity.  Outages are the gaps between a
    cell's active hours, from the first to the last hour of the whole table, so
    the silent hours themselves are never built.  ``expected_activity`` adds up
    the cell's median for each missed hour of day; cells that are usually quiet
    then expect nothing and are left out.
    """
    span = h.agg(F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"), F.count_distinct("grid_id").alias("_cells"))
    active = h.where(F.col("total_activity") > 0).select("grid_id", "timestamp")
    awake = active.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_awake"))

    usual = baseline(h).groupBy("grid_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "baseline_value"))).alias("_usual")
    )
    # One made-up active hour before the span and one after it close every cell's first and last gap.
    hour = F.expr("INTERVAL 1 HOUR")
    ends = usual.select("grid_id").crossJoin(F.broadcast(span)).select(
        "grid_id", F.explode(F.array(F.col("_from") - hour, F.col("_to") + hour)).alias("timestamp")
    )
    nearest = F.lead("timestamp").over(Window.partitionBy("grid_id").orderBy("timestamp"))
    gaps = active.unionByName(ends).select(
        "grid_id", (F.col("timestamp") + hour).alias("start_hour"), (nearest - hour).alias("end_hour")
    ).where(F.col("end_hour") >= F.col("start_hour"))
    length = (F.timestamp_diff("HOUR", F.col("start_hour"), F.col("end_hour")) + 1).alias("hours")

    # Hour of day k comes up once in every full day and once more if it lies within the remaining hours.
    first, hours = F.hour("start_hour"), F.col("hours")

    def missed(k):
        offset = F.pmod(k - first, F.lit(24))
        times = F.floor((hours - 1 - offset) / 24) + 1
        return F.coalesce(F.try_element_at("_usual", k), F.lit(0.0)) * times

    expected = F.aggregate(F.sequence(F.lit(0), F.lit(23)), F.lit(0.0), lambda total, k: total + missed(k))
    found = gaps.select("grid_id", "start_hour", "end_hour", length).join(usual, "grid_id")
    return (
        found.withColumn("expected_activity", expected)
        .where(F.col("expected_activity") > 0)
        .join(awake, F.col("start_hour") == awake["timestamp"], "left")
        .crossJoin(F.broadcast(span))
        .select(
            "grid_id",
            "start_hour",
            "end_hour",
            "hours",
            "expected_activity",
            (F.col("_cells") - F.coalesce("_awake", F.lit(0))).alias("silent_cells"),
            (F.col("end_hour") == F.col("_to")).alias("ongoing"),
        )
    )
